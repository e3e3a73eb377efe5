"""Tokenise a batch of texts into words within a task, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from grantbook.llm.arrays import hash64

# Process texts in chunks of about this size so that task memory does not depend on the Arrow batch size.
CHUNK_BYTES = 1024 * 1024
BATCH_BYTES = 4 * CHUNK_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE_CODE = ord(" ")
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 64


def build_tokeniser_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


WHITESPACE_TOKENISER_TABLE = build_tokeniser_table(string.whitespace.encode())


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of several texts, stored in one contiguous buffer.

    ``data`` holds each word followed by one space, with word i starting at ``starts[i]``. Text t spans the words
    from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, table: bytes = WHITESPACE_TOKENISER_TABLE
    ) -> TokenisedTexts:
        """Tokenise non-null ``texts``, splitting on the bytes that ``table`` maps to spaces."""
        translated = b" ".join(
            [*texts.cast(pa.large_binary()).to_pylist(), b""]
        ).translate(table)
        byte_values = np.frombuffer(translated, np.uint8)
        in_word = byte_values != _SPACE_CODE
        is_word_end = np.roll(in_word, 1) & ~in_word
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
        offsets = np.append(0, np.searchsorted(np.flatnonzero(is_word_end), text_ends))
        data = byte_values[in_word | is_word_end].tobytes()
        return cls(data, _find_word_starts(data), offsets)

    @classmethod
    def of_spelling(cls, data: bytes) -> TokenisedTexts:
        """Deserialise a single text from the output of :meth:`spell`."""
        starts = _find_word_starts(data)
        return cls(data, starts, np.array([0, len(starts) - 1]))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def values(self) -> pa.Array:
        """A zero-copy Arrow view of all words, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their token ids and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = self.data + bytes(8)
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts)
        hashes = hash64(uint64_windows[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            next_bytes = uint64_windows[starts[pending] + offset] & _BYTE_MASKS.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = hash64(hashes[pending] + next_bytes)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.values.take(pending).to_pylist()),
            np.uint64,
        )
        return hashes

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spell(self, positions: np.ndarray) -> bytes:
        """Serialise the words at ``positions``, each followed by one space."""
        selected = self.values.take(positions)
        return selected.buffers()[2][: selected.total_values_length].to_pybytes()


def _find_word_starts(data: bytes) -> np.ndarray:
    return np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == _SPACE_CODE) + 1
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch at text boundaries into chunks of about ``chunk_bytes`` bytes."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and Arrow's pool and the C heap stay at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few chunks, unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_text_chunks(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a non-null text column chunk by chunk. ``func`` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts)])

    limit_arrow_batches(SparkSession.active())
    return arrow_udf(apply, return_type)(text)
