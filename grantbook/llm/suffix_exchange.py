"""Shuffle suffixes to their groups in compressed blocks that stay large regardless of the number of groups.

Each text chunk sends one block to each task. With one task per group, the blocks of a large corpus would shrink
to single suffixes. In that case each task handles several groups: it splits its input blocks by group, has Spark
sort the new blocks within the partition, and processes the groups sequentially. This needs no extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from grantbook.llm.arrays import is_run_start
from grantbook.llm.suffix_trees import LOCATION_COLUMNS
from grantbook.llm.words import release_memory

TASKS_CONFIG_KEY = "spark.grantbook.suffixTasks"
# Up to this many groups, each group gets its own task.
_SINGLE_GROUP_TASKS = 1024
# ``turns`` holds each suffix's group index within its task; after splitting, a block has a single index, ``turn``.
BLOCK_SCHEMA = "task int, turn int, size int, turns binary, places binary, settled binary, paths binary"

Batches = Iterable[pa.RecordBatch]
# Serialises the paths of the suffixes at the given indices for storage in a block.
PathEncoder = Callable[[np.ndarray], bytes]


def no_paths(members: np.ndarray) -> bytes:
    """No-op path encoder for suffixes that are shuffled as locations only."""
    return b""


@dataclass(frozen=True)
class SuffixPayload:
    """Suffixes to shuffle. ``places`` and ``paths`` return the locations and encoded paths for the given indices."""

    places: Callable[[np.ndarray], np.ndarray]
    is_settled: np.ndarray
    paths: PathEncoder = no_paths

    def blocks(
        self, partition_ids: np.ndarray, local_group_ids: np.ndarray | None = None
    ) -> Iterator[tuple[np.int32, dict]]:
        """Yield each distinct value of ``partition_ids`` with the serialised fields of its block."""
        compress = zstandard.ZstdCompressor(level=1).compress
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
            kind="stable",
        )
        run_starts = np.flatnonzero(is_run_start(partition_ids[order]))
        for partition_id, members in zip(
            partition_ids[order[run_starts]].astype(np.int32),
            np.split(order, run_starts[1:]),
        ):
            fields = {
                "size": np.int32(len(members)),
                "turns": (
                    b""
                    if local_group_ids is None
                    else compress(local_group_ids[members].tobytes())
                ),
                "places": compress(_pack_locations(self.places(members))),
                "settled": np.packbits(self.is_settled[members])
                .tobytes()
                .rstrip(b"\0"),
                "paths": self.paths(members),
            }
            yield partition_id, fields


@dataclass(frozen=True)
class Exchange:
    """A shuffle into ``groups`` groups of about ``group_size`` suffixes, distributed over ``tasks`` tasks."""

    groups: int
    tasks: int
    group_size: int

    @classmethod
    def of(cls, spark: SparkSession, suffix_count: int, group_size: int) -> Exchange:
        """Use at least one task per core and no more groups per task than tasks, unless the session overrides it."""
        num_cores = spark.sparkContext.defaultParallelism
        num_groups = max(math.ceil(suffix_count / group_size), num_cores)
        num_tasks = int(
            spark.conf.get(TASKS_CONFIG_KEY, None)
            or max(_SINGLE_GROUP_TASKS, num_cores, math.isqrt(num_groups) + 1)
        )
        return cls(num_groups, min(num_groups, num_tasks), group_size)

    def send(
        self, payload: SuffixPayload, group_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Serialise ``payload`` into ``BLOCK_SCHEMA`` rows that route each suffix to its group in ``group_ids``."""
        local_group_ids = (
            (group_ids // self.tasks).astype(self._turn_type)
            if self.groups > self.tasks
            else None
        )
        blocks = payload.blocks(
            group_ids if local_group_ids is None else group_ids % self.tasks,
            local_group_ids,
        )
        return rows_to_batches(
            [
                {"task": task_id, "turn": np.int32(0), **fields}
                for task_id, fields in blocks
            ]
        )

    def deliver(
        self,
        blocks_df: DataFrame,
        process_group: Callable[[list[dict]], Batches],
        schema: str,
        read_paths: Callable[[list[bytes]], PathEncoder] | None = None,
    ) -> DataFrame:
        """Shuffle blocks and call ``process_group`` per group. Splitting blocks with paths requires ``read_paths``."""

        def split_by_group(batches: Batches) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor().decompress
            for chunk in _chunk_blocks(_iter_rows(batches), self.group_size):
                local_group_ids = np.frombuffer(
                    b"".join(decompress(block["turns"]) for block in chunk),
                    self._turn_type,
                )
                path_encoder = (
                    read_paths([block["paths"] for block in chunk])
                    if read_paths
                    else no_paths
                )
                locations, is_settled = decode_blocks(chunk)
                group_blocks = SuffixPayload(
                    make_column_getter(locations), is_settled, path_encoder
                ).blocks(local_group_ids)
                task_id = np.int32(chunk[0]["task"])
                yield from rows_to_batches(
                    [
                        {"task": task_id, "turn": local_id, **fields}
                        for local_id, fields in group_blocks
                    ]
                )
                release_memory()

        def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for _, group in groupby(_iter_rows(batches), itemgetter("turn")):
                yield from process_group(list(group))

        shuffled_df = blocks_df.repartitionById(self.tasks, "task")
        if self.groups > self.tasks:
            shuffled_df = shuffled_df.mapInArrow(
                split_by_group, BLOCK_SCHEMA
            ).sortWithinPartitions("turn")
        return shuffled_df.mapInArrow(process_partition, schema)

    @property
    def _turn_type(self) -> np.dtype:
        return np.min_scalar_type(self.groups // self.tasks).newbyteorder("<")


def decode_blocks(blocks: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``blocks`` into a location matrix with one column per suffix, and the ``is_settled`` mask."""
    decompress = zstandard.ZstdDecompressor().decompress
    flags = [
        np.unpackbits(
            np.frombuffer(block["settled"] + b"\0", np.uint8), count=block["size"]
        )
        for block in blocks
    ]
    return np.hstack(
        [_unpack_locations(decompress(block["places"])) for block in blocks]
    ), np.hstack(flags).view(bool)


def make_column_getter(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that selects columns of ``matrix`` by index."""
    return lambda members: matrix.take(members, axis=1)


def rows_to_batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Yield the rows as a single batch, or nothing if there are no rows to infer the schema from."""
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunk_blocks(
    blocks: Iterable[dict], suffixes_per_chunk: int
) -> Iterator[list[dict]]:
    """Group blocks into lists of about ``suffixes_per_chunk`` suffixes."""
    chunk, suffix_count = [], 0
    for block in blocks:
        chunk.append(block)
        if (suffix_count := suffix_count + block["size"]) >= suffixes_per_chunk:
            yield chunk
            chunk, suffix_count = [], 0
    if chunk:
        yield chunk


def _pack_locations(locations: np.ndarray) -> bytes:
    """Encode the first location, then the zigzag-encoded deltas as byte planes, omitting unused high bytes."""
    deltas = locations[:, 1:] - locations[:, :-1]
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    widths = [
        (max_value.bit_length() + 7) // 8
        for max_value in zigzag.max(axis=1, initial=1).tolist()
    ]
    planes = (
        row.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
        for row, width in zip(zigzag, widths)
    )
    return b"".join([locations[:, 0].tobytes(), bytes(widths), *planes])


def _unpack_locations(packed: bytes) -> np.ndarray:
    first = np.frombuffer(packed, np.int64, len(LOCATION_COLUMNS))
    widths = packed[8 * len(LOCATION_COLUMNS) : 9 * len(LOCATION_COLUMNS)]
    planes = np.frombuffer(packed, np.uint8)[9 * len(LOCATION_COLUMNS) :].reshape(
        sum(widths), -1
    )
    zigzag = np.zeros((len(LOCATION_COLUMNS), 1 + planes.shape[1]), np.uint64)
    for row, width in zip(zigzag, widths):
        row[1:].view(np.uint8).reshape(-1, 8).T[:width], planes = (
            planes[:width],
            planes[width:],
        )
    deltas = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    deltas[:, 0] = first
    return deltas.cumsum(axis=1)
