"""Word-level suffix trees over a corpus, partitioned by variable-length prefixes into subtrees that fit in memory.

See Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011).
A hot prefix, one shared by too many suffixes, is extended word by word, and the resulting subtrees are hashed
into groups of roughly equal size. One task builds each group's subtrees top-down to a given depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, octet_length, when, xxhash64

from grantbook.llm.arrays import is_run_start, hash64, expand_ranges
from grantbook.llm.words import CHUNK_BYTES, TokenisedTexts, chunks
from grantbook.workspace import write_scratch_table

LOCATION_COLUMNS = ("doc_id", "text_key", "start")

# Cap subtrees at about 1/N of a group so that hash partitioning produces balanced groups.
_SUBTREES_PER_GROUP = 4
# Expected number of sampled suffixes in a subtree of the maximum allowed size.
_SAMPLES_PER_SUBTREE = 32
# Only one in N texts below this size is sampled, at N times the suffix sampling rate to compensate.
_SHORT_TEXT_BYTES = 64 * 1024
_SHORT_TEXTS_PER_PROBED = 16


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of a chunk of texts, identified by their start positions in ``words``.

    A suffix's *location* is its document's ``doc_id`` and ``text_key`` plus its start offset in that document.
    ``origins`` has one column per text, holding the location of chunk position 0 relative to that text.
    """

    words: TokenisedTexts
    word_hashes: np.ndarray
    positions: np.ndarray
    texts: np.ndarray
    origins: np.ndarray

    def places(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the locations of the suffixes at ``indices``, one column per suffix."""
        locations = self.origins.take(self.texts[indices], axis=1)
        locations[2] += self.positions[indices]
        return locations


def read_suffixes(
    batches: Iterable[pa.RecordBatch], depth: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Suffixes]:
    """Yield the suffixes of at least ``depth`` words from rows with ``text`` and ``LOCATION_COLUMNS``."""
    for batch in batches:
        for chunk in chunks(batch["text"], chunk_bytes):
            locations = np.stack(
                [batch[name][chunk].to_numpy() for name in LOCATION_COLUMNS]
            )
            order = np.lexsort(locations[::-1])
            distinct_rows = order[is_run_start(*locations[:, order])]
            words = TokenisedTexts.of(batch["text"][chunk].take(distinct_rows))
            origins = locations[:, distinct_rows]
            origins[2] -= words.offsets[:-1]
            suffix_counts = np.maximum(words.counts - depth + 1, 0)
            text_indices = np.repeat(
                np.arange(len(suffix_counts), dtype=np.int32), suffix_counts
            )
            yield Suffixes(
                words,
                words.hashes(),
                expand_ranges(words.offsets[:-1], suffix_counts),
                text_indices,
                origins,
            )


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, suffixes: Suffixes, positions: np.ndarray
) -> np.ndarray:
    """Return the prefix hashes after appending the words at ``positions``."""
    return hash64(3 * prefix_hashes + suffixes.word_hashes[positions])


@dataclass(frozen=True)
class PrefixPartitionPlan:
    """A partitioning plan. ``crowded`` holds the sorted hashes of hot prefixes, too frequent for one subtree.

    ``witnesses`` holds, per hot prefix, the smallest sampled ``doc_id`` containing it. ``suffix_count`` is an estimate.
    """

    depth: int
    suffix_count: int
    crowded: np.ndarray
    witnesses: np.ndarray

    def assign(
        self, suffixes: Suffixes, num_groups: int, in_outline: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group id, based on its shortest non-hot prefix, and the ``is_settled`` mask.

        A prefix that is still hot at full depth is a single node and cannot be split. Its suffixes in documents
        after the witness are known duplicates, so they are marked as settled and salted across all groups.
        With ``in_outline``, only candidate duplicates are needed, so all suffixes of such a node are settled.
        """
        # Prefilter with one flag per hot prefix so that most suffixes skip the exact lookup.
        prefilter = np.zeros(2 ** (len(self.crowded).bit_length() + 6), bool)
        prefilter[self.crowded % len(prefilter)] = True

        def find_hot_indices(hashes: np.ndarray) -> np.ndarray:
            candidates = np.flatnonzero(
                prefilter[hashes.view(np.int64) & (len(prefilter) - 1)]
            )
            is_hot = pc.is_in(pa.array(hashes[candidates]), pa.array(self.crowded))
            return candidates[is_hot.to_numpy(zero_copy_only=False)]

        prefix_hashes = suffixes.word_hashes[suffixes.positions]
        hot_indices = find_hot_indices(prefix_hashes)
        for length in range(1, self.depth):
            prefix_hashes[hot_indices] = extended = _extend_prefix_hashes(
                prefix_hashes[hot_indices],
                suffixes,
                suffixes.positions[hot_indices] + length,
            )
            hot_indices = hot_indices[find_hot_indices(extended)]
        if not in_outline:
            witness_doc_ids = self.witnesses[
                np.searchsorted(self.crowded, prefix_hashes[hot_indices])
            ]
            hot_indices = hot_indices[suffixes.places(hot_indices)[0] > witness_doc_ids]
        prefix_hashes[hot_indices] = _hash_locations(suffixes.places(hot_indices))
        is_settled = np.zeros(len(prefix_hashes), bool)
        is_settled[hot_indices] = True
        return (prefix_hashes >> 32) * num_groups >> 32, is_settled


def plan_prefix_partitions(
    texts_df: DataFrame, depth: int, group_size: int
) -> PrefixPartitionPlan:
    """Estimate subtree sizes from a uniform sample of the suffixes in ``texts_df``, as a range partitioner does.

    Sampling only affects where a suffix is processed, never the result. The plan has at most
    ``4 * depth`` prefixes per group of ``group_size`` suffixes.
    """
    target_stride = max(1, group_size // (_SUBTREES_PER_GROUP * _SAMPLES_PER_SUBTREE))
    short_text_stride = min(target_stride, _SHORT_TEXTS_PER_PROBED)
    stride = target_stride // short_text_stride * short_text_stride

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in batch["step"].unique():
                for suffixes in read_suffixes(
                    [batch.filter(pc.equal(batch["step"], step))], depth
                ):
                    yield _sample_prefixes(suffixes, depth, step.as_py())

    text_stride = when(
        octet_length("text") < _SHORT_TEXT_BYTES, short_text_stride
    ).otherwise(1)
    sampled_texts_df = texts_df.filter(
        xxhash64("doc_id", "text_key") % text_stride == 0
    ).withColumn("step", floor(stride / text_stride))
    samples_df = write_scratch_table(
        sampled_texts_df.mapInArrow(sample_partition, "prefix long, doc_id long"),
        "probed-prefixes",
    )
    prefix_counts_df = samples_df.groupBy("prefix").agg(
        count("*").alias("probes"), F.min("doc_id").alias("witness")
    )
    hot_prefixes = prefix_counts_df.filter(
        col("probes") * stride * _SUBTREES_PER_GROUP > group_size
    ).toArrow()
    hot_hashes = hot_prefixes["prefix"].to_numpy().astype(np.uint64)
    order = np.argsort(hot_hashes)
    return PrefixPartitionPlan(
        depth,
        samples_df.count() // depth * stride,
        hot_hashes[order],
        hot_prefixes["witness"].to_numpy()[order],
    )


def _sample_prefixes(suffixes: Suffixes, depth: int, step: int) -> pa.RecordBatch:
    """Sample about one in ``step`` suffixes and return each of their ``prefix`` hashes with its ``doc_id``."""
    locations = suffixes.places(slice(None))
    is_sampled = _hash_locations(locations) % step == 0
    positions = suffixes.positions[is_sampled]
    prefix_hashes = [suffixes.word_hashes[positions]]
    for length in range(1, depth):
        prefix_hashes.append(
            _extend_prefix_hashes(prefix_hashes[-1], suffixes, positions + length)
        )
    doc_ids = np.tile(locations[0, is_sampled], depth)
    return pa.record_batch(
        {"prefix": np.hstack(prefix_hashes).view(np.int64), "doc_id": doc_ids}
    )


def _hash_locations(locations: np.ndarray) -> np.ndarray:
    doc_ids, text_keys, starts = locations
    return hash64(hash64(doc_ids ^ text_keys) + starts.astype(np.uint64))


def find_deepest_shared_leaves(
    paths: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a group's subtrees top-down and find the leaves under full-depth nodes shared by several documents.

    ``paths`` has one row of edge labels per suffix. Each iteration sorts a node's leaves into its children by as
    many labels as fit in a machine word, and prunes any child whose leaves all belong to one document.
    Returns the remaining leaves and, for each, the smallest document id under its node.
    """
    label_bits = int(paths.max(initial=1)).bit_length()
    labels_per_step = max(1, (63 - len(paths).bit_length()) // label_bits)
    leaves = np.arange(len(paths))
    node_ids = min_doc_ids = np.zeros(len(paths), np.int64)
    for depth in range(0, paths.shape[1], labels_per_step):
        sort_keys = node_ids
        for labels in paths[leaves, depth : depth + labels_per_step].T:
            sort_keys = sort_keys << label_bits | labels
        order = np.argsort(sort_keys)
        is_node_start = is_run_start(sort_keys[order])
        has_sibling = ~(is_node_start & np.roll(is_node_start, -1))
        leaves = leaves[order[has_sibling]]
        is_node_start = is_node_start[has_sibling]
        node_ids = np.cumsum(is_node_start) - 1
        node_starts = np.flatnonzero(is_node_start)
        leaf_doc_ids = doc_ids[leaves]
        min_doc_ids = np.minimum.reduceat(leaf_doc_ids, node_starts)
        is_shared = (min_doc_ids < np.maximum.reduceat(leaf_doc_ids, node_starts))[
            node_ids
        ]
        leaves = leaves[is_shared]
        node_ids = node_ids[is_shared]
    return leaves, min_doc_ids[node_ids]
