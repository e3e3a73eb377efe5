"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

See Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Any two fingerprints within the Hamming
radius match under at least one of a small set of masks, so comparing only within buckets has no false negatives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    min_by,
    struct,
    xxhash64,
)

from grantbook.llm.arrays import is_run_start, expand_ranges
from grantbook.llm.columns import text_key, text_or_empty
from grantbook.llm.words import TokenisedTexts, map_text_chunks, build_tokeniser_table
from grantbook.operators.components import connected_components
from grantbook.operators.joins import LookupTable, join_lookup
from grantbook.operators.projections import unique_column_name
from grantbook.workspace import checkpoint, write_scratch_table

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split by applying covering masks to their unmasked bits.
BUCKET_SIZE = 2048
# Target edges per partition for path compression before connected components, with at least one partition per core.
LINKS_PER_TASK = 1_000_000

_TOKENISER_TABLE = build_tokeniser_table(string.whitespace.encode(), lower_case=True)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a non-null text as a long, by strict bitwise majority of its shingles' XXH64 hashes.

    Shingles are space-joined words with A-Z lowercased, and duplicates are counted. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has a fingerprint of zero.
    """
    return map_text_chunks(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenisedTexts.of(texts, _TOKENISER_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = expand_ranges(words.offsets[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = words.starts[first_words + np.repeat(widths, shingle_counts)] - 1
    data = words.data
    shingles = (
        data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_words),
    )
    # Counting byte values instead of individual bits takes 8 passes rather than 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``root`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``root`` is the smallest fingerprint in
    the connected component, and ``component_id`` is its smallest ``doc_id``, or null if all its ids are null.
    Null and empty texts have a fingerprint of zero and are matched as usual. Rows with the same id are each
    fingerprinted from their own text. Other columns are not read.
    """
    signature = fingerprint(text_or_empty("text"), shingle_words).alias("fingerprint")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    hashed_docs = write_scratch_table(
        docs.select(doc_id, text_key().alias("text_key"), signature), "fingerprints"
    )
    stats = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    fingerprints = write_scratch_table(stats, "distinct-fingerprints")
    edges = build_hamming_edges(
        fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    roots = connected_components(_compress_paths(edges), "fingerprint", "linked").toDF(
        "fingerprint", "root"
    )
    root = coalesce("root", "fingerprint")
    stats_with_root = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", root
    )
    groups = stats_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    docs_with_root = join_lookup(hashed_docs, roots, ["fingerprint"]).withColumn(
        "root", root
    )
    labelled = join_lookup(
        docs_with_root, groups.filter(col("size") > 1).drop("size"), ["root"]
    )
    return labelled.select(
        *hashed_docs.columns,
        "root",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the full row.
    """
    groups = write_scratch_table(
        find_near_duplicate_groups(docs, shingle_words, max_distance), "near-duplicates"
    )
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    tied_roots = (
        groups.filter(has_min_id)
        .groupBy("root")
        .count()
        .filter(col("count") > 1)
        .select("root")
    )
    tied_docs = join_lookup(
        groups.filter(has_min_id), tied_roots, ["root"], "left_semi"
    )

    key_col = unique_column_name(docs, "key")
    tie_col = unique_column_name(docs, "tie")
    join_key = struct("doc_id", "text_key").alias(key_col)
    keyed_docs = docs.withColumn(
        key_col,
        struct(
            col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
        ),
    )
    ties = LookupTable(
        tied_docs.select(join_key, col("root").alias(tie_col)).distinct()
    )
    excluded_keys = (
        groups.filter(~has_min_id)
        .select(join_key)
        .union(ties.rows.select(key_col))
        .distinct()
    )
    untied_docs = join_lookup(keyed_docs, excluded_keys, [key_col], "left_anti").drop(
        key_col
    )
    if ties.rows.isEmpty():
        return untied_docs
    candidates = ties.join_to(keyed_docs, [key_col], "inner").select(
        tie_col, struct("*").alias("row")
    )
    resolved_ties = candidates.groupBy(tie_col).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return untied_docs.union(resolved_ties.select("row.*").drop(key_col, tie_col))


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build masks over ``free_bits`` such that every set of ``radius`` bits is excluded by at least one mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. Each such vector v defines a mask of the
    bits whose vectors have an odd dot product with v. For any ``radius`` vectors, some v is orthogonal to them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    positions = [
        position for position in range(FINGERPRINT_BITS) if free_bits >> position & 1
    ]
    bit_labels = [
        (position, vectors[index % len(vectors)])
        for index, position in enumerate(positions)
    ]
    return [
        sum(
            ((label & vector).bit_count() & 1) << position
            for position, label in bit_labels
        )
        for vector in vectors
    ]


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (``fingerprint``, ``linked``) edges with the same connected components as all pairs within ``radius``.

    The input fingerprints must be distinct. Each bucket emits a spanning forest rather than all matching pairs.
    Oversized buckets are split until they have at most ``bucket_size`` fingerprints or too few unmasked bits to split.
    """
    entries = _expand_to_hash_tables(
        fingerprints.withColumn("mask", lit(0).cast("long")), [0], radius
    )
    edges = None
    while True:
        can_split = FINGERPRINT_BITS - bit_count("mask") >= 2**radius
        oversized = (
            entries.groupBy("mask", "bucket")
            .count()
            .filter((col("count") > bucket_size) & can_split)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        oversized_lookup = LookupTable(oversized.drop("count")) if masks else None
        ready_entries = (
            oversized_lookup.join_to(entries, ["mask", "bucket"], "left_anti")
            if oversized_lookup
            else entries
        )
        sorted_entries = ready_entries.repartition(
            "mask", "bucket"
        ).sortWithinPartitions("mask", "bucket", "fingerprint")
        new_edges = sorted_entries.mapInArrow(
            partial(_link_within_buckets, radius=radius),
            "fingerprint long, linked long",
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        if not oversized_lookup:
            return edges
        entries_to_split = write_scratch_table(
            oversized_lookup.join_to(entries, ["mask", "bucket"], "left_semi"),
            "crowded-buckets",
        )
        entries = _expand_to_hash_tables(entries_to_split, masks, radius).distinct()


def _expand_to_hash_tables(
    entries: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Explode each entry by extending its ``mask``, one of ``masks``, with every covering mask of its free bits."""

    def extend_mask(mask: int) -> Column:
        extended_masks = {
            mask % 2**FINGERPRINT_BITS | extra_bits
            for extra_bits in build_covering_masks(~mask, radius)
        }
        return lit(np.array(sorted(extended_masks), np.uint64).view(np.int64))

    mask_map = map_from_arrays(
        lit(np.array(masks, np.int64)), array(*map(extend_mask, masks))
    )
    exploded = entries.select(
        "fingerprint", explode(mask_map[col("mask")]).alias("mask")
    )
    return exploded.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each bucket of a sorted partition, buffering the last bucket as it may span batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("mask", "bucket", "fingerprint")],
            ]
        )
        last_bucket_start = np.flatnonzero(is_run_start(*entries[:2])).max(initial=0)
        yield _build_spanning_forest(entries[:, :last_bucket_start], radius)
        buffered = entries[:, last_bucket_start:]
    yield _build_spanning_forest(buffered, radius)


def _build_spanning_forest(entries: np.ndarray, radius: int) -> pa.RecordBatch:
    """Compare the entries in each bucket at increasing offsets, and union the pairs within ``radius``."""
    values = entries[2]
    is_bucket_boundary = np.append(is_run_start(*entries[:2]), True)
    parents = np.arange(len(values))
    left, offset = np.arange(len(values)), 1
    while len(left := left[~is_bucket_boundary[left + offset]]):
        matches = left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= radius
        ]
        _union(parents, matches, matches + offset)
        offset += 1
    return _edges_to_roots(values, parents)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each node at the smallest node it is connected to within its partition, preserving the components."""

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            values, endpoints = np.unique(
                np.hstack(edge_arrays).ravel(), return_inverse=True
            )
            parents = np.arange(len(values))
            _union(parents, *endpoints.reshape(2, -1))
            yield _edges_to_roots(values, parents)

    checkpointed = checkpoint(edges)
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(checkpointed.count() / LINKS_PER_TASK),
    )
    return checkpointed.repartition(n_partitions).mapInArrow(
        compress_partition, edges.schema
    )


def _edges_to_roots(values: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
    non_roots = np.flatnonzero(parents != np.arange(len(values)))
    return pa.record_batch(
        {
            "fingerprint": values[non_roots],
            "linked": values[_find_roots(parents, non_roots)],
        }
    )


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(roots, parents[roots]):
        roots = parents[nodes] = parents[roots]
    return roots
