"""Test SimHash grouping against bit-by-bit reference fingerprints and all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from grantbook.llm import simhash
from grantbook.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from grantbook.operators.components import connected_components
from tests.llm.support import sort_rows, generate_text, table


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def groups_of(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def close_groups(fingerprints):
    return groups_of(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if (pair[0] ^ pair[1]).bit_count() <= 3
        ),
    )


@pytest.mark.parametrize(
    ("free_bits", "radius"),
    [(2**64 - 1, 3), (2**64 - 1, 0), (0xF0F0_0000_00FF_1234, 4)],
)
def test_masks_cover_all_bit_flips_within_radius(free_bits, radius):
    masks = build_covering_masks(free_bits, radius)
    bits = [1 << position for position in range(64) if free_bits >> position & 1]
    assert all(mask and not mask & ~free_bits for mask in masks)
    assert all(
        any(not mask & sum(flipped) for mask in masks)
        for flipped in combinations(bits, radius)
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = Random(3)
    centre = rng.getrandbits(64) | 1 << 63
    fingerprints = [rng.getrandbits(64)]
    for _ in range(150):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 4])))
        )
    fingerprints = {
        *fingerprints,
        *(
            centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
            for _ in range(250)
        ),
    }
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in build_hamming_edges(
            fingerprints_df, 3, bucket_size=30
        ).collect()
    ]
    assert groups_of(fingerprints, edges) == close_groups(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 20)
    rng = Random(4)
    words, rows = generate_text(rng, 400).split(), []
    for i in rng.sample(range(80), 80):
        words[rng.randrange(400)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, generate_text(rng, i)) for i in range(8)] + [
        (200 + i, "A copy") for i in range(90)
    ]
    rows += [
        (300, None),
        (301, " \n"),
        (302, "a\tCOPY"),
        (303, "É b c"),
        (304, "é b c"),
        (305, generate_text(rng, 20_000)),
    ]
    rows += [
        (None, "A copy"),
        (None, "all alone here"),
        (400, "one text"),
        (400, "one text"),
        (400, "A copy"),
    ]
    result = find_near_duplicate_groups(
        table(spark, "documents", rows, extra=["fingerprint", "root"])
    ).collect()

    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = close_groups([fingerprint for _, fingerprint in doc_hashes])
    assert max(map(len, groups.values())) > 5

    def get_component_id(fingerprint):
        return min(
            (
                other_id
                for other_id, other_hash in doc_hashes
                if other_hash in groups[fingerprint] and other_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in doc_hashes
    ]
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == sort_rows(expected)


def test_path_compression_of_small_graph_uses_default_parallelism_and_preserves_connectivity(
    spark,
):
    compressed_df = simhash._compress_paths(
        spark.range(40).selectExpr("id + 1 AS fingerprint", "id AS linked")
    )
    assert compressed_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert dict(
        connected_components(compressed_df, "fingerprint", "linked").collect()
    ) == dict.fromkeys(range(1, 41), 0)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (2, "other words here"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs_df = table(
        spark,
        "documents",
        [*rows, (None, "a b c"), (6, ""), (5, None)],
        extra=["_key", "row", "_tie"],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "A b c"), (2, "other words here"), (5, None), (None, "no id")]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, None, None, None, "mine", "mine", "mine") for row in expected
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, "documents", [])).isEmpty()
