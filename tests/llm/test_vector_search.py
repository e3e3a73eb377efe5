"""Test bit-sliced vector search against brute-force scoring with arbitrary-precision integers."""

from __future__ import annotations

import math
from operator import mul
from random import Random

import numpy as np
import pytest

from grantbook.llm.bit_slices import BitSlicedBlock
from grantbook.llm.vector_search import build_index, quantise, search
from tests.llm.support import sort_rows, table


def brute_force_top_k(query_id, query, rows, k):
    scored = sorted(
        (-sum(map(mul, query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    )
    return [(vec_id, -score) for score, vec_id in scored[:k]]


@pytest.mark.parametrize("row_count", [1, 5, 64, 200])
@pytest.mark.parametrize("largest", [1, 1024, 2**63])
def test_block_top_k_matches_brute_force_at_any_bit_width(row_count, largest):
    rng = Random(row_count)
    rows = [
        (vec_id, [rng.randrange(-largest, largest) for _ in range(7)])
        for vec_id in range(row_count, 0, -1)
    ]
    queries = [*rows[:3], (-1, [0] * 7), (-2, [-largest] * 7)]
    query_indices, ids, scores = BitSlicedBlock.of(*map(np.array, zip(*rows))).top_rows(
        *map(np.array, zip(*queries)), 10
    )
    for index, query in enumerate(queries):
        assert sorted(
            zip(ids[query_indices == index], scores[query_indices == index])
        ) == sorted(brute_force_top_k(*query, rows, 10))


def test_search_matches_brute_force_across_blocks_and_tiles(spark, as_if_large):
    rng = Random(10)
    valid_rows = [
        (vec_id, [rng.randint(-5000, 5000) / 4096 for _ in range(6)])
        for vec_id in range(200)
    ]
    valid_rows += [(vec_id, [1.0] * 6) for vec_id in range(400, 300, -1)]
    valid_rows += [
        valid_rows[0],
        valid_rows[7],
        (-100, []),
        (500, [-2.0]),
        (600, [0.5] * 9),
        (601, [2.0**20] * 6),
    ]
    invalid_rows = [
        (700, None),
        (800, [1.0, None]),
        (900, [math.nan]),
        (1000, [-math.inf]),
        (None, [9.0] * 6),
    ]
    vectors_df = quantise(
        table(
            spark,
            "embeddings",
            valid_rows + invalid_rows,
            extra=["vector", "score", "query_id"],
        )
    )
    matches_df = search(
        build_index(vectors_df, block_rows=70),
        vectors_df.filter("vec_id % 100 = 0"),
        queries_per_tile=3,
    )

    quantised_rows = [
        (vec_id, tuple(math.floor(1024 * value) for value in vector))
        for vec_id, vector in valid_rows
    ]
    expected = [
        (query_id, rank, *match)
        for query_id, query in set(quantised_rows)
        if query_id % 100 == 0
        for rank, match in enumerate(
            brute_force_top_k(query_id, query, quantised_rows, 10), start=1
        )
    ]
    assert sort_rows(matches_df.collect()) == sort_rows(expected)


def test_score_overflowing_long_is_null_but_keeps_its_rank(spark):
    vectors_df = quantise(
        table(spark, "embeddings", [(0, [1.0]), (1, [2.0]), (2, [1e30])])
    )
    matches_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 0"))
    assert sort_rows(matches_df.collect()) == [(0, 1, 2, None), (0, 2, 1, 2 * 1024**2)]


def test_search_handles_empty_input(spark):
    vectors_df = quantise(table(spark, "embeddings", []))
    assert search(build_index(vectors_df), vectors_df).isEmpty()
