"""Tests for source mixing: sampling rates and sampled output are checked against hand-computed targets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from grantbook.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import table
from tests.support import get_physical_plan


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"Z": 10, "a": 70, "b": 500, "é": 0, None: 420}
    docs_df = table(
        spark,
        "documents",
        [(1, "", None, source, size) for source, size in sizes.items()],
    )
    rates_df = compute_sampling_rates(
        docs_df, col("n_chars"), round_robin_weights([5, 2, 1])
    )
    # The weights are 5, 2, 1, 5 and 2. Z, a and é hit their caps; the remaining 760 is split 1:2 between b and null.
    expected = {"Z": 30, "a": 210, "b": 760 / 3, "é": 0, None: 1520 / 3}
    assert {row.source: row.target for row in rates_df.collect()} == pytest.approx(
        expected
    )


def test_rates_are_capped_when_budget_exceeds_total_capacity(spark):
    docs_df = table(
        spark,
        "documents",
        [(1, "", None, "a", 7), (2, "", None, "b", 1), (3, "", None, "unwanted", 9)],
    )
    rates_df = compute_sampling_rates(
        docs_df, col("n_chars"), weights_by_name({"a": 1, "b": 1}), budget_share=10
    )
    assert {row.source: row.rate for row in rates_df.collect()} == {
        "a": 3,
        "b": 3,
        "unwanted": 0,
    }


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark, as_if_large):
    rows = [
        (doc_id, "one\ttwo\u00a0words ", None, "large" if doc_id % 4 else None)
        for doc_id in range(4000)
    ]
    edge_case_rows = [
        (None, None, None, None),
        (5000, "", None, None),
        (5000, "", None, None),
        (5001, " " * 10**6, None, None),
    ]
    docs_df = table(
        spark,
        "documents",
        rows + edge_case_rows,
        extra=["RATE", "copies", "_key", "_salt", "a.b"],
    )
    mixed_df = mix_sources(docs_df, weights_by_name({"large": 2}, default=3))
    actual = mixed_df.collect()
    copy_counts = Counter(row.doc_id for row in actual)
    assert {row.source: row.rate for row in actual} == pytest.approx(
        {"large": 1.6 / 3, None: 2.4}
    )
    assert {copy_counts[doc_id] for doc_id in range(0, 4000, 4)} | {
        copy_counts[None],
        copy_counts[5000] / 2,
    } == {2, 3}
    assert Counter(row.source for row in actual) == pytest.approx(
        {"large": 1600, None: 2400}, rel=0.05
    )
    assert all(
        1 <= row.copy_no <= row.copies and row._key == row._salt == row["a.b"] == "mine"
        for row in actual
    )
    repartitioned_mix_df = mix_sources(
        docs_df.repartition(5), weights_by_name({"large": 2}, default=3)
    )
    assert (
        Counter(row.doc_id for row in repartitioned_mix_df.select("doc_id").collect())
        == copy_counts
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(
        table(spark, "documents", []), round_robin_weights([1])
    ).isEmpty()
