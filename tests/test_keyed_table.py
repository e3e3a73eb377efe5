"""Tests for KeyedTable: incremental upserts, merges, idempotency and failure recovery."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from grantbook.sources import filesystem, keyed_table
from grantbook.sources.keyed_table import KeyedTable
from tests.support import (
    frame,
    get_physical_plan,
    shuffled_rows,
    stopped_at,
    to_sorted_tuples,
    write_a_fragment,
)

COUNTS_SCHEMA = {"key": "bigint", "hits": "bigint"}


def list_data_files(table_dir: Path) -> set[str]:
    return set(map(str, table_dir.rglob("*.parquet")))


def add_hits(stored, changes):
    return (
        stored.union(changes)
        .groupBy("key")
        .agg(F.sum("hits").alias("hits"))
        .filter("hits != 0")
    )


@pytest.fixture(params=[True, False], ids=["key ranges", "no key ranges"])
def counts(spark, tmp_path, request):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["key"],
        most_segments=2,
        key_ranges=request.param,
    )
    table.replace(frame(spark, COUNTS_SCHEMA, [(key, 1) for key in range(20)]))
    return table


def test_small_upserts_avoid_full_rewrite_and_lookups_push_down_filters(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], most_segments=2)
    table.replace(
        spark.range(50_000).select(col("id").alias("key"), lit(1).alias("hits"))
    )
    initial_files = list_data_files(tmp_path)
    for key in (4, 5, 4):
        table.upsert(frame(spark, COUNTS_SCHEMA, [(key, 9)]))
    assert initial_files < list_data_files(tmp_path)
    assert spark.read.parquet(*list_data_files(tmp_path) - initial_files).count() < 10
    assert table.read().agg(count("*"), F.sum("hits")).first() == (50_000, 50_016)
    for key_count, pushed_filter in {
        2: "In(key, [",
        1000: "LessThanOrEqual(key,999)",
    }.items():
        matched_df = table.rows_of(spark.range(key_count).toDF("key"))
        assert pushed_filter in get_physical_plan(matched_df)
        assert matched_df.count() == key_count


def test_writes_sorted_files_without_shuffle_when_key_ranges_disabled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], key_ranges=False)
    with shuffled_rows(spark) as shuffle_row_counts:
        table.replace(
            spark.range(1000, numPartitions=3).select(
                (col("id") * 7 % 1000).alias("key")
            )
        )
    assert not shuffle_row_counts
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in list_data_files(tmp_path)
    ]
    assert len(keys_per_file) == 3 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert to_sorted_tuples(
        table.rows_of(spark.range(998, 1002).toDF("key")), "key"
    ) == [(998,), (999,)]


def test_read_shuffles_only_keys_of_latest_segment(spark, as_if_large, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.replace(frame(spark, COUNTS_SCHEMA, [(None, 1), (1, 1), (2, 1), (2, 1)]))
    table.upsert(frame(spark, COUNTS_SCHEMA, [(None, 5), (1, None)] * 500))
    with shuffled_rows(spark) as shuffle_row_counts:
        assert (
            to_sorted_tuples(table.read())
            == [(None, 5)] * 500 + [(1, None)] * 500 + [(2, 1)] * 2
        )
    assert sum(shuffle_row_counts) < 100


def test_merge_inserts_updates_and_deletes_keys_across_compactions(
    spark, counts, tmp_path
):
    rng, expected = Random(1), dict.fromkeys(range(20), 1)
    for _ in range(5):
        changes = [
            (key, rng.choice([1, -expected.get(key, 1)]))
            for key in [None, *rng.sample(range(25), 12)]
        ]
        counts.merge(frame(spark, COUNTS_SCHEMA, changes), add_hits)
        updated_counts = expected | {
            key: expected.get(key, 0) + hits for key, hits in changes
        }
        expected = {key: hits for key, hits in updated_counts.items() if hits}
    assert sorted(to_sorted_tuples(counts.read()), key=repr) == sorted(
        expected.items(), key=repr
    )
    assert len(list(tmp_path.glob("segment-*"))) <= 5


@pytest.mark.parametrize(
    "stop",
    [
        (keyed_table, "write_table", write_a_fragment),
        (filesystem, "touch"),
        (filesystem, "touch", filesystem.touch),
    ],
    ids=["while writing", "before the log entry", "after the log entry"],
)
def test_named_merge_is_applied_exactly_once_after_failure(spark, counts, stop):
    changes_df = frame(spark, COUNTS_SCHEMA, [(3, 5), (77, 1)])
    with stopped_at(*stop):
        counts.merge(changes_df, add_hits, "first")
    for merge_name in ("first", "second", "first"):
        counts.merge(changes_df, add_hits, merge_name)
    assert dict(to_sorted_tuples(counts.read())) == {
        **dict.fromkeys(range(20), 1),
        3: 11,
        77: 2,
    }


def test_failed_initial_merge_is_resumed_by_another_job(spark, tmp_path):
    changes_df = frame(spark, COUNTS_SCHEMA, [(3, 5)])
    with stopped_at(filesystem, "touch"):
        KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"]).merge(
            changes_df, add_hits, "first"
        )
    reopened_table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    reopened_table.merge(changes_df, add_hits, "first")
    assert to_sorted_tuples(reopened_table.read()) == [(3, 5)]
