"""Tests that scratch tables are cleaned up when their scope exits and that other data is preserved."""

from __future__ import annotations

import pytest

from grantbook.session import run_concurrently
from grantbook.sources import filesystem
from grantbook.workspace import (
    new_folder_path,
    passing_scratch,
    materialize_job_result,
    write_scratch_table,
)


def is_materialized(df):
    return filesystem.exists(df.sparkSession, df.inputFiles()[0])


def test_scope_deletes_only_its_own_scratch_tables(spark):
    outer_df = write_scratch_table(spark.range(3), "earlier")
    with passing_scratch():
        scoped_df = write_scratch_table(outer_df, "own")
        threaded_df = run_concurrently(
            spark, {"job": lambda: write_scratch_table(scoped_df, "threaded")}
        )["job"]
        output_path = new_folder_path(spark, "output")
        threaded_df.write.parquet(output_path)
    assert [is_materialized(df) for df in (outer_df, scoped_df, threaded_df)] == [
        True,
        False,
        False,
    ]
    assert spark.read.parquet(output_path).count() == 3


def test_job_result_outlives_intermediate_tables_until_outer_scope_exits(spark):
    intermediate_dfs = []

    def job():
        intermediate_dfs.append(write_scratch_table(spark.range(5), "step"))
        return intermediate_dfs[0].filter("id > 2")

    with passing_scratch():
        result_df = materialize_job_result(spark, job, "result")
        assert not is_materialized(intermediate_dfs[0])
        assert sorted(row.id for row in result_df.collect()) == [3, 4]
    assert not is_materialized(result_df)


def test_failed_scope_retains_scratch_tables_for_debugging(spark):
    with pytest.raises(RuntimeError, match="stopped"), passing_scratch():
        scratch_df = write_scratch_table(spark.range(2), "step")
        raise RuntimeError("stopped")
    assert scratch_df.count() == 2
