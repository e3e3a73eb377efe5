"""Test query plan properties and session handling that only matter on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from grantbook.analysis.queries import prior_funding_history
from grantbook.feeds.ledger import FundingFeeds, build_ledger_rows
from grantbook.feeds.queries import load_green_fund_feed
from grantbook.operators import joins
from grantbook.plans.queries import export_result_sets, full_rebuild, publish_sql_views
from grantbook.plans.refresh import StoredLedger, filter_new_entries
from grantbook.quality.queries import repeated_ledger_entries
from grantbook.reports import queries
from grantbook.sources.queries import read_investment_files
from grantbook.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    new_folder_path,
    get_shared_folder,
)
from tests.support import (
    executed_scans,
    make_ledger_df,
    get_physical_plan,
    to_sorted_tuples,
)


def test_ledger_build_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        build_ledger_rows(FundingFeeds.from_tables(spark, sample_dir).assess())
    )
    assert not re.search("hashpartitioning|SinglePartition|Python", plan)


@pytest.mark.parametrize("query", [read_investment_files, prior_funding_history])
def test_small_lookup_join_does_not_shuffle_large_side(spark, sample_dir, query):
    assert "hashpartitioning" not in get_physical_plan(query(spark, sample_dir))


def test_each_line_is_split_only_once(spark, sample_dir):
    assert (
        get_physical_plan(read_investment_files(spark, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [queries.commune_recent_projects, queries.beneficiary_recent_projects]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize("query", [queries.lookup_commune, queries.filter_projects])
def test_commune_filter_is_pushed_down_to_every_ledger_scan(spark, sample_dir, query):
    scans = [
        node
        for node in get_physical_plan(query(spark, sample_dir)).split("\n\n")
        if "funding_ledger" in node
    ]
    assert scans
    assert all("EqualTo(commune_code," in scan for scan in scans)


@pytest.mark.parametrize(
    "query", [queries.commune_summary, queries.department_benchmark]
)
def test_modes_and_medians_do_not_buffer_groups_or_read_titles(
    spark, sample_dir, query
):
    assert not re.search(
        r"\b(partial_)?(mode|median|percentile)\(|title",
        get_physical_plan(query(spark, sample_dir)),
    )


def get_shuffle_input_columns(df):
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\nInput.*", get_physical_plan(df))


def test_duplicate_detection_uses_one_shuffle_without_names_or_titles(
    spark, awkward_dir
):
    duplicates_df = repeated_ledger_entries(spark, awkward_dir)
    (shuffle_columns,) = get_shuffle_input_columns(duplicates_df)
    assert not re.search("title|beneficiary", shuffle_columns)
    assert "partial_count" in get_physical_plan(
        duplicates_df
    ) and "Broadcast" not in get_physical_plan(duplicates_df)


def test_rebuild_scans_each_funding_feed_once(spark, awkward_dir):
    with executed_scans(spark) as scans:
        full_rebuild(spark, awkward_dir)
    for feed in (
        "investment_grants",
        "green_fund_2023",
        "green_fund_2024",
        "agency_aids",
    ):
        assert sum(f"{feed}.parquet" in scan for scan in scans) == 1


def test_export_scans_ledger_at_most_six_times_and_aggregates_finance_once(
    spark, awkward_dir
):
    with executed_scans(spark) as scans:
        export_result_sets(spark, awkward_dir)
    assert 0 < sum("funding_ledger.parquet" in scan for scan in scans) <= 6
    assert (
        sum("commune_finance.parquet" in scan and "com_code" in scan for scan in scans)
        == 1
    )


def test_benchmark_view_computes_medians_without_shuffling_ledger(
    spark, awkward_dir, as_if_large
):
    publish_sql_views(spark, awkward_dir)
    band_joins = re.findall(
        r"\) (\w+Join)\nLeft keys.*band#",
        get_physical_plan(spark.table("department_benchmark")),
    )
    assert band_joins == ["BroadcastHashJoin"]


def test_applications_are_filtered_before_override_join_shuffle(
    spark, sample_dir, as_if_large
):
    before_shuffle, _, after_shuffle = get_physical_plan(
        load_green_fund_feed(spark, sample_dir)
    ).partition(") Exchange")
    conditions = " ".join(
        node for node in before_shuffle.split("\n\n") if ") Filter" in node
    )
    assert (
        "green_fund_2024.parquet" in before_shuffle and "SortMergeJoin" in after_shuffle
    )
    assert "Provence" in conditions and "> 0.00" in conditions


def test_refresh_prunes_year_partitions_and_does_not_shuffle_stored_titles(
    spark, as_if_large, tmp_path
):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.replace(make_ledger_df(spark, {"fiscal_year": 2019}, {"fiscal_year": 2020}))
    late_df = make_ledger_df(spark, {"fiscal_year": 2019}).drop("entry_id")
    with executed_scans(spark) as scans, patch.object(
        joins, "checkpoint", wraps=joins.checkpoint
    ) as checkpoint_spy:
        assert filter_new_entries(late_df, ledger.read()).isEmpty()
    assert {bool(re.search("PartitionFilters.*= 2019", scan)) for scan in scans} == {
        True
    }
    ledger_dfs = [
        call.args[0]
        for call in checkpoint_spy.call_args_list
        if str(tmp_path) in get_physical_plan(call.args[0])
    ]
    assert {
        "title" in columns
        for df in ledger_dfs
        for columns in get_shuffle_input_columns(df)
    } == {False}


def test_checkpoint_is_readable_after_releasing_shuffles(spark):
    counts_df = spark.range(100).groupBy(col("id") % 4).count()
    assert to_sorted_tuples(checkpoint(counts_df, release_shuffles=True)) == [
        (remainder, 25) for remainder in range(4)
    ]


def mock_cluster_session(conf):
    """Return a mock cluster session, since Spark fixes a real session's checkpoint directory at startup."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_new_folder_path_uses_configured_shared_folder():
    assert new_folder_path(
        mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")


def test_cluster_without_shared_folder_raises_error():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))
