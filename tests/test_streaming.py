"""Test that streaming jobs match the batch results regardless of arrival order or interruptions."""

from __future__ import annotations

from random import Random

import pytest

from grantbook.sources import filesystem
from grantbook.sources.keyed_table import KeyedTable
from grantbook.sources.tables import stream_table
from grantbook.streaming import queries
from grantbook.streaming.agency import build_monthly_awards_job
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    executed_scans,
    run_reference_sql,
    stopped_at,
    to_sorted_tuples,
    write_tables,
)

GREEN_FUND_TABLES = ["green_fund_2023", "green_fund_2024"]
STREAMED_TABLES = {
    queries.stream_ledger_ingest: [
        "investment_grants",
        *GREEN_FUND_TABLES,
        "agency_aids",
    ],
    queries.stream_commune_totals: ["funding_ledger"],
    queries.stream_multi_source_alerts: ["funding_ledger"],
    queries.stream_recent_projects: ["funding_ledger"],
    queries.stream_agency_monthly: ["agency_aids"],
    queries.stream_green_fund_relocation: [*GREEN_FUND_TABLES, "location_overrides"],
}


def write_in_three_batches(data_dir, streamed_tables):
    """Write the static tables, then append a random third of each streamed table before each yield."""
    tables = generate_edge_case_tables()
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in streamed_tables},
    )
    shuffled_tables = {
        name: Random(10).sample(tables[name], len(tables[name]))
        for name in streamed_tables
    }
    for batch_index in range(3):
        yield write_tables(
            data_dir,
            **{name: rows[batch_index::3] for name, rows in shuffled_tables.items()},
        )


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_each_restart_processes_new_data(spark, tmp_path, query):
    job_dir = str(tmp_path / "job")
    for data_dir in write_in_three_batches(tmp_path / "data", STREAMED_TABLES[query]):
        assert_same_rows(
            query(spark, data_dir, job_dir), run_reference_sql(data_dir, query.__name__)
        )
    assert_same_rows(
        query(spark, data_dir, job_dir), run_reference_sql(data_dir, query.__name__)
    )


@pytest.mark.parametrize(
    "query",
    [query for query in STREAMED_TABLES if query is not queries.stream_ledger_ingest],
)
def test_batch_replay_is_idempotent(spark, tmp_path, query):
    job_dir = str(tmp_path / "job")
    batches = write_in_three_batches(tmp_path / "data", STREAMED_TABLES[query])
    with stopped_at(filesystem, "touch"):
        query(spark, next(batches), job_dir)
    with stopped_at(KeyedTable, "upsert", after_running=KeyedTable.upsert):
        query(spark, next(batches), job_dir)
    data_dir = next(batches)
    assert_same_rows(
        query(spark, data_dir, job_dir), run_reference_sql(data_dir, query.__name__)
    )


def test_ledger_ingest_writes_replayed_batch_once(spark, awkward_dir, tmp_path):
    queries.stream_ledger_ingest(spark, awkward_dir, str(tmp_path))
    # Delete the commit log to simulate a crash just after the batch was written.
    for commit_file in (tmp_path / "progress" / "commits").iterdir():
        commit_file.unlink()
    replayed_df = queries.stream_ledger_ingest(spark, awkward_dir, str(tmp_path))
    assert_same_rows(replayed_df, run_reference_sql(awkward_dir, "build_ledger"))


def test_late_overrides_add_relocate_and_remove_rows(spark, tmp_path):
    def append_and_run(**new_rows_by_table):
        data_dir = write_tables(tmp_path / "data", **new_rows_by_table)
        return to_sorted_tuples(
            queries.stream_green_fund_relocation(spark, data_dir, str(tmp_path / "job"))
        )

    def make_application(application_no, code):
        return {
            "numero_dossier_ds": application_no,
            "code_departement": "13",
            "code_commune": code,
            "montant_engage": "10",
        }

    def make_overrides(layer, **codes):
        return [
            {"numero_dossier": application_no, "layer": layer, "code_commune": code}
            for application_no, code in codes.items()
        ]

    applications = [
        make_application("a", "NULL"),
        make_application("b", "13001"),
        make_application("c", "13002"),
    ]
    early_overrides = make_overrides(2023, d="13004")
    assert append_and_run(
        green_fund_2023=applications,
        green_fund_2024=[],
        location_overrides=early_overrides,
    ) == [
        ("13001", 1, 10),
        ("13002", 1, 10),
    ]
    assert append_and_run(
        location_overrides=make_overrides(2024, a="4070", b="4070", c="75056")
    ) == [("04070", 2, 20)]
    assert append_and_run(
        location_overrides=make_overrides(2023, a="13009"),
        green_fund_2024=[make_application("d", "")],
    ) == [
        ("04070", 2, 20),
        ("13004", 1, 10),
    ]


def test_late_override_reads_and_writes_only_affected_application(spark, tmp_path):
    base_application = {
        "code_departement": "13",
        "code_commune": "13001",
        "montant_engage": "10",
    }
    applications = [
        {**base_application, "numero_dossier_ds": f"a{number}"} for number in range(500)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        green_fund_2023=applications,
        green_fund_2024=[],
        location_overrides=[],
    )
    queries.stream_green_fund_relocation(spark, data_dir, str(tmp_path / "job"))
    state_dir = tmp_path / "job" / "applications"
    files_before = set(state_dir.rglob("*.parquet"))

    write_tables(
        tmp_path / "data",
        location_overrides=[
            {"numero_dossier": "a7", "layer": 1, "code_commune": "13002"}
        ],
    )
    with executed_scans(spark) as scans:
        totals_df = queries.stream_green_fund_relocation(
            spark, data_dir, str(tmp_path / "job")
        )
    assert to_sorted_tuples(totals_df) == [("13001", 499, 4990), ("13002", 1, 10)]
    assert {
        "EqualTo(application_no,a7)" in scan for scan in scans if str(state_dir) in scan
    } == {True}
    assert files_before < set(state_dir.rglob("*.parquet"))
    written_df = spark.read.parquet(
        *map(str, set(state_dir.rglob("*.parquet")) - files_before)
    )
    assert to_sorted_tuples(written_df, "application_no", "commune_code") == [
        ("a7", "13001"),
        ("a7", "13002"),
    ]


def test_running_stream_processes_new_files_in_micro_batches(spark, tmp_path):
    batches = write_in_three_batches(tmp_path / "data", ["agency_aids"])
    job = build_monthly_awards_job(
        stream_table(spark, next(batches), "agency_aids", batch_bytes=1),
        str(tmp_path / "job"),
    )
    streaming_query = job.start(processingTime="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        *_, data_dir = batches
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in streaming_query.recentProgress)
        == 3
    )
    assert_same_rows(job.read(), run_reference_sql(data_dir, "stream_agency_monthly"))
