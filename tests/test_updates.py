"""Tests for incremental table updates: idempotency and recovery from interrupted writes."""

from __future__ import annotations

import gzip
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from grantbook.feeds.ledger import read_green_fund, read_override_layers
from grantbook.plans import ingest, refresh
from grantbook.plans.green_fund_updates import ApplicationRegister, LocatedGrantStore
from grantbook.plans.ingest import RawStore
from grantbook.plans.refresh import StoredLedger, build_refresh_report
from grantbook.schemas import LANDED_LINES_SCHEMA
from grantbook.sources import keyed_table, merging
from grantbook.sources.tables import replace_partitions, write_table
from tests.support import (
    assert_same_rows,
    frame,
    landed,
    make_ledger_df,
    get_physical_plan,
    shuffled_rows,
    run_reference_sql,
    stopped_at,
    to_sorted_tuples,
    write_a_fragment,
    write_tables,
)


def replace_with_a_fragment(rows, path, partition_by):
    """Simulate an interrupted partition overwrite: old rows are deleted and only one new row is written."""
    replace_partitions(rows.limit(1), path, partition_by)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.glob("*=*/**/*.parquet"))


def test_merging_late_overrides_matches_full_load(spark, awkward_dir, tmp_path):
    aligned_df = read_green_fund(spark, awkward_dir)
    overrides_df = read_override_layers(spark, awkward_dir)
    store = LocatedGrantStore(spark, str(tmp_path))
    existing_df = overrides_df.filter("layer = 2023")
    late_df = overrides_df.filter("layer != 2023")
    store.load(aligned_df, existing_df)
    with stopped_at(keyed_table, "write_table", write_a_fragment):
        store.merge_overrides(aligned_df, existing_df, late_df)
    for _ in range(2):
        store.merge_overrides(aligned_df, existing_df, late_df)
        assert_same_rows(
            store.table.read().drop("application_no"),
            run_reference_sql(awkward_dir, "load_green_fund_feed"),
        )
    assert store.merge_overrides(aligned_df, overrides_df, late_df).isEmpty()


def test_merge_edition_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        read_green_fund(spark, awkward_dir, [year]) for year in (2023, 2024)
    )
    register = ApplicationRegister(spark, str(tmp_path))
    register.merge_edition(first_df)
    with stopped_at(keyed_table, "write_table", write_a_fragment):
        register.merge_edition(second_df)
    for edition_df in (second_df, first_df, second_df):
        register.merge_edition(edition_df)
        assert_same_rows(
            register.table.read(),
            run_reference_sql(awkward_dir, "upsert_green_fund_applications"),
        )


def make_yearly_editions(spark, directory, rows_2023, rows_2024):
    """Yield Green Fund DataFrames for 2023 and 2024, built from (application number, amount) pairs."""
    for year, rows in {2023: rows_2023, 2024: rows_2024}.items():
        records = [
            {"numero_dossier_ds": application_no, "montant_engage": amount}
            for application_no, amount in rows
        ]
        yield read_green_fund(
            spark, write_tables(directory, **{f"green_fund_{year}": records}), [year]
        )


@pytest.fixture
def editions(spark, tmp_path):
    """Return two editions of 700 and 1,000 applications, with 100 applications in common."""
    rows_2023, rows_2024 = (
        [(str(key), "1") for key in keys] for keys in (range(700), range(600, 1600))
    )
    return list(make_yearly_editions(spark, tmp_path, rows_2023, rows_2024))


def test_initial_merge_shuffles_once(spark, editions, tmp_path):
    with shuffled_rows(spark) as shuffle_row_counts:
        ApplicationRegister(spark, str(tmp_path / "register")).merge_edition(
            editions[0]
        )
    assert shuffle_row_counts.count(700) == 1


def test_incremental_merge_aggregates_and_joins_in_one_shuffle(
    spark, editions, tmp_path
):
    register = ApplicationRegister(spark, str(tmp_path / "register"))
    register.merge_edition(editions[0])
    with patch.object(
        keyed_table, "checkpoint", wraps=keyed_table.checkpoint
    ) as checkpoint_spy:
        register.merge_edition(editions[1])
    plans = "".join(
        get_physical_plan(call.args[0].select("*"))
        for call in checkpoint_spy.call_args_list
    )
    assert len(re.findall(r"\) Exchange\nInput.*\b(max|new)#", plans)) == 1
    assert "partial_max" in plans


def test_merge_edition_writes_one_row_per_application(spark, editions, tmp_path):
    register = ApplicationRegister(spark, str(tmp_path / "register"))
    for edition_df in editions:
        register.merge_edition(edition_df)
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("register/segment-*"))).count()
        == 700 + 1000
    )
    assert register.table.read().count() == 1600


def test_merge_edition_handles_missing_and_duplicate_keys(spark, as_if_large, tmp_path):
    rows_2023 = [
        (None, "1"),
        (" ", "1"),
        ("a", "5"),
        (" a", "7"),
        ("a", None),
        ("b", "2"),
        ("b", "2"),
    ]
    rows_2024 = [
        (None, "1"),
        ("", "1"),
        ("a", None),
        ("a", None),
        ("c", "-3"),
        ("c", None),
    ]
    register = ApplicationRegister(spark, str(tmp_path / "register"))
    for edition_df in make_yearly_editions(spark, tmp_path, rows_2023, rows_2024):
        register.merge_edition(edition_df.limit(0))
        register.merge_edition(edition_df)
    assert to_sorted_tuples(register.table.read()) == [
        ("a", 2023, 2024, "", "", None, 7),
        ("b", 2023, 2023, "", "", 2, None),
        ("c", 2024, 2024, "", "", -3, None),
    ]


def append_one_row(ledger, staged):
    staged.limit(1).write.mode("append").partitionBy(
        "source_feed", "fiscal_year"
    ).parquet(ledger.path)


@pytest.mark.parametrize(
    "stop",
    [
        (refresh, "write_table", lambda rows, path: write_table(rows.limit(0), path)),
        (merging, "write_table"),
        (StoredLedger, "_append_missing", append_one_row),
    ],
    ids=[
        "while replacing the year",
        "before the late rows",
        "between two equal late rows",
    ],
)
def test_refresh_recovers_from_each_failure_point(spark, tmp_path, stop):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.replace(
        make_ledger_df(
            spark,
            {"title": "known", "rate": float("nan")},
            {"title": "other source", "fiscal_year": 2024, "source_feed": ""},
            {"title": "withdrawn", "fiscal_year": 2024},
        )
    )
    unaffected_files = {
        path
        for path in list_data_files(tmp_path)
        if "DGCL/fiscal_year=2024" not in path.as_posix()
    }
    late_row = {"title": "late", "fiscal_year": 2019}
    current_row = {"title": "new", "fiscal_year": 2024}
    existing_row = {"title": "known", "rate": float("nan")}
    republished_df = make_ledger_df(
        spark, existing_row, late_row, late_row, current_row, current_row
    ).drop("entry_id")
    with stopped_at(*stop):
        StoredLedger(spark, str(tmp_path)).refresh_investment_year(republished_df, 2024)
    for _ in range(2):
        ledger.refresh_investment_year(republished_df, 2024)
        expected_titles = ["known", "other source", "late", "late", "new", "new"]
        assert to_sorted_tuples(ledger.read(), "entry_id", "title") == list(
            enumerate(expected_titles, start=1)
        )
    assert unaffected_files <= list_data_files(tmp_path)


def test_refresh_rejects_null_required_column_before_modifying_ledger(spark, tmp_path):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.replace(make_ledger_df(spark, {"title": "kept"}))
    with pytest.raises(Exception, match="required column scheme is null"):
        ledger.refresh_investment_year(
            make_ledger_df(spark, {"scheme": None}).drop("entry_id"), 2023
        )
    assert to_sorted_tuples(ledger.read(), "title") == [("kept",)]


def test_refresh_report_does_not_reconcile_when_row_is_lost(spark):
    before_df = make_ledger_df(spark, {})
    added_df = make_ledger_df(spark, {}, {})
    after_df = make_ledger_df(spark, {})
    assert to_sorted_tuples(
        build_refresh_report(before_df, added_df, after_df, 2023)
    ) == [("DGCL", 2023, 1, 1, 2, 1, 0)]


def test_ingest_recovers_from_interrupted_reload(spark, tmp_path):
    lines = landed(
        {
            "agency_2026_1.csv": "objet\n\nx",
            "zoning_2025_2.csv": "a\nb",
            "finance_2024_3.csv": "a\nb",
        }
    )
    lines_df = frame(spark, LANDED_LINES_SCHEMA, lines)
    store = RawStore(spark, str(tmp_path))
    assert [
        store.ingest(lines_df, stop_after=1),
        store.ingest(lines_df),
        store.ingest(lines_df),
    ] == [1, 2, 0]
    with stopped_at(ingest, "replace_partitions", replace_with_a_fragment):
        store.ingest(lines_df, force=True)
    with pytest.raises(RuntimeError, match="is incomplete"):
        store.lines()
    assert store.ingest(lines_df) == 2
    assert_same_rows(store.lines(), lines)
    assert to_sorted_tuples(store.inventory(), "feed", "completed_loads") == [
        ("agency", 2),
        ("finance", 1),
        ("zoning", 2),
    ]


def test_ingest_reads_only_pending_files(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    store = RawStore(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    (landing_dir / "agency_2026_1.csv.gz").write_bytes(gzip.compress(b"objet\nx"))
    assert store.ingest_folder(str(landing_dir)) == 1
    (landing_dir / "agency_2026_1.csv.gz").write_text(
        "made-up bytes on which any read would fail"
    )
    (landing_dir / "agency_2026_2.csv").write_text("objet\ny")
    assert [store.ingest_folder(str(landing_dir)) for _ in range(2)] == [1, 0]
    assert to_sorted_tuples(
        store.lines().filter("line_no = 2"), "file_id", "line_text"
    ) == [(1, "x"), (2, "y")]
