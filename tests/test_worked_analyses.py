"""Tests for analyses and audits on small synthetic tables with hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import unhex

from grantbook.analysis import queries as analysis
from grantbook.quality.entries import find_duplicate_entries
from grantbook.quality.queries import amount_outliers, override_effects
from grantbook.schemas import LEDGER_SCHEMA
from tests.support import entries, make_ledger_df, to_sorted_tuples, write_tables


def rows_of(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def history_dir(tmp_path):
    grants = rows_of(
        "commune_code fiscal_year scheme amount",
        ("13001", 2019, "DETR", 100),
        ("13001", 2020, "DSIL", 20),
        ("13001", 2020, "DSIL", None),
        ("13001", 2023, "DSIL", 3),
        ("04002", 2020, "DSIL", 7),
    )
    return write_tables(tmp_path, funding_ledger=entries(*grants))


def test_prior_funding_counts_only_earlier_years(spark, history_dir):
    result_df = analysis.prior_funding_history(spark, history_dir).drop(
        "commune_code", "fiscal_year", "scheme"
    )
    assert to_sorted_tuples(result_df) == [
        (1, 0, 0, 0, 0, None),
        (2, 1, 100, 100, 100, 2019),
        (3, 1, 100, 100, 100, 2019),
        (4, 3, 120, 100, 20, 2020),
        (5, 0, 0, 0, 0, None),
    ]


def test_yearly_trend_fills_gaps_and_resets_streak(spark, history_dir):
    actual = to_sorted_tuples(analysis.commune_yearly_trend(spark, history_dir))
    assert actual[:2] == [
        ("04002", 2019, 0, 0, None, 0, 0),
        ("04002", 2020, 1, 7, 7, 7, 1),
    ]
    assert actual[5:] == [
        ("13001", 2019, 1, 100, None, 100, 1),
        ("13001", 2020, 2, 20, -80, 120, 2),
        ("13001", 2021, 0, 0, -20, 120, 0),
        ("13001", 2022, 0, 0, 0, 120, 0),
        ("13001", 2023, 1, 3, 3, 123, 1),
    ]


def test_subtotals_have_exact_medians_and_distinct_counts(spark, history_dir):
    subtotals = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(analysis.funding_subtotals(spark, history_dir))
    }
    assert len(subtotals) == 1 + 2 + 2 + 3 + 3 + 4 + 3 + 4
    assert subtotals[None, None, None] == (5, 2, 130, 13.5)
    assert subtotals["13", None, None] == (4, 1, 123, 20)
    assert subtotals[None, "DSIL", None] == (4, 2, 30, 7)
    assert subtotals["13", "DSIL", 2020] == (2, 1, 20, 20)


def test_amount_outliers_use_log_scale_iqr_fences(spark, tmp_path):
    # Q1 is 100 and Q3 is 400, so the log-scale IQR fences lie a factor of 4 ** 1.5 = 8 beyond them.
    amounts = [12, 13, 100, 200, 200, 200, 400, 3199, 3201, 0, -5, None]
    data_dir = write_tables(
        tmp_path, funding_ledger=entries(*({"amount": amount} for amount in amounts))
    )
    fences = pytest.approx(12.5), pytest.approx(3200)
    actual = to_sorted_tuples(
        amount_outliers(spark, data_dir), "amount", "side", "low_fence", "high_fence"
    )
    assert actual == [(12, "low", *fences), (3201, "high", *fences)]


def test_peer_rank_handles_ties_and_includes_unfunded_communes(spark, tmp_path):
    communes = [
        ("13001", "1", "10"),
        ("13002", "1", "20"),
        ("13003", "1", "10"),
        ("13004", "1", "10"),
    ]
    communes += [("13005", "2", "50"), ("13006", "", "10")]
    finance = rows_of(
        "com_code tranche_population ptot exer",
        *((*commune, "2024") for commune in communes),
    )
    grants = rows_of(
        "commune_code amount",
        ("13001", 100),
        ("13002", 150),
        ("13002", 50),
        ("13003", 40),
        ("13006", 9),
    )
    data_dir = write_tables(
        tmp_path, funding_ledger=entries(*grants), commune_finance=finance
    )
    assert to_sorted_tuples(analysis.size_band_peer_rank(spark, data_dir)) == [
        ("13001", "1", 10, 7, 4, 1),
        ("13002", "1", 10, 7, 4, 1),
        ("13003", "1", 4, 7, 4, 3),
        ("13004", "1", 0, 7, 4, 4),
        ("13005", "2", 0, 0, 1, 1),
    ]


def test_scheme_overlap_counts_distinct_beneficiaries_per_year(spark, tmp_path):
    ids_by_scheme = {
        "DETR": ["a", "a", " b", "c", ""],
        "DSIL": ["b ", "d", "", None],
        "DPV": ["e"],
    }
    grants = [
        {"scheme": scheme, "beneficiary_id": raw_id}
        for scheme in ids_by_scheme
        for raw_id in ids_by_scheme[scheme]
    ]
    grants.append({"scheme": "DSIL", "beneficiary_id": "a", "fiscal_year": 2024})
    data_dir = write_tables(tmp_path, funding_ledger=entries(*grants))
    assert to_sorted_tuples(analysis.scheme_overlap(spark, data_dir)) == [
        (2023, "DETR", "DSIL", 1, 3, 2, 0.25)
    ]


def test_override_effects_count_each_row_under_first_matching_effect(spark, tmp_path):
    applications = rows_of(
        "numero_dossier_ds code_departement code_commune",
        ("a", "75", "NULL"),
        (" a", "04", "nan"),
        ("a", "04", None),
        ("a", "04", "04070"),
        ("a", "04", "04071"),
        ("b", "13", ""),
    )
    overrides = rows_of(
        "numero_dossier layer code_commune",
        ("a", 1, "4070"),
        ("b", 1, "75056"),
        ("c", 1, "13001"),
    )
    data_dir = write_tables(
        tmp_path,
        green_fund_2023=applications,
        green_fund_2024=[],
        location_overrides=overrides,
    )
    assert to_sorted_tuples(override_effects(spark, data_dir)) == [
        ("a", "4070", 5, 1, 0, 2, 1, 1),
        ("b", "75056", 1, 0, 1, 0, 0, 0),
        ("c", "13001", 0, 0, 0, 0, 0, 0),
    ]


def test_entries_differing_in_any_column_are_not_duplicates(spark):
    null_row = dict.fromkeys(LEDGER_SCHEMA)
    values = {
        name: ("", " ", "null", "a", "A") if dtype == "string" else (0, 1)
        for name, dtype in LEDGER_SCHEMA.items()
    }
    distinct_rows = [
        {**null_row, name: value} for name in LEDGER_SCHEMA for value in values[name]
    ]
    assert to_sorted_tuples(
        find_duplicate_entries(
            make_ledger_df(spark, null_row, null_row, *distinct_rows)
        )
    ) == [(1, 2, 2, None, None, None, 0)]


def test_duplicate_detection_handles_float_edge_cases_and_duplicate_or_null_ids(spark):
    grants = rows_of(
        "entry_id rate amount",
        *((1, 0.0, 5), (2, -0.0, 5), (None, 0.0, 5)),
        *((3, float("nan"), None), (3, float("nan"), None)),
        *((4, 0.3, 7), (5, 0.1 + 0.2, 7), (6, float("inf"), 7), (7, float("-inf"), 7)),
    )
    duplicates_df = find_duplicate_entries(make_ledger_df(spark, *grants))
    assert to_sorted_tuples(
        duplicates_df, "first_entry_id", "last_entry_id", "copies", "surplus_amount"
    ) == [(1, 2, 3, 10), (3, 3, 2, 0)]


def test_duplicate_detection_compares_invalid_utf8_titles_bytewise(spark):
    # Synthetic titles in hex: two accented Latin-1 letters, and the U+FFFD replacement character decoders substitute for them.
    ledger_df = make_ledger_df(
        spark, *rows_of("title", ("E9",), ("E8",), ("E9",), ("EFBFBD",))
    )
    duplicates_df = find_duplicate_entries(
        ledger_df.withColumn("title", unhex("title").cast("string"))
    )
    assert to_sorted_tuples(
        duplicates_df, "first_entry_id", "last_entry_id", "copies"
    ) == [(1, 3, 2)]
