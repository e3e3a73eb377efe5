"""Test commune and beneficiary sheets, the national ledger, build comparison and named warehouse queries."""

from __future__ import annotations

from operator import itemgetter

from grantbook.feeds.queries import build_national_ledger
from grantbook.plain_sql import statement
from grantbook.plans.queries import query_built_warehouse
from grantbook.plans.review import REVIEW_QUERIES
from grantbook.quality.builds import compare_ledgers
from grantbook.quality.queries import compare_ledger_builds
from grantbook.reports.queries import beneficiary_sheet, commune_sheet
from grantbook.schemas import INPUT_TABLE_SCHEMAS
from grantbook.sources.tables import read_ledger
from tests.support import (
    assert_same_rows,
    entries,
    make_ledger_df,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
    write_tables,
)


def test_commune_sheet_matches_reports_computed_for_all_communes(spark, awkward_dir):
    report_names = (
        "commune_cards",
        "commune_kpis",
        "commune_detail_lists",
        "commune_recent_projects",
        "benchmark_position",
    )
    cards, kpis, details, projects, positions = (
        run_reference_sql(awkward_dir, name) for name in report_names
    )

    def get_commune_rows(rows, code, sort_col, *excluded_cols):
        commune_rows = sorted(
            (row for row in rows if row["commune_code"] == code),
            key=itemgetter(sort_col),
        )
        return [
            {name: row[name] for name in row.keys() - {"commune_code", *excluded_cols}}
            for row in commune_rows
        ]

    expected = [
        {name: value for name, value in card.items() if name != "rank_no"}
        | get_commune_rows(details, code, "commune_code")[0]
        | {
            "amount_per_inhabitant": get_commune_rows(kpis, code, "commune_code")[0][
                "amount_per_inhabitant"
            ],
            "recent_projects": get_commune_rows(projects, code, "list_pos", "list_pos"),
            "benchmark": get_commune_rows(positions, code, "scheme", "department"),
        }
        for card in cards
        if (code := card["commune_code"]) in ("13055", "13042")
    ]
    assert len(expected) >= 2
    assert_same_rows(
        commune_sheet(spark, awkward_dir, ["13055", "13042", "13055", "99999", None]),
        expected,
    )


def test_beneficiary_sheet_has_no_row_limit_and_resolves_commune_names_from_full_ledger(
    spark, tmp_path
):
    target_rows = [
        {
            "beneficiary_name": " A ",
            "commune_code": f"13{n:03}",
            "amount": n,
            "title": f"p{n}",
        }
        for n in range(40)
    ]
    other_rows = [
        {"beneficiary_name": name, "commune_code": "13039"}
        for name in ("Ville", "Ville", "a", " ")
    ]
    data_dir = write_tables(tmp_path, funding_ledger=entries(*target_rows, *other_rows))
    sheet = beneficiary_sheet(
        spark, data_dir, ["A ", "A", "", None, "unknown"]
    ).collect()
    lines = {
        (row.sheet_section, row.list_pos): [
            value for value in row[3:] if value is not None
        ]
        for row in sheet
    }
    assert [row.beneficiary_name for row in sheet] == ["A"] * 82
    assert lines["total", 1] == ["", 2023, 2023, 40, 780]
    assert lines["scheme", 1] == ["DSIL", 40, 780]
    assert (lines["commune", 1], lines["commune", 40]) == (
        ["13039", "Ville", 1, 39],
        ["13000", "A", 1, 0],
    )
    assert [lines["project", 40 - n] for n in range(40)] == [
        [f"13{n:03}", "DSIL", 2023, f"p{n}", n] for n in range(40)
    ]


def test_national_ledger_includes_all_departments_and_reassigns_agency_awards(
    spark, tmp_path
):
    grant = {
        "exercice": "2020",
        "dispositif": "DSIL",
        "beneficiaire_dep": "75",
        "subvention": "1",
    }
    application = {"nom_region": "Bretagne", "montant_engage": "2"}
    feeds = {
        "investment_grants": [
            {**grant, "beneficiaire_code_insee": code}
            for code in ("75056", "13201", " ", None)
        ],
        "green_fund_2023": [
            {**application, "code_commune": code} for code in ("35238", "NULL", None)
        ],
        "agency_aids": [
            {"id_beneficiaire": beneficiary_id, "montant": "4"}
            for beneficiary_id in ("211300421", "212000046", "2113")
        ],
    }
    data_dir = write_tables(tmp_path, **dict.fromkeys(INPUT_TABLE_SCHEMAS, ()) | feeds)
    codes = [
        code
        for code, in to_sorted_tuples(
            build_national_ledger(spark, data_dir), "commune_code"
        )
    ]
    assert codes == ["13042", "13055", "20004", "35238", "75056"]
    assert to_sorted_tuples(compare_ledger_builds(spark, data_dir))[:3] == [
        ("13004", "ADEME", 0, 1, 0, 4, 0),
        ("13042", "ADEME", 0, 0, 1, 0, 4),
        ("13055", "DGCL", 1, 0, 0, 0, 0),
    ]


def test_ledger_comparison_counts_each_duplicate_row(spark):
    duplicate_row = {"amount": 10, "title": "copied"}
    nan_row = {"rate": float("nan")}
    old_df = make_ledger_df(
        spark,
        duplicate_row,
        duplicate_row,
        duplicate_row,
        nan_row,
        {"rate": 0.0},
        {"amount": 1, "title": None},
    )
    new_df = make_ledger_df(
        spark,
        {"rate": -0.0},
        nan_row,
        duplicate_row,
        {"amount": 1, "title": ""},
        {"amount": None},
    )
    assert to_sorted_tuples(compare_ledgers(old_df, new_df)) == [
        ("13055", "DGCL", 3, 3, 2, 21, 1)
    ]


def test_named_queries_run_on_warehouse_tables_only(spark, awkward_dir, tmp_path):
    summary = {
        row.query_name: row
        for row in query_built_warehouse(spark, awkward_dir, str(tmp_path)).collect()
    }
    assert set(summary) == {spec.query for spec in REVIEW_QUERIES}
    for spec in (spec for spec in REVIEW_QUERIES if not spec.parameters):
        ledger_sql = f"SELECT row_number() OVER () AS entry_id, * FROM ({statement('build_ledger')})"
        rows = run_sql(
            awkward_dir,
            f"WITH funding_ledger AS ({ledger_sql}) FROM ({statement(spec.query)})",
        )
        total_amount = sum(row[spec.money] or 0 for row in rows) if spec.money else None
        assert summary[spec.query] == (spec.query, len(rows), total_amount)
    entry_ids = to_sorted_tuples(read_ledger(spark, str(tmp_path)), "entry_id")
    assert len(set(entry_ids) - {(None,)}) == len(
        run_reference_sql(awkward_dir, "build_ledger")
    )
