"""Tests on small ledgers and feeds with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from grantbook.analysis.schemes import compute_concentration
from grantbook.feeds.ledger import FundingFeeds, build_ledger_rows, assign_entry_ids
from grantbook.quality.queries import drop_audit
from grantbook.reports import beneficiaries, communes, totals, views
from grantbook.reports.queries import commune_cards
from grantbook.reports.search import ProjectFilter, filter_projects
from grantbook.rules import SPLIT_CODE_SLICES, Rules
from grantbook.schemas import INPUT_TABLE_SCHEMAS
from tests.support import (
    entries,
    make_ledger_df,
    run_reference_sql,
    to_sorted_tuples,
    write_tables,
)

COLUMNS = "commune_code fiscal_year scheme source_feed beneficiary_name beneficiary_type amount project_cost rate"
ENTRIES = [
    ("13055", 2023, "DSIL", "DGCL", "Ville A", "commune", 100, 400, 0.25),
    ("13055", 2023, "DSIL", "DGCL", "Ville A", "commune", 300, 600, 0.5),
    ("13055", 2024, "DSIL", "DGCL", "CC B", "epci", 1000, 2000, 0.5),
    ("13055", 2024, "FONDS VERT", "FONDS_VERT", "CC B", "epci", "50.50", None, None),
    ("13055", 2023, "FONDS VERT", "FONDS_VERT", "CC B", "autre", 20, None, None),
    ("04070", 2024, "FONDS VERT", "FONDS_VERT", "CC B", "epci", 10, None, None),
    ("13042", 2023, "DSIL", "DGCL", None, None, None, None, None),
]
EMPTY_TABLES = {name: [] for name in INPUT_TABLE_SCHEMAS}


@pytest.fixture
def ledger(spark):
    return make_ledger_df(
        spark, *(dict(zip(COLUMNS.split(), entry)) for entry in ENTRIES)
    )


def test_commune_name_prefers_investment_grants(ledger):
    assert to_sorted_tuples(
        views.commune_summary(ledger),
        "commune_code",
        "commune_name",
        "projects",
        "amount",
    ) == [
        ("04070", "CC B", 1, 10),
        ("13042", None, 1, 0),
        ("13055", "Ville A", 5, Decimal("1470.50")),
    ]


def test_all_years_benchmark_averages_medians_and_counts_commune_years(ledger):
    assert ("13", "DSIL", 2023, 2, 3, 400, 200, 200) in to_sorted_tuples(
        views.department_benchmark(ledger)
    )
    assert ("13", "DSIL", 1400, 3, 600) in to_sorted_tuples(
        totals.compute_all_years_benchmark(ledger)
    )


def test_latest_entries_are_ordered_by_year_then_amount(ledger):
    latest_df = communes.get_latest_entries(ledger, limit=3).filter(
        "commune_code = '13055'"
    )
    assert to_sorted_tuples(latest_df, "list_pos", "entry_id") == [
        (1, 3),
        (2, 4),
        (3, 2),
    ]


def test_beneficiary_type_comes_from_oldest_smallest_grant(ledger):
    first, second = (
        beneficiaries.build_beneficiary_index(ledger, views.commune_names(ledger))
        .orderBy("rank_no")
        .collect()
    )
    assert first[:7] == (1, "CC B", "autre", 4, 1080, 2023, 2024)
    assert first.top_communes == [
        ("13055", "Ville A", 3, 1070),
        ("04070", "CC B", 1, 10),
    ]
    assert first.schemes == [("DSIL", 1, 1000), ("FONDS VERT", 3, 80)]
    assert [project.amount for project in first.recent_projects] == [1000, 50, 10, 20]
    assert second[:5] == (2, "Ville A", "commune", 2, 400)


def test_project_filters_combine_criteria(ledger):
    filters = [
        ProjectFilter(),
        ProjectFilter(scheme="DSIL", type_badge="epci"),
        ProjectFilter(text=""),
    ]
    actual = to_sorted_tuples(
        filter_projects(ledger, "13055", filters), "request_no", "entry_id"
    )
    assert actual == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 3)]


def test_commune_card_rounds_half_to_even_and_nulls_non_positive_population(
    spark, tmp_path
):
    base_finance_row = {"exer": "2024", "com_code": "13055", "ptot": "0"}
    tables = {
        "funding_ledger": entries({"amount": "1470.50"}),
        "commune_zoning": [
            {"insee_com": "13055", "id_cite": "0", "id_pvd": "x", "id_va": " "}
        ],
        "commune_finance": [
            {**base_finance_row, "agregat": "Épargne brute", "montant": "-12.5"},
            {**base_finance_row, "agregat": "EPARGNE BRUTE", "montant": "99"},
            {**base_finance_row, "agregat": "Encours de dette", "montant": "0"},
        ],
        "commune_income": [
            {
                "code_geo": "13055",
                "gini": "0.2845",
                "pct_retraites": "12.35",
                "nb_menages": "0.4",
            }
        ],
    }
    card = commune_cards(spark, write_tables(tmp_path, **tables)).first()
    assert (card.amount, card.population, card.savings, card.debt, card.revenue) == (
        1470,
        None,
        -12,
        0,
        None,
    )
    assert (card.gini, card.pension_share, card.households) == (0.284, 12.4, 0)
    assert (card.zonings, card.traits) == (["PVD", "Cité édu."], None)


def test_concentration_of_equal_and_unequal_totals(spark):
    amounts_by_scheme = {"even": [5] * 20, "uneven": [1, 1, 1, 3], "alone": [9, -9]}
    rows = [
        {"scheme": scheme, "beneficiary_name": str(index), "amount": amount}
        for scheme in amounts_by_scheme
        for index, amount in enumerate(amounts_by_scheme[scheme])
    ]
    assert to_sorted_tuples(compute_concentration(make_ledger_df(spark, *rows))) == [
        ("alone", 1, 9, 0, 1, 1),
        ("even", 20, 100, 0, 0.5, 10),
        ("uneven", 4, 6, pytest.approx(0.25), 1, 1),
    ]


@pytest.mark.parametrize(
    ("rules", "codes"),
    [
        (Rules(), ["13004", "13005", "13055", "84007"]),
        (
            Rules(departments=None, recodes=()),
            ["13004", "13005", "13005", "75005", "84000"],
        ),
        (
            Rules(departments=("13",), agency_code_pieces=SPLIT_CODE_SLICES),
            ["13042", "13055", "13058"],
        ),
    ],
)
def test_rules_determine_agency_award_commune_codes(spark, tmp_path, rules, codes):
    # Synthetic IDs in the same format as real ones.
    names_by_id = {
        "211300550": "VILLE DE MARSEILLE",
        "211300580": None,
        "211300420": "",
        "218400070": "",
        "217500560": "",
    }
    awards = [
        {"id_beneficiaire": key, "nom_beneficiaire": name, "montant": "1"}
        for key, name in names_by_id.items()
    ]
    feeds = FundingFeeds.from_tables(
        spark, write_tables(tmp_path, **{**EMPTY_TABLES, "agency_aids": awards})
    )
    ledger_df = assign_entry_ids(build_ledger_rows(feeds.assess(rules), rules))
    assert to_sorted_tuples(ledger_df, "commune_code") == [(code,) for code in codes]
    assert to_sorted_tuples(ledger_df, "entry_id") == [
        (index + 1,) for index in range(len(codes))
    ]


def test_drop_audit_reports_first_matching_reason_per_row(spark, tmp_path):
    grant = {
        "file_year": 2024,
        "exercice": "2024",
        "beneficiaire_code_insee": "13001",
        "subvention": "5",
    }
    application = {
        "code_departement": "13",
        "code_commune": "13001",
        "montant_engage": "7",
    }
    tables = {
        "investment_grants": [
            {**grant, "taux": "x"},
            {**grant, "beneficiaire_code_insee": " ", "taux": "x"},
        ],
        "green_fund_2023": [
            {**application, "code_departement": "4", "numero_dossier_ds": "1"},
            {**application, "code_commune": "nan"},
            {**application, "numero_dossier_ds": "1"},
            {**application, "montant_engage": "en cours"},
        ],
        "location_overrides": [
            {"numero_dossier": "1", "layer": 2023, "code_commune": "75056"}
        ],
        "agency_aids": [{"montant": "3"}],
    }
    audit_df = drop_audit(spark, write_tables(tmp_path, **{**EMPTY_TABLES, **tables}))
    assert to_sorted_tuples(
        audit_df, "source_feed", "drop_reason", "rows_dropped", "amount"
    ) == [
        ("ADEME", "not_a_municipality", 1, 3),
        ("DGCL", "bad_number", 1, 5),
        ("DGCL", "missing_commune", 1, 5),
        ("FONDS_VERT", "missing_commune", 1, 7),
        ("FONDS_VERT", "no_positive_amount", 1, 0),
        ("FONDS_VERT", "out_of_scope", 1, 7),
        ("FONDS_VERT", "outside_region", 1, 7),
    ]


def test_drop_audit_reconciles_with_load_audit(spark, sample_dir):
    drop_counts_df = (
        drop_audit(spark, sample_dir).groupBy("input_file").sum("rows_dropped")
    )
    assert dict(to_sorted_tuples(drop_counts_df)) == {
        row["input_file"]: row["rows_dropped"]
        for row in run_reference_sql(sample_dir, "load_audit")
    }
