"""Query entry points that run views, sheets and searches against a data directory or a built warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from grantbook.feeds.context import Context, read_finance, read_income
from grantbook.reports import beneficiaries, communes, search, sheets, totals, views
from grantbook.reports.search import ProjectFilter, Search
from grantbook.sources.tables import read_ledger, write_json
from grantbook.sources.warehouse import Warehouse

# Default requests, used when the caller provides none: one for each search mode.
EXAMPLE_COMMUNE_SEARCHES = (
    Search("1300"),
    Search("SAINTE-ERV"),
    Search("saint", "04"),
    Search("vál", "13"),
)
EXAMPLE_BENEFICIARY_SEARCHES = (
    Search("cc du pays"),
    Search("ENERGIES", "13"),
    Search("département"),
)
EXAMPLE_PROJECT_FILTERS = (
    ProjectFilter(scheme="FONDS VERT", fiscal_year=2024),
    ProjectFilter(type_badge="epci"),
    ProjectFilter(text="ecole"),
)
LARGEST_COMMUNE = "13055"
EXAMPLE_COMMUNES = (communes.SPOT_CHECK_COMMUNE, LARGEST_COMMUNE, "04002", "99999")
EXAMPLE_BENEFICIARIES = ("Valmarseille", "Inconnu")


def commune_scheme_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funding per commune, scheme and year."""
    return views.commune_scheme_year(read_ledger(spark, data_dir))


def commune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per funded commune."""
    return views.commune_summary(read_ledger(spark, data_dir))


def department_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commune count and the total, median and mean grant per department, scheme and year."""
    return views.department_benchmark(read_ledger(spark, data_dir))


def commune_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's population and profile from the finance table."""
    return views.commune_population(read_finance(spark, data_dir))


def commune_finance_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's savings, debt, equipment spending and revenue."""
    return views.commune_finance_indicators(read_finance(spark, data_dir))


def commune_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funded commune enriched with zoning, population, finance and income data."""
    return views.commune_context(
        commune_summary(spark, data_dir), Context.from_tables(spark, data_dir)
    )


def lookup_commune(
    spark: SparkSession, data_dir: str, commune_code: str = communes.SPOT_CHECK_COMMUNE
) -> DataFrame:
    """Return the full context of one commune."""
    context = Context.from_tables(spark, data_dir)
    return communes.lookup_commune(read_ledger(spark, data_dir), context, commune_code)


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the whole ledger."""
    return totals.global_stats(read_ledger(spark, data_dir))


def verify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return project counts and millions granted, per source and overall, to reconcile with published figures."""
    return totals.source_totals(read_ledger(spark, data_dir))


def scheme_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project count and total amount per scheme and year, in display order."""
    return totals.compute_scheme_year_totals(read_ledger(spark, data_dir))


def department_benchmark_all_years(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export each department's benchmark map as JSON, and return the written entries as rows."""
    benchmark_maps = totals.collect_benchmark_maps(
        totals.compute_all_years_benchmark(read_ledger(spark, data_dir))
    )
    exported_df = write_json(
        benchmark_maps, Warehouse.at(spark, warehouse).path("export/BENCHMARK")
    )
    exploded_df = exported_df.select(
        "department", explode("schemes").alias("scheme", "figures")
    )
    return exploded_df.select("department", "scheme", "figures.*")


def commune_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked summary card for every funded commune."""
    context = Context.if_in_tables(spark, data_dir)
    return communes.commune_cards(
        communes.rank_communes_with_context(commune_summary(spark, data_dir), context)
    )


def commune_context_defaults(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return ranked communes with the context stored in ``warehouse``; by default none has been built yet."""
    context = Context.if_in_warehouse(Warehouse.at(spark, warehouse))
    return communes.rank_communes_with_context(
        commune_summary(spark, data_dir), context
    )


def commune_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every funded commune, including funding per inhabitant."""
    finance = read_finance(spark, data_dir)
    income = read_income(spark, data_dir)
    return communes.commune_kpis(read_ledger(spark, data_dir), finance, income)


def commune_detail_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's funding history as a sorted array."""
    return communes.collect_funding_history(read_ledger(spark, data_dir))


def scheme_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scheme-by-year crosstab for each commune."""
    return communes.build_scheme_year_crosstab(read_ledger(spark, data_dir))


def commune_recent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's most recent projects, formatted for display."""
    return communes.recent_projects(read_ledger(spark, data_dir))


def benchmark_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commune's mean grant with its department's typical grant, per scheme."""
    return communes.benchmark_position(read_ledger(spark, data_dir))


def beneficiary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all beneficiaries, ranked by total amount received."""
    return beneficiaries.rank_beneficiaries(
        beneficiaries.to_entry_aggregates(read_ledger(spark, data_dir))
    )


def beneficiary_top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's top communes by amount received."""
    ledger = read_ledger(spark, data_dir)
    return beneficiaries.top_communes(
        beneficiaries.to_entry_aggregates(ledger), views.commune_names(ledger)
    )


def beneficiary_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's funding by commune, for all of its communes."""
    return beneficiaries.funding_by_commune(
        beneficiaries.to_entry_aggregates(read_ledger(spark, data_dir))
    )


def beneficiary_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's funding by scheme."""
    return beneficiaries.funding_by_scheme(
        beneficiaries.to_entry_aggregates(read_ledger(spark, data_dir))
    )


def beneficiary_recent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's most recent projects."""
    return beneficiaries.recent_projects(read_ledger(spark, data_dir))


def beneficiary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested document per beneficiary."""
    ledger = read_ledger(spark, data_dir)
    return beneficiaries.build_beneficiary_index(ledger, views.commune_names(ledger))


def commune_sheet(
    spark: SparkSession, data_dir: str, commune_codes: Sequence[str] = EXAMPLE_COMMUNES
) -> DataFrame:
    """Return the detail sheet of each requested commune: card, KPIs, history, recent projects and benchmark."""
    ledger = read_ledger(spark, data_dir)
    context = Context.if_in_tables(spark, data_dir)
    return sheets.build_commune_sheets(ledger, context, _ensure_list(commune_codes))


def beneficiary_sheet(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the detail sheet of each requested beneficiary: its total and all its communes, schemes and projects.

    If ``names`` is None, use two examples plus every beneficiary funded in the spot-check commune.
    """
    ledger = read_ledger(spark, data_dir)
    names_array = lit(
        _ensure_list(EXAMPLE_BENEFICIARIES if names is None else names)
    ).cast("array<string>")
    requests = spark.tvf.explode(names_array).toDF(beneficiaries.NAME)
    if names is None:
        spot_check_entries = ledger.filter(
            col("commune_code") == communes.SPOT_CHECK_COMMUNE
        )
        requests = requests.union(spot_check_entries.select(beneficiaries.NAME))
    return sheets.build_beneficiary_sheets(ledger, requests)


def _ensure_list(values: Sequence[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)


def search_communes(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Search] = EXAMPLE_COMMUNE_SEARCHES,
) -> DataFrame:
    """Find communes by code or name."""
    return search.search_communes(commune_cards(spark, data_dir), requests)


def search_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Search] = EXAMPLE_BENEFICIARY_SEARCHES,
) -> DataFrame:
    """Find beneficiaries by name."""
    return search.search_beneficiaries(read_ledger(spark, data_dir), requests)


def filter_projects(
    spark: SparkSession,
    data_dir: str,
    commune_code: str = LARGEST_COMMUNE,
    requests: Sequence[ProjectFilter] = EXAMPLE_PROJECT_FILTERS,
) -> DataFrame:
    """Filter a commune's projects by scheme, year, beneficiary type or title."""
    return search.filter_projects(read_ledger(spark, data_dir), commune_code, requests)
