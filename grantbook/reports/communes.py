"""Commune sheet sections: profile card, KPIs, funding history, projects and benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    nullif,
    size,
    try_divide,
    when,
    xxhash64,
)

from grantbook.feeds.context import Context
from grantbook.functions.codes import department_of
from grantbook.functions.numbers import (
    positive_or_null,
    or_zero,
    ratio,
    total,
    round_half_even,
    nan_to_null,
)
from grantbook.functions.text import (
    matches_pattern,
    matching_labels,
    trimmed,
    trimmed_or_empty,
    trimmed_or_null,
)
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import (
    with_row_number,
    collect_sorted_list,
    top_n_per_group,
)
from grantbook.reports import views
from grantbook.reports.totals import (
    projects_and_amount_aggs,
    aggregate_rounded_totals,
    compute_typical_grants,
)
from grantbook.rules import AGENCY, GREEN_FUND
from grantbook.schemas import LEDGER_SCHEMA, ZONING_FLAGS, create_empty_df
from grantbook.sources.warehouse import TABLE_SCHEMAS

SPOT_CHECK_COMMUNE = "13042"
MAX_RECENT_PROJECTS = 50
CROSSTAB_YEARS = range(2018, 2027)

# Badge labels in display order, and the values that mean true in the finance feed's trait columns.
TRAIT_BADGES = {"rural": "Rurale", "mountain": "Montagne", "tourist": "Touristique"}
ZONING_BADGES = {
    "pvd": "PVD",
    "acv": "ACV",
    "va": "VA",
    "ti": "TI",
    "fs": "FS",
    "cite_edu": "Cité édu.",
}
TRUTHY_PATTERN = "(?i:oui|1|true)"


def lookup_commune(
    ledger: DataFrame, context: Context, commune_code: str = SPOT_CHECK_COMMUNE
) -> DataFrame:
    """Return one commune's context rows, or no rows if it was never funded. The filter is pushed down to every scan."""
    all_communes = views.commune_context(views.commune_summary(ledger), context)
    return all_communes.filter(col("commune_code") == commune_code)


def with_context(summary: DataFrame, context: Context | None) -> DataFrame:
    """Join communes to their context.

    If ``context`` is None the schema is the same, with zoning flags set to 0 and the other context columns null.
    """
    if context is not None:
        return views.commune_context(summary, context)
    empty_context = Context(
        *(
            create_empty_df(summary.sparkSession, TABLE_SCHEMAS[table])
            for table in Context._fields
        )
    )
    return views.commune_context(summary, empty_context).fillna(0, list(ZONING_FLAGS))


def rank_communes_with_context(
    summary: DataFrame, context: Context | None
) -> DataFrame:
    """Add ``rank_no`` by amount descending, then apply :func:`with_context`. Rows duplicated by the join share a rank."""
    joined = with_context(
        with_row_number(summary, [desc("amount"), "commune_code"]), context
    )
    return joined.select(
        "rank_no", *(name for name in joined.columns if name != "rank_no")
    )


def commune_cards(ranked: DataFrame) -> DataFrame:
    """Format each row of :func:`rank_communes_with_context` as a profile card."""
    return ranked.select("rank_no", *commune_display_columns())


def commune_display_columns() -> list[Column]:
    """Return the columns of a commune's profile card, with numbers rounded and hidden values set to null."""
    trait_conditions = {
        badge: matches_pattern(trait, TRUTHY_PATTERN)
        for trait, badge in TRAIT_BADGES.items()
    }
    zoning_conditions = {badge: col(flag) == 1 for flag, badge in ZONING_BADGES.items()}
    share_cols = ("pension_share", "benefit_share", "activity_share")
    return [
        "commune_code",
        trimmed_or_empty("commune_name").alias("commune_name"),
        trimmed("department").alias("department"),
        "projects",
        *(round_half_even(name).alias(name) for name in ("amount", "project_cost")),
        "first_year",
        "last_year",
        "scheme_count",
        round_half_even(positive_or_null("population")).alias("population"),
        *(trimmed_or_null(name).alias(name) for name in ("size_band", "region")),
        _badge_array(trait_conditions).alias("traits"),
        *(round_half_even(name).alias(name) for name in views.FINANCE_LABELS),
        _badge_array(zoning_conditions).alias("zonings"),
        *(
            round_half_even(positive_or_null(name)).alias(name)
            for name in ("median_income", "households")
        ),
        bround(positive_or_null("gini"), 3).alias("gini"),
        *(bround(positive_or_null(name), 1).alias(name) for name in share_cols),
    ]


def _badge_array(conditions: dict[str, Column]) -> Column:
    badges = matching_labels(conditions)
    return when(size(badges) > 0, badges)


def median_incomes(income: DataFrame) -> DataFrame:
    """Return the maximum ``median_income`` per commune, omitting communes with no positive value."""
    positive_incomes = income.filter(col("median_income") > 0)
    return positive_incomes.groupBy("commune_code").agg(
        F.max("median_income").alias("median_income")
    )


def populations(finance: DataFrame) -> DataFrame:
    """Return the maximum ``population`` per commune, omitting communes with no positive value."""
    max_populations = finance.groupBy("commune_code").agg(
        F.max("population").alias("population")
    )
    return max_populations.filter(col("population") > 0)


def memberships(zoning: DataFrame) -> DataFrame:
    """Aggregate zoning to one row per commune. A flag is true if any row sets it; ``zoned`` is true if any flag is."""
    flags = zoning.groupBy("commune_code").agg(
        *((F.max(flag) == 1).alias(flag) for flag in ZONING_FLAGS)
    )
    return flags.withColumn("zoned", greatest(*ZONING_FLAGS))


def commune_kpis(ledger: DataFrame, finance: DataFrame, income: DataFrame) -> DataFrame:
    """Return one row of KPIs per funded commune, even if the context tables contain duplicates."""
    totals = ledger.groupBy("commune_code").agg(
        *projects_and_amount_aggs(), total("project_cost").alias("project_cost")
    )
    return (
        totals.join(populations(finance), "commune_code", "left")
        .withColumn("amount_per_inhabitant", ratio("amount", "population"))
        .join(median_incomes(income), "commune_code", "left")
    )


def collect_funding_history(aggregates: DataFrame) -> DataFrame:
    """Collect each commune's funding history into an array with one element per year and scheme."""
    yearly_totals = aggregate_rounded_totals(
        aggregates, "commune_code", "scheme", "fiscal_year"
    )
    detail = collect_sorted_list(
        ["fiscal_year", "scheme"], ["scheme", "fiscal_year", "projects", "amount"]
    )
    return yearly_totals.groupBy("commune_code").agg(detail.alias("detail"))


def build_scheme_year_crosstab(
    ledger: DataFrame, years: Sequence[int] = CROSSTAB_YEARS
) -> DataFrame:
    """Pivot amounts by year for each commune and scheme. ``all_years`` also includes years outside ``years``."""
    year_aggs = [
        total("amount", where=col("fiscal_year") == year).alias(f"y{year}")
        for year in years
    ]
    return ledger.groupBy("commune_code", "scheme").agg(
        *year_aggs, total("amount").alias("all_years")
    )


def with_entry_id(ledger: DataFrame) -> DataFrame:
    """Ensure the ledger has an ``entry_id`` tie-breaker, using a row hash if the column is missing."""
    return (
        ledger
        if "entry_id" in ledger.columns
        else ledger.withColumn("entry_id", xxhash64(*LEDGER_SCHEMA))
    )


def type_badge() -> Column:
    """Return the beneficiary type, or null if it is unknown or the commune itself."""
    return nullif(trimmed_or_null("beneficiary_type"), lit("commune"))


def project_display_columns() -> list[Column]:
    """Return the display columns for a ledger entry. The beneficiary name is null for investment grants."""
    show_beneficiary = col("source_feed").isin(GREEN_FUND, AGENCY)
    return [
        col("fiscal_year"),
        col("scheme"),
        coalesce("title", lit("")).alias("title"),
        round_half_even(or_zero("project_cost")).alias("project_cost"),
        round_half_even(or_zero("amount")).alias("amount"),
        bround(or_zero(nan_to_null("rate")), 4).alias("rate"),
        type_badge().alias("type_badge"),
        when(show_beneficiary, trimmed_or_null("beneficiary_name")).alias(
            "beneficiary_name"
        ),
    ]


def get_latest_entries(
    ledger: DataFrame, limit: int = MAX_RECENT_PROJECTS
) -> DataFrame:
    """Return each commune's top ``limit`` entries by latest year, then largest amount, with their ``list_pos``."""
    sort_order = [desc("fiscal_year"), desc_nulls_last("amount"), "entry_id"]
    return top_n_per_group(with_entry_id(ledger), ["commune_code"], sort_order, limit)


def recent_projects(ledger: DataFrame, limit: int = MAX_RECENT_PROJECTS) -> DataFrame:
    """Format the result of :func:`get_latest_entries` for display."""
    return get_latest_entries(ledger, limit).select(
        "commune_code", "list_pos", *project_display_columns()
    )


def collect_project_lists(projects: DataFrame) -> DataFrame:
    """Collect the rows of :func:`recent_projects` into one sorted array per commune."""
    fields = [
        name for name in projects.columns if name not in ("commune_code", "list_pos")
    ]
    return projects.groupBy("commune_code").agg(
        collect_sorted_list(["list_pos"], fields).alias("projects")
    )


def benchmark_position(ledger: DataFrame, peers: DataFrame | None = None) -> DataFrame:
    """Compute each commune's mean grant per scheme and its ``ratio`` to the department's median grant.

    If ``ledger`` is a subset of communes, ``peers`` must contain all entries for their departments.
    """
    mean_amount = ratio(F.sum("amount"), count("amount"))
    commune_means = ledger.groupBy("commune_code", "scheme").agg(
        mean_amount.alias("mean_amount")
    )
    with_department = commune_means.withColumn("department", department_of())
    department_median = col("typical_amount").cast("double")
    return join_lookup(
        with_department,
        compute_typical_grants(ledger if peers is None else peers),
        ["department", "scheme"],
    ).select(
        "commune_code",
        "scheme",
        "department",
        "mean_amount",
        department_median.alias("department_median"),
        try_divide("mean_amount", department_median).alias("ratio"),
    )
