"""The six views over the ledger and the context tables.

Each view is defined once, as a SQL template with a ``{placeholder}`` per input. The functions here bind the
placeholders to DataFrames, while :mod:`grantbook.plans.publish` binds them to table names, so published views
stay in sync with their tables.

Totals are computed from *partial aggregates* (``{tallies}`` in the templates): rows that represent one or more
entries, with the entry count in ``projects``. A job that needs many totals can therefore pre-aggregate the
ledger once and pass the result to any function that accepts partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit

from grantbook.feeds.context import Context
from grantbook.functions.codes import department_of
from grantbook.operators.quantiles import Quantiles
from grantbook.rules import INVESTMENT
from grantbook.workspace import write_scratch_table

# The account label substring that identifies each indicator. The first letter is omitted because its accent
# and capitalization vary between publishers.
FINANCE_LABELS = {
    "savings": "pargne brute",
    "debt": "ncours de dette",
    "equipment": "quipement brut",
    "revenue": "ecettes de fonctionnement",
}

_YEARLY_MEDIANS = Quantiles(
    keys=("department", "scheme", "fiscal_year"), fractions={"middle": 0.5}
)

COMMUNE_SCHEME_YEAR_SQL = """
    SELECT commune_code, scheme, fiscal_year,
           count(*) AS projects,
           zeroifnull(sum(amount)) AS amount,
           zeroifnull(sum(project_cost)) AS project_cost,
           avg(rate) FILTER (WHERE NOT isnan(rate)) AS mean_rate
    FROM {ledger}
    GROUP BY commune_code, scheme, fiscal_year"""

# Pre-aggregating by name spreads a skewed commune across many tasks, whereas mode() would process it in one.
COMMUNE_NAMES_SQL = f"""
    SELECT commune_code,
           min_by(beneficiary_name,
                  struct(-investment_uses, -if(investment_uses = 0, uses, 0), beneficiary_name)) AS commune_name
    FROM (
        SELECT commune_code, beneficiary_name,
               sum(if(source_feed = '{INVESTMENT}', projects, 0)) AS investment_uses,
               sum(projects) AS uses
        FROM {{tallies}}
        WHERE beneficiary_name IS NOT NULL
        GROUP BY commune_code, beneficiary_name
    )
    GROUP BY commune_code"""

COMMUNE_SUMMARY_SQL = """
    SELECT commune_code, commune_name, substring(commune_code, 1, 2) AS department,
           projects, amount, project_cost, first_year, last_year,
           bigint(size(schemes)) AS scheme_count, schemes, source_feeds
    FROM (
        SELECT commune_code,
               sum(projects) AS projects,
               CAST(zeroifnull(sum(amount)) AS DECIMAL(28, 2)) AS amount,
               CAST(zeroifnull(sum(project_cost)) AS DECIMAL(28, 2)) AS project_cost,
               min(first_year) AS first_year,
               max(last_year) AS last_year,
               sort_array(collect_set(scheme)) AS schemes,
               sort_array(collect_set(source_feed)) AS source_feeds
        FROM (
            SELECT commune_code, scheme, source_feed,
                   sum(projects) AS projects, sum(amount) AS amount, sum(project_cost) AS project_cost,
                   min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
            FROM {tallies}
            GROUP BY commune_code, scheme, source_feed
        )
        GROUP BY commune_code
    ) AS totals
    LEFT JOIN {commune_names} AS named USING (commune_code)"""

DEPARTMENT_BENCHMARK_SQL = """
    SELECT department, scheme, fiscal_year, communes, projects,
           CAST(zeroifnull(amount) AS DECIMAL(28, 2)) AS amount,
           double((middle.low + middle.high) / 2) AS median_amount,
           try_divide(double(amount), amounts) AS mean_amount
    FROM (
        SELECT substring(commune_code, 1, 2) AS department, scheme, fiscal_year,
               count(DISTINCT commune_code) AS communes,
               count(*) AS projects, sum(amount) AS amount, count(amount) AS amounts
        FROM {ledger}
        GROUP BY ALL
    ) AS totals
    LEFT JOIN {yearly_medians} AS medians USING (department, scheme, fiscal_year)"""

_PROFILE_SQL = "max(struct(population, size_band, region, rural, mountain, tourist))"
COMMUNE_POPULATION_SQL = f"""
    SELECT commune_code, profile.*
    FROM (SELECT commune_code, {_PROFILE_SQL} AS profile FROM {{finance}} GROUP BY commune_code)
    WHERE profile.population > 0"""

_INDICATORS_SQL = ", ".join(
    f"max(account_value) FILTER (WHERE contains(account_label, '{label}')) AS {name}"
    for name, label in FINANCE_LABELS.items()
)
COMMUNE_FINANCE_INDICATORS_SQL = (
    f"SELECT commune_code, {_INDICATORS_SQL} FROM {{finance}} GROUP BY commune_code"
)

# Compute population and indicators in a single scan of the finance table instead of joining their two views.
COMMUNE_CONTEXT_SQL = f"""
    SELECT * EXCEPT (schemes, source_feeds)
    FROM {{commune_summary}} AS summary
    LEFT JOIN {{zoning}} AS flags USING (commune_code)
    LEFT JOIN (
        SELECT commune_code, profile.*, {", ".join(FINANCE_LABELS)}
        FROM (
            SELECT commune_code, {_PROFILE_SQL} FILTER (WHERE population > 0) AS profile, {_INDICATORS_SQL}
            FROM {{finance}}
            GROUP BY commune_code
        )
    ) AS accounts USING (commune_code)
    LEFT JOIN {{income}} AS incomes USING (commune_code)"""

# Listed in dependency order: a view may only reference earlier views.
_VIEWS = {
    "commune_scheme_year": COMMUNE_SCHEME_YEAR_SQL,
    "commune_summary": COMMUNE_SUMMARY_SQL,
    "department_benchmark": DEPARTMENT_BENCHMARK_SQL,
    "commune_population": COMMUNE_POPULATION_SQL,
    "commune_finance_indicators": COMMUNE_FINANCE_INDICATORS_SQL,
    "commune_context": COMMUNE_CONTEXT_SQL,
}


def get_view_definitions() -> dict[str, str]:
    """Return each view's SQL, bound to the ledger, zoning, finance and income tables and to the other views."""
    department_subquery = (
        "(SELECT *, substring(commune_code, 1, 2) AS department FROM ledger)"
    )
    partial_aggs_subquery = "(SELECT *, 1 AS projects FROM ledger)"
    bindings = {
        **{name: name for name in ("ledger", *Context._fields, *_VIEWS)},
        "tallies": partial_aggs_subquery,
        "commune_names": f"({COMMUNE_NAMES_SQL.format(tallies=partial_aggs_subquery)})",
        "yearly_medians": f"({_YEARLY_MEDIANS.sql(department_subquery)})",
    }
    return {name: template.format(**bindings) for name, template in _VIEWS.items()}


def to_partial_aggregates(df: DataFrame) -> DataFrame:
    """Add ``projects = 1`` to ledger entries. Input that is already aggregated is returned unchanged."""
    return df if "projects" in df.columns else df.withColumn("projects", lit(1))


def materialize_aggregates(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize two sets of partial aggregates in a single scan.

    The first is grouped by commune, source, scheme and year; the second by commune, source and beneficiary name.
    """
    common_keys = ["commune_code", "source_feed"]
    scheme_year_keys = ["scheme", "fiscal_year"]
    name_key = "beneficiary_name"
    grouped = ledger.groupingSets(
        [[*common_keys, *scheme_year_keys], [*common_keys, name_key]],
        *common_keys,
        *scheme_year_keys,
        name_key,
    )
    sum_exprs = (F.sum(column).alias(column) for column in ("amount", "project_cost"))
    is_scheme_year_group = (grouping(name_key) == 1).alias("is_cell")
    partial_aggs = write_scratch_table(
        grouped.agg(is_scheme_year_group, count("*").alias("projects"), *sum_exprs),
        "tallies",
    )
    return partial_aggs.filter(col("is_cell")), partial_aggs.filter(~col("is_cell"))


def commune_scheme_year(ledger: DataFrame) -> DataFrame:
    """Aggregate projects, grants, costs and the unweighted mean funding rate per commune, scheme and year."""
    return ledger.sparkSession.sql(COMMUNE_SCHEME_YEAR_SQL, ledger=ledger)


def commune_names(ledger: DataFrame) -> DataFrame:
    """Derive each commune's name from its most frequent beneficiary, since the ledger has no place names.

    Investment grants mostly go to the commune itself, so other entries are used only if no investment grant
    has a beneficiary name. Ties resolve to the name that sorts first.
    """
    return ledger.sparkSession.sql(
        COMMUNE_NAMES_SQL, tallies=to_partial_aggregates(ledger)
    )


def commune_summary(
    partial_aggs: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Return one row per funded commune with its name, totals, year range, schemes and sources.

    If ``partial_aggs`` has no beneficiary names, pass the output of :func:`commune_names` as ``names``.
    """
    names = commune_names(partial_aggs) if names is None else names
    return partial_aggs.sparkSession.sql(
        COMMUNE_SUMMARY_SQL,
        tallies=to_partial_aggregates(partial_aggs),
        commune_names=names,
    )


def yearly_medians(ledger: DataFrame) -> DataFrame:
    """Return the median's bounding amounts per department, scheme and year in the ``middle`` quantile column."""
    return _YEARLY_MEDIANS.of(ledger.withColumn("department", department_of()))


def department_benchmark(ledger: DataFrame) -> DataFrame:
    """Return the commune count and the total, exact median and mean grant per department, scheme and year."""
    return ledger.sparkSession.sql(
        DEPARTMENT_BENCHMARK_SQL, ledger=ledger, yearly_medians=yearly_medians(ledger)
    )


def commune_population(finance: DataFrame) -> DataFrame:
    """Return each inhabited commune's population, size band, region and flags from its highest-population row."""
    return finance.sparkSession.sql(COMMUNE_POPULATION_SQL, finance=finance)


def commune_finance_indicators(finance: DataFrame) -> DataFrame:
    """Return savings, debt, equipment spending and revenue per commune, taking the maximum across its budgets."""
    return finance.sparkSession.sql(COMMUNE_FINANCE_INDICATORS_SQL, finance=finance)


def commune_context(summary: DataFrame, context: Context) -> DataFrame:
    """Left join zoning, population, finance and income data onto ``summary``; unknown values are null.

    Duplicate commune codes in the zoning or income table fan out to one row per combination.
    """
    return summary.sparkSession.sql(
        COMMUNE_CONTEXT_SQL, commune_summary=summary, **context._asdict()
    )
