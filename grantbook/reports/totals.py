"""Ledger aggregations: overall, by source, by scheme and by department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from grantbook.functions.codes import department_of
from grantbook.functions.numbers import or_zero, total, round_half_even
from grantbook.operators.quantiles import interpolate_quantile
from grantbook.reports.views import to_partial_aggregates, yearly_medians
from grantbook.schemas import MONEY_TOTAL_TYPE


def projects_and_amount_aggs() -> list[Column]:
    """Return aggregate expressions for the entry count (``projects``) and the exact total (``amount``)."""
    return [count("*").alias("projects"), total("amount").alias("amount")]


def commune_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate ``projects`` and ``amount`` per commune."""
    return ledger.groupBy("commune_code").agg(*projects_and_amount_aggs())


def global_stats(partial_aggs: DataFrame) -> DataFrame:
    """Return a single row of summary statistics. The amount is null if no entry has one."""
    commune_aggs = (
        to_partial_aggregates(partial_aggs)
        .groupBy("commune_code")
        .agg(
            F.sum("projects").alias("projects"),
            F.sum("amount").alias("amount"),
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
        )
    )
    return commune_aggs.agg(
        or_zero(F.sum("projects")).alias("projects"),
        count("*").alias("communes"),
        count_distinct(department_of()).alias("departments"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def source_totals(ledger: DataFrame) -> DataFrame:
    """Return project, commune and department counts and millions granted per source.

    Sources are ranked by descending amount, with a grand total row ranked last.
    """
    source_commune_aggs = ledger.groupBy("source_feed", "commune_code").agg(
        *projects_and_amount_aggs()
    )
    agg_exprs = [
        or_zero(F.sum("projects")).alias("projects"),
        total("amount").alias("amount"),
        count_distinct("commune_code").alias("communes"),
        count_distinct(department_of()).alias("departments"),
    ]
    source_aggs = source_commune_aggs.groupBy("source_feed").agg(
        lit(False).alias("is_total"), *agg_exprs
    )
    grand_total = source_commune_aggs.agg(
        lit("TOTAL").alias("source_feed"), lit(True).alias("is_total"), *agg_exprs
    )
    rank = F.row_number().over(
        Window.orderBy("is_total", desc("amount"), "source_feed")
    )
    return source_aggs.unionByName(grand_total).select(
        "source_feed",
        "is_total",
        rank.alias("rank_no"),
        "projects",
        (col("amount").cast("double") / 1e6).alias("amount_millions"),
        "communes",
        "departments",
    )


def aggregate_rounded_totals(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    """Sum ``projects`` and ``amount`` by ``keys``, rounding the amount to whole euros."""
    agg_exprs = F.sum("projects").alias("projects"), round_half_even(
        total("amount")
    ).alias("amount")
    return to_partial_aggregates(partial_aggs).groupBy(*keys).agg(*agg_exprs)


def compute_scheme_year_totals(partial_aggs: DataFrame) -> DataFrame:
    """Return the project count and amount in whole euros per scheme and year.

    The result has only a few dozen rows, numbered by year and then scheme.
    """
    row_number = F.row_number().over(Window.orderBy("fiscal_year", "scheme"))
    return aggregate_rounded_totals(partial_aggs, "scheme", "fiscal_year").select(
        row_number.alias("list_pos"), "*"
    )


def compute_typical_grants(ledger: DataFrame) -> DataFrame:
    """Compute ``typical_amount`` per department and scheme as the unweighted mean of the yearly medians."""
    # The casts preserve enough decimal scale in the quotient that it is rounded only once, by the caller.
    median_sum = F.sum(interpolate_quantile("middle")).cast("decimal(30,9)")
    year_count = count("*").cast("decimal(5,0)")
    return (
        yearly_medians(ledger)
        .groupBy("department", "scheme")
        .agg((median_sum / year_count).alias("typical_amount"))
    )


def compute_all_years_benchmark(
    ledger: DataFrame, partial_aggs: DataFrame | None = None
) -> DataFrame:
    """Compute the total amount, distinct commune-year count and typical grant per department and scheme.

    If the ledger's ``partial_aggs`` are provided, the ledger itself is read only for the medians.
    """
    totals = (
        (ledger if partial_aggs is None else partial_aggs)
        .groupBy(department_of().alias("department"), "scheme")
        .agg(
            round_half_even(total("amount")).alias("amount"),
            count_distinct("commune_code", "fiscal_year").alias("commune_years"),
        )
    )
    joined_df = totals.join(
        compute_typical_grants(ledger), ["department", "scheme"], "left"
    )
    return joined_df.withColumn(
        "typical_amount", round_half_even(or_zero("typical_amount"))
    )


def collect_benchmark_maps(benchmark: DataFrame) -> DataFrame:
    """Collect :func:`compute_all_years_benchmark` output into one scheme-to-metrics map per department."""
    map_entry = struct("scheme", struct("amount", "commune_years", "typical_amount"))
    scheme_map = map_from_entries(sort_array(collect_list(map_entry)))
    return benchmark.groupBy("department").agg(scheme_map.alias("schemes"))
