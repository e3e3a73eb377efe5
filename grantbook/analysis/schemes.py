"""Scheme comparisons: funding concentration, beneficiary overlap and totals by measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
)

from grantbook.functions.codes import department_of
from grantbook.functions.numbers import ratio, total
from grantbook.functions.text import distinct_values
from grantbook.functions.titles import measure_in_title
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import with_range_blocks, with_running_sums
from grantbook.reports.beneficiaries import NAME, identified_entries, get_named_entries
from grantbook.rules import GREEN_FUND
from grantbook.schemas import MONEY_TOTAL_TYPE
from grantbook.workspace import checkpoint


def compute_concentration(ledger: DataFrame) -> DataFrame:
    """Compute each scheme's Gini coefficient, top-ten share and fewest beneficiaries that receive half its funding.

    Only positive beneficiary totals are included. Tied totals are aggregated into one row, counted in
    ``holders``. Each metric is then a sum over those rows, using the running count and amount of larger totals.
    """
    beneficiary_totals = (
        get_named_entries(ledger)
        .groupBy("scheme", NAME)
        .agg(total("amount").alias("each"))
    )
    by_total = beneficiary_totals.filter(col("each") > 0).groupBy("scheme", "each")
    frequencies = by_total.agg(
        F.count("*").alias("holders"), total("each").alias("money")
    )
    largest_first = desc("each")
    blocks = with_range_blocks(frequencies, ["scheme", largest_first])
    ranked = with_running_sums(
        blocks, ["scheme"], [largest_first], ["holders", "money"]
    )

    tied_count = col("holders")
    count_above = col("holders_before")
    total_count = col("holders_in_group")
    count_below = total_count - count_above - tied_count
    # The Gini numerator is the sum of all pairwise differences: each total is added once per smaller total and
    # subtracted once per larger total.
    gini_term = (
        ratio("money", "money_in_group") * (count_below - count_above) / total_count
    )
    gap_to_half = col("money_in_group").cast(MONEY_TOTAL_TYPE) / 2 - col(
        "money_before"
    ).cast(MONEY_TOTAL_TYPE)

    def clamp_count(count: Column) -> Column:
        return greatest(lit(0), least(tied_count, count))

    return ranked.groupBy("scheme").agg(
        F.sum(tied_count).alias("beneficiaries"),
        total("money").alias("amount"),
        F.sum(gini_term).alias("gini"),
        ratio(F.sum(col("each") * clamp_count(10 - count_above)), total("money")).alias(
            "top_ten_share"
        ),
        F.sum(clamp_count(_ceil_div(col("each"), gap_to_half))).alias("half_count"),
    )


def _ceil_div(divisor: Column, dividend: Column) -> Column:
    """Return ``dividend / divisor`` rounded up, avoiding the rounding error of decimal division."""
    return call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "int"
    )


def compute_scheme_overlap(ledger: DataFrame) -> DataFrame:
    """For each year and pair of schemes, count the beneficiary ids funded by both.

    Ids are first counted per combination of schemes, so only the few distinct combinations are exploded into pairs.
    """
    id_schemes = (
        identified_entries(ledger)
        .select("fiscal_year", "beneficiary_id", "scheme")
        .distinct()
    )
    scheme_sets = id_schemes.groupBy("fiscal_year", "beneficiary_id").agg(
        distinct_values("scheme").alias("schemes")
    )
    combinations = scheme_sets.groupBy("fiscal_year", "schemes").count()
    pairs = checkpoint(
        combinations.withColumn("scheme_a", explode("schemes"))
        .withColumn("scheme_b", explode("schemes"))
        .groupBy("fiscal_year", "scheme_a", "scheme_b")
        .agg(F.sum("count").alias("shared"))
    )
    scheme_sizes = pairs.filter(col("scheme_a") == col("scheme_b")).drop("scheme_b")
    pairs_with_sizes = (
        pairs.filter(col("scheme_a") < col("scheme_b"))
        .join(
            scheme_sizes.toDF("fiscal_year", "scheme_a", "beneficiaries_a"),
            ["fiscal_year", "scheme_a"],
        )
        .join(
            scheme_sizes.toDF("fiscal_year", "scheme_b", "beneficiaries_b"),
            ["fiscal_year", "scheme_b"],
        )
    )
    union_size = col("beneficiaries_a") + col("beneficiaries_b") - col("shared")
    jaccard = ratio("shared", union_size).alias("jaccard")
    return pairs_with_sizes.select(
        *pairs.columns, "beneficiaries_a", "beneficiaries_b", jaccard
    )


def compute_measure_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate green fund grants by department, year and measure, with each measure's department-year share."""
    keys = ["department", "fiscal_year"]
    measures = checkpoint(
        ledger.filter(col("source_feed") == GREEN_FUND)
        .withColumns(
            {"department": department_of(), "measure_name": measure_in_title()}
        )
        .groupBy(*keys, "measure_name")
        .agg(
            F.count("*").alias("projects"),
            count_distinct("commune_code").alias("communes"),
            total("amount").alias("amount"),
        )
    )
    totals = measures.groupBy(*keys).agg(total("amount").alias("all_measures"))
    return join_lookup(measures, totals, keys).select(
        *measures.columns, ratio("amount", "all_measures").alias("amount_share")
    )
