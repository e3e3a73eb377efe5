"""Exact and approximate multi-level aggregates by department, scheme and year.

A plain ``cube`` would replicate every entry once per grouping set. Instead, entries are pre-aggregated at the
finest grain, and only that much smaller result is replicated.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from grantbook.functions.codes import department_of
from grantbook.functions.numbers import total
from grantbook.operators.joins import join_lookup
from grantbook.operators.quantiles import (
    Quantiles,
    interpolate_quantile,
    with_amount_bucket,
)
from grantbook.reports.beneficiaries import NAME, get_named_entries
from grantbook.reports.views import commune_scheme_year
from grantbook.workspace import checkpoint

DIMENSIONS = ("department", "scheme", "fiscal_year")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The rank error of an approximate quantile is at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000

# A sketch is exact up to 2 ** SKETCH_BITS distinct names, and has a standard error of 0.8% beyond that.
SKETCH_BITS = 14


def _grouping_sets() -> Column:
    """Explode each row into one ``subtotal`` struct per grouping set, with nulls for rolled-up dimensions."""
    masks = product((True, False), repeat=len(DIMENSIONS))
    structs = [
        struct(
            *(
                when(lit(is_grouped), col(name)).alias(name)
                for name, is_grouped in zip(DIMENSIONS, mask)
            )
        )
        for mask in masks
    ]
    return explode(array(*structs)).alias("subtotal")


def compute_exact_subtotals(ledger: DataFrame) -> DataFrame:
    """Compute the project count, distinct commune count, total amount and exact median for every grouping set."""
    base_totals = commune_scheme_year(ledger).withColumn("department", department_of())
    totals = (
        base_totals.select(_grouping_sets(), "commune_code", "projects", "amount")
        .groupBy("subtotal")
        .agg(
            F.sum("projects").alias("projects"),
            count_distinct("commune_code").alias("communes"),
            total("amount").alias("amount"),
        )
    )
    return totals.join(_compute_subtotal_medians(ledger), "subtotal", "left").select(
        "subtotal.*",
        "projects",
        "communes",
        "amount",
        interpolate_quantile("middle").cast("double").alias("median_amount"),
    )


def _compute_subtotal_medians(ledger: DataFrame) -> DataFrame:
    """Locate every grouping set's median from one finest-grain histogram, since histograms are additive."""
    medians = Quantiles(["subtotal"], {"middle": 0.5})
    bucket_keys = [*DIMENSIONS, "band"]
    bucketed = with_amount_bucket(
        ledger.withColumn("department", department_of()).select(*DIMENSIONS, "amount")
    )
    histogram = checkpoint(bucketed.groupBy(*bucket_keys).count()).select(
        "*", _grouping_sets()
    )
    median_buckets = medians.wanted_bands(
        histogram.groupBy("subtotal", "band").agg(F.sum("count").alias("held"))
    )
    bucket_lookup = histogram.join(median_buckets, ["subtotal", "band"]).drop("count")
    return medians.pick(join_lookup(bucketed, bucket_lookup, bucket_keys, "inner"))


def estimate_quantiles(
    ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of amounts by department, scheme and year in a single pass."""
    non_null = ledger.filter(col("amount").isNotNull()).withColumn(
        "department", department_of()
    )
    aggregated = non_null.groupBy(*DIMENSIONS).agg(
        count("*").alias("amounts"),
        percentile_approx("amount", list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return aggregated.select(*DIMENSIONS, "amounts", *quantile_cols)


def estimate_distinct_beneficiaries(
    ledger: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count projects and estimate distinct beneficiaries over a cube of department and year.

    A theta sketch retains the lowest hashes of a set, so its estimate is independent of duplicates and row order.
    """
    sketches = (
        get_named_entries(ledger)
        .groupBy(department_of().alias("department"), "fiscal_year")
        .agg(
            count("*").alias("projects"),
            theta_sketch_agg(NAME, sketch_bits).alias("sketch"),
        )
    )
    return sketches.cube("department", "fiscal_year").agg(
        F.sum("projects").alias("projects"),
        theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
            "beneficiaries"
        ),
    )
