"""Funding history. Entries are pre-aggregated by year so each commune's window partition stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lag,
    row_number,
    sequence,
    when,
)

from grantbook.functions.codes import BLANK_CODE, department_of
from grantbook.functions.numbers import or_zero, total
from grantbook.functions.text import distinct_values
from grantbook.operators.joins import join_lookup
from grantbook.reports.beneficiaries import identified_entries
from grantbook.reports.communes import memberships
from grantbook.reports.totals import projects_and_amount_aggs
from grantbook.schemas import MONEY_TOTAL_TYPE
from grantbook.workspace import checkpoint

RECENT_YEARS = 3


def compute_prior_funding(
    ledger: DataFrame, recent_years: int = RECENT_YEARS
) -> DataFrame:
    """For each entry, compute its commune's funding in earlier years: overall, from other schemes, and recent."""
    keys = ["commune_code", "fiscal_year", "scheme"]
    year = col("fiscal_year").cast("int")
    commune_window = Window.partitionBy("commune_code").orderBy(year)
    prior_window = commune_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_amount = or_zero(F.sum("amount").over(prior_window))
    same_scheme_amount = or_zero(
        F.sum("amount").over(prior_window.partitionBy("commune_code", "scheme"))
    )
    recent_amount = or_zero(
        F.sum("amount").over(commune_window.rangeBetween(-recent_years, -1))
    )
    yearly_totals = ledger.groupBy(*keys).agg(*projects_and_amount_aggs())
    history = yearly_totals.select(
        *keys,
        or_zero(F.sum("projects").over(prior_window)).alias("prior_projects"),
        prior_amount.cast(MONEY_TOTAL_TYPE).alias("prior_amount"),
        (prior_amount - same_scheme_amount)
        .cast(MONEY_TOTAL_TYPE)
        .alias("prior_other_amount"),
        recent_amount.cast(MONEY_TOTAL_TYPE).alias("recent_amount"),
        F.max("fiscal_year").over(prior_window).alias("last_funded_year"),
    )
    return join_lookup(ledger.select("entry_id", *keys), history, keys, "inner").select(
        "entry_id", *history.columns
    )


def compute_applicant_history(
    applications: DataFrame, ledger: DataFrame, year: int
) -> DataFrame:
    """For each cleaned application and applicant, summarize the applicant's funding before ``year``."""
    has_ids = (col("application_no") != "") & (col("beneficiary_id") != "")
    applicants = (
        applications.filter(has_ids)
        .select("application_no", "beneficiary_id")
        .distinct()
    )
    prior_entries = identified_entries(ledger).filter(col("fiscal_year") < year)
    matched = join_lookup(
        prior_entries,
        applicants.select("beneficiary_id").distinct(),
        ["beneficiary_id"],
        "left_semi",
    )
    partial_totals = matched.groupBy("beneficiary_id", "commune_code", "scheme").agg(
        *projects_and_amount_aggs(), F.max("fiscal_year").alias("last_year")
    )
    history = partial_totals.groupBy("beneficiary_id").agg(
        F.sum("projects").alias("prior_projects"),
        total("amount").alias("prior_amount"),
        count_distinct("commune_code").alias("prior_communes"),
        distinct_values("scheme").alias("prior_schemes"),
        F.max("last_year").alias("last_funded_year"),
    )
    return join_lookup(applicants, history, ["beneficiary_id"]).select(
        "application_no",
        "beneficiary_id",
        *(
            or_zero(name).alias(name)
            for name in ("prior_projects", "prior_amount", "prior_communes")
        ),
        coalesce("prior_schemes", array()).alias("prior_schemes"),
        "last_funded_year",
    )


def compute_yearly_trend(ledger: DataFrame) -> DataFrame:
    """Build a gap-filled yearly series per commune, with year-over-year change, running total and funding streak."""
    yearly_totals = checkpoint(
        ledger.groupBy("commune_code", "fiscal_year").agg(*projects_and_amount_aggs())
    )
    years = yearly_totals.agg(
        sequence(F.min("fiscal_year"), F.max("fiscal_year"))
    ).scalar()
    communes = (
        yearly_totals.select("commune_code").distinct().withColumn("years", years)
    )
    grid = communes.select("commune_code", explode("years").alias("fiscal_year"))
    filled = grid.join(yearly_totals, ["commune_code", "fiscal_year"], "left").fillna(
        0, ["projects", "amount"]
    )

    window = Window.partitionBy("commune_code").orderBy("fiscal_year")
    last_unfunded_year = F.max(
        when(col("projects") == 0, col("fiscal_year").cast("int"))
    ).over(window)
    return filled.withColumns(
        {
            "amount_change": (col("amount") - lag("amount").over(window)).cast(
                MONEY_TOTAL_TYPE
            ),
            "running_amount": F.sum("amount").over(window).cast(MONEY_TOTAL_TYPE),
            "funded_run": coalesce(
                col("fiscal_year") - last_unfunded_year, row_number().over(window)
            ),
        }
    )


def find_unfunded_communes(
    ledger: DataFrame, zoning: DataFrame, recent_years: int = RECENT_YEARS
) -> DataFrame:
    """Return the communes in ``zoning`` with no positive grant in the ledger's last ``recent_years`` years."""
    grants = (
        ledger.filter(col("amount") > 0)
        .groupBy("commune_code")
        .agg(
            F.max("fiscal_year").alias("last_funded_year"),
            total("amount").alias("earlier_amount"),
        )
    )
    cutoff_year = ledger.agg(F.max("fiscal_year") - recent_years).scalar()
    communes = (
        memberships(zoning)
        .filter(col("commune_code") != BLANK_CODE)
        .join(grants, "commune_code", "left")
    )
    last_funded_year = col("last_funded_year")
    return communes.filter(
        last_funded_year.isNull() | (last_funded_year <= cutoff_year)
    ).select(
        "commune_code",
        department_of().alias("department"),
        "zoned",
        "last_funded_year",
        or_zero("earlier_amount").alias("earlier_amount"),
    )
