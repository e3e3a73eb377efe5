"""Prediction of investment grant amounts, as a baseline for the latest year's decisions.

A grant is modelled as a share of the project's cost. The expected share is the median for the project's
scheme, multiplied by a commune factor that captures the commune's typical deviation from that median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    rint,
)

from grantbook.functions.numbers import or_zero, ratio
from grantbook.operators.joins import LookupTable, join_lookup
from grantbook.operators.quantiles import Quantiles, interpolate_quantile
from grantbook.rules import INVESTMENT

# Fallback percentage of the project cost, used when there are no earlier years to train on.
DEFAULT_PERCENT = 40.0

# Log deviations from the scheme median are clipped to this bound to limit the impact of data entry errors.
MAX_DEVIATION = 0.3

# Pseudo-count of median grants per commune, which shrinks the factor towards 1 for communes with few grants.
PRIOR_GRANTS = 3


def predict_grant_amounts(ledger: DataFrame) -> DataFrame:
    """Return the ``predicted_amount`` of each investment grant in the latest year, trained on earlier years."""
    is_usable = (
        (col("source_feed") == INVESTMENT)
        & (col("amount") > 0)
        & (col("project_cost") > 0)
    )
    grants = ledger.filter(is_usable)
    latest_year = lit(grants.agg(F.max("fiscal_year")).first()[0])
    percent = greatest(rint(ratio("amount", "project_cost") * 10_000), lit(1)) / 100
    training = grants.filter(col("fiscal_year") < latest_year).select(
        "scheme", "commune_code", percent.alias("amount")
    )

    medians = Quantiles(["scheme"], {"middle": 0.5}).of(training)
    scheme_lookup = LookupTable(
        medians.select("scheme", interpolate_quantile("middle").alias("usual_percent"))
    )
    deviation = log(col("amount") / col("usual_percent"))
    clipped = least(greatest(deviation, lit(-MAX_DEVIATION)), lit(MAX_DEVIATION))
    # Sum as decimals so that the model does not depend on row order.
    log_factor = ratio(F.sum(clipped.cast("decimal(8,6)")), count("*") + PRIOR_GRANTS)
    commune_effects = (
        scheme_lookup.join_to(training, ["scheme"])
        .groupBy("commune_code")
        .agg(log_factor.alias("leaning"))
    )

    fallback_percent = (
        scheme_lookup.rows.agg(median("usual_percent")).first()[0] or DEFAULT_PERCENT
    )
    latest_grants = scheme_lookup.join_to(
        grants.filter(col("fiscal_year") == latest_year), ["scheme"]
    )
    predicted_share = (
        coalesce("usual_percent", lit(fallback_percent)) / 100 * exp(or_zero("leaning"))
    )
    return join_lookup(latest_grants, commune_effects, ["commune_code"]).select(
        "entry_id",
        "scheme",
        "project_cost",
        "amount",
        (col("project_cost") * predicted_share).alias("predicted_amount"),
    )
