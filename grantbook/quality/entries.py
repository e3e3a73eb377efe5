"""Read-only checks for duplicate, inconsistent and outlier ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    is_valid_utf8,
    log,
    substring,
    when,
)

from grantbook.feeds.ledger import grant_digest
from grantbook.functions.codes import department_of
from grantbook.functions.numbers import or_zero, ratio, nan_to_null
from grantbook.functions.text import matching_labels, trimmed_or_empty
from grantbook.operators.joins import join_lookup
from grantbook.operators.quantiles import Quantiles, interpolate_quantile
from grantbook.schemas import LEDGER_SCHEMA, MONEY_TOTAL_TYPE

RATE_TOLERANCE = 0.01
FENCE_FACTOR = 1.5

# With digests truncated to this length, the collision probability across a trillion distinct entries is under 1e-14.
_DIGEST_BYTES = 16


def find_duplicate_entries(ledger: DataFrame) -> DataFrame:
    """Return one row per group of entries identical except for ``entry_id``, with the amount the duplicates add.

    Only the columns needed in the result are shuffled; the rest are compared by digest.
    """
    entry_groups = ledger.groupBy(
        "source_feed",
        "fiscal_year",
        "commune_code",
        "amount",
        _content_digest().alias("content"),
    ).agg(
        F.min("entry_id").alias("first_entry_id"),
        F.max("entry_id").alias("last_entry_id"),
        count("*").alias("copies"),
    )
    surplus = or_zero("amount") * (col("copies") - 1)
    return entry_groups.filter(col("copies") > 1).select(
        "first_entry_id",
        "last_entry_id",
        "copies",
        "source_feed",
        "commune_code",
        "fiscal_year",
        surplus.cast(MONEY_TOTAL_TYPE).alias("surplus_amount"),
    )


def _content_digest() -> Column:
    """Return a short entry hash. Invalid UTF-8 text is appended in full, as the digest may not distinguish it."""
    digest = substring(grant_digest(), 1, _DIGEST_BYTES)
    concatenated = concat_ws(
        " ", *(name for name, dtype in LEDGER_SCHEMA.items() if dtype == "string")
    )
    return when(is_valid_utf8(concatenated), digest).otherwise(
        concat(digest, concatenated.cast("binary"))
    )


def find_rule_violations(
    ledger: DataFrame, rate_tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Return one row per entry and violated consistency rule. A comparison with null is not a violation."""
    amount = col("amount")
    rate = nan_to_null("rate")
    violations = {
        "missing_amount": amount.isNull(),
        "non_positive_amount": amount <= 0,
        "amount_above_cost": amount > col("project_cost"),
        "rate_out_of_range": ~rate.between(0, 1),
        "rate_mismatch": F.abs(rate - ratio(amount, "project_cost")) > rate_tolerance,
        "department_mismatch": col("beneficiary_department") != department_of(),
        "missing_name": trimmed_or_empty("beneficiary_name") == "",
    }
    return ledger.select(
        "entry_id",
        explode(matching_labels(violations)).alias("rule_name"),
        "source_feed",
    )


def find_amount_outliers(
    ledger: DataFrame, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return the grants outside Tukey's fences for their scheme and year.

    Amounts span orders of magnitude, so the quartiles and fences are computed on a log scale.
    """
    group_cols = ["scheme", "fiscal_year"]
    grants = ledger.filter(col("amount") > 0)
    q1 = interpolate_quantile("lower", log)
    q3 = interpolate_quantile("upper", log)
    margin = fence_factor * (q3 - q1)
    quartiles = Quantiles(group_cols, {"lower": 0.25, "upper": 0.75}).of(grants)
    fences = quartiles.select(
        *group_cols, (q1 - margin).alias("low"), (q3 + margin).alias("high")
    )
    log_amount = log("amount")
    outliers = join_lookup(grants, fences, group_cols, "inner").filter(
        ~log_amount.between(col("low"), col("high"))
    )
    return outliers.select(
        "entry_id",
        "commune_code",
        *group_cols,
        "amount",
        when(log_amount < col("low"), "low").otherwise("high").alias("side"),
        exp("low").alias("low_fence"),
        exp("high").alias("high_fence"),
    )
