"""Logistic regression model of the probability that a known beneficiary is funded again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, exp, log, when

from grantbook.reports.beneficiaries import identified_entries
from grantbook.workspace import checkpoint

TARGET_YEAR = 2024

# Fitted weights are rounded to this many decimal places because further digits depend on row order.
_WEIGHT_DECIMALS = 4


def predict_repeat_funding(ledger: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Return each id funded before ``year``, with its ``probability`` of funding that year and the actual outcome.

    A logistic regression is trained to predict the last year with data before ``year`` from the preceding
    history, then applied to the full history before ``year``. No data from ``year`` or later leaks into it.
    """
    entries = identified_entries(ledger).filter(col("fiscal_year") <= year)
    yearly_counts = checkpoint(
        entries.groupBy("beneficiary_id", "fiscal_year").agg(
            count("*").alias("projects")
        )
    )
    training_year = (
        yearly_counts.filter(col("fiscal_year") < year)
        .agg(F.max("fiscal_year"))
        .first()[0]
    )
    log_odds = _fit_log_odds(
        _build_funding_history(
            yearly_counts, year if training_year is None else training_year
        )
    )
    return _build_funding_history(yearly_counts, year).select(
        "beneficiary_id",
        "prior_projects",
        "funded_again",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _build_funding_history(yearly_counts: DataFrame, year: int) -> DataFrame:
    """Return each id's funding history as of the start of ``year``, with the ``funded_again`` label for that year."""
    is_prior_year = col("fiscal_year") < year
    history = yearly_counts.groupBy("beneficiary_id").agg(
        F.sum(when(is_prior_year, col("projects"))).alias("prior_projects"),
        count_if(is_prior_year).alias("funded_years"),
        (year - F.min("fiscal_year")).alias("years_known"),
        bool_or(col("fiscal_year") == year).alias("funded_again"),
    )
    return history.filter(col("funded_years") > 0)


def _feature_columns() -> list[Column]:
    return [
        log("prior_projects"),
        log("years_known"),
        col("funded_years") / col("years_known"),
    ]


def _fit_log_odds(history: DataFrame) -> Column:
    weighted_examples = checkpoint(
        history.groupBy(
            "prior_projects", "funded_years", "years_known", "funded_again"
        ).count()
    )
    if weighted_examples.select("funded_again").distinct().count() < 2:
        # Fitting requires both classes, so fall back to odds that increase with the number of prior projects.
        return log("prior_projects")
    training = weighted_examples.select(
        array_to_vector(array(*_feature_columns())).alias("features"),
        col("funded_again").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001).fit(training)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return intercept + sum(
        weight * feature for weight, feature in zip(weights, _feature_columns())
    )
