"""Entry points that fit and apply the models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.context import Context, read_income
from grantbook.feeds.green_fund import tidy_applications
from grantbook.feeds.ledger import GREEN_FUND_YEARS, read_green_fund
from grantbook.models import grant_size, measures, profiles, regression, repeat_funding
from grantbook.sources.tables import read_ledger


def comparable_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funded commune's nearest socio-economic peers and the funding they received."""
    return profiles.find_comparable_communes(
        read_ledger(spark, data_dir), read_income(spark, data_dir)
    )


def cluster_commune_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's socio-economic cluster and that cluster's mean funding."""
    return profiles.cluster_communes(
        read_ledger(spark, data_dir), read_income(spark, data_dir)
    )


def funding_drivers_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress funding on population, income and priority zoning for each scheme."""
    return regression.fit_funding_regression(
        read_ledger(spark, data_dir), Context.from_tables(spark, data_dir)
    )


def predict_grant_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the grant amount for each investment project in the latest year."""
    return grant_size.predict_grant_amounts(read_ledger(spark, data_dir))


def classify_green_fund_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the measure of each title in the latest green-fund file, training on the earlier files."""
    training = tidy_applications(
        read_green_fund(spark, data_dir, GREEN_FUND_YEARS[:-1])
    )
    latest = tidy_applications(read_green_fund(spark, data_dir, GREEN_FUND_YEARS[-1:]))
    return measures.classify_titles(training, latest)


def predict_repeat_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each known beneficiary is funded again."""
    return repeat_funding.predict_repeat_funding(read_ledger(spark, data_dir))
