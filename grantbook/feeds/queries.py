"""Entry points for the load jobs, which read their input tables from ``data_dir``.

Jobs that persist a table write it to ``warehouse``, which defaults to a new one in the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.agency import assess_agency
from grantbook.feeds.context import read_finance, read_income, read_zoning
from grantbook.feeds.green_fund import assess_eligible
from grantbook.feeds.investment import assess_investment
from grantbook.feeds.ledger import (
    INVESTMENT_ONLY_COLUMNS,
    FundingFeeds,
    filter_valid_rows,
    read_green_fund,
    read_override_layers,
    read_overrides,
)
from grantbook.feeds.overrides import merge_layers
from grantbook.rules import NATIONAL_RULES
from grantbook.sources.tables import read_table
from grantbook.sources.warehouse import Warehouse


def load_investment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the in-scope investment grants as ledger rows, before recoding."""
    return filter_valid_rows(
        assess_investment(read_table(spark, data_dir, "investment_grants"))
    )


def load_green_fund_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the in-scope green fund grants as ledger rows, after overrides and before recoding."""
    assessed_df = assess_eligible(
        read_green_fund(spark, data_dir), read_overrides(spark, data_dir)
    )
    return filter_valid_rows(assessed_df).drop(*INVESTMENT_ONLY_COLUMNS)


def load_agency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the agency's awards to in-scope municipalities as ledger rows, before recoding."""
    return filter_valid_rows(
        assess_agency(read_table(spark, data_dir, "agency_aids"))
    ).drop(*INVESTMENT_ONLY_COLUMNS)


def merge_override_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly override layers, with later layers taking precedence."""
    return merge_layers(read_override_layers(spark, data_dir))


def build_ledger(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the ledger built from the three funding feeds."""
    return Warehouse.at(spark, warehouse).write(
        "ledger", FundingFeeds.from_tables(spark, data_dir).ledger()
    )


def build_national_ledger(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the national ledger, attributing agency awards to the recipient's own commune."""
    ledger_df = FundingFeeds.from_tables(spark, data_dir).ledger(NATIONAL_RULES)
    return Warehouse.at(spark, warehouse).write("ledger", ledger_df)


def load_zoning_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the priority programme flags for each commune."""
    return Warehouse.at(spark, warehouse).write("zoning", read_zoning(spark, data_dir))


def load_finance_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the latest year of municipal accounts."""
    return Warehouse.at(spark, warehouse).write(
        "finance", read_finance(spark, data_dir)
    )


def load_income_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the income indicators for each commune."""
    return Warehouse.at(spark, warehouse).write("income", read_income(spark, data_dir))
