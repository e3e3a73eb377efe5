"""Named queries that run the data quality audits on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.context import Context
from grantbook.feeds.green_fund import assess_eligible, tidy_applications
from grantbook.feeds.ledger import FundingFeeds, read_green_fund, read_overrides
from grantbook.feeds.queries import build_ledger, build_national_ledger
from grantbook.quality import builds, entries, loads, locations
from grantbook.sources.tables import read_ledger, read_table


def _compute_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.summarize_load_outcomes(
        FundingFeeds.from_tables(spark, data_dir).assess()
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, loaded and dropped per funding file."""
    return loads.load_audit(_compute_load_outcomes(spark, data_dir))


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dropped rows by funding file and drop reason."""
    return loads.drop_audit(_compute_load_outcomes(spark, data_dir))


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and amounts reassigned by each commune recode rule."""
    return loads.recode_audit(_compute_load_outcomes(spark, data_dir))


def republished_green_fund_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find green-fund applications that a build counts in more than one year."""
    assessed = assess_eligible(
        read_green_fund(spark, data_dir), read_overrides(spark, data_dir)
    )
    return loads.find_republished_grants(assessed)


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the communes covered by each context feed."""
    return loads.context_coverage(Context.from_tables(spark, data_dir))


def repeated_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants that were loaded more than once."""
    return entries.find_duplicate_entries(read_ledger(spark, data_dir))


def ledger_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries with missing or inconsistent values."""
    return entries.find_rule_violations(read_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants whose amount is an outlier for their scheme and year."""
    return entries.find_amount_outliers(read_ledger(spark, data_dir))


def unmatched_commune_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funded communes that are missing or duplicated in a context feed."""
    return locations.find_unmatched_codes(
        read_ledger(spark, data_dir), Context.from_tables(spark, data_dir)
    )


def misnamed_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communes whose display name does not match their official name."""
    return locations.find_misnamed_communes(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "commune_zoning")
    )


def location_versus_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipal grants that a build would assign to a commune other than the beneficiary's."""
    return locations.find_location_id_mismatches(
        FundingFeeds.from_tables(spark, data_dir).ledger()
    )


def override_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location override recovers, reassigns, confirms or drops rows, or is unused."""
    applications = tidy_applications(read_green_fund(spark, data_dir))
    return locations.summarize_override_effects(
        applications, read_overrides(spark, data_dir)
    )


def compare_ledger_builds(
    spark: SparkSession, data_dir: str, old: str | None = None, new: str | None = None
) -> DataFrame:
    """Report the grants and amounts added and removed per commune between two stored ledgers.

    ``old`` and ``new`` are warehouse or data folder paths. If omitted, the regional and the national ledger
    respectively are built from ``data_dir``.
    """
    old_ledger = read_ledger(spark, old) if old else build_ledger(spark, data_dir)
    new_ledger = (
        read_ledger(spark, new) if new else build_national_ledger(spark, data_dir)
    )
    return builds.compare_ledgers(old_ledger, new_ledger)
