"""Entry points that run the streaming jobs over all available data in a data folder.

Each function returns its job's output table. Passing the ``folder`` of a previous run processes only the
files added since that run; by default the job starts from scratch in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.context import read_finance
from grantbook.feeds.ledger import FundingFeeds, read_green_fund, read_override_layers
from grantbook.sources.tables import stream_table
from grantbook.streaming import ledger
from grantbook.streaming.agency import build_monthly_awards_job
from grantbook.streaming.relocation import build_relocated_totals_job
from grantbook.workspace import new_folder_path


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append new rows from the three funding feeds to the ledger and return it."""
    feeds = FundingFeeds.from_tables(spark, data_dir, read=stream_table)
    return ledger.ledger_ingest(
        feeds, folder or new_folder_path(spark, "ledger-ingest")
    ).catch_up()


def stream_commune_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each commune's totals and funding per inhabitant."""
    entries_df = stream_table(spark, data_dir, "funding_ledger")
    finance_df = read_finance(spark, data_dir)
    return ledger.commune_totals(
        entries_df, finance_df, folder or new_folder_path(spark, "commune-totals")
    ).catch_up()


def stream_multi_source_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return alerts for beneficiaries funded by multiple sources in the same year."""
    entries_df = stream_table(spark, data_dir, "funding_ledger")
    return ledger.build_multi_source_alerts_job(
        entries_df, folder or new_folder_path(spark, "alerts")
    ).catch_up()


def stream_recent_projects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each commune's most recent projects."""
    entries_df = stream_table(spark, data_dir, "funding_ledger")
    return ledger.recent_projects(
        entries_df, folder or new_folder_path(spark, "recent-projects")
    ).catch_up()


def stream_agency_monthly(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return deduplicated agency awards aggregated by agreement month."""
    awards_df = stream_table(spark, data_dir, "agency_aids")
    return build_monthly_awards_job(
        awards_df, folder or new_folder_path(spark, "agency-monthly")
    ).catch_up()


def stream_green_fund_relocation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return green-fund totals per commune, updated as location overrides arrive."""
    green_fund_df = read_green_fund(spark, data_dir, read=stream_table)
    overrides_df = read_override_layers(spark, data_dir, read=stream_table)
    return build_relocated_totals_job(
        green_fund_df, overrides_df, folder or new_folder_path(spark, "relocation")
    ).catch_up()
