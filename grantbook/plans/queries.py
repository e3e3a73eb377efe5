"""Entry points for jobs that read the tables in a data folder and persist their output.

Each job writes to its own location under ``warehouse``, which defaults to a new warehouse in the session's
shared folder. The data folder is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grantbook.feeds.context import Context
from grantbook.feeds.investment import assess_investment
from grantbook.feeds.ledger import (
    GREEN_FUND_YEARS,
    FundingFeeds,
    build_ledger_rows,
    read_green_fund,
    read_override_layers,
)
from grantbook.plans.export import export, summarize_export
from grantbook.plans.green_fund_updates import ApplicationRegister, LocatedGrantStore
from grantbook.plans.ingest import RawStore
from grantbook.plans.publish import publish, summarize_published_objects
from grantbook.plans.rebuild import rebuild, rebuild_from_lines
from grantbook.plans.refresh import StoredLedger, build_refresh_report
from grantbook.plans.review import (
    REVIEW_QUERIES,
    ReviewQuery,
    summarize_query_results,
    write_query_results,
)
from grantbook.sources.tables import read_ledger, read_table
from grantbook.sources.warehouse import Warehouse


def full_rebuild(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild tables, views, checks and export from the six raw feeds; return the exported commune cards."""
    feeds = FundingFeeds.from_tables(spark, data_dir)
    context = Context.from_tables(spark, data_dir)
    return rebuild(feeds, context, Warehouse.at(spark, warehouse)).result_sets[
        "COMMUNES"
    ]


def full_rebuild_from_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the full rebuild from the CSV and JSON files in the ``landed_lines`` table, one record per line.

    Use :func:`grantbook.plans.rebuild.rebuild_from_folder` for files that are still in a landing folder.
    """
    lines = read_table(spark, data_dir, "landed_lines")
    return rebuild_from_lines(
        lines, Warehouse.at(spark, warehouse), multi_line=False
    ).result_sets["COMMUNES"]


def export_result_sets(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export the seven result sets from the stored ledger; return counts and totals for the written output."""
    ledger = read_ledger(spark, data_dir)
    context = Context.if_in_tables(spark, data_dir)
    return summarize_export(
        export(ledger, context, Warehouse.at(spark, warehouse).path("export"))
    )


def publish_sql_views(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the context tables, register them and the ledger, create the views; return row counts per object."""
    context = Warehouse.at(spark, warehouse).write_all(
        Context.from_tables(spark, data_dir)._asdict()
    )
    publish({"ledger": read_ledger(spark, data_dir), **context})
    return summarize_published_objects(spark)


def resume_file_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest the landed files in four runs (stopped halfway, resumed, no-op, forced); return the inventory."""
    landed_df = read_table(spark, data_dir, "landed_lines")
    store = RawStore(spark, Warehouse.at(spark, warehouse).path("raw"))
    store.ingest(
        landed_df, stop_after=landed_df.filter(col("line_no") == 1).count() // 2
    )
    store.ingest(landed_df)
    store.ingest(landed_df)
    store.ingest(landed_df, force=True)
    return store.inventory()


def merge_late_overrides(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the green fund without the latest override layer, then merge that layer; return the change set."""
    feed_df = read_green_fund(spark, data_dir)
    layers = read_override_layers(spark, data_dir)
    is_latest = col("layer").eqNullSafe(layers.agg(F.max("layer")).first()[0])
    store = LocatedGrantStore(spark, Warehouse.at(spark, warehouse).path("green_fund"))
    store.load(feed_df, layers.filter(~is_latest))
    return store.merge_overrides(
        feed_df, layers.filter(~is_latest), layers.filter(is_latest)
    )


def upsert_green_fund_applications(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the yearly green-fund files, in order, into one record per application; return the table."""
    register = ApplicationRegister(
        spark, Warehouse.at(spark, warehouse).path("applications")
    )
    for year in GREEN_FUND_YEARS:
        register.merge_edition(read_green_fund(spark, data_dir, [year]))
    return register.table.read()


def refresh_ledger_year(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the latest investment file into a working copy of the ledger; return the changes per year."""
    original_df = read_ledger(spark, data_dir)
    investment_df = read_table(spark, data_dir, "investment_grants")
    working_ledger = StoredLedger(
        spark, Warehouse.at(spark, warehouse).path("working_ledger")
    )
    working_ledger.replace(original_df)
    latest_year = investment_df.agg(F.max("file_year")).first()[0]
    added_df = original_df.limit(0)
    if latest_year is not None:
        republished_df = build_ledger_rows(
            assess_investment(investment_df.filter(col("file_year") == latest_year))
        )
        added_df = working_ledger.refresh_investment_year(republished_df, latest_year)
    return build_refresh_report(
        original_df, added_df, working_ledger.read(), latest_year
    )


def query_built_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    queries: Sequence[ReviewQuery] = REVIEW_QUERIES,
) -> DataFrame:
    """Write the four tables and run ``queries`` against them only; return each result's row count and amount."""
    store = Warehouse.at(spark, warehouse)
    ledger = FundingFeeds.from_tables(spark, data_dir).ledger()
    context = Context.from_tables(spark, data_dir)
    store.write_all({"ledger": ledger, **context._asdict()})
    return summarize_query_results(write_query_results(store, queries), queries)
