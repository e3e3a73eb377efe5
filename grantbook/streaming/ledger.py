"""Streaming jobs that ingest into the ledger or maintain tables derived from ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from grantbook.feeds.ledger import FundingFeeds
from grantbook.functions.numbers import ratio
from grantbook.functions.text import distinct_values
from grantbook.reports.beneficiaries import identified_entries
from grantbook.reports.communes import (
    MAX_RECENT_PROJECTS,
    get_latest_entries,
    populations,
)
from grantbook.reports.totals import projects_and_amount_aggs
from grantbook.rules import DEFAULT_RULES, Rules
from grantbook.schemas import LEDGER_SCHEMA, MONEY_TYPE, MONEY_TOTAL_TYPE
from grantbook.sources.keyed_table import KeyedTable
from grantbook.sources.tables import read_table_or_empty
from grantbook.streaming.jobs import StreamJob
from grantbook.workspace import write_scratch_table

_COMMUNE_TOTALS_SCHEMA = {
    "commune_code": "string",
    "projects": "bigint",
    "amount": MONEY_TOTAL_TYPE,
    "first_year": "smallint",
    "last_year": "smallint",
    "scheme_count": "bigint",
    "amount_per_inhabitant": "double",
}
_ALERTS_SCHEMA = {
    "beneficiary_id": "string",
    "fiscal_year": "smallint",
    "source_feeds": "array<string>",
    "projects": "bigint",
    "amount": MONEY_TOTAL_TYPE,
}
_RECENT_PROJECTS_SCHEMA = {
    "commune_code": "string",
    "list_pos": "int",
    "entry_id": "bigint",
    "fiscal_year": "smallint",
    "scheme": "string",
    "amount": MONEY_TYPE,
}


def ledger_ingest(
    feeds: FundingFeeds, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build a job that appends all three feeds to a ledger. The file sink commits each batch exactly once."""
    ledger_df = feeds.ledger(rules)
    path = f"{folder}/table"
    writer = ledger_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer,
        folder,
        lambda: read_table_or_empty(ledger_df.sparkSession, path, LEDGER_SCHEMA),
    )


def commune_totals(
    entries_df: DataFrame, finance_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains each commune's totals and funding per inhabitant.

    The state store holds one small row per commune. Populations are snapshotted when the job is built.
    """
    table = KeyedTable(
        entries_df.sparkSession,
        f"{folder}/table",
        _COMMUNE_TOTALS_SCHEMA,
        ["commune_code"],
    )
    totals_df = entries_df.groupBy("commune_code").agg(
        *projects_and_amount_aggs(),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        size(collect_set("scheme")).alias("scheme_count"),
    )
    enriched_df = totals_df.join(
        write_scratch_table(populations(finance_df), "populations"),
        "commune_code",
        "left",
    )
    return _build_upsert_job(
        enriched_df.withColumn("amount_per_inhabitant", ratio("amount", "population")),
        table,
        folder,
    )


def build_multi_source_alerts_job(entries_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains one alert per beneficiary id and year with multiple sources, totalling all its grants."""
    keys = ["beneficiary_id", "fiscal_year"]
    table = KeyedTable(entries_df.sparkSession, f"{folder}/table", _ALERTS_SCHEMA, keys)
    sources = distinct_values("source_feed").alias("source_feeds")
    yearly_totals_df = (
        identified_entries(entries_df)
        .groupBy(*keys)
        .agg(sources, *projects_and_amount_aggs())
    )
    return _build_upsert_job(
        yearly_totals_df.filter(size("source_feeds") > 1), table, folder
    )


def _build_upsert_job(
    aggregated_df: DataFrame, table: KeyedTable, folder: str
) -> StreamJob:
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(writer, folder, table.read)


def recent_projects(
    entries_df: DataFrame, folder: str, limit: int = MAX_RECENT_PROJECTS
) -> StreamJob:
    """Build a job that maintains the ``limit`` most recent entries per commune.

    An entry outside a commune's top N can never re-enter it, so the output table is the only state needed.
    """
    table = KeyedTable(
        entries_df.sparkSession,
        f"{folder}/table",
        _RECENT_PROJECTS_SCHEMA,
        ["commune_code"],
    )
    columns = [name for name in _RECENT_PROJECTS_SCHEMA if name != "list_pos"]

    def rerank_entries(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return get_latest_entries(
            existing_df.select(*columns).union(new_df.select(*columns)), limit
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            get_latest_entries(batch_df, limit),
            rerank_entries,
            name=f"batch-{batch_id}",
        )

    return StreamJob(
        entries_df.select(*columns).writeStream.foreachBatch(merge_batch),
        folder,
        table.read,
    )
