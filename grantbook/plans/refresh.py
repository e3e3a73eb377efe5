"""Incremental refresh: merge a republished yearly investment file into a stored ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from grantbook.feeds.ledger import grant_digest
from grantbook.functions.numbers import total
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import with_row_number
from grantbook.operators.projections import require_non_null
from grantbook.rules import INVESTMENT
from grantbook.schemas import (
    LEDGER_SCHEMA,
    LEDGER_REQUIRED_COLUMNS,
    LEDGER_WITH_ID_SCHEMA,
    conform_to_schema,
)
from grantbook.sources.merging import StagedChanges
from grantbook.sources.tables import read_table_or_empty, write_table
from grantbook.sources.warehouse import LEDGER_PARTITION_COLUMNS
from grantbook.workspace import checkpoint


class StoredLedger:
    """A ledger table with ``entry_id``, partitioned by source and year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._late_rows = StagedChanges(spark, path, self._append_missing)

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        # Spark reads an empty partition value back as null. source_feed is never null, so restore the empty string.
        return read_table_or_empty(self.spark, self.path, LEDGER_WITH_ID_SCHEMA).fillna(
            "", ["source_feed"]
        )

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the ledger with ``entries``. A null in a required column fails the job."""
        self._late_rows.finish_interrupted()
        write_table(
            require_non_null(
                conform_to_schema(entries, LEDGER_WITH_ID_SCHEMA),
                LEDGER_REQUIRED_COLUMNS,
            ),
            self.path,
            LEDGER_PARTITION_COLUMNS,
        )

    def refresh_investment_year(self, file_rows: DataFrame, year: int) -> DataFrame:
        """Overwrite the investment partition for ``year`` and append the file's late-arriving rows for other years.

        A late row is skipped if an identical entry is already stored. Only the year's partition is rewritten.
        New ids follow the highest retained id, late rows first, so a repeated or restarted refresh
        produces the same table, including ids. Returns the added entries.
        """
        self._late_rows.finish_interrupted()
        retained = self.read().filter(~is_investment_for_year(year))
        is_target_year = col("fiscal_year") == year
        file_rows = checkpoint(require_non_null(file_rows, LEDGER_REQUIRED_COLUMNS))
        late_rows = filter_new_entries(
            file_rows.filter(~is_target_year),
            retained.filter(col("source_feed") == INVESTMENT),
        )
        max_id = retained.agg(F.max("entry_id")).first()[0] or 0
        numbered = with_row_number(
            late_rows.unionByName(file_rows.filter(is_target_year)),
            [is_target_year, *LEDGER_SCHEMA],
            "entry_id",
        )
        added = numbered.withColumn("entry_id", col("entry_id") + max_id)

        partition_path = f"{self.path}/source_feed={INVESTMENT}/fiscal_year={year}"
        write_table(
            added.filter(is_target_year).drop(*LEDGER_PARTITION_COLUMNS), partition_path
        )
        self._late_rows.commit(added.filter(~is_target_year))
        return added

    def _append_missing(self, staged: DataFrame) -> None:
        min_id = staged.agg(F.min("entry_id")).first()[0]
        if min_id is not None:
            already_appended = self.read().filter(col("entry_id") >= min_id)
            missing = staged.join(already_appended, "entry_id", "left_anti").hint(
                "rebalance", *LEDGER_PARTITION_COLUMNS
            )
            missing.write.mode("append").partitionBy(*LEDGER_PARTITION_COLUMNS).parquet(
                self.path
            )


def is_investment_for_year(year: int | None) -> Column:
    """Return a predicate matching the ledger entries that the investment file for ``year`` replaces."""
    return (col("source_feed") == INVESTMENT) & col("fiscal_year").eqNullSafe(year)


def filter_new_entries(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``rows`` not already in ``stored``. Scans only the years in ``rows`` and compares only digests."""
    years = [row.fiscal_year for row in rows.select("fiscal_year").distinct().collect()]
    incoming = rows.withColumn("grant", grant_digest())
    stored_digests = stored.filter(col("fiscal_year").isin(years)).select(
        grant_digest().alias("grant")
    )
    matched_digests = join_lookup(
        stored_digests, incoming.select("grant").distinct(), ["grant"], "left_semi"
    ).distinct()
    return join_lookup(incoming, matched_digests, ["grant"], "left_anti").drop("grant")


def summarize_partitions(ledger: DataFrame) -> DataFrame:
    """Return the entry count (``entries``) and total ``amount`` per source and year."""
    return ledger.groupBy(*LEDGER_PARTITION_COLUMNS).agg(
        count("*").alias("entries"), total("amount").alias("amount")
    )


def build_refresh_report(
    before: DataFrame, added: DataFrame, after: DataFrame, year: int | None
) -> DataFrame:
    """Report the effect of refreshing ``year`` per source and year. The three inputs are counted independently."""
    report = summarize_partitions(after)
    for name, entries in {"entries_before": before, "entries_added": added}.items():
        counts = entries.groupBy(*LEDGER_PARTITION_COLUMNS).agg(count("*").alias(name))
        report = report.join(counts, list(LEDGER_PARTITION_COLUMNS), "full").fillna(0)
    removed_count = when(is_investment_for_year(year), col("entries_before")).otherwise(
        0
    )
    return report.select(
        *LEDGER_PARTITION_COLUMNS,
        "entries_before",
        removed_count.alias("entries_removed"),
        "entries_added",
        col("entries").alias("entries_after"),
        col("amount").alias("amount_after"),
    )
