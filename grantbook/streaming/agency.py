"""Streaming aggregation of deduplicated agency awards by agreement month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, substring, when

from grantbook.functions.numbers import parse_leading_date, parse_money, total
from grantbook.functions.text import trimmed_or_empty
from grantbook.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, RAW_AGENCY_SCHEMA
from grantbook.sources.keyed_table import KeyedTable
from grantbook.streaming.jobs import StreamJob

UNKNOWN_MONTH = "unknown"

_MONTHLY_AWARDS_SCHEMA = {
    "agreement_month": "string",
    "awards": "bigint",
    "amount": MONEY_TOTAL_TYPE,
    "largest_amount": MONEY_TYPE,
}


def build_monthly_awards_job(raw_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains the monthly count, sum and maximum of distinct awards with a positive amount.

    The state store holds one row per award. Deduplication uses an aggregation rather than ``dropDuplicates``
    because partial aggregation combines duplicates before the shuffle. An award is new in the current
    micro-batch if its first-seen and last-seen timestamps are equal.
    """
    table = KeyedTable(
        raw_df.sparkSession,
        f"{folder}/table",
        _MONTHLY_AWARDS_SCHEMA,
        ["agreement_month"],
    )
    trimmed_df = raw_df.select(
        *(trimmed_or_empty(name).alias(name) for name in RAW_AGENCY_SCHEMA)
    )
    amount = parse_money(col("montant"))
    timestamped_df = trimmed_df.filter(amount > 0).withColumn(
        "seen_at", current_timestamp()
    )
    awards_df = timestamped_df.groupBy(*RAW_AGENCY_SCHEMA).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
    has_valid_date = parse_leading_date(col("date_convention")).isNotNull()
    new_awards_df = awards_df.filter("is_new").select(
        when(has_valid_date, substring("date_convention", 1, 7))
        .otherwise(UNKNOWN_MONTH)
        .alias("agreement_month"),
        lit(1).alias("awards"),
        amount.alias("amount"),
        amount.alias("largest_amount"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _aggregate_by_month(batch_df),
            lambda existing_df, new_df: _aggregate_by_month(
                existing_df.unionByName(new_df)
            ),
            f"batch-{batch_id}",
        )

    return StreamJob(
        new_awards_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        folder,
        table.read,
    )


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy("agreement_month").agg(
        F.sum("awards").alias("awards"),
        total("amount").alias("amount"),
        F.max("largest_amount").alias("largest_amount"),
    )
