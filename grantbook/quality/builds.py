"""Comparison of two ledger builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from grantbook.feeds.ledger import grant_digest
from grantbook.functions.numbers import total


def compare_ledgers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count unchanged, removed and added entries per commune and source, and sum the removed and added amounts.

    Ledgers have no primary key, so entries are matched on all columns and duplicates count individually.
    A grant that changes commune is reported as removed from one and added to the other.
    """
    group_cols = ["commune_code", "source_feed"]

    def hash_and_tag(ledger: DataFrame, is_new: bool) -> DataFrame:
        return ledger.select(
            *group_cols,
            "amount",
            grant_digest().alias("grant"),
            lit(is_new).alias("is_new"),
        )

    grouped = (
        hash_and_tag(old, False)
        .union(hash_and_tag(new, True))
        .groupBy(*group_cols, "amount", "grant")
    )
    grant_counts = grouped.agg(
        count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
    )
    unchanged = least("before", "after")
    changes = {"removed": col("before") - unchanged, "added": col("after") - unchanged}
    return grant_counts.groupBy(*group_cols).agg(
        F.sum(unchanged).alias("entries_unchanged"),
        *(F.sum(count).alias(f"entries_{name}") for name, count in changes.items()),
        *(
            total(count * col("amount")).alias(f"amount_{name}")
            for name, count in changes.items()
        ),
    )
