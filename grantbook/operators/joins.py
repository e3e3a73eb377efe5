"""Skew-resistant joins of fact tables to lookup tables that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from grantbook.operators.projections import unique_column_name
from grantbook.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.grantbook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Each hot key is salted into up to NUM_SALT_BUCKETS buckets. Any other key has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000
NUM_SALT_BUCKETS = 256

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class LookupTable:
    """A table with few rows per key, checkpointed and measured once to choose the join strategy.

    A small table is broadcast, so the facts are not shuffled; adaptive query execution (AQE) would switch to
    a broadcast only after shuffling them. A large table uses a salted join. The hot keys of a stream cannot
    be counted in advance, so splitting them is left to AQE.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = checkpoint(rows)
        self.is_small = fits_broadcast(self.rows)

    def join_to(
        self, facts: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``facts`` with the lookup table. ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return facts.join(broadcast(self.rows), list(on), how)
        if facts.isStreaming:
            return facts.join(self.rows.hint("merge"), list(on), how)
        return salted_join(facts, self.rows, on, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` with a single-use :class:`LookupTable`."""
    return LookupTable(lookup).join_to(facts, on, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows``, not the planner's estimate, is within the broadcast limit."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return measure_size_bytes(rows) <= int(limit)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts the fact rows of hot keys and replicates their lookup rows.

    The salt is derived from the fact row's source partition id. Unlike a random number, it is stable across
    task retries, and unlike a row hash, it also distributes identical rows.
    """
    keys = list(on)
    top_key_counts = (
        facts.groupBy(*keys).count().orderBy(desc("count")).limit(MAX_HOT_KEYS)
    )
    salt_col = unique_column_name(facts, "salt")
    num_salts_col = unique_column_name(facts, "salts")
    hot_keys = broadcast(
        checkpoint(
            top_key_counts.select(
                *keys, least("count", lit(NUM_SALT_BUCKETS)).alias(num_salts_col)
            )
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))
    salted_facts = facts.join(hot_keys, keys, "left").withColumn(
        salt_col, spark_partition_id() % num_salts
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted_facts.drop(num_salts_col).join(
        replicated_lookup.drop(num_salts_col).hint("merge"), [*keys, salt_col], how
    )
    return joined.drop(salt_col)


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the approximate size in bytes of ``rows`` in a hash table, computed by scanning the data."""
    row_bytes = sum(
        (_field_bytes(field) for field in rows.schema), lit(_ROW_OVERHEAD_BYTES)
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return lit(_FIELD_BYTES)
    return coalesce(octet_length(col(field.name).cast("string")), lit(0)) + _FIELD_BYTES
