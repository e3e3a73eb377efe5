"""Shared column expressions and helpers for adding result columns to DataFrames of any schema."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    translate,
    xxhash64,
)

from grantbook.operators.joins import join_lookup
from grantbook.operators.projections import unique_column_name

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Zero-based, half-open ranges of word positions: [start, end).
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def text_key() -> Column:
    """Hash the ``text`` column to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup(
    df: DataFrame, lookup: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup`` onto ``df``, replacing any columns of the same name.

    ``on`` maps each join key of the lookup to an expression over ``df``. The join is null-safe. The lookup
    is broadcast if its measured size is small enough; otherwise its hot keys are salted.
    """
    key_col = unique_column_name(df, "key")
    values_col = unique_column_name(df, "found")
    value_names = [name for name in lookup.columns if name not in on]
    packed_lookup = lookup.select(
        F.struct(*on).alias(key_col), F.struct(*value_names).alias(values_col)
    )
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in on.items()))
    )
    return expand_struct(
        join_lookup(keyed_df, packed_lookup, [key_col]), col(values_col)
    ).drop(key_col, values_col)
