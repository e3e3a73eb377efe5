"""Generic row-level transformations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, raise_error, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however many downstream filters reference them.

    Spark pushes a filter below a projection by inlining the projected expression, once per reference.
    It cannot push such a filter below a generator, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def require_non_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a lazy check that fails the job on a null in any of ``columns``. Requires no extra pass over the data."""
    return rows.withColumns(
        {
            name: coalesce(name, raise_error(f"required column {name} is null"))
            for name in columns
        }
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
