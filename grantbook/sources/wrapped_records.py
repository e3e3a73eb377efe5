"""Reassemble multi-line CSV records (quoted fields containing line breaks) from files split across tasks.

A quote only opens a field at the start of that field, so parsing a line depends on whether it starts inside a
quoted field. Each line is therefore evaluated for both start states. These state transitions are composed with
a prefix scan, first within each block of lines and then across blocks, to resolve every line's actual state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    lag,
    last,
    lit,
    ltrim,
    max_by,
    regexp_like,
    when,
    zeroifnull,
)

from grantbook.operators.joins import LookupTable, join_lookup
from grantbook.operators.ordering import collect_sorted_list
from grantbook.schemas import LANDED_LINES_SCHEMA
from grantbook.sources.landing import LINES_PER_BLOCK
from grantbook.workspace import write_scratch_table

# Matches a quoted field without its closing quote.
OPEN_FIELD_PATTERN = '"(?:[^"]++|"")*+'

# Whether a line or range of lines ends inside a quoted field, given that it starts outside or inside one.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


class JoinedLines(NamedTuple):
    """Complete ``records``, numbered by their first line, and the individual lines of ``unclosed`` records."""

    records: DataFrame
    unclosed: DataFrame


def join_wrapped_records(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> JoinedLines:
    """Merge landed ``lines`` into records using their ``field_separator``. Files with no open field avoid a shuffle."""
    header = ltrim("line_text", lit("\N{BYTE ORDER MARK}"))
    text = when(col("line_no") == 1, header).otherwise(col("line_text"))
    has_quote = coalesce(col("line_text").contains('"'), lit(False))
    quote_states_df = lines.select(
        *LANDED_LINES_SCHEMA,
        floor(col("line_no") / lines_per_block).alias("block"),
        (has_quote & _ends_in_open_quote(text)).alias("from_outside"),
        (~has_quote | _ends_in_open_quote(concat(lit('"'), text))).alias("from_inside"),
    )
    multiline_files = LookupTable(
        quote_states_df.filter("from_outside").select("file_id").distinct()
    )
    passthrough_df = multiline_files.join_to(lines, ["file_id"], "left_anti").select(
        *LANDED_LINES_SCHEMA
    )
    if multiline_files.rows.isEmpty():
        return JoinedLines(passthrough_df, passthrough_df.limit(0))

    assigned_df = _assign_lines_to_records(
        multiline_files.join_to(quote_states_df, ["file_id"], "left_semi")
    )
    is_single_line = col("ends_record") & (col("first_line") == col("line_no"))
    merged_df = (
        assigned_df.filter(col("is_closed") & ~is_single_line)
        .groupBy("file_id", "file_name", "feed", "file_year", "first_line")
        .agg(
            array_join(
                collect_sorted_list(["line_no"], ["line_text"])["line_text"], "\n", ""
            ).alias("line_text")
        )
        .withColumnRenamed("first_line", "line_no")
    )
    records = passthrough_df.union(
        assigned_df.filter(is_single_line).select(*LANDED_LINES_SCHEMA)
    ).union(merged_df.select(*LANDED_LINES_SCHEMA))
    return JoinedLines(
        records, assigned_df.filter(~col("is_closed")).select(*LANDED_LINES_SCHEMA)
    )


def _ends_in_open_quote(text: Column) -> Column:
    """Check whether a line, parsed as the start of a record, ends inside an unclosed quoted field."""
    pattern = (
        rf'\A(?:(?:{OPEN_FIELD_PATTERN}"|(?!"))[^%1$s]*+%1$s)*+{OPEN_FIELD_PATTERN}\z'
    )
    return regexp_like(
        text, format_string(pattern, concat(lit("\\"), "field_separator"))
    )


def _assign_lines_to_records(quote_states_df: DataFrame) -> DataFrame:
    """Add each line's ``ends_record`` flag, along with the ``first_line`` and ``is_closed`` flag of its record."""
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    file_window = Window.partitionBy("file_id").orderBy("block")
    last_end_aggs = {
        f"last_end_{name}": F.max(when(~col(name), col("line_no")))
        for name in _QUOTE_STATE_COLUMNS
    }

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def select_by_start_state(prefix: str) -> Column:
        return when(col("starts_inside"), col(f"{prefix}from_inside")).otherwise(
            col(f"{prefix}from_outside")
        )

    previous_end_cols = {
        name: last_end.over(preceding_rows(block_window))
        for name, last_end in last_end_aggs.items()
    }
    lines = write_scratch_table(
        _compose_quote_states(quote_states_df, block_window).withColumns(
            previous_end_cols
        ),
        "quoted",
    )
    blocks = lines.groupBy("file_id", "block").agg(
        *(max_by(name, "line_no").alias(name) for name in _QUOTE_STATE_COLUMNS),
        *(last_end.alias(name) for name, last_end in last_end_aggs.items()),
    )
    start_states_df = _compose_quote_states(blocks, file_window).withColumn(
        "starts_inside", lag("from_outside", 1, False).over(file_window)
    )
    last_end = select_by_start_state("last_end_")
    block_states_df = start_states_df.select(
        "file_id",
        "block",
        "starts_inside",
        F.max(last_end).over(preceding_rows(file_window)).alias("last_end_before"),
        F.max(last_end).over(Window.partitionBy("file_id")).alias("last_end_in_file"),
    )
    return join_lookup(lines, block_states_df, ["file_id", "block"], "inner").select(
        *LANDED_LINES_SCHEMA,
        (coalesce(last_end, "last_end_before", lit(0)) + 1).alias("first_line"),
        (~select_by_start_state("")).alias("ends_record"),
        (col("line_no") <= zeroifnull("last_end_in_file")).alias("is_closed"),
    )


def _compose_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition over ``window`` up to that row.

    A row either preserves the state, toggles it, or resets it to a fixed value. The result therefore depends only
    on the last reset and the parity of the toggle count.
    """
    from_outside, from_inside = map(col, _QUOTE_STATE_COLUMNS)
    parity_df = df.withColumn(
        "flipped",
        F.sum((from_outside & ~from_inside).cast("int")).over(window) % 2 == 1,
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside != col("flipped")),
        ignorenulls=True,
    ).over(window)
    cumulative_states = {
        name: coalesce(last_reset, lit(name == "from_inside")) != col("flipped")
        for name in _QUOTE_STATE_COLUMNS
    }
    return parity_df.withColumns(cumulative_states).drop("flipped")
