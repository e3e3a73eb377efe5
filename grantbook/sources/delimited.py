"""Parse lines from many CSV files into records, using each file's own header and separator.

Spark's CSV reader supports one separator and one column order per scan, but landed files vary in both.
This module parses each file's header into a small *layout* row and joins it to the file's lines. A single job
can therefore read any number of files, and a large file is processed by one task per input split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    lower,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from grantbook.functions.text import null_if_empty
from grantbook.operators.joins import LookupTable
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.sources.wrapped_records import OPEN_FIELD_PATTERN, join_wrapped_records
from grantbook.workspace import write_scratch_table

# Maps a file's header array to the 1-based position of a column, or null if the column is missing.
ColumnLocator = Callable[[Column], Column]

# Candidate separators for files that do not declare one, in order of preference.
COMMON_SEPARATORS = (",", ";", "\t", "|")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_FIELD_PATTERN = f'{OPEN_FIELD_PATTERN}"'


@dataclass(frozen=True)
class FileFormat:
    """The candidate separators and column locators for the files of one ``feed``."""

    feed: str
    separators: tuple[str, ...]
    columns: Mapping[str, ColumnLocator]


def locate_by_name(name: str) -> ColumnLocator:
    """Return a locator for the first column whose header equals ``name``."""
    return lambda headers: nullifzero(array_position(headers, name))


def locate_by_predicates(*predicates: Callable[[Column], Column]) -> ColumnLocator:
    """Return a locator for the first lowercased header matching a predicate, trying the predicates in order."""

    def locate(headers: Column) -> Column:
        lowercase_headers = transform(headers, lower)
        return coalesce(
            *(
                nullifzero(
                    array_position(transform(lowercase_headers, predicate), True)
                )
                for predicate in predicates
            )
        )

    return locate


class DelimitedFiles:
    """Parser for landed files in the given formats. Headers are read once, at construction.

    With ``multi_line``, quoted fields may contain line breaks, and ``unclosed`` holds the lines of records with
    an unterminated quote. With ``split_once``, all lines are split eagerly and materialized, for jobs that read
    them several times.
    """

    def __init__(
        self,
        lines: DataFrame,
        *formats: FileFormat,
        multi_line: bool = False,
        split_once: bool = False,
    ) -> None:
        self._read_headers(lines, formats)
        self.unclosed = lines.limit(0)
        if multi_line:
            lines_with_separator = self._layouts.join_to(
                lines, ["file_id"], "inner"
            ).select("*", "layout.field_separator")
            records, self.unclosed = join_wrapped_records(lines_with_separator)
            self._read_headers(records, formats)
        self._stored = (
            write_scratch_table(self._split(formats), "split-lines")
            if split_once
            else None
        )

    def _read_headers(self, lines: DataFrame, formats: tuple[FileFormat, ...]) -> None:
        self._lines = lines
        self._layouts = LookupTable(
            _layouts(
                lines.filter(_matches_formats(formats) & (col("line_no") == 1)), formats
            )
        )

    def layouts(self) -> DataFrame:
        """Return each file's separator, expected field count and the ``absent_columns`` missing from its header."""
        layout_fields = (
            "file_name",
            "feed",
            "field_separator",
            "fields_expected",
            "absent_columns",
        )
        return self._layouts.rows.select(
            "file_id", *(f"layout.{name}" for name in layout_fields)
        )

    def split_lines(self, *formats: FileFormat) -> DataFrame:
        """Return every non-empty data line with its ``fields`` and its actual and expected field counts."""
        return (
            self._split(formats)
            if self._stored is None
            else self._stored.filter(_matches_formats(formats))
        )

    def _split(self, formats: tuple[FileFormat, ...]) -> DataFrame:
        data_lines = self._lines.filter(
            _matches_formats(formats) & (col("line_no") > 1) & (col("line_text") != "")
        )
        lines_with_layout = self._layouts.join_to(
            data_lines, ["file_id"], "inner"
        ).select(
            *data_lines.columns,
            "layout.field_separator",
            "layout.fields_expected",
            "layout.positions",
        )
        split_df = with_columns_no_pushdown(
            lines_with_layout,
            fields=_split_fields(col("line_text"), col("field_separator")),
        )
        return split_df.withColumn("fields_found", size("fields"))

    def all_records(self, file_format: FileFormat) -> DataFrame:
        """Return :meth:`split_lines` with the format's columns extracted as strings.

        Values that are empty, or missing from the file or line, are null.
        """
        column_exprs = {
            name: null_if_empty(try_element_at("fields", col("positions")[index]))
            for index, name in enumerate(file_format.columns)
        }
        return with_columns_no_pushdown(
            self.split_lines(file_format), **column_exprs
        ).drop("fields", "positions")

    def records(self, file_format: FileFormat) -> DataFrame:
        """Return the rows of :meth:`all_records` whose field count matches the header."""
        return self.all_records(file_format).filter(
            col("fields_found") == col("fields_expected")
        )


def _matches_formats(formats: tuple[FileFormat, ...]) -> Column:
    return col("feed").isin([file_format.feed for file_format in formats])


def _layouts(header_lines: DataFrame, formats: tuple[FileFormat, ...]) -> DataFrame:
    """Infer each file's layout, using the first candidate separator that yields the most header fields."""

    def select_by_feed(build_expr: Callable[[FileFormat], Column]) -> Column:
        return coalesce(
            *(when(col("feed") == fmt.feed, build_expr(fmt)) for fmt in formats)
        )

    def parse_header(separator: Column, index: Column) -> Column:
        headers = _split_fields(
            regexp_replace("line_text", _BYTE_ORDER_MARK, ""), separator
        )
        return struct(
            size(headers).alias("width"),
            -index,
            separator.alias("separator"),
            headers.alias("headers"),
        )

    candidates = transform(
        select_by_feed(lambda fmt: lit(list(fmt.separators))), parse_header
    )
    parsed_df = with_columns_no_pushdown(header_lines, best=array_max(candidates))
    positions = select_by_feed(
        lambda fmt: array(
            *(locate(col("best.headers")) for locate in fmt.columns.values())
        )
    )
    column_names = select_by_feed(lambda fmt: lit(list(fmt.columns)))
    layout = struct(
        "file_name",
        "feed",
        col("best.separator").alias("field_separator"),
        col("best.width").alias("fields_expected"),
        "positions",
        F.filter(column_names, lambda _, index: col("positions")[index].isNull()).alias(
            "absent_columns"
        ),
    )
    return parsed_df.withColumn("positions", positions.cast("array<int>")).select(
        "file_id", layout.alias("layout")
    )


def _split_fields(line: Column, separator: Column) -> Column:
    """Split a line into fields, keeping empty ones. Fields may be double-quoted, with inner quotes doubled."""
    escaped_separator = concat(lit("\\"), separator)
    field_pattern = format_string(
        f"((?:{_QUOTED_FIELD_PATTERN})?+[^%1$s]*+)%1$s", escaped_separator
    )
    fields = regexp_extract_all(concat(line, separator), field_pattern, 1)
    return when(line.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(line, escaped_separator)
    )


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Text after the closing quote is kept as is."""
    quoted = regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 0)
    unescaped = replace(substring(quoted, 2, length(quoted) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, substr(field, length(quoted) + 1))
    ).otherwise(field)
