"""Column expressions for parsing numbers and dates, and for summing and rounding monetary amounts.

Amounts always use decimal types, because a distributed sum of doubles depends on the summation order.
The parsers ignore surrounding whitespace and return null for anything outside the expected format. A plain
cast would also accept 'NaN', '1e3' or '12d'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nanvl,
    regexp_extract,
    replace,
    translate,
    when,
)

from grantbook.functions.text import PADDING_PATTERN, as_column, null_if_empty
from grantbook.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

YEAR_PATTERN = "[0-9]{4}"


def number_pattern(decimal_mark: str = ".") -> str:
    """Return the regex for a plain number: an optional minus sign, 1 to 15 digits and an optional fractional part."""
    return f"-?[0-9]{{1,15}}(?:[{decimal_mark}][0-9]+)?"


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return null_if_empty(
        regexp_extract(text, rf"\A{PADDING_PATTERN}({pattern}){PADDING_PATTERN}\z", 1)
    )


def parse_number(
    text: Column | str, kind: str = "double", decimal_mark: str = "."
) -> Column:
    """Parse a plain number as the Spark data type ``kind``. Decimal types round half up."""
    number = _extract_full_match(text, number_pattern(decimal_mark))
    return (
        number if decimal_mark == "." else replace(number, lit(decimal_mark), lit("."))
    ).try_cast(kind)


def parse_money(text: Column | str) -> Column:
    """Parse a plain number as a decimal amount in euros, rounded to the cent."""
    return parse_number(text, MONEY_TYPE)


def parse_typed_money(text: Column | str) -> Column:
    """Parse a manually entered amount, allowing spaces or no-break spaces between digits and a decimal comma or point."""
    return parse_money(translate(text, ", \xa0", "."))


def parse_smallint(text: Column | str) -> Column:
    """Parse a string of digits as a smallint, returning null on overflow."""
    return _extract_full_match(text, "[0-9]+").try_cast("smallint")


def parse_year(text: Column | str) -> Column:
    """Parse a year of exactly four digits."""
    return _extract_full_match(text, YEAR_PATTERN).try_cast("smallint")


def parse_leading_date(text: Column | str) -> Column:
    """Parse a valid yyyy-MM-dd date at the start of the text, ignoring any trailing characters."""
    return null_if_empty(
        regexp_extract(
            text, rf"\A{PADDING_PATTERN}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})", 1
        )
    ).try_cast("date")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: return the exact sum of amounts, optionally filtered by ``where``, or 0 if there are none."""
    filtered_value = value if where is None else when(where, as_column(value))
    return or_zero(F.sum(filtered_value)).cast(MONEY_TOTAL_TYPE)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(as_column(value) > 0, as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None))


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, with ties going to the even value."""
    return bround(value, 0).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null unless the denominator is positive."""
    return as_column(numerator).cast("double") / positive_or_null(denominator).cast(
        "double"
    )
