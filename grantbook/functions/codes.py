"""Column expressions for commune codes, departments and organisation IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    greatest,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
)

from grantbook.functions.text import as_column, trimmed

CODE_LENGTH = 5
ID_LENGTH = 9
BLANK_CODE = "0" * CODE_LENGTH

# Placeholder values that the green fund feed uses for a missing commune code.
MISSING_CODES = ("", "NULL", "nan", "0")

# Two-digit ID prefixes for each type of public body.
ID_PREFIXES = {
    "commune": ("21",),
    "epci": ("20", "24", "25", "26"),
    "departement": ("22",),
    "region": ("23",),
}
OTHER_TYPE = "autre"


def fitted_code(text: Column | str) -> Column:
    """Trim a commune code, then zero-pad or truncate it to five characters."""
    return lpad(trimmed(text), CODE_LENGTH, "0")


def zero_padded(code: Column | str, width: int = CODE_LENGTH) -> Column:
    """Left-pad a code with zeros to ``width``. Longer codes are never truncated."""
    return lpad(code, greatest(F.length(code), lit(width)), "0")


def department_of(commune_code: Column | str = "commune_code") -> Column:
    """Extract the department code from a commune code."""
    return substring(commune_code, 1, 2)


def normalised_department(text: Column | str) -> Column:
    """Normalise a numeric department code to two digits ('4' and '004' become '04'). Others are only trimmed."""
    text = trimmed(text)
    return when(
        text.rlike(r"\A[0-9]+\z"), lpad(regexp_replace(text, r"\A0+", ""), 2, "0")
    ).otherwise(text)


def in_departments(department: Column, departments: Sequence[str] | None) -> Column:
    """Check whether ``department`` is in ``departments``. ``None`` matches every department."""
    return lit(True) if departments is None else department.isin(list(departments))


def extract_organisation_id(*id_columns: Column | str) -> Column:
    """Return the organisation prefix of the first non-empty ID, or ''. Whitespace-only IDs count as non-empty."""
    non_empty_ids = (
        when(as_column(column) != "", trimmed(column)) for column in id_columns
    )
    return substring(coalesce(*non_empty_ids, lit("")), 1, ID_LENGTH)


def organisation_type(organisation: Column) -> Column:
    """Look up the organisation type from the ID prefix."""
    map_args = [
        lit(arg)
        for org_type, prefixes in ID_PREFIXES.items()
        for prefix in prefixes
        for arg in (prefix, org_type)
    ]
    return coalesce(
        create_map(*map_args)[substring(organisation, 1, 2)], lit(OTHER_TYPE)
    )


def is_municipal_id(organisation: Column) -> Column:
    """Check whether an ID belongs to a municipality and is long enough to contain its commune code."""
    is_municipal = substring(organisation, 1, 2).isin(*ID_PREFIXES["commune"])
    return is_municipal & (F.length(organisation) >= ID_LENGTH)


def extract_commune_code(
    organisation: Column, segments: Sequence[tuple[int, int]]
) -> Column:
    """Build a commune code by concatenating the given (start, length) substrings of a municipality's ID."""
    return concat(
        *(substring(organisation, start, length) for start, length in segments)
    )
