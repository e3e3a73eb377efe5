"""Build and parse green fund titles, which have the format ``[measure] project — beneficiary``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from grantbook.functions.text import null_if_empty
from grantbook.rules import GREEN_FUND


def compose_title(
    measure: Column | str, project: Column | str, beneficiary: Column | str
) -> Column:
    """Build a title from its components, omitting empty ones along with their delimiters."""
    return concat_ws(
        " ",
        concat(lit("["), null_if_empty(measure), lit("]")),
        null_if_empty(project),
        concat(lit("— "), null_if_empty(beneficiary)),
    )


def measure_in_title(title: Column | str = "title") -> Column:
    """Extract the measure prefix from a title, or return '' if there is none."""
    return coalesce(regexp_extract(title, r"\A\[([^\]]*)\]", 1), lit(""))


def extract_project_title() -> Column:
    """Return a ledger entry's title, stripping the measure prefix and beneficiary suffix from green fund titles."""
    project = substring_index(regexp_replace("title", r"\A\[[^\]]*\]", ""), "—", 1)
    return when(col("source_feed") == GREEN_FUND, project).otherwise(col("title"))
