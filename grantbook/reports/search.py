"""Search over communes, beneficiaries and projects.

A batch of requests is evaluated in a single pass. Each result row has the 1-based ``request_no`` of the
request it matches. Names and titles are matched by substring, ignoring case and accents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
)

from grantbook.functions.codes import department_of
from grantbook.functions.text import distinct_values, folded, matching_labels
from grantbook.operators.joins import join_lookup
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.reports.beneficiaries import (
    NAME,
    to_entry_aggregates,
    get_named_entries,
    rank_beneficiaries,
)
from grantbook.reports.communes import (
    project_display_columns,
    type_badge,
    with_entry_id,
)


@dataclass(frozen=True)
class Search:
    """A search term, optionally restricted to one department."""

    text: str
    department: str | None = None


@dataclass(frozen=True)
class ProjectFilter:
    """Filter criteria for projects. Criteria set to None are ignored."""

    scheme: str | None = None
    fiscal_year: int | None = None
    type_badge: str | None = None
    text: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate for ledger entries. Expects the normalized title in ``folded_text``."""
        predicate = lit(True) if self.text is None else _contains_text(self.text)
        equality_filters = (
            (col("scheme"), self.scheme),
            (col("fiscal_year"), self.fiscal_year),
            (type_badge(), self.type_badge),
        )
        for column, value in equality_filters:
            if value is not None:
                predicate &= column == value
        return predicate


def _contains_text(text: str) -> Column:
    return col("folded_text").contains(folded(lit(text)))


def _match_conditions(
    df: DataFrame, text_column: str, conditions: Iterable[Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's 1-based index as ``request_no``."""
    request_nos = matching_labels(dict(enumerate(conditions, start=1))).cast(
        "array<int>"
    )
    return with_columns_no_pushdown(df, folded_text=folded(text_column)).withColumn(
        "request_no", explode(request_nos)
    )


def search_communes(cards: DataFrame, requests: Sequence[Search]) -> DataFrame:
    """Return the commune cards whose code starts with a request's text or whose name contains it."""

    def build_condition(request: Search) -> Column:
        is_match = folded("commune_code").startswith(
            folded(lit(request.text))
        ) | _contains_text(request.text)
        return (
            is_match
            if request.department is None
            else is_match & (col("department") == request.department)
        )

    return _match_conditions(
        cards, "commune_name", map(build_condition, requests)
    ).select(
        "request_no",
        "rank_no",
        "commune_code",
        "commune_name",
        "department",
        "amount",
        "population",
        "median_income",
        "zonings",
    )


def search_beneficiaries(ledger: DataFrame, requests: Sequence[Search]) -> DataFrame:
    """Return the beneficiaries whose name contains a request's text, with their overall rank.

    A department filter keeps beneficiaries with a project in that department. Their metrics still cover
    all departments.
    """
    matches = _match_conditions(
        rank_beneficiaries(to_entry_aggregates(ledger)),
        NAME,
        (_contains_text(request.text) for request in requests),
    )
    entries = join_lookup(
        get_named_entries(ledger), matches.select(NAME), [NAME], "left_semi"
    )
    commune_schemes = entries.select(NAME, "commune_code", "scheme").distinct()
    coverage = commune_schemes.groupBy(NAME).agg(
        count_distinct("commune_code").alias("communes"),
        distinct_values("scheme").alias("schemes"),
        collect_set(department_of()).alias("departments"),
    )
    results = matches.join(coverage, NAME)
    for request_no, request in enumerate(requests, start=1):
        if request.department is not None:
            is_in_department = array_contains("departments", request.department)
            results = results.filter(
                (col("request_no") != request_no) | is_in_department
            )
    return results.select(
        "request_no",
        NAME,
        "rank_no",
        "beneficiary_type",
        "projects",
        "amount",
        "communes",
        "schemes",
    )


def filter_projects(
    ledger: DataFrame, commune_code: str, requests: Sequence[ProjectFilter]
) -> DataFrame:
    """Return all of a commune's projects that match each filter, formatted for display."""
    projects = with_entry_id(ledger).filter(col("commune_code") == commune_code)
    matches = _match_conditions(
        projects, "title", (request.condition() for request in requests)
    )
    return matches.select("request_no", "entry_id", *project_display_columns())
