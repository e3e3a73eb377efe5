"""Run a list of named queries against a built warehouse and store the results alongside its tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from grantbook.catalogue import discover_queries
from grantbook.functions.numbers import total
from grantbook.schemas import MONEY_TOTAL_TYPE
from grantbook.session import run_concurrently
from grantbook.sources.tables import write_table
from grantbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReviewQuery:
    """A named ``query`` and its ``parameters``. ``money`` names the result's amount column, if it has one."""

    query: str
    parameters: Mapping[str, object] = field(default_factory=dict)
    money: str | None = "amount"


# Post-build review: three audits, three analyses, and spot checks of one commune and one beneficiary.
REVIEW_QUERIES = (
    ReviewQuery("ledger_consistency_checks", money=None),
    ReviewQuery("repeated_ledger_entries", money="surplus_amount"),
    ReviewQuery("unmatched_commune_codes"),
    ReviewQuery("funding_concentration"),
    ReviewQuery("cofunded_projects"),
    ReviewQuery("commune_kpis"),
    ReviewQuery("commune_sheet", {"commune_codes": ["84007"]}),
    ReviewQuery("filter_projects", {"commune_code": "84007"}),
    ReviewQuery("beneficiary_sheet", {"names": ["Valdrézon"]}),
)


def write_query_results(
    warehouse: Warehouse, query_specs: Sequence[ReviewQuery]
) -> dict[str, DataFrame]:
    """Write each query's full result to ``answers/<query>`` and return the results read back from storage."""
    spark = warehouse.spark
    queries = discover_queries()

    def run_and_write(spec: ReviewQuery) -> DataFrame:
        result = queries[spec.query](spark, warehouse.folder, **spec.parameters)
        return write_table(result, warehouse.path(f"answers/{spec.query}"))

    return run_concurrently(
        spark, {spec.query: partial(run_and_write, spec) for spec in query_specs}
    )


def summarize_query_results(
    results: Mapping[str, DataFrame], query_specs: Sequence[ReviewQuery]
) -> DataFrame:
    """Return the row count and total amount of each query's result."""
    summaries = (
        results[spec.query].agg(
            lit(spec.query).alias("query_name"),
            count("*").alias("row_count"),
            (
                total(spec.money) if spec.money else lit(None).cast(MONEY_TOTAL_TYPE)
            ).alias("amount"),
        )
        for spec in query_specs
    )
    return reduce(DataFrame.union, summaries)
