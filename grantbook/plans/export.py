"""Export the ledger and its context tables as the seven JSON result sets used by the public page."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    map_values,
    posexplode,
)

from grantbook.feeds.context import Context
from grantbook.functions.numbers import total
from grantbook.operators.ordering import sort_by_rank
from grantbook.reports import beneficiaries, communes, totals, views
from grantbook.session import run_concurrently
from grantbook.sources.tables import write_json
from grantbook.sources.warehouse import Warehouse
from grantbook.workspace import checkpoint


def export(
    ledger: DataFrame, context: Context | None, folder: str
) -> dict[str, DataFrame]:
    """Write each result set as JSON Lines to its own subfolder and return DataFrames over the written files.

    Ranked result sets are written sorted: reading their files in name order yields the records in rank order.
    """
    aggregates, name_counts = views.materialize_aggregates(ledger)
    summary = checkpoint(
        views.commune_summary(aggregates, views.commune_names(name_counts))
    )
    builders: dict[str, Callable[[], DataFrame]] = {
        "GLOBAL_STATS": lambda: totals.global_stats(aggregates),
        "COMMUNES": lambda: communes.commune_cards(
            communes.rank_communes_with_context(summary, context)
        ).orderBy("rank_no"),
        "DETAIL": lambda: communes.collect_funding_history(aggregates),
        "PROJETS": lambda: communes.collect_project_lists(
            communes.recent_projects(ledger)
        ),
        "BENCHMARK": lambda: totals.collect_benchmark_maps(
            totals.compute_all_years_benchmark(ledger, aggregates)
        ),
        "DISP_STATS": lambda: totals.compute_scheme_year_totals(aggregates).orderBy(
            "list_pos"
        ),
        "PORTEURS": lambda: sort_by_rank(
            beneficiaries.build_beneficiary_index(ledger, summary)
        ),
    }

    def write_result_set(name: str) -> DataFrame:
        return write_json(builders[name](), f"{folder}/{name}")

    return run_concurrently(
        ledger.sparkSession,
        {name: partial(write_result_set, name) for name in builders},
    )


def export_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run only the export step on the warehouse tables, using the context tables if they exist."""
    return export(
        warehouse.read("ledger"),
        Context.if_in_warehouse(warehouse),
        warehouse.path("export"),
    )


def summarize_export(result_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count, nested item count and total item amount for each result set."""
    nested_amounts = {
        "DETAIL": col("detail.amount"),
        "PROJETS": col("projects.amount"),
        "BENCHMARK": map_values("schemes")["amount"],
        "PORTEURS": col("recent_projects.amount"),
    }
    summaries = []
    for name, df in result_sets.items():
        items = df.select(
            posexplode(nested_amounts.get(name, array("amount"))).alias(
                "index", "amount"
            )
        )
        summaries.append(
            items.agg(
                lit(name).alias("result_set"),
                count_if(col("index") == 0).alias("record_count"),
                count("*").alias("item_count"),
                total("amount").alias("amount"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)
