"""Detail sheets for selected communes and beneficiaries. The ledger is filtered before aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from grantbook.feeds.context import Context
from grantbook.functions.numbers import ratio, round_half_even
from grantbook.functions.text import trimmed
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import (
    with_range_blocks,
    collect_sorted_list,
    with_running_sums,
)
from grantbook.reports import beneficiaries, communes, views
from grantbook.reports.beneficiaries import NAME
from grantbook.schemas import conform_to_schema
from grantbook.workspace import write_scratch_table

_BENEFICIARY_SHEET_SCHEMA = {
    NAME: "string",
    "sheet_section": "string",
    "list_pos": "int",
    "beneficiary_type": "string",
    "first_year": "smallint",
    "last_year": "smallint",
    "commune_code": "string",
    "commune_name": "string",
    "scheme": "string",
    "fiscal_year": "smallint",
    "title": "string",
    "projects": "bigint",
    "amount": "bigint",
}


def build_commune_sheets(
    ledger: DataFrame, context: Context | None, commune_codes: Sequence[str]
) -> DataFrame:
    """Return the card, funding history, recent projects and benchmark of each requested commune with funding.

    The benchmark covers the whole department, so a sheet does not depend on which other communes are requested.
    """
    codes = sorted({code for code in commune_codes if code is not None})
    is_requested = col("commune_code").isin(codes)
    is_same_department = reduce(
        or_,
        map(col("commune_code").startswith, sorted({code[:2] for code in codes})),
        lit(False),
    )
    selected_entries = ledger.filter(is_requested)
    cards = communes.with_context(
        views.commune_summary(selected_entries), context
    ).select(
        *communes.commune_display_columns(),
        ratio("amount", "population").alias("amount_per_inhabitant"),
    )
    projects = communes.collect_project_lists(
        communes.recent_projects(selected_entries)
    ).withColumnRenamed("projects", "recent_projects")
    benchmark_agg = collect_sorted_list(
        ["scheme"], ["scheme", "mean_amount", "department_median", "ratio"]
    ).alias("benchmark")
    benchmark = (
        communes.benchmark_position(
            selected_entries, peers=ledger.filter(is_same_department)
        )
        .groupBy("commune_code")
        .agg(benchmark_agg)
    )
    section_dfs = (
        communes.collect_funding_history(selected_entries),
        projects,
        benchmark,
    )
    return reduce(lambda acc, df: acc.join(df, "commune_code"), section_dfs, cards)


def build_beneficiary_sheets(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a total row and one row per commune, scheme and project for each ``beneficiary_name`` in ``requests``.

    Lists are not truncated. Names are trimmed before matching; blank, unknown and duplicate requests are ignored.
    """
    names = requests.select(trimmed(NAME).alias(NAME)).distinct()
    entries = beneficiaries.get_named_entries(communes.with_entry_id(ledger))
    selected_entries = write_scratch_table(
        join_lookup(entries, names, [NAME], "left_semi"), "chosen-entries"
    )
    entry_aggs = beneficiaries.to_entry_aggregates(selected_entries)
    commune_entries = join_lookup(
        ledger,
        selected_entries.select("commune_code").distinct(),
        ["commune_code"],
        "left_semi",
    )
    sections = {
        "total": beneficiaries.compute_exact_totals(entry_aggs).withColumns(
            {"list_pos": lit(1), "amount": round_half_even("amount")}
        ),
        "commune": beneficiaries.top_communes(
            entry_aggs, views.commune_names(commune_entries), limit=None
        ),
        "scheme": beneficiaries.funding_by_scheme(entry_aggs),
        "project": _rank_all_projects(selected_entries),
    }
    section_dfs = (
        df.withColumn("sheet_section", lit(section)) for section, df in sections.items()
    )
    return reduce(
        DataFrame.union,
        (conform_to_schema(df, _BENEFICIARY_SHEET_SCHEMA) for df in section_dfs),
    )


def _rank_all_projects(entries: DataFrame) -> DataFrame:
    """Rank all entries per beneficiary, using range blocks because one beneficiary may have very many entries."""
    sort_order = beneficiaries.project_sort_order()
    bucketed_df = with_range_blocks(
        entries.withColumn("entries", lit(1)), [NAME, *sort_order]
    )
    ranked_df = with_running_sums(
        bucketed_df, [NAME], sort_order, ["entries"]
    ).withColumn("list_pos", col("entries_before") + 1)
    return ranked_df.select(*beneficiaries.project_display_columns())
