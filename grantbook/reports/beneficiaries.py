"""Beneficiary sheets: totals, funding breakdowns and recent projects.

Beneficiaries are keyed by trimmed name, not by id: spelling variants stay separate and beneficiaries that
share a name are merged. The totals and both breakdowns take *partial aggregates*, rows that summarize one or
more entries of a beneficiary, so the full index can aggregate the ledger once and derive all three from that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from grantbook.functions.numbers import or_zero, total, round_half_even
from grantbook.functions.text import trimmed, trimmed_or_empty
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import (
    with_row_number,
    collect_sorted_list,
    top_n_per_group,
)
from grantbook.reports.communes import with_entry_id
from grantbook.workspace import write_scratch_table

NAME = "beneficiary_name"
MAX_TOP_COMMUNES = 20
MAX_RECENT_PROJECTS = 30


def get_named_entries(ledger: DataFrame) -> DataFrame:
    """Return entries with a non-blank beneficiary name, trimming the name and replacing null amounts with 0."""
    cleaned = ledger.withColumns({NAME: trimmed(NAME), "amount": or_zero("amount")})
    return cleaned.filter(col(NAME) != "")


def identified_entries(ledger: DataFrame) -> DataFrame:
    """Return entries with a non-blank ``beneficiary_id``, trimming the id."""
    return ledger.withColumn("beneficiary_id", trimmed("beneficiary_id")).filter(
        col("beneficiary_id") != ""
    )


def to_entry_aggregates(ledger: DataFrame) -> DataFrame:
    """Convert each entry with a beneficiary name to a partial aggregate.

    ``recency`` is a sort key: entries with a greater value come earlier in the beneficiary's project list.
    """
    recency = struct(
        "fiscal_year", "amount", bitwise_not("entry_id").alias("earliness")
    )
    beneficiary_type = trimmed("beneficiary_type")
    return get_named_entries(with_entry_id(ledger)).select(
        NAME,
        "commune_code",
        "scheme",
        lit(1).alias("projects"),
        "amount",
        col("fiscal_year").alias("first_year"),
        col("fiscal_year").alias("last_year"),
        recency.alias("recency"),
        when(beneficiary_type != "", recency.withField("kind", beneficiary_type)).alias(
            "oldest_typed"
        ),
    )


def _merge_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    return aggregates.groupBy(NAME, *keys).agg(
        F.sum("projects").alias("projects"),
        total("amount").alias("amount"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.max("recency").alias("recency"),
        F.min("oldest_typed").alias("oldest_typed"),
    )


def compute_exact_totals(aggregates: DataFrame) -> DataFrame:
    """Compute unrounded totals per beneficiary. The type comes from the oldest, then smallest, entry that has one."""
    beneficiary_type = coalesce(col("oldest_typed.kind"), lit("")).alias(
        "beneficiary_type"
    )
    return _merge_aggregates(aggregates).select(
        NAME, beneficiary_type, "projects", "amount", "first_year", "last_year"
    )


def rank_beneficiaries(aggregates: DataFrame) -> DataFrame:
    """Rank all beneficiaries by total amount descending, then round the amounts to whole euros."""
    return with_row_number(
        compute_exact_totals(aggregates), [desc("amount"), NAME]
    ).withColumn("amount", round_half_even("amount"))


def _funding_breakdown(aggregates: DataFrame, key: str) -> DataFrame:
    """Rank each beneficiary's subtotals per ``key`` by rounded amount descending, then by most recent project."""
    subtotals = _merge_aggregates(aggregates, key).withColumn(
        "amount", round_half_even("amount")
    )
    position = row_number().over(
        Window.partitionBy(NAME).orderBy(desc("amount"), desc("recency"))
    )
    return subtotals.select(NAME, position.alias("list_pos"), key, "projects", "amount")


def funding_by_scheme(aggregates: DataFrame) -> DataFrame:
    """Return each beneficiary's funding per scheme, ranked by amount descending."""
    return _funding_breakdown(aggregates, "scheme")


def funding_by_commune(aggregates: DataFrame) -> DataFrame:
    """Return each beneficiary's funding per commune, ranked by amount descending."""
    return _funding_breakdown(aggregates, "commune_code")


def top_communes(
    aggregates: DataFrame,
    commune_names: DataFrame,
    limit: int | None = MAX_TOP_COMMUNES,
) -> DataFrame:
    """Return each beneficiary's top communes by amount, with their names. ``limit=None`` returns all of them."""
    top = (
        funding_by_commune(aggregates)
        if limit is None
        else funding_by_commune(aggregates).filter(col("list_pos") <= limit)
    )
    with_names = join_lookup(
        top, commune_names.select("commune_code", "commune_name"), ["commune_code"]
    )
    commune_name = trimmed_or_empty("commune_name").alias("commune_name")
    return with_names.select(
        NAME, "list_pos", "commune_code", commune_name, "projects", "amount"
    )


def project_sort_order() -> list[Column]:
    """Return the sort order for projects: latest year, then largest amount, then ``entry_id``."""
    return [desc("fiscal_year"), desc("amount"), asc("entry_id")]


def project_display_columns() -> list[Column | str]:
    """Return the display columns for an entry that has a beneficiary name and a ``list_pos``."""
    title = trimmed_or_empty("title").alias("title")
    amount = round_half_even("amount").alias("amount")
    return [NAME, "list_pos", "fiscal_year", "scheme", title, amount, "commune_code"]


def recent_projects(ledger: DataFrame, limit: int = MAX_RECENT_PROJECTS) -> DataFrame:
    """Return each beneficiary's first ``limit`` entries in :func:`project_sort_order`."""
    return top_n_per_group(
        get_named_entries(with_entry_id(ledger)), [NAME], project_sort_order(), limit
    ).select(*project_display_columns())


def build_beneficiary_index(ledger: DataFrame, commune_names: DataFrame) -> DataFrame:
    """Build one document per beneficiary, with overall totals and arrays of top communes, schemes and projects."""
    aggregates = write_scratch_table(
        _merge_aggregates(to_entry_aggregates(ledger), "commune_code", "scheme"),
        "tallies",
    )
    detail_dfs = {
        "top_communes": top_communes(aggregates, commune_names),
        "schemes": funding_by_scheme(aggregates),
        "recent_projects": recent_projects(ledger),
    }
    index = rank_beneficiaries(aggregates)
    columns = [*index.columns, *detail_dfs]
    for name, detail_df in detail_dfs.items():
        fields = [
            field for field in detail_df.columns if field not in (NAME, "list_pos")
        ]
        nested = detail_df.groupBy(NAME).agg(
            collect_sorted_list(["list_pos"], fields).alias(name)
        )
        # The arrays are already partitioned by name. A left join lets Spark prune those the caller does not select.
        index = index.join(nested.hint("merge"), NAME, "left")
    return index.select(*columns)
