"""Entity resolution for organisations that appear under several names or ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, struct

from grantbook.functions.numbers import total
from grantbook.functions.text import folded_words
from grantbook.operators.components import group_linked_members
from grantbook.operators.joins import join_lookup
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.operators.similarity import find_one_edit_pairs
from grantbook.reports.beneficiaries import NAME, identified_entries, get_named_entries
from grantbook.reports.totals import projects_and_amount_aggs
from grantbook.schemas import MONEY_TOTAL_TYPE
from grantbook.workspace import checkpoint

# In shorter names, a one-character difference usually indicates a different name rather than a typo.
MIN_COMPARED_NAME_LENGTH = 8


def find_name_variants(ledger: DataFrame) -> DataFrame:
    """Return the ids with several names, and the amount recorded under all but the most frequent name."""
    return _find_ambiguous_keys(ledger, "beneficiary_id", NAME).withColumnsRenamed(
        {"usual": "usual_name", "count": "name_count"}
    )


def find_shared_names(ledger: DataFrame) -> DataFrame:
    """Return the names shared by several ids, and the amount recorded under all but the most frequent id."""
    return _find_ambiguous_keys(ledger, NAME, "beneficiary_id").withColumnsRenamed(
        {"usual": "usual_id", "count": "id_count"}
    )


def _find_ambiguous_keys(ledger: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that map to several values. ``usual`` is the most frequent value; ties go to the lowest."""
    pair_totals = (
        get_named_entries(identified_entries(ledger))
        .groupBy(key_col, value_col)
        .agg(*projects_and_amount_aggs())
    )
    most_frequent = F.min(struct(-col("projects"), value_col, "amount"))
    key_totals = pair_totals.groupBy(key_col).agg(
        most_frequent[value_col].alias("usual"),
        count("*").alias("count"),
        F.sum("projects").alias("projects"),
        total("amount").alias("amount"),
        (total("amount") - most_frequent["amount"])
        .cast(MONEY_TOTAL_TYPE)
        .alias("amount_elsewhere"),
    )
    return key_totals.filter(col("count") > 1)


def find_typo_pairs(
    ledger: DataFrame, min_length: int = MIN_COMPARED_NAME_LENGTH
) -> DataFrame:
    """Return the pairs of normalised names within a department that differ by a single edit."""
    department_col = "beneficiary_department"
    name_counts = with_columns_no_pushdown(
        ledger.groupBy(department_col, NAME).count(), name=folded_words(NAME)
    )
    grouped_names = name_counts.filter(length("name") >= min_length).groupBy(
        department_col, "name"
    )
    pairs = find_one_edit_pairs(
        checkpoint(grouped_names.agg(F.sum("count").alias("projects"))),
        [department_col],
        "name",
    )
    return pairs.select(
        f"a.{department_col}",
        *(
            col(f"{side}.{field}").alias(f"{field}_{side}")
            for field in ("name", "projects")
            for side in "ab"
        ),
    )


def resolve_entities(ledger: DataFrame) -> DataFrame:
    """Map each id to its entity: the ids transitively linked by a shared normalised name within a department."""
    entries = identified_entries(ledger)
    raw_names = entries.select(
        "beneficiary_id", "beneficiary_department", NAME
    ).distinct()
    normalised_names = with_columns_no_pushdown(
        raw_names, name=folded_words(NAME)
    ).filter(col("name") != "")
    roots = group_linked_members(
        normalised_names, "beneficiary_id", ["beneficiary_department", "name"]
    )
    id_totals = (
        entries.groupBy("beneficiary_id")
        .agg(*projects_and_amount_aggs())
        .join(roots, "beneficiary_id", "left")
    )
    resolved_ids = checkpoint(
        id_totals.withColumn("entity_id", coalesce("root", "beneficiary_id"))
    )
    entities = resolved_ids.groupBy("entity_id").agg(
        count("*").alias("entity_ids"),
        F.sum("projects").alias("entity_projects"),
        total("amount").alias("entity_amount"),
    )
    return join_lookup(resolved_ids, entities, ["entity_id"]).select(
        "beneficiary_id", *entities.columns
    )
