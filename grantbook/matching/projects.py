"""Detection of projects that a beneficiary submitted to more than one scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    octet_length,
    size,
    sort_array,
    split,
)

from grantbook.functions.numbers import ratio, total
from grantbook.functions.text import distinct_values, folded_words
from grantbook.functions.titles import extract_project_title
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.operators.similarity import find_similar_set_pairs
from grantbook.reports.beneficiaries import identified_entries

SIMILARITY_THRESHOLD = 0.8

# Shorter words are articles and lot numbers, and titles with fewer words are too short to compare reliably.
MIN_WORD_LENGTH = 4
MIN_WORD_COUNT = 3

_BENEFICIARY_KEYS = ("commune_code", "beneficiary_id")


def _with_project_key(ledger: DataFrame) -> DataFrame:
    keyed = with_columns_no_pushdown(
        identified_entries(ledger), project_key=folded_words(extract_project_title())
    )
    return keyed.filter(col("project_key") != "")


def cofunded_projects(ledger: DataFrame) -> DataFrame:
    """Return the projects funded by several schemes under the same normalised title, with their combined rate."""
    projects = (
        _with_project_key(ledger)
        .groupBy(*_BENEFICIARY_KEYS, "project_key")
        .agg(
            distinct_values("scheme").alias("schemes"),
            count("*").alias("entries"),
            total("amount").alias("amount"),
            F.max("project_cost").alias("project_cost"),
        )
    )
    return projects.filter(size("schemes") > 1).withColumn(
        "combined_rate", ratio("amount", "project_cost")
    )


def find_similar_projects(
    ledger: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of near-duplicate titles from different schemes for the same beneficiary and commune."""
    words = F.filter(
        split("project_key", " "), lambda word: octet_length(word) >= MIN_WORD_LENGTH
    )
    entries = _with_project_key(ledger).select(
        *_BENEFICIARY_KEYS, "project_key", "scheme"
    )
    tokenized = with_columns_no_pushdown(
        entries, words=array_distinct(sort_array(words))
    )
    candidates = tokenized.filter(size("words") >= MIN_WORD_COUNT)
    pairs = find_similar_set_pairs(
        candidates, _BENEFICIARY_KEYS, "project_key", "scheme", threshold
    )
    key_cols = (col(f"{side}.project_key").alias(f"key_{side}") for side in "ab")
    return pairs.select(
        *(f"a.{name}" for name in _BENEFICIARY_KEYS), *key_cols, "similarity"
    ).distinct()
