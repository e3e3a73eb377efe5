"""Mix sources to target weights by upsampling or downsampling documents, using only DataFrame functions.

Sizes are aggregated per source, and each source is assigned a target size and a resulting sampling rate. Each
document is included floor(rate) times, plus once more with probability equal to the rate's fractional part.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from grantbook.llm.columns import text_or_empty, with_lookup, word_count
from grantbook.operators.ordering import with_row_number
from grantbook.workspace import checkpoint

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
WeightAssigner = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def round_robin_weights(weight_cycle: Sequence[float]) -> WeightAssigner:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")])
        weights = lit([float(weight) for weight in weight_cycle])
        return ranked.withColumn(
            "weight", weights[(col("rank_no") - 1) % len(weight_cycle)]
        ).drop("rank_no")

    return assign_weights


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightAssigner:
    """Assign weights by source name, falling back to ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight",
            coalesce(try_element_at(weight_map, "source"), lit(float(default))),
        )

    return assign_weights


def compute_sampling_rates(
    docs: DataFrame,
    doc_size: Column,
    assign_weights: WeightAssigner,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return the ``source_size``, ``target`` size and sampling ``rate`` (target / size) of each ``source``.

    The budget, ``budget_share`` of the total size, is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources by weight. Null is treated as
    a regular source. A source with zero size or weight has a target and rate of zero.
    """
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(doc_size).alias("source_size")
    )
    sources = assign_weights(checkpoint(sizes))
    size_cap = col("source_size") * float(max_rate)
    target = least(
        size_cap,
        col("weight") * _solve_size_per_weight(sources, size_cap, budget_share),
    )
    rate = least(
        zeroifnull(try_divide(target, col("source_size"))), lit(float(max_rate))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget_share: float
) -> float:
    """Solve for the target size per unit of weight by water-filling, limiting each source to ``size_cap``."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, size_cap).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the :func:`compute_sampling_rates` columns and ``copies``, the number of times each row is sampled.

    The extra copy depends only on ``seed``, ``source`` and ``doc_id``, so it is deterministic across reruns and
    task retries. Within a source, rows with the same id, or with a null id, get the same random value.
    """
    source = col("source").cast("string")
    row_hash = xxhash64(lit(seed), source, col("doc_id").cast("string"))
    random_value = shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )
    base_copies = floor("rate")
    copies = base_copies + (random_value < col("rate") - base_copies).cast("long")
    return with_lookup(docs, rates, {"source": source}).withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    assign_weights: WeightAssigner,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Mix sources by word count, returning one row per copy with ``rate``, ``copies`` and a 1-based ``copy_no``.

    A null text counts as zero words and is sampled at its source's rate. Duplicate rows are counted separately.
    The three new columns replace any with the same names; all others are preserved. Empty input gives empty output.
    """
    rates = compute_sampling_rates(
        docs, word_count(text_or_empty("text")), assign_weights, budget_share, max_rate
    )
    sampled = sample_copy_counts(docs, rates.select("source", "rate"), seed).filter(
        col("copies") > 0
    )
    return sampled.withColumn("copy_no", explode(sequence(lit(1), "copies")))
