"""Exact quantiles of ``amount`` for groups of any size.

Spark's exact ``percentile`` holds a group's distinct values in the memory of a single task. Here, a first pass
builds a histogram with buckets about 1% wide to locate the bucket containing each target position. A second
pass counts the distinct amounts in those buckets only. Both passes aggregate map-side before the shuffle, and
the largest sort in any task covers the distinct cent values of one bucket, regardless of the row count.

The steps are written as SQL strings so that published views can reuse them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from grantbook.operators.joins import join_lookup

_BUCKET_EXPR = "CAST(signum(amount) * log1p(abs(amount)) * 100 AS INT)"


def with_amount_bucket(df: DataFrame) -> DataFrame:
    """Drop rows with a null amount and add the amount's histogram bucket as ``band``."""
    return df.filter(col("amount").isNotNull()).withColumn("band", expr(_BUCKET_EXPR))


def interpolate_quantile(
    quantile_col: str, scale: Callable[[Column], Column] = lambda amount: amount
) -> Column:
    """Linearly interpolate between a quantile's ``low`` and ``high`` amounts, after applying ``scale`` to both."""
    low = scale(col(f"{quantile_col}.low"))
    high = scale(col(f"{quantile_col}.high"))
    return low + (high - low) * col(f"{quantile_col}.weight")


@dataclass(frozen=True)
class Quantiles:
    """Computes the quantiles of ``amount`` named in ``fractions``, grouped by the non-null ``keys``.

    Each quantile is a struct column holding the amounts ``low`` and ``high`` on either side of position
    fraction * (n - 1), and the interpolation ``weight`` of ``high``. Groups with no amounts produce no row.
    """

    keys: Sequence[str]
    fractions: Mapping[str, float]

    def of(self, df: DataFrame) -> DataFrame:
        """Return one row of quantiles per group of ``df``."""
        bucketed_df = with_amount_bucket(df.select(*self.keys, "amount"))
        histogram = bucketed_df.groupBy(*self.keys, "band").agg(
            count("*").alias("held")
        )
        return self.pick(
            join_lookup(
                bucketed_df, self.wanted_bands(histogram), [*self.keys, "band"], "inner"
            )
        )

    def wanted_bands(self, histogram: DataFrame) -> DataFrame:
        """Return the buckets containing a target position, given the count (``held``) per group and bucket."""
        return histogram.sparkSession.sql(
            self._wanted_bands_sql("{histogram}"), histogram=histogram
        )

    def pick(self, candidates: DataFrame) -> DataFrame:
        """Compute the quantiles from all amounts in the target buckets, joined to their :meth:`wanted_bands` row."""
        return candidates.sparkSession.sql(
            self._pick_sql("{candidates}"), candidates=candidates
        )

    def sql(self, relation: str) -> str:
        """Return :meth:`of` as one query over a table name or parenthesised subquery, for low-cardinality keys.

        The target buckets, at most two per group and fraction, are broadcast to avoid shuffling the input rows.
        """
        keys = ", ".join(self.keys)
        bucketed_sql = f"(SELECT {keys}, amount, {_BUCKET_EXPR} AS band FROM {relation} WHERE amount IS NOT NULL)"
        buckets_sql = self._wanted_bands_sql(
            f"(SELECT {keys}, band, count(*) AS held FROM {bucketed_sql} GROUP BY ALL)"
        )
        join_sql = f"{bucketed_sql} AS banded JOIN ({buckets_sql}) AS bands USING ({keys}, band)"
        return self._pick_sql(f"(SELECT /*+ BROADCAST(bands) */ * FROM {join_sql})")

    def _positions(self) -> dict[str, str]:
        return {
            name: f"({fraction}BD * (amounts - 1))"
            for name, fraction in self.fractions.items()
        }

    def _wanted_bands_sql(self, histogram: str) -> str:
        keys = ", ".join(self.keys)
        predicate = " OR ".join(
            f"(ceil({position}) >= below AND floor({position}) < below + held)"
            for position in self._positions().values()
        )
        return f"""
            SELECT {keys}, band, below, amounts
            FROM (
                SELECT *,
                       sum(held) OVER (PARTITION BY {keys} ORDER BY band) - held AS below,
                       sum(held) OVER (PARTITION BY {keys}) AS amounts
                FROM {histogram}
            )
            WHERE {predicate}"""

    def _pick_sql(self, candidates: str) -> str:
        keys = ", ".join(self.keys)
        quantile_exprs = ", ".join(
            f"""struct(max(amount) FILTER (WHERE first_position <= floor({position})) AS low,
                       max(amount) FILTER (WHERE first_position <= ceil({position})) AS high,
                       max({position} % 1) AS weight) AS {name}"""
            for name, position in self._positions().items()
        )
        return f"""
            SELECT {keys}, {quantile_exprs}
            FROM (
                SELECT *, below - copies + sum(copies) OVER (PARTITION BY {keys}, band ORDER BY amount)
                          AS first_position
                FROM (SELECT {keys}, band, below, amounts, amount, count(*) AS copies
                      FROM {candidates}
                      GROUP BY ALL)
            )
            GROUP BY {keys}"""
