"""Exact k-nearest-neighbour search in low dimensions, implemented as an equi-join on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence, sqrt

from grantbook.operators.joins import LookupTable
from grantbook.operators.ordering import top_n_per_group
from grantbook.workspace import checkpoint

# Probe cells slightly beyond the radius so that floating-point error cannot exclude a point on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    queries: DataFrame, points: DataFrame, key_col: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest other points for each row of ``queries``, which is a subset of ``points``.

    Returns ``key_col``, ``list_pos``, ``neighbour`` and the Euclidean ``distance``; ties go to the lower key.
    Each query is compared only with points in the cells within a search radius. If ``k`` of them lie within
    that radius, no other point can be closer. Unresolved queries are retried with twice the radius.
    """
    # Among identical points, only the k + 1 with the lowest keys can ever be returned.
    targets = checkpoint(
        top_n_per_group(points, features, [key_col], k + 1).select(key_col, *features)
    )
    grid = _Grid.covering(targets, features)
    neighbour_cols = (col(name).alias(f"other_{name}") for name in features)
    cell_lookup = LookupTable(
        targets.select(
            grid.cell().alias("cell"), col(key_col).alias("neighbour"), *neighbour_cols
        )
    )
    deltas = [col(name) - col(f"other_{name}") for name in features]
    distance = sqrt(sum(delta * delta for delta in deltas))

    results = []
    pending = checkpoint(queries.select(key_col, *features))
    radius = grid.typical_width()
    while True:
        candidates = cell_lookup.join_to(
            grid.cells_near(pending, radius), ["cell"], "inner"
        )
        within_radius = candidates.filter(
            (col("neighbour") != col(key_col)) & (distance <= radius)
        )
        distances = within_radius.select(
            key_col, "neighbour", distance.alias("distance")
        )
        nearest = checkpoint(
            top_n_per_group(distances, [key_col], ["distance", "neighbour"], k)
        )
        if radius > grid.diameter() * _TOLERANCE_FACTOR:
            results.append(nearest)
            break
        resolved = nearest.filter(col("list_pos") == k).select(key_col)
        results.append(nearest.join(resolved, key_col, "left_semi"))
        pending = checkpoint(pending.join(resolved, key_col, "left_anti"))
        radius = radius * 2
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, results).select(
        key_col, "list_pos", "neighbour", "distance"
    )


@dataclass(frozen=True)
class _Grid:
    """A grid index defined by each feature's ascending bin edges, from its minimum to its maximum."""

    edges: dict[str, list[float]]

    @classmethod
    def covering(cls, points: DataFrame, features: Sequence[str]) -> _Grid:
        """Bin each feature by its quantiles so that there are about as many cells as points."""
        num_bins = max(1, math.ceil(points.count() ** (1 / len(features))))
        quantiles = points.approxQuantile(
            list(features), [i / num_bins for i in range(num_bins + 1)], 0.1 / num_bins
        )
        edges = [sorted(set(values)) or [0.0] for values in quantiles]
        return cls(
            {
                name: splits if len(splits) > 1 else splits * 2
                for name, splits in zip(features, edges)
            }
        )

    def typical_width(self) -> float:
        widths = [
            high - low
            for splits in self.edges.values()
            for low, high in pairwise(splits)
            if high > low
        ]
        return median_low(widths) if widths else 1.0

    def diameter(self) -> float:
        return math.hypot(*(splits[-1] - splits[0] for splits in self.edges.values()))

    def cell(self) -> Column:
        """Return the id of the cell that contains each row."""
        cell_id = lit(0).cast("bigint")
        for name, splits in self.edges.items():
            cell_id = cell_id * len(splits) + self._slab(name, col(name))
        return cell_id

    def cells_near(self, df: DataFrame, radius: float) -> DataFrame:
        """Explode each row into one row per ``cell`` within ``radius`` of it, pruning one feature at a time."""
        padded_radius = radius * _TOLERANCE_FACTOR
        probes = df.withColumns(
            {"cell": lit(0).cast("bigint"), "squared_gap": lit(0.0)}
        )
        for name, splits in self.edges.items():
            value = col(name)
            edges = lit(splits)
            bin_index = col("slab")
            bin_range = sequence(
                self._slab(name, value - padded_radius),
                self._slab(name, value + padded_radius),
            )
            bin_distance = greatest(
                edges[bin_index] - value, value - edges[bin_index + 1], lit(0.0)
            )
            probes = (
                probes.withColumn("slab", explode(bin_range))
                .withColumn("cell", col("cell") * len(splits) + bin_index)
                .withColumn(
                    "squared_gap", col("squared_gap") + bin_distance * bin_distance
                )
                .filter(col("squared_gap") <= padded_radius * padded_radius)
            )
        return probes.drop("slab", "squared_gap")

    def _slab(self, feature: str, value: Column) -> Column:
        return sum(
            ((value >= split).cast("int") for split in self.edges[feature][1:-1]),
            lit(0),
        )
