"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter, and no step increases the edge count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from grantbook.operators.joins import fits_broadcast, join_lookup
from grantbook.workspace import write_scratch_table


def group_linked_members(
    memberships: DataFrame, member_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group the members that are connected, directly or transitively, by a shared value of ``link_cols``.

    Returns ``member_col`` and ``root``, the minimum member of its component, for all non-root members.
    Members sharing a value are connected to their minimum rather than pairwise, so n members give n - 1 edges.
    """
    deduplicated = write_scratch_table(
        memberships.select(*link_cols, col(member_col).alias("node")).distinct(),
        "memberships",
    )
    min_nodes = deduplicated.groupBy(*link_cols).agg(
        F.min("node").alias("lower"), count("*").alias("members")
    )
    shared_links = min_nodes.filter(col("members") > 1).drop("members")
    edges = join_lookup(deduplicated, shared_links, link_cols, "inner")
    return connected_components(edges, "node", "lower").withColumnRenamed(
        "node", member_col
    )


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` of ``pairs`` with its ``root``, the minimum node in its component."""
    edges = _stored(
        pairs.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("lower"),
        )
    )
    # The edge count never grows, so one size check is valid for all iterations.
    use_broadcast = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = _stored(
            _small_star(_stored(_large_star(edges, use_broadcast)), use_broadcast)
        )
    return edges.withColumnRenamed("lower", "root")


def _stored(edges: DataFrame) -> DataFrame:
    """Materialise the edges without self-loops or duplicates. Each points from a ``node`` to a ``lower`` one."""
    return write_scratch_table(
        edges.filter(col("node") != col("lower")).distinct(), "edges"
    )


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, use_broadcast: bool
) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of the node in ``endpoint_col``, or null if it has none."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("lower")).toDF(endpoint_col, "lowest")
    )
    return (
        edges.join(broadcast(min_neighbours), endpoint_col, "left")
        if use_broadcast
        else join_lookup(edges, min_neighbours, [endpoint_col])
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours."""
    return _with_min_neighbour(edges, "lower", use_broadcast).select(
        "node", coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    src_node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    return _with_min_neighbour(edges, "node", use_broadcast).select(
        src_node.alias("node"), col("lowest").alias("lower")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "lower")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("first_end"), count("*").alias("edges")
    )
    return degrees.filter((col("first_end") == 0) & (col("edges") > 1)).isEmpty()
