"""Top-N lists, row numbers and running sums that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from grantbook.workspace import checkpoint

_MIN_ROWS_PER_PARTITION = 2000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``list_pos``.

    For limits up to 1000, Spark applies the group limit within each input partition, before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("list_pos", position).filter(col("list_pos") <= limit)


def collect_sorted_list(order_by: Sequence[str], fields: Sequence[str]) -> Column:
    """Aggregate a group's ``fields`` into an array of structs, sorted ascending by ``order_by``.

    Use only for groups of bounded size, such as the output of :func:`top_n_per_group`.
    """
    entry = struct(*order_by, struct(*fields).alias("item"))
    return sort_array(collect_list(entry))["item"]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "rank_no"
) -> DataFrame:
    """Add a global row number, starting at 1 and ordered by ``order_by``, as the first column.

    Rows are sorted across partitions and numbered within each. The result is checkpointed so that executor
    loss cannot change it, and each partition is then offset by the row count of the preceding partitions.
    Ties are broken by source partition ID, so that heavily duplicated rows can be split across partitions.
    """
    sorted_df = df.withColumn("_part", spark_partition_id()).orderBy(*order_by, "_part")
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_serial, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_serial
        next_row_number += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[col("_part")]
    return indexed_df.select((col("_serial") + offset).alias(output_col), *df.columns)


def sort_by_rank(df: DataFrame, rank_col: str = "rank_no") -> DataFrame:
    """Sort rows across partitions by ``rank_col``, which must number them from 1.

    The target partition is derived directly from the rank. ``orderBy`` would evaluate the input twice, once to
    sample the range boundaries.
    """
    max_rank = df.agg(F.max(rank_col)).first()[0] or 1
    num_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        max_rank // _MIN_ROWS_PER_PARTITION + 1,
    )
    return df.repartitionById(
        num_partitions,
        floor((col(rank_col) - 1) * num_partitions / max_rank).cast("int"),
    ).sortWithinPartitions(rank_col)


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal parts and add the partition ID as ``block``."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive running sum ``<name>_before`` and group total ``<name>_in_group`` for each value column.

    ``value_cols`` must be non-null, and ``df`` needs a ``block`` column that is non-decreasing along ``order_by``
    within a group. Each block is summed in its own task, so the group-wide window sees only one row of totals
    per block.
    """
    keys = [*group_cols, "block"]
    block_totals = df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_totals.select(
        *keys,
        *(
            F.sum(name).over(preceding_blocks).alias(f"{name}_before")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_in_group")
            for name in value_cols
        ),
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        f"{name}_before": zeroifnull(f"{name}_before")
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in value_cols
    }
    return df.join(offsets, keys).withColumns(running_sums)
