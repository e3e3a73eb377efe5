"""A merge-on-read Parquet table with upserts whose cost scales with the change rather than the table.

Each change is written as a new *segment* containing all rows for the affected keys. Reads resolve each key
to its rows in the latest segment that contains it, and the newest segments are periodically compacted.
A change is committed once an empty file in ``_log`` lists its segment, so a job can be interrupted at any
point and safely rerun. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from grantbook.operators.joins import LookupTable, join_lookup
from grantbook.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from grantbook.sources import filesystem
from grantbook.sources.tables import write_table
from grantbook.workspace import checkpoint

MAX_SEGMENTS = 8

# Up to this many lookup keys are pushed down to Parquet as an IN filter; larger lookups use a min/max range.
_MAX_LISTED_KEYS = 256


class _TableVersion(NamedTuple):
    """A commit log entry: the active ``segments``, oldest first, and the name of the change that produced it."""

    number: int
    segments: list[int]
    name: str

    @classmethod
    def parse(cls, file_name: str) -> _TableVersion:
        number, segments, name = file_name.split("_", 2)
        return cls(int(number), [int(segment) for segment in segments.split("-")], name)

    @property
    def file_name(self) -> str:
        return f"{self.number:012}_{'-'.join(map(str, self.segments))}_{self.name}"


class KeyedTable:
    """A table stored at ``path`` and keyed by ``keys``. A key may have any number of rows.

    Every file is sorted by key. With ``key_ranges``, each segment is also range-partitioned by key. This
    requires a shuffle on every write, so it is only worthwhile when a few keys are looked up at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Schema,
        keys: Sequence[str],
        most_segments: int = MAX_SEGMENTS,
        key_ranges: bool = True,
    ) -> None:
        if any(
            name.startswith("bucket_of_")
            for name in filesystem.list_children(spark, path)
        ):
            raise ValueError(
                f"{path} holds a table in hash buckets, as written by version 0.1; start a new one"
            )
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self.most_segments = most_segments
        self.key_ranges = key_ranges
        # Marker rows are tombstones: they carry only a key, so a change can delete all rows for that key.
        self._stored_columns = {**columns, "is_marker": "boolean"}

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self._current(lit(True))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``keys_df``. Segments are sorted, so most Parquet pages are skipped."""
        key_lookup = LookupTable(keys_df.select(self._key()).distinct())
        leading_key = self.keys[0]
        values_df = key_lookup.rows.select(col("_key")[leading_key].alias("value"))
        if len(value_rows := values_df.take(_MAX_LISTED_KEYS + 1)) <= _MAX_LISTED_KEYS:
            pushdown_filter = col(leading_key).isin([row.value for row in value_rows])
        else:
            pushdown_filter = col(leading_key).between(
                *values_df.agg(F.min("value"), F.max("value")).first()
            )
        candidates_df = self._current(pushdown_filter | col(leading_key).isNull())
        return key_lookup.join_to(
            candidates_df.select("*", self._key()), ["_key"], "left_semi"
        ).select(*self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(checkpoint(rows), kept=[])

    def upsert(
        self, rows: DataFrame, cleared: DataFrame | None = None, name: str | None = None
    ) -> None:
        """Replace all rows whose keys appear in ``rows`` or ``cleared`` with ``rows``, without reading existing data.

        Pass ``name`` as an idempotency key if the change is unsafe to repeat: each name is applied only once.
        """
        if cleared is not None:
            tombstones = cleared.select(
                *self.keys, lit(True).alias("is_marker")
            ).distinct()
            rows = conform_to_schema(rows, self._stored_columns).union(
                conform_to_schema(tombstones, self._stored_columns)
            )
        # Materialize even if the change is skipped: a stream only commits its state when the micro-batch is consumed.
        rows = checkpoint(rows)
        if not (self._was_applied(name) or rows.isEmpty()):
            self._commit(rows, self._segments(), name)
            self._compact()

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        name: str | None = None,
        keeps_keys: bool = False,
    ) -> None:
        """Replace the rows for the keys in ``changes`` with ``merge_fn(existing_rows, changes)`` via :meth:`upsert`.

        Set ``keeps_keys`` if ``merge_fn`` returns at least one row for every such key, to skip writing tombstones.
        """
        changes = checkpoint(changes)
        if not (self._was_applied(name) or changes.isEmpty()):
            if self._segments():
                self.upsert(
                    merge_fn(self.rows_of(changes), changes),
                    None if keeps_keys else changes,
                    name,
                )
            else:
                self.upsert(merge_fn(self.read(), changes), name=name)

    def _key(self) -> Column:
        """Combine the key columns into a struct for null-safe joins."""
        return struct(*self.keys).alias("_key")

    def _folder(self, segment: int) -> str:
        return f"{self.path}/segment-{segment}"

    def _log(self) -> list[_TableVersion]:
        return [
            _TableVersion(0, [], ""),
            *map(
                _TableVersion.parse,
                filesystem.list_children(self.spark, f"{self.path}/_log"),
            ),
        ]

    def _segments(self) -> list[int]:
        return self._log()[-1].segments

    def _was_applied(self, name: str | None) -> bool:
        return bool(name) and any(version.name == name for version in self._log())

    def _current(self, key_filter: Column) -> DataFrame:
        return (
            self._resolved(self._segments(), key_filter)
            .filter(col("is_marker").isNull())
            .select(*self.columns)
        )

    def _resolved(self, segments: Sequence[int], key_filter: Column) -> DataFrame:
        """Return each matching key's rows and tombstones from the latest of ``segments`` that contains it."""
        reader = self.spark.read.schema(to_ddl(self._stored_columns))
        segment_dfs = [
            reader.parquet(self._folder(segment)).filter(key_filter)
            for segment in segments
        ]
        if len(segment_dfs) < 2:
            return (
                segment_dfs[0]
                if segment_dfs
                else create_empty_df(self.spark, self._stored_columns)
            )
        ranked_dfs = [
            df.select("*", self._key(), lit(rank).alias("_rank"))
            for rank, df in enumerate(segment_dfs)
        ]
        latest_ranks_df = (
            reduce(DataFrame.union, ranked_dfs[1:])
            .groupBy("_key")
            .agg(F.max("_rank").alias("_newest"))
        )
        # Rows in the latest segment are never superseded, so they bypass the join.
        older_df = join_lookup(
            reduce(DataFrame.union, ranked_dfs[:-1]), latest_ranks_df, ["_key"]
        )
        return (
            older_df.filter(col("_rank") == zeroifnull("_newest"))
            .select(*self._stored_columns)
            .union(segment_dfs[-1])
        )

    def _commit(
        self, rows: DataFrame, kept: Sequence[int], name: str | None = None
    ) -> None:
        """Commit ``rows`` as a new segment after the ``kept`` segments, in a folder unused by the last two versions."""
        versions = self._log()
        segments_in_use = {
            segment for version in versions[-2:] for segment in version.segments
        }
        segment = next(number for number in count() if number not in segments_in_use)
        write_table(
            self._sorted(conform_to_schema(rows, self._stored_columns)),
            self._folder(segment),
        )
        version = _TableVersion(versions[-1].number + 1, [*kept, segment], name or "")
        filesystem.touch(self.spark, f"{self.path}/_log/{version.file_name}")

    def _sorted(self, rows: DataFrame) -> DataFrame:
        if not self.key_ranges:
            return rows.sortWithinPartitions(*self.keys)
        # Use the source partition ID as a tiebreaker so that a skewed key is split across files.
        return (
            rows.withColumn("_part", spark_partition_id())
            .orderBy(*self.keys, "_part")
            .drop("_part")
        )

    def _compact(self) -> None:
        """Compact the newest segments, stopping at the first older one that is more than twice their combined size."""
        segments = self._segments()
        if len(segments) <= self.most_segments:
            return
        sizes = [
            filesystem.size(self.spark, self._folder(segment)) for segment in segments
        ]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._commit(
            self._resolved(segments[start:], lit(True)) if start else self.read(),
            segments[:start],
        )
