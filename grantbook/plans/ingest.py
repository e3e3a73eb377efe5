"""Incremental, file-level ingestion of landed lines into a raw table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, struct, zeroifnull

from grantbook.operators.joins import join_lookup
from grantbook.schemas import LANDED_LINES_SCHEMA, conform_to_schema
from grantbook.sources.landing import list_landed_files, read_landing_folder
from grantbook.sources.tables import read_table_or_empty, replace_partitions
from grantbook.workspace import checkpoint

# The municipal accounts are by far the slowest feed to fetch, so even a forced run does not reload them.
LOAD_ONCE_FEEDS = ("finance",)

_LOAD_LOG_SCHEMA = {"file_id": "bigint", "load_no": "int", "is_complete": "boolean"}


@dataclass(frozen=True)
class RawStore:
    """A raw ``lines`` table, partitioned by file, and a ``log`` of started and completed loads.

    Each load is logged as started before it writes a file's lines and as complete afterwards. A file whose
    latest load did not complete is reloaded, which overwrites its partition and so creates no duplicates.
    """

    spark: SparkSession
    folder: str

    def lines(self) -> DataFrame:
        """All stored lines. Raises an error while a file's latest load is incomplete, as lines may be missing."""
        incomplete_load = self._load_states().filter(~col("is_complete")).first()
        if incomplete_load:
            raise RuntimeError(
                f"The load of file {incomplete_load.file_id} into {self.folder} is incomplete; ingest again"
            )
        return self._stored_lines()

    def _stored_lines(self) -> DataFrame:
        return read_table_or_empty(
            self.spark, f"{self.folder}/lines", LANDED_LINES_SCHEMA
        )

    def ingest(
        self, landed_df: DataFrame, force: bool = False, stop_after: int | None = None
    ) -> int:
        """Load the files in ``landed_df`` that are not yet fully loaded and return the number loaded.

        ``force`` also reloads completed files, except for ``LOAD_ONCE_FEEDS``. ``stop_after`` limits the run
        to that many files, oldest first, and leaves the rest for the next run.
        """
        pending_files = self._due(
            landed_df.filter(col("line_no") == 1).select("file_id", "feed"), force
        )
        if stop_after is not None:
            pending_files = pending_files.orderBy("file_id").limit(stop_after)
        loads = checkpoint(
            pending_files.select(
                "file_id", (zeroifnull("load_no") + 1).alias("load_no")
            )
        )
        file_count = loads.count()
        if file_count:
            self._log(loads, is_complete=False)
            lines = join_lookup(
                conform_to_schema(landed_df, LANDED_LINES_SCHEMA),
                loads,
                ["file_id"],
                "left_semi",
            )
            replace_partitions(lines, f"{self.folder}/lines", ["file_id"])
            self._log(loads, is_complete=True)
        return file_count

    def ingest_folder(self, landing_folder: str, force: bool = False) -> int:
        """Run :meth:`ingest` on a landing folder, opening only the files that need loading."""
        pending_files = self._due(list_landed_files(self.spark, landing_folder), force)
        return self.ingest(
            read_landing_folder(self.spark, landing_folder, pending_files), force
        )

    def inventory(self) -> DataFrame:
        """Return the name, feed, size and number of completed loads for each stored file."""
        lines = self._stored_lines()
        file_metadata = lines.filter(col("line_no") == 1).select(
            "file_id", "file_name", "feed"
        )
        file_sizes = lines.groupBy("file_id").agg(
            count("*").alias("lines_stored"),
            F.sum(length("line_text")).alias("characters_stored"),
        )
        load_counts = self._load_states().select("file_id", "completed_loads")
        return file_metadata.join(file_sizes, "file_id").join(load_counts, "file_id")

    def _due(self, files: DataFrame, force: bool) -> DataFrame:
        needs_load = ~col("is_complete").eqNullSafe(True)
        if force:
            needs_load |= ~col("feed").isin(*LOAD_ONCE_FEEDS)
        return files.join(self._load_states(), "file_id", "left").filter(needs_load)

    def _load_states(self) -> DataFrame:
        return (
            read_table_or_empty(self.spark, f"{self.folder}/log", _LOAD_LOG_SCHEMA)
            .groupBy("file_id")
            .agg(
                F.max(struct("load_no", "is_complete")).alias("latest"),
                count_if("is_complete").cast("int").alias("completed_loads"),
            )
            .select("file_id", "latest.*", "completed_loads")
        )

    def _log(self, loads: DataFrame, is_complete: bool) -> None:
        events = conform_to_schema(
            loads.withColumn("is_complete", lit(is_complete)), _LOAD_LOG_SCHEMA
        )
        events.hint("rebalance").write.mode("append").parquet(f"{self.folder}/log")
