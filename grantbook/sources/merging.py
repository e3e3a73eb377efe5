"""Write-ahead staging for Parquet table updates, so that an interrupted job can be safely rerun.

Spark commits files one at a time, so an interrupted write leaves the table in a different state from the one
the change was computed against. Each change is therefore staged in full before it is applied, and the next
writer first replays any pending change. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grantbook.sources import filesystem
from grantbook.sources.tables import write_table


@dataclass(frozen=True)
class StagedChanges:
    """Stages changes for the table at ``path`` before applying them. ``apply`` must be idempotent."""

    spark: SparkSession
    path: str
    apply: Callable[[DataFrame], None]

    def commit(self, rows: DataFrame) -> None:
        """Stage and apply one change."""
        with filesystem.passing_folder(
            self.spark, f"{self.path}/_staged", "change"
        ) as folder:
            staged_df = write_table(rows, f"{folder}/rows")
            self._apply(folder, staged_df)

    def finish_interrupted(self) -> None:
        """Replay any change that a previous run fully staged but did not finish applying."""
        for entry in filesystem.list_children(self.spark, f"{self.path}/_staged"):
            folder = f"{self.path}/_staged/{entry}"
            is_staged = filesystem.is_complete(self.spark, f"{folder}/rows")
            if is_staged and not filesystem.exists(self.spark, self._receipt(folder)):
                self._apply(folder, self.spark.read.parquet(f"{folder}/rows"))

    def _apply(self, folder: str, staged_df: DataFrame) -> None:
        self.apply(staged_df)
        filesystem.touch(self.spark, self._receipt(folder))

    def _receipt(self, folder: str) -> str:
        return f"{self.path}/_applied/{folder.rpartition('/')[2]}"
