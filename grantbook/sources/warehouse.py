"""The warehouse folder, which stores a build's four tables, data quality reports and export."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from grantbook.schemas import (
    FINANCE_SCHEMA,
    INCOME_SCHEMA,
    LEDGER_SCHEMA,
    ZONING_SCHEMA,
    conform_to_schema,
    to_ddl,
)
from grantbook.session import run_concurrently
from grantbook.sources import filesystem
from grantbook.sources.tables import write_table
from grantbook.workspace import new_folder_path, get_shared_folder

TABLE_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "zoning": ZONING_SCHEMA,
    "finance": FINANCE_SCHEMA,
    "income": INCOME_SCHEMA,
}

# Publishers reissue one year at a time, so each reissue affects a single partition.
LEDGER_PARTITION_COLUMNS = ("source_feed", "fiscal_year")


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``folder``, enforcing their fixed schemas."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Warehouse:
        """Return the warehouse at ``folder``, defaulting to a new, empty one in the shared folder."""
        return cls(spark, folder or new_folder_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table or other output in the warehouse."""
        return f"{self.folder}/{name}"

    def has(self, table: str) -> bool:
        """Return whether the table has been completely written."""
        return filesystem.is_complete(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing or partially written."""
        if not self.has(table):
            raise FileNotFoundError(f"No complete {table} table in {self.folder}")
        schema = TABLE_SCHEMAS[table]
        return (
            self.spark.read.schema(to_ddl(schema))
            .parquet(self.path(table))
            .select(*schema)
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table via :meth:`write_all` and return a DataFrame that reads the written data."""
        return self.write_all({table: df})[table]

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return DataFrames that read the written data.

        If any of the tables already exists, all data is staged first so that bad input leaves the previous build intact.
        """
        if not any(map(self.has, tables)):
            return self._for_each(self._store, tables)
        with filesystem.passing_folder(
            self.spark, get_shared_folder(self.spark), "staged-tables"
        ) as staging_dir:
            staged_tables = self._for_each(
                lambda name, df: write_table(df, f"{staging_dir}/{name}"), tables
            )
            return self._for_each(self._store, staged_tables)

    def _for_each(
        self,
        write_fn: Callable[[str, DataFrame], DataFrame],
        tables: Mapping[str, DataFrame],
    ) -> dict[str, DataFrame]:
        jobs = {
            name: partial(write_fn, name, conform_to_schema(df, TABLE_SCHEMAS[name]))
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, jobs)

    def _store(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table. Ledger files also get ``entry_id``, a surrogate key generated at write time and used by audits."""
        if table != "ledger":
            return write_table(df, self.path(table))
        df_with_id = df.withColumn("entry_id", monotonically_increasing_id())
        return write_table(df_with_id, self.path(table), LEDGER_PARTITION_COLUMNS).drop(
            "entry_id"
        )
