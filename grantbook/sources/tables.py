"""Read input tables by name and write plain Parquet and JSON outputs.

A data folder stores each input table as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantbook.schemas import (
    INPUT_TABLE_SCHEMAS,
    LEDGER_WITH_ID_SCHEMA,
    Schema,
    to_ddl,
    create_empty_df,
)
from grantbook.sources import filesystem

STREAM_BATCH_BYTES = 64 * 1024**3


def _table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in the data folder."""
    return filesystem.exists(spark, _table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(
        _table_path(data_dir, name)
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger, including ``entry_id``, from a data folder or a built warehouse."""
    warehouse_ledger_path = f"{data_dir}/ledger"
    if not has_table(spark, data_dir, "funding_ledger") and filesystem.is_complete(
        spark, warehouse_ledger_path
    ):
        return read_table_or_empty(spark, warehouse_ledger_path, LEDGER_WITH_ID_SCHEMA)
    return read_table(spark, data_dir, "funding_ledger")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream an input table's existing and new files in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a plain path to a single file, but a glob can match a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_table_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and return a DataFrame that reads the written data."""
    _check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as UTF-8 JSON Lines, omitting null fields, and return a DataFrame that reads the written data."""
    _check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=True)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains non-Spark output. Overwriting clears the folder, so a typo could delete unrelated files."""
    for name in filesystem.list_children(spark, path):
        if not (name.startswith(("part-", "_", ".")) or "=" in name):
            raise FileExistsError(
                f"{path} holds {name}, which is not the output of a Spark job"
            )
