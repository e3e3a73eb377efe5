"""Register the warehouse tables and reporting views in the session catalog for use in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from grantbook.reports.views import get_view_definitions
from grantbook.sources.warehouse import TABLE_SCHEMAS


def publish(tables: Mapping[str, DataFrame]) -> None:
    """Register the four tables as temporary views and create the six views over them, replacing existing ones.

    The views resolve their tables by name at query time. If another process changes a table's files, run
    ``REFRESH TABLE`` to update the session's file listing, as for any Parquet table.
    """
    for name in TABLE_SCHEMAS:
        tables[name].createOrReplaceTempView(name)
    for name, definition in get_view_definitions().items():
        tables["ledger"].sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}"
        )


def summarize_published_objects(spark: SparkSession) -> DataFrame:
    """Query each published table and view and return its row count and distinct commune count."""
    object_types = {
        **dict.fromkeys(TABLE_SCHEMAS, "table"),
        **dict.fromkeys(get_view_definitions(), "view"),
    }
    summaries = []
    for name, object_type in object_types.items():
        df = spark.table(name)
        commune_count = (
            count_distinct("commune_code")
            if "commune_code" in df.columns
            else lit(None)
        )
        summaries.append(
            df.agg(
                lit(name).alias("object_name"),
                lit(object_type).alias("object_kind"),
                count("*").alias("row_count"),
                commune_count.cast("bigint").alias("communes"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)
