"""Load a landing folder into a single DataFrame of numbered lines, the input to all file readers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
)

from grantbook.operators.joins import join_lookup
from grantbook.schemas import LANDED_LINES_SCHEMA, create_empty_df
from grantbook.workspace import checkpoint, write_scratch_table

log = logging.getLogger(__name__)

FEEDS = (
    "investment",
    "green_fund",
    "overrides",
    "agency",
    "zoning",
    "finance",
    "income",
)

# Running sums over a file are computed in blocks of this many lines.
LINES_PER_BLOCK = 10_000
MAX_LOGGED_FILES = 1000

_FILE_NAME_PATTERN = rf"\A({'|'.join(FEEDS)})_([0-9]{{4}})_([0-9]{{1,18}})\.(?:csv|json)(?:\.gz|\.bz2)?\z"


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, name, feed and year of each file in ``folder`` without reading its contents.

    Files must be named ``<feed>_<year>_<id>.csv`` (or ``.json``), with IDs increasing in order of arrival.
    Raises ``ValueError`` for an invalid name or a duplicate ID.
    """
    listing_df = (
        spark.read.format("binaryFile").load(folder).select("_metadata.file_name")
    )
    feed, year, file_id = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    files = checkpoint(
        listing_df.withColumns(
            {
                "file_id": file_id.try_cast("bigint"),
                "feed": feed,
                "file_year": year.try_cast("int"),
            }
        )
    )
    names_by_id = files.groupBy("file_id").agg(
        F.min("file_name").alias("one"), F.max("file_name").alias("other")
    )
    invalid_row = names_by_id.filter(
        col("file_id").isNull() | (col("one") != col("other"))
    ).first()
    if invalid_row and invalid_row.file_id is None:
        raise ValueError(
            f"{invalid_row.one} is not named <feed>_<year>_<id>.csv or .json"
        )
    if invalid_row:
        raise ValueError(f"{invalid_row.one} and {invalid_row.other} have the same id")
    return files


def read_landing_folder(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the UTF-8 files in ``folder`` as numbered lines, optionally limited to a subset of :func:`list_landed_files`.

    Each file split is read by a separate task, which knows the order of its lines but not how many precede
    them. The lines are therefore materialized first, then numbered using the line count of each split.
    """
    if files is None:
        files, paths = list_landed_files(spark, folder), [folder]
    else:
        paths = [
            f"{folder}/{file.file_name}" for file in files.select("file_name").collect()
        ]
    if not paths:
        return create_empty_df(spark, LANDED_LINES_SCHEMA)
    raw_df = spark.read.text(paths).select(
        "_metadata.file_name",
        regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 1).alias("feed"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines = write_scratch_table(raw_df, "landed")
    splits = lines.groupBy("file_name", "split").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("size")
    offsets = splits.join(files, "file_name").select(
        "file_name",
        "split",
        "file_id",
        "file_year",
        (lines_before - col("first") + 1).alias("shift"),
    )
    joined_df = join_lookup(lines, offsets, ["file_name", "split"], "inner")
    return joined_df.withColumn("line_no", col("serial") + col("shift")).select(
        *LANDED_LINES_SCHEMA
    )


def log_file_errors(errors: DataFrame) -> None:
    """Log an error for up to ``MAX_LOGGED_FILES`` unreadable files, plus the total count if that limit is reached."""
    error_rows = errors.orderBy("file_id").take(MAX_LOGGED_FILES)
    for row in error_rows:
        log.error("Skipped file %s (id %s): %s", row.file_name, row.file_id, row.error)
    if len(error_rows) == MAX_LOGGED_FILES:
        log.error("Skipped %s files in all", errors.count())
