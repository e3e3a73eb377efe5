"""Entry points that run the file readers on a data folder's ``landed_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.context import clean_income
from grantbook.feeds.investment import has_invalid_number, parse_numeric_columns
from grantbook.sources.delimited import DelimitedFiles, FileFormat
from grantbook.sources.feed_files import (
    AGENCY_FORMAT,
    ALL_FORMATS,
    GREEN_FUND_COLUMNS,
    GREEN_FUND_FORMAT,
    INCOME_FORMAT,
    INVESTMENT_FORMAT,
    parse_green_fund_records,
    find_income_file_errors,
    malformed_lines,
)
from grantbook.sources.landing import log_file_errors
from grantbook.sources.override_files import read_override_documents
from grantbook.sources.tables import read_table, write_table
from grantbook.sources.warehouse import Warehouse


def _read_delimited_files(
    spark: SparkSession, data_dir: str, *formats: FileFormat
) -> DelimitedFiles:
    return DelimitedFiles(read_table(spark, data_dir, "landed_lines"), *formats)


def read_investment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed investment records, casting year, cost, grant and rate to numeric types."""
    records = _read_delimited_files(spark, data_dir, INVESTMENT_FORMAT).records(
        INVESTMENT_FORMAT
    )
    typed_df = records.filter(~has_invalid_number()).withColumns(
        parse_numeric_columns()
    )
    return typed_df.select("file_id", "line_no", *INVESTMENT_FORMAT.columns)


def read_green_fund_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the green-fund files from all years into a common schema."""
    records = parse_green_fund_records(
        _read_delimited_files(spark, data_dir, GREEN_FUND_FORMAT)
    )
    return records.select("file_id", "line_no", "fiscal_year", *GREEN_FUND_COLUMNS)


def read_agency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed agency records, including the separator detected for each file."""
    records = _read_delimited_files(spark, data_dir, AGENCY_FORMAT).records(
        AGENCY_FORMAT
    )
    return records.select(
        "file_id", "line_no", "field_separator", *AGENCY_FORMAT.columns
    )


def read_income_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed indicators from all income files, logging an error for files with no commune code column."""
    files = _read_delimited_files(spark, data_dir, INCOME_FORMAT)
    log_file_errors(find_income_file_errors(files))
    return clean_income(files.records(INCOME_FORMAT), "file_id", "line_no")


def read_override_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read location overrides from all JSON files, logging an error for invalid documents."""
    files = read_override_documents(read_table(spark, data_dir, "landed_lines"))
    log_file_errors(files.errors)
    return files.overrides


def landed_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's separator and any expected columns that are missing.

    Missing columns are silently read as empty, so use this to detect schema drift such as a renamed header.
    """
    return _read_delimited_files(spark, data_dir, *ALL_FORMATS).layouts()


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the lines that the readers skip, and return them."""
    malformed_df = malformed_lines(_read_delimited_files(spark, data_dir, *ALL_FORMATS))
    return write_table(
        malformed_df, Warehouse.at(spark, warehouse).path("checks/malformed_lines")
    )
