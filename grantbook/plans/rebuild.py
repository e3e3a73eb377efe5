"""Full rebuild: load the six raw feeds and produce tables, SQL views, quality reports and the export.

Every output is fully overwritten and depends only on this run's inputs. The rebuild is therefore
idempotent and safe to rerun after a failure at any point.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grantbook.feeds.context import Context, clean_finance, clean_income, clean_zoning
from grantbook.feeds.ledger import FundingFeeds, build_ledger_rows
from grantbook.feeds.overrides import select_winning_overrides
from grantbook.plans.export import export
from grantbook.plans.publish import publish
from grantbook.quality import loads
from grantbook.reports.communes import lookup_commune
from grantbook.reports.totals import source_totals
from grantbook.rules import DEFAULT_RULES, Rules
from grantbook.schemas import (
    MALFORMED_LINES_SCHEMA,
    UNREADABLE_FILES_SCHEMA,
    create_empty_df,
)
from grantbook.session import run_concurrently
from grantbook.sources import feed_files
from grantbook.sources.delimited import DelimitedFiles
from grantbook.sources.landing import read_landing_folder, log_file_errors
from grantbook.sources.override_files import read_override_documents
from grantbook.sources.tables import write_table
from grantbook.sources.warehouse import Warehouse
from grantbook.workspace import checkpoint, write_scratch_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The outputs of a rebuild, keyed by name and read back from storage."""

    tables: dict[str, DataFrame]
    checks: dict[str, DataFrame]
    result_sets: dict[str, DataFrame]


class FileReadErrors(NamedTuple):
    """Malformed lines and unreadable files found while reading landed files."""

    malformed_lines: DataFrame
    unreadable_files: DataFrame

    @classmethod
    def none(cls, spark: SparkSession) -> FileReadErrors:
        """Return empty error reports, for a build that reads no files."""
        return cls(
            create_empty_df(spark, MALFORMED_LINES_SCHEMA),
            create_empty_df(spark, UNREADABLE_FILES_SCHEMA),
        )


def rebuild(
    feeds: FundingFeeds,
    context: Context,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    file_errors: FileReadErrors | None = None,
) -> BuildResult:
    """Clean the feeds once, write the tables and publish the views, then write the quality checks and the export."""
    spark = warehouse.spark
    log.info("Cleaning the funding feeds")
    assessed = write_scratch_table(feeds.assess(rules), "assessed")

    log.info("Storing the ledger and the context tables in %s", warehouse.folder)
    tables = warehouse.write_all(
        {"ledger": build_ledger_rows(assessed, rules), **context._asdict()}
    )
    ledger = tables["ledger"]
    stored_context = Context(*(tables[name] for name in Context._fields))

    log.info("Publishing the tables and views")
    publish(tables)

    log.info("Storing the check reports and exporting the result sets")
    read_errors = file_errors or FileReadErrors.none(spark)
    output_tasks = {
        "checks": partial(
            _write_quality_checks,
            assessed,
            ledger,
            stored_context,
            read_errors,
            warehouse,
            rules,
        ),
        "result_sets": partial(
            export, ledger, stored_context, warehouse.path("export")
        ),
    }
    return BuildResult(tables, **run_concurrently(spark, output_tasks))


def _write_quality_checks(
    assessed: DataFrame,
    ledger: DataFrame,
    context: Context,
    faults: FileReadErrors,
    warehouse: Warehouse,
    rules: Rules,
) -> dict[str, DataFrame]:
    outcomes = checkpoint(loads.summarize_load_outcomes(assessed, rules))
    reports = {
        "load_audit": loads.load_audit(outcomes),
        "drop_audit": loads.drop_audit(outcomes),
        "recode_audit": loads.recode_audit(outcomes),
        "context_coverage": loads.context_coverage(context),
        "source_totals": source_totals(ledger),
        "spot_check": lookup_commune(ledger, context),
        **faults._asdict(),
    }
    write_tasks = {
        name: partial(write_table, df, warehouse.path(f"checks/{name}"))
        for name, df in reports.items()
    }
    return run_concurrently(warehouse.spark, write_tasks)


def rebuild_from_folder(
    folder: str,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    multi_line: bool = True,
) -> BuildResult:
    """Rebuild from a landing folder of CSV and JSON files. ``multi_line`` allows line breaks in quoted fields."""
    lines = read_landing_folder(warehouse.spark, folder)
    return rebuild_from_lines(lines, warehouse, rules, multi_line)


def rebuild_from_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    multi_line: bool = True,
) -> BuildResult:
    """Rebuild from the numbered lines of landed files.

    All funding files are loaded, but only the most recently landed file of each context feed. An
    application's override comes from the latest override file that lists it. Override files are optional.
    """
    files = DelimitedFiles(
        lines, *feed_files.ALL_FORMATS, multi_line=multi_line, split_once=True
    )
    override_files = read_override_documents(lines)
    feeds = FundingFeeds(
        investment=files.records(feed_files.INVESTMENT_FORMAT).withColumnRenamed(
            "file_name", "input_file"
        ),
        green_fund=feed_files.parse_green_fund_records(files).withColumnRenamed(
            "file_name", "input_file"
        ),
        agency=files.records(feed_files.AGENCY_FORMAT).withColumnRenamed(
            "file_name", "input_file"
        ),
        overrides=select_winning_overrides(
            override_files.overrides, precedence=("file_year", "file_id")
        ),
    )
    context = Context(
        zoning=clean_zoning(
            feed_files.get_latest_file_records(files, feed_files.ZONING_FORMAT)
        ),
        finance=clean_finance(
            feed_files.get_latest_file_records(files, feed_files.FINANCE_FORMAT)
        ),
        income=clean_income(
            feed_files.get_latest_file_records(files, feed_files.INCOME_FORMAT)
        ),
    )
    unreadable_files = override_files.errors.unionByName(
        feed_files.find_income_file_errors(files)
    )
    result = rebuild(
        feeds,
        context,
        warehouse,
        rules,
        FileReadErrors(feed_files.malformed_lines(files), unreadable_files),
    )
    log_file_errors(result.checks["unreadable_files"])
    return result
