"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from grantbook.plain_sql import statement
from grantbook.schemas import (
    INPUT_TABLE_SCHEMAS,
    LANDED_LINES_SCHEMA,
    MONEY_TYPE,
    LEDGER_WITH_ID_SCHEMA,
    Schema,
)
from grantbook.sources.tables import write_table

Record = dict[str, object]

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
    MONEY_TYPE: pa.decimal128(18, 2),
}

_DEFAULT_LEDGER_ENTRY = {
    "fiscal_year": 2023,
    "scheme": "DSIL",
    "beneficiary_department": "13",
    "commune_code": "13055",
    "source_feed": "DGCL",
}


def make_arrow_table(schema: Schema, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the given schema. Omitted columns are null; money may be any number or a string."""
    rows = list(rows)

    def get_column_values(name: str, data_type: str) -> list:
        values = [row.get(name) for row in rows]
        return (
            [None if value is None else Decimal(str(value)) for value in values]
            if data_type == MONEY_TYPE
            else values
        )

    return pa.table(
        {
            name: pa.array(get_column_values(name, data_type), _ARROW_TYPES[data_type])
            for name, data_type in schema.items()
        }
    )


def frame(
    spark: SparkSession, schema: Schema, rows: Iterable[Record | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name or tuples in schema order."""
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts))


def entries(*rows: Record) -> list[Record]:
    """Build ledger entries with IDs starting at 1 and defaults for the required columns."""
    return [
        {"entry_id": entry_id, **_DEFAULT_LEDGER_ENTRY, **row}
        for entry_id, row in enumerate(rows, start=1)
    ]


def make_ledger_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return frame(spark, LEDGER_WITH_ID_SCHEMA, entries(*rows))


def landed(files: Mapping[str, str]) -> list[Record]:
    """Build one record per line from a mapping of ``<feed>_<year>_<id>.<extension>`` file names to contents."""
    lines = []
    for name, text in files.items():
        feed, year, file_id = Path(name).stem.rsplit("_", 2)
        for line_no, line in enumerate(text.split("\n"), start=1):
            lines.append(
                dict(
                    zip(
                        LANDED_LINES_SCHEMA,
                        (int(file_id), line_no, name, feed, int(year), line),
                    )
                )
            )
    return lines


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Append a Parquet file to each named input table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(INPUT_TABLE_SCHEMAS[name], rows), table_dir / ".arriving"
        )
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> list[Record]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_sql(data_dir: str, name: str) -> list[Record]:
    """Run the reference SQL for the named query and return its rows."""
    return run_sql(data_dir, statement(name))


def records(rows: DataFrame) -> list[Record]:
    return [row.asDict(recursive=True) for row in rows.collect()]


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        return (1, [_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        # Multiply by pi so that short decimals, which are common, do not fall on a rounding boundary.
        return (
            (2,)
            if math.isnan(value)
            else (1, float(f"{round(value * math.pi, 11):.7g}"))
        )
    return (0,) if value is None else (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(
    owner: object, name: str, after_running: Callable | None = None
) -> Iterator[None]:
    """Patch ``owner.name`` to raise, calling ``after_running`` first if given, and expect the block to fail."""

    def inject_failure(*args, **kwargs):
        if after_running:
            after_running(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_a_fragment(rows: DataFrame, path: str) -> None:
    """What a job that is stopped while writing can leave behind."""
    write_table(rows.limit(1), path)


@contextmanager
def executed_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan description of every Parquet scan run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield scans
    for execution_id in get_execution_ids() - previous_ids:
        nodes = as_java(status_store.planGraph(execution_id).allNodes())
        scans += [
            node.desc() for node in nodes if node.name().startswith("Scan parquet")
        ]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows written by each shuffle in the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    shuffle_row_counts = []
    sc.addJobTag(job_tag)
    try:
        yield shuffle_row_counts
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    shuffle_row_counts += filter(
        None,
        (
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in sorted(stage_ids)
        ),
    )
