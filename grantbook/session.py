"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Some streaming queries keep state per award or beneficiary, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A rebuild generates several hundred classes and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building the plans themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("grantbook").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
