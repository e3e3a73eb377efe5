"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from grantbook.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Tracks the temporary folders created by the innermost ``passing_scratch`` block.
_temp_folder_stack: ContextVar[ExitStack | None] = ContextVar(
    "passing_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grantbook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage. Spark's ContextCleaner can reclaim the files later.

    Upstream shuffle files remain until garbage collection, unless ``release_shuffles`` frees them immediately.
    """
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    if release_shuffles:
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable column pruning and accurate size statistics."""
    return _stored(rows, _scratch_path(rows.sparkSession, label))


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Write the result of ``job`` to a scratch table and delete the job's intermediate scratch tables."""
    path = _scratch_path(spark, label)
    with passing_scratch():
        return _stored(job(), path)


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete the scratch tables created in the block when it succeeds. Write or collect results before exiting."""
    with ExitStack() as stack:
        token = _temp_folder_stack.set(stack)
        try:
            yield
        finally:
            _temp_folder_stack.reset(token)


def _scratch_path(spark: SparkSession, label: str) -> str:
    stack = _temp_folder_stack.get()
    if stack is None:
        return new_folder_path(spark, label)
    return f"{stack.enter_context(filesystem.passing_folder(spark, get_shared_folder(spark), label))}/rows"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
