"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A result that several steps read is written there once as Parquet. Unlike cached blocks it
outlives any executor, and Spark then knows its true size when it plans joins. The only folders
ever removed are the freshly named ones that this module creates.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from buyerlens.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="buyerlens-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for a trial run."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_folder_path(spark, "output")
    )


@cache
def _create_app_scratch_folder(spark: SparkSession, shared: str) -> str:
    """Create a folder under ``shared`` that Hadoop deletes when the application exits."""
    folder = files.make_folder(spark, f"{shared}/scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = _scope.get() or _create_app_scratch_folder(spark, get_shared_folder(spark))
    return f"{folder}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a ``scratch_path`` and read them back, truncating their lineage.

    To keep the result beyond a ``scratch_scope``, pass a ``path`` obtained before entering it.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's materialized data on exit so long-running jobs don't accumulate it."""
    folder = new_folder_path(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        files.remove(spark, folder)
