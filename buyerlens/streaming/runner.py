"""Helpers for streaming input tables and processing their micro-batches exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.pruning import narrowed_to
from buyerlens.sources import files
from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.scratch import scratch_scope
from buyerlens.sources.tables import locate_table, read_table
from buyerlens.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Pace:
    """The maximum number of files per micro-batch and the polling interval.

    Without ``poll_seconds``, a job processes the available files and then returns. Each batch has
    a fixed overhead, so a backlog is cheapest to process as a single batch.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream an input table with its declared schema, for the job whose state is in ``folder``."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    path = locate_table(spark, data_dir, name)
    if path.endswith(".parquet"):
        # The file source requires a folder or a glob, so pass a single file as a glob.
        return reader.parquet(
            _build_path_glob([path]) if files.is_file(spark, path) else path
        )
    if pace.poll_seconds is not None:
        raise ValueError(
            f"The stored table {path} can't be polled; catch up after each load."
        )
    paths = VersionedTable.open(spark, files.qualify_path(spark, path)).parquet_paths(
        merged=False
    )
    origin_file = f"{folder}/{name}.origin"
    if not files.exists(spark, origin_file):
        files.write_text(spark, origin_file, paths[0])
    if files.read_text(spark, origin_file) != paths[0]:
        raise ValueError(
            f"{path} was replaced since this stream began; use a new output folder."
        )
    paths_by_fs = groupby(paths, lambda uri: urlsplit(uri)[:2])
    return reduce(
        DataFrame.union,
        (reader.parquet(_build_path_glob(list(group))) for _, group in paths_by_fs),
    )


def _build_path_glob(paths: Sequence[str]) -> str:
    """Build a glob matching exactly these paths, which must be on the same file system."""
    parent, slash, _ = commonprefix(paths).rpartition("/")
    return f"{parent}{slash}{{{','.join(path.removeprefix(parent + slash) for path in paths)}}}"


def read_batch_customers(batch: DataFrame, version: int, data_dir: str) -> DataFrame:
    """Read the customers to join to a batch, pruning the scan after the first (backlog) batch."""
    customers = read_table(batch.sparkSession, data_dir, "shop_customers")
    return customers if version == 1 else narrowed_to(customers, batch, "customer_id")


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    pace: Pace,
) -> None:
    """Call ``process_batch(batch, version)`` for each micro-batch of new or updated rows.

    Versions start at 1. Spark logs each batch's files in ``<folder>/checkpoint`` before running it,
    and on restart replays an unfinished batch with the same version. A job gets exactly-once
    semantics by reading its tables as they were before that version and then writing that version.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id + 1)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
