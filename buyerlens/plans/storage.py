"""Maintenance for the versioned tables written by load, update and streaming jobs.

Here ``data_dir`` is the directory of a single table, for example ``<output_dir>/customer_tags``.
"""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.sources.tables import create_local_df
from buyerlens.sources.versioned import VersionedTable


def stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot of the table in ``data_dir``. Safe during a concurrent write."""
    return VersionedTable.open(spark, data_dir).read()


def compact_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table in ``data_dir`` and return its superseded paths.

    Must not run concurrently with another writer. No files are deleted.
    """
    table = VersionedTable.open(spark, data_dir)
    table.compact()
    return create_local_df(
        spark, zip(table.superseded_paths()), "superseded_path string"
    )
