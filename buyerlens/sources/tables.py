"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a folder.

A loader's output folder can also be used as an input folder. Tables written there are read
directly; all others fall back to the loader's own input folder.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.functions.dates import start_of_day
from buyerlens.sources import files
from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.scratch import resolve_output_folder
from buyerlens.sources.versioned import VersionedTable, read_rows

# File in a loader's output folder that holds the path of its input folder.
_INPUT_POINTER_FILE = "_input"


@dataclass(frozen=True)
class Shop:
    """The customer, order and order line tables.

    ``customers.customer_id`` and ``orders.invoice_no`` are unique and never null. All other
    columns are nullable, and foreign keys may have no matching row.
    """

    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    def where_orders(self, condition: Column) -> "Shop":
        return replace(self, orders=self.orders.where(condition))

    def where_items(self, condition: Column) -> "Shop":
        return replace(self, items=self.items.where(condition))

    def before(self, day: date | None) -> "Shop":
        """Filter to orders dated before ``day``. ``None`` applies no filter."""
        return (
            self
            if day is None
            else self.where_orders(col("invoice_date") < start_of_day(day))
        )

    def since(self, day: date | None) -> "Shop":
        """Filter to orders dated on or after ``day``. ``None`` applies no filter."""
        return (
            self
            if day is None
            else self.where_orders(col("invoice_date") >= start_of_day(day))
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def prepare_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Resolve the output folder of a job that modifies input tables, and point it to its input."""
    folder = resolve_output_folder(spark, output_dir)
    input_dir = files.qualify_path(spark, str(data_dir))
    if input_dir not in (
        files.qualify_path(spark, folder),
        _read_input_pointer(spark, folder),
    ):
        files.write_text(spark, f"{folder}/{_INPUT_POINTER_FILE}", input_dir)
    return folder


def _read_input_pointer(spark: SparkSession, folder: str) -> str | None:
    pointer_path = f"{folder}/{_INPUT_POINTER_FILE}"
    return (
        files.read_text(spark, pointer_path)
        if files.exists(spark, pointer_path)
        else None
    )


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path: try a versioned table, then plain Parquet, then the input pointer."""
    versioned_path = f"{data_dir}/{name}"
    parquet_path = table_path(data_dir, name)
    if VersionedTable.find(spark, versioned_path):
        return versioned_path
    input_dir = _read_input_pointer(spark, data_dir)
    return (
        locate_table(spark, input_dir, name)
        if input_dir and not files.exists(spark, parquet_path)
        else parquet_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return read_rows(spark, locate_table(spark, data_dir, name), INPUT_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the customer, order and order line tables used by most jobs."""
    return Shop(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders", "order_items")
    )


def read_tags(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the deduplicated customer-tag links and the tag dictionary."""
    links = read_table(spark, data_dir, "customer_tags").distinct()
    return links, read_table(spark, data_dir, "shop_tags")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, as a local relation of known size.

    Using Arrow avoids starting the Python workers that a plain list of rows would require.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
