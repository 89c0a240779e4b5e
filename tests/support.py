"""Test helpers for building small input tables and comparing results."""

import importlib.util
import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.versioned import VersionedTable

# Disable auto-broadcast and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Maps each Spark type to its Arrow type and a converter for test literals.
_TYPES = {
    "bigint": (pa.int64(), int),
    "boolean": (pa.bool_(), bool),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
}

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def build_arrow_table(table_name, rows):
    columns = {}
    for index, field in enumerate(INPUT_SCHEMAS[table_name].split(", ")):
        column, type_name = field.split()
        arrow_type, convert = _TYPES[type_name]
        values = [None if row[index] is None else convert(row[index]) for row in rows]
        columns[column] = pa.array(values, arrow_type)
    return pa.table(columns)


def append_table_file(data_dir, table_name, rows):
    """Add a Parquet file to a table's directory. ``rows`` are tuples or an Arrow table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else build_arrow_table(table_name, rows)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(table, table_dir.parent / "landing")
    (table_dir.parent / "landing").rename(target_path)


def write_tables(data_dir, **tables):
    """Write all input tables, empty unless provided, and return the data directory."""
    for name in INPUT_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def load_tables(data_dir):
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in INPUT_SCHEMAS}


def order(invoice_no, customer_id, invoice_date, loaded_at="2012-01-01"):
    return (invoice_no, customer_id, invoice_date, loaded_at)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the input tables and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for name, table in load_tables(data_dir).items():
            connection.register(name, table)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def get_job_sql(job):
    """Return the job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted by their non-float values with nulls last."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows):
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in order, comparing floats with a tolerance and the rest exactly."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    assert len(actual) == len(expected)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected, strict=True)
        if not all(map(values_match, a, e))
    ]
    assert mismatches[:3] == []


def assert_matches_sql(df, data_dir, sql, ordered=False):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    normalize = list if ordered else in_order
    assert_same_rows(normalize(df.collect()), normalize(expected_rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_writing(table_name, version=None):
    """Inject a failure before a write to the named versioned table and expect the job to raise."""
    original_write = VersionedTable._write

    def failing_write(table, rows, write_version, *args):
        if (
            table.path.endswith(f"/{table_name}")
            and write_version != 0
            and version in (None, write_version)
        ):
            raise RuntimeError("stopped on purpose")
        original_write(table, rows, write_version, *args)

    with mock.patch.object(VersionedTable, "_write", failing_write):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
