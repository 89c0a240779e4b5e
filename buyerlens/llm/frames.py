"""Shared helpers for corpus operators: size-limited Arrow UDFs, materialization and lookups."""

from collections.abc import Callable, Iterator, Mapping
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.llm.arrays import batch_slices
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.scratch import materialize, scratch_path, scratch_scope

# Maximum Arrow batch size sent to Python workers, unless the session sets its own limit. A task
# holds several off-heap copies of each batch, and Spark's default allows up to 64 MB per batch.
BATCH_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text per chunk, regardless of the Arrow batch size. A longer text gets its own chunk.
PORTION_BYTES = 1 << 20

# Composite key that distinguishes documents even when a doc_id is duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]


def document_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text`` cast to binary."""
    key_columns = (expr.alias(name) for name, expr in document_key_columns().items())
    return docs.select(*key_columns, col("text").cast("binary").alias("text"))


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode binary values as UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in texts.to_pylist()]


def _slice_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    return batch_slices(np.asarray(pc.binary_length(values).fill_null(0)), limit)


def apply_batch_udf(
    function: Callable[..., Columns], schema_ddl: str, column: str, *others: str
) -> Column:
    """Apply ``function`` to chunks of ``column`` and return a struct matching ``schema_ddl``.

    ``column`` is cast to binary. The corresponding rows of ``others`` are passed as extra arguments.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if others else (batch,)
            for chunk in _slice_by_bytes(arrays[0], PORTION_BYTES):
                result = function(*(values[chunk] for values in arrays))
                yield pa.record_batch(result, schema=arrow_schema).to_struct_array()

    return arrow_udf(apply, spark_schema)(col(column).cast("binary"), *others)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    chunk_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Map ``function`` over Arrow batches of ``rows``, chunked by the byte size of ``text``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_by_bytes(batch["text"], chunk_bytes):
                yield pa.record_batch(function(batch[chunk]), schema=arrow_schema)

    return _limit_arrow_batch_size(rows).mapInArrow(apply, spark_schema)


def _limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Set the batch size limit if unset. It is not restored, as Spark reads it at execution time."""
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` with eager shuffle file cleanup, since those files are never reused."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def storing_only_the_result(
    steps: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a transform to eagerly materialize its result and delete its intermediate data."""

    @wraps(steps)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = scratch_path(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return store(steps(rows, *args, **kwargs), path)

    return wrapper


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``rows`` as a top-level column."""
    temp_column = _temp_column_name(rows)
    return _spread(
        _limit_arrow_batch_size(rows).withColumn(temp_column, struct), temp_column
    )


def left_join_lookup(
    rows: DataFrame, key: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on ``key``."""
    temp_column = _temp_column_name(rows)
    joined_df = _null_safe_join(rows, key, lookup_df, "left")
    return _spread(
        joined_df.select("row.*", col("found").alias(temp_column)), temp_column
    )


def anti_join_lookup(
    rows: DataFrame, key: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``lookup_df``."""
    return _null_safe_join(
        rows, key, lookup_df.select(*key).distinct(), "left_anti"
    ).select("row.*")


def _null_safe_join(
    rows: DataFrame, key: Mapping[str, Column], lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join with both sides wrapped in structs, so null keys match and column names can't collide."""
    join_key = F.struct(*(expr.alias(name) for name, expr in key.items()))
    value_columns = [name for name in lookup_df.columns if name not in key]
    return lookup_join(
        rows.select(join_key.alias("key"), F.struct("*").alias("row")),
        lookup_df.select(
            F.struct(*key).alias("key"), F.struct(*value_columns).alias("found")
        ),
        "key",
        how,
    )


def _temp_column_name(rows: DataFrame) -> str:
    return "_" * (1 + max(map(len, rows.columns)))


def _spread(rows: DataFrame, struct_column: str) -> DataFrame:
    field_names = rows.schema[struct_column].dataType.names
    return rows.withColumns(
        {name: col(struct_column)[name] for name in field_names}
    ).drop(struct_column)
