"""Join helpers that handle data skew by salting hot keys.

Most jobs avoid skew by aggregating to one row per key before joining. ``lookup_join`` is for joins
that must keep every row of a hot key: a reseller's orders, an invoice's lines or a tag's links.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from buyerlens.functions.nulls import not_null
from buyerlens.sources.tables import create_local_df

SAMPLE_FRACTION = 0.01

# Keys sampled fewer times than this may be sampling noise, and have few rows in any case.
MIN_HOT_KEY_SAMPLES = 10

# Salt buckets hash to arbitrary tasks, so a hot key gets this many for each task it would fill.
SALT_BUCKETS_PER_TASK = 8

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Number of tables whose hot keys are cached to avoid resampling.
_HOT_KEY_CACHE_SIZE = 256


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``df.join(lookup, on, how)`` for a lookup with few rows per key.

    If either side is within Spark's broadcast threshold, skew can't overload a task and a plain
    join is used. Otherwise hot keys, including null, are detected by sampling. Each is salted in
    proportion to its share of the rows, and only the hot keys' lookup rows are replicated.
    Sampling affects partitioning only, never the result. If given, ``keys_of`` is sampled instead:
    a table with the same keys as ``df`` that is cheaper to read.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}.")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_source = df if keys_of is None else keys_of
    hot_keys = (
        None
        if is_broadcastable(lookup) or is_broadcastable(key_source)
        else _find_hot_keys(key_source, join_keys)
    )
    if hot_keys is None:
        return df.join(lookup, join_keys, how)

    def with_salt_factor(side: DataFrame) -> DataFrame:
        schema = df.schema.toNullable()
        key_hash = xxhash64(
            *(col(key).try_cast(schema[key].dataType) for key in join_keys)
        )
        return side.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")

    # Hashing the partition id spreads duplicate rows across salts. Unlike a random number or a row
    # counter, it doesn't depend on row order, so a retried task assigns the same salts.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"map<|variant", dtype)
    ]
    row_hash = F.hash(spark_partition_id(), *hashable_cols)
    salt = when(not_null("_spread"), pmod(row_hash, "_spread")).otherwise(0)
    all_salts = explode(sequence(lit(0), coalesce("_spread", lit(1)) - 1))
    salted = with_salt_factor(df).select(*df.columns, salt.alias("_salt"))
    replicated_lookup = with_salt_factor(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def flag_matches(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    flag_col: str,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column marking rows with a match in ``lookup``, whose keys must be unique."""
    flags = lookup.select(on).withColumn(flag_col, lit(True))
    joined = lookup_join(df, flags, on, "left", keys_of)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def exclude_existing_keys(
    df: DataFrame, tables: Iterable[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Anti-join ``df``, which must be unique on ``key_cols``, against the keys of all ``tables``."""
    existing_keys = reduce(
        DataFrame.union, (table.select(*key_cols) for table in tables)
    )
    return df.join(
        existing_keys.filter(not_null(*key_cols)), list(key_cols), "left_anti"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt factor of each hot key, or ``None`` if there are none.

    A key is hot if it fills at least half an average shuffle partition, so there are at most twice
    as many hot keys as shuffle partitions.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashes = df.select(xxhash64(*join_keys).alias("key_hash"))
    salt_factors = _compute_salt_factors(
        _HotKeyCacheKey(hashes, hashes.semanticHash(), _estimated_bytes(df)),
        num_partitions,
    )
    return (
        create_local_df(spark, salt_factors, "_key_hash bigint, _spread int")
        if salt_factors
        else None
    )


@dataclass(frozen=True)
class _HotKeyCacheKey:
    """Cache key compared by plan hash and size. A collision can cause skew, not wrong results."""

    rows: DataFrame = field(compare=False)
    plan: int
    size: int


@lru_cache(_HOT_KEY_CACHE_SIZE)
def _compute_salt_factors(hashes: _HotKeyCacheKey, tasks: int) -> list[tuple[int, int]]:
    sample_counts = (
        hashes.rows.sample(SAMPLE_FRACTION, seed=0).groupBy("key_hash").count()
    )
    share = col("count") / sample_counts.agg(F.sum("count")).scalar()
    hot_keys = (
        sample_counts.withColumn("share", share)
        .filter((col("count") >= MIN_HOT_KEY_SAMPLES) & (col("share") >= 0.5 / tasks))
        .collect()
    )
    return [
        (row.key_hash, math.ceil(SALT_BUCKETS_PER_TASK * tasks * row.share))
        for row in hot_keys
    ]
