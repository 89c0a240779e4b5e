"""Prune a large table at scan time using the keys of a batch of any size."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    substring,
)

from buyerlens.functions.nulls import not_null

# Approximate limit on key ranges per batch, and the Bloom filter size in 64-bit words.
# These bound the amount of data that is collected or broadcast.
MAX_RANGES = 64
FILTER_WORDS = 1 << 20

_PREFIX_LENGTHS = range(1, 17)


def narrowed_to(
    df: DataFrame, batch: DataFrame, key: str = "invoice_no", null_is_key: bool = False
) -> DataFrame:
    """Prefilter ``df`` to the keys in ``batch`` without shuffling ``df``.

    Range predicates let the scan skip files and row groups, and a Bloom filter drops most remaining
    non-matching rows. Matching rows are always retained, but false positives are possible and grow
    with tens of millions of keys, so an exact join must follow. ``batch`` is read several times,
    and the key must have the same type in both DataFrames.
    """
    keys = batch.select(key).filter(not_null(key) | lit(null_is_key))
    range_filters = [
        col(key).between(low, high) for low, high in _compute_key_ranges(keys, key)
    ]
    word_index = pmod(F.hash(key), lit(FILTER_WORDS))
    bit_masks = [
        expr(f"shiftleft(1L, int(xxhash64(`{key}`) >> {6 * n} & 63))") for n in range(3)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    pruned_df = df.filter(
        reduce(operator.or_, range_filters, col(key).isNull() & null_is_key)
    )
    return pruned_df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _compute_key_ranges(keys: DataFrame, key: str) -> list[Row]:
    """Return the minimum and maximum key for each key prefix.

    Uses the longest prefix with an estimated distinct count of at most ``MAX_RANGES``. A single
    range would span everything from the oldest late-arriving order to the newest credit note.
    """
    prefixes = [
        substring(col(key).cast("string"), 1, length) for length in _PREFIX_LENGTHS
    ]
    counts = keys.agg(
        *(approx_count_distinct(prefix, 0.2) for prefix in prefixes)
    ).first()
    eligible = [
        prefix for prefix, n in zip(prefixes, counts, strict=True) if n <= MAX_RANGES
    ]
    ranges = keys.groupBy(*eligible[-1:]).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    return ranges.select("low", "high").collect()
