"""Remove passages that also appear in an earlier document, such as licences and quotations.

Comparing every window of the corpus would shuffle several times its size. Instead:

1. Recompression assigns each window an anchor shared by all identical windows. Adjacent windows
   usually have the same anchor, so only about one row per three words is shuffled.
2. Windows whose anchor appears in only one document are pruned, which eliminates most of them.
3. The remaining candidates are verified using 128-bit fingerprints of all their words.

Each anchor and fingerprint is shuffled once to group equal keys. Most rows of a hot key skip that
grouping, which avoids skew even when a passage appears in every document.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from buyerlens.llm.arrays import (
    span_coverage_mask,
    list_sums,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    build_span_lists,
    merge_overlapping_spans,
)
from buyerlens.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    document_key_columns,
    select_keyed_texts,
    map_batches,
    apply_batch_udf,
    store,
    storing_only_the_result,
    expand_struct,
    left_join_lookup,
)
from buyerlens.llm.recompression import select_anchors
from buyerlens.llm.words import sequence_hashes, split_words
from buyerlens.operators.joins import MIN_HOT_KEY_SAMPLES, SAMPLE_FRACTION, lookup_join

# There are several windows per anchor, so the verification step multiplies the number of shuffle
# partitions by this factor.
VERIFIED_SLICES = 2

# A hot key must account for at least one in this many rows, which also caps the number of hot keys.
MAX_FREQUENT_KEYS = 100_000

# One row per distinct window in a text. `repeats` holds the start offsets of any other occurrences.
_NAMED_WINDOW = """
    name_high bigint, name_low bigint, start int, repeats array<int>,
    doc_id bigint, text_hash bigint
"""

_CUT_TEXT = """
    n_words bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>, kept_text string
"""


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Deduplicate each text in ``docs`` against the passages of earlier documents.

    A word is removed if it is among ``window`` consecutive words that also appear in the original
    text of a document with a smaller ``doc_id``, even if they are removed there too. Words are
    split on ASCII whitespace and compared without normalization. The added columns are ``n_words``,
    ``n_removed``, ``removed_spans`` (word offsets) and ``kept_text`` (the remaining words joined
    by single spaces).

    Repeats within a text are kept. Rows that share an id are not deduplicated against each other,
    so identical rows get identical results. Rows with a null id are excluded from matching. Null
    text is treated as empty.
    """
    if not 1 <= window < 256:
        raise ValueError("window must be from 1 to 255 words.")
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    duplicates = _find_duplicate_windows(
        texts, _find_candidate_windows(texts, window), window
    )
    # Pass the start offsets in `removed_spans`, which is then overwritten with the merged spans.
    joined_df = left_join_lookup(
        docs,
        document_key_columns(),
        duplicates.withColumnRenamed("starts", "removed_spans"),
    )
    result_col = apply_batch_udf(
        partial(_remove_windows, window=window), _CUT_TEXT, "text", "removed_spans"
    )
    return expand_struct(joined_df, result_col)


@storing_only_the_result
def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc_id``, the window ranges whose anchor also appears in another document."""
    schema_ddl = "anchor bigint, first int, size int, doc_id bigint"

    def compute_ranges(df: DataFrame) -> DataFrame:
        return map_batches(
            df, partial(_compute_anchor_ranges, window=window), schema_ddl
        )

    candidates = (
        _flag_shared_keys(texts, compute_ranges, ["anchor"])
        .filter("has_earlier OR has_later")
        .groupBy("doc_id")
        .agg(sort_array(collect_set(struct("first", "size"))).alias("stretches"))
    )
    return _merge_adjacent_ranges(candidates)


@storing_only_the_result
def _find_duplicate_windows(
    texts: DataFrame, suspects: DataFrame, window: int
) -> DataFrame:
    """Return, per document, the ``starts`` of windows also found under a smaller ``doc_id``."""

    def fingerprint_candidates(df: DataFrame) -> DataFrame:
        candidate_texts = lookup_join(df, suspects, "doc_id")
        return map_batches(
            candidate_texts, partial(_fingerprint_windows, window=window), _NAMED_WINDOW
        )

    starts = array_append(coalesce("repeats", array()), col("start"))
    return (
        _flag_shared_keys(
            texts, fingerprint_candidates, ["name_high", "name_low"], VERIFIED_SLICES
        )
        .filter("has_earlier")
        .select(*DOCUMENT_KEY, explode(starts).alias("start"))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("start").alias("starts"))
    )


def _flag_shared_keys(
    texts: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
    key: list[str],
    partition_factor: int = 1,
) -> DataFrame:
    """Return ``build_rows(texts)`` with ``key`` replaced by ``has_earlier`` and ``has_later``.

    The flags indicate whether the same key occurs with a smaller or a larger ``doc_id``.

    If a row's ``doc_id`` is strictly between two sampled ids for its hot key, both flags are known
    to be true. To avoid skew, its key is nulled and it is salted by input partition and document.
    The key's few remaining rows, including the first and last, are grouped by key as usual.
    Sampling therefore affects only the partitioning, never the result.
    """
    doc_id = col("doc_id")
    rows = build_rows(texts)
    hot_keys = _find_hot_keys(
        store(build_rows(texts.sample(SAMPLE_FRACTION, seed=0))), key
    )
    # Spark's hash table is much smaller for a single numeric join key than for a composite key.
    hot_keys = hot_keys.select(key[0], struct(*key).alias("key"), "low_id", "high_id")
    is_between = (col("low_id") < doc_id) & (doc_id < col("high_id"))
    should_salt = is_between & (col("key") == struct(*key))
    salted_df = rows.join(broadcast(hot_keys), key[0], "left").select(
        *(when(should_salt, None).otherwise(col(name)).alias(name) for name in key),
        *rows.drop(*key).columns,
        when(should_salt, F.hash(spark_partition_id(), doc_id)).alias("settled_in"),
    )
    n_partitions = partition_factor * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_window = Window.partitionBy(*key, "settled_in")
    is_salted = col("settled_in").isNotNull()
    return salted_df.repartition(n_partitions, *key, "settled_in").select(
        *rows.drop(*key).columns,
        (is_salted | (F.min(doc_id).over(key_window) < doc_id)).alias("has_earlier"),
        (is_salted | (doc_id < F.max(doc_id).over(key_window))).alias("has_later"),
    )


def _find_hot_keys(sample: DataFrame, key: list[str]) -> DataFrame:
    """Return the hot keys in ``sample`` with their ``doc_id`` range (``low_id``, ``high_id``)."""
    key_stats = sample.groupBy(key).agg(
        count("*").alias("count"),
        F.min("doc_id").alias("low_id"),
        F.max("doc_id").alias("high_id"),
    )
    min_count = max(sample.count() / MAX_FREQUENT_KEYS, MIN_HOT_KEY_SAMPLES)
    return store(key_stats.filter(col("count") >= min_count).drop("count"))


def _merge_adjacent_ranges(rows: DataFrame) -> DataFrame:
    """Merge contiguous ranges in each row's sorted ``stretches`` array."""
    ranges = col("stretches")

    def range_end(window_range: Column) -> Column:
        return window_range["first"] + window_range["size"]

    def has_gap_before(idx: Column) -> Column:
        return ~range_end(get(ranges, idx - 1)).eqNullSafe(get(ranges, idx)["first"])

    def merge_ranges(head: Column, tail: Column) -> Column:
        return struct(
            head["first"].alias("first"),
            (range_end(tail) - head["first"]).alias("size"),
        )

    heads = F.filter(ranges, lambda _, idx: has_gap_before(idx))
    tails = F.filter(ranges, lambda _, idx: has_gap_before(idx + 1))
    return rows.withColumn("stretches", zip_with(heads, tails, merge_ranges))


def _compute_anchor_ranges(batch: pa.RecordBatch, window: int) -> Columns:
    words = split_words(batch["text"])
    starts, window_counts = words.windows(window)
    anchors = select_anchors(words.hashes(), starts, window)
    row_idx = parent_indices(window_counts)
    run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(row_idx))
    return {
        "anchor": anchors[run_starts].view(np.int64),
        "doc_id": batch["doc_id"].take(row_idx[run_starts]),
        "first": starts[run_starts] - words.offsets[row_idx[run_starts]],
        "size": np.diff(run_starts, append=len(starts)),
    }


def _fingerprint_windows(batch: pa.RecordBatch, window: int) -> Columns:
    words = split_words(batch["text"])
    range_starts, sizes = map(np.asarray, batch["stretches"].flatten().flatten())
    row_idx = parent_indices(np.asarray(batch["stretches"].value_lengths())).repeat(
        sizes
    )
    local_starts = concat_ranges(range_starts, sizes)
    # Texts that share an id receive each other's ranges, which may be out of bounds.
    in_bounds = local_starts + window <= words.counts[row_idx]
    row_idx, local_starts = row_idx[in_bounds], local_starts[in_bounds]
    starts = words.offsets[row_idx] + local_starts
    hashes = words.hashes()
    high = sequence_hashes(hashes, starts, starts + window).view(np.int64)
    low = sequence_hashes(mix64(hashes), starts, starts + window).view(np.int64)
    order = np.lexsort((high, row_idx))
    row_idx, local_starts, high, low = (
        row_idx[order],
        local_starts[order],
        high[order],
        low[order],
    )
    is_first = run_start_mask(row_idx) | run_start_mask(high) | run_start_mask(low)
    n_repeats = np.diff(np.flatnonzero(is_first), append=len(row_idx)) - 1
    return {
        "name_high": high[is_first],
        "name_low": low[is_first],
        "start": local_starts[is_first],
        "repeats": pa.ListArray.from_arrays(
            lengths_to_offsets(n_repeats),
            local_starts[~is_first],
            mask=pa.array(n_repeats == 0),
        ),
        **{column: batch[column].take(row_idx[is_first]) for column in DOCUMENT_KEY},
    }


def _remove_windows(texts: pa.Array, window_starts: pa.Array, window: int) -> Columns:
    words = split_words(texts)
    window_counts = np.asarray(window_starts.value_lengths().fill_null(0))
    starts = np.asarray(window_starts.flatten()) + words.offsets[:-1].repeat(
        window_counts
    )
    starts, ends = merge_overlapping_spans(starts, starts + window)
    keep_mask = ~span_coverage_mask(starts, ends, len(words))
    n_kept = list_sums(keep_mask, words.offsets)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(n_kept), words.spellings().filter(keep_mask)
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - n_kept,
        "removed_spans": build_span_lists(starts, ends, words.offsets),
        "kept_text": pc.binary_join(kept_words, b" ").view(pa.string()),
    }
