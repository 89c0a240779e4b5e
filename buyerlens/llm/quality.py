"""Quality filters that reject short or repetitive texts.

Spam, broken templates and looping generators produce repetitive text. A word-level suffix array
finds all maximal repeats in each text, regardless of length or distance. The rules limit repeat
coverage and the length of the longest repeat. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from buyerlens.llm.arrays import (
    span_coverage_mask,
    list_sums,
    run_start_mask,
    parent_indices,
    build_span_lists,
    merge_overlapping_spans,
)
from buyerlens.llm.frames import Columns, apply_batch_udf, expand_struct
from buyerlens.llm.suffix_array import maximal_repeats
from buyerlens.llm.words import LINE_BREAK, TokenizedTexts, split_words

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint, n_repeats bigint,
    repeat_spans array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat is a recurring sequence of at least ``min_repeat_words`` words."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    max_longest_repeat: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise ValueError("min_repeat_words must be at least 1.")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and rule results for each ``text``, tokenized on ASCII whitespace.

    ``n_words``, ``word_chars``  word count and total characters in words
    ``n_symbols``                number of characters matching ``SYMBOLS``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeats``                number of distinct maximal repeats
    ``longest_repeat``           length of the longest repeat in words, or 0
    ``repeat_spans``             union of all repeat occurrences, as word offsets
    ``n_repeat_words``, ``repeat_chars``  word count and total word characters in those spans
    ``base_failed``              whether there are too few words or too many repeated words
    ``rejection``, ``kept``      first failed rule, and whether all rules passed

    Each row is evaluated on its full text alone, so IDs may be null or duplicated, and identical
    rows produce identical output. Null or empty text scores 0 on all metrics and is rejected as too
    short. Text exactly at a threshold passes. Existing columns with these names are overwritten,
    and empty input returns an empty DataFrame.
    """
    metrics = apply_batch_udf(
        partial(_compute_metrics, min_repeat=rules.min_repeat_words),
        _METRICS_SCHEMA,
        "text",
    )
    is_short = col("n_words") < rules.min_words
    excess_repeat_words = 100 * col(
        "n_repeat_words"
    ) > rules.max_repeat_word_percent * col("n_words")
    excess_repeat_chars = 100 * col(
        "repeat_chars"
    ) > rules.max_repeat_char_percent * col("word_chars")
    rejection = (
        when(is_short, "too_short")
        .when(excess_repeat_words, "repeated_words")
        .when(excess_repeat_chars, "repeated_characters")
        .when(col("longest_repeat") > rules.max_longest_repeat, "long_repeat")
    )
    return expand_struct(docs, metrics).withColumns(
        {
            "base_failed": is_short | excess_repeat_words,
            "rejection": rejection,
            "kept": rejection.isNull(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(wrapped, rules).filter("kept").select("row.*")


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words = split_words(texts)
    text_indices = parent_indices(words.counts)
    # Texts have disjoint word IDs, so one suffix array covers the batch with no cross-text repeats.
    repeats = maximal_repeats(words.numbered_per_text(), min_repeat)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_indices[repeats.starts], repeats.ends - repeats.starts)
    starts, ends = merge_overlapping_spans(repeats.starts, repeats.ends)
    in_repeat = span_coverage_mask(starts, ends, len(words))
    char_counts = (
        words.ends - words.starts - _count_per_word(words, bytes(range(0x80, 0xC0)))
    )
    return {
        "n_words": words.counts,
        "word_chars": list_sums(char_counts, words.offsets),
        "n_symbols": list_sums(_count_per_word(words, SYMBOLS), words.offsets),
        "n_dup_lines": _count_repeated_lines(split_words(texts, LINE_BREAK), words),
        "n_repeat_words": list_sums(in_repeat, words.offsets),
        "repeat_chars": list_sums(char_counts * in_repeat, words.offsets),
        "longest_repeat": longest,
        "n_repeats": np.bincount(text_indices[repeats.firsts], minlength=len(texts)),
        "repeat_spans": build_span_lists(starts, ends, words.offsets),
    }


def _count_per_word(words: TokenizedTexts, byte_set: bytes) -> np.ndarray:
    is_match = np.frombuffer(
        words.raw.translate(bytes(b in byte_set for b in range(256))), bool
    )
    word_indices = np.searchsorted(words.ends, np.flatnonzero(is_match), side="right")
    return np.bincount(word_indices, minlength=len(words))


def _count_repeated_lines(lines: TokenizedTexts, words: TokenizedTexts) -> np.ndarray:
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    # Line IDs increase from one text to the next, so sorting keeps lines grouped by text.
    is_repeat = ~run_start_mask(np.sort(lines.numbered_per_text()[has_word]))
    return np.bincount(
        parent_indices(lines.counts)[has_word][is_repeat], minlength=len(lines.counts)
    )
