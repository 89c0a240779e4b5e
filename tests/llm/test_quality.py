import random
from collections import defaultdict

import numpy as np
import pytest

from buyerlens.llm import queries
from buyerlens.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from buyerlens.llm.suffix_array import maximal_repeats, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    clashing_columns_preserved,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import in_order, get_executed_plan, collect_sorted_rows

MEASURE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def sequences():
    rng = random.Random(0)
    yield from ([], [3], [0] * 33, [0, 1] * 16)
    for _ in range(300):
        alphabet_size = rng.randint(1, 4)
        yield [rng.randrange(alphabet_size) for _ in range(rng.randint(2, 40))]


def test_suffix_array_returns_sorted_suffixes_and_lcp():
    for symbols in sequences():
        order, lcp = suffix_array(np.array(symbols, np.int64))
        assert list(order) == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        for a, b, prefix_len in zip(order, order[1:], lcp[1:]):
            assert symbols[a : a + prefix_len] == symbols[b : b + prefix_len]
            assert symbols[a : a + prefix_len + 1] != symbols[b : b + prefix_len + 1]


@pytest.mark.parametrize("min_length", [1, 3])
def test_maximal_repeats_match_brute_force(min_length):
    for symbols in sequences():
        padded, occurrences = ["first", *symbols, "last"], defaultdict(list)
        for start in range(len(symbols)):
            for end in range(start + min_length, len(symbols) + 1):
                occurrences[tuple(symbols[start:end])].append((start, end))
        expected = [
            spans
            for spans in occurrences.values()
            if len({padded[s] for s, _ in spans}) > 1
            and len({padded[e + 1] for _, e in spans}) > 1
        ]
        actual = maximal_repeats(np.array(symbols, np.int64), min_length)
        assert len(actual.firsts) == len(expected)
        assert {
            i for span in zip(actual.starts, actual.ends) for i in range(*span)
        } == {i for spans in expected for span in spans for i in range(*span)}


def test_edge_case_measures_match_brute_force(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "a #1\n\n\n \n \na #1\na #1 \r\nb<|>\na #1")]
    quality_df = evaluate_quality(
        with_clashing_columns(documents(spark, rows), "kept", "n_words")
    )
    expected = [(doc_id, *brute_force.quality_measures(text)) for doc_id, text in rows]
    assert collect_sorted_rows(quality_df, "doc_id", *MEASURE_COLUMNS) == in_order(
        expected
    )
    assert clashing_columns_preserved(quality_df.collect())


def test_rules_reject_only_beyond_threshold(spark):
    def text_with_repeat(passage, n_filler_words):
        return f"{passage} {generate_text(1, n_filler_words, 10**6)} {passage}"

    long_words = " ".join(letter * 60 for letter in "abcde")
    cases = {
        generate_text(1, 9): "too_short",
        generate_text(1, 10): None,
        text_with_repeat("a b c d e", 40): None,
        text_with_repeat("a b c d e", 39): "repeated_words",
        text_with_repeat(long_words, 100): "repeated_characters",
        text_with_repeat(generate_text(2, 200), 3000): None,
        text_with_repeat(generate_text(2, 201), 3000): "long_repeat",
    }
    verdicts = (
        evaluate_quality(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [(row.rejection, row.kept) for row in verdicts] == [
        (r, not r) for r in cases.values()
    ]
    assert [tuple(span) for span in verdicts[2].repeat_spans] == [(0, 5), (45, 50)]
    assert (verdicts[6].longest_repeat, verdicts[6].n_repeats) == (201, 1)


def test_filter_returns_unchanged_rows_without_shuffle(spark, tmp_path):
    rows = [
        (1, generate_text(1, 5)),
        (1, generate_text(1, 5)),
        (2, None),
        (None, generate_text(2, 6)),
        (3, "ha " * 50),
    ]
    with_clashing_columns(documents(spark, rows), "kept").write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    filtered_df = drop_low_quality(docs, QualityRules(min_words=5))
    assert filtered_df.schema == docs.schema
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input_and_all_null_texts(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, [(1, None)])), "n_words", "kept"
    ) == [(0, False)]


def test_job_matches_brute_force_and_keeps_high_quality_documents(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        assert tuple(
            verdicts[doc_id][m] for m in MEASURE_COLUMNS
        ) == brute_force.quality_measures(text)
    high_quality_ids = [
        i
        for i, quality in read_table_rows(sample_dir, "labels", "doc_id", "quality")
        if quality
    ]
    assert sum(verdicts[i].kept for i in high_quality_ids) >= 0.95 * len(
        high_quality_ids
    )
    assert not any(row.kept and row.base_failed for row in verdicts.values())
