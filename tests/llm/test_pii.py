"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from buyerlens.llm import queries
from buyerlens.llm.pii.boosting import train_span_model
from buyerlens.llm.pii.examples import generate_synthetic_examples
from buyerlens.llm.pii.redaction import find_personal_data, redact_personal_data
from tests.llm.brute_force import find_structured_pii_spans, sha256
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    clashing_columns_preserved,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import in_order, get_executed_plan, collect_sorted_rows

HEX_TOKEN = "3f9a0c1be47d2a6858b1c0de99f4e7a1b2c3d4e5"

REDACTION_CASES = {
    "😀 Mail ann.lee+x@mail.example.org, or 10.0.0.255.": "😀 Mail [EMAIL], or [IP].",
    "Pay with 4111 1111 1111 1111 or ring +44 (20) 7946-0000!": "Pay with [CARD] or ring [PHONE]!",
    "Reach zoë@example.org or bob [at] example [dot] com now": "Reach [EMAIL] or [EMAIL] now",
    "You can call us on 2125550147 today": "You can call us on [PHONE] today",
    "Her office is (212) 555-0147 these days": "Her office is [PHONE] these days",
    "My card number is 4111 1111 1111 1112, I think": "My card number is [CARD], I think",
    "Send it to DE89 3704 0044 0532 0130 00 please": "Send it to [IBAN] please",
    "His SSN is 219-45-6789.": "His SSN is [NATIONAL_ID].",
    "The login came from 2001:db8::8a2e:370 last night": "The login came from [IP] last night",
    f'set api_key = "{HEX_TOKEN}" first': 'set api_key = "[SECRET]" first',
    "Overlapping +1 212 555 0147@example.org here": "Overlapping [PHONE] here",
}

NON_PII_TEXTS = [
    "Your order 2125550147 has shipped",
    f"Fixed in commit {HEX_TOKEN} yesterday",
    "Lot 4111111111111112 sold on 2011-03-15 at 12:30:45 for 1 250 000 EUR",
    "Version 2.0 of ISBN 978-3-16-148410-0 covers 1914-1918 and pi = 3.14159265",
]


def certain(row):
    return sorted(
        (span.kind, span.start, span.end) for span in row.spans if span.certain
    )


def test_redaction_uses_context_to_distinguish_pii_from_non_pii(spark, span_model):
    docs = documents(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS]))
    redacted_df = redact_personal_data(docs, span_model)
    assert [text for _, text in collect_sorted_rows(redacted_df)] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_certain_spans_match_reference_patterns(spark, span_model):
    rng = random.Random(0)
    fragments = [
        *"@@..  -+_()é😀\n",
        "a",
        "b.c",
        "1",
        "025",
        "256",
        "1.2",
        "+4",
        "0000",
        "4111",
    ]
    fragments += ["x@y.z", "4111111111111111", "9.9.9.9", "555 0147"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    rows = find_personal_data(documents(spark, enumerate(texts)), span_model).collect()
    assert [
        row.text
        for row in rows
        if certain(row) != sorted(find_structured_pii_spans(row.text))
    ] == []


def test_high_recall_and_few_false_positives_on_held_out_examples(spark, span_model):
    examples_df = generate_synthetic_examples(spark, 3000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples_df, span_model).collect()
    pii_rows = [row for row in rows if row.truth]
    is_detected = [
        any(
            s.start <= row.truth[0].start and s.end >= row.truth[0].end
            for s in row.spans
        )
        for row in pii_rows
    ]
    assert sum(is_detected) >= 0.98 * len(pii_rows)
    false_positives = [
        span for row in rows if not row.truth for span in row.spans if not span.certain
    ]
    assert len(false_positives) <= 0.01 * len(rows)
    assert all(
        stats.caught > 10 * stats.missed for stats in span_model.calibration.values()
    )


def test_edge_case_rows_are_unchanged(spark, span_model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS), "spans", "kind")
    redacted_df = redact_personal_data(docs, span_model)
    assert redacted_df.dtypes == docs.dtypes and clashing_columns_preserved(
        redacted_df.collect()
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == in_order(
        EDGE_CASE_DOCUMENTS
    )
    assert collect_sorted_rows(find_personal_data(docs, span_model), "spans") == [
        ([],)
    ] * len(EDGE_CASE_DOCUMENTS)
    assert redact_personal_data(documents(spark, []), span_model).count() == 0


def test_handles_long_character_runs_and_thousands_of_spans(spark, span_model):
    runs = " | ".join(
        fragment * 50_000 for fragment in ("a", "1", "1 ", "a.", "+", "@", "a-")
    )
    texts = ["é a@b.co, 1.2.3.4;" * 3000, f"{runs} x@{'y.' * 50_000}z"]
    docs = documents(spark, enumerate(texts))
    many_spans_row, long_runs_row = (
        find_personal_data(docs, span_model).orderBy("doc_id").collect()
    )
    assert certain(many_spans_row) == sorted(find_structured_pii_spans(texts[0]))
    assert certain(long_runs_row) == [("email", len(runs) + 1, len(texts[1]))]
    redacted_df = redact_personal_data(docs.where(col("doc_id") == 0), span_model)
    assert redacted_df.first().text == "é [EMAIL], [IP];" * 3000


def test_training_without_candidates_raises(spark):
    with pytest.raises(ValueError, match="no candidate"):
        train_span_model(generate_synthetic_examples(spark, 0))


def test_job_reports_certain_spans_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.personal_data_spans(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = find_structured_pii_spans(text), rows_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in "email", "ip", "card", "phone":
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Exchange", "Python", "Arrow", "Pandas")
    )
