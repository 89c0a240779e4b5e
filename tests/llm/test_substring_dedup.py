import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from buyerlens.llm import queries, queries_sql, substring_dedup
from buyerlens.llm.arrays import mix64, run_start_mask
from buyerlens.llm.recompression import select_anchors
from buyerlens.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import in_order, get_executed_plan, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def compute_anchors(words, window):
    hashes = mix64(np.array(words, np.uint64) + np.uint64(1))
    return select_anchors(hashes, np.arange(len(words) - window + 1), window)


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_window_anchor_is_independent_of_context(window, vocabulary):
    rng = random.Random(window)
    words = [rng.randrange(vocabulary) for _ in range(300)]
    isolated_anchors = [
        compute_anchors(words[i : i + window], window)[0]
        for i in range(300 - window + 1)
    ]
    assert list(compute_anchors(words, window)) == isolated_anchors


@pytest.mark.parametrize(("window", "most_per_word"), [(13, 0.33), (50, 0.12)])
def test_most_adjacent_windows_share_an_anchor(window, most_per_word):
    anchors = compute_anchors(random.Random(0).choices(range(10**6), k=20_000), window)
    assert run_start_mask(anchors).mean() < most_per_word


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = generate_text("passage", 14).split()
    rows = [
        (1, " ".join(passage * 2)),
        (2, " ".join(["first", *passage[:12], "last"])),
        (3, "before\n" + "\t".join(passage) + "  after"),
        (4, " ".join(passage).upper()),
    ]
    results = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in results] == [0, 0, 14, 0]
    assert (results[2].kept_text, list(map(tuple, results[2].removed_spans))) == (
        "before after",
        [(1, 15)],
    )


def test_edge_case_rows_match_brute_force(spark):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "removed_spans", "n_words"
    )
    result_df = remove_repeated_passages(docs)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == in_order(
        brute_force.without_repeated_passages(EDGE_CASE_DOCUMENTS)
    )
    assert clashing_columns_preserved(result_df.collect())


def test_small_vocabulary_with_frequent_passage_matches_brute_force(spark, as_if_large):
    common_passage = generate_text("common", 9)
    rows = [
        (i, f"{generate_text(i, 12, 2 + i % 3)} {common_passage * (i % 3 == 0)}")
        for i in range(6000)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window=8)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == in_order(
        brute_force.without_repeated_passages(rows, 8)
    )


def test_anchors_and_windows_are_shuffled_once(spark, as_if_large, stored_plans):
    result_df = remove_repeated_passages(
        documents(spark, [(i, generate_text(i % 5, 40)) for i in range(10)])
    )
    plans = [*stored_plans, get_executed_plan(result_df)]
    plans_without_sample_counts = "".join(
        plan for plan in plans if "partial_count" not in plan
    )
    for key in "anchor", "name_high":
        assert (
            plans_without_sample_counts.count(f"Exchange hashpartitioning({key}#") == 1
        )


@pytest.mark.parametrize("fraction", [0.0, 0.3, 1.0])
def test_result_is_independent_of_sample_fraction(
    spark, as_if_large, monkeypatch, fraction
):
    monkeypatch.setattr(substring_dedup, "SAMPLE_FRACTION", fraction)
    common_passage = generate_text("common", 20)
    doc_ids = [None, None, -1, -1, 300, 300, *range(20, 120), *range(20, 40)]
    rows = [
        (doc_id, f"{generate_text(i, i % 9)} {common_passage}")
        for i, doc_id in enumerate(doc_ids)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, *[(400, generate_text("only here", 15))] * 40]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == in_order(
        brute_force.without_repeated_passages(rows)
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(7).alias("anchor")
    )
    flagged = substring_dedup._flag_shared_keys(skewed_df, lambda df: df, ["anchor"])
    flagged = flagged.withColumn("task", spark_partition_id()).collect()
    assert [row.doc_id for row in flagged if not row.has_earlier] == [0]
    assert [row.doc_id for row in flagged if not row.has_later] == [19_999]
    assert max(Counter(row.task for row in flagged).values()) < 0.2 * len(flagged)


def test_repeated_window_yields_one_fingerprint_per_document():
    batch = pa.record_batch(
        {
            "doc_id": [1, 2],
            "text_hash": [0, 0],
            "text": [b"a b a b a b c", b"a b"],
            "stretches": [[{"first": 0, "size": 6}]] * 2,
        }
    )
    fingerprints = pa.table(substring_dedup._fingerprint_windows(batch, 2)).to_pylist()
    assert sorted(
        (row["doc_id"], row["start"], row["repeats"]) for row in fingerprints
    ) == [
        (1, 0, [2, 4]),
        (1, 1, [3]),
        (1, 5, None),
        (2, 0, None),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_brute_force_and_sql(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = brute_force.without_repeated_passages(rows)
    expected = in_order(
        (*fields, brute_force.sha256(kept_text))
        for *fields, kept_text in reference_rows
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == expected
    assert run_duckdb_query(sample_dir, queries_sql.REPEATED_PASSAGES) == expected
