import random

import numpy as np
import pytest

from buyerlens.llm import near_dedup, queries, queries_sql
from buyerlens.llm.arrays import lengths_to_offsets
from buyerlens.llm.bottom_k import NearDuplicateMatcher, SimilarityConfig
from buyerlens.llm.components import connected_components
from buyerlens.llm.near_dedup import drop_near_duplicates, near_duplicates
from buyerlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 24)


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("union", [20, 120, 140, 160, 300, 2000])
def test_matcher_accepts_pairs_at_threshold_and_rejects_pairs_below(union, percent):
    rng = np.random.default_rng(union)
    config = SimilarityConfig(min_percent=percent)
    for trial in range(300):
        is_near_duplicate = trial % 2 == 0
        n_shared = union * percent // 100 - (not is_near_duplicate)
        hashes = rng.integers(-(2**63), 2**63 - 1, union)
        split = rng.integers(n_shared, union + 1)
        hash_sets = [
            np.sort(hashes[:split]),
            np.sort(np.append(hashes[:n_shared], hashes[split:])),
        ]
        offsets = lengths_to_offsets(
            np.array([len(hash_set) for hash_set in hash_sets])
        )
        matcher = NearDuplicateMatcher(np.concatenate(hash_sets), offsets, config)
        assert len(matcher.near_copies(0, np.array([1]))) == is_near_duplicate


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, i) for i in range(10, 30)),
        (7, 7),
        (8, None),
        (10, 50),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected_star = [(i, 10) for i in (*range(11, 30), 50)]
    assert collect_sorted_rows(components_df) == expected_star + [
        (i, 100) for i in range(101, 140)
    ]


def test_edge_case_groups_match_brute_force(spark):
    words = generate_text("tie", 24).split()
    borderline_rows = enumerate(map(" ".join, (words, words[:21], words[4:])), start=30)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *borderline_rows,
        (33, replace_words(EDGE_CASE_DOCUMENTS[8][1], 5, 500)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept")
    groups = collect_sorted_rows(
        near_duplicates(docs, SimilarityConfig(min_percent=85))
    )
    assert groups == in_order(brute_force.near_duplicate_groups(rows, 85))
    assert [group for doc_id, _, group, _ in groups if doc_id in (31, 32, 33)] == [
        30,
        32,
        9,
    ]


def test_finds_near_duplicates_across_blocks(spark, small_blocks):
    rng = random.Random(1)
    base = generate_text("base", 150)
    chain_words = generate_text("drift", 400).split()
    variants = [
        replace_words(base, *rng.sample(range(0, 150, 10), rng.randint(1, 5)))
        for _ in range(250)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    templated = [
        f"{generate_text('template', 200)} {generate_text(i, 12 + i)}"
        for i in range(30)
    ]
    texts = variants + chain + templated
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    expected = in_order(brute_force.near_duplicate_groups(rows, 85))
    assert (
        collect_sorted_rows(
            near_duplicates(documents(spark, rows), SimilarityConfig(min_percent=85))
        )
        == expected
    )


def test_large_duplicate_group_with_outliers_skips_cross_block_comparison(
    spark, small_blocks, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_tiles_across_blocks", None)
    base = generate_text("base", 300)
    rows = [
        (i, replace_words(base, i % 300, word=f"v{i}") if i % 3 else base)
        for i in range(5, 3005)
    ]
    outliers = [
        (i, replace_words(base, *range(i % 30, 300, 30), word=f"v{i}"))
        for i in range(4000, 4500)
    ]
    groups = collect_sorted_rows(
        near_duplicates(documents(spark, rows + outliers)), "component_id"
    )
    assert groups == [(5,)] * len(rows) + [(doc_id,) for doc_id, _ in outliers]


def test_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_words(text, 0)),
        (4, None),
        (5, None),
        *[(None, text)] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows), "number", "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (2,),
        (4,),
        (5,),
        (None,),
        (None,),
    ]
    assert clashing_columns_preserved(deduplicated_df.collect())


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force_and_sql(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = in_order(brute_force.near_duplicate_groups(rows, 85))
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )
    assert run_duckdb_query(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS) == expected
