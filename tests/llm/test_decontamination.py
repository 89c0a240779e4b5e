import pytest

from buyerlens.llm import phrase_index, queries, queries_sql
from buyerlens.llm.decontamination import drop_contaminated, find_contamination
from buyerlens.llm.phrase_index import PhraseIndex
from buyerlens.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SHARED_PASSAGE,
    documents,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import configured, in_order, get_executed_plan, collect_sorted_rows

EDGE_CASE_BENCHMARK_ITEMS = [
    (10, SHARED_PASSAGE.upper().replace(" ", ", ")),
    (9, " ".join(SHARED_PASSAGE.split()[5:17])),
    (9, " ".join(SHARED_PASSAGE.split()[5:17])),
    (3, "la la di"),
    (4, "One!"),
    (5, None),
    (6, "?!"),
    (7, "la never"),
    (None, "😀 İΣ"),
]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def find_phrase_matches(words, terms, slop):
    for start in (position for position, word in enumerate(words) if word == terms[0]):
        remaining = iter(enumerate(words[start : start + len(terms) + slop], start + 1))
        ends = [
            next((end for end, word in remaining if word == term), None)
            for term in terms
        ]
        if None not in ends:
            yield start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_every_occurrence_across_shards_and_blocks(
    spark, tmp_path, monkeypatch, as_if_large, slop
):
    monkeypatch.setattr(phrase_index, "SHARD_BYTES", 500)
    monkeypatch.setattr(phrase_index, "BLOCK_PHRASES", 20)
    monkeypatch.setattr(phrase_index, "PORTION_CANDIDATES", 100)
    rows = [(i, generate_text(i, i % 40, 3 + i % 4)) for i in range(80)]
    phrases = [(f"p{i}", generate_text(-i, 1 + i % 6, 7).split()) for i in range(1, 60)]
    for name, subset in ("old", rows[:50]), ("new", rows[50:]):
        PhraseIndex.build(documents(spark, subset), f"{tmp_path}/{name}")
    index = PhraseIndex.open(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    search_phrases = [*phrases, ("empty", []), ("null", None)]
    matches_df = index.search(
        create_local_df(spark, search_phrases, "phrase_id string, terms array<string>"),
        slop,
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "phrase_id", "start", "end"
    ) == in_order(
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, terms in phrases
        for span in find_phrase_matches(text.split(), terms, slop)
    )


def test_complete_shards_are_searched_without_shuffle(spark, as_if_large, monkeypatch):
    index = PhraseIndex.build(
        documents(spark, [(i, f"{generate_text(i, 30)} a b") for i in range(9)])
    )
    store_calls, store = [], phrase_index.store

    def store_spy(df):
        store_calls.append((get_executed_plan(df), store(df)))
        return store_calls[-1][1]

    monkeypatch.setattr(phrase_index, "store", store_spy)
    phrases_df = create_local_df(
        spark, [(1, ["a", "b"])], "phrase_id int, terms array<string>"
    )
    assert collect_sorted_rows(index.search(phrases_df), "doc_id", "start") == [
        (i, 30) for i in range(9)
    ]
    [(plan, matches_df)] = [
        (plan, df) for plan, df in store_calls if "MapInArrow" in plan
    ]
    assert "Exchange" not in plan
    assert collect_sorted_rows(matches_df, "doc_id", "positions") == [
        (i, None) for i in range(9)
    ]


def test_finds_all_matches_when_shards_span_files_and_batches(spark):
    rows = [row for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") < 1000]
    settings = {
        "spark.sql.files.maxRecordsPerFile": "20",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, settings):
        result_df = find_contamination(
            documents(spark, rows), benchmark(spark, EDGE_CASE_BENCHMARK_ITEMS)
        )
    expected = in_order(brute_force.contamination(rows, EDGE_CASE_BENCHMARK_ITEMS))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_edge_cases_match_brute_force(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS), "n_hit")
    result_df = find_contamination(
        docs,
        with_clashing_columns(benchmark(spark, EDGE_CASE_BENCHMARK_ITEMS), "terms"),
    )
    expected = in_order(
        brute_force.contamination(EDGE_CASE_DOCUMENTS, EDGE_CASE_BENCHMARK_ITEMS)
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    item_text = generate_text("item", 10)
    padded_text = item_text.replace(" ", " well ", 1)
    rows = [
        (1, item_text),
        (1, "clean"),
        (None, item_text),
        (None, "clean"),
        (2, padded_text),
        (3, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, [(1, item_text)])
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes and clashing_columns_preserved(
        clean_df.collect()
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == in_order(
        row for row in rows if row[1] != item_text
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df, slop=1), "doc_id"
    ) == [(1,), (3,), (None,)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, EDGE_CASE_BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "contaminated") == [
        (1, 2, False),
        (2, 0, False),
    ]


def test_benchmark_overlap_matches_brute_force_and_reference_sql(spark, sample_dir):
    expected = brute_force.contamination(
        read_table_rows(sample_dir, "documents", "doc_id", "text"),
        read_table_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    actual = collect_sorted_rows(queries.benchmark_overlap(spark, sample_dir))
    assert actual == run_duckdb_query(sample_dir, queries_sql.BENCHMARK_OVERLAP)
    assert actual == in_order(
        (
            i,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for i, n_words, n_hit, item_ids in expected
    )
