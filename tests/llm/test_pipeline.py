import struct

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from buyerlens import cli
from buyerlens.llm import queries
from buyerlens.llm.queries import load_codec
from buyerlens.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    replace_words,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 20)

# The email address is synthetic.
ROWS = [
    (1, None),
    (2, ""),
    (3, "spam and " * 50),
    (4, generate_text(4, 200)),
    (4, generate_text(4, 200)),
    (5, replace_words(generate_text(4, 200), 7)),
    (6, f"{generate_text(6, 50)} {QUESTION.upper()}"),
    (7, f"{generate_text(7, 50)} ann@example.org"),
    (8, generate_text(8, 150_000, 10**6)),
    (None, generate_text(9, 50)),
]


@pytest.fixture(autouse=True)
def trained_once(span_model, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "train_span_model", lambda examples: span_model
    )


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        docs = documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )
        with_clashing_columns(docs, "kept", "spans").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = create_local_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_consumes_previous_stage_output(spark, corpus, out):
    data_dir = corpus(ROWS)
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, data_dir, out).collect()
    }
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ] == [
        [4, 4, 5, 6, 7, 8, None],
        [4, 6, 7, 8, None],
        *[[4, 7, 8, None]] * 3,
    ]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.schema == input_df.schema for df in stage_dfs[:-1])
    assert clashing_columns_preserved(rows_by_id.values())

    redacted_text = f"{generate_text(7, 50)} [EMAIL]"
    ids, _ = load_codec().encode([redacted_text])
    assert rows_by_id[7].tokens == struct.pack(f"<{len(ids)}I", *ids)
    assert rows_by_id[7].n_chars == len(redacted_text)


def test_rerun_reuses_completed_stages(spark, corpus, out, monkeypatch):
    data_dir, (first_stage, *_, last_stage) = corpus(ROWS[:4]), corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage])
    corpus_pipeline.run(spark, data_dir, out)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], pytest.fail), last_stage]
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir, out), "doc_id") == [
        (4,)
    ]


def test_downstream_stages_preserve_null_and_empty_texts(spark, corpus):
    data_dir = corpus([*ROWS[:2], (None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:]:
        output_rows = collect_sorted_rows(
            stage(spark, docs, data_dir), "doc_id", "n_chars"
        )
        assert output_rows == [(1, None), (2, 0), (None, None)]


def test_cli_runs_single_job(spark, corpus, out):
    argv = ["quality_verdicts", corpus(ROWS[:4]), "--save", out]
    cli.run(spark, cli.build_parser([queries]).parse_args(argv))
    assert collect_sorted_rows(spark.read.parquet(out).filter("kept"), "doc_id") == [
        (4,)
    ]


def test_pipeline_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
