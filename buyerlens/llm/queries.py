"""Jobs that run the corpus operators on an input directory. Most return one row per input row.

The directory contains ``<name>.parquet`` for each table a job needs: ``documents`` (doc_id, text),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). Long outputs are reported as
SHA-256 digests, so that two runs or two corpora can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from buyerlens.llm.bottom_k import SimilarityConfig
from buyerlens.llm.codec import Codec
from buyerlens.llm.decontamination import find_contamination
from buyerlens.llm.html_text import extract_text
from buyerlens.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    is_held_out,
    score_texts,
    train_and_score,
    train_language_model,
)
from buyerlens.llm.near_dedup import near_duplicates
from buyerlens.llm.pii.boosting import train_span_model
from buyerlens.llm.pii.candidates import PII_KINDS
from buyerlens.llm.pii.examples import generate_synthetic_examples
from buyerlens.llm.pii.redaction import find_personal_data
from buyerlens.llm.quality import evaluate_quality
from buyerlens.llm.substring_dedup import remove_repeated_passages
from buyerlens.llm.tokens import encode_texts
from buyerlens.llm.url_filter import ALLOW, BLOCK, evaluate_urls
from buyerlens.sources.scratch import resolve_output_folder
from buyerlens.sources.tables import create_local_df, table_path

# Default crawl policy, as (host, path, verdict) rules.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_codec(tokenizer_file: str | None = None) -> Codec:
    """Load the given tokenizer file, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Codec.from_file(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    texts = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, sorted by kind and then by start.

    The per-kind counts and ``base_sha256`` cover only spans identified with certainty by their
    format. ``spans`` also includes the model's predictions, which ``n_learned`` counts.
    """

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            text = concat_ws(":", span["kind"], span["start"], span["end"])
            kind_index = array_position(lit(list(PII_KINDS)), span["kind"])
            return struct(kind_index, span["start"], span["end"], text.alias("text"))

        return array_join(sort_array(transform(spans, to_sortable_struct))["text"], ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    model = train_span_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(certain_spans)).cast("bigint").alias("n_learned"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules_path: str | None = None,
    canonical: bool = False,
) -> DataFrame:
    """Check each page's URL against ``URL_RULES`` or a Parquet table of rules in the same format.

    With ``canonical``, URLs are normalized so that ports, percent-encoded letters and ``..``
    segments cannot bypass a rule.
    """
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        rules = create_local_df(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = evaluate_urls(pages, rules, canonical=canonical)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a language model on 90% of the documents and save it to a new directory.

    Return the per-token log10 likelihood of the word classes at the start of each pass. If it is
    still increasing at the end, more passes would improve the model.
    """
    model = train_language_model(
        _documents(spark, data_dir).filter(~is_held_out()), training
    )
    model.save(resolve_output_folder(spark, output_dir))
    return create_local_df(
        spark, enumerate(model.history, 1), "pass int, likelihood double"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood with a saved model or one trained on 90% of the corpus."""
    docs = _documents(spark, data_dir)
    if model_dir:
        model = LanguageModel.load(spark, model_dir)
        scores = score_texts(docs, model).withColumn("train_tokens", lit(model.tokens))
    else:
        scores = train_and_score(docs)
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        col("train_tokens").cast("bigint"),
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_codec(tokenizer_file)
    return encode_texts(_documents(spark, data_dir), codec, decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 13
) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining text digest."""
    return remove_repeated_passages(_documents(spark, data_dir), window).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _documents(spark, data_dir), benchmark, window, slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(min_percent=85),
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the first document in each group."""
    return near_duplicates(_documents(spark, data_dir), similarity)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    return evaluate_quality(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejection",
        "repeat_chars",
        "longest_repeat",
        "n_repeats",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
