"""Convert raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage reads the previous stage's full output and is checkpointed to Parquet before the next
starts. The cheap quality filter runs first, deduplication runs before indexing, and PII redaction
runs after the text comparisons, which it would otherwise distort. Every stage handles texts of any
length without truncation, returns empty output for empty input, and passes extra columns through
unchanged, regardless of their names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2

from buyerlens.llm.decontamination import drop_contaminated
from buyerlens.llm.near_dedup import drop_near_duplicates
from buyerlens.llm.pii.boosting import train_span_model
from buyerlens.llm.pii.examples import generate_synthetic_examples
from buyerlens.llm.pii.redaction import redact_personal_data
from buyerlens.llm.quality import drop_low_quality
from buyerlens.llm.queries import load_codec, read_corpus_table
from buyerlens.llm.stages import StageCheckpoints
from buyerlens.llm.tokens import encode_texts
from buyerlens.session import build_session
from buyerlens.sources.scratch import resolve_output_folder
from buyerlens.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty texts.

    Each row is evaluated on its text alone, regardless of ID. Rows exactly at a threshold are kept.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Identical rows are kept once. Rows with a null ID or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in the input directory.

    Each row is evaluated on its text alone, regardless of ID. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels and recompute ``n_chars`` if the column exists.

    No rows are dropped. Null and empty texts are left unchanged.
    """
    redacted_df = redact_personal_data(
        docs, train_span_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed ``tokens`` and a SHA-256 hash of the decoded text.

    No rows are dropped. Null and empty texts produce no tokens. Output columns overwrite existing
    columns of the same name.
    """
    encoded_df = encode_texts(docs, load_codec(), decode_again=True)
    hashed_df = encoded_df.withColumn("decoded_sha256", sha2("decoded_text", 256))
    return hashed_df.drop("text", "decoded_text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed under its own name in ``output_dir`` (default: the shared directory).
    A rerun with the same ``output_dir`` and input files reuses completed stages, so use a new
    directory if the stages or the vocabulary have changed.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    checkpoints = StageCheckpoints(
        spark, resolve_output_folder(spark, output_dir), input_paths
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.result(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="where each stage is stored; a stopped run goes on"
    )
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output_dir)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
