from pathlib import Path

import numpy as np
import pytest

from buyerlens.llm.queries import load_codec
from buyerlens.llm.token_files import (
    TokenFiles,
    count_tokens,
    length_histogram,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from tests.support import collect_sorted_rows

# When adjacent, the two filler ids contain the separator's bytes at an unaligned offset.
END, FILLER = 0x0102, [0x0200, 0x0001]

TOKEN_FILES = {
    "a b%20.bin": [*FILLER, END, END, *FILLER * 20, END, 7, END],
    "b.bin": [],
    "c.bin": [END, *FILLER * 9],
    "d.bin": FILLER * 6,
    "e.bin": [END] * 9,
}


def expected_document_spans():
    for name, ids in TOKEN_FILES.items():
        start = 0
        for end in (index for index, token in enumerate(ids) if token == END):
            yield name, start, end - start, True
            start = end + 1
        if start < len(ids):
            yield name, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 4), (4, 3), (4, 1000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, as_if_large, id_bytes, block_tokens
):
    for name, ids in TOKEN_FILES.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    counts = collect_sorted_rows(
        count_tokens(spark, TokenFiles(str(tmp_path), END, id_bytes), block_tokens)
    )
    actual = [
        (doc_index, (Path(path).name, *rest)) for doc_index, path, *rest in counts
    ]
    assert actual == list(enumerate(expected_document_spans()))


def test_part_files_sort_numerically_beyond_five_digits(spark, tmp_path):
    parts = [0, 2, 20_000, 99_999, 100_000, 100_001, 1_000_000]
    for length, part in enumerate(parts):
        np.array([7] * length + [END], "<u2").tofile(
            tmp_path / f"part-{part:05}-3f09-c000.txt"
        )
    counts_df = count_tokens(spark, TokenFiles(str(tmp_path), END))
    assert collect_sorted_rows(counts_df, "document", "n_tokens") == [
        (n, n) for n in range(len(parts))
    ]


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    for name, ids in TOKEN_FILES.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    counts = collect_sorted_rows(
        count_tokens(spark, TokenFiles("viewfs://far/in", END), block_tokens=4)
    )
    assert [(Path(path).name, *rest) for _, path, *rest in counts] == list(
        expected_document_spans()
    )


def test_writes_one_document_per_edge_case_row(spark, out):
    codec = load_codec()
    rows = [*EDGE_CASE_DOCUMENTS, (20, "the spelling <|endoftext|> ends nothing")]
    docs = with_clashing_columns(documents(spark, rows), "tokens")
    counts_df = count_tokens(
        spark, write_token_files(docs, codec, out), block_tokens=50_000
    )
    _, offsets = codec.encode([text or "" for _, text in rows], special=False)
    expected = [(length, True) for length in sorted(np.diff(offsets))]
    assert collect_sorted_rows(counts_df, "n_tokens", "terminated") == expected


def test_histogram_rounds_lengths_up_to_powers_of_two(spark):
    counts_df = spark.range(6).toDF("n_tokens")
    assert collect_sorted_rows(length_histogram(counts_df)) == [
        (1, 2, 1),
        (2, 1, 2),
        (4, 2, 7),
        (8, 1, 5),
    ]


def test_empty_input(spark, out):
    files = write_token_files(documents(spark, []), load_codec(), out)
    assert count_tokens(spark, files).count() == 0


def test_file_with_truncated_token_id_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x02\x03")
    with pytest.raises(ValueError, match="cut.bin"):
        count_tokens(spark, TokenFiles(str(tmp_path), END))
