"""Small test corpora, edge-case rows that every operator must handle, and clashing column names."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from buyerlens.sources.tables import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMN_NAMES = (
    "row",
    "key",
    "found",
    "text_hash",
    "count",
    "value",
    "starts",
    "_salt",
    "a.b",
)


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_words(text, *positions, word="changed"):
    words = text.split(" ")
    return " ".join(
        f"{word}{i}" if i in positions else original for i, original in enumerate(words)
    )


SHARED_PASSAGE = generate_text("shared", 40)

# Null, blank, short, repetitive, non-ASCII and very long texts; duplicate rows; duplicate and null IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE"),
    (6, "la " * 60),
    (7, "la " * 20 + "di da " * 30),
    (8, f"Ünï code 😀 İΣ \x00 \x1c\x85 {SHARED_PASSAGE}"),
    (9, f"{generate_text('long', 200_000, 10**6)}\n{SHARED_PASSAGE}"),
    (10, generate_text("twice", 30)),
    (10, generate_text("twice", 30)),
    (11, generate_text("twice", 30)),
    (12, f"{SHARED_PASSAGE} {generate_text('same id', 70)}"),
    (12, generate_text("other text", 15)),
    (None, SHARED_PASSAGE),
    (None, None),
    (-(2**40), "di da " * 8),
]


def documents(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df, *extra_names):
    """Add columns that an operator must pass through unchanged, including an unhashable map column."""
    clashing_columns = {
        name: lit("mine") for name in (*CLASHING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns({**clashing_columns, "labels": create_map(lit("a"), lit(1))})


def clashing_columns_preserved(rows):
    expected = {**dict.fromkeys(CLASHING_COLUMN_NAMES, "mine"), "labels": {"a": 1}}
    return all(row[name] == value for row in rows for name, value in expected.items())


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in "documents", "pages", "benchmark":
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return sorted(connection.sql(query).fetchall())
