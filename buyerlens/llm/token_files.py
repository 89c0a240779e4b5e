"""Write flat token files and count the tokens of each document in them.

A token file contains only little-endian token ids, with a separator id after each document. It
has no index, so files are split into blocks at fixed offsets and each block is scanned
independently. A prefix scan over one summary row per block then assigns document numbers and
gives each block the start offset of its first document, which may be many blocks earlier.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    substring,
    when,
)

from buyerlens.llm.codec import Codec
from buyerlens.llm.frames import store
from buyerlens.llm.tokens import encode_texts
from buyerlens.operators.ranking import rank_rows
from buyerlens.sources.files import qualify_path

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 16

# Hadoop-to-Arrow URI scheme mapping for the file systems where Arrow supports range reads.
_ARROW_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}


@dataclass(frozen=True)
class TokenFiles:
    """Location (file, directory or glob) and format of a set of flat token files."""

    path: str
    separator: int
    id_bytes: int = 2

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (1, 2, 4, 8)
            or not 0 <= self.separator < 256**self.id_bytes
        ):
            raise ValueError(
                "Ids have 1, 2, 4 or 8 bytes, and the separator must fit in them."
            )


def write_token_files(
    docs: DataFrame, codec: Codec, path: str, separator: str = "<|endoftext|>"
) -> TokenFiles:
    """Encode ``docs`` into the new directory ``path``, one file per partition, in row order.

    A literal separator string within a text is encoded as ordinary text and does not end the
    document. Null or empty texts become zero-token documents, and rows are not deduplicated.
    Columns other than ``text`` are ignored. Empty input produces files with no documents.
    """
    files = TokenFiles(
        path, codec.special_ids[separator], 2 if codec.size <= 1 << 16 else 4
    )
    tokens = encode_texts(
        docs.select("text"), codec, id_bytes=files.id_bytes, special=False
    )
    # Spark's text writer copies bytes verbatim and commits safely on any file system. Latin-1
    # allows any byte sequence to be used as the line separator.
    line_sep = files.separator.to_bytes(files.id_bytes, "little").decode("latin-1")
    writer = tokens.select(col("tokens").cast("string")).write
    writer.option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep=line_sep
    )
    return files


def count_tokens(
    spark: SparkSession, files: TokenFiles, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return one row per document with its location and token count.

    ``document``    zero-based index across files in natural path order (part-9 before part-10)
    ``path``        file containing the document
    ``start``       offset of its first token in that file
    ``n_tokens``    token count excluding the separator; 0 between consecutive separators
    ``terminated``  false if the document ends the file without a trailing separator

    Empty files contain no documents, and a file truncated mid-id raises ``ValueError``. Local,
    HDFS, S3 and GCS files can be any size because tasks read only their own blocks. On other file
    systems Spark reads each file whole, so it must fit in a task's memory.
    """
    blocks = _split_into_blocks(spark, files, block_tokens)
    schema = "path string, block bigint, ends array<bigint>, open_end boolean"
    doc_ends = store(
        blocks.mapInArrow(partial(_find_document_ends, files, block_tokens), schema)
    )

    summaries = doc_ends.select(
        "path",
        "block",
        F.size("ends").alias("size"),
        element_at("ends", -1).alias("last_end"),
    )
    sort_keys = [_natural_sort_key("path"), "path", "block"]
    scan = rank_rows(summaries, sort_keys, {"documents": "size"}).rows
    lagged = scan.select("path", col("rank") + 1, "last_end").toDF(
        "path", "rank", "carried_end"
    )
    joined = scan.join(lagged, ["path", "rank"], "left").join(
        doc_ends, ["path", "block"]
    )

    previous_ends = array_prepend("ends", coalesce("carried_end", lit(-1)))
    spans = arrays_zip(F.slice(previous_ends, 1, col("size")).alias("after"), "ends")
    documents = joined.select("*", posexplode(spans).alias("place", "span"))
    start = col("span.after") + 1
    end = col("span.ends")
    return documents.select(
        (col("documents") - col("size") + col("place")).alias("document"),
        "path",
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (~col("open_end") | (end < col("last_end"))).alias("terminated"),
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """Total the ``documents`` and ``tokens`` of ``count_tokens`` by power-of-two length bucket."""
    bits = length(F.bin(col("n_tokens") - 1))
    upper_bound = when(col("n_tokens") > 1, F.pow(2, bits)).otherwise(1).cast("bigint")
    return counts.groupBy(upper_bound.alias("fits_in")).agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )


def _natural_sort_key(path_col: str) -> Column:
    """Zero-pad numbers in a path, since a large corpus exceeds Spark's five-digit part padding."""
    padded = regexp_replace(path_col, "[0-9]+", "0" * 20 + "$0")
    return regexp_replace(padded, "(?<![0-9])0*([0-9]{20})", "$1")


def _split_into_blocks(
    spark: SparkSession, files: TokenFiles, block_tokens: int
) -> DataFrame:
    """Return one row per file ``block``, evenly partitioned for range reads.

    If range reads are unsupported, each row includes the block's ``content`` instead.
    """
    listing = spark.read.format("binaryFile").load(files.path).filter(col("length") > 0)
    block_bytes = block_tokens * files.id_bytes
    blocks_per_file = ceil(col("length") / block_bytes)
    first_truncated = F.min(when(col("length") % files.id_bytes != 0, col("path")))
    total, truncated = listing.agg(F.sum(blocks_per_file), first_truncated).first()
    if truncated:
        raise ValueError(
            f"{truncated} doesn't hold a whole number of {files.id_bytes}-byte ids."
        )
    blocks = listing.withColumn("block", explode(sequence(lit(0), blocks_per_file - 1)))
    if qualify_path(spark, files.path).partition(":")[0] not in _ARROW_SCHEMES:
        first_byte = (col("block") * block_bytes + 1).cast("int")
        content = substring("content", first_byte, block_bytes)
        return blocks.select("path", "length", "block", content.alias("content"))
    tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil((total or 0) / BLOCKS_PER_TASK)
    )
    return blocks.select("path", "length", "block").repartition(tasks, "path", "block")


def _find_document_ends(
    files: TokenFiles, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the file-relative token offsets of document ends for each block that has any."""
    block_bytes = block_tokens * files.id_bytes
    for row in (row for batch in batches for row in batch.to_pylist()):
        offset = row["block"] * block_bytes
        size = min(block_bytes, row["length"] - offset)
        content = row.get("content") or _read_range(row["path"], offset, size)
        ids = np.frombuffer(content, f"<u{files.id_bytes}")
        ends = np.flatnonzero(ids == files.separator)
        unterminated = (
            offset + size == row["length"] and int(ids[-1]) != files.separator
        )
        if unterminated:
            ends = np.append(ends, len(ids))
        if len(ends):
            values = [
                row["path"],
                row["block"],
                ends + row["block"] * block_tokens,
                unterminated,
            ]
            yield pa.record_batch(
                [[v] for v in values], ["path", "block", "ends", "open_end"]
            )


def _read_range(hadoop_path: str, offset: int, size: int) -> bytes:
    scheme, rest = hadoop_path.split(":", 1)
    uri = f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        content = file.read_at(size, offset)
    if len(content) != size:
        raise OSError(f"{hadoop_path} has become shorter since it was listed.")
    return content
