"""Byte-pair encoding and decoding of documents, per partition and without a shuffle.

A document's ``tokens`` are packed into one binary value of little-endian ids, the format used for
training. Each row's output depends only on its text, so document ids may be null or duplicated,
and identical rows produce identical results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    regexp_extract_all,
    substring,
    transform,
)

from buyerlens.llm.arrays import pack_lists, unpack_lists
from buyerlens.llm.codec import Codec
from buyerlens.llm.frames import Columns, apply_batch_udf, decode_utf8, expand_struct


def encode_texts(
    docs: DataFrame,
    codec: Codec,
    *,
    id_bytes: int = 4,
    special: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``tokens`` and ``n_tokens`` columns to ``docs``.

    No extra tokens are inserted, and null or empty text yields no tokens. Unless ``special`` is
    set, special token strings are encoded as ordinary text. ``decode_again`` adds the round-trip
    result as ``decoded_text`` in the same pass, which shows where the vocabulary is lossy.
    Existing columns with these names are replaced, and empty input returns an empty DataFrame.
    """
    if codec.size > 256**id_bytes:
        raise ValueError(f"{codec.size} ids don't fit in {id_bytes} bytes.")

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = codec.encode(decode_utf8(texts), special)
        tokens = pack_lists(ids.astype(f"<u{id_bytes}"), offsets)
        result = {"tokens": tokens, "n_tokens": np.diff(offsets)}
        return (
            {**result, "decoded_text": codec.decode(ids, offsets)}
            if decode_again
            else result
        )

    schema = "tokens binary, n_tokens bigint" + (
        ", decoded_text string" if decode_again else ""
    )
    return expand_struct(docs, apply_batch_udf(encode, schema, "text"))


def decode_tokens(df: DataFrame, codec: Codec, *, id_bytes: int = 4) -> DataFrame:
    """Decode ``tokens`` into a ``decoded_text`` column; null tokens decode to an empty string."""

    def decode(tokens: pa.Array) -> Columns:
        return {"decoded_text": codec.decode(*unpack_lists(tokens, f"<u{id_bytes}"))}

    return expand_struct(df, apply_batch_udf(decode, "decoded_text string", "tokens"))


def token_ids(tokens: Column | str, id_bytes: int = 4) -> Column:
    """Unpack binary ``tokens`` into an array of integer ids for use in SQL."""
    hex_ids = regexp_extract_all(F.hex(tokens), lit(".." * id_bytes), 0)

    def parse_id(hex_id: Column) -> Column:
        big_endian = (
            substring(hex_id, 2 * byte + 1, 2) for byte in reversed(range(id_bytes))
        )
        return conv(concat(*big_endian), 16, 10).cast("bigint")

    return transform(hex_ids, parse_id)
