import json
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from buyerlens.llm import queries
from buyerlens.llm.codec import Codec
from buyerlens.llm.tokens import decode_tokens, encode_texts, token_ids
from buyerlens.sources.tables import create_local_df
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    clashing_columns_preserved,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    "",
    "It's 2024,  and THEY'LL say: \"don't!\"\n\n\tOK",
    "ΟΔΟΣ İstanbul ẞ é 가 ﬁ ½ ２",
    "a\x1cb\x85c d e​f﻿g\x00h",
    "<|endoftext|><|startoftext|>x<|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "😀👩‍👩‍👧 ạ࢘b Ɤ \U00011de0x 中文字",
    "a" * 63
    + " "
    + "a" * 64
    + " "
    + "a" * 65
    + " "
    + "=" * 3000
    + " "
    + "thequickbrownfox" * 500,
]


def vocabulary(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def codec_and_library(request):
    path = vocabulary(request.param)
    return Codec.from_file(path), Tokenizer.from_file(path)


def random_texts():
    rng = random.Random(0)
    code_point_ranges = [(32, 127)] * 6 + [
        (9, 14),
        (97, 100),
        (128, 0x3000),
        (0x10000, 0x1FB00),
    ]
    for _ in range(1500):
        sampled_ranges = rng.sample(code_point_ranges, 3)
        yield "".join(
            chr(rng.randrange(*rng.choice(sampled_ranges)))
            for _ in range(rng.randrange(90))
        )


def test_encode_and_decode_match_reference_tokenizer(codec_and_library):
    codec, tokenizer = codec_and_library
    texts = [*EDGE_CASE_TEXTS, *random_texts()]
    ids, offsets = codec.encode(texts)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        list(ids[start:end]) for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert codec.decode(ids, offsets) == [
        tokenizer.decode(sequence, False) for sequence in expected
    ]


def test_edge_case_encodings_match_reference_tokenizer(spark, codec_and_library):
    codec, tokenizer = codec_and_library
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "tokens", "n_tokens"
    )
    rows = encode_texts(docs, codec).withColumn("ids", token_ids("tokens")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and clashing_columns_preserved(rows)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids)
    assert encode_texts(documents(spark, []), codec).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    codec = Codec.from_file(vocabulary(BYTE_LEVEL))
    encoded_df = encode_texts(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), codec, id_bytes=2
    )
    decoded_df = decode_tokens(encoded_df.drop("text"), codec, id_bytes=2)
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded_text") == list(
        enumerate(EDGE_CASE_TEXTS)
    )


def test_decode_treats_null_as_empty_and_skips_unknown_ids(spark, codec_and_library):
    codec, tokenizer = codec_and_library
    tokens_df = create_local_df(
        spark, zip([None, struct.pack("<3I", 70, 2**32 - 1, 127)]), "tokens binary"
    )
    expected = [("",), (tokenizer.decode([70, 127], False),)]
    assert (
        collect_sorted_rows(decode_tokens(tokens_df, codec), "decoded_text") == expected
    )


def test_unsupported_tokenizer_config_raises():
    config = json.loads(Path(vocabulary(WORD_LEVEL)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="normaliser"):
        Codec({**config, "normalizer": {"type": "StripAccents"}})
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Codec({**config, "pre_tokenizer": {"type": "Whitespace"}})


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(vocabulary(WORD_LEVEL))
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), sha256(packed), sha256(tokenizer.decode(ids, False)))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == in_order(
        expected
    )
