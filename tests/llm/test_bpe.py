import hashlib
import os
import random
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shotwise.functions.frames import create_local_df
from shotwise.llm import bpe
from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.queries import production_tokenizer, token_round_trip
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support import settings

# Fragments with context-dependent tokenization: contractions, whitespace variants and a special token.
EDGE_CASE_FRAGMENTS = [
    *"a Z é 漢 7 ½ ' 's 'll 're 'S . , ! ’ _ < |> <|endoftext|> \U0001f600 ́ \U00011f04 \U0001e4d0".split(),
    *" \t\n\r\x0b\x1c\x85 ᠎​ 　﻿\x00",
    "  ",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return production_tokenizer()


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode_text(tokenizer: Tokenizer, text: str | None) -> tuple[int, ...]:
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, definition, tokenizer
):
    rng = random.Random(2)
    unicode_text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}\n" for code_point in range(0x3100)
    )
    random_rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12))))
        for n in range(1000, 6000)
    ]
    rows = [*make_edge_case_rows(), (999, unicode_text), *random_rows]
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), definition).withColumn(
            "head", col("ids")
        ),
        definition,
    )
    actual = decoded.collect()
    assert Counter(
        (row.doc_id, tuple(row.head), row.text) for row in actual
    ) == Counter(
        (doc_id, encode_text(tokenizer, text), text or "") for doc_id, text in rows
    )
    assert all(
        row.packed == struct.pack(f"<{len(row.head)}I", *row.head) for row in actual
    )


def test_encodes_words_missing_from_block_word_table(
    spark, definition, tokenizer, monkeypatch
):
    original_word_table = bpe._word_table
    monkeypatch.setattr(
        bpe,
        "_word_table",
        lambda *args: original_word_table(*args).filter("word = ' mould'"),
    )
    rows = [(1, "The mould closed."), (2, "Nothing known")]
    actual = bpe.encode(create_documents_df(spark, rows), definition).collect()
    assert {row.doc_id: tuple(row.ids) for row in actual} == {
        n: encode_text(tokenizer, text) for n, text in rows
    }


def test_decode_matches_reference_tokenizer_across_arrow_batches(
    spark, definition, tokenizer
):
    rng = random.Random(3)
    token_ids = [*range(94, 256), 262, 50256, 60000]
    rows = [(n, rng.choices(token_ids, k=rng.randrange(20))) for n in range(300)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = bpe.decode(
            create_local_df(spark, [*rows, (-1, None)], "n int, ids array<int>"),
            definition,
        ).collect()
    assert dict(actual) == {-1: ""} | {
        n: tokenizer.decode(ids, skip_special_tokens=False) for n, ids in rows
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = encode_text(tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = {
        (row.doc_id, *compute_digests(row.text))
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    assert set(map(tuple, token_round_trip(spark, sample_dir).collect())) == expected
