import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.language import (
    sum_trigram_vectors,
    identify_languages,
    fit_language_profiles,
    trigram_vectors,
    extract_trigrams,
)
from shotwise.llm.queries import language_predictions
from tests.llm.support import create_documents_df, make_edge_case_rows

# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "ab": ["abc", "def", "ghi"],
    "ba": ["cba", "fed", "ihg"],
    "ru": ["да", "нет", "мир"],
    "zh": "漢字語",
}


def generate_sentence(rng: random.Random, language: str) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(8))


def test_document_vector_equals_sum_of_trigram_vectors():
    rng = random.Random(5)
    long_text = "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(6000))
    doc_indices, codes = extract_trigrams(pa.array(["Ab, 12 c", None, "?!", long_text]))
    assert np.bincount(doc_indices).tolist() == [4, 0, 0, 6000]
    vectors = trigram_vectors(codes, 256)
    assert np.array_equal(
        sum_trigram_vectors(doc_indices, codes, 4, 256),
        [vectors[doc_indices == i].sum(axis=0) for i in range(4)],
    )


def test_distinct_trigram_vectors_are_nearly_orthogonal():
    vectors = trigram_vectors(
        np.unique(
            extract_trigrams(pa.array(["abc acb bac bca cab cba aab aba baa aaa"]))[1]
        ),
        2048,
    )
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(len(vectors))).max() < 0.12


def test_identifies_language_of_unseen_texts_and_handles_edge_cases(spark):
    rng = random.Random(6)
    rows = [
        (n, generate_sentence(rng, language), language)
        for n, language in enumerate([*SYLLABLES] * 30)
    ]
    invalid_examples = [
        (200, "12 34", "digits"),
        (201, "abc", None),
        (202, None, "none"),
    ]
    profiles = fit_language_profiles(
        create_documents_df(spark, rows[:60] + invalid_examples).withColumn(
            "lang", col("source")
        )
    )
    assert profiles.languages == sorted(SYLLABLES)
    predictions = identify_languages(
        create_documents_df(spark, rows[60:]), profiles
    ).collect()
    assert {row[:2] for row in predictions} == {
        (n, language) for n, _, language in rows[60:]
    }

    edge_case_predictions = identify_languages(
        create_documents_df(spark, make_edge_case_rows() + invalid_examples[:1]),
        profiles,
    ).collect()
    assert len(edge_case_predictions) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in edge_case_predictions
    )
    assert {row.doc_id for row in edge_case_predictions if row.lang_pred == "und"} == {
        -(2**63),
        2**63 - 1,
        900,
        200,
    }


def test_language_is_undetermined_without_training_examples(spark):
    docs = create_documents_df(spark, [(1, "some words")])
    profiles = fit_language_profiles(docs.limit(0))
    assert identify_languages(docs, profiles).collect() == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), profiles).collect() == []


def test_rejects_too_many_languages(spark):
    examples = create_documents_df(
        spark, [(n, "word", str(n)) for n in range(5)]
    ).withColumn("lang", col("source"))
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_profiles(examples, max_languages=3)


def test_accuracy_on_held_out_sample(spark, sample_dir):
    rows = language_predictions(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = rows.select("doc_id", "held_out", "lang_pred", "lang").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
