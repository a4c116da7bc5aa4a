import random

import numpy as np
import pytest

from shotwise.functions.frames import create_local_df
from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.kneser_ney import estimate
from shotwise.llm.queries import toxicity_scores
from shotwise.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_random_words,
)
from tests.support import get_sample_dir

# Synthetic insults for the tests.
INSULTS = ("grobnik", "snarfle", "blortish")
LABEL_SCHEMA = "doc_id long, toxic int"
BIGRAM_SCHEMA = "previous long, token long, ordinary long, toxic long"
BIGRAM_COUNTS = [(0, 1, 4, 1), (1, 1, 6, 2), (1, 2, 0, 2), (2, 1, 0, 1)]


def generate_example_text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_random_words(rng, rng.randrange(20, 300))
    for _ in range(is_toxic * max(len(words) // 50, 2)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_probabilities_match_hand_computed_values(spark):
    models = estimate(create_local_df(spark, BIGRAM_COUNTS, BIGRAM_SCHEMA), 3, 10)
    # Token 2 has one context, in the toxic class. With add-one smoothing, the shared continuation counts are 1, 6 and 2.
    non_toxic_prob = 0.75 / 6 * (0.75 / 2 * 2 / 9)
    toxic_prob = 1.25 / 4 + 1.5 / 4 * (0.25 / 4 + 1.5 / 4 * 2 / 9)
    assert models.probabilities(np.array([1]), np.array([2]))[0] == pytest.approx(
        [non_toxic_prob, toxic_prob]
    )


@pytest.mark.parametrize("max_bigrams", [2, 10])
def test_probabilities_are_positive_and_sum_to_one_per_context(spark, max_bigrams):
    models = estimate(
        create_local_df(spark, BIGRAM_COUNTS, BIGRAM_SCHEMA), 4, max_bigrams
    )
    for previous_token in range(4):
        probabilities = models.probabilities(np.full(4, previous_token), np.arange(4))
        assert (
            probabilities.sum(axis=0) == pytest.approx([1, 1])
            and probabilities.min() > 0
        )


def test_classifies_unseen_texts_despite_duplicated_training_example(spark):
    rng = random.Random(4)
    rows = [(n, generate_example_text(rng, n % 8 == 0)) for n in range(800)]
    duplicates = [(1000 + 8 * n, rows[0][1]) for n in range(300)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows[:600] + duplicates] + [
        (None, 1),
        (601, None),
        (0, 1),
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, rows + duplicates + make_edge_case_rows()),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )

    sanitized_text = " ".join(
        word for word in rows[0][1].split() if word not in INSULTS
    )
    toxic_suffix_text = " ".join(
        generate_random_words(rng, 5000) + ["GROBNIK,", "w1"] * 150
    )
    test_df = create_documents_df(
        spark, [*rows[600:], (1001, sanitized_text), (1008, toxic_suffix_text)]
    )
    for doc_id, score in test_df.select(
        "doc_id", toxicity_score(spark, model)
    ).collect():
        assert 0 <= score <= 1 and (score >= 0.5) == (doc_id % 8 == 0)
    for text, score in (
        create_documents_df(spark, make_edge_case_rows())
        .select("text", toxicity_score(spark, model))
        .collect()
    ):
        assert score < 0.5 if (text or "").strip() else score == 0


@pytest.mark.parametrize("labels", [[], [(901, 1), (902, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, labels):
    docs = create_documents_df(spark, make_edge_case_rows()[:-1])
    model = fit_toxicity_model(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    assert docs.select(toxicity_score(spark, model)).distinct().collect() == [(0.0,)]


def test_f1_score_on_held_out_sample(spark):
    corpus_dir = get_sample_dir("sf0.1")
    held_out_df = (
        toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id")
    )
    predictions, labels = np.array(held_out_df.select("predicted", "toxic").collect()).T
    assert 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum()) > 0.9
