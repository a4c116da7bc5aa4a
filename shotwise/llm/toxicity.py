"""Toxicity scoring with class-conditional language models.

One Kneser-Ney model is trained on toxic texts and one on ordinary texts. A text's margin is its per-word
log-likelihood ratio under the two models, and logistic calibration converts the margin to a probability.

Most words are too rare, or too evenly distributed, for their per-class counts to be more than noise, which would
mask the few abusive words in a long text. A word therefore gets its own token only if its frequency differs
significantly between the classes. Other words back off to their stem, and then to a single out-of-vocabulary
token, within which both classes share counts, so that the specific word cancels out of the margin.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from shotwise.llm.batches import (
    Columns,
    map_texts,
    segment_indices,
    configure_arrow_batch_size,
    to_python_strings,
    text_chunks,
)
from shotwise.llm.corpus import materialize
from shotwise.llm.kneser_ney import CLASSES, BigramModels, estimate, search_sorted
from shotwise.llm.words import WHITE_SPACE, Words
from shotwise.operators.skew import join_lookup

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_STEM_BYTES = 6
# Reserved token IDs (start of text, out of vocabulary). Vocabulary IDs start at _RESERVED.
_START, _OTHER, _RESERVED = 0, 1, 2
_COUNT_CHUNK_BYTES = 4 << 20
# Margins below this many nats per word are calibrated on a linear scale, and larger ones on a logarithmic one.
_MARGIN_SCALE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted vocabulary hashes, both language models, and the calibration coefficients."""

    vocabulary: np.ndarray
    models: BigramModels
    slope: float
    intercept: float


class _Terms:
    """Lowercased, tokenized texts, with the text index, position, full hash and stem hash of each word."""

    def __init__(self, texts: pa.Array):
        self.words = Words(
            pa.array(map(str.lower, to_python_strings(texts)), pa.string()), _SEPARATORS
        )
        self.text, self.place = segment_indices(self.words.counts)
        self.whole = self.words.hashes().view(np.int64)
        self.stem = ~self.words.hashes(_STEM_BYTES).view(np.int64)

    def bigrams(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current token IDs for each word."""
        word_idx = search_sorted(vocabulary, self.whole)
        stem_idx = search_sorted(vocabulary, self.stem)
        token_ids = np.select(
            [word_idx >= 0, stem_idx >= 0],
            [word_idx + _RESERVED, stem_idx + _RESERVED],
            _OTHER,
        )
        return np.where(self.place == 0, _START, np.roll(token_ids, 1)), token_ids


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate each class by MinHash, so that copies do not inflate term counts."""
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = doc_labels.filter(
        pmod(xxhash64("doc_id"), lit(max(doc_labels.count(), 1))) < max_examples
    )
    labelled_df = join_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
    ).select("text", "toxic")

    def compute_minhash(chunk: pa.RecordBatch) -> Columns:
        shingle_counts, shingles = Words(chunk["text"], _SEPARATORS).shingles(5)
        min_hashes = np.full(len(chunk), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, segment_indices(shingle_counts)[0], shingles)
        return {"sketch": min_hashes, "toxic": chunk["toxic"], "text": chunk["text"]}

    minhash_df = map_texts(
        labelled_df, compute_minhash, "sketch long, toxic boolean, text string"
    )
    deduplicated_df = minhash_df.groupBy("sketch", "toxic").agg(
        F.min("text").alias("text")
    )
    return materialize(deduplicated_df.select("toxic", "text"))


def _class_counts(keys: dict[str, np.ndarray], is_toxic: np.ndarray) -> Columns:
    """Count the occurrences of each key combination per class."""
    masks = dict(zip(CLASSES, (~is_toxic, is_toxic)))
    sums = (
        pa.table(keys | masks)
        .group_by(list(keys), use_threads=False)
        .aggregate([(name, "sum") for name in masks])
    )
    return {
        name.removesuffix("_sum"): column.to_numpy()
        for name, column in zip(sums.column_names, sums.columns)
    }


def _sum_class_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in CLASSES))


def _select_vocabulary(
    examples: DataFrame, min_g_statistic: float, max_terms: int
) -> np.ndarray:
    """Select the terms whose document frequency differs most between the classes, by likelihood ratio (G-test)."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        terms = _Terms(chunk["text"])
        occurrences = pa.table(
            {
                "text": np.tile(terms.text, 2),
                "term": np.concatenate([terms.whole, terms.stem]),
            }
        )
        distinct = occurrences.group_by(["text", "term"], use_threads=False).aggregate(
            []
        )
        return _class_counts(
            {"term": distinct["term"].to_numpy()},
            pc.take(chunk["toxic"], distinct["text"]).to_numpy(),
        )

    partial_counts = map_texts(
        examples,
        count_doc_frequencies,
        "term long, ordinary long, toxic long",
        _COUNT_CHUNK_BYTES,
    )
    counts = materialize(_sum_class_counts(partial_counts, "term"))
    totals = _sum_class_counts(counts).first()
    if not all(totals):
        return np.empty(0, np.int64)

    def g_test_term(label: str) -> Column:
        expected = (col("ordinary") + col("toxic")) * (totals[label] / sum(totals))
        return when(
            col(label) > 0, 2 * col(label) * log(col(label) / expected)
        ).otherwise(0)

    scores = counts.select(
        "term", (g_test_term("ordinary") + g_test_term("toxic")).alias("evidence")
    )
    top_terms = (
        scores.filter(col("evidence") >= min_g_statistic)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _bigram_counts(examples: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def count_bigrams(chunk: pa.RecordBatch) -> Columns:
        terms = _Terms(chunk["text"])
        previous_ids, token_ids = terms.bigrams(vocabulary)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[terms.text]
        return _class_counts({"previous": previous_ids, "token": token_ids}, is_toxic)

    partial_counts = map_texts(
        examples, count_bigrams, "previous long, token long, ordinary long, toxic long"
    )
    return materialize(_sum_class_counts(partial_counts, "previous", "token"))


def _margin(
    spark: SparkSession, vocabulary: np.ndarray, models: BigramModels
) -> Column:
    """Return the margin of ``text`` in nats per word, or null for a text with no words."""
    configure_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast((vocabulary, *models))

    def compute_margins(texts: pa.Array) -> pa.Array:
        terms = _Terms(texts)
        p_ordinary, p_toxic = (
            BigramModels(*broadcast.value[1:])
            .probabilities(*terms.bigrams(broadcast.value[0]))
            .T
        )
        log_ratios = np.bincount(terms.text, np.log(p_toxic / p_ordinary), len(texts))
        n_words = terms.words.counts
        return pa.array(log_ratios / n_words.clip(min=1), mask=n_words == 0)

    @arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            [compute_margins(chunk["text"]) for chunk in chunks], pa.float64()
        ).combine_chunks()

    return margin_udf("text")


def _scale_margin(margin: Column) -> Column:
    return asinh(margin / _MARGIN_SCALE)


def _fit_logistic_curve(margins: DataFrame) -> tuple[float, float]:
    """Fit slope and intercept to a histogram by Newton's method. An L2 penalty keeps them finite on separable data."""
    bins = (
        margins.groupBy(F.round(_scale_margin(col("margin")), 2))
        .agg(count("*"), count_if("toxic"))
        .collect()
    )
    margin, n_texts, n_toxic = (
        np.array(sorted(row for row in bins if row[0] is not None), float)
        .reshape(-1, 3)
        .T
    )
    if not 0 < n_toxic.sum() < n_texts.sum():
        return 0.0, -np.inf
    design = np.column_stack([margin, np.ones_like(margin)])
    ridge = 0.01 * np.eye(2)
    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (n_texts * probs * (1 - probs)) @ design + ridge
        weights += np.linalg.solve(
            hessian, design.T @ (n_toxic - n_texts * probs) - ridge @ weights
        )
    return float(weights[0]), float(weights[1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2_000_000,
    min_g_statistic: float = 16.0,
    max_terms: int = 200_000,
    max_bigrams: int = 1_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic``).

    Labels are hash-sampled down to about ``max_examples`` if there are more. The model is broadcast to every
    executor, and ``max_terms`` and ``max_bigrams`` bound its size. ``min_g_statistic`` is the chi-squared threshold
    for including a term in the vocabulary. Labels with nulls are ignored, conflicting labels resolve to toxic, and
    duplicate texts count once. Unless both classes have examples, the model scores every text as non-toxic.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    vocabulary = _select_vocabulary(examples, min_g_statistic, max_terms)
    models = estimate(
        _bigram_counts(examples, vocabulary), _RESERVED + len(vocabulary), max_bigrams
    )
    margins = examples.select(
        "toxic", _margin(docs.sparkSession, vocabulary, models).alias("margin")
    )
    return ToxicityModel(vocabulary, models, *_fit_logistic_curve(margins))


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that a row's full ``text`` is toxic, independent of other columns and rows.

    A text that is null or has no words scores 0.
    """
    log_odds = (
        model.slope * _scale_margin(_margin(spark, model.vocabulary, model.models))
        + model.intercept
    )
    return coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
