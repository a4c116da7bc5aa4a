"""Interpolated Kneser-Ney bigram models for two classes, with backoff to their pooled counts."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75


class BigramModels(NamedTuple):
    """Bigram model parameters. Every array except the sorted ``bigrams`` has one column per class in ``CLASSES``."""

    bigrams: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    def probabilities(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return P(token | previous) for each bigram and class."""
        bigram_idx = search_sorted(self.bigrams, previous * len(self.backoff) + token)
        probabilities = self.backoff[previous] * self.continuation[token]
        probabilities[bigram_idx >= 0] += self.discounted[bigram_idx[bigram_idx >= 0]]
        return probabilities


def search_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def _columns(df: DataFrame) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in df.toArrow().columns])


def _to_token_table(totals: DataFrame, n_tokens: int) -> np.ndarray:
    rows = _columns(totals)
    table = np.zeros((n_tokens, len(CLASSES)))
    table[rows[:, 0]] = rows[:, 1:]
    return table


def estimate(counts: DataFrame, n_tokens: int, max_bigrams: int) -> BigramModels:
    """Fit both models from a DataFrame with ``previous``, ``token`` and one count column per class.

    Only the ``max_bigrams`` most frequent bigrams get an explicit probability. The mass of the pruned bigrams
    goes to the backoff weight, so the probabilities for each history still sum to one.
    """
    history_counts = _to_token_table(counts.groupBy("previous").sum(*CLASSES), n_tokens)
    context_counts = _to_token_table(
        counts.groupBy("token").agg(*(count_if(col(name) > 0) for name in CLASSES)),
        n_tokens,
    )
    top_bigrams = counts.orderBy(
        expr(" + ".join(CLASSES)).desc(), "previous", "token"
    ).limit(max_bigrams)
    bigram_rows = _columns(
        top_bigrams.orderBy("previous", "token").select("previous", "token", *CLASSES)
    )
    previous = bigram_rows[:, 0]
    token = bigram_rows[:, 1]

    pooled_counts = context_counts.sum(axis=1, keepdims=True) + 1
    per_class_probs = (context_counts - DISCOUNT).clip(min=0) / context_counts.sum(
        axis=0
    ).clip(min=1)
    continuation = (
        per_class_probs
        + (1 - per_class_probs.sum(axis=0)) * pooled_counts / pooled_counts.sum()
    )

    discounted = (bigram_rows[:, 2:] - DISCOUNT).clip(min=0) / history_counts[
        previous
    ].clip(min=1)
    backoff = np.ones_like(history_counts)
    np.subtract.at(backoff, previous, discounted)
    return BigramModels(previous * n_tokens + token, discounted, backoff, continuation)
