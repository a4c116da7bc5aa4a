"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram vector is the element-wise product of its three letter
vectors, each rotated by its position, and a text vector is the sum of its trigram vectors. A language's prototype
is the sum of its text vectors, and texts are classified by cosine similarity to the prototypes. Letter vectors
are derived from the code point, so every script is supported and only the prototypes need to be stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    posexplode,
    sort_array,
    struct,
)

from shotwise.llm.batches import Columns, to_list_array, map_texts, to_python_strings
from shotwise.llm.words import splitmix64

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_CODE_BITS = 21
_SEPARATOR_CODE = ord(" ")
# Number of trigram vectors unpacked at a time.
_TRIGRAM_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and an L2-normalized prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's text index and code, after lowercasing and collapsing non-letter runs to one space."""
    padded = [f" {text.lower()} " for text in to_python_strings(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    text_idx = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    alpha_lookup = np.bincount(code_points) > 0
    alpha_lookup[alpha_lookup] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(alpha_lookup)
    ]
    is_letter = alpha_lookup[code_points]
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1] | (text_idx[1:] != text_idx[:-1])
    code_points = np.where(is_letter, code_points, _SEPARATOR_CODE)[keep_mask].astype(
        np.int64
    )
    text_idx = text_idx[keep_mask]
    codes = (
        code_points[:-2]
        | code_points[1:-1] << _CODE_BITS
        | code_points[2:] << 2 * _CODE_BITS
    )
    in_same_text = text_idx[:-2] == text_idx[2:]
    return text_idx[2:][in_same_text], codes[in_same_text]


def trigram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar vector for each trigram. Letter vectors are bit-packed, so binding them is an XOR."""
    packed = np.zeros((len(codes), dimensions // 64), np.uint64)
    for position in range(_NGRAM_SIZE):
        code_points = (codes >> position * _CODE_BITS & (1 << _CODE_BITS) - 1).astype(
            np.uint64
        )
        random_bits = splitmix64(
            splitmix64(code_points)[:, None]
            + np.arange(packed.shape[1], dtype=np.uint64)
        )
        packed ^= np.roll(random_bits, position, axis=1)
    return (1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _iter_trigram_chunks(
    group_ids: np.ndarray, trigram_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunk occurrences by ``trigram_idx`` and yield each chunk's group ids and chunk-local trigram indices."""
    chunk_ids = (trigram_idx // _TRIGRAM_CHUNK_SIZE).astype(
        np.min_scalar_type(trigram_idx.max(initial=0) // _TRIGRAM_CHUNK_SIZE)
    )
    for indices in np.split(
        np.argsort(chunk_ids, kind="stable"), np.cumsum(np.bincount(chunk_ids))[:-1]
    ):
        yield group_ids[indices], trigram_idx[indices] % _TRIGRAM_CHUNK_SIZE


def sum_trigram_vectors(
    group_ids: np.ndarray, codes: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Sum trigram vectors per group by multiplying the count matrix by the distinct trigram vectors."""
    encoded = pa.array(codes).dictionary_encode()
    unique_codes = encoded.dictionary.to_numpy()
    sums = np.zeros((n_groups, dimensions))
    for i, (chunk_group_ids, local_idx) in enumerate(
        _iter_trigram_chunks(group_ids, encoded.indices.to_numpy())
    ):
        vectors = trigram_vectors(
            unique_codes[i * _TRIGRAM_CHUNK_SIZE : (i + 1) * _TRIGRAM_CHUNK_SIZE],
            dimensions,
        )
        counts = np.bincount(
            chunk_group_ids * len(vectors) + local_idx,
            minlength=n_groups * len(vectors),
        )
        sums += counts.reshape(n_groups, len(vectors)).astype(np.float32) @ vectors
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_language_profiles(
    examples: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of all its examples.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. The profiles
    are broadcast to every executor, so exceeding ``max_languages`` raises a ``ValueError``.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError(
            f"dimensions must be a multiple of 64, and at least {64 * _NGRAM_SIZE}"
        )

    def compute_partial_sums(batch: pa.RecordBatch) -> Columns:
        languages = batch["lang"].dictionary_encode()
        text_idx, codes = extract_trigrams(batch["text"])
        batch_sums = sum_trigram_vectors(
            languages.indices.to_numpy()[text_idx],
            codes,
            len(languages.dictionary),
            dimensions,
        )
        vectors = to_list_array(
            np.full(len(batch_sums), dimensions), batch_sums.ravel().astype(np.int64)
        )
        return {"lang": languages.dictionary, "bundle": vectors}

    labelled = examples.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), "text"
    )
    partial_sums = map_texts(
        labelled, compute_partial_sums, "lang string, bundle array<long>"
    )
    sums = (
        partial_sums.select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vector_col = sort_array(collect_list(struct("pos", "total")))["total"]
    lang_vectors = (
        sums.groupBy("lang")
        .agg(vector_col.alias("bundle"))
        .filter(exists("bundle", lambda total: total != 0))
    )
    collected = lang_vectors.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(collected) > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
    prototypes = np.array(collected["bundle"].to_pylist(), float).reshape(
        len(collected), dimensions
    )
    return LanguageProfiles(collected["lang"].to_pylist(), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, nearest language (``lang_pred``) and cosine similarity to it (``score``).

    The prediction is 'und' with score 0 if the text is null or has no letters, or if the profiles are empty. Ties
    go to the first language by name. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = [*profiles.languages, UNDETERMINED]

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        text_vectors = sum_trigram_vectors(
            *extract_trigrams(batch["text"]), len(batch), prototypes_bc.value.shape[1]
        )
        undetermined_scores = np.where(text_vectors.any(axis=1), -np.inf, np.inf)
        similarities = _l2_normalize(text_vectors) @ prototypes_bc.value.T
        label_idx = np.column_stack([similarities, undetermined_scores]).argmax(axis=1)
        score = similarities.max(axis=1, initial=0).round(9)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array(labels).take(label_idx),
            "score": score,
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_texts(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )
