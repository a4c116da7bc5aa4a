"""Remove passages that occur more than once, using sharded Aho-Corasick automata.

The repeated passages of a large corpus do not fit in one automaton, and scanning every document against every shard
would be quadratic. Instead, each word window gets an anchor (minimizer): the smallest hash of its short n-grams.
Identical windows share an anchor, and adjacent windows usually do too. Each document is split into spans of
windows with the same anchor, and each span is scanned only by the shard that holds that anchor's passages.
A span with a unique anchor cannot match, so its text is never sent to a shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shotwise.functions.frames import null_safe_join
from shotwise.llm.batches import (
    Columns,
    to_list_array,
    map_buckets,
    map_texts,
    segment_indices,
    run_starts,
)
from shotwise.llm.corpus import DOCUMENT_KEY, select_keyed_texts, materialize
from shotwise.llm.phrase_automata import find_repeated_windows
from shotwise.llm.words import WORD_PATTERN, SpanHashes, Words
from shotwise.operators.skew import join_lookup

# A span's bitmask has one bit per window and must fit in a positive long.
_MAX_SPAN_WINDOWS = 63


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return spans with a repeated ``anchor``: document key, ``first`` window, ``n_windows`` and ``variant`` hash."""
    ngram_size = ceil(width / 3)

    def split_into_spans(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        span_hashes = SpanHashes(words.hashes())
        ngram_starts = np.arange(len(words.starts) - ngram_size + 1)
        text_idx, starts = words.windows(width)
        ngram_hashes = span_hashes.of(ngram_starts, ngram_starts + ngram_size)
        anchors = _sliding_minimum(ngram_hashes, width - ngram_size + 1)[starts]
        # Start a span at each new occurrence of an anchor, so periodic text also produces a repeated anchor.
        is_new_occurrence = ngram_hashes[starts + width - ngram_size] == anchors
        run_offsets = np.flatnonzero(
            run_starts(anchors) | run_starts(text_idx) | is_new_occurrence
        )
        span_offsets = np.flatnonzero(
            segment_indices(np.diff(run_offsets, append=len(starts)))[1]
            % _MAX_SPAN_WINDOWS
            == 0
        )
        n_windows = np.diff(span_offsets, append=len(starts))
        text_idx, starts = text_idx[span_offsets], starts[span_offsets]
        return {name: batch[name].take(text_idx) for name in DOCUMENT_KEY} | {
            "first": starts - words.first[text_idx],
            "n_windows": n_windows,
            "anchor": anchors[span_offsets],
            "variant": span_hashes.of(starts, starts + n_windows + width - 1).astype(
                np.int32
            ),
        }

    schema = "doc_id long, text_hash long, first int, n_windows int, anchor long, variant int"
    spans = materialize(map_texts(texts, split_into_spans, schema))
    repeated_anchors = materialize(
        spans.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    # Both sides of this join are shuffled, so AQE can split a partition skewed by a very frequent anchor.
    return materialize(spans.join(repeated_anchors, "anchor"))


def _with_span_text(
    texts: DataFrame, spans: DataFrame, width: int, spans_per_shard: int
) -> DataFrame:
    """Return each span's document key, ``first`` window, ``text``, text ``digest`` and shard key (``route``).

    An anchor in a very common phrase can have more distinct spans than one shard should hold. To avoid skew,
    those spans are split into single windows and sharded by the hash of their own text.
    """
    variant_counts = spans.groupBy("anchor").agg(
        count_distinct("variant").alias("crowd")
    )
    flagged_spans = join_lookup(
        spans, variant_counts.filter(col("crowd") > spans_per_shard), ["anchor"], "left"
    )
    span_struct = struct(
        "first", "n_windows", when(col("crowd").isNull(), col("anchor")).alias("anchor")
    )
    doc_spans = materialize(
        flagged_spans.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set(span_struct)).alias("pieces")
        )
    )
    span_texts = (
        null_safe_join(texts, doc_spans.hint("shuffle_hash"), DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY,
            "pieces",
            regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(*DOCUMENT_KEY, "words", inline("pieces"))
        .withColumn("step", expr("if(anchor IS NULL, 1, n_windows)"))
        .withColumn(
            "first", expr("explode(sequence(first, first + n_windows - 1, step))")
        )
        .withColumn(
            "text",
            expr(f"array_join(slice(words, first + 1, step + {width - 1}), ' ')"),
        )
    )
    digest = "substring(unhex(sha2(text, 256)), 1, 16) AS digest"
    return materialize(
        span_texts.selectExpr(
            *DOCUMENT_KEY,
            "first",
            "text",
            digest,
            "coalesce(anchor, xxhash64(text)) AS route",
        )
    )


def _locate_repeats(spans: DataFrame, width: int, spans_per_shard: int) -> DataFrame:
    """Collect ``finds`` per document key with repeats: each matching span's ``first`` window and window ``mask``."""

    def search_shard(shard: pa.RecordBatch) -> Columns:
        masks = find_repeated_windows(shard["text"], shard["count"].to_numpy(), width)
        return {"digest": shard["digest"].filter(masks > 0), "mask": masks[masks > 0]}

    n_shards = max(
        ceil(spans.agg(approx_count_distinct("digest")).first()[0] / spans_per_shard), 1
    )
    span_counts = spans.groupBy(
        "digest", "text", pmod(xxhash64("route"), lit(n_shards)).alias("bucket")
    ).count()
    masks = materialize(
        map_buckets(span_counts, search_shard, "digest binary, mask long")
    )
    matches_by_doc = spans.join(masks, "digest").groupBy(*DOCUMENT_KEY)
    return materialize(
        matches_by_doc.agg(collect_set(struct("first", "mask")).alias("finds"))
    )


def _remove_spans(batch: pa.RecordBatch, width: int) -> Columns:
    words = Words(batch["text"])
    matches = batch["finds"].flatten()
    match_text_idx = segment_indices(
        batch["finds"].value_lengths().fill_null(0).to_numpy()
    )[0]
    match_idx, window_idx = np.nonzero(
        matches.field("mask").to_numpy()[:, None] >> np.arange(_MAX_SPAN_WINDOWS) & 1
    )
    starts = (words.first[match_text_idx] + matches.field("first").to_numpy())[
        match_idx
    ] + window_idx
    n_words = len(words.starts)
    coverage_deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        starts + width, minlength=n_words + 1
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0

    text_idx, word_idx = (
        values[is_removed] for values in segment_indices(words.counts)
    )
    span_offsets = np.flatnonzero(
        run_starts(text_idx) | run_starts(word_idx - np.arange(len(word_idx)))
    )
    spans = pa.record_batch(
        {
            "start": word_idx[span_offsets],
            "length": np.diff(span_offsets, append=len(word_idx)),
        }
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, minlength=len(batch)),
        "removed": to_list_array(
            np.bincount(text_idx[span_offsets], minlength=len(batch)),
            spans.to_struct_array(),
        ),
        "text": words.joined(~is_removed),
    }


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, spans_per_shard: int = 1000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word spans and remaining ``text``.

    A word is removed if it lies in a window of ``width`` words that also occurs at any other position in the input,
    including the same document. All occurrences are removed, and the remaining words are joined with single spaces.
    Each automaton handles about ``spans_per_shard`` distinct spans.

    Null or blank texts have no words, and texts shorter than a window keep all of theirs. Duplicate rows count as
    repeats of each other. Null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    spans = _with_span_text(
        texts, _find_candidate_spans(texts, width), width, spans_per_shard
    )
    with_matches = null_safe_join(
        texts,
        _locate_repeats(spans, width, spans_per_shard).hint("shuffle_hash"),
        DOCUMENT_KEY,
        "left",
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, length: long>>, text string"
    return map_texts(with_matches, lambda batch: _remove_spans(batch, width), schema)
