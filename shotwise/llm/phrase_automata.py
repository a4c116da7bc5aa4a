"""Find repeated word windows in one shard of text spans using an Aho-Corasick automaton."""

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shotwise.llm.batches import segment_indices
from shotwise.llm.words import SpanHashes, Words


def _frequencies(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    inverse = np.unique(hashes, return_inverse=True)[1]
    return np.bincount(inverse, weights)[inverse]


def _find_repeated_passages(
    words: Words, span_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and window count of each distinct passage whose hashes indicate a repeat.

    Adjacent windows are merged into a passage as long as they only ever occur together. Every occurrence of a
    repeated window therefore lies in exactly one occurrence of one passage, and there are far fewer passages
    than windows.
    """
    span_hashes = SpanHashes(words.hashes())
    span_idx, starts = words.windows(width)
    window_hashes = span_hashes.of(starts, starts + width)
    window_freqs = _frequencies(window_hashes, span_counts[span_idx])
    left = np.flatnonzero(span_idx[:-1] == span_idx[1:])
    pair_freqs = _frequencies(
        span_hashes.of(starts[left], starts[left] + width + 1),
        span_counts[span_idx[left]],
    )
    is_passage_start = np.ones(len(starts), bool)
    is_passage_start[left + 1] = (pair_freqs != window_freqs[left]) | (
        pair_freqs != window_freqs[left + 1]
    )
    passage_starts = np.flatnonzero(is_passage_start)
    lengths = np.diff(passage_starts, append=len(starts))
    unique_idx = np.unique(window_hashes[passage_starts], return_index=True)[1]
    unique_idx = unique_idx[window_freqs[passage_starts[unique_idx]] > 1]
    return starts[passage_starts[unique_idx]], lengths[unique_idx]


def find_repeated_windows(
    spans: pa.Array, span_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return a bitmask per span marking the windows that occur at least twice across all spans.

    Each span is a string of words separated by single spaces, with at most 63 windows. ``span_counts`` gives its
    number of occurrences. Hashes only generate candidate passages; the automaton verifies them byte for byte.
    """
    words = Words(pc.binary_join_element_wise("\n", spans.cast(pa.string()), " "))
    # Latin-1 maps each byte to one character. The spaces around a passage restrict matches to whole words.
    text = words.data.decode("latin-1")
    first_word, n_windows = _find_repeated_passages(words, span_counts, width)
    masks = np.zeros(len(spans), np.int64)
    if not len(first_word):
        return masks
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    bounds = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + n_windows + width - 2].tolist(),
    )
    for passage_id, (start, end) in enumerate(bounds):
        automaton.add_word(text[start - 1 : end + 1], passage_id)
    automaton.make_automaton()

    match_ends, passage_ids = np.array(list(automaton.iter(text))).T
    last_word = np.searchsorted(words.ends, match_ends)
    span_idx = np.searchsorted(words.first, last_word, side="right") - 1
    is_repeated = np.bincount(passage_ids, span_counts[span_idx])[passage_ids] > 1
    match_idx, offset_from_end = segment_indices(n_windows[passage_ids] * is_repeated)
    window_idx = (last_word - words.first[span_idx] - width + 1)[
        match_idx
    ] - offset_from_end
    np.bitwise_or.at(masks, span_idx[match_idx], 1 << window_idx)
    return masks
