"""Vectorized tokenization of text chunks, and 64-bit hashing of words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shotwise.llm.batches import to_list_array, segment_indices, offsets

# Words are delimited by ASCII whitespace, expressed here as a Spark regex and as separator bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words:
    """Tokenized texts with a flat word index. Text ``i`` spans the words in ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        text_offsets = offsets(pc.binary_length(padded).to_numpy())
        self.data = padded.buffers()[2][: text_offsets[-1]].to_pybytes() + b" " * 8
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.first)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, truncated to its first ``max_bytes`` bytes if given."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.astype(np.uint64) * _HASH_MULTIPLIER
            )

        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, block_idx = segment_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        byte_offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        text_idx, positions = segment_indices(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.first[text_idx] + positions

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text shingle counts and all hashes, duplicates included. A text under ``width`` is one shingle."""
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx, positions = segment_indices(shingle_counts)
        start = self.first[text_idx] + positions
        return shingle_counts, SpanHashes(self.hashes()).of(
            start, start + np.minimum(self.counts, width)[text_idx]
        )

    def joined(self, word_mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``word_mask`` with single spaces, returning one string per text."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        )
        selected_idx = np.flatnonzero(word_mask)
        word_counts = np.diff(np.searchsorted(selected_idx, self.first))
        return pc.binary_join(
            to_list_array(word_counts, separators_and_words.take(2 * selected_idx + 1)),
            " ",
        )


class SpanHashes:
    """Polynomial rolling hashes of word spans, each computed in constant time from prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        self._powers = np.full(len(word_hashes), _HASH_MULTIPLIER, np.uint64).cumprod()
        inverse_powers = np.full(
            len(word_hashes), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (word_hashes * inverse_powers).cumsum()]
        )

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a signed, position-independent hash of each word span ``[start, end)``."""
        return splitmix64(
            (self._sums[end] - self._sums[start]) * self._powers[start]
        ).view(np.int64)
