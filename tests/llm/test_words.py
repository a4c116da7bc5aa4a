import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shotwise.llm.batches import text_chunks
from shotwise.llm.words import Words
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("ab é\x00\n ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_split_and_join_match_regex_reference(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.joined(np.ones(words.first[-1], bool)).to_pylist() == [
        " ".join(words_of(text)) for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    shingles = [
        tuple(words[start : start + width])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - width + 1, 1))
    ]
    hashes = Words(pa.array(texts, pa.string())).shingles(width)[1].tolist()
    assert len(hashes) == len(shingles)
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["a" * 400, None, "b" * 5000, "", *["c" * 300] * 20]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in text_chunks([pa.record_batch({"text": texts})], 2000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 2000 for chunk in chunks)
