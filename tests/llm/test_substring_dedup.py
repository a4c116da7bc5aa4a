import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shotwise.llm.phrase_automata import find_repeated_windows
from shotwise.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_random_words,
    words_of,
)

WORD_SPANS = st.lists(st.sampled_from(["a", "ab", "é"]), min_size=3, max_size=12).map(
    " ".join
)


def build_word_ngrams(words: list[str], width: int) -> list[str]:
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def brute_force_substring_dedup(rows: list[tuple], width: int) -> Counter:
    counts = Counter(
        ngram for _, text in rows for ngram in build_word_ngrams(words_of(text), width)
    )
    results = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            start
            for start, ngram in enumerate(build_word_ngrams(words, width))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(sorted(removed_positions)),
            deduped_text,
        ] += 1
    return results


@given(st.dictionaries(WORD_SPANS, st.integers(1, 2), min_size=1))
@settings(deadline=None, max_examples=300)
def test_repeated_window_masks_match_brute_force(span_counts):
    counts = Counter(
        ngram
        for text, n in span_counts.items()
        for ngram in build_word_ngrams(text.split(), 3) * n
    )
    masks = [
        sum(
            (counts[ngram] > 1) << pos
            for pos, ngram in enumerate(build_word_ngrams(text.split(), 3))
        )
        for text in span_counts
    ]
    assert (
        find_repeated_windows(
            pa.array(list(span_counts)), pa.array(span_counts.values()).to_numpy(), 3
        ).tolist()
        == masks
    )


@pytest.mark.parametrize(
    ("width", "shard_stretches"), [(35, 1000), (35, 4), (4, 50), (1, 1000)]
)
def test_substring_dedup_matches_brute_force(spark, width, shard_stretches):
    rng = random.Random(width)
    passages = [
        generate_random_words(rng, length)
        for length in (width - 1, width, width + 1, 60, 200)
    ]
    texts = [
        ["same"] * 300,
        ["tick", "tock"] * 40,
        ["solo"] * width,
        passages[3] + ["and"] + passages[3],
    ]
    texts += [
        [word.upper() for word in passages[4]],
        generate_random_words(rng, 400, 2),
        generate_random_words(rng, 400, 2),
    ]
    for _ in range(120):
        passage = rng.choice(passages)[rng.choice([0, 0, rng.randrange(30)]) :]
        texts.append(
            generate_random_words(rng, rng.randrange(50))
            + passage
            + generate_random_words(rng, rng.randrange(50))
        )
    rows = [
        (n, rng.choice([" ", " \n\t"]).join(words)) for n, words in enumerate(texts)
    ]
    duplicate_text = " ".join(generate_random_words(rng, 80))
    null_id_text = " ".join(generate_random_words(rng, 9) + passages[4])
    rows += [
        (700, duplicate_text),
        (700, duplicate_text),
        (700, null_id_text),
        (None, null_id_text),
        *make_edge_case_rows(),
    ]

    actual = remove_repeated_passages(
        create_documents_df(spark, rows), width, shard_stretches
    ).collect()
    assert brute_force_substring_dedup(rows, width) == Counter(
        (
            *row[:3],
            tuple(
                start + offset
                for start, length in row.removed
                for offset in range(length)
            ),
            row.text,
        )
        for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too  short")]])
def test_removes_no_words_from_empty_or_short_input(spark, rows):
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .select("doc_id", "n_removed", "text")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, 0, " ".join(words_of(text))) for doc_id, text in rows
    ]
