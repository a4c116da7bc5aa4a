import random
from collections import Counter
from itertools import combinations

import pytest

from shotwise.functions.frames import create_local_df
from shotwise.llm import jaccard_join
from shotwise.llm.jaccard_join import (
    choose_prefix_boundary,
    find_near_duplicates,
    find_similar_pairs,
)
from shotwise.session import TILE_ROWS
from tests.llm.support import (
    create_documents_df,
    fold,
    find_connected_components,
    make_edge_case_rows,
    generate_random_words,
    min_non_null_id,
    words_of,
)
from tests.support import settings


def build_shingle_sets(rows: list[tuple], width: int) -> list[frozenset]:
    return [
        frozenset(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        )
        for words in (words_of(fold(text)) for _, text in rows)
    ]


def brute_force_jaccard_groups(
    rows: list[tuple], width: int, threshold_pct: int
) -> Counter:
    shingle_sets = build_shingle_sets(rows, width)

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return Counter(
        (
            doc_id,
            len(shingles),
            min_non_null_id(rows[i][0] for i in component),
            len(component),
        )
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, find_connected_components(len(rows), is_similar)
        )
    )


def generate_near_duplicates(rng: random.Random, vocab_size: int) -> list[tuple]:
    """Generate texts by successive small edits, so that many pairs fall near the similarity threshold."""
    texts = []
    for length in (2, 5, 7, 8, 12, 20, 40, 60, 90, 200):
        variants = [generate_random_words(rng, length, vocab_size)]
        for _ in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(1, 2 + length // 25)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = generate_random_words(
                    rng, rng.randrange(3), vocab_size
                )
            variants.append(words)
        texts += [rng.choice([" ", "\n"]).join(words) for words in variants]
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "boundary", "vocabulary"),
    [(5, 75, None, 5000), (5, 75, 0, 3), (2, 60, 256, 12), (1, 75, 6, 60)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, width, percent, boundary, vocabulary
):
    rows = (
        generate_near_duplicates(random.Random(percent + vocabulary), vocabulary)
        + make_edge_case_rows()
    )
    with settings(spark, {TILE_ROWS.setting: 16}):
        actual = (
            find_near_duplicates(
                create_documents_df(spark, rows), width, percent, boundary
            )
            .drop("text_hash")
            .collect()
        )
    assert Counter(row[:4] for row in actual) == brute_force_jaccard_groups(
        rows, width, percent
    )
    assert sum(row.component_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_similar_pairs_match_brute_force(spark):
    rows = generate_near_duplicates(random.Random(3), 5000) + make_edge_case_rows()
    shingle_sets = build_shingle_sets(rows, 5)
    set_counts = Counter(filter(None, shingle_sets))
    class_ids = {
        shingles: min_non_null_id(
            row[0] for row, other in zip(rows, shingle_sets) if other == shingles
        )
        for shingles in set_counts
    }
    expected_pairs = Counter()
    degrees = {shingles: count - 1 for shingles, count in set_counts.items()}
    for a, b in combinations(
        sorted(
            set_counts,
            key=lambda shingles: (
                class_ids[shingles] is None,
                class_ids[shingles] or 0,
            ),
        ),
        2,
    ):
        overlap = len(a & b)
        if 100 * overlap >= 75 * (union_size := len(a) + len(b) - overlap):
            expected_pairs[class_ids[a], class_ids[b], overlap, union_size] += 1
            degrees[a] += set_counts[b]
            degrees[b] += set_counts[a]

    pairs, members = find_similar_pairs(create_documents_df(spark, rows), boundary=6)
    assert (
        len(expected_pairs) > 500
        and Counter(map(tuple, pairs.collect())) == expected_pairs
    )
    expected_members = [
        (doc_id, class_ids.get(shingles, doc_id), degrees.get(shingles, 0))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    assert Counter(map(tuple, members.drop("text_hash").collect())) == Counter(
        expected_members
    )


def test_empty_input_returns_no_pairs(spark):
    assert all(
        result.isEmpty()
        for result in find_similar_pairs(create_documents_df(spark, []))
    )


def test_salted_joins_do_not_split_skewed_group(spark, no_broadcast):
    original = " ".join(generate_random_words(random.Random(4), 60))
    rows = [
        (n, [original, f"{original} edit{n}", f"single {n}"][n % 3]) for n in range(300)
    ]
    actual = (
        find_near_duplicates(create_documents_df(spark, rows))
        .drop("text_hash")
        .collect()
    )
    assert Counter(row[:4] for row in actual) == brute_force_jaccard_groups(rows, 5, 75)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(8)
    original = generate_random_words(rng, 150)
    rows = []
    candidate_counts = []
    for doc_id in range(1500):
        pos = rng.randrange(150)
        rows.append(
            (doc_id, " ".join([*original[:pos], f"edit{doc_id}", *original[pos + 1 :]]))
        )
    original_verify = jaccard_join._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    actual = find_near_duplicates(create_documents_df(spark, rows))
    assert actual.select("component_id", "component_size").distinct().collect() == [
        (0, 1500)
    ]
    assert sum(candidate_counts) < 10 * len(rows)


def test_prefix_boundary_minimizes_estimated_cost(spark):
    costs = [(3, 5000), (10, 4000), (12, 9000), (40, 10_000), (500, 10**12)]
    assert (
        choose_prefix_boundary(
            create_local_df(spark, costs, "n_prefix int, scan_cost long")
        )
        == 12
    )
