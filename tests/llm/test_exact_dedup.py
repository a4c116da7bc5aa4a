import hashlib
import random
from collections import Counter, defaultdict

import pytest

from shotwise.llm.corpus import filter_documents_by_key
from shotwise.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import create_documents_df, fold, make_edge_case_rows


@pytest.mark.parametrize(
    ("keep", "fold_case", "tree"),
    [
        ("largest", True, {}),
        ("smallest", False, {"fan_in": 2, "run_rows": 60}),
        ("largest", True, {"run_rows": 7}),
    ],
)
def test_exact_duplicates_match_in_memory_grouping(spark, keep, fold_case, tree):
    rng = random.Random(7)
    texts = ["Hot text"] * 200 + [
        f"{rng.choice(['Text', 'tEXT'])} {rng.randrange(150)}" for _ in range(400)
    ]
    rows = [
        *zip(rng.sample(range(-400, 400), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    normalize = fold if fold_case else lambda text: text or ""
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize(text)].append(doc_id)

    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = {"largest": max, "smallest": min}[keep](
            (n for n in ids if n is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (n, canonical_id, len(ids), i == ids.index(canonical_id), digest)
            for i, n in enumerate(ids)
        )

    docs = create_documents_df(spark, rows, partitions=11)
    actual = find_exact_duplicates(docs, keep, fold_case, **tree)
    assert Counter(map(tuple, actual.drop("text_hash").collect())) == expected
    assert sorted(
        normalize(row.text)
        for row in filter_documents_by_key(docs, actual.filter("kept")).collect()
    ) == sorted(ids_by_text)
