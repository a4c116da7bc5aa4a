import random
import re
from collections import Counter

import pytest

from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from shotwise.llm.queries import production_mix, source_mix
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_random_words,
    words_of,
)


def compute_expected_targets(
    sizes: dict, budget_ratio: float = 1.5, max_epochs: int = 2
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: max_epochs * sizes[source]
            for source in weights
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def sum_by_source(rows, value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def assert_fair_allocation(plan: list, docs: list) -> None:
    sizes = sum_by_source(docs, lambda row: len(words_of(row.text)))
    targets = compute_expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (d.doc_id, len(words_of(d.text))) for d in docs
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sum_by_source(plan, lambda row: row.taken)) == pytest.approx(
        targets, abs=0.501
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert (
        max(
            sum_by_source(
                plan, lambda row: row.size and row.taken % row.size > 0
            ).values()
        )
        <= 1
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "a", "\U0001f600", "Ａ", None]
    random_rows = [
        (
            n,
            " \n".join(generate_random_words(rng, rng.randrange(60))),
            rng.choice(sources),
        )
        for n in range(300)
    ]
    return [
        *random_rows,
        *((doc_id, text, "odd") for doc_id, text in make_edge_case_rows()),
        (800, None, "wordless"),
    ]


def test_mix_matches_word_budget_for_each_source(spark, rows):
    docs = create_documents_df(spark, rows)
    plan = production_mix(docs)
    plan_rows = plan.collect()
    mixed_df = apply_mix_plan(docs, plan)
    assert_fair_allocation(plan_rows, docs.collect())
    assert mixed_df.dtypes == docs.dtypes
    mixed_rows = mixed_df.collect()
    assert sum_by_source(
        mixed_rows, lambda row: len(words_of(row.text))
    ) == sum_by_source(plan_rows, lambda row: row.taken)
    for row in mixed_rows:
        assert row.n_chars == len(row.text)
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    def get_sampled_word_counts(partitions: int, seed: int) -> dict:
        plan = plan_mix(
            create_documents_df(spark, rows[:300], partitions),
            weights_by_name({"hot": 3, "a": 1}),
            0.1,
            seed=seed,
        )
        assert {row.source for row in plan.where("taken > 0").collect()} == {"hot", "a"}
        return dict(plan.select("doc_id", "taken").collect())

    assert (
        get_sampled_word_counts(1, 5)
        == get_sampled_word_counts(7, 5)
        != get_sampled_word_counts(7, 6)
    )


def test_upsampling_is_capped_at_max_epochs(spark):
    docs = create_documents_df(spark, [(1, "a b c", "x"), (2, "d", "y")])
    assert dict(
        plan_mix(docs, round_robin_weights([1]), 9, 3)
        .select("doc_id", "taken")
        .collect()
    ) == {1: 9, 2: 3}


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir, capsys):
    plan = source_mix(spark, sample_dir)
    assert_fair_allocation(
        plan.collect(), read_corpus_table(spark, sample_dir, "documents").collect()
    )
    plan.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
