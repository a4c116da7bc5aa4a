import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from shotwise.functions.frames import create_local_df
from shotwise.llm.corpus import read_corpus_table, materialize
from tests.llm.support import create_documents_df, make_edge_case_rows, words_of
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_example_text


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    rows = [
        (n, generate_example_text(rng, n % 8 == 0), f"source{n % 3}")
        for n in range(400)
    ]
    longest_row = max(rows[1:8], key=lambda row: len(row[1]))
    duplicates = [
        (500, rows[9][1].upper(), None),
        (501, longest_row[1] + " postscript", None),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows + duplicates + make_edge_case_rows(),
        [(n, int(n % 8 == 0)) for n in range(300)],
    )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert name == "bpe" or docs.dtypes == input_dtypes
        results.append(docs.collect())

    input_ids, non_toxic_ids, exact_deduped_ids, near_deduped_ids = (
        {row.doc_id for row in result} for result in results[:4]
    )
    assert input_ids - non_toxic_ids == set(range(0, 400, 8))
    assert non_toxic_ids - exact_deduped_ids == {9, -(2**63)}
    assert len(results[1]) - len(results[2]) == 5
    assert (
        exact_deduped_ids - near_deduped_ids == {501}
        and len(results[2]) - len(results[3]) == 1
    )
    words_before_mix, words_after_mix = (
        sum(len(words_of(row.text)) for row in result) for result in results[3:5]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=2)
    assert sorted(row.text for row in results[5]) == sorted(
        row.text for row in results[4]
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in results[5])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "text"]
        and result.isEmpty()
    )


def test_interrupted_run_resumes_unless_corpus_changed(spark, tmp_path, monkeypatch):
    calls, scratch_files = [], []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        scratch_df = materialize(docs.filter("doc_id > 1"))
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in scratch_df.inputFiles()
        )
        return scratch_df

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs

    def run_pipeline() -> list[int]:
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, corpus_dir, stage_dir=f"{corpus_dir}/out"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "b")], [])
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [2] and calls == [
        "first",
        "second",
        "second",
    ]
    create_documents_df(spark, [(3, "c")]).write.parquet(
        f"{corpus_dir}/documents.parquet", "append"
    )
    assert run_pipeline() == [2, 3] and calls[3:] == ["first", "second"]
    assert scratch_files and not any(file.exists() for file in scratch_files)
