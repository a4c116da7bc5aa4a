"""Convert raw documents to token ids: toxicity filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. Empty input produces empty output; see the operators for other edge cases.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shotwise.llm import bpe
from shotwise.llm.corpus import (
    get_or_build_table,
    corpus_version,
    filter_documents_by_key,
    read_corpus_table,
)
from shotwise.llm.jaccard_join import find_near_duplicates
from shotwise.llm.mixing import apply_mix_plan
from shotwise.llm.queries import (
    TOXICITY_THRESHOLD,
    production_exact_duplicates,
    production_mix,
    production_tokenizer,
)
from shotwise.llm.toxicity import fit_toxicity_model, toxicity_score
from shotwise.session import build_session
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import repartition_small_scan


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels. Texts without words are retained."""
    training_df = repartition_small_scan(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    model = fit_toxicity_model(training_df, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(spark, model) < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    return filter_documents_by_key(
        docs, production_exact_duplicates(docs).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (75% Jaccard similarity on shingles).

    Texts without words never match and are retained, once per distinct id and text.
    """
    return filter_documents_by_key(
        docs,
        find_near_duplicates(repartition_small_scan(docs, "doc_id")).filter("kept"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its word budget. Texts without words are dropped."""
    return apply_mix_plan(docs, production_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded ``text``."""
    tokenizer_json = production_tokenizer()
    encoded_df = bpe.encode(repartition_small_scan(docs, "doc_id"), tokenizer_json)
    tokens_df = encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids AS token_ids", "ids"
    )
    return bpe.decode(tokens_df, tokenizer_json)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, stage_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written as Parquet and read by the next stage.

    Outputs are stored by stage name under ``stage_dir``, which defaults to a new shared directory. An interrupted
    run resumes from its first incomplete stage if ``stage_dir`` and the input files are unchanged.
    """
    warehouse = Warehouse(spark, stage_dir)
    version = corpus_version(spark, sf_dir, ["documents", "labels"])
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = get_or_build_table(
            warehouse.folder(name), version, partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--stage-dir",
        help="where each stage's result is kept, so that a stopped run can resume",
    )
    arguments = parser.parse_args()
    run(
        build_session(), arguments.corpus_folder, stage_dir=arguments.stage_dir
    ).write.parquet(arguments.output_folder)
