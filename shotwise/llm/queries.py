"""Queries that run each operator with its production settings on a full table in a corpus directory.

The results are audit reports, with counts and digests in place of long texts and id lists.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from shotwise.llm import bpe
from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.embedding_dedup import find_similar_vectors
from shotwise.llm.exact_dedup import find_exact_duplicates
from shotwise.llm.html_extraction import extract_main_text
from shotwise.llm.jaccard_join import find_near_duplicates
from shotwise.llm.language import identify_languages, fit_language_profiles
from shotwise.llm.mixing import plan_mix, round_robin_weights
from shotwise.llm.sharding import assign_shards
from shotwise.llm.substring_dedup import remove_repeated_passages
from shotwise.llm.toxicity import fit_toxicity_model, toxicity_score
from shotwise.sources.tables import repartition_small_scan

TOXICITY_THRESHOLD = 0.5
N_SHARDS = 24


def production_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Load the 50,257-token byte-level BPE definition from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.read_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), total_share=1.5, max_epochs=2)


def production_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the row with the largest id in each group as kept."""
    return find_exact_duplicates(docs, keep="largest", fold_case=True)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document."""
    plan = production_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    tokenizer_json = production_tokenizer(tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, data_dir), tokenizer_json).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        bpe.decode(encoded, tokenizer_json)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score(spark, model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row counts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, N_SHARDS, ["doc_id", "text_crc32"]).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return production_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_hash")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once and return a digest of the remaining text."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
