"""Helpers for reading corpus tables, building document keys and materializing intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from shotwise.session import scratch_scope, materialize_as_parquet
from shotwise.sinks.folders import VersionedDirectory
from shotwise.sources.tables import table_path

# Ids may be null or duplicated, so results are joined back on a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def corpus_version(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files_df = spark.read.load(
        [table_path(data_dir, name) for name in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def document_key() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY`` for a documents table."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and text to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(*document_key(), coalesce("text", lit("")).alias("text"))


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``DOCUMENT_KEY`` in ``keys``."""
    keyed_df = docs.select(
        struct(*document_key()).alias("key"), struct("*").alias("row")
    )
    join_keys_df = keys.select(struct(*DOCUMENT_KEY).alias("key"))
    return (
        deduplicate_by_key(keyed_df)
        .join(join_keys_df, "key", "left_semi")
        .select("row.*")
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("number", row_number).filter("number = 1").drop("number")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are no longer needed once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared directory so that it survives executor loss."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_as_parquet(df, "zstd")


def get_or_build_table(
    table_dir: VersionedDirectory, version: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the given table version. If it is missing, build it first and clean up the build's scratch tables."""

    def write_table(path: str) -> None:
        with scratch_scope():
            result_df = build_fn()
            with _shuffle_cleanup_enabled(table_dir.spark):
                result_df.write.parquet(path, compression="zstd")

    return table_dir.spark.read.parquet(
        table_dir.write(write_table, version, whole=True).path
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, which operators use to choose a block or bucket count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
