"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its text digests into a run with one entry per distinct text. The runs are then shuffled
and merged level by level, as in a binomial reduction of radix ``fan_in``: each merge combines the runs of
``fan_in`` shards (the ``holder`` column) and keeps the top-ranked entry per text. Each level also splits every
digest range (the ``lane`` column) into ``fan_in`` subranges, so each range has its own merge tree and no merge
is larger than one partition's run. A text takes a single entry per run, however many duplicates it has.
"""

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from shotwise.llm.batches import Columns, map_buckets, map_texts, run_starts
from shotwise.llm.corpus import select_keyed_texts, materialize
from shotwise.operators.skew import join_lookup

# Texts are sorted by SHA-256. To guard against collisions, entries merge only if the text length and a second,
# independent hash also match. These three values form the dedup key.
_DEDUP_KEY_BYTES = 32 + 8 + 8
# Fields are big-endian so that a bytewise sort puts the top-ranked row of each text first.
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", f"V{_DEDUP_KEY_BYTES}"),
        ("no_id", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
_RUN_SCHEMA = "holder long, lane long, run binary"
# XORing an id with one of these masks gives an unsigned rank that is smallest for the row to keep.
_RANK_XOR_MASKS = {"smallest": 1 << 63, "largest": (1 << 63) - 1}


def _compute_dedup_keys(docs: DataFrame, fold_case: bool) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        dedup_keys = [
            hashlib.sha256(text).digest()
            + len(text).to_bytes(8)
            + xxhash.xxh3_64_digest(text)
            for text in (map(bytes.lower, texts) if fold_case else texts)
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "identity": dedup_keys,
        }

    keyed_docs = map_texts(
        select_keyed_texts(docs),
        hash_batch,
        "doc_id long, text_hash long, identity binary",
    )
    return materialize(keyed_docs.withColumn("row", monotonically_increasing_id()))


def _merge_runs(runs: bytes) -> np.ndarray:
    """Merge concatenated runs into one deduplicated run. The stable sort is a merge sort that detects sorted runs."""
    entries = np.sort(
        np.frombuffer(runs, f"S{_ENTRY_DTYPE.itemsize}"), kind="stable"
    ).view(_ENTRY_DTYPE)
    group_starts = np.flatnonzero(run_starts(entries["identity"]))
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _partition_run(run: np.ndarray, shard_id: int, n_ranges: int) -> Columns:
    """Partition a run into ``n_ranges`` equal-width digest ranges."""
    digest_prefixes = np.ndarray(
        len(run), ">u4", run, strides=(_ENTRY_DTYPE.itemsize,)
    ).astype(np.int64)
    range_ids = digest_prefixes * n_ranges >> 32
    range_starts = np.flatnonzero(run_starts(range_ids))
    segments = [segment.tobytes() for segment in np.split(run, range_starts[1:])]
    return {
        "holder": [shard_id] * len(segments),
        "lane": range_ids[range_starts],
        "run": segments,
    }


def _build_leaf_runs(
    keyed_docs: DataFrame, n_shards: int, n_ranges: int, rank_mask: int
) -> DataFrame:
    """Build the initial runs. Each partition assigns its batches to shards round-robin to balance the load."""

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(filter(len, batches)):
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["identity"] = np.frombuffer(
                b"".join(batch["identity"].to_pylist()), _ENTRY_DTYPE["identity"]
            )
            entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            entries["rank"] = (
                batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
            )
            entries["row"] = batch["row"].to_numpy()
            shard_id = (batch["first_holder"][0].as_py() + batch_idx) % n_shards
            yield pa.record_batch(
                _partition_run(_merge_runs(entries.tobytes()), shard_id, n_ranges)
            )

    shard_offset = xxhash64(spark_partition_id()).alias("first_holder")
    return keyed_docs.select("doc_id", "identity", "row", shard_offset).mapInArrow(
        sort_batches, _RUN_SCHEMA
    )


def _merge_and_repartition(runs: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    """Run one merge level: merge each range across ``fan_in`` shards, then split to ``n_ranges`` ranges in total."""

    def merge(group: pa.RecordBatch) -> Columns:
        return _partition_run(
            _merge_runs(b"".join(group["run"].to_pylist())),
            group["holder"][0].as_py() // fan_in,
            n_ranges,
        )

    return map_buckets(
        runs.withColumn("bucket", expr(f"holder DIV {fan_in} * {n_ranges} + lane")),
        merge,
        _RUN_SCHEMA,
    )


def _merge_final_runs(runs: DataFrame, rank_mask: int) -> DataFrame:
    """Run the final merge level and return the row to keep for each duplicated text."""

    def select_canonical_rows(group: pa.RecordBatch) -> Columns:
        merged = _merge_runs(b"".join(group["run"].to_pylist()))
        duplicates = merged[merged["copies"] > 1]
        return {
            "identity": duplicates["identity"].tolist(),
            "keep_id": pa.array(
                (duplicates["rank"] ^ rank_mask).view(np.int64),
                mask=duplicates["no_id"].copy(),
            ),
            "keep_row": duplicates["row"].astype(np.int64),
            "group_size": duplicates["copies"].astype(np.int64),
        }

    schema = "identity binary, keep_id long, keep_row long, group_size long"
    return map_buckets(
        runs.withColumnRenamed("lane", "bucket"), select_canonical_rows, schema
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fold_case: bool = False,
    fan_in: int = 8,
    run_rows: int = 100_000,
) -> DataFrame:
    """Group identical texts and flag one row per group to keep.

    Returns ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.
    ``keep`` selects the row with the 'smallest' or 'largest' id. ``fold_case`` ignores case for ASCII letters.
    Each merge handles about ``run_rows`` entries, which determines the number of merge levels.

    Null text is treated as empty, and null ids rank last. Exactly one of any fully identical rows is kept.
    Extra columns are ignored, and empty input returns an empty result.
    """
    if keep not in _RANK_XOR_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    keyed_docs = _compute_dedup_keys(docs, fold_case)
    n_shards = max(ceil(keyed_docs.count() / run_rows), len(keyed_docs.inputFiles()), 1)
    n_ranges = fan_in
    runs = _build_leaf_runs(keyed_docs, n_shards, n_ranges, _RANK_XOR_MASKS[keep])
    while n_ranges < n_shards:
        n_ranges *= fan_in
        runs = _merge_and_repartition(runs, fan_in, n_ranges)
    return join_lookup(
        keyed_docs, _merge_final_runs(runs, _RANK_XOR_MASKS[keep]), ["identity"], "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_row = row, true) AS kept",
        "lower(hex(substring(identity, 1, 32))) AS text_sha256",
    )
