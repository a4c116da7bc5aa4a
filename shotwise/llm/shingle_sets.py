"""Build document shingle sets for an exact similarity join.

Shingles are 64-bit hashes. A hash collision within one pair of documents is too unlikely to matter at any
corpus size, and any other collision only adds a candidate.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shotwise.llm.batches import (
    Columns,
    flatten_list_array,
    to_list_array,
    map_buckets,
    map_texts,
    offsets,
    run_starts,
)
from shotwise.llm.corpus import materialize, total_text_bytes
from shotwise.llm.words import Words, splitmix64

# Bytes of text whose fingerprints a task counts at a time (bucket) or batches together for the shuffle (chunk).
_BUCKET_BYTES = 16 << 20
_SHUFFLE_CHUNK_BYTES = 4 << 20


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return Words(pc.ascii_lower(texts)).shingles(width)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    is_unique = np.empty(len(values), bool)
    is_unique[order] = is_run_start & np.roll(is_run_start, -1)
    return is_unique


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _count_unique_shingles(texts: DataFrame, width: int) -> DataFrame:
    """For each id with exactly one row, return ``n_private``, a lower bound on its shingles that occur nowhere else.

    This is the only step that shuffles every shingle in the corpus, so it uses 32-bit fingerprints and packs both
    fingerprints and counts into arrays. Shingles repeated within a batch are emitted only once, which keeps
    frequent shingles from skewing their buckets.
    """
    n_buckets = max(
        ceil(total_text_bytes(texts) / _BUCKET_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_bucket(
        keys: np.ndarray, values: np.ndarray, buckets: np.ndarray
    ) -> pa.Array:
        bucket_ids = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        return to_list_array(
            np.diff(np.searchsorted(bucket_ids[order], buckets), append=len(order)),
            values[order],
        )

    def emit_fingerprints(batch: pa.RecordBatch) -> Columns:
        sizes, shingles = _shingles(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].fill_null(0).to_numpy(), sizes)
        is_unique = _occurs_once(shingles) & np.repeat(
            batch["doc_id"].is_valid().to_numpy(zero_copy_only=False), sizes
        )
        unique = shingles[is_unique]
        repeated = _distinct(shingles[~is_unique])
        buckets = _distinct(shingles % n_buckets)
        return {
            "bucket": buckets,
            "single": group_by_bucket(unique, (unique >> 32).astype(np.int32), buckets),
            "owners": group_by_bucket(unique, doc_ids[is_unique], buckets),
            "repeated": group_by_bucket(
                repeated, (repeated >> 32).astype(np.int32), buckets
            ),
        }

    def count_unique_fingerprints(bucket: pa.RecordBatch) -> Columns:
        doc_ids = flatten_list_array(bucket["owners"])
        is_unique = _occurs_once(
            np.concatenate(
                [
                    flatten_list_array(bucket["single"]),
                    flatten_list_array(bucket["repeated"]),
                ]
            )
        )
        doc_ids, counts = np.unique(
            doc_ids[is_unique[: len(doc_ids)]], return_counts=True
        )
        keys = splitmix64(doc_ids.view(np.uint64)).view(np.int64)
        buckets = _distinct(keys % n_buckets)
        return {
            "bucket": buckets,
            "owners": group_by_bucket(keys, doc_ids, buckets),
            "counts": group_by_bucket(keys, counts, buckets),
        }

    def sum_counts_by_doc(bucket: pa.RecordBatch) -> Columns:
        doc_ids, inverse = np.unique(
            flatten_list_array(bucket["owners"]), return_inverse=True
        )
        return {
            "doc_id": doc_ids,
            "n_private": np.bincount(
                inverse, flatten_list_array(bucket["counts"])
            ).astype(np.int64),
        }

    schema = "bucket long, single array<int>, owners array<long>, repeated array<int>"
    fingerprints = map_texts(
        texts.select("doc_id", "text"), emit_fingerprints, schema, _SHUFFLE_CHUNK_BYTES
    )
    partial_counts = map_buckets(
        fingerprints,
        count_unique_fingerprints,
        "bucket long, owners array<long>, counts array<long>",
    )
    doc_counts = map_buckets(
        partial_counts, sum_counts_by_doc, "doc_id long, n_private long"
    )
    with_row_markers = doc_counts.unionByName(
        texts.select("doc_id", lit(1).alias("row")), allowMissingColumns=True
    )
    totals = with_row_markers.groupBy("doc_id").agg(
        F.sum("n_private").alias("n_private"), count("row").alias("n_rows")
    )
    return totals.filter("n_rows = 1").drop("n_rows")


def shingle_sets(texts: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Return the key, ``node`` id, set ``size``, ``digest`` and ``shingles`` for each row of ``select_keyed_texts``.

    The last two are null if the set is empty or has too many unique shingles to reach ``threshold_pct`` percent
    similarity with any other set. This prunes most documents in a corpus before any set is shuffled.
    """

    def build_sets(batch: pa.RecordBatch) -> Columns:
        counts, shingles = _shingles(batch["text"], width)
        sets = [
            _distinct(doc_shingles)
            for doc_shingles in np.split(shingles, offsets(counts)[1:-1])
        ]
        sizes = np.array([len(members) for members in sets])
        is_candidate = (sizes > 0) & (
            100 * (sizes - batch["n_private"].fill_null(0).to_numpy())
            >= threshold_pct * sizes
        )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(members) if keep else None
                for members, keep in zip(sets, is_candidate)
            ],
            "shingles": [
                members if keep else None for members, keep in zip(sets, is_candidate)
            ],
        }

    with_counts = texts.join(
        materialize(_count_unique_shingles(texts, width)).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    sets = map_texts(
        with_counts,
        build_sets,
        "doc_id long, text_hash long, size long, digest binary, shingles array<long>",
    )
    return materialize(sets.withColumn("node", monotonically_increasing_id()))


def order_shingles_by_frequency(
    sets: DataFrame, threshold_pct: int, overlap: int
) -> DataFrame:
    """Sort the shingles of distinct sets for prefix filtering.

    Returns ``node``, ``size``, ``shared``, ``n_prefix`` and ``scan_cost``. ``shared`` holds the shingles that also
    occur in another set, in ascending frequency. Two sets with ``threshold_pct`` percent similarity share
    ``overlap`` shingles among their first ``n_prefix``, and ``scan_cost`` is the total frequency of that prefix.
    Sets with too few shared shingles to reach the threshold are dropped.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    # Both sides of this join are shuffled, so AQE can split a partition skewed by a very frequent shingle.
    ranked = (
        postings.join(frequencies, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("ranked"))
        .withColumn(
            "spare", expr(f"size(ranked) - int((size * {threshold_pct} + 99) DIV 100)")
        )
        .filter("spare >= 0")
    )
    return materialize(
        ranked.selectExpr(
            "node",
            "size",
            "ranked.shingle AS shared",
            f"least(spare + {overlap}, size(ranked)) AS n_prefix",
            f"aggregate(slice(ranked.frequency, 1, spare + {overlap}), 0L, (cost, n) -> cost + n) AS scan_cost",
        )
    )
