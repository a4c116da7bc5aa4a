"""Epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001) on unit vectors.

Vectors are projected onto the top principal axes and sorted by grid cell, with cells of width epsilon. The sorted
sequence is then self-joined recursively: a pair of intervals is pruned if their bounding boxes are more than
epsilon apart, and split otherwise. Projection never increases distances, so no matching pair is pruned.
Spark handles the recursion down to block pairs, and each task continues it within a pair.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, struct, when

from shotwise.llm.batches import flatten_list_array
from shotwise.llm.corpus import materialize
from shotwise.operators.kernels import Arrays, map_batches, map_groups
from shotwise.operators.ordering import with_position
from shotwise.session import get_task_count

_MAX_AXES = 8
_FAN_OUT = 16
# Intervals with at most this many vectors are compared in a single matrix multiplication.
_LEAF_ROWS = 512
# Slack added to distance bounds so that rounding errors never prune a matching pair.
_TOLERANCE = 1e-6


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _principal_axes(points: DataFrame, dimensions: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors, one per column."""

    def compute_moments(batch: Arrays) -> Iterator[Arrays]:
        augmented = np.column_stack(
            [
                _l2_normalize(_rescale_vectors(batch["vector"])),
                np.ones(len(batch["vector"])),
            ]
        )
        yield {
            "cell": np.arange((dimensions + 1) ** 2),
            "moment": (augmented.T @ augmented).ravel(),
        }

    partial_moments = map_batches(
        points.select("vector"), compute_moments, "cell long, moment double"
    )
    totals = (
        partial_moments.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    sums = totals["moment"].to_numpy().reshape(dimensions + 1, -1)
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_MAX_AXES]


def _build_blocks(
    points: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort points in grid order and pack each ``interval`` of ``block_rows`` into one row with its bounding box."""
    vector_type = points.schema["vector"].dataType.simpleString()

    def assign_cells(batch: Arrays) -> Iterator[Arrays]:
        projected = _l2_normalize(_rescale_vectors(batch["vector"])) @ axes
        yield {
            **batch,
            "cell": np.floor(projected / epsilon).astype(np.int64),
            "offset": projected[:, 0],
        }

    def pack_block(block: Arrays) -> Arrays:
        order = np.argsort(block["position"])
        projected = _l2_normalize(_rescale_vectors(block["vector"])) @ axes
        members = {
            name: block[name][order].reshape(1, -1)
            for name in ("node", "weight", "vector")
        }
        return members | {
            "low": projected.min(axis=0, keepdims=True),
            "high": projected.max(axis=0, keepdims=True),
        }

    schema = (
        f"node long, weight long, vector {vector_type}, cell array<long>, offset double"
    )
    ordered = with_position(
        map_batches(points, assign_cells, schema), [], ["cell", "offset", "node"]
    )
    bucketed = ordered.selectExpr(
        f"position DIV {block_rows} AS interval", "position", "node", "weight", "vector"
    )
    schema = f"node array<long>, weight array<long>, vector {vector_type}, low array<double>, high array<double>"
    return materialize(map_groups(bucketed, ["interval"], pack_block, schema))


def _as_join_side(df: DataFrame, alias: str) -> DataFrame:
    return df.select(
        col("interval").alias(alias), struct(*df.columns[1:]).alias(f"{alias}_side")
    )


def find_candidate_block_pairs(
    blocks: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` whose bounding boxes are within epsilon, pruning top-down."""

    def aggregate_bound(name: str, agg_func) -> Column:
        return array(*(agg_func(col(name)[axis]) for axis in range(n_axes))).alias(name)

    def find_interval_pairs(span: int) -> DataFrame:
        if span >= n_blocks:
            return blocks.sparkSession.range(1).selectExpr("id AS a", "id AS b")
        intervals = blocks.groupBy(expr(f"interval DIV {span}").alias("interval"))
        boxes = intervals.agg(
            aggregate_bound("low", F.min), aggregate_bound("high", F.max)
        )
        pairs = find_interval_pairs(span * _FAN_OUT)
        for name in "ab":
            child_intervals = expr(
                f"explode(sequence({name} * {_FAN_OUT}, ({name} + 1) * {_FAN_OUT} - 1))"
            )
            pairs = pairs.withColumn(name, child_intervals).join(
                _as_join_side(boxes, name), name
            )
        squared_gaps = (
            f"pow(greatest(a_side.low[{axis}] - b_side.high[{axis}], b_side.low[{axis}] - a_side.high[{axis}], 0), 2)"
            for axis in range(n_axes)
        )
        return pairs.filter(
            expr("a <= b") & (expr(" + ".join(squared_gaps)) <= epsilon**2)
        ).select("a", "b")

    n_blocks = blocks.count()
    return find_interval_pairs(1)


class _BlockPair:
    """Joins two blocks, or self-joins one, tracking match counts and a spanning forest instead of storing pairs."""

    def __init__(self, blocks: pa.StructArray, axes: np.ndarray, threshold: float):
        self.nodes = flatten_list_array(blocks.field("node"))
        self.weights = flatten_list_array(blocks.field("weight"))
        self.vectors = _rescale_vectors(
            flatten_list_array(blocks.field("vector")).reshape(len(self.nodes), -1)
        )
        self.squares = (self.vectors**2).sum(axis=1)
        self.projected = _l2_normalize(self.vectors) @ axes
        self.rough = _l2_normalize(self.vectors).astype(np.float32)
        self.threshold = threshold
        self.links = np.zeros(len(self.nodes), np.int64)
        self.roots = np.arange(len(self.nodes))

    def join(self, a: slice, b: slice) -> None:
        """Link the similar vectors in two intervals, which must be identical or disjoint."""
        a_points = self.projected[a]
        b_points = self.projected[b]
        gaps = np.maximum(
            a_points.min(axis=0) - b_points.max(axis=0),
            b_points.min(axis=0) - a_points.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > cosine_to_epsilon(self.threshold):
            return
        if max(len(a_points), len(b_points)) <= _LEAF_ROWS:
            self._compare(a, b)
            return
        for a_half in _split_interval(a):
            for b_half in _split_interval(b):
                if a_half.start <= b_half.start:
                    self.join(a_half, b_half)

    def _compare(self, a: slice, b: slice) -> None:
        max_error = (self.rough.shape[1] + 2) * np.finfo(np.float32).eps
        candidates = self.rough[a] @ self.rough[b].T >= self.threshold - max_error
        rows = a.start + np.flatnonzero(candidates.any(axis=1))
        columns = b.start + np.flatnonzero(candidates.any(axis=0))
        dot_products = self.vectors[rows] @ self.vectors[columns].T
        cosines = dot_products / np.sqrt(
            np.outer(self.squares[rows], self.squares[columns])
        )
        matches = (cosines >= self.threshold) & (rows[:, None] < columns)
        self.links[rows] += matches @ self.weights[columns]
        self.links[columns] += self.weights[rows] @ matches
        while (
            unmerged := matches & (self.roots[rows, None] != self.roots[columns])
        ).any():
            row_idx = np.flatnonzero(unmerged.any(axis=1))
            edge_roots = self.roots[
                np.stack([rows[row_idx], columns[unmerged[row_idx].argmax(axis=1)]])
            ]
            np.minimum.at(self.roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (self.roots[self.roots] != self.roots).any():
                self.roots = self.roots[self.roots]


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def cosine_to_epsilon(threshold: float) -> float:
    """Convert a cosine similarity threshold to a Euclidean distance between unit vectors, plus a small tolerance."""
    return sqrt(2 - 2 * threshold) + _TOLERANCE


def grid_order_join(
    points: DataFrame, dimensions: int, threshold: float, block_rows: int
) -> DataFrame:
    """Self-join points (``node``, ``weight``, ``vector``) on cosine similarity of at least ``threshold``.

    Returns one row per block pair and matched ``node``, with the total weight of its matches (``links``) and the
    ``root`` of its local component. Output for a near-duplicate cluster thus grows with its blocks, not its pairs.
    """
    axes = _principal_axes(points, dimensions)
    blocks = _build_blocks(points, axes, cosine_to_epsilon(threshold), block_rows)
    pairs = materialize(
        find_candidate_block_pairs(blocks, axes.shape[1], cosine_to_epsilon(threshold))
    )

    # Give each task a square tile of adjacent block pairs so that every shuffled block is reused several times.
    tile_size = min(
        ceil(sqrt(pairs.count() / get_task_count(points.sparkSession) / 4)), 4
    )
    tile_assignments = (
        pairs.selectExpr(
            f"a DIV {tile_size} AS x",
            f"b DIV {tile_size} AS y",
            "a",
            "b",
            "explode(array(a, b)) AS interval",
        )
        .groupBy("x", "y", "interval")
        .agg(collect_set(when(expr("interval = a"), col("b"))).alias("partners"))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile_blocks = tile["block"].combine_chunks()
        intervals = tile["interval"].to_pylist()
        results = []
        for a_idx, b_intervals in enumerate(tile["partners"].to_pylist()):
            for b_idx in map(intervals.index, b_intervals):
                pair_blocks = tile_blocks.take(
                    [a_idx] if a_idx == b_idx else [a_idx, b_idx]
                )
                pair = _BlockPair(pair_blocks, axes, threshold)
                sizes = pair_blocks.field("node").value_lengths().to_pylist()
                pair.join(slice(0, sizes[0]), slice(sum(sizes) - sizes[-1], sum(sizes)))
                result = pa.table(
                    {
                        "node": pair.nodes,
                        "links": pair.links,
                        "root": pair.nodes[pair.roots],
                    }
                )
                results.append(result.filter(pair.links > 0))
        return pa.concat_tables(results)

    block_data = blocks.select(
        "interval", struct("node", "weight", "vector").alias("block")
    )
    tiles = tile_assignments.join(block_data, "interval").repartition(
        get_task_count(points.sparkSession), "x", "y"
    )
    return tiles.groupBy("x", "y").applyInArrow(
        join_tile, "node long, links long, root long"
    )
