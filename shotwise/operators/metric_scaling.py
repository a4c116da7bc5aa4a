"""Metric multidimensional scaling (MDS): a 2D layout of each group that best preserves pairwise distances.

The layout is initialized with PCA and refined by stress majorisation (SMACOF; de Leeuw, 1977),
which never increases the stress. Stress is by definition a sum over all pairs, so for large groups it is
computed in tiles across the cluster, with each tile returning one row per point rather than per pair.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, count, expr, lit, when

from shotwise.functions.frames import union_all
from shotwise.functions.geometry import (
    chunk_slices,
    project_pca_2d,
    squared_distances,
    standard_scores,
)
from shotwise.operators.kernels import Arrays, map_groups, map_tiles
from shotwise.operators.pca import with_principal_plane
from shotwise.operators.scaling import fit_standard_scaler, standardize
from shotwise.operators.skew import join_lookup, transform_by_group_size
from shotwise.session import (
    MATRIX_ROWS,
    TILE_ROWS,
    materialize,
    release_materialized,
    materialize_as_parquet,
)

# A layout has converged once another step's relative stress reduction is below MIN_GAIN. Large groups do not
# evaluate that step: an upper bound on its gain, about twice the true value, must be below GAIN_BOUND_TOLERANCE.
MIN_GAIN = 0.005
GAIN_BOUND_TOLERANCE = 0.009

# Smaller changes in stress are treated as floating-point error.
_STRESS_TOLERANCE = 1e-9
_BLOCK_ROWS = 120
_RESULT_SCHEMA = "id bigint, dim1 double, dim2 double, stress double"


def _pair_sums(
    scores: np.ndarray,
    coords: np.ndarray,
    block_pairs: Iterable[tuple[slice, slice]] | None = None,
) -> Arrays:
    """Compute three sums per point over its pairs in ``block_pairs`` (all pairs by default).

    ``pull`` is the point's Guttman transform term, ``stretch`` sums the ratios of target to embedded
    distance, and ``misfit`` sums their squared differences.
    """
    guttman_terms = np.zeros_like(coords)
    ratio_sums = np.zeros(len(coords))
    error_sums = np.zeros(len(coords))
    for left, right in block_pairs or combinations_with_replacement(
        chunk_slices(len(coords), _BLOCK_ROWS), 2
    ):
        target_dist = np.sqrt(squared_distances(scores[left], scores[right]))
        embedded_dist = np.sqrt(
            np.square(coords[left, :1] - coords[right, 0])
            + np.square(coords[left, 1:] - coords[right, 1])
        )
        ratios = target_dist / np.where(embedded_dist > 1e-12, embedded_dist, np.inf)
        squared_errors = np.square(target_dist - embedded_dist)
        for block, other_block in (
            [(left, right)] if left == right else [(left, right), (right, left)]
        ):
            guttman_terms[block] -= ratios @ coords[other_block]
            ratio_sums[block] += ratios.sum(axis=1)
            error_sums[block] += squared_errors.sum(axis=1)
            ratios = ratios.T
            squared_errors = squared_errors.T
    return {
        "pull": guttman_terms + coords * ratio_sums[:, None],
        "stretch": ratio_sums,
        "misfit": error_sums,
    }


def _optimize_layout(
    scores: np.ndarray, coords: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the converged layout and stress for one bounded block of points."""

    def step(current: np.ndarray) -> tuple[np.ndarray, float]:
        sums = _pair_sums(scores, current)
        return sums["pull"] / len(current), sums["misfit"].sum() / 2

    proposal, stress = step(coords)
    while True:
        next_proposal, proposal_stress = step(proposal)
        if proposal_stress >= stress * (1 - MIN_GAIN):
            return coords, stress
        coords = proposal
        proposal = next_proposal
        stress = proposal_stress


def _local_layout(group: Arrays) -> Arrays:
    order = np.argsort(group["id"])
    scores = standard_scores(group["values"][order])
    coords, stress = _optimize_layout(scores, project_pca_2d(scores))
    return {
        "id": group["id"][order],
        "dim1": coords[:, 0],
        "dim2": coords[:, 1],
        "stress": np.full(len(order), stress),
    }


def _initialize_layout(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``scores``, PCA coordinates (``principal``) and refined coordinates (``place``).

    Optimizing random shards independently from a shared PCA projection approximates the group's
    layout in linear time. Rows also carry the group's ``size`` and stress ``ceiling``. By the
    Cauchy-Schwarz inequality, the PCA layout's stress is at least ``ceiling``, so any layout
    below it is guaranteed to be a better starting point.
    """

    def optimize_shard(shard: Arrays) -> Arrays:
        coords, _ = _optimize_layout(shard["scores"], shard["principal"])
        return {
            **shard,
            "place": coords - coords.mean(axis=0) + shard["principal"].mean(axis=0),
        }

    scaler = fit_standard_scaler(df, keys, columns)
    projected = standardize(
        with_principal_plane(df, keys, columns), keys, columns, scaler
    )
    shard_counts = df.groupBy(*keys).agg(
        ceil(2 * count("*") / MATRIX_ROWS.of(df)).alias("shards")
    )
    sharded = join_lookup(projected, shard_counts, keys).selectExpr(
        *keys,
        "pmod(xxhash64(id), shards) AS shard",
        "id",
        f"array({', '.join(columns)}) AS scores",
        "array(pc1, pc2) AS principal",
    )
    schema = (
        "id bigint, scores array<double>, principal array<double>, place array<double>"
    )
    shard_layouts = materialize(
        map_groups(sharded, [*keys, "shard"], optimize_shard, schema)
    )
    full_norm, pca_norm = (
        f"sqrt(sum(aggregate({name}, 0D, (total, v) -> total + v * v)))"
        for name in ("scores", "principal")
    )
    group_stats = shard_layouts.groupBy(*keys).agg(
        expr("count(*) AS size"),
        expr("array(avg(place[0]), avg(place[1])) AS centre"),
        expr(f"count(*) * pow({full_norm} - {pca_norm}, 2) AS ceiling"),
    )
    return join_lookup(shard_layouts, group_stats, keys).selectExpr(
        *keys,
        "id",
        "scores",
        "principal",
        "array(place[0] - centre[0], place[1] - centre[1]) AS place",
        "size",
        "ceiling",
    )


def _tile_sums(points: Arrays, others: Arrays) -> Arrays:
    """Compute ``_pair_sums`` for both sides of a tile."""
    if points["id"].min() == others["id"].min():
        return {"id": points["id"], **_pair_sums(points["scores"], points["place"])}
    combined = {name: np.concatenate([points[name], others[name]]) for name in points}
    n_left = len(points["id"])
    n_total = len(combined["id"])
    block_pairs = product(
        chunk_slices(n_left, _BLOCK_ROWS), chunk_slices(n_total, _BLOCK_ROWS, n_left)
    )
    return {
        "id": combined["id"],
        **_pair_sums(combined["scores"], combined["place"], block_pairs),
    }


def _exact_step(layout: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's next coordinates as ``proposal``, its group's ``stress``, and an upper bound on the ``gain``.

    A pair's updated distance is at most (d'^2 + d^2) / 2d, which bounds the gain using per-point displacements.
    """
    points = layout.select(*keys, "id", "scores", "place")
    schema = "id bigint, pull array<double>, stretch double, misfit double"
    sums = (
        map_tiles(
            points,
            points,
            keys,
            _tile_sums,
            schema,
            TILE_ROWS.of(layout),
            symmetric=True,
        )
        .groupBy("id")
        .agg(
            expr("array(sum(pull[0]), sum(pull[1])) AS pull"),
            expr("sum(stretch) AS stretch"),
            expr("sum(misfit) AS misfit"),
        )
    )
    proposals = materialize_as_parquet(
        layout.join(sums, "id").selectExpr(
            "*", "array(pull[0] / size, pull[1] / size) AS proposal"
        )
    )
    squared_displacement = (
        "(pow(proposal[0] - place[0], 2) + pow(proposal[1] - place[1], 2))"
    )
    totals = proposals.groupBy(*keys).agg(
        expr("sum(misfit) / 2 AS stress"),
        expr(f"sum((size + 2 * stretch) * {squared_displacement}) AS gain"),
    )
    result = materialize_as_parquet(join_lookup(proposals, totals, keys))
    release_materialized(proposals)
    return result


def _tiled_layout(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    layout = _initialize_layout(materialize(df), keys, columns)
    needs_restart = col("stress") > col("ceiling")
    is_converged = ~needs_restart & (
        col("gain") <= col("stress") * GAIN_BOUND_TOLERANCE + _STRESS_TOLERANCE
    )
    updates = {
        "place": when(needs_restart, col("principal")).otherwise(col("proposal")),
        "ceiling": lit(float("inf")),
    }
    converged, current = [], layout
    while not layout.isEmpty():
        previous = current
        current = _exact_step(layout, keys)
        release_materialized(previous)
        converged.append(materialize(current.filter(is_converged)))
        layout = (
            current.filter(~is_converged).withColumns(updates).select(*layout.columns)
        )
    release_materialized(current)
    return union_all(converged).selectExpr(
        *keys, "id", "place[0] AS dim1", "place[1] AS dim2", "stress"
    )


def metric_layout(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each row's keys, unique ``id``, coordinates ``dim1`` and ``dim2``, and its group's ``stress``.

    Target distances are computed from the rows' z-scores within each group.
    """

    def embed_small_groups(small_df: DataFrame) -> DataFrame:
        return map_groups(
            small_df.select(*keys, "id", array(*columns).alias("values")),
            keys,
            _local_layout,
            _RESULT_SCHEMA,
        )

    return transform_by_group_size(
        df.select(*keys, "id", *columns),
        keys,
        MATRIX_ROWS.of(df),
        small=embed_small_groups,
        large=lambda large_df: _tiled_layout(large_df, keys, columns),
    )
