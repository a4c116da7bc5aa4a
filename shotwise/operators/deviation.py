"""Pairwise deviation of error vectors and the anomaly scores derived from it.

Let x be a row's error vector minus the batch mean, and S the batch's sample covariance (not its inverse).
The row's deviation is the mean of |x' S y| over all centred vectors y in the batch.

Large batches avoid an all-pairs comparison by bucketing vectors with similar directions into cones. If
a row's dot products with every vector in a cone have the same sign, their absolute sum reduces to one
dot product with the cone's sum. Only cones that intersect the row's hyperplane are subdivided, until they
are small enough to compare row by row. Duplicate rows are collapsed into one weighted vector.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, element_at, lit

from shotwise.functions.frames import union_all, with_columns_evaluated_once
from shotwise.functions.geometry import chunk_slices, principal_axes
from shotwise.operators.kernels import (
    Arrays,
    map_groups,
    map_tiles,
    map_vectors,
    to_arrays,
)
from shotwise.operators.pca import fit_components, moment_sums, project
from shotwise.operators.skew import LookupTable, join_lookup, transform_by_group_size
from shotwise.session import TILE_ROWS, materialize, materialize_as_parquet

# Bins per direction axis when estimating. Four error columns give 4 * splits ** 3 cones.
_ESTIMATE_SPLITS = 10
# Subdividing a cone beyond this depth would exceed double precision.
_MAX_LEVEL = 52
_BALANCING_PASSES = 4
# Floating-point noise thresholds: variance relative to the largest variance, and range relative to the values.
_VARIANCE_TOLERANCE = 1e-15
_RANGE_TOLERANCE = 1e-9


def _sum_abs_dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    sums = np.empty(len(queries))
    for chunk in chunk_slices(len(queries), 32):
        products = queries[chunk] @ vectors.T
        sums[chunk] = np.abs(products, out=products).sum(axis=1)
    return sums


def _centre_errors(
    df: DataFrame, keys: Sequence[str], error_cols: Sequence[str]
) -> DataFrame:
    means = df.groupBy(*keys).agg(
        *(
            F.expr(
                f"IF(min({name}) = max({name}), min({name}), avg({name})) AS {name}_mean"
            )
            for name in error_cols
        )
    )
    centred = join_lookup(df, means, keys).withColumns(
        {name: F.expr(f"{name} - {name}_mean") for name in error_cols}
    )
    return centred.select(*df.columns)


def _with_pivot(df: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Add ``pivot``, the vector's largest-magnitude entry, and ``face``, its index. Zero vectors are dropped."""
    magnitudes = f"array({', '.join(f'abs({name})' for name in vector_cols)})"
    with_face = with_columns_evaluated_once(
        df, {"face": F.expr(f"array_position({magnitudes}, array_max({magnitudes}))")}
    )
    return with_face.withColumn(
        "pivot", element_at(array(*vector_cols), F.expr("int(face)"))
    ).filter("pivot != 0")


def _cone_id(vector_cols: Sequence[str], n_splits: int) -> Column:
    """Return the cone ID with ``n_splits`` bins per axis. Requires ``_with_pivot``, except for 0 (a single cone)."""
    bins = (
        f"least(floor(({name} / pivot + 1) / 2 * {n_splits}), {n_splits - 1})"
        for name in vector_cols
    )
    return F.expr(f"concat_ws(' ', face, {', '.join(bins)})") if n_splits else lit("")


def _cone_sums(vector_cols: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name} * sign(pivot)) AS {name}_sum") for name in vector_cols]


def _whiten(df: DataFrame, keys: Sequence[str], error_cols: Sequence[str]) -> DataFrame:
    """Factor x' S y as q(x) . w(y) in the eigenbasis of S, so the whitened w spread evenly across cones.

    Duplicate rows are collapsed into one that keeps the smallest ``id`` and has w weighted by their count.
    """
    n_dims = len(error_cols)
    components = LookupTable(
        fit_components(df, keys, error_cols, n_dims, standardized=False)
    )
    distinct = df.groupBy(*keys, *error_cols).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    projected = project(distinct, components.rows, keys, error_cols, n_dims)
    variances = [
        f"IF(variances[{axis}] > variances[0] * {_VARIANCE_TOLERANCE}, variances[{axis}], 0)"
        for axis in range(n_dims)
    ]
    return components.onto(projected, keys).selectExpr(
        *keys,
        *error_cols,
        "id",
        *(
            f"copies * nvl(try_divide(pc{axis + 1}, sqrt({variances[axis]})), 0) AS w{axis}"
            for axis in range(n_dims)
        ),
        *(
            f"pc{axis + 1} * pow({variances[axis]}, 1.5) / (n_rows - 1) AS q{axis}"
            for axis in range(n_dims)
        ),
    )


def _deviations_by_cones(
    df: DataFrame, keys: Sequence[str], error_cols: Sequence[str]
) -> DataFrame:
    tile_rows = TILE_ROWS.of(df)
    whitened_cols, query_cols = (
        [f"{prefix}{axis}" for axis in range(len(error_cols))] for prefix in "wq"
    )
    vectors = materialize_as_parquet(_whiten(df, keys, error_cols))
    lower_bound, upper_bound = (
        " + ".join(
            f"{func}({q} * {w}_min, {q} * {w}_max)"
            for q, w in zip(query_cols, whitened_cols)
        )
        for func in ("least", "greatest")
    )
    dot_product = " + ".join(
        f"{q} * {w}_sum" for q, w in zip(query_cols, whitened_cols)
    )
    partial_sum_expr = (
        f"IF({lower_bound} < 0 AND {upper_bound} > 0, NULL, abs({dot_product})) AS part"
    )
    extents = [
        F.expr(f"{agg}({w} / pivot) AS {w}_{agg}")
        for w in whitened_cols
        for agg in ("min", "max")
    ]

    queries = vectors.select(
        *keys, "id", *query_cols, _cone_id(whitened_cols, 0).alias("parent")
    )
    partial_sums = []
    for level in count():
        members = _with_pivot(vectors, whitened_cols).withColumn(
            "cone", _cone_id(whitened_cols, 2**level)
        )
        is_leaf = ((F.count("*") <= tile_rows) | lit(level == _MAX_LEVEL)).alias(
            "is_leaf"
        )
        cones = members.groupBy(
            *keys, _cone_id(whitened_cols, 2**level // 2).alias("parent"), "cone"
        )
        joined = join_lookup(
            queries,
            cones.agg(*_cone_sums(whitened_cols), *extents, is_leaf),
            [*keys, "parent"],
        )
        query_cones = materialize_as_parquet(
            joined.selectExpr(
                *keys, "id", *query_cols, "cone", "is_leaf", partial_sum_expr
            )
        )
        leaf_sums = map_tiles(
            query_cones.filter("part IS NULL AND is_leaf").select(
                *keys, "cone", "id", array(*query_cols).alias("vector")
            ),
            members.select(*keys, "cone", "id", array(*whitened_cols).alias("vector")),
            [*keys, "cone"],
            lambda left, right: {
                "id": left["id"],
                "part": _sum_abs_dot_products(left["vector"], right["vector"]),
            },
            f"id {df.schema['id'].dataType.simpleString()}, part double",
            tile_rows,
        )
        partial_sums += [
            query_cones.select("id", "part"),
            leaf_sums.select("id", "part"),
        ]
        queries = query_cones.filter("part IS NULL AND NOT is_leaf").selectExpr(
            *keys, "id", *query_cols, "cone AS parent"
        )
        if queries.isEmpty():
            break
    sums = union_all(partial_sums).groupBy("id").agg(F.sum("part").alias("deviation"))
    deviations = vectors.join(sums, "id", "left").selectExpr(
        *keys, *error_cols, "nvl(deviation, 0) AS deviation"
    )
    return join_lookup(df, deviations, [*keys, *error_cols]).drop(*error_cols)


def pairwise_deviations(
    df: DataFrame, keys: Sequence[str], error_cols: Sequence[str]
) -> DataFrame:
    """Return the keys, unique ``id`` and exact ``deviation`` of each row. ``keys`` identify the batch."""

    def compute_local_deviations(batch: Arrays) -> Arrays:
        values = np.column_stack([batch[name] for name in error_cols])
        centred = np.where(np.ptp(values, axis=0) > 0, values - values.mean(axis=0), 0)
        covariance = centred.T @ centred / max(len(values) - 1, 1)
        return {
            "id": batch["id"],
            "deviation": _sum_abs_dot_products(centred @ covariance, centred)
            / len(values),
        }

    schema = f"id {df.schema['id'].dataType.simpleString()}, deviation double"
    return transform_by_group_size(
        df.select(*keys, "id", *error_cols),
        keys,
        TILE_ROWS.of(df),
        small=lambda small_df: map_groups(
            small_df, keys, compute_local_deviations, schema
        ),
        large=lambda large_df: _deviations_by_cones(
            materialize(large_df), keys, error_cols
        ),
    )


def with_anomaly_scores(deviations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``score_standard`` and ``score_minmax``. Both are 0 if a batch has under three rows or constant deviation."""
    deviations = materialize(deviations)
    batch_stats = deviations.groupBy(*keys).agg(
        F.expr(
            "struct(count(*) AS size, avg(deviation) AS mean, stddev_pop(deviation) AS std, "
            "min(deviation) AS low, max(deviation) AS high) AS batch"
        )
    )
    is_scorable = (
        f"batch.size >= 3 AND batch.high - batch.low > batch.high * {_RANGE_TOLERANCE}"
    )
    return join_lookup(deviations, batch_stats, keys).selectExpr(
        *deviations.columns,
        f"IF({is_scorable}, try_divide(abs(deviation - batch.mean), batch.std), 0) AS score_standard",
        f"IF({is_scorable}, try_divide(deviation - batch.low, batch.high - batch.low), 0) AS score_minmax",
    )


def _project_onto_basis(
    centred: DataFrame, error_cols: Sequence[str], basis: np.ndarray
) -> DataFrame:
    """Multiply each row's vector by ``basis`` and return the result as columns ``w0``, ``w1``, etc."""
    projections = (
        " + ".join(f"{name} * {weight!r}D" for name, weight in zip(error_cols, axis))
        for axis in basis.T.tolist()
    )
    return centred.selectExpr(
        *(f"{expr} AS w{index}" for index, expr in enumerate(projections))
    )


def _balanced_basis(
    centred: DataFrame, error_cols: Sequence[str], basis: np.ndarray
) -> np.ndarray:
    """Refine a whitening basis so every direction contributes a similar share of the summed vector norms.

    With plain whitening, a few extreme outliers can concentrate all other rows in very few cones. This uses
    Lewis weight iteration (Cohen and Peng, 2015), which keeps the approximation error small for every row.
    """
    for _ in range(_BALANCING_PASSES):
        whitened = _project_onto_basis(centred, error_cols, basis)
        sqrt_norm = (
            f"pow({' + '.join(f'{name} * {name}' for name in whitened.columns)}, 0.25)"
        )
        reweighted = whitened.selectExpr(
            *(
                f"nvl(try_divide({name}, {sqrt_norm}), 0) AS {name}"
                for name in whitened.columns
            )
        )
        moments = moment_sums(reweighted, [], reweighted.columns).first()
        eigenvalues, axes = principal_axes(
            np.reshape(moments.products, (basis.shape[1],) * 2) / moments.n_rows
        )
        basis = (
            basis
            @ axes.T
            / np.sqrt(np.maximum(eigenvalues, eigenvalues[0] * _VARIANCE_TOLERANCE))
        )
    return basis


def with_estimated_deviation(df: DataFrame, error_cols: Sequence[str]) -> DataFrame:
    """Add ``deviation``, estimated from a fixed number of cone sums with all rows treated as one batch.

    The estimate is deterministic and uses every row. Only dot products near zero introduce error, so it
    is a lower bound that is typically within 1% of the exact value.
    """
    centred = materialize(_centre_errors(df, [], error_cols))
    moments = moment_sums(centred, [], error_cols).first()
    if moments is None or not any(moments.products):
        return centred.drop(*error_cols).withColumn("deviation", lit(0.0))
    covariance = np.reshape(moments.products, (len(error_cols),) * 2) / (
        moments.n_rows - 1
    )
    variances, axes = principal_axes(covariance)
    has_variance = variances > variances[0] * _VARIANCE_TOLERANCE
    basis = _balanced_basis(
        centred, error_cols, axes[has_variance].T / np.sqrt(variances[has_variance])
    )
    whitened = _project_onto_basis(centred, error_cols, basis)
    cone = _cone_id(whitened.columns, _ESTIMATE_SPLITS).alias("cone")
    cones = (
        _with_pivot(whitened, whitened.columns)
        .groupBy(cone)
        .agg(*_cone_sums(whitened.columns))
    )
    sums = np.column_stack(
        list(to_arrays(cones.toArrow().sort_by("cone"), ["cone"]).values())
    )
    summary = sums @ np.linalg.pinv(basis) @ covariance / moments.n_rows

    def estimate(vectors: np.ndarray) -> np.ndarray:
        # Round off the digits that depend on summation order so identical rows get identical estimates.
        mantissa, exponent = np.frexp(_sum_abs_dot_products(vectors, summary))
        return np.ldexp(mantissa.astype(np.float32).astype(float), exponent)[:, None]

    return centred.withColumn(
        "deviation", map_vectors(array(*error_cols), estimate)[0]
    ).drop(*error_cols)
