"""Per-group PCA. Spark ML's PCA fits one model at a time; this fits all groups at once."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, lit, posexplode

from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.functions.geometry import principal_axes
from shotwise.operators.kernels import map_vectors
from shotwise.operators.skew import LookupTable, join_lookup


def moment_sums(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, column ``sums`` and the flattened matrix of summed ``products`` per group.

    Grouping by matrix row keeps the number of aggregates small enough for code generation, and
    still allows partial aggregation before the shuffle.
    """
    exploded = df.select(
        *keys, *columns, posexplode(array(*columns)).alias("_line", "_value")
    )
    products = ", ".join(f"sum(_value * {name})" for name in columns)
    matrix_rows = exploded.groupBy(*keys, "_line").agg(
        expr("count(*) AS n_rows"),
        expr("sum(_value) AS total"),
        expr(f"array({products}) AS products"),
    )
    matrices = matrix_rows.groupBy(*keys).agg(
        expr("max(n_rows) AS n_rows"),
        expr("sort_array(collect_list(struct(_line, total, products))) AS lines"),
    )
    return matrices.filter("n_rows > 0").selectExpr(
        *keys, "n_rows", "lines.total AS sums", "flatten(lines.products) AS products"
    )


def fit_components(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    n_components: int,
    standardized: bool = True,
) -> DataFrame:
    """Fit PCA per group on z-scores, or on mean-centred values if ``standardized`` is false.

    Returns one row per group with ``n_rows``, the column ``means`` and scale ``factors``, the population
    ``variances`` of all components, and the flattened ``loadings`` of the first ``n_components``.
    """
    n_features = len(columns)

    def decompose(moments: np.ndarray) -> np.ndarray:
        minimums, offsets, products = np.split(
            moments, [n_features, 2 * n_features], axis=1
        )
        covariances = (
            products.reshape(-1, n_features, n_features)
            - offsets[:, :, None] * offsets[:, None, :]
        )
        factors = np.ones_like(minimums)
        if standardized:
            column_variances = np.diagonal(covariances, axis1=1, axis2=2)
            factors = np.where(column_variances > 0, column_variances, np.inf) ** -0.5
        variances, axes = principal_axes(
            covariances * factors[:, :, None] * factors[:, None, :]
        )
        return np.hstack(
            [
                minimums + offsets,
                factors,
                variances,
                axes[:, :n_components].reshape(len(axes), -1),
            ]
        )

    # Subtract each column's minimum first to preserve precision and make a constant column's products exactly 0.
    min_lookup = LookupTable(
        df.groupBy(*keys).agg(array(*map(F.min, columns)).alias("lows"))
    )
    shifted = min_lookup.onto(df, keys).selectExpr(
        *keys, *(f"{name} - lows[{i}] AS {name}" for i, name in enumerate(columns))
    )
    sums = moment_sums(shifted, keys, columns)
    moments = expr(
        "concat(lows, transform(concat(sums, products), total -> total / n_rows))"
    )
    return (
        min_lookup.onto(sums, keys)
        .withColumn("solved", map_vectors(moments, decompose))
        .selectExpr(
            *keys,
            "n_rows",
            f"slice(solved, 1, {n_features}) AS means",
            f"slice(solved, {n_features + 1}, {n_features}) AS factors",
            f"slice(solved, {2 * n_features + 1}, {n_features}) AS variances",
            f"slice(solved, {3 * n_features + 1}, {n_components * n_features}) AS loadings",
        )
    )


def project(
    df: DataFrame,
    components: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    n_components: int,
) -> DataFrame:
    """Project each row onto its group's principal components, adding ``pc1``, ``pc2`` and so on."""
    n_features = len(columns)

    def build_projection(component: int) -> Column:
        terms = (
            f"({name} - means[{i}]) * weights[{component * n_features + i}]"
            for i, name in enumerate(columns)
        )
        return expr(" + ".join(terms))

    weights = f"transform(loadings, (loading, place) -> loading * factors[place % {n_features}]) AS weights"
    projected = join_lookup(df, components.selectExpr(*keys, "means", weights), keys)
    for component in range(n_components):
        projected = with_columns_evaluated_once(
            projected, {f"pc{component + 1}": build_projection(component)}
        )
    return projected.drop("means", "weights")


def with_principal_plane(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``pc1`` and ``pc2``, the first two principal components of each group's standardized columns."""
    return project(df, fit_components(df, keys, columns, 2), keys, columns, 2)


def explained_variance(
    components: DataFrame, keys: Sequence[str], n_components: int
) -> DataFrame:
    """Return each leading component's individual and cumulative explained variance ratio, to three decimals."""

    def sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0D, (so_far, variance) -> so_far + variance)"

    exploded = components.selectExpr(
        "*", f"explode(sequence(1, {n_components})) AS component"
    )
    return exploded.selectExpr(
        *keys,
        "component",
        "n_rows",
        f"round(try_divide(variances[component - 1], {sum_sql('variances')}), 3) AS variance_ratio",
        f"round(try_divide({sum_sql('slice(variances, 1, component)')}, {sum_sql('variances')}), 3) AS cumulative_ratio",
    ).filter("variance_ratio IS NOT NULL")


def loadings_by_column(
    components: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group, ``component`` and ``column_name``, with its ``loading``."""
    loading_index = col("place")
    return components.select(
        *keys, posexplode("loadings").alias("place", "loading")
    ).select(
        *keys,
        (floor(loading_index / len(columns)) + 1).cast("int").alias("component"),
        lit(list(columns))[loading_index % len(columns)].alias("column_name"),
        "loading",
    )
