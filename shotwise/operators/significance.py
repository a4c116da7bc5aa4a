"""Correlations and significance tests. Each needs a single aggregation pass over the input."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    expr,
    inline,
    struct,
    when,
)

from shotwise.functions.distributions import two_sided_p
from shotwise.functions.frames import create_local_df

# Minimum absolute correlation for each strength label.
STRENGTH_THRESHOLDS = {"weak": 0.1, "clear": 0.3, "strong": 0.7}

# Floating-point tolerances: a larger absolute correlation is treated as 1, and a smaller p-value as 0.
_PERFECT_CORRELATION = 1 - 1e-14
_MIN_P_VALUE = 1e-12


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's ``r`` per column pair over the ``n_rows`` that have both values; null if either is constant."""
    pair_structs = ", ".join(f"named_struct('a', {a}, 'b', {b})" for a, b in pairs)
    points = (
        df.selectExpr(f"posexplode(array({pair_structs})) AS (pair, point)")
        .select("pair", "point.*")
        .dropna()
    )
    r_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats = points.groupBy("pair").agg(
        count("*").alias("n_rows"),
        expr(
            f"CASE WHEN min(a) = max(a) OR min(b) = max(b) THEN NULL "
            f"WHEN abs({r_sql}) > {_PERFECT_CORRELATION!r}D THEN sign({r_sql}) ELSE {r_sql} END AS r"
        ),
    )
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pair_names = create_local_df(
        df.sparkSession, indexed_pairs, "pair int, variable_a string, variable_b string"
    )
    return pair_names.join(pair_stats, "pair", "left").drop("pair").fillna(0, "n_rows")


def classify_strength(r: Column) -> Column:
    """Label a correlation by strength and sign, such as 'none' or 'weak_negative'."""
    label = when(r.isNotNull(), "none")
    for level, threshold in STRENGTH_THRESHOLDS.items():
        label = (
            when(r >= threshold, f"{level}_positive")
            .when(r <= -threshold, f"{level}_negative")
            .otherwise(label)
        )
    return label


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``correlations`` for all ordered column pairs, with a ``strength`` label."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    swapped_pair = struct(
        col("variable_b").alias("variable_a"), col("variable_a").alias("variable_b")
    )
    ordered_pairs = array_distinct(
        array(struct("variable_a", "variable_b"), swapped_pair)
    )
    return upper_triangle.select(
        inline(ordered_pairs),
        "n_rows",
        "r",
        classify_strength(col("r")).alias("strength"),
    )


def pearson_tests(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Run a two-sided Pearson correlation test between each column and ``target``."""
    tests = correlations(df, [(name, target) for name in columns]).selectExpr(
        "variable_a AS variable_name",
        "n_rows",
        "r",
        "IF(n_rows > 2, r * sqrt(try_divide(n_rows - 2, 1 - r * r)), NULL) AS t_value",
    )
    with_p_values = tests.withColumn(
        "p_value", two_sided_p(col("t_value"), col("n_rows") - 2)
    )
    is_p_negligible = f"p_value < {_MIN_P_VALUE} OR (n_rows > 2 AND abs(r) = 1)"
    return with_p_values.withColumn(
        "p_value", expr(f"IF({is_p_negligible}, 0, p_value)")
    )


def band_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each band's ``n_rows``, and the ``n``, ``mean`` and sample ``variance`` of its non-null values."""
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        expr(
            f"IF(min({value_col}) = max({value_col}), 0, var_samp({value_col})) AS variance"
        ),
    )


def compare_bands(band_stats: DataFrame, factor: str) -> DataFrame:
    """Compute each factor's one-way ANOVA F statistic and Bartlett's test statistic from ``band_statistics``."""
    factor_window = Window.partitionBy(factor)
    grand_mean = F.sum(col("n") * col("mean")).over(factor_window) / F.sum("n").over(
        factor_window
    )
    sums = (
        band_stats.filter("n > 0")
        .withColumn("grand_mean", grand_mean)
        .groupBy(factor)
        .agg(
            expr("int(count(*)) AS n_groups"),
            expr("sum(n) AS n_rows"),
            expr("sum(n - 1) AS degrees"),
            expr(
                "try_divide(sum(n * pow(mean - grand_mean, 2)), count(*) - 1) AS between_bands"
            ),
            expr("try_divide(sum((n - 1) * variance), sum(n - 1)) AS pooled"),
            expr("count(*) > 1 AND min(variance) > 0 AS all_vary"),
            expr("sum((n - 1) * ln(variance)) AS log_variances"),
            expr("sum(try_divide(1, n - 1)) AS inverse_degrees"),
        )
    )
    correction = "1 + (inverse_degrees - 1 / degrees) / (3 * (n_groups - 1))"
    return sums.selectExpr(
        factor,
        "n_groups",
        "n_rows",
        "try_divide(between_bands, pooled) AS f_value",
        f"IF(all_vary, (degrees * ln(pooled) - log_variances) / ({correction}), NULL) AS bartlett_value",
    )
