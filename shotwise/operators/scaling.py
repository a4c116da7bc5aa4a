"""Scaling, masking and imputing numeric columns per group. Missing values must be null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log10

from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.operators.quantiles import ValueCounts
from shotwise.operators.skew import join_lookup
from shotwise.operators.trimming import TOLERANCE

# Readings outside these quantiles are treated as missing before a series is modelled.
MASK_QUANTILES = (0.05, 0.95)

# Clamp the mean so that floating-point error cannot move it outside [min, max] or off a constant column's value.
_CLAMPED_MEAN_SQL = "least(greatest(avg({c}), min({c})), max({c}))"


def _expr_per_column(columns: Sequence[str], template: str) -> dict[str, Column]:
    """Build one expression per column from a SQL template, substituting the column name for ``{c}``."""
    return {name: expr(template.format(c=name)) for name in columns}


def _compute_group_stats(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **templates: str
) -> DataFrame:
    """Return one row per group, with an aggregate ``<column>_<suffix>`` for every column and named template."""
    return df.groupBy(*keys).agg(
        *(
            expr(f"{template.format(c=name)} AS {name}_{suffix}")
            for name in columns
            for suffix, template in templates.items()
        )
    )


def _apply_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    template: str,
) -> DataFrame:
    return with_columns_evaluated_once(
        join_lookup(df, stats, keys), _expr_per_column(columns, template)
    ).select(*df.columns)


def fit_standard_scaler(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's ``<column>_mean`` and population ``<column>_std`` (exactly 0 for constant columns)."""
    return _compute_group_stats(
        df,
        keys,
        columns,
        mean=_CLAMPED_MEAN_SQL,
        std="IF(min({c}) = max({c}), 0, stddev_pop({c}))",
    )


def standardize(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    stats: DataFrame | None = None,
) -> DataFrame:
    """Replace the columns with z-scores; constant columns become 0. ``stats`` is fitted on ``df`` by default."""
    stats = fit_standard_scaler(df, keys, columns) if stats is None else stats
    factors = (
        f"nvl(try_divide(1, {name}_std), 0) AS {name}_factor" for name in columns
    )
    scale_params = stats.selectExpr(
        *keys, *(f"{name}_mean" for name in columns), *factors
    )
    return _apply_group_stats(
        df, scale_params, keys, columns, "({c} - {c}_mean) * {c}_factor"
    )


def unstandardize(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Convert z-scores back to the original units."""
    return _apply_group_stats(df, stats, keys, columns, "{c} * {c}_std + {c}_mean")


def rescale(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    low: float = 0.0,
    high: float = 1.0,
    impute: bool = False,
    flat_below: float = 0.0,
) -> DataFrame:
    """Min-max scale each column to [``low``, ``high``] per group; constant columns become ``low``.

    With ``impute``, nulls are first filled with the column's group mean. A column whose range is under
    ``flat_below`` is treated as constant.
    """
    span = "max({c}) - min({c})"
    templates = {
        "min": "min({c})",
        "span": f"IF({span} = 0 OR {span} < {flat_below}D, double('inf'), {span})",
    }
    value = "{c}"
    if impute:
        templates["mean"] = _CLAMPED_MEAN_SQL
        value = "coalesce({c}, {c}_mean)"
    normalized = f"({value} - {{c}}_min) / {{c}}_span"
    return _apply_group_stats(
        df,
        _compute_group_stats(df, keys, columns, **templates),
        keys,
        columns,
        f"{normalized} * {high - low}D + {low}D",
    )


def compute_inlier_ranges(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float] = MASK_QUANTILES,
) -> DataFrame:
    """Return per-group arrays ``usual_low`` and ``usual_high``: each column's min and max within two quantiles."""
    counts = ValueCounts(df, keys, columns)
    inlier = expr(
        f"IF(value >= quantiles[0] - {TOLERANCE} AND value <= quantiles[1] + {TOLERANCE}, value, NULL)"
    )
    ranges = (
        join_lookup(counts.rows, counts.quantiles(probabilities), counts.group)
        .groupBy(*counts.group)
        .agg(F.min(inlier).alias("usual_low"), F.max(inlier).alias("usual_high"))
    )
    return counts.as_arrays(ranges)


def mask_and_rescale(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Set values outside ``ranges`` to null and scale the rest to [0, 1].

    ``ranges`` defaults to the result of ``compute_inlier_ranges`` on ``df``.
    """
    # One expression over an array keeps the generated code small; one per column would exceed the JVM's compile limit.
    span = "IF(usual_low[i] = usual_high[i], 1, usual_high[i] - usual_low[i])"
    scale_sql = f"IF(v >= usual_low[i] AND v <= usual_high[i], (v - usual_low[i]) / {span}, NULL)"
    scaled = join_lookup(
        df, compute_inlier_ranges(df, keys, columns) if ranges is None else ranges, keys
    ).withColumn(
        "_scaled",
        expr(f"transform(array({', '.join(columns)}), (v, i) -> {scale_sql})"),
    )
    scaled_exprs = {name: f"_scaled[{i}] AS {name}" for i, name in enumerate(columns)}
    return scaled.selectExpr(*(scaled_exprs.get(name, name) for name in df.columns))


def impute_with_row_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the row-wise mean of ``columns``, and drop rows where all of them are null."""
    total = " + ".join(f"coalesce({name}, 0)" for name in columns)
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    with_mean = with_columns_evaluated_once(
        df, {"_row_mean": expr(f"try_divide({total}, {non_null_count})")}
    )
    imputed = with_mean.filter("_row_mean IS NOT NULL").withColumns(
        _expr_per_column(columns, "coalesce({c}, _row_mean)")
    )
    return imputed.drop("_row_mean")


def cleanse(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Mask each column's outliers, scale the rest to [0, 1], and impute nulls with the row mean."""
    return impute_with_row_mean(mask_and_rescale(df, keys, columns, ranges), columns)


def shifted_log(value: Column, minimum: Column) -> Column:
    """Apply an order-preserving log10 transform, shifted so that it is defined down to the column's minimum."""
    return log10(value + F.abs(minimum) + 1)
