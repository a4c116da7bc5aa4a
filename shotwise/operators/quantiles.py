"""Exact and approximate quantiles per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    expr,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shotwise.operators.ordering import with_running_total
from shotwise.operators.skew import join_lookup, transform_by_group_size
from shotwise.session import GROUP_ROWS, materialize_with_metrics

# KLL sketches of this size have a rank error of at most 0.0004 at 99% confidence, well below the documented 0.001.
_SKETCH_SIZE = 8_000


def _to_sql_array(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot to one row per input row and column, with the ``column_name`` and its value in ``value_col``."""
    return df.unpivot(list(keys), list(columns), "column_name", value_col)


def unpivot_with_stats(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Pair each unpivoted ``value`` with the ``stats`` row for its group and ``column_name``, where one exists.

    The join runs on the wide rows, before they are exploded.
    """
    index = (
        array_position(lit(list(columns)), col("column_name"))
        .cast("int")
        .alias("_place")
    )
    group_stats = stats.groupBy(*keys).agg(
        collect_list(struct(*stats.drop(*keys).columns, index)).alias("_facts")
    )
    joined = join_lookup(df, group_stats, keys).withColumn("_cells", array(*columns))
    exploded = joined.select(*keys, "_cells", inline_outer("_facts"))
    return exploded.select(
        *stats.columns, element_at("_cells", col("_place")).alias("value")
    )


def _ranked_quantile(share: float) -> str:
    """Build the SQL aggregate that interpolates one quantile from values and their cumulative counts."""
    rank = f"{share!r}D * (weight_total - 1)"
    low, high = (
        f"max(IF({round_fn}({rank}) BETWEEN weight_before AND weight_before + count - 1, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * max({rank} - floor({rank}))"


class ValueCounts:
    """Value frequencies per group and column, materialized in a single pass over the input.

    Sensors have a fixed resolution, so partial aggregation before the shuffle greatly shrinks a large
    table, and any exact single-column statistic can be derived from the counts. ``rows`` has
    the keys, ``column_no``, ``value`` and ``count``; ``group`` lists the keys and ``column_no``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], columns: Sequence[str]):
        self._keys = list(keys)
        self._columns = list(columns)
        self.group = [*keys, "column_no"]
        exploded = df.select(
            *keys, posexplode(array(*columns)).alias("column_no", "value")
        )
        self.rows, (self._n_values,) = materialize_with_metrics(
            exploded.groupBy(*self.group, "value").count(), count("*")
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return an array of linearly interpolated ``quantiles`` of the non-null values per ``group``.

        Spark's ``percentile`` holds a group's distinct values in one task's memory, so it is only used for
        low-cardinality groups. For the others, a distributed running total locates the target ranks.
        """

        def compute_in_memory(counts: DataFrame) -> DataFrame:
            return counts.groupBy(*self.group).agg(
                expr(
                    f"percentile(value, {_to_sql_array(probabilities)}, count) AS quantiles"
                )
            )

        def compute_by_rank(counts: DataFrame) -> DataFrame:
            weighted = counts.withColumn("count", expr("nvl2(value, count, 0)"))
            quantiles_sql = f"IF(max(weight_total) > 0, array({', '.join(map(_ranked_quantile, probabilities))}), NULL)"
            ranked = with_running_total(weighted, self.group, ["value"], "count")
            return ranked.groupBy(*self.group).agg(
                expr(quantiles_sql).alias("quantiles")
            )

        limit = GROUP_ROWS.of(self.rows)
        if self._n_values <= limit:
            return compute_in_memory(self.rows.coalesce(1))
        return transform_by_group_size(
            self.rows, self.group, limit, compute_in_memory, compute_by_rank
        )

    def named(self, stats: DataFrame) -> DataFrame:
        """Replace ``column_no`` with ``column_name`` in per-``group`` statistics."""
        name = lit(self._columns)[col("column_no")]
        return stats.withColumn("column_no", name).withColumnRenamed(
            "column_no", "column_name"
        )

    def as_arrays(self, stats: DataFrame) -> DataFrame:
        """Collect the statistics of every ``group`` into one row per key, each as an array in column order."""
        names = stats.drop(*self.group).columns
        collected = stats.groupBy(*self._keys).agg(
            sort_array(collect_list(struct("column_no", *names))).alias("all")
        )
        return collected.select(*self._keys, *(f"all.{name}" for name in names))


def column_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return the exact quantiles of one column over all rows, or None if it has no non-null values.

    A low-cardinality column needs a single query. Only a column that exceeds the limit is counted again.
    """
    limit = GROUP_ROWS.of(df)
    limited_counts = df.groupBy(column).count().orderBy(column).limit(limit + 1)
    n_values, quantiles = limited_counts.selectExpr(
        "count(*)", f"percentile({column}, {_to_sql_array(probabilities)}, count)"
    ).first()
    return (
        quantiles
        if n_values <= limit
        else ValueCounts(df, [], [column]).quantiles(probabilities).first().quantiles
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return ``n_values`` and an array of quantile ``estimates`` per group and ``column_name`` with non-null values.

    Runs in a single pass. Each estimate is one of the input values, within a rank error of 0.001.
    """
    sketches = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n_values, "
        f"kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch)"
        for name in columns
    )
    aggregated = df.groupBy(*keys).agg(expr(f"array({sketches}) AS sketches"))
    non_empty = aggregated.select(*keys, inline_outer("sketches")).filter(
        "n_values > 0"
    )
    # An empty sketch raises an error, and Catalyst may evaluate a later filter on the estimates before this one.
    estimates = f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {_to_sql_array(probabilities)}), NULL) AS estimates"
    return non_empty.selectExpr(*keys, "column_name", "n_values", estimates)
