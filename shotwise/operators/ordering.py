"""Row positions and running totals within groups of any size.

A window partitioned by key sends the whole group to one task. These operators range-partition on both the
key and the sort columns instead, so a skewed group is spread across many tasks. Only one subtotal per
group and partition goes through a window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shotwise.functions.frames import null_safe_join
from shotwise.session import GROUP_ROWS, materialize

Order = Sequence[Column | str]


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition and sort, then materialize so Spark does not resample the partition bounds on each use."""
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    helper_cols = {
        "_all": lit(0),
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(helper_cols))


def _with_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Add the group's weight in ``_earlier`` partitions, its ``_total`` weight and its ``_first`` row ID per partition."""
    running_window = Window.partitionBy("_all", *keys).orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy("_all", *keys, "_range").agg(
        F.sum(weight).alias("_weight"), F.min("_serial").alias("_first")
    )
    offsets = subtotals.select(
        *keys,
        "_range",
        "_first",
        (F.sum("_weight").over(running_window) - col("_weight")).alias("_earlier"),
        F.sum("_weight").over(full_window).alias("_total"),
    )
    return null_safe_join(partitioned, offsets, [*keys, "_range"])


def with_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``.

    ``order_by`` must be unique within each group. Without keys, all rows form one group.
    """
    return _with_partition_offsets(
        _range_partition(df, keys, order_by), keys, lit(1)
    ).selectExpr(
        *df.columns, "_earlier + _serial - _first AS position", "_total AS group_size"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight_col: str
) -> DataFrame:
    """Add ``weight_before``, the summed weight of the group's preceding rows, and the group's ``weight_total``."""
    partition_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = (
        col("_earlier") + F.sum(weight_col).over(partition_window) - col(weight_col)
    )
    return _with_partition_offsets(
        _range_partition(df, keys, order_by), keys, col(weight_col)
    ).select(
        *df.columns,
        weight_before.alias("weight_before"),
        col("_total").alias("weight_total"),
    )


def with_previous(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``previous``, the value of ``column`` lagged by one position, to the output of ``with_position``."""
    lagged = df.selectExpr(*keys, "position + 1 AS position", f"{column} AS previous")
    return null_safe_join(df, lagged, [*keys, "position"], "left")


def slice_rows(df: DataFrame, order_by: Order, start: int, end: int) -> DataFrame:
    """Return the rows with ``position`` from ``start`` (inclusive) to ``end`` (exclusive).

    When ``end`` is small, the slice is taken from a top-k query to avoid a full sort.
    """
    if end <= GROUP_ROWS.of(df):
        df = materialize(df.orderBy(*order_by).limit(max(end, 0)))
    position = col("position")
    return (
        with_position(df, [], order_by)
        .filter((position >= start) & (position < end))
        .drop("group_size")
    )
