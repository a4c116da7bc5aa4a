"""Time series jobs for vibration exports: parsing, sampling interval checks, resampling and windowing."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, count, inline, lit, struct

from shotwise.functions.cells import all_finite, kilo_number, valid_time
from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.functions.times import epoch_seconds, from_epoch_seconds
from shotwise.operators.ordering import with_position
from shotwise.operators.scaling import rescale
from shotwise.operators.series import (
    WINDOW_SIZE,
    resample,
    sliding_windows,
    merge_overlapping_windows,
    with_sampling_intervals,
)
from shotwise.schema import VIBRATION_AXES
from shotwise.session import run_concurrently, materialize
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import read_table

_SENSOR_KEYS = ["sensor_id"]
_SERIES_KEYS = ["sensor_id", "axis"]
# A series with a smaller range is treated as constant; scaling it would only amplify floating-point error.
_CONSTANT_RANGE_TOLERANCE = 1e-9


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with a valid timestamp and parse their axis values as numbers."""
    parsed_df = with_columns_evaluated_once(
        read_table(spark, data_dir, "vibration_readings"),
        {"time": valid_time("read_time")},
    )
    return parsed_df.filter("time IS NOT NULL").select(
        "reading_id",
        "sensor_id",
        epoch_seconds("time").alias("epoch_seconds"),
        *(kilo_number(axis).alias(axis) for axis in VIBRATION_AXES),
    )


def vibration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exported values, which may have a K suffix, and unpivot to one series per sensor and axis."""
    unpivoted_df = _load_readings(spark, data_dir).unpivot(
        ["reading_id", "sensor_id", "epoch_seconds"],
        list(VIBRATION_AXES),
        "axis",
        "axis_value",
    )
    return unpivoted_df.select(
        "reading_id", "axis", "sensor_id", "epoch_seconds", "axis_value"
    )


def sampling_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sensor for a regular sampling interval, using a sequential time index for irregular sensors."""
    timestamps_df = _load_readings(spark, data_dir).drop(*VIBRATION_AXES)
    return with_sampling_intervals(
        timestamps_df, _SENSOR_KEYS, "epoch_seconds", ["reading_id"]
    ).drop("epoch_seconds")


def _resample_readings(
    readings_df: DataFrame,
    width_seconds: int,
    methods: Sequence[str],
    axes: Sequence[str],
) -> DataFrame:
    agg_exprs = (
        call_function(method, axis).alias(f"{method}_{axis}")
        for method in methods
        for axis in axes
    )
    return resample(
        readings_df, _SENSOR_KEYS, "epoch_seconds", width_seconds, *agg_exprs
    )


def _window_time_columns(seconds: str, size: int) -> list[Column]:
    offsets = {"start_time": 0, "target_time": size}
    return [
        from_epoch_seconds(col(seconds)[offset]).alias(name)
        for name, offset in offsets.items()
    ]


def time_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    width_seconds: int = 60,
    methods: Sequence[str] = ("mean",),
) -> DataFrame:
    """Resample each sensor to fixed-width buckets, keeping empty buckets as gaps.

    ``methods`` lists single-argument Spark aggregate functions, such as 'max'. Their names prefix the output columns.
    """
    buckets_df = _resample_readings(
        _load_readings(spark, data_dir), width_seconds, methods, VIBRATION_AXES
    )
    timestamped_df = buckets_df.withColumn(
        "bucket_start", from_epoch_seconds(col("bucket_start"))
    )
    return timestamped_df.withColumnRenamed("n_rows", "n_readings").drop("position")


def rolling_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    size: int = WINDOW_SIZE,
    step: int = 1,
    target_axis: str = "x",
    target_size: int = 1,
) -> DataFrame:
    """Write sliding windows and their targets for each sensor, skipping any that contain an invalid reading.

    The target is the next value of ``target_axis``, or an array of values if ``target_size`` is greater than 1.
    """
    indexed_df = with_position(
        _load_readings(spark, data_dir), _SENSOR_KEYS, ["epoch_seconds", "reading_id"]
    )
    columns = ["epoch_seconds", *VIBRATION_AXES]
    sequences_df = sliding_windows(
        indexed_df,
        _SENSOR_KEYS,
        columns,
        size + target_size,
        step,
        all_finite(VIBRATION_AXES),
    )
    target = (
        col(target_axis)[size]
        if target_size == 1
        else F.slice(target_axis, size + 1, target_size)
    )
    windows_df = sequences_df.select(
        "sensor_id",
        "window_start",
        *_window_time_columns("epoch_seconds", size),
        *(F.slice(axis, 1, size).alias(f"window_{axis}") for axis in VIBRATION_AXES),
        target.alias(f"target_{target_axis}"),
    )
    return Warehouse(spark, out_dir).table("vibration_windows").replace(windows_df)


def prepare_vibration_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    axes: Sequence[str] = VIBRATION_AXES,
    width_seconds: int = 60,
    methods: Sequence[str] = ("mean", "max"),
    size: int = WINDOW_SIZE,
    step: int = 1,
    target_size: int = 5,
    target_method: str = "mean",
) -> DataFrame:
    """Resample each sensor and axis, impute gaps, scale to [-1, 1], and write windows with multi-step targets.

    Each aggregate in ``methods`` produces a series; the targets are the next values of the ``target_method`` series.
    The output is partitioned by axis. Series that are too short or entirely null are listed in a report.
    """
    if target_method not in methods or target_size < 1:
        raise ValueError("the target must be at least one step of one of the methods")
    warehouse = Warehouse(spark, out_dir)
    axis_structs = (
        struct(
            lit(axis).alias("axis"),
            *(col(f"{name}_{axis}").alias(f"window_{name}") for name in methods),
        )
        for axis in axes
    )
    value_cols = [f"window_{method}" for method in methods]
    buckets_df = _resample_readings(
        _load_readings(spark, data_dir), width_seconds, methods, axes
    )
    series_df = materialize(buckets_df).select(
        *_SENSOR_KEYS, "position", "bucket_start", inline(array(*axis_structs))
    )
    scaled_df = rescale(
        series_df,
        _SERIES_KEYS,
        value_cols,
        low=-1.0,
        impute=True,
        flat_below=_CONSTANT_RANGE_TOLERANCE,
    ).dropna(subset=value_cols)
    windows_df = sliding_windows(
        scaled_df, _SERIES_KEYS, ["bucket_start", *value_cols], size + target_size, step
    ).select(
        *_SERIES_KEYS,
        "window_start",
        *_window_time_columns("bucket_start", size),
        *(F.slice(name, 1, size).alias(name) for name in value_cols),
        F.slice(f"window_{target_method}", size + 1, target_size).alias(
            "target_values"
        ),
    )
    counts_df = series_df.groupBy(*_SERIES_KEYS).agg(
        count("*").alias("n_buckets"), count(value_cols[0]).alias("n_filled")
    )
    unusable_df = counts_df.filter(f"n_buckets < {size + target_size} OR n_filled = 0")
    write_actions = [
        partial(
            warehouse.table("vibration_model_input", part="axis").replace, windows_df
        ),
        partial(warehouse.report, "short_vibration_series", unusable_df),
    ]
    return run_concurrently(spark, write_actions)[0]


def unroll_windows(
    spark: SparkSession, data_dir: str, *, size: int = WINDOW_SIZE
) -> DataFrame:
    """Return the median of overlapping window predictions per position, starting at the end of the first window."""
    predictions_df = read_table(spark, data_dir, "window_predictions").dropDuplicates(
        ["series_id", "window_start"]
    )
    return merge_overlapping_windows(
        predictions_df, ["series_id"], "predicted", first_position=size - 1
    )
