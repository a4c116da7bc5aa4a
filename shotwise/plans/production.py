"""Sessionize shots into production runs, and slice the shot history by row position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from shotwise.functions.times import epoch_micros, epoch_seconds, from_epoch_micros
from shotwise.operators.ordering import slice_rows, with_position
from shotwise.operators.runs import (
    MIN_RUN_SHOTS,
    RUN_GAP_SECONDS,
    summarize_runs,
    time_slots,
    with_arrival_runs,
    with_runs,
)
from shotwise.sources.tables import read_table

_MACHINE_KEYS = ["machine_name"]


def _read_timestamped_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shots").filter("time_stamp IS NOT NULL")


def production_runs(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Split each machine's shots into runs at gaps over ``gap_seconds``, and add each shot's position in its run."""
    shots = _read_timestamped_shots(spark, data_dir).select(
        "idx", "machine_name", epoch_micros("time_stamp").alias("micros")
    )
    sessionized = with_runs(
        with_position(shots, _MACHINE_KEYS, ["micros", "idx"]),
        _MACHINE_KEYS,
        "micros",
        gap_seconds * 10**6,
    )
    return sessionized.select(
        "idx",
        "machine_name",
        "run_no",
        expr("position - rows_before_run AS run_position"),
        from_epoch_micros(col("run_start")).alias("run_start"),
        "run_size",
        (col("run_size") < MIN_RUN_SHOTS).alias("is_short"),
    )


def arrival_order_runs(
    spark: SparkSession, data_dir: str, *, wrap_daily: bool = True
) -> DataFrame:
    """Number each machine's runs using arrival order and time-of-day gaps, matching the legacy label sets.

    The result differs from ``production_runs`` when a late-arriving shot splits a run or a gap of whole
    days goes undetected.
    """
    shots = _read_timestamped_shots(spark, data_dir).select(
        "idx", "machine_name", epoch_seconds("time_stamp").alias("seconds")
    )
    return with_arrival_runs(
        shots, _MACHINE_KEYS, "idx", "seconds", wrap_daily=wrap_daily
    ).drop("seconds")


def run_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier count and label percentages for each production run in the training table."""
    labelled_shots = read_table(spark, data_dir, "labeled_shots")
    outlier_count = expr("count_if(class_label = 1) AS n_outliers")
    slots = time_slots(
        labelled_shots, _MACHINE_KEYS, "epoch_seconds", RUN_GAP_SECONDS, outlier_count
    )
    return summarize_runs(
        slots, _MACHINE_KEYS, RUN_GAP_SECONDS, ["n_outliers"]
    ).selectExpr(
        "machine_name",
        "run_no",
        "first_time AS start_seconds",
        "last_time AS end_seconds",
        "n_rows AS n_shots",
        "n_outliers",
        "100 * n_outliers / n_rows AS outlier_percent",
        "100 * (n_rows - n_outliers) / n_rows AS normal_percent",
    )


def slice_shots(
    spark: SparkSession, data_dir: str, *, start: int = 362, end: int = 1629
) -> DataFrame:
    """Return the shots at positions ``[start, end)`` when ordered by timestamp, nulls last."""
    columns = ("idx", "machine_name", "additional_info_1", "time_stamp")
    shots = read_table(spark, data_dir, "shots").select(*columns)
    sliced = slice_rows(shots, [asc_nulls_last("time_stamp"), "idx"], start, end)
    return sliced.selectExpr("position AS row_position", *columns)
