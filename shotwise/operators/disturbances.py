"""Detect time series intervals where a sequence model has high reconstruction error."""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shotwise.operators.kernels import Arrays, map_groups
from shotwise.operators.runs import with_stretches
from shotwise.operators.series import BLOCK, WINDOW_SIZE

# Maps a matrix of windows to the model's reconstructions of them.
Reconstructor = Callable[[np.ndarray], np.ndarray]

# Errors are averaged over this many positions so a single noisy reading does not trigger an alert.
SMOOTHING_WINDOW = 10


def _reconstruct(values: np.ndarray, reconstructor: Reconstructor) -> np.ndarray:
    """Return each value's median finite reconstruction over the complete windows containing it, or NaN if none."""
    windows = sliding_window_view(values, WINDOW_SIZE)
    starts = np.flatnonzero(~np.isnan(windows).any(axis=1))
    offsets = np.arange(WINDOW_SIZE)
    predictions = np.full((len(values), WINDOW_SIZE), np.nan)
    predictions[starts[:, None] + offsets, offsets] = reconstructor(windows[starts])
    is_finite = np.isfinite(predictions)
    ordered = np.sort(np.where(is_finite, predictions, np.nan))
    counts = is_finite.sum(axis=1)
    rows = np.arange(len(values))
    return ordered[rows, (counts - 1) // 2] / 2 + ordered[rows, counts // 2] / 2


def smoothed_errors(
    series: DataFrame, keys: Sequence[str], reconstructors: Sequence[Reconstructor]
) -> DataFrame:
    """Return the mean ``error`` and time range of the ``SMOOTHING_WINDOW`` positions from each ``window_start``.

    ``series`` must be materialized and have ``position``, ``time_stamp`` and a scaled ``value``. Its keys include
    ``model_no``, which selects the reconstructor. A position's error is the absolute difference between its value
    and its median reconstruction. Readings are shuffled once, in overlapping blocks, and windows are only built
    inside each block's task.
    """
    left_pad = WINDOW_SIZE - 1
    right_pad = WINDOW_SIZE + SMOOTHING_WINDOW - 2

    def compute_block_errors(block: Arrays) -> Arrays:
        offsets = block["place"]
        values = np.full(left_pad + BLOCK + right_pad, np.nan)
        times = np.zeros(left_pad + BLOCK + right_pad, block["time_stamp"].dtype)
        values[offsets], times[offsets] = block["value"], block["time_stamp"]
        errors = np.abs(
            values - _reconstruct(values, reconstructors[block["rebuilder"][0]])
        )
        means = (
            sum(errors[left_pad + step :][:BLOCK] for step in range(SMOOTHING_WINDOW))
            / SMOOTHING_WINDOW
        )
        starts = np.flatnonzero(~np.isnan(means))
        return {
            "step": starts,
            "start_time": times[left_pad + starts],
            "end_time": times[left_pad + starts + SMOOTHING_WINDOW - 1],
            "error": means[starts],
        }

    block_ids = expr(
        f"explode(sequence(greatest(position - {right_pad}, 0) div {BLOCK}, (position + {left_pad}) div {BLOCK}))"
    )
    offset_expr = f"position - _block * {BLOCK} + {left_pad} AS place"
    block_rows = series.withColumn("_block", block_ids).selectExpr(
        *keys, "_block", offset_expr, "time_stamp", "value", "model_no AS rebuilder"
    )
    schema = (
        "step bigint, start_time timestamp_ntz, end_time timestamp_ntz, error double"
    )
    return map_groups(
        block_rows, ["_block", *keys], compute_block_errors, schema
    ).selectExpr(
        *keys,
        f"_block * {BLOCK} + step AS window_start",
        "start_time",
        "end_time",
        "error",
    )


def find_intervals_over_threshold(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return intervals where ``smoothed_errors`` exceed the ``threshold`` column, merging those up to a window apart."""
    return (
        with_stretches(
            errors.filter("error > threshold"), keys, "window_start", WINDOW_SIZE
        )
        .groupBy(*keys, "stretch_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            (F.max("window_start") - F.min("window_start") + SMOOTHING_WINDOW).alias(
                "n_positions"
            ),
            F.max("error").alias("peak_error"),
            F.max("threshold").alias("threshold"),
        )
    )
