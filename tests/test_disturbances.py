"""Tests for blockwise time series scoring and single-pass decoding of the change feed."""

import numpy as np
import pytest

from shotwise.functions.frames import create_local_df
from shotwise.operators.disturbances import SMOOTHING_WINDOW, smoothed_errors
from shotwise.operators.series import BLOCK, WINDOW_SIZE
from shotwise.plans.sequences import detect_window_anomalies
from shotwise.sources import change_feed, timed_shots
from tests.support import offset_timestamp, to_sorted_pandas, write_tables


@pytest.mark.parametrize("length", [WINDOW_SIZE - 1, WINDOW_SIZE, 2 * BLOCK + 5])
def test_smoothed_errors_handle_block_boundaries_and_gaps_in_one_shuffle(spark, length):
    def reconstruct(windows):
        return windows[..., ::-1] / 2 + windows.mean(axis=-1, keepdims=True)

    values = np.random.default_rng(1).normal(size=length)
    predictions = [[] for _ in range(length)]
    values[1500:1502] = np.nan
    for start in range(length - WINDOW_SIZE + 1):
        for position, prediction in enumerate(
            reconstruct(values[start : start + WINDOW_SIZE]), start
        ):
            predictions[position] += [prediction] if np.isfinite(prediction) else []
    errors = np.abs(
        values
        - [
            np.median(point_predictions) if point_predictions else np.nan
            for point_predictions in predictions
        ]
    )
    rolling_means = np.convolve(
        errors, np.ones(SMOOTHING_WINDOW) / SMOOTHING_WINDOW, "valid"
    )
    starts = np.flatnonzero(np.isfinite(rolling_means)).tolist()

    rows = [
        (None, 0, position, offset_timestamp(seconds=position), value)
        for position, value in enumerate(values)
    ]
    schema = "press string, model_no int, position bigint, time_stamp timestamp_ntz, value double"
    smoothed_df = smoothed_errors(
        create_local_df(spark, rows, schema), ["press", "model_no"], [reconstruct]
    )
    assert (
        smoothed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    actual = to_sorted_pandas(smoothed_df, "window_start")
    assert list(actual.window_start) == starts
    assert list(actual.end_time) == [
        offset_timestamp(seconds=start + SMOOTHING_WINDOW - 1) for start in starts
    ]
    np.testing.assert_allclose(actual.error, rolling_means[starts], atol=1e-12)


def test_initial_detection_decodes_change_feed_once(spark, tmp_path, monkeypatch):
    calls = []
    open_messages = change_feed.open_messages
    for module in (change_feed, timed_shots):
        monkeypatch.setattr(
            module,
            "open_messages",
            lambda *args: calls.append(args) or open_messages(*args),
        )
    assert detect_window_anomalies(spark, write_tables(tmp_path)).isEmpty()
    assert len(calls) == 1
