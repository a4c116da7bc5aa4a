"""Edge case tests for each job, checked against hand-computed results."""

import math
from datetime import timedelta

import pytest

from shotwise.plans import defects, results, scoring, vibration
from shotwise.schema import FEATURES
from shotwise.sinks.warehouse import Warehouse
from tests.support import (
    BASE_TIMESTAMP,
    offset_timestamp,
    assert_same_rows,
    feed,
    write_tables,
)


def make_sheet_rows(*records: tuple) -> list[dict]:
    columns = ("produced", "defective", "temperature", "humidity", "air_quality")
    return [
        {"sheet_name": "s", "row_no": row_no} | dict(zip(columns, record))
        for row_no, record in enumerate(records)
    ]


def make_sensor_readings(*rows: tuple) -> list[dict]:
    return [
        {
            "reading_id": reading_id,
            "sensor_id": sensor,
            "read_time": str(offset_timestamp(seconds=seconds)),
        }
        | dict(zip("xyz", axes))
        for reading_id, (sensor, seconds, *axes) in enumerate(rows)
    ]


def test_boundary_values_fall_in_lower_temperature_band_and_upper_humidity_band(
    spark, tmp_path
):
    records = make_sheet_rows(
        ("1,000", "100", "5", "55", "매우나쁨"),
        ("10", "3", None, "85", "매우좋음"),
        ("0", "0", "25", "54.9", "매우좋음"),
        ("0", "4", "25.1", "-", " 보통"),
    )
    expected_by_band = {
        ("temperature", 1): (2, 0.2),
        ("temperature", 4): (1, 0.0),
        ("temperature", 5): (1, None),
        ("humidity", 1): (2, 0.0),
        ("humidity", 2): (1, 0.1),
        ("humidity", 5): (1, 0.3),
        ("air_quality", 1): (1, 0.1),
        ("air_quality", 5): (2, 0.15),
    }
    bands = [
        (factor, band)
        for factor in ("temperature", "humidity", "air_quality")
        for band in range(1, 6)
    ]
    actual = defects.defect_weather_bands(
        spark, write_tables(tmp_path, defect_sheets=records)
    )
    assert_same_rows(
        actual, [(*band, *expected_by_band.get(band, (0, None))) for band in bands]
    )


def test_anova_requires_two_bands_and_bartlett_requires_two_records_per_band(
    spark, tmp_path
):
    # Rates (0.1, 0.3) and (0.4, 0.8) have variances 0.02 and 0.08; the between-group sum of squares is 0.16.
    records = make_sheet_rows(
        ("10", "1", "0", "0", "보통"),
        ("10", "3", "0", "0", "보통"),
        ("10", "4", "30", "0", "좋음"),
        ("10", "8", "30"),
    )
    bartlett = (2 * math.log(0.05) - math.log(0.02) - math.log(0.08)) / 1.5
    expected = [
        ("temperature", 2, 4, 3.2, bartlett),
        ("humidity", 1, 4, None, None),
        ("air_quality", 2, 3, 4 / 3, None),
    ]
    assert_same_rows(
        defects.defect_anova(spark, write_tables(tmp_path, defect_sheets=records)),
        expected,
    )


@pytest.fixture
def landing_dir(tmp_path) -> str:
    records = [
        ("idx", "machine_name", "cycle_time"),
        ("1", "m", " 5 "),
        ("1", "m", " 5 "),
        ("2", "m", None),
    ]
    records += [
        ("2", "m", ""),
        (None, "m", "1,204.5"),
        (None, "m", "1,204.5"),
        ("2", None, "nan"),
    ]
    rows = [
        dict(zip(records[0], row), doc_id=doc_id) for doc_id, row in enumerate(records)
    ]
    return write_tables(tmp_path, shot_landing=rows)


def test_time_buckets_start_at_first_reading_and_include_empty_buckets(spark, tmp_path):
    rows = make_sensor_readings(
        ("s", 127, "4"), ("s", 7, "1K", "OVER"), ("s", 66, "3", "2")
    )
    actual = vibration.time_buckets(
        spark, write_tables(tmp_path, vibration_readings=rows), methods=["mean", "max"]
    )
    expected = [
        ("s", offset_timestamp(seconds=7), 2, 501.5, 2.0, None, 1000.0, 2.0, None),
        ("s", offset_timestamp(seconds=67), 0, *[None] * 6),
        ("s", offset_timestamp(seconds=127), 1, 4.0, None, None, 4.0, None, None),
    ]
    assert_same_rows(actual, expected)


def test_rolling_windows_require_valid_multi_step_target(spark, tmp_path):
    rows = make_sensor_readings(
        *(
            ("s", second, "0", str(second), "" if second == 4 else "0")
            for second in range(8)
        )
    )
    data_dir = write_tables(tmp_path, vibration_readings=rows)
    actual = vibration.rolling_windows(
        spark, data_dir, size=2, target_axis="y", target_size=2
    )
    assert_same_rows(
        actual.select("target_time", "window_y", "target_y"),
        [(offset_timestamp(seconds=2), [0.0, 1.0], [2.0, 3.0])],
    )


def test_vibration_windows_impute_gaps_scale_constants_and_report_unusable_series(
    spark, tmp_path
):
    rows = make_sensor_readings(
        ("s", 0, "0", "7"),
        ("s", 120, "1", "7.0000000001"),
        ("s", 121, "3"),
        ("s", 180, "4"),
        ("t", 0, "1"),
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    data_dir = write_tables(tmp_path, vibration_readings=rows)
    actual = vibration.prepare_vibration_windows(
        spark, data_dir, out_dir=warehouse.root, size=2, target_size=2
    )
    # For x, the bucket means are [0, null, 2, 4] and the maxima are [0, null, 3, 4].
    expected = [
        (
            "s",
            "x",
            0,
            BASE_TIMESTAMP,
            offset_timestamp(minutes=2),
            [-1.0, 0.0],
            [-1.0, 1 / 6],
            [0.0, 1.0],
        ),
        (
            "s",
            "y",
            0,
            BASE_TIMESTAMP,
            offset_timestamp(minutes=2),
            [-1.0, -1.0],
            [-1.0, -1.0],
            [-1.0, -1.0],
        ),
    ]
    assert_same_rows(actual, expected)
    assert warehouse.table("vibration_model_input").part_names() == {"x", "y"}
    unusable_series = [
        ("s", "z", 4, 0),
        ("t", "x", 1, 1),
        ("t", "y", 1, 0),
        ("t", "z", 1, 0),
    ]
    assert_same_rows(
        warehouse.table("reports/short_vibration_series").read(), unusable_series
    )


def test_error_covariance_ignores_duplicate_and_incomplete_results(spark, tmp_path):
    def make_result(result_id: str, scaler_id: str | None, *outputs: float) -> dict:
        reconstructed = {
            f"out_{feature}": value for feature, value in zip(FEATURES, outputs)
        }
        return (
            {"result_id": result_id, "scaler_id": scaler_id}
            | {f"in_{feature}": 0.0 for feature in FEATURES}
            | reconstructed
        )

    rows = [make_result("a", "s", 1, 6, 0, 0)] * 2 + [
        make_result("b", "s", -3, 2, 0, 0),
        make_result("c", "s", math.nan, 0, 0, 0),
    ]
    rows.append(make_result("d", None, 5, 7, 0, 0))
    actual = results.error_covariance(
        spark, write_tables(tmp_path, reconstructions=rows)
    )
    feature_pair_df = actual.filter(
        f"feature_a = '{FEATURES[0]}' AND feature_b = '{FEATURES[1]}'"
    ).drop("feature_a", "feature_b")
    assert actual.count() == 32
    assert_same_rows(
        feature_pair_df, [("s", 2, 2.0, 4.0, -4.0), (None, 1, 5.0, 7.0, None)]
    )


@pytest.fixture
def scoring_dir(tmp_path) -> str:
    """Write scoring inputs. The model divides by 10 and clips negatives, so the three recent shots have errors 0, 1 and 5."""
    identity_layer = {
        "weights": [[float(row == column) for column in range(4)] for row in range(4)],
        "bias": [0.0] * 4,
    }
    bounds = {"data_min": [0.0] * 4, "data_max": [10.0] * 4}
    registry = [
        {"file_id": "s", "model_name": "scaler_data", "inserted_time": BASE_TIMESTAMP}
        | bounds,
        {
            "file_id": "a",
            "model_name": "autoencoder",
            "inserted_time": BASE_TIMESTAMP,
            "layers": [identity_layer],
        },
        {
            "file_id": "b",
            "model_name": "autoencoder",
            "inserted_time": BASE_TIMESTAMP,
            "layers": [identity_layer, identity_layer],
        },
    ]
    shots = [
        ("cap", 0, "5"),
        ("KV-9000a", 0, "-10"),
        ("cap", -1800, "-50"),
        ("cap", -1801, "-90"),
    ]
    documents = [
        dict.fromkeys(FEATURES, "0")
        | {
            "idx": " 7",
            "additional_info_1": product,
            "time_stamp": offset_timestamp(seconds=seconds),
            FEATURES[0]: value,
        }
        for product, seconds, value in shots
    ]
    return write_tables(
        tmp_path, shot_changes=feed(*documents), model_registry=registry
    )


def test_scores_use_full_30_minute_window_and_keep_first_message_per_timestamp(
    spark, scoring_dir
):
    # The errors differ from their mean by 2, 1 and 3, and the deviations are proportional to those distances.
    expected = [
        (BASE_TIMESTAMP, 0, 0.0, 0.0, 0.5, 0.1, False),
        (offset_timestamp(minutes=-30), 2, 1.25, math.sqrt(1.5), 1.0, 0.1, True),
    ]
    assert_same_rows(scoring.score_main_product(spark, scoring_dir), expected)


def test_logs_scaled_and_reconstructed_features_for_main_product(spark, scoring_dir):
    expected = [
        (
            "b-1",
            7,
            BASE_TIMESTAMP,
            BASE_TIMESTAMP + timedelta(minutes=15),
            "s",
            -1.0,
            *[0.0] * 7,
        )
    ]
    assert_same_rows(scoring.log_reconstructions(spark, scoring_dir), expected)
