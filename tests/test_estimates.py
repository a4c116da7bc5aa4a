"""Check approximate jobs against their error bounds and significance tests against numerical integration."""

import math

import numpy as np
import pandas as pd
import pytest

from shotwise.functions.distributions import student_tails
from shotwise.functions.frames import create_local_df
from shotwise.operators.significance import pearson_tests
from shotwise.plans import defects, defects_sql, sensors
from shotwise.schema import BASE_SENSORS, SENSORS
from tests.support import assert_same_rows, load, run_sql, settings


def group_readings(data_dir, group_column, columns) -> dict:
    shots = load(data_dir, "shots").assign(
        product=lambda pdf: pdf.additional_info_1.str.strip()
    )
    readings = {
        (None if pd.isna(name) else name, sensor): group_pdf[sensor][
            np.isfinite(group_pdf[sensor])
        ].to_numpy()
        for name, group_pdf in shots.groupby(
            group_column, dropna=group_column == "product"
        )
        for sensor in columns
    }
    return {group: values for group, values in readings.items() if len(values)}


def is_near_quantile(values, estimate, probability) -> bool:
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    n = len(values)
    return (
        n_below < n_at_or_below
        and n_below <= (probability + 0.001) * n + 1
        and n_at_or_below >= (probability - 0.001) * n - 1
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_sensor_quantiles(spark, data_dir):
    readings = group_readings(data_dir, "machine_name", SENSORS)
    actual = sensors.approx_sensor_quantiles(spark, data_dir).collect()
    assert len(actual) == 7 * len(readings)
    for row in actual:
        values = readings[row.machine_name, row.sensor]
        assert row.n_values == len(values) and is_near_quantile(
            values, row.estimate, row.per_mille / 1000
        )


def test_approx_trim_fences(spark, data_dir):
    readings = group_readings(data_dir, "product", BASE_SENSORS)
    actual = sensors.approx_trim_fences(spark, data_dir).collect()
    assert len(actual) == len(readings)
    for row in actual:
        values = readings[row.product, row.sensor]
        margin = 1.5 * (row.q_high - row.q_low)
        assert is_near_quantile(values, row.q_low, 0.025) and is_near_quantile(
            values, row.q_high, 0.975
        )
        assert (row.n_values, row.low_fence, row.high_fence) == (
            len(values),
            row.q_low - margin,
            row.q_high + margin,
        )
        assert (
            row.n_outside
            == (
                (values < row.low_fence - 1e-9) | (values > row.high_fence + 1e-9)
            ).sum()
        )


def test_quantiles_and_fences_when_input_exceeds_sketch_size(spark, tmp_path):
    values = np.random.default_rng(12).lognormal(size=400_000)
    shots = {
        "idx": range(len(values)),
        "additional_info_1": ["cap"] * len(values),
        "cycle_time": values,
    }
    pd.DataFrame(shots).to_parquet(tmp_path / "shots.parquet", row_group_size=50_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        quantiles = sensors.approx_sensor_quantiles(spark, str(tmp_path)).collect()
        (fences,) = sensors.approx_trim_fences(spark, str(tmp_path)).collect()
    estimates = [(row.estimate, row.per_mille / 1000) for row in quantiles]
    estimates += [(fences.q_low, 0.025), (fences.q_high, 0.975)]
    assert len(estimates) == 9 and all(
        is_near_quantile(values, *estimate) for estimate in estimates
    )
    assert fences.n_outside == (values > fences.high_fence).sum() > 0


def integrate_t_distribution_tails(t_value: float, dof: int) -> float:
    angles = np.linspace(
        math.atan(abs(t_value) / math.sqrt(dof)), math.pi / 2, 2_000_001
    )
    normalization = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return float(normalization * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


@pytest.mark.parametrize("degrees", [1, 2, 7, 1000, 199_000, 300_000])
@pytest.mark.parametrize("t_value", [0.0, 0.01, -1.7, 1.75, 6.5])
def test_student_tails(t_value, degrees):
    assert student_tails(t_value, degrees) == pytest.approx(
        integrate_t_distribution_tails(t_value, degrees), rel=1e-6, abs=0
    )


def test_defect_pearson_tests(spark, data_dir):
    ledger = (
        run_sql(defects_sql.DEFECT_LEDGER, data_dir)
        .to_pandas()
        .dropna(subset="defect_rate")
    )
    expected = []
    for column in (
        "crack",
        "shrinkage",
        "first_run",
        "bubble",
        "temperature",
        "humidity",
    ):
        r = float(ledger[column].corr(ledger.defect_rate))
        t_value = r * math.sqrt((len(ledger) - 2) / (1 - r * r))
        expected.append(
            (
                column,
                len(ledger),
                r,
                t_value,
                integrate_t_distribution_tails(t_value, len(ledger) - 2),
            )
        )
    assert_same_rows(defects.defect_pearson_tests(spark, data_dir), expected)


def test_pearson_tests_handle_perfect_correlation_constants_and_insufficient_data(
    spark,
):
    rows = [
        (0.1, -0.3, 0.7, 1.0, None),
        (0.2, -0.6, 0.7, 2.0, None),
        (0.7, -2.1, 0.7, None, None),
    ]
    df = create_local_df(
        spark,
        rows,
        "rate double, perfect double, constant double, scarce double, absent double",
    )
    expected = [
        ("perfect", 3, -1.0, None, 0.0),
        ("constant", 3, None, None, None),
        ("scarce", 2, 1.0, None, None),
        ("absent", 0, None, None, None),
    ]
    assert_same_rows(pearson_tests(df, "rate", df.columns[1:]), expected)
