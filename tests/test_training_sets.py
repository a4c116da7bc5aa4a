"""Tests for shuffling, train/test splits, outlier augmentation and adversarial models."""

import math

import numpy as np
import pandas as pd
import pytest

from shotwise.models.adversarial import WINDOW_NETWORKS
from shotwise.models.network import Network
from shotwise.models.registry import ModelRegistry
from shotwise.operators.splits import shuffled, split_by_class, split_for_novelty
from shotwise.plans import sequences, training_sets
from shotwise.schema import BASE_SENSORS, SENSORS
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import read_table
from shotwise.sources.timed_shots import TimestampedShotStore
from tests import brute_force
from tests.support import (
    offset_timestamp,
    assert_same_rows,
    feed,
    make_labelled_shots,
    load,
    to_sorted_pandas,
    collect_sorted_rows,
    write_tables,
)

SENSOR_COLUMNS = list(BASE_SENSORS)


def test_seeded_shuffle_is_a_permutation_uncorrelated_with_idx_and_class(
    spark, sample_dir
):
    result = to_sorted_pandas(training_sets.seeded_shuffle(spark, sample_dir), "idx")
    assert sorted(result.shuffle_position) == list(
        range(len(load(sample_dir, "labeled_shots")))
    )
    assert (
        result.rank().corr().shuffle_position[["idx", "class_label"]].abs()
        < 5 / np.sqrt(len(result))
    ).all()


@pytest.mark.parametrize("draw", [shuffled, split_by_class, split_for_novelty])
def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark, tiny_dir, draw):
    shots_df = read_table(spark, tiny_dir, "labeled_shots").select("idx", "class_label")
    assert_same_rows(
        draw(shots_df.repartition(7).sortWithinPartitions("idx", ascending=False)),
        draw(shots_df),
    )
    assert collect_sorted_rows(draw(shots_df, seed=43)) != collect_sorted_rows(
        draw(shots_df)
    )


def is_unbiased_by_idx(shots: pd.DataFrame) -> bool:
    test_positions = np.flatnonzero(shots.subset == "test") / len(shots)
    return abs(test_positions.mean() - 0.5) <= 1.5 / np.sqrt(len(test_positions))


def test_stratified_split(spark, sample_dir):
    for _, group in to_sorted_pandas(
        training_sets.stratified_split(spark, sample_dir), "idx"
    ).groupby("class_label"):
        assert (group.subset == "train").sum() == 7 * len(
            group
        ) // 10 and is_unbiased_by_idx(group)


@pytest.mark.parametrize("size", [50_000, 1000])
def test_split_normal_train_test(spark, sample_dir, size):
    result = to_sorted_pandas(
        training_sets.split_normal_train_test(spark, sample_dir, size=size), "idx"
    )
    normal = result[result.class_label == 0]
    assert (normal.subset == "train").sum() == (
        size if len(normal) >= size else 4 * (len(normal) // 5)
    )
    assert set(result.subset[result.class_label == 1]) == {
        "test"
    } and is_unbiased_by_idx(normal)


def has_similar_distribution(synthetic: pd.DataFrame, real: pd.DataFrame) -> bool:
    synthetic = synthetic[SENSOR_COLUMNS]
    real = real[SENSOR_COLUMNS]
    has_similar_means = ((synthetic.mean() - real.mean()).abs() <= real.std() / 2).all()
    return has_similar_means and (synthetic.std() / real.std()).between(0.5, 1.5).all()


def test_augment_outliers(spark, sample_dir):
    shots = load(sample_dir, "labeled_shots").sort_values("idx")
    augmented_df = training_sets.augment_outliers(spark, sample_dir)
    result = to_sorted_pandas(augmented_df, "idx")
    real = result[~result.synthetic]
    synthetic = result[result.synthetic]
    np.testing.assert_array_equal(
        real[["idx", *SENSOR_COLUMNS]],
        shots[shots.class_label == 0][["idx", *SENSOR_COLUMNS]],
    )
    assert (
        len(synthetic) == len(shots)
        and synthetic.idx.isna().all()
        and (synthetic.class_label == 1).all()
    )
    assert (
        has_similar_distribution(synthetic, shots[shots.class_label == 1])
        and synthetic.merge(shots, on=SENSOR_COLUMNS).empty
    )
    assert collect_sorted_rows(
        training_sets.augment_outliers(spark, sample_dir)
    ) == collect_sorted_rows(augmented_df)


@pytest.mark.parametrize(("labels", "n_synthetic"), [([0, 0, 0], 0), ([0, 1, 0], 3)])
def test_augmentation_with_zero_or_one_outlier(spark, tmp_path, labels, n_synthetic):
    data_dir = write_tables(
        tmp_path, labeled_shots=make_labelled_shots(np.eye(3, 11), labels)
    )
    result = to_sorted_pandas(training_sets.augment_outliers(spark, data_dir), "idx")
    assert result.synthetic.sum() == n_synthetic and np.isfinite(
        result[SENSOR_COLUMNS]
    ).all(axis=None)


def test_augmentation_variance(spark, sample_dir):
    shots = load(sample_dir, "labeled_shots")
    result = to_sorted_pandas(
        training_sets.augmentation_variance(spark, sample_dir), "component"
    ).set_index("population")
    variances = (
        np.linalg.svd(
            brute_force.zscores(shots[shots.class_label == 1][SENSOR_COLUMNS]),
            compute_uv=False,
        )
        ** 2
    )
    np.testing.assert_allclose(
        result.variance_ratio["outlier"], (variances / variances.sum())[:3], atol=0.0005
    )
    np.testing.assert_allclose(
        result.variance_ratio["synthetic"], result.variance_ratio["outlier"], atol=0.05
    )


def test_conditional_gan_learns_both_class_distributions(spark, sample_dir, tmp_path):
    shots = load(sample_dir, "labeled_shots")
    warehouse = Warehouse(spark, str(tmp_path))
    synthetic = to_sorted_pandas(
        training_sets.train_conditional_gan(spark, sample_dir, out_dir=warehouse.root),
        "sample_id",
    )
    for label in (0, 1):
        assert has_similar_distribution(
            synthetic[synthetic.class_label == label], shots[shots.class_label == label]
        ), label
    assert (
        ModelRegistry(warehouse, sample_dir)
        .newest(training_sets.SHOT_GENERATOR)[training_sets.SHOT_GENERATOR]
        .layers
    )


def numeric_gradient(loss_fn, values: np.ndarray) -> np.ndarray:
    steps = 1e-6 * np.eye(values.size).reshape(-1, *values.shape)
    return np.reshape(
        [(loss_fn(values + step) - loss_fn(values - step)) / 2e-6 for step in steps],
        values.shape,
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = [3, 6, 5, 1]
    network = Network.random(sizes, rng)
    inputs = rng.normal(size=(7, 3))
    network.parameters += 0.05
    param_grad, input_grad = network.backward(network.trace(inputs), np.ones((7, 1)))
    initial_params = network.parameters
    np.testing.assert_allclose(
        param_grad,
        numeric_gradient(
            lambda params: Network(sizes, params)(inputs).sum(), initial_params
        ),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        input_grad, numeric_gradient(lambda x: network(x).sum(), inputs), atol=1e-6
    )
    penalty_grad = numeric_gradient(
        lambda params: Network(sizes, params).steepness_penalty(inputs, 1)[0],
        initial_params,
    )
    np.testing.assert_allclose(
        network.steepness_penalty(inputs, 1)[1], penalty_grad, atol=1e-6
    )


def test_window_gan_detects_injected_anomaly(spark, tmp_path):
    values = np.clip(np.sin(np.arange(1500) / 8), -0.9, 0.9)
    values[900:930] = np.random.default_rng(6).choice([-0.9, 0.9], 30)
    documents = [
        {"machine_name": "m", "time_stamp": offset_timestamp(minutes=minute)}
        | dict.fromkeys(SENSORS, str(value))
        for minute, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path / "in", shot_changes=feed(*documents))
    out_dir = str(tmp_path / "out")
    losses = to_sorted_pandas(
        sequences.train_window_gan(spark, data_dir, out_dir=out_dir, epochs=4), "epoch"
    )
    assert (
        list(losses.epoch) == [1, 2, 3, 4]
        and losses.reconstruction_mse.iloc[-1] < 0.2 * values.var()
    )
    (anomaly,) = sequences.detect_window_anomalies(
        spark, data_dir, out_dir=out_dir
    ).collect()
    assert (
        offset_timestamp(minutes=885)
        <= anomaly.start_time
        <= offset_timestamp(minutes=905)
    )
    assert (
        offset_timestamp(minutes=925)
        <= anomaly.end_time
        <= offset_timestamp(minutes=945)
    )
    version_counts_df = (
        ModelRegistry(Warehouse(spark, out_dir), data_dir)
        .versions()
        .groupBy("model_name")
        .count()
    )
    assert_same_rows(version_counts_df, [(name, 4) for name in WINDOW_NETWORKS])

    historical_documents = [
        {"machine_name": "m", "time_stamp": offset_timestamp(days=-90, minutes=minute)}
        | dict.fromkeys(SENSORS, str(minute % 50))
        for minute in range(900)
    ]
    write_tables(tmp_path / "in", shot_changes=feed(*documents, *historical_documents))
    rerun_df = sequences.detect_window_anomalies(
        spark, data_dir, out_dir=out_dir, since=offset_timestamp(minutes=800)
    )
    assert_same_rows(rerun_df, [anomaly])
    shot_store = TimestampedShotStore(Warehouse(spark, out_dir), data_dir)
    recent_shots_df, all_shots_df = (
        shot_store.since(offset_timestamp(days=-days)) for days in (1, 100)
    )
    assert all_shots_df.count() == 2400 and set(recent_shots_df.inputFiles()) < set(
        all_shots_df.inputFiles()
    )


def test_each_press_is_scored_with_latest_model_per_sensor(spark, tmp_path):
    # This model reconstructs each window from its mean.
    model = {
        "sensor": "max_screw_rpm",
        "inserted_time": offset_timestamp(),
        "value_min": 100.0,
        "value_max": 120.0,
        "encoder": [{"weights": [[0.01]] * 100, "bias": [0.0]}],
        "generator": [{"weights": [[1.0] * 100], "bias": [0.0] * 100}],
    }
    models = [
        model | {"model_id": "a", "threshold": 9.0},
        model | {"model_id": "b", "threshold": 0.75},
    ]
    documents = [
        {
            "Machine_Name": press,
            "TimeStamp": offset_timestamp(minutes=minute),
            "Max_Screw_RPM": str(110 + rpm_spike * (200 <= minute < 220)),
        }
        for press, rpm_spike in {"calm": 0, "jumpy": 10}.items()
        for minute in range(400)
    ]
    data_dir = write_tables(
        tmp_path, press_changes=feed(*documents, documents[0]), sequence_models=models
    )
    expected = (
        "jumpy",
        "max_screw_rpm",
        "b",
        0,
        offset_timestamp(minutes=200),
        offset_timestamp(minutes=219),
        20,
        1 - math.tanh(0.2),
        0.75,
    )
    assert_same_rows(sequences.detect_press_disturbances(spark, data_dir), [expected])
