"""Tests for model maintenance jobs that consume the output of upstream jobs."""

from datetime import date

import numpy as np
import pytest

from shotwise.functions.frames import create_local_df
from shotwise.models.autoencoder import Autoencoder
from shotwise.models.registry import ModelRegistry
from shotwise.plans import upkeep
from shotwise.schema import FEATURES, SHOT_COLUMNS, TABLE_SCHEMAS
from shotwise.sinks.warehouse import Warehouse
from tests.support import (
    BASE_TIMESTAMP,
    offset_timestamp,
    assert_same_rows,
    feed,
    load,
    to_sorted_pandas,
    write_tables,
)
from tests.test_recovery import stopped_while_writing


def make_main_shots(count: int) -> list[dict]:
    readings = np.random.default_rng(11).uniform(1, 2, (count, len(FEATURES))).tolist()
    return [
        dict.fromkeys(SHOT_COLUMNS, "1")
        | {
            "idx": str(idx),
            "additional_info_1": "KV-9000a",
            "time_stamp": offset_timestamp(minutes=idx),
        }
        | dict(zip(FEATURES, map(str, row)))
        for idx, row in enumerate(readings)
    ]


def test_weekly_metrics_count_shots_with_any_outlier_label_as_outliers(spark):
    def make_reconstruction(idx, day, error):
        return (
            "id",
            idx,
            offset_timestamp(days=day),
            BASE_TIMESTAMP,
            "scaler",
            *[0.0] * 4,
            *[error] * 4,
        )

    # BASE_TIMESTAMP is a Saturday.
    reconstructions = [
        make_reconstruction(1, 0, 0.5),
        make_reconstruction(1, 1, 0.0),
        make_reconstruction(2, 1, 0.5),
        make_reconstruction(2, 0, 0.0),
        make_reconstruction(2, 0, 0.0),
    ]
    reconstructions += [
        make_reconstruction(None, 2, 0.5),
        make_reconstruction(3, 2, 0.5),
        make_reconstruction(2, 8, 0.0),
    ]
    labels = [("1", 0), (" +01", 1), ("2", 0), ("3.0", 1), ("x", 1)]
    metrics_df = upkeep.compute_weekly_detector_metrics(
        create_local_df(spark, reconstructions, TABLE_SCHEMAS["reconstructions"]),
        create_local_df(spark, labels, "idx string, class_label int"),
    )
    expected = [
        (date(2024, 3, 4), 5, 0, 1, 1, 1, 2, 0.5, 0.5, 3**-0.5),
        (date(2024, 3, 11), 3, 2, 0, 0, 0, 1, None, None, None),
    ]
    assert_same_rows(metrics_df, expected)


def test_audit_labels_short_runs_as_normal(spark, tiny_dir, tmp_path):
    registry_rows = load(tiny_dir, "model_registry").to_dict("records")
    data_dir = write_tables(
        tmp_path,
        shot_changes=feed(*make_main_shots(9) * 2),
        model_registry=registry_rows,
    )
    (week,) = upkeep.audit_scoring_model(spark, data_dir).collect()
    assert (week.week_start, week.n_results, week.n_unlabelled, week.fp + week.tn) == (
        date(2024, 3, 4),
        18,
        0,
        18,
    )


@pytest.mark.parametrize("is_deployed", [True, False])
def test_refresh_improves_model_and_registers_it_once(
    spark, sample_dir, tmp_path, is_deployed
):
    data_dir = (
        sample_dir
        if is_deployed
        else write_tables(tmp_path, shot_changes=feed(*make_main_shots(90)))
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    registry = ModelRegistry(warehouse, data_dir)
    old_model = Autoencoder.load(registry)
    with stopped_while_writing("reports/refresh_quality"):
        upkeep.refresh_scoring_model(spark, data_dir, out_dir=warehouse.root)
    result = to_sorted_pandas(
        upkeep.refresh_scoring_model(spark, data_dir, out_dir=warehouse.root), "idx"
    )

    training = result[result.subset == "train"]
    new_model = Autoencoder.load(registry)
    values = training[list(FEATURES)].to_numpy()
    assert len(result) == warehouse.table("labeled_shots").read().count()
    assert (
        len(training) == 4 * ((result.class_label == 0).sum() // 5)
        and not training.class_label.any()
    )
    assert (new_model.scaler.lows, new_model.scaler.highs) == (
        values.min(axis=0).tolist(),
        values.max(axis=0).tolist(),
    )
    scaled = (values - values.min(axis=0)) / np.ptp(values, axis=0)
    np.testing.assert_allclose(
        training.loss_after, np.abs(new_model.network(scaled) - scaled).mean(axis=1)
    )
    assert training.loss_after.mean() < np.abs(scaled - scaled.mean(axis=0)).mean()
    assert list(result.anomaly) == list(result.loss_after > 0.1)
    assert registry.versions().count() == len(load(data_dir, "model_registry")) + 2
    if is_deployed:
        np.testing.assert_allclose(
            training.loss_before,
            np.abs(old_model.network(scaled) - scaled).mean(axis=1),
        )
        assert (
            training.loss_after.mean() < training.loss_before.mean()
            and new_model.network.sizes == old_model.network.sizes
        )
    else:
        assert result.loss_before.isna().all()
