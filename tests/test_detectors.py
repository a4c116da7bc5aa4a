"""Tests for the one-class detector, the autoencoder and pairwise deviation scoring."""

import numpy as np
import pandas as pd
import pytest

from shotwise.models.autoencoder import fit_autoencoder
from shotwise.operators.deviation import (
    pairwise_deviations,
    with_anomaly_scores,
    with_estimated_deviation,
)
from shotwise.operators.kernels import materialize_shards
from shotwise.plans import quality_sql, results, scoring
from shotwise.schema import FEATURES, ONE_CLASS_FEATURES
from shotwise.sinks.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    offset_timestamp,
    assert_same_rows,
    feed,
    load,
    to_sorted_pandas,
    run_sql,
    settings,
    serialize_change_event,
    write_tables,
)

ERROR_COLUMNS = list("abcd")


def check_flags(inputs: pd.DataFrame, flags: np.ndarray):
    similarity = brute_force.mean_rbf_kernel(
        inputs[list(ONE_CLASS_FEATURES)].to_numpy()
    )
    n_ties = np.isclose(similarity, similarity[~flags].min(), rtol=0, atol=1e-12).sum()
    assert 0.03 * len(flags) - 2 - n_ties <= flags.sum() <= 0.05 * len(flags) + 2
    assert similarity[flags].max(initial=0) < similarity[~flags].min() + 1e-7


def test_score_other_products(spark, sample_dir, tmp_path):
    shots = (
        run_sql(quality_sql.DECODED_SHOTS, sample_dir)
        .to_pandas()
        .sort_values("msg_offset")
    )
    batch = shots[
        shots.time_stamp >= shots.time_stamp.max() - pd.Timedelta(minutes=30)
    ].dropna(subset=list(ONE_CLASS_FEATURES))
    for _ in range(2):
        actual = to_sorted_pandas(
            scoring.score_other_products(spark, sample_dir, out_dir=str(tmp_path)),
            "msg_offset",
        )
    assert list(actual.msg_offset) == list(batch.msg_offset)
    assert list(actual.is_stored) == list(~batch.time_stamp.duplicated())
    check_flags(batch, actual.anomaly.to_numpy())
    assert (
        Warehouse(spark, str(tmp_path)).table(scoring.OTHER_RESULTS).read().count()
        == actual.is_stored.sum()
    )


@pytest.mark.parametrize(
    "last_message",
    [
        serialize_change_event({"time_stamp": "0001-01-01 00:00:00"}),
        serialize_change_event({"time_stamp": offset_timestamp(days=-3)}),
        "not JSON",
    ],
)
def test_scoring_includes_recent_shots_sent_early_or_with_unicode_escapes(
    spark, tmp_path, last_message
):
    readings = dict.fromkeys(ONE_CLASS_FEATURES, "1")
    messages = feed(
        *(
            readings | {"time_stamp": offset_timestamp(minutes=minutes)}
            for minutes in (0, -30, -31, -10)
        )
    )
    messages[3]["msg_value"] = messages[3]["msg_value"].replace("2024", "\\u0032024")
    messages.append(
        {
            "msg_offset": 9,
            "msg_time": offset_timestamp(days=1),
            "msg_value": last_message,
        }
    )
    flags_df = scoring.score_other_products(
        spark, write_tables(tmp_path, shot_changes=messages)
    )
    assert list(to_sorted_pandas(flags_df, "msg_offset").msg_offset) == [0, 1, 3]


def test_sharded_training_is_independent_of_arrow_batch_size_and_partitioning(spark):
    values = np.random.default_rng(3).normal(size=(9000, 4))
    shots_df = spark.createDataFrame(
        pd.DataFrame(values, columns=FEATURES).assign(idx=range(len(values)))
    )
    assert materialize_shards(shots_df, "idx", 1).rdd.getNumPartitions() == 3
    assert (
        materialize_shards(spark.range(100_000), "id", 1).rdd.getNumPartitions() == 16
    )
    losses = []
    for batch_size, n_partitions in ((10_000, 1), (700, 5)):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            losses.append(
                fit_autoencoder(shots_df.repartition(n_partitions), epochs=2, seed=1)[1]
            )
    np.testing.assert_allclose(*losses, rtol=1e-6)


def make_error_batches() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(4)
    baseline = np.abs(rng.normal(0, 0.05, (400, 4)))
    return {
        "usual": baseline,
        "one_huge": np.vstack([baseline, [[900, 0, 0.1, 3]]]),
        "several_huge": np.vstack([baseline, rng.uniform(0, 40, (3, 4)) ** 2]),
        "flat": np.column_stack([baseline[:, :2], baseline[:, 0], np.full(400, 0.3)]),
        "copies": np.vstack([baseline[:100], np.tile(baseline[0], (200, 1))]),
        "equal": np.full((60, 4), 0.1),
        "two_kinds": np.tile(baseline[:2], (30, 1)),
        "pair": baseline[:2],
        "single": baseline[:1],
    }


def test_pairwise_deviations_are_exact_for_batches_of_any_size(spark, limits):
    errors_pdf = pd.concat(
        pd.DataFrame(errors, columns=ERROR_COLUMNS).assign(name=name)
        for name, errors in make_error_batches().items()
    )
    deviations_df = pairwise_deviations(
        spark.createDataFrame(errors_pdf.assign(id=range(len(errors_pdf)))),
        ["name"],
        ERROR_COLUMNS,
    )
    actual = to_sorted_pandas(with_anomaly_scores(deviations_df, ["name"]), "id")
    for name, errors in make_error_batches().items():
        np.testing.assert_allclose(
            actual.deviation[actual.name == name],
            brute_force.mean_pairwise_deviations(errors),
            1e-9,
            1e-30,
        )
    constant_deviation_pdf = actual[
        actual.name.isin(["equal", "two_kinds", "pair", "single"])
    ]
    assert (
        not constant_deviation_pdf.score_standard.any()
        and not constant_deviation_pdf.score_minmax.any()
    )


@pytest.mark.parametrize("name", make_error_batches())
def test_estimated_deviations_are_within_tolerance_even_with_outliers(spark, name):
    errors = make_error_batches()[name]
    errors_pdf = pd.DataFrame(errors, columns=ERROR_COLUMNS).assign(
        id=range(len(errors))
    )
    actual = to_sorted_pandas(
        with_estimated_deviation(spark.createDataFrame(errors_pdf), ERROR_COLUMNS), "id"
    )
    np.testing.assert_allclose(
        actual.deviation,
        brute_force.mean_pairwise_deviations(errors),
        rtol=0.02,
        atol=1e-30,
    )
    assert (
        errors_pdf.assign(found=actual.deviation)
        .groupby(ERROR_COLUMNS)
        .found.nunique()
        .max()
        == 1
    )


def test_approx_deviation_scores(spark, sample_dir):
    reconstructions = (
        load(sample_dir, "reconstructions")
        .drop_duplicates("result_id")
        .sort_values("result_id")
    )
    errors = np.abs(
        reconstructions.filter(like="out_").to_numpy()
        - reconstructions.filter(regex="^in_").to_numpy()
    )
    is_complete = np.isfinite(errors).all(axis=1)
    estimates_df = results.approx_deviation_scores(spark, sample_dir)
    actual = to_sorted_pandas(estimates_df, "result_id")
    assert list(actual.result_id) == list(reconstructions.result_id[is_complete])
    np.testing.assert_allclose(
        actual.deviation,
        brute_force.mean_pairwise_deviations(errors[is_complete]),
        rtol=0.02,
    )
    assert_same_rows(results.approx_deviation_scores(spark, sample_dir), estimates_df)
