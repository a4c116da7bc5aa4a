"""Replicate logged scoring results and evaluate detector performance.

The jobs read the log and labels from ``out_dir`` if upstream jobs have written them, falling back to the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline_outer

from shotwise.functions.cells import all_finite, finite_or_null
from shotwise.functions.frames import null_safe_join, create_local_df
from shotwise.functions.times import timestamp_literal, get_max_timestamp
from shotwise.models.autoencoder import (
    ERROR_COLUMNS,
    SCALER_NAME,
    absolute_errors,
    is_anomaly,
    mean_error,
)
from shotwise.models.registry import ModelRegistry, latest_versions
from shotwise.operators.deviation import (
    pairwise_deviations,
    with_anomaly_scores,
    with_estimated_deviation,
)
from shotwise.operators.merging import first_per_key
from shotwise.operators.metrics import flag_quality, histogram, roc_auc
from shotwise.operators.skew import join_lookup
from shotwise.schema import FEATURES
from shotwise.session import materialize
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.handover import load_labelled_shots, load_reconstruction_log


def _load_reconstruction_errors(
    warehouse: Warehouse, data_dir: str, *columns: str
) -> DataFrame:
    """Return ``result_id``, ``columns``, ``ERROR_COLUMNS`` and ``loss_mae`` for distinct results with finite values."""
    results = load_reconstruction_log(warehouse, data_dir)
    valid_results = results.filter(
        all_finite(f"{prefix}_{name}" for prefix in ("in", "out") for name in FEATURES)
    )
    return (
        valid_results.select("result_id", *columns, *absolute_errors())
        .distinct()
        .select("*", mean_error())
    )


def _build_result_snapshots(results: DataFrame) -> list[DataFrame]:
    """Return snapshots of the results before and after the latest scoring run."""
    return [
        results.filter(
            col("scored_at")
            < timestamp_literal(get_max_timestamp(results, "scored_at"))
        ),
        results,
    ]


def replicate(results: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally replicate new results to the plant's table, and return that table.

    The target has no result IDs, so a source-side outbox tracks which results have been sent.
    Historical results are compared by ID only, and full rows are transferred only for new IDs.
    """
    outbox = warehouse.table("result_outbox")
    target = warehouse.table("plant_reconstructions")
    if outbox.exists():
        new_ids = results.select("result_id").join(outbox.read(), "result_id", "anti")
        results = join_lookup(results, new_ids.distinct(), ["result_id"], "semi")
    outbox.append(results.distinct())
    outbox.forward_to(target, without=["result_id"])
    return target.read()


def replicate_results(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Replicate each result to the plant once, without its ID: earlier scoring runs first, then the latest."""
    warehouse = Warehouse(spark, out_dir)
    previous_snapshot, current_snapshot = _build_result_snapshots(
        load_reconstruction_log(warehouse, data_dir)
    )
    replicate(previous_snapshot, warehouse)
    return replicate(current_snapshot, warehouse)


def insert_new_results(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Insert overlapping result batches into a table keyed by shot timestamp, keeping existing rows on conflict."""
    warehouse = Warehouse(spark, out_dir)
    results = load_reconstruction_log(warehouse, data_dir).select(
        "time_stamp", "result_id", "idx", "scored_at"
    )
    target = warehouse.table("results_by_time")
    load_stats = []
    for batch_no, batch in enumerate(_build_result_snapshots(results), 1):
        deduplicated = first_per_key(batch, ["time_stamp"], ["scored_at", "result_id"])
        n_inserted = target.insert_absent(deduplicated, ["time_stamp"]).count()
        load_stats.append((batch_no, n_inserted, batch.count() - n_inserted))
    warehouse.report(
        "result_loads",
        create_local_df(
            spark, load_stats, "load int, n_inserted bigint, n_rejected bigint"
        ),
    )
    return target.read()


def latest_model_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the latest registered version of each model."""
    return latest_versions(
        ModelRegistry(Warehouse(spark, out_dir), data_dir).versions()
    )


def unscale_reconstructions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Inverse-transform logged model outputs to seconds and millimetres, using each result's scaler version."""
    warehouse = Warehouse(spark, out_dir)
    versions = ModelRegistry(warehouse, data_dir).versions()
    scalers = versions.filter(col("model_name") == SCALER_NAME).selectExpr(
        "file_id AS scaler_id", "data_min", "data_max"
    )
    outputs = load_reconstruction_log(warehouse, data_dir).select(
        "result_id",
        "idx",
        "scaler_id",
        *(finite_or_null(f"out_{name}").alias(name) for name in FEATURES),
    )
    unscale_exprs = (
        f"{name} * nvl(nullif(data_max[{index}] - data_min[{index}], 0), 1) + data_min[{index}] AS {name}"
        for index, name in enumerate(FEATURES)
    )
    return join_lookup(outputs.distinct(), scalers, ["scaler_id"], "left").selectExpr(
        "result_id", "idx", "scaler_id", *unscale_exprs
    )


def error_covariance(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the means and sample covariances of the absolute errors for each scaler version."""
    pair_exprs = (
        f"struct('{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_results, avg(error_{a}) AS mean_a, "
        f"avg(error_{b}) AS mean_b, covar_samp(error_{min(a, b)}, error_{max(a, b)}) AS covariance)"
        for a in FEATURES
        for b in FEATURES
    )
    matrices = (
        _load_reconstruction_errors(Warehouse(spark, out_dir), data_dir, "scaler_id")
        .groupBy("scaler_id")
        .agg(expr(f"array({', '.join(pair_exprs)}) AS pairs"))
    )
    return matrices.select("scaler_id", inline_outer("pairs"))


def detector_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the logged results' anomaly flags against the labels, treating unlabelled shots as normal."""
    warehouse = Warehouse(spark, out_dir)
    outliers = (
        load_labelled_shots(warehouse, data_dir)
        .filter("class_label = 1")
        .select("idx", "class_label")
    )
    results = join_lookup(
        _load_reconstruction_errors(warehouse, data_dir, "idx"),
        outliers,
        ["idx"],
        "left",
    ).fillna(0, "class_label")
    return flag_quality(results, is_anomaly())


def loss_roc_auc(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the ROC AUC of the loss per machine and overall. The overall row has a null ``machine_name``."""
    warehouse = Warehouse(spark, out_dir)
    labels = load_labelled_shots(warehouse, data_dir).select(
        "idx", "machine_name", "class_label"
    )
    results = join_lookup(
        _load_reconstruction_errors(warehouse, data_dir, "idx"), labels, ["idx"]
    ).selectExpr(
        "explode(array(machine_name, NULL)) AS machine_name",
        "class_label",
        "round(loss_mae, 9) AS loss",
    )
    overall = create_local_df(spark, [(None,)], "machine_name string")
    report = null_safe_join(
        roc_auc(results, "loss", ["machine_name"]), overall, ["machine_name"], "full"
    )
    return report.fillna(0, ["n_outliers", "n_normal"])


def loss_histogram(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, bins: int = 20
) -> DataFrame:
    """Compute a histogram of the loss on normal shots, to help choose the anomaly threshold."""
    warehouse = Warehouse(spark, out_dir)
    normal_ids = (
        load_labelled_shots(warehouse, data_dir).filter("class_label = 0").select("idx")
    )
    losses = materialize(
        join_lookup(
            _load_reconstruction_errors(warehouse, data_dir, "idx"),
            normal_ids,
            ["idx"],
            "semi",
        ).select("loss_mae")
    )
    return histogram(losses, "loss_mae", bins).withColumnRenamed("n_rows", "n_results")


def batch_deviation_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Recompute each result's exact pairwise deviation and anomaly scores within its own scoring run."""
    errors = _load_reconstruction_errors(
        Warehouse(spark, out_dir), data_dir, "scored_at"
    )
    results = materialize(
        errors.selectExpr("result_id AS id", "scored_at", *ERROR_COLUMNS)
    )
    scores = with_anomaly_scores(
        pairwise_deviations(results, ["scored_at"], ERROR_COLUMNS), ["scored_at"]
    )
    return scores.selectExpr(
        "id AS result_id", "scored_at", "deviation", "score_standard", "score_minmax"
    )


def approx_deviation_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate each result's pairwise deviation against the full history in linear time."""
    errors = _load_reconstruction_errors(
        Warehouse(spark, out_dir), data_dir, "time_stamp"
    )
    return with_estimated_deviation(errors.drop("loss_mae"), ERROR_COLUMNS)
