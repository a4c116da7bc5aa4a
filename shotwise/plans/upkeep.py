"""Maintenance jobs for the deployed autoencoder: evaluation against fresh labels and fine-tuning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from shotwise.functions.cells import parse_integer
from shotwise.functions.frames import create_local_df
from shotwise.models.autoencoder import (
    ERROR_COLUMNS,
    NETWORK_NAME,
    Autoencoder,
    absolute_errors,
    is_anomaly,
    mean_error,
    load_network,
    fine_tune_autoencoder,
)
from shotwise.models.registry import ModelRegistry
from shotwise.operators.metrics import flag_quality
from shotwise.operators.skew import join_lookup
from shotwise.operators.splits import SEED, split_for_novelty
from shotwise.plans.labelling import label_shots, numbered
from shotwise.plans.scoring import build_reconstruction_log
from shotwise.schema import FEATURES, TABLE_SCHEMAS, ddl_fields
from shotwise.session import run_concurrently, materialize, materialize_with_metrics
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.change_feed import read_messages
from shotwise.sources.handover import RECONSTRUCTION_LOG

AUDIT_LOG = "audited_reconstructions"

_REFRESH_SCHEMA = f"""
    idx string, {ddl_fields(("epoch_seconds", *FEATURES), "double")}, class_label int, subset string,
    loss_before double, loss_after double, anomaly boolean"""


def compute_weekly_detector_metrics(
    reconstruction_log: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Evaluate a reconstruction log against labels keyed by a string ``idx``, per week starting on Monday.

    A shot counts as an outlier if any of its labels marks it as one.
    """
    labels = labelled.groupBy(parse_integer("idx").alias("idx")).agg(
        F.max("class_label").alias("class_label")
    )
    week_start = expr(
        "date_sub(date(time_stamp), weekday(date(time_stamp))) AS week_start"
    )
    losses = reconstruction_log.select(week_start, "idx", *absolute_errors()).select(
        "week_start", "idx", mean_error()
    )
    results = join_lookup(losses, labels.filter("idx IS NOT NULL"), ["idx"], "left")
    count_exprs = count("*").alias("n_results"), count_if(
        col("class_label").isNull()
    ).alias("n_unlabelled")
    return flag_quality(results, is_anomaly(), ["week_start"], *count_exprs).drop(
        "specificity", "flag_auc"
    )


def audit_scoring_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Label the change feed, log the deployed autoencoder's reconstructions, and compute weekly detection metrics.

    Production runs too short to evaluate are labelled normal, so that few results are left unlabelled.
    """
    warehouse = Warehouse(spark, out_dir)
    audit_table = warehouse.table(AUDIT_LOG, TABLE_SCHEMAS[RECONSTRUCTION_LOG])
    model = Autoencoder.load(ModelRegistry(warehouse, data_dir))
    reconstructions = (
        build_reconstruction_log(read_messages(spark, data_dir), model)
        if model
        else create_local_df(spark, [], audit_table.schema)
    )
    labelling_task = partial(
        label_shots, spark, data_dir, out_dir=warehouse.root, keep_short_runs=True
    )
    return compute_weekly_detector_metrics(
        *run_concurrently(
            spark, [partial(audit_table.replace, reconstructions), labelling_task]
        )
    )


def refresh_scoring_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fine-tune the deployed autoencoder on fresh labels, register it, and return each shot's loss before and after.

    The refresh is idempotent: it is keyed by a fingerprint of the training rows, so a rerun on the same rows
    registers no new version.
    """
    warehouse = Warehouse(spark, out_dir)
    registry = ModelRegistry(warehouse, data_dir)
    labelled = numbered(label_shots(spark, data_dir, out_dir=warehouse.root))
    is_train = col("subset") == "train"
    shots, (fingerprint,) = materialize_with_metrics(
        split_for_novelty(
            labelled.select(
                "idx", "shot_key", "epoch_seconds", *FEATURES, "class_label"
            ),
            seed=seed,
        ),
        F.hex(bit_xor(when(is_train, xxhash64("idx", *FEATURES)))),
    )
    if fingerprint is None:
        return create_local_df(spark, [], _REFRESH_SCHEMA)

    batch_id = f"refresh-{fingerprint}"
    previous_version = registry.newest(NETWORK_NAME, before=batch_id).get(NETWORK_NAME)
    previous_network = previous_version and load_network(previous_version)
    if not registry.has_batch(batch_id):
        fine_tune_autoencoder(shots.filter(is_train), previous_network, seed).save(
            registry, batch_id
        )
    model = Autoencoder.load(registry)

    shots = shots.drop("idx").withColumnRenamed("shot_key", "idx")
    if previous_network:
        baseline = Autoencoder(model.scaler, previous_network).score(shots)
        baseline = baseline.selectExpr(*shots.columns, "loss_mae AS loss_before")
    else:
        baseline = shots.withColumn("loss_before", lit(None).cast("double"))
    scored = materialize(
        model.score(baseline)
        .drop(*ERROR_COLUMNS)
        .withColumnRenamed("loss_mae", "loss_after")
    )
    warehouse.report(
        "refresh_quality", flag_quality(scored.filter(~is_train), col("anomaly"))
    )
    return scored
