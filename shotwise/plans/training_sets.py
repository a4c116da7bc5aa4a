"""Prepare the labelled shots for training: shuffles, splits, transforms and synthetic outliers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shotwise.functions.frames import create_local_df, union_all
from shotwise.models.adversarial import train_shot_generator
from shotwise.models.classifiers.examples import with_point
from shotwise.models.registry import ModelRegistry, ModelVersion
from shotwise.models.synthesis import generate_shots, smoothed_bootstrap
from shotwise.operators.pca import explained_variance, fit_components
from shotwise.operators.profiling import class_shares, log_skewed
from shotwise.operators.scaling import fit_standard_scaler
from shotwise.operators.splits import SEED, shuffled, split_by_class, split_for_novelty
from shotwise.schema import BASE_SENSORS, ddl_fields
from shotwise.session import run_concurrently, materialize
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import read_table, repartition_small_scan

SHOT_GENERATOR = "shot_generator"
_GAN_LOSS_COLUMNS = ("discriminator_loss", "discriminator_accuracy", "generator_loss")


def _read_labelled_shots(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "labeled_shots").select(
        "idx", "class_label", *columns
    )


def _generate_synthetic_outliers(labelled: DataFrame, seed: int) -> DataFrame:
    """Generate one synthetic outlier per labelled shot, using a smoothed bootstrap of 70% of the real outliers."""
    train_outliers = split_by_class(
        labelled.filter("class_label = 1"), seed=seed, upwards=True
    ).filter("subset = 'train'")
    return smoothed_bootstrap(
        materialize(train_outliers.select("idx", *BASE_SENSORS)),
        BASE_SENSORS,
        labelled.count(),
        seed,
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Shuffle the full training table into a random order that is reproducible for a given seed."""
    return shuffled(_read_labelled_shots(spark, data_dir), seed)


def split_normal_train_test(
    spark: SparkSession, data_dir: str, *, size: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Split for novelty detection: a fixed number of normal shots for training and all other shots for testing."""
    return split_for_novelty(_read_labelled_shots(spark, data_dir), size, seed)


def stratified_split(
    spark: SparkSession, data_dir: str, *, percent: int = 70, seed: int = SEED
) -> DataFrame:
    """Split the labelled shots into train and test sets (70/30 by default), stratified by class label."""
    return split_by_class(_read_labelled_shots(spark, data_dir), percent, seed)


def log_transform_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a shifted log transform to the training table's highly skewed sensors."""
    return log_skewed(
        _read_labelled_shots(spark, data_dir, *BASE_SENSORS), BASE_SENSORS
    )


def augment_outliers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Build a class-balanced training table: keep normal shots and replace the few real outliers with synthetic ones."""
    warehouse = Warehouse(spark, out_dir)
    labelled = _read_labelled_shots(spark, data_dir, *BASE_SENSORS)
    normal = labelled.filter("class_label = 0").selectExpr(
        "idx", "false AS synthetic", "class_label", *BASE_SENSORS
    )
    synthetic = _generate_synthetic_outliers(labelled, seed).selectExpr(
        "true AS synthetic", "1 AS class_label", *BASE_SENSORS
    )
    augmented = warehouse.table("augmented_shots").replace(
        union_all([normal, synthetic])
    )
    stages = {"before": labelled, "after": augmented}
    class_distributions = (
        class_shares(df).withColumn("stage", lit(stage)) for stage, df in stages.items()
    )
    warehouse.report("augmentation_shares", union_all(class_distributions))
    return augmented


def augmentation_variance(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compare the structure of synthetic and real outliers by the explained variance of three principal components."""
    labelled = _read_labelled_shots(spark, data_dir, *BASE_SENSORS)
    real = labelled.selectExpr(
        "IF(class_label = 1, 'outlier', 'normal') AS population", *BASE_SENSORS
    )
    synthetic = _generate_synthetic_outliers(labelled, seed).withColumn(
        "population", lit("synthetic")
    )
    components = fit_components(
        materialize(union_all([real, synthetic])), ["population"], BASE_SENSORS, 3
    )
    return explained_variance(components, ["population"], 3)


def train_conditional_gan(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    epochs: int = 25,
    seed: int = SEED,
) -> DataFrame:
    """Train and register a class-conditional shot generator, and return one synthetic shot per labelled shot.

    Losses are written to the ``shot_generator_losses`` report. The scaler that converts the generator's
    output back to sensor units is saved to ``models/shot_generator/<file id>``.
    """
    warehouse = Warehouse(spark, out_dir)
    labelled = _read_labelled_shots(spark, data_dir, *BASE_SENSORS)
    if epochs < 1 or labelled.isEmpty():
        raise ValueError(
            "the shot generator needs labelled shots and at least one epoch to train"
        )
    scaler = materialize(fit_standard_scaler(labelled, [], BASE_SENSORS))
    shots = with_point(labelled, scaler).withColumnRenamed("idx", "id")
    loss_history = []
    for epoch, (networks, losses) in enumerate(
        train_shot_generator(shots, len(BASE_SENSORS), epochs, seed), 1
    ):
        loss_history.append((epoch, *losses))
        version = ModelVersion(SHOT_GENERATOR, network=networks[0])
    write_tasks = [
        partial(
            warehouse.table(f"models/{SHOT_GENERATOR}/{version.file_id}").replace,
            scaler,
        ),
        partial(
            warehouse.report,
            "shot_generator_losses",
            create_local_df(
                spark,
                loss_history,
                f"epoch int, {ddl_fields(_GAN_LOSS_COLUMNS, 'double')}",
            ),
        ),
    ]
    run_concurrently(spark, write_tasks)
    ModelRegistry(warehouse, data_dir).register([version])
    synthetic = generate_shots(
        repartition_small_scan(shots.select("id", "class_label"), "id"),
        version.network,
        BASE_SENSORS,
        scaler,
        seed,
    )
    return synthetic.withColumnRenamed("id", "sample_id")
