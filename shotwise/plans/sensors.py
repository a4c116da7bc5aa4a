"""Sensor readings per product and per machine: profiling, trimming, imputing and scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, posexplode

from shotwise.functions.cells import finite_or_null
from shotwise.functions.plant import is_main_product, product
from shotwise.models.autoencoder import SCALER_NAME, Scaler
from shotwise.models.registry import ModelRegistry
from shotwise.operators.profiling import describe, skew_profile
from shotwise.operators.quantiles import unpivot_with_stats, approx_quantiles
from shotwise.operators.scaling import (
    cleanse,
    fit_standard_scaler,
    rescale,
    standardize,
)
from shotwise.operators.trimming import (
    FENCE_SHARES,
    TOLERANCE,
    fences,
    trim_at_once,
    trim_in_turn,
)
from shotwise.schema import BASE_SENSORS, FEATURES, MODELLED_SENSORS, SENSORS
from shotwise.session import materialize
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.tables import read_table

# Quantiles used for reports, outlier masking and fences, in thousandths.
QUANTILES_PER_MILLE = (25, 50, 250, 500, 750, 950, 975)


def _read_product_sensors(
    spark: SparkSession, data_dir: str, sensors: Sequence[str]
) -> DataFrame:
    shots_with_product = read_table(spark, data_dir, "shots").filter(
        "additional_info_1 IS NOT NULL"
    )
    return shots_with_product.select(
        "idx", product(), *(finite_or_null(name).alias(name) for name in sensors)
    )


def _read_machine_sensors(
    spark: SparkSession, data_dir: str, sensors: Sequence[str]
) -> DataFrame:
    shots = read_table(spark, data_dir, "shots")
    return shots.select(
        "idx",
        "machine_name",
        "time_stamp",
        *(finite_or_null(name).alias(name) for name in sensors),
    )


def sensor_summary_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per product and sensor over the full history, with exact quartiles."""
    summary = describe(
        _read_product_sensors(spark, data_dir, SENSORS), ["product"], SENSORS
    )
    return summary.withColumnRenamed("column_name", "sensor")


def sensor_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each product's highly skewed base sensors and report their skewness after a shifted log transform."""
    profile = skew_profile(
        _read_product_sensors(spark, data_dir, BASE_SENSORS), ["product"], BASE_SENSORS
    )
    return profile.withColumnRenamed("column_name", "sensor")


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles per machine and sensor in a single pass, within a rank error of 0.001."""
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    quantiles = approx_quantiles(
        _read_machine_sensors(spark, data_dir, SENSORS),
        ["machine_name"],
        SENSORS,
        probabilities,
    )
    return quantiles.select(
        "*", posexplode("estimates").alias("place", "estimate")
    ).select(
        "machine_name",
        col("column_name").alias("sensor"),
        lit(list(QUANTILES_PER_MILLE))[col("place")].alias("per_mille"),
        "n_values",
        "estimate",
    )


def approx_trim_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier fences independently per product and sensor, and count the values outside them."""
    readings = _read_product_sensors(spark, data_dir, BASE_SENSORS)
    group_keys = ["product", "column_name"]
    quantiles = approx_quantiles(
        readings, ["product"], BASE_SENSORS, FENCE_SHARES
    ).selectExpr(
        *group_keys, "n_values", "estimates[0] AS q_low", "estimates[1] AS q_high"
    )
    low, high = fences(col("q_low"), col("q_high"))
    bounds = materialize(quantiles.withColumns({"low_fence": low, "high_fence": high}))
    outlier_counts = (
        unpivot_with_stats(
            readings,
            ["product"],
            BASE_SENSORS,
            bounds.select(*group_keys, "low_fence", "high_fence"),
        )
        .filter(f"value < low_fence - {TOLERANCE} OR value > high_fence + {TOLERANCE}")
        .groupBy(*group_keys)
        .agg(count("*").alias("n_outside"))
    )
    return (
        bounds.join(outlier_counts, group_keys, "left")
        .fillna(0, "n_outside")
        .withColumnRenamed("column_name", "sensor")
    )


def trim_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove extreme outliers per product using exact quantile fences, trimming the base sensors sequentially."""
    return trim_in_turn(
        _read_product_sensors(spark, data_dir, BASE_SENSORS), ["product"], BASE_SENSORS
    )


def trim_outliers_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove extreme outliers per product using exact fences, all computed from the untrimmed shots.

    Computing the fences takes a single pass instead of one per sensor, and the result is independent of sensor order.
    """
    return trim_at_once(
        _read_product_sensors(spark, data_dir, BASE_SENSORS), ["product"], BASE_SENSORS
    )


def impute_and_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings with per-machine means and min-max scale each base sensor to [-1, 1]."""
    readings = _read_machine_sensors(spark, data_dir, BASE_SENSORS).drop("time_stamp")
    return rescale(readings, ["machine_name"], BASE_SENSORS, low=-1.0, impute=True)


def standard_scale(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Standardize each base sensor to a z-score within its product.

    The fitted parameters are saved to the ``standard_scalers`` table so that ``unstandardize`` can invert the scaling.
    """
    readings = _read_product_sensors(spark, data_dir, BASE_SENSORS)
    scaler = (
        Warehouse(spark, out_dir)
        .table("standard_scalers")
        .replace(fit_standard_scaler(readings, ["product"], BASE_SENSORS))
    )
    return standardize(readings, ["product"], BASE_SENSORS, scaler)


def cleansed_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask outliers, scale and impute the readings, then average the modelled sensors per machine and timestamp."""
    readings = _read_machine_sensors(spark, data_dir, SENSORS).filter(
        "time_stamp IS NOT NULL"
    )
    return (
        cleanse(readings, ["machine_name"], SENSORS)
        .groupBy("machine_name", "time_stamp")
        .agg(
            expr("count(*) AS n_shots"),
            *(expr(f"avg({name}) AS {name}") for name in MODELLED_SENSORS),
        )
    )


def apply_stored_scaler(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Scale the main product's features with the latest registered scaler and flag shots outside its bounds."""
    version = (
        ModelRegistry(Warehouse(spark, out_dir), data_dir)
        .newest(SCALER_NAME)
        .get(SCALER_NAME)
    )
    shots = read_table(spark, data_dir, "shots").filter(is_main_product())
    if version is None:
        return shots.limit(0).selectExpr(
            "idx", "string(NULL) AS scaler_id", *FEATURES, "false AS out_of_range"
        )
    scaler = Scaler.of_version(version)
    return shots.withColumns({name: finite_or_null(name) for name in FEATURES}).select(
        "idx",
        lit(version.file_id).alias("scaler_id"),
        *scaler.scaled(),
        scaler.is_outside().alias("out_of_range"),
    )
