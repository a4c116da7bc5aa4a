"""Sequence model jobs: sliding windows over cleansed sensor series, model training and anomaly detection."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, max_by, stddev_pop, struct

from shotwise.functions.frames import create_local_df, union_all
from shotwise.functions.plant import NAMED_LINE, is_reported_machine, machine_line
from shotwise.functions.times import epoch_seconds, timestamp_literal
from shotwise.models.adversarial import WINDOW_NETWORKS, train_window_model
from shotwise.models.network import Network
from shotwise.models.registry import ModelRegistry, ModelVersion
from shotwise.operators.disturbances import (
    Reconstructor,
    smoothed_errors,
    find_intervals_over_threshold,
)
from shotwise.operators.ordering import with_position
from shotwise.operators.scaling import cleanse, rescale, compute_inlier_ranges
from shotwise.operators.series import (
    WINDOW_SIZE,
    sliding_windows,
    summarize_sampling_intervals,
)
from shotwise.operators.splits import SEED
from shotwise.plans.quality import set_aside
from shotwise.schema import LAYERS_TYPE, SENSORS, ddl_fields
from shotwise.session import run_concurrently, materialize
from shotwise.sinks.tables import Table
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.change_feed import decode_plant_shots, extract_rejects
from shotwise.sources.tables import read_table, repartition_small_scan
from shotwise.sources.timed_shots import DecodedFeed, TimestampedShotStore

# The modelled sensor, and the additional sensors exported with it for analysis.
MODELLED_SENSOR = "plasticizing_time"
EXPORTED_SENSORS = (
    "max_switch_over_pressure",
    "cycle_time",
    "max_injection_pressure",
    "barrel_temperature_6",
)
WINDOW_EPOCHS = 10
# Anomaly threshold, in standard deviations above the mean reconstruction error of the training series.
THRESHOLD_DEVIATIONS = 3.0
# Default detection lookback, measured from the latest shot.
DETECTION_LOOKBACK = timedelta(days=7)

_LOSS_COLUMNS = (
    "critic_x_loss",
    "critic_z_loss",
    "generator_loss",
    "reconstruction_mse",
)
_SEGMENT_SCHEMA = """
    stretch_no bigint, start_time timestamp_ntz, end_time timestamp_ntz, n_positions bigint, peak_error double,
    threshold double"""


def _detector_table(warehouse: Warehouse) -> Table:
    """Return the single-row table of bounds, threshold and networks saved for scoring by the last completed training."""
    schema = f"""
        usual_low array<double>, usual_high array<double>, value_min double, value_max double, threshold double,
        encoder {LAYERS_TYPE}, generator {LAYERS_TYPE}"""
    return warehouse.table("models/window_detector", schema)


def _select_line_readings(shots: DataFrame) -> DataFrame:
    line_filter = (
        is_reported_machine()
        & (machine_line() == NAMED_LINE)
        & col("time_stamp").isNotNull()
    )
    return shots.filter(line_filter).select("time_stamp", *SENSORS)


def _average_by_timestamp(
    readings: DataFrame, inlier_ranges: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    cleansed = cleanse(readings, [], SENSORS, inlier_ranges)
    return cleansed.groupBy("time_stamp").agg(
        *(avg(name).alias(name) for name in sensors)
    )


def _build_full_series(
    warehouse: Warehouse, feed: DecodedFeed, sensors: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the named line's cleansed series, one row per ``time_stamp`` and ``position``, and its inlier ranges."""
    export_columns = list(dict.fromkeys((*sensors, *EXPORTED_SENSORS)))
    readings = _select_line_readings(feed.shots.filter("is_filled"))
    inlier_ranges = materialize(compute_inlier_ranges(readings, [], SENSORS))
    series = materialize(
        with_position(
            _average_by_timestamp(readings, inlier_ranges, export_columns),
            [],
            ["time_stamp"],
        )
    )
    sampling_stats = summarize_sampling_intervals(
        series.withColumn("seconds", epoch_seconds("time_stamp")), [], "seconds"
    )
    write_tasks = [
        partial(set_aside, warehouse, extract_rejects(feed.opened)),
        partial(
            warehouse.export_csv,
            "exports/sensor_series",
            series.select("time_stamp", *export_columns),
            byte_order_mark=True,
        ),
        partial(
            warehouse.report,
            "sensor_series",
            sampling_stats.withColumn("is_too_short", col("n_values") <= WINDOW_SIZE),
        ),
    ]
    run_concurrently(warehouse.spark, write_tasks)
    return series, inlier_ranges


def _scaled(
    series: DataFrame, sensor: str, low: float, high: float, model_no: int = 0
) -> DataFrame:
    """Add ``model_no`` and a ``value`` column that maps the sensor's training range to [-1, 1], without clipping."""
    value = 2 * (col(sensor) - low) / (high - low or 1.0) - 1
    return series.withColumns({"value": value, "model_no": lit(model_no)})


def _make_reconstructor(
    encoder: Network, generator: Network, is_bounded: bool = False
) -> Reconstructor:
    return lambda windows: (
        np.tanh(generator(encoder(windows)))
        if is_bounded
        else generator(encoder(windows))
    )


def _load_encoder_and_generator(model: Row) -> tuple[Network, Network]:
    return Network.of_layers(model.encoder), Network.of_layers(model.generator)


def prepare_sensor_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sensors: Sequence[str] = (MODELLED_SENSOR,),
) -> DataFrame:
    """Build scaled sliding windows of sensor values from the change feed, each with the next value as its target.

    The feed is decoded once for all ``sensors``. Writes separate tables per sensor and returns the first one's windows.
    """
    warehouse = Warehouse(spark, out_dir)
    series = rescale(
        _build_full_series(warehouse, DecodedFeed(spark, data_dir), sensors)[0],
        [],
        sensors,
        low=-1.0,
    )
    write_tasks = []
    for sensor in sensors:
        windows = sliding_windows(
            series, [], ["time_stamp", sensor], WINDOW_SIZE + 1
        ).selectExpr(
            "window_start",
            "time_stamp[0] AS start_time",
            f"slice({sensor}, 1, {WINDOW_SIZE}) AS window_values",
            f"{sensor}[{WINDOW_SIZE}] AS target_value",
        )
        for name, df in {
            "windows": windows,
            "times": series.select("position", "time_stamp"),
        }.items():
            write_tasks.append(
                partial(warehouse.table(f"sensor_windows/{sensor}/{name}").replace, df)
            )
    return run_concurrently(spark, write_tasks)[0]


def train_window_gan(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    epochs: int = WINDOW_EPOCHS,
    deviations: float = THRESHOLD_DEVIATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Train the encoder, the generator and two critics on all sensor windows, and return each epoch's losses.

    The networks are registered after every epoch. The final encoder and generator are also saved with the series
    bounds and a threshold as the detector used by ``detect_window_anomalies``.
    """
    return _train(
        Warehouse(spark, out_dir),
        data_dir,
        DecodedFeed(spark, data_dir),
        epochs,
        deviations,
        seed,
    )


def _train(
    warehouse: Warehouse,
    data_dir: str,
    feed: DecodedFeed,
    epochs: int,
    deviations: float,
    seed: int,
) -> DataFrame:
    spark = warehouse.spark
    registry = ModelRegistry(warehouse, data_dir)
    detector_table = _detector_table(warehouse)
    schema = f"epoch int, {ddl_fields(_LOSS_COLUMNS, 'double')}"
    loss_table, loss_dfs, encoder_and_generator = (
        warehouse.table("window_model_losses", schema),
        [create_local_df(spark, [], schema)],
        None,
    )

    series, inlier_ranges = _build_full_series(warehouse, feed, [MODELLED_SENSOR])
    bounds = [
        bound or 0.0
        for bound in series.agg(F.min(MODELLED_SENSOR), F.max(MODELLED_SENSOR)).first()
    ]
    series = _scaled(series, MODELLED_SENSOR, *bounds)
    examples = sliding_windows(series, [], ["value"], WINDOW_SIZE).toDF(
        "id", "window_values"
    )
    for epoch, (networks, losses) in enumerate(
        train_window_model(examples, WINDOW_SIZE, epochs, seed), 1
    ):
        versions = [
            ModelVersion(name, network=network)
            for name, network in zip(WINDOW_NETWORKS, networks)
        ]
        write_tasks = [
            partial(
                loss_table.append, create_local_df(spark, [(epoch, *losses)], schema)
            ),
            partial(registry.register, versions),
        ]
        loss_dfs.append(run_concurrently(spark, write_tasks)[0])
        encoder_and_generator = networks[:2]
    if encoder_and_generator:
        errors = smoothed_errors(
            series, ["model_no"], [_make_reconstructor(*encoder_and_generator)]
        )
        threshold = errors.agg(avg("error") + stddev_pop("error") * deviations).first()[
            0
        ]
        detector_row = (
            *inlier_ranges.first(),
            *bounds,
            threshold,
            *(network.stored_layers() for network in encoder_and_generator),
        )
        detector_table.replace(
            create_local_df(spark, [detector_row], detector_table.schema)
        )
    return union_all(loss_dfs)


def _build_recent_series(
    shot_store: TimestampedShotStore, inlier_ranges: DataFrame, since: datetime
) -> DataFrame:
    """Build the cleansed series from ``since``, plus enough preceding rows for every window covering its first row."""
    is_preceding = col("time_stamp") < timestamp_literal(since)
    for start in [start for start in shot_store.part_starts() if start < since] or [
        since
    ]:
        readings = _select_line_readings(shot_store.since(start).filter("is_filled"))
        means = materialize(
            _average_by_timestamp(readings, inlier_ranges, [MODELLED_SENSOR])
        )
        preceding_rows = (
            means.filter(is_preceding).orderBy(desc("time_stamp")).take(WINDOW_SIZE - 1)
        )
        if len(preceding_rows) == WINDOW_SIZE - 1:
            break
    recent_means = means.filter(
        col("time_stamp")
        >= timestamp_literal(preceding_rows[-1].time_stamp if preceding_rows else since)
    )
    return materialize(with_position(recent_means, [], ["time_stamp"]))


def detect_window_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Find intervals with high sequence model reconstruction error in the last week, or from ``since`` if given.

    Outlier masks, scaling and threshold come from training, so older shots don't affect the result and are not read.
    If the warehouse has no detector, one is trained first.
    """
    warehouse = Warehouse(spark, out_dir)
    detector_table = _detector_table(warehouse)
    training_feed = None if detector_table.exists() else DecodedFeed(spark, data_dir)
    shot_store = TimestampedShotStore(warehouse, data_dir, training_feed)
    if training_feed is not None:
        _train(
            warehouse,
            data_dir,
            training_feed,
            WINDOW_EPOCHS,
            THRESHOLD_DEVIATIONS,
            SEED,
        )
    detector = detector_table.read().first()
    now = shot_store.latest_time()
    if detector is None or now is None:
        return create_local_df(spark, [], _SEGMENT_SCHEMA)
    since = since or now - min(DETECTION_LOOKBACK, now - datetime.min)
    recent_series = _build_recent_series(
        shot_store, detector_table.read().select("usual_low", "usual_high"), since
    )
    series = _scaled(
        recent_series, MODELLED_SENSOR, detector.value_min, detector.value_max
    )
    errors = smoothed_errors(
        series,
        ["model_no"],
        [_make_reconstructor(*_load_encoder_and_generator(detector))],
    )
    recent_errors = errors.filter(col("start_time") >= timestamp_literal(since))
    return find_intervals_over_threshold(
        recent_errors.withColumn("threshold", lit(detector.threshold).cast("double")),
        [],
    )


def detect_press_disturbances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with high reconstruction error per press and modelled sensor, using its latest saved model.

    Readings are averaged per press and valid timestamp. Each model supplies its own scaling bounds and threshold.
    """
    versions = read_table(spark, data_dir, "sequence_models").filter(
        col("sensor").isin(*SENSORS)
    )
    latest_versions = versions.groupBy("sensor").agg(
        max_by(struct("*"), struct("inserted_time", "model_id"))
    )
    models = dict(sorted(latest_versions.collect()))
    if not models:
        return create_local_df(
            spark,
            [],
            f"machine_name string, sensor string, model_id string, {_SEGMENT_SCHEMA}",
        )

    messages = repartition_small_scan(
        read_table(spark, data_dir, "press_changes"), "msg_offset"
    )
    shots = decode_plant_shots(
        messages, ["machine_name", "time_stamp", *models]
    ).dropna(subset="time_stamp")
    means = materialize(
        shots.groupBy("machine_name", "time_stamp").agg(
            *(avg(name).alias(name) for name in models)
        )
    )
    readings = union_all(
        _scaled(
            means.dropna(subset=model.sensor),
            model.sensor,
            model.value_min,
            model.value_max,
            model_no,
        ).drop(*models)
        for model_no, model in enumerate(models.values())
    )
    keys = ["machine_name", "model_no"]
    reconstructors = [
        _make_reconstructor(*_load_encoder_and_generator(model), is_bounded=True)
        for model in models.values()
    ]
    errors = smoothed_errors(
        materialize(with_position(readings, keys, ["time_stamp"])), keys, reconstructors
    )
    sensor, model_id, threshold = (
        lit([model[name] for model in models.values()])[col("model_no")].alias(name)
        for name in ("sensor", "model_id", "threshold")
    )
    intervals = find_intervals_over_threshold(errors.select("*", threshold), keys)
    return intervals.select(
        "machine_name", sensor, model_id, *intervals.drop(*keys).columns
    )
