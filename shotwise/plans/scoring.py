"""Scoring jobs: every 15 minutes, flag anomalous shots from the last 30 minutes and store one result per timestamp."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod

from shotwise.functions.cells import parse_integer
from shotwise.functions.frames import create_local_df
from shotwise.functions.plant import MAIN_PRODUCT_MARKER, MAIN_ROUTE, is_main_product
from shotwise.functions.times import (
    timestamp_before,
    epoch_seconds,
    from_epoch_seconds,
    timestamp_literal,
    get_max_timestamp,
    format_path_timestamp,
)
from shotwise.models.autoencoder import ERROR_COLUMNS, LOSS_THRESHOLD, Autoencoder
from shotwise.models.one_class import fit_and_flag
from shotwise.models.registry import ModelRegistry
from shotwise.operators.deviation import pairwise_deviations, with_anomaly_scores
from shotwise.operators.merging import first_per_key
from shotwise.operators.skew import join_lookup
from shotwise.plans.reports import leading_product, route_of
from shotwise.schema import FEATURES, ONE_CLASS_FEATURES, TABLE_SCHEMAS
from shotwise.session import materialize
from shotwise.sinks.journal import TICK, Journal
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.change_feed import (
    decode_shots,
    may_be_since,
    may_contain,
    read_messages,
)
from shotwise.sources.handover import RECONSTRUCTION_LOG
from shotwise.sources.tables import read_table
from shotwise.sources.timed_shots import TimestampedShotStore

# Twice the tick interval, so consecutive batches overlap and shots that arrive slightly late are still scored.
SCORING_LOOKBACK = timedelta(minutes=30)

MAIN_RESULTS = "main_product_scores"
OTHER_RESULTS = "other_product_flags"
PLANT_RESULTS = "plant_scores"
SCORE_SCHEMA = """
    time_stamp timestamp_ntz, msg_offset bigint, loss_mae double, score_standard double, score_minmax double,
    threshold double, anomaly boolean"""
_CYCLE_SCHEMA = "tick timestamp_ntz, route string, n_scored bigint, n_inserted bigint, plant_rows bigint"


def _read_recent_shots(
    spark: SparkSession, data_dir: str, inputs: Sequence[str], now: datetime | None
) -> DataFrame:
    """Read change feed shots starting 30 minutes before ``now``, which defaults to the latest shot timestamp.

    All messages are scanned, but only those whose raw text may contain a timestamp in range are parsed.
    """
    messages = read_table(spark, data_dir, "shot_changes")
    event_time = col("time_stamp")
    now_lower_bound = now
    if now is None:
        recent_messages = messages.filter(
            col("msg_time")
            >= timestamp_before(
                get_max_timestamp(messages, "msg_time"), SCORING_LOOKBACK
            )
        )
        now_lower_bound = get_max_timestamp(
            decode_shots(recent_messages, ["time_stamp"]), event_time
        )
    since = timestamp_before(now_lower_bound, SCORING_LOOKBACK)
    decoded = decode_shots(
        messages.filter(may_be_since(since)), ["time_stamp", *inputs]
    )
    shots = materialize(
        decoded.filter(since.isNull() | (event_time >= since)).drop("msg_time")
    )
    return shots.filter(
        event_time
        >= timestamp_before(
            now or get_max_timestamp(shots, event_time), SCORING_LOOKBACK
        )
    )


def decode_scorable_shots(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages into main product shots that have a valid timestamp and all features."""
    columns = ["idx", "additional_info_1", "time_stamp", *FEATURES]
    shots = decode_shots(messages.filter(may_contain(MAIN_PRODUCT_MARKER)), columns)
    return shots.filter(is_main_product()).dropna(subset=["time_stamp", *FEATURES])


def compute_reconstruction_scores(batch: DataFrame, model: Autoencoder) -> DataFrame:
    """Score shots with complete features relative to their batch, keeping the first message per timestamp."""
    scored = materialize(
        model.score(batch).withColumns({"id": col("msg_offset"), "batch_no": lit(0)})
    )
    scores = with_anomaly_scores(
        pairwise_deviations(scored, ["batch_no"], ERROR_COLUMNS), ["batch_no"]
    )
    deduplicated = first_per_key(
        scored.select("time_stamp", "id", "loss_mae", "anomaly"), ["time_stamp"], ["id"]
    )
    return deduplicated.join(scores, "id").selectExpr(
        "time_stamp",
        "id AS msg_offset",
        "loss_mae",
        "score_standard",
        "score_minmax",
        f"{LOSS_THRESHOLD}D AS threshold",
        "anomaly",
    )


def compute_one_class_flags(batch: DataFrame) -> DataFrame:
    """Flag shots with a detector fitted on this batch only. ``is_stored`` marks the first message per timestamp."""
    first_offsets = batch.groupBy("time_stamp").agg(
        F.min("msg_offset").alias("first_offset")
    )
    flagged = join_lookup(fit_and_flag(batch)[1], first_offsets, ["time_stamp"])
    return flagged.selectExpr(
        "msg_offset", "time_stamp", "msg_offset = first_offset AS is_stored", "anomaly"
    )


def _select_flags_to_store(flags: DataFrame) -> DataFrame:
    return flags.filter("is_stored").select("time_stamp", "anomaly")


def score_main_product(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Score the feed's last 30 minutes with the latest registered autoencoder and insert rows for new timestamps."""
    warehouse = Warehouse(spark, out_dir)
    model = Autoencoder.load(ModelRegistry(warehouse, data_dir))
    if (
        model is None
        or (
            batch := _read_recent_shots(spark, data_dir, FEATURES, now).dropna()
        ).isEmpty()
    ):
        return create_local_df(spark, [], SCORE_SCHEMA)
    scores = materialize(compute_reconstruction_scores(batch, model))
    warehouse.table(MAIN_RESULTS).insert_absent(scores, ["time_stamp"])
    return scores


def score_other_products(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Fit a one-class detector on the feed's last 30 minutes, flag anomalies and insert rows for new timestamps."""
    batch = _read_recent_shots(spark, data_dir, ONE_CLASS_FEATURES, now).dropna()
    flags = compute_one_class_flags(batch)
    if not batch.isEmpty():
        Warehouse(spark, out_dir).table(OTHER_RESULTS).insert_absent(
            _select_flags_to_store(flags), ["time_stamp"]
        )
    return flags


def build_reconstruction_log(messages: DataFrame, model: Autoencoder) -> DataFrame:
    """Build one reconstruction log row per scorable message, assigned to the first tick after its ``msg_time``."""
    msg_seconds = epoch_seconds("msg_time")
    tick_seconds = TICK.seconds
    shots_with_metadata = decode_scorable_shots(messages).select(
        concat_ws("-", lit(model.model_id), "msg_offset").alias("result_id"),
        parse_integer("idx").alias("idx"),
        "time_stamp",
        from_epoch_seconds(
            msg_seconds - pmod(msg_seconds, tick_seconds) + tick_seconds
        ).alias("scored_at"),
        lit(model.scaler_id).alias("scaler_id"),
        *FEATURES,
    )
    return model.rebuild(shots_with_metadata).drop(*FEATURES)


def log_reconstructions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Log the latest autoencoder's inputs and outputs for the main product's shots in the change feed.

    Detector analysis jobs that share the same ``out_dir`` read this log, which lets them evaluate
    a new model on the full history. Each message is logged once per model.
    """
    warehouse = Warehouse(spark, out_dir)
    log_table = warehouse.table(RECONSTRUCTION_LOG, TABLE_SCHEMAS[RECONSTRUCTION_LOG])
    if model := Autoencoder.load(ModelRegistry(warehouse, data_dir)):
        log_table.insert_absent(
            build_reconstruction_log(read_messages(spark, data_dir), model),
            ["result_id"],
        )
    return log_table.read()


def scoring_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_tick: datetime | None = None,
    last_tick: datetime | None = None,
) -> DataFrame:
    """Route, score and store each tick's batch and sync the plant table, resuming after an interruption."""
    warehouse = Warehouse(spark, out_dir)
    shots = read_table(spark, data_dir, "shots")
    journal = Journal(warehouse, "scoring", _CYCLE_SCHEMA)
    ticks = journal.ticks(
        first_tick, last_tick or get_max_timestamp(shots, "time_stamp")
    )
    if not ticks:
        return journal.run({})
    shot_store = TimestampedShotStore(warehouse, data_dir)
    recent_shots = shot_store.since(ticks[0] - SCORING_LOOKBACK).select(
        "msg_offset", "time_stamp", *FEATURES
    )
    model = Autoencoder.load(ModelRegistry(warehouse, data_dir))
    main_table = warehouse.table(MAIN_RESULTS, SCORE_SCHEMA)
    plant_table = warehouse.table(PLANT_RESULTS, SCORE_SCHEMA)

    def score_and_insert(route: str, batch: DataFrame, batch_id: str) -> DataFrame:
        if route == MAIN_ROUTE:
            return main_table.insert_absent(
                compute_reconstruction_scores(batch, model), ["time_stamp"], batch_id
            )
        return warehouse.table(OTHER_RESULTS).insert_absent(
            _select_flags_to_store(compute_one_class_flags(batch)),
            ["time_stamp"],
            batch_id,
        )

    def process_tick(tick: datetime) -> tuple:
        event_time = col("time_stamp")
        route = route_of(leading_product(shots, col("additional_info_1"), tick))
        lookback_shots = recent_shots.filter(
            event_time.between(
                timestamp_before(tick, SCORING_LOOKBACK), timestamp_literal(tick)
            )
        )
        batch = lookback_shots.dropna(
            subset=FEATURES if route == MAIN_ROUTE else ONE_CLASS_FEATURES
        )
        n_scored = 0 if route == MAIN_ROUTE and model is None else batch.count()
        n_inserted = (
            score_and_insert(route, batch, format_path_timestamp(tick)).count()
            if n_scored
            else 0
        )
        main_table.forward_to(plant_table)
        return tick, route, n_scored, n_inserted, plant_table.read().count()

    return journal.run(
        {format_path_timestamp(tick): partial(process_tick, tick) for tick in ticks}
    )
