"""Run the streaming jobs over stored tables in several batches, restarting the query between batches.

Each job returns its output table. Reruns with the same ``out_dir`` read only new input files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shotwise.functions.frames import union_all
from shotwise.functions.times import epoch_seconds
from shotwise.models.autoencoder import Autoencoder
from shotwise.models.registry import ModelRegistry
from shotwise.plans.ingest import open_shot_store
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.arrivals import IncrementalFileSource
from shotwise.sources.tables import repartition_small_scan
from shotwise.streaming import consumers
from shotwise.streaming.replay import REPLAY_BATCHES, Consumer, replay


def _replay_feed(
    data_dir: str, consumer: Consumer, warehouse: Warehouse, name: str, batches: int
) -> None:
    source = IncrementalFileSource(warehouse, data_dir, "shot_changes", name)
    replay(
        repartition_small_scan(source.rows(), "msg_offset"),
        col("msg_offset"),
        consumer,
        warehouse,
        name,
        batches,
        ["msg_offset"],
    )
    source.acknowledge()


def stream_replay_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Route the change feed to the shot, header and quarantine tables, and return each message's outcome."""
    warehouse = Warehouse(spark, out_dir)
    _replay_feed(data_dir, consumers.sort_messages, warehouse, "sort_messages", batches)
    shots, headers, rejects = (
        warehouse.table(name).read()
        for name in (
            consumers.FEED_SHOTS,
            consumers.FEED_HEADERS,
            consumers.FEED_QUARANTINE,
        )
    )
    outcomes = [
        shots.selectExpr(
            "msg_offset", "'shot' AS outcome", "idx", "machine_name", "time_stamp"
        ),
        headers.selectExpr("msg_offset", "'header' AS outcome"),
        rejects.selectExpr("msg_offset", "'quarantined' AS outcome"),
    ]
    return union_all(outcomes)


def stream_fresh_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Keep shots that arrive within the 30-minute scoring lookback, deduplicated by timestamp."""
    warehouse = Warehouse(spark, out_dir)
    _replay_feed(
        data_dir, consumers.pass_fresh_shots, warehouse, "fresh_shots", batches
    )
    return warehouse.table(consumers.FRESH_SHOTS).read()


def stream_upsert_shots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Maintain a replica of the shot store by upserting change feed records on idx."""
    warehouse = Warehouse(spark, out_dir)
    store = open_shot_store(warehouse, data_dir, "shot_store_mirror")
    _replay_feed(
        data_dir,
        partial(consumers.mirror_store, store=store),
        warehouse,
        "mirror_store",
        batches,
    )
    return store.read()


def stream_production_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Sessionize the change feed into production runs per machine, splitting on gaps longer than 15 minutes."""
    warehouse = Warehouse(spark, out_dir)
    _replay_feed(data_dir, consumers.track_runs, warehouse, "track_runs", batches)
    return consumers.run_table(warehouse).read()


def stream_daily_product_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Count shots per day and product from the change feed, deduplicating redelivered shots."""
    warehouse = Warehouse(spark, out_dir)
    _replay_feed(
        data_dir,
        consumers.count_daily_products,
        warehouse,
        "count_daily_products",
        batches,
    )
    return consumers.count_table(warehouse).read()


def stream_score_shots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Score the main product's shots as they arrive, using the latest registered scaler and autoencoder.

    If either is missing, messages are left unprocessed for a later run.
    """
    warehouse = Warehouse(spark, out_dir)
    registry = ModelRegistry(warehouse, data_dir)
    if Autoencoder.load(registry):
        _replay_feed(
            data_dir,
            partial(consumers.score_shots, registry=registry),
            warehouse,
            "score_shots",
            batches,
        )
    return consumers.score_table(warehouse).read()


def stream_main_product(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Track the top product by shot count, and its scoring route, over sliding seven-day windows."""
    warehouse = Warehouse(spark, out_dir)
    source = IncrementalFileSource(warehouse, data_dir, "shots", "follow_main_product")
    shots = source.rows().select("idx", "time_stamp", "additional_info_1")
    replay(
        shots,
        col("idx"),
        consumers.follow_main_product,
        warehouse,
        "follow_main_product",
        batches,
        ["idx"],
    )
    source.acknowledge()
    return consumers.top_product_table(warehouse).read()


def stream_ingest_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Ingest part weights incrementally instead of reloading a full day every 15 minutes."""
    warehouse = Warehouse(spark, out_dir)
    source = IncrementalFileSource(
        warehouse, data_dir, "weight_points", "land_new_weights"
    )
    replay(
        source.rows(),
        epoch_seconds("point_time"),
        consumers.land_new_weights,
        warehouse,
        "land_new_weights",
        batches,
    )
    source.acknowledge()
    return warehouse.table(consumers.LIVE_WEIGHTS).read()
