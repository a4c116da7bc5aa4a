"""Streaming consumers. Each takes a stream and a warehouse and returns an unstarted writer with no trigger set.

Late rows are never dropped by a watermark. Where this would cause unbounded Spark state, the output
table serves as the state store, and each micro-batch reads only the subset it can affect.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, window
from pyspark.sql.streaming import DataStreamWriter

from shotwise.functions.frames import null_safe_join
from shotwise.functions.plant import is_header, product, product_route
from shotwise.functions.times import epoch_seconds, from_epoch_seconds
from shotwise.models.autoencoder import Autoencoder
from shotwise.models.registry import ModelRegistry
from shotwise.operators.merging import apply_patches, first_per_key, build_patches
from shotwise.operators.ranking import leaders
from shotwise.operators.runs import RUN_GAP_SECONDS, summarize_runs, time_slots
from shotwise.plans.ingest import extract_part_weights
from shotwise.plans.reports import ROUTE_SPAN
from shotwise.plans.scoring import SCORING_LOOKBACK, decode_scorable_shots
from shotwise.schema import SHOT_COLUMNS
from shotwise.session import run_concurrently, materialize
from shotwise.sinks.tables import KeyedTable, Table
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.change_feed import (
    decode_shots,
    parse_messages_with_rejects,
    open_messages,
    extract_rejects,
    extract_shots,
)
from shotwise.streaming.replay import build_batch_writer

FEED_SHOTS = "feed_shots"
FEED_HEADERS = "feed_headers"
FEED_QUARANTINE = "feed_quarantine"
FRESH_SHOTS = "fresh_shots"
LIVE_WEIGHTS = "live_weights"


def run_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of production runs, including those still in progress."""
    schema = "machine_name string, run_start timestamp_ntz, run_end timestamp_ntz, n_documents bigint"
    return warehouse.keyed_table("live_runs", ["run_start", "machine_name"], schema)


def count_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of distinct shot counts per day and product."""
    schema = "shot_date date, product string, n_shots bigint"
    return warehouse.keyed_table(
        "daily_product_counts", ["shot_date", "product"], schema, "year(shot_date)"
    )


def top_product_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the top product by shot count for each seven-day window."""
    schema = "window_end timestamp_ntz, product string, n_shots bigint, route string"
    return warehouse.keyed_table("main_products", ["window_end"], schema)


def score_table(warehouse: Warehouse) -> Table:
    """Return the table holding the reconstruction loss of each scored message."""
    schema = """
        msg_offset bigint, idx string, time_stamp timestamp_ntz, model_id string, loss_mae double, anomaly boolean"""
    return warehouse.table("live_scores", schema)


def sort_messages(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Route each message to one of three tables: typed shots, header rows or quarantine."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(batch_df)
        outputs_by_table = {
            FEED_SHOTS: extract_shots(parsed_df, SHOT_COLUMNS),
            FEED_HEADERS: parsed_df.filter(is_header("document.idx")).select(
                "msg_offset", "msg_time"
            ),
            FEED_QUARANTINE: extract_rejects(parsed_df),
        }
        append_tasks = [
            partial(warehouse.table(name).append, df, batch_id)
            for name, df in outputs_by_table.items()
        ]
        run_concurrently(warehouse.spark, append_tasks)

    return build_batch_writer(
        parse_messages_with_rejects(messages, SHOT_COLUMNS),
        warehouse,
        "sort_messages",
        process_batch,
    )


def pass_fresh_shots(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append shots sent within the scoring lookback of their timestamp, keeping the first message per timestamp."""
    shots = decode_shots(messages, ["idx", "machine_name", "time_stamp"])
    fresh_df = shots.filter(
        col("time_stamp") >= col("msg_time") - lit(SCORING_LOOKBACK)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduplicated_df = first_per_key(batch_df, ["time_stamp"], ["msg_offset"])
        warehouse.table(FRESH_SHOTS).insert_absent(
            deduplicated_df, ["time_stamp"], batch_id
        )

    return build_batch_writer(
        fresh_df.select("time_stamp", "msg_offset", "idx", "machine_name"),
        warehouse,
        "fresh_shots",
        process_batch,
    )


def mirror_store(
    messages: DataFrame, warehouse: Warehouse, store: KeyedTable
) -> DataStreamWriter:
    """Upsert shot documents into ``store`` in offset order. Fields missing from a document keep their current value."""
    parsed_df = open_messages(messages, "map<string, string>").select(
        "msg_offset", "document"
    )
    documents_df = parsed_df.filter(
        col("document.idx").isNotNull() & ~is_header("document.idx")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        patches_df = materialize(
            build_patches(batch_df, "idx", "msg_offset", SHOT_COLUMNS[1:])
        )
        store.put(
            apply_patches(store.stored_for(patches_df), patches_df, "idx"), batch_id
        )

    return build_batch_writer(documents_df, warehouse, "mirror_store", process_batch)


def track_runs(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally sessionize shots into production runs. A late shot may extend a run or merge two runs."""
    table = run_table(warehouse)
    group_keys = ["machine_name"]
    gap_seconds = RUN_GAP_SECONDS
    shots = decode_shots(messages, ["machine_name", "time_stamp"]).filter(
        "time_stamp IS NOT NULL"
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        buckets_df = materialize(
            time_slots(batch_df, group_keys, "seconds", gap_seconds).drop("_slot")
        )
        time_bounds_df = buckets_df.groupBy(*group_keys).agg(
            F.min("first_time").alias("reach_from"),
            F.max("last_time").alias("reach_to"),
        )
        existing_runs_df = table.read().withColumns(
            {
                "first_time": epoch_seconds("run_start"),
                "last_time": epoch_seconds("run_end"),
                "n_rows": col("n_documents"),
            }
        )
        affected_runs_df = materialize(
            null_safe_join(existing_runs_df, time_bounds_df, group_keys).filter(
                f"last_time >= reach_from - {gap_seconds} AND first_time <= reach_to + {gap_seconds}"
            )
        )
        merged_runs_df = summarize_runs(
            buckets_df.unionByName(affected_runs_df.select(*buckets_df.columns)),
            group_keys,
            gap_seconds,
        ).select(
            *group_keys,
            from_epoch_seconds(col("first_time")).alias("run_start"),
            from_epoch_seconds(col("last_time")).alias("run_end"),
            col("n_rows").alias("n_documents"),
        )
        table.put(
            merged_runs_df,
            batch_id,
            remove=null_safe_join(affected_runs_df, merged_runs_df, table.keys, "anti"),
        )

    shot_times_df = shots.select(
        *group_keys, epoch_seconds("time_stamp").alias("seconds")
    )
    return build_batch_writer(shot_times_df, warehouse, "track_runs", process_batch)


def count_daily_products(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the distinct shot count for each day and product."""
    counts_table = count_table(warehouse)
    dedup_table = warehouse.table("counted_shots")
    shots = decode_shots(messages, ["idx", "additional_info_1", "time_stamp"]).dropna()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        inserted_df = dedup_table.insert_absent(
            batch_df.distinct(), batch_df.columns, batch_id
        )
        increments_df = inserted_df.groupBy(*counts_table.keys).agg(
            count("*").alias("gain")
        )
        joined_df = increments_df.join(
            counts_table.stored_for(inserted_df), counts_table.keys, "left"
        )
        counts_table.put(
            joined_df.selectExpr(
                *counts_table.keys, "gain + nvl(n_shots, 0) AS n_shots"
            ),
            batch_id,
        )

    shot_keys_df = shots.select(
        to_date("time_stamp").alias("shot_date"), product(), "idx"
    )
    return build_batch_writer(
        shot_keys_df, warehouse, "count_daily_products", process_batch
    )


def follow_main_product(shots: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track the top product per sliding seven-day window. Spark's state holds one count per window and product."""
    table = top_product_table(warehouse)
    sliding_window = window("time_stamp", f"{ROUTE_SPAN.days} days", "1 day")
    counts_df = (
        shots.dropna(subset=["time_stamp", "additional_info_1"])
        .groupBy(sliding_window, product())
        .count()
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Counts only increase, so a window's top product is either the stored one or one whose count changed.
        updated_counts_df = materialize(batch_df)
        candidates_df = updated_counts_df.unionByName(
            table.stored_for(updated_counts_df).drop("route")
        )
        table.put(
            leaders(candidates_df, table.keys, "product", "n_shots").select(
                "*", product_route("product")
            ),
            batch_id,
        )

    window_counts_df = counts_df.selectExpr(
        "window.end AS window_end", "product", "count AS n_shots"
    )
    return build_batch_writer(
        window_counts_df, warehouse, "follow_main_product", process_batch
    ).outputMode("update")


def score_shots(
    messages: DataFrame, warehouse: Warehouse, registry: ModelRegistry
) -> DataStreamWriter:
    """Score main-product shots and append their reconstruction losses.

    Each micro-batch loads the latest model, so retraining requires no restart. If no model is
    registered, the query fails and retries the same batch when restarted.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        model = Autoencoder.load(registry)
        if model is None:
            raise LookupError("scoring needs a registered scaler and autoencoder")
        scores_df = model.score(batch_df).withColumn("model_id", lit(model.model_id))
        columns = ("msg_offset", "idx", "time_stamp", "model_id", "loss_mae", "anomaly")
        score_table(warehouse).append(scores_df.select(*columns), batch_id)

    return build_batch_writer(
        decode_scorable_shots(messages), warehouse, "score_shots", process_batch
    )


def land_new_weights(points: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each part weight exactly once, even if it is redelivered or arrives late."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        warehouse.table(LIVE_WEIGHTS).insert_absent(
            batch_df.distinct(), ["point_time", "scale_id", "cavity"], batch_id
        )

    return build_batch_writer(
        extract_part_weights(points).drop("measurement"),
        warehouse,
        "land_new_weights",
        process_batch,
    )
