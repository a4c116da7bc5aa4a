"""Ingest jobs: load recent weights and shots from the plants into landing tables, and upsert shots into the store."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shotwise.functions.cells import number, valid_time
from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.functions.plant import is_header
from shotwise.functions.times import (
    timestamp_before,
    timestamp_literal,
    get_max_timestamp,
    format_path_timestamp,
)
from shotwise.operators.merging import first_per_key
from shotwise.schema import SHOT_COLUMNS, TABLE_SCHEMAS, ddl_fields
from shotwise.session import run_concurrently, materialize
from shotwise.sinks.journal import TICK, Journal
from shotwise.sinks.tables import KeyedTable
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.csv_files import read_staged_csv
from shotwise.sources.tables import read_table

# Lookback window for each extract. Consecutive extracts overlap to capture late-arriving rows.
INGEST_LOOKBACK = timedelta(hours=24)
# The measurement and the field that hold the weights of the moulded parts.
WEIGHT_MEASUREMENT = "line25_scale"
WEIGHT_FIELD = "Weight"
# Maps each output column to its field name in the scale data.
POINT_FIELDS = {"weight": WEIGHT_FIELD, "tare": "Tare", "temperature": "Temperature"}

# Each extract is written to both a landing table, which downstream steps read, and an archive.
WEIGHT_LANDING_TABLES = ("weight_landing", "weight_archive")
SHOT_LANDING_TABLES = ("shot_landing", "shot_archive")

# idx increases in arrival order, so a batch touches few range partitions. Non-numeric keys are hash-partitioned.
_STORE_PARTITION_EXPR = (
    "nvl(try_cast(idx AS bigint) div 1000000, -1 - pmod(hash(idx), 64))"
)
_CYCLE_COUNT_COLUMNS = (
    "weights_landed",
    "shots_landed",
    "shots_merged",
    "shots_inserted",
    "store_rows",
)


def extract_part_weights(points: DataFrame) -> DataFrame:
    """Select the part weights from the scale data, without deduplicating."""
    weights = points.filter(
        (col("measurement") == WEIGHT_MEASUREMENT) & (col("field_name") == WEIGHT_FIELD)
    )
    return weights.selectExpr(
        "point_time", "measurement", "scale_id", "cavity", "field_value AS weight"
    )


def open_shot_store(
    warehouse: Warehouse, data_dir: str, name: str = "shot_store"
) -> KeyedTable:
    """Open a writable shot store, seeding it from the input ``shot_store`` table on first use."""
    store = warehouse.keyed_table(
        name, ["idx"], TABLE_SCHEMAS["shot_store"], _STORE_PARTITION_EXPR
    )
    store.load_once(read_table(warehouse.spark, data_dir, "shot_store"))
    return store


def _append_to_all(
    warehouse: Warehouse,
    table_names: Sequence[str],
    df: DataFrame,
    now: datetime | None,
) -> DataFrame:
    append_tasks = [
        partial(warehouse.table(name).append, df, format_path_timestamp(now))
        for name in table_names
    ]
    return run_concurrently(warehouse.spark, append_tasks)[0]


def land_weights(
    points: DataFrame, warehouse: Warehouse, now: datetime | None
) -> DataFrame:
    """Stage distinct weights from the 24 hours before ``now`` as CSV, land them idempotently, and return them."""
    point_time = col("point_time")
    batch = (
        extract_part_weights(points)
        .filter(
            (point_time >= timestamp_before(now, INGEST_LOOKBACK))
            & (point_time < timestamp_literal(now))
        )
        .distinct()
    )
    staging_path = warehouse.export_csv(
        "staging/weights", batch, format_path_timestamp(now)
    )
    return _append_to_all(
        warehouse,
        WEIGHT_LANDING_TABLES,
        read_staged_csv(warehouse.spark, staging_path, batch.schema),
        now,
    )


def land_shots(
    shots: DataFrame, warehouse: Warehouse, now: datetime | None
) -> DataFrame:
    """Stage shots later than ``now`` minus 24 hours as CSV, land them idempotently as strings, and return them.

    Nulls are written as empty strings, and ``pulled_at`` distinguishes duplicates from overlapping extracts.
    """
    # Rebalance for parallelism: one day spans few input files, and multiline CSV files are not splittable.
    recent_shots = shots.filter(
        col("time_stamp") > timestamp_before(now, INGEST_LOOKBACK)
    ).hint("rebalance", "idx")
    batch = recent_shots.selectExpr(
        *(f"nvl(string({name}), '') AS {name}" for name in shots.columns)
    )
    staging_path = warehouse.export_csv(
        "staging/shots", batch, format_path_timestamp(now)
    )
    raw_shots = read_staged_csv(
        warehouse.spark, staging_path, ddl_fields(shots.columns, "string")
    )
    return _append_to_all(
        warehouse,
        SHOT_LANDING_TABLES,
        raw_shots.withColumn("pulled_at", timestamp_literal(now)),
        now,
    )


def clean_landed_shots(landing: DataFrame, now: datetime | None) -> DataFrame:
    """Return the shot columns for the 24 hours before ``now``, keeping the lowest ``doc_id`` per ``idx``."""
    shot_time = valid_time("time_stamp")
    is_recent = (shot_time > timestamp_before(now, INGEST_LOOKBACK)) & (
        shot_time < timestamp_literal(now)
    )
    # Timestamp strings sort chronologically, so predicate pushdown can skip older Parquet files before parsing.
    pushdown_filter = col("time_stamp") >= timestamp_before(now, INGEST_LOOKBACK).cast(
        "string"
    )
    shots = landing.filter(
        pushdown_filter & is_recent & col("idx").isNotNull() & ~is_header()
    )
    return first_per_key(
        shots.select(*SHOT_COLUMNS, "doc_id"), ["idx"], ["doc_id"]
    ).drop("doc_id")


def ingest_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the last 24 hours of part weights into the landing and archive tables. Idempotent for a given ``now``."""
    points = read_table(spark, data_dir, "weight_points")
    return land_weights(
        points,
        Warehouse(spark, out_dir),
        now or get_max_timestamp(points, "point_time"),
    )


def ingest_shots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Land and archive the last 24 hours of shots as strings, and return them cast back to their source types."""
    shots = read_table(spark, data_dir, "shots")
    landed = land_shots(
        shots, Warehouse(spark, out_dir), now or get_max_timestamp(shots, "time_stamp")
    )
    casts = {
        name: number(name) if dtype == "double" else col(name).try_cast(dtype)
        for name, dtype in shots.dtypes
    }
    return with_columns_evaluated_once(landed, casts).drop("pulled_at")


def clean_and_upsert_shots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert the last 24 hours of landed shots into the shot store by ``idx``, and return the store's contents."""
    landing = read_table(spark, data_dir, "shot_landing")
    tasks = [
        lambda: open_shot_store(Warehouse(spark, out_dir), data_dir),
        lambda: materialize(
            clean_landed_shots(
                landing, now or get_max_timestamp(landing, valid_time("time_stamp"))
            )
        ),
    ]
    store, cleaned = run_concurrently(spark, tasks)
    store.upsert(cleaned)
    return store.read()


def ingest_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_tick: datetime | None = None,
    last_tick: datetime | None = None,
) -> DataFrame:
    """Run both extracts and the upsert for consecutive 15-minute ticks, resuming at the first incomplete tick."""
    warehouse = Warehouse(spark, out_dir)
    shots = read_table(spark, data_dir, "shots")
    points = read_table(spark, data_dir, "weight_points")
    store = open_shot_store(warehouse, data_dir)
    journal = Journal(
        warehouse,
        "ingest",
        f"tick timestamp_ntz, {ddl_fields(_CYCLE_COUNT_COLUMNS, 'bigint')}",
    )

    def count_rows_before(tick: datetime) -> int:
        """Return the store's row count before ``tick``, reusing the journal's unless another job has written since."""
        previous_batch_id = format_path_timestamp(tick - TICK)
        if store.last_batch(before=format_path_timestamp(tick)) == previous_batch_id:
            return journal.entry(previous_batch_id).store_rows
        return store.read(before=format_path_timestamp(tick)).count()

    def process_tick(tick: datetime) -> tuple:
        available_shots = shots.filter(col("time_stamp") <= timestamp_literal(tick))
        landing_tasks = [
            partial(land_weights, points, warehouse, tick),
            partial(land_shots, available_shots, warehouse, tick),
        ]
        weights, landed_shots = run_concurrently(spark, landing_tasks)
        # This extract contains each shot in the lookback window once, so earlier overlapping extracts can be skipped.
        upserts = landed_shots.filter(
            col("time_stamp").cast("timestamp_ntz") < timestamp_literal(tick)
        )
        store.upsert(upserts.select(*SHOT_COLUMNS), format_path_timestamp(tick))
        inserted = upserts.join(
            store.stored_for(upserts, before=format_path_timestamp(tick)), "idx", "anti"
        )
        count_tasks = [df.count for df in (weights, landed_shots, upserts, inserted)]
        *counts, n_before = run_concurrently(
            spark, [*count_tasks, partial(count_rows_before, tick)]
        )
        return tick, *counts, n_before + counts[-1]

    ticks = journal.ticks(
        first_tick, last_tick or get_max_timestamp(shots, "time_stamp")
    )
    return journal.run(
        {format_path_timestamp(tick): partial(process_tick, tick) for tick in ticks}
    )


def pivot_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the scale data from one row per field to one row per point, collapsing duplicates."""
    agg_exprs = (
        F.max(when(col("field_name") == field, col("field_value"))).alias(column)
        for column, field in POINT_FIELDS.items()
    )
    points = read_table(spark, data_dir, "weight_points")
    return points.groupBy("point_time", "measurement", "scale_id", "cavity").agg(
        *agg_exprs
    )
