"""Replay a stored table through a streaming job to backfill history or rebuild its outputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_percentile
from pyspark.sql.streaming import DataStreamWriter

from shotwise.functions.frames import null_safe_join
from shotwise.session import materialize
from shotwise.sinks.tables import prefilter_by_keys
from shotwise.sinks.warehouse import Warehouse

REPLAY_BATCHES = 3

Consumer = Callable[[DataFrame, Warehouse], DataStreamWriter]


def build_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that checkpoints to the warehouse and calls ``process_batch`` with each batch and a stable ID.

    Spark retries interrupted micro-batches. Table writes are idempotent per batch ID, which gives
    exactly-once semantics.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"progress/{name}")
    )
    return writer.foreachBatch(
        lambda batch_df, epoch_id: process_batch(batch_df, f"{name}-{epoch_id}")
    )


def run_until_drained(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint and block until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    order_column: Column,
    consumer: Consumer,
    warehouse: Warehouse,
    name: str,
    num_batches: int = REPLAY_BATCHES,
    keys: Sequence[str] = (),
) -> None:
    """Replay new rows through ``consumer`` in up to ``num_batches`` batches, ordered by the numeric ``order_column``.

    Rows whose ``keys`` were previously replayed are skipped. Idempotent consumers need no keys.

    Spark's file source does not guarantee the order of files discovered together, so each batch is
    appended to a staging table only after the previous one is consumed, and the stream is then resumed.
    """
    staging_table = warehouse.table(f"inbox/{name}", df.schema)

    def consume() -> None:
        run_until_drained(
            consumer(
                warehouse.spark.readStream.schema(df.schema).parquet(
                    staging_table.folder.pattern()
                ),
                warehouse,
            )
        )

    pending_df = df
    if staging_table.exists():
        consume()
        if keys:
            pending_df = materialize(
                null_safe_join(
                    df,
                    prefilter_by_keys(staging_table.read(), df, keys).select(*keys),
                    keys,
                    "anti",
                )
            )
        if pending_df.isEmpty():
            return
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = sorted(
        set(
            pending_df.agg(approx_percentile(order_column, quantiles)).first()[0] or [0]
        )
    )[:-1]
    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        remaining_df = (
            pending_df
            if lower_bound is None
            else pending_df.filter(order_column > lower_bound)
        )
        staging_table.append(
            remaining_df
            if upper_bound is None
            else remaining_df.filter(order_column <= upper_bound)
        )
        consume()
