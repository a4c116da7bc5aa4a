"""Change feed shots partitioned by time, so periodic jobs can read recent data without a full scan."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shotwise.functions.times import timestamp_literal, get_max_timestamp
from shotwise.schema import SENSORS, ddl_fields
from shotwise.session import materialize_as_parquet
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.arrivals import IncrementalFileSource
from shotwise.sources.change_feed import (
    document_schema,
    has_all_sensors,
    parse_messages_with_rejects,
    open_messages,
    read_messages,
    extract_shots,
)
from shotwise.sources.tables import repartition_small_scan

_COLUMNS = ("machine_name", "time_stamp", *SENSORS)
_SCHEMA = f"""
    msg_offset bigint, machine_name string, time_stamp timestamp_ntz, {ddl_fields(SENSORS, "double")}, is_filled boolean"""
_PARTITION_DAYS = 14


def _extract_timestamped_shots(parsed_df: DataFrame) -> DataFrame:
    return (
        extract_shots(parsed_df, _COLUMNS, has_all_sensors().alias("is_filled"))
        .drop("msg_time")
        .dropna(subset="time_stamp")
    )


class DecodedFeed:
    """The full change feed, decoded lazily and materialized for reuse across a job's steps."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def opened(self) -> DataFrame:
        """All parsed messages, including rejects."""
        return materialize_as_parquet(
            parse_messages_with_rejects(
                read_messages(self._spark, self._data_dir), _COLUMNS
            )
        )

    @cached_property
    def shots(self) -> DataFrame:
        """Shots with a valid timestamp, in the ``TimestampedShotStore`` schema."""
        return materialize_as_parquet(_extract_timestamped_shots(self.opened))


class TimestampedShotStore:
    """Decoded shots with a valid timestamp, stored in the warehouse in 14-day partitions.

    New feed files are ingested on construction. ``is_filled`` indicates whether a document had a value for every sensor.
    Jobs that also need the full feed should pass it, still unread, as ``whole`` to avoid decoding messages twice.
    """

    def __init__(
        self, warehouse: Warehouse, data_dir: str, whole: DecodedFeed | None = None
    ):
        self._table = warehouse.table(
            "timed_shots",
            _SCHEMA,
            f"floor(unix_date(date(time_stamp)) / {_PARTITION_DAYS})",
        )
        source = IncrementalFileSource(
            warehouse, data_dir, "shot_changes", "timed_shots"
        )
        if source.files:
            if whole is None:
                shots = _extract_timestamped_shots(
                    open_messages(
                        repartition_small_scan(source.rows(), "msg_offset"),
                        document_schema(_COLUMNS),
                    )
                )
            else:
                shots = whole.shots
            self._table.insert_absent(self._table.gathered(shots), ["msg_offset"])
            source.acknowledge()

    def since(self, time: datetime) -> DataFrame:
        """Return shots at or after ``time``, pruning older partitions."""
        first_partition = (time.date() - date(1970, 1, 1)).days // _PARTITION_DAYS
        return self._table.read_parts(
            lambda partition: int(partition) >= first_partition
        ).filter(col("time_stamp") >= timestamp_literal(time))

    def part_starts(self) -> list[datetime]:
        """Return each partition's start time, in descending order."""
        epoch_days = sorted(
            (
                int(partition) * _PARTITION_DAYS
                for partition in self._table.part_names()
            ),
            reverse=True,
        )
        return [
            datetime.fromordinal(max(date(1970, 1, 1).toordinal() + day, 1))
            for day in epoch_days
        ]

    def latest_time(self) -> datetime | None:
        """Return the latest shot timestamp, or None if the store is empty."""
        return next(
            (
                get_max_timestamp(self.since(start), "time_stamp")
                for start in self.part_starts()
            ),
            None,
        )
