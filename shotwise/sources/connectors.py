"""JDBC and Kafka connectors that read live plant data into the input table schemas.

The JDBC reader requires the database's driver on the classpath, and the Kafka reader requires
Spark's Kafka package.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shotwise.functions.frames import to_struct_type
from shotwise.functions.times import timestamp_literal
from shotwise.schema import TABLE_SCHEMAS


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match an input table's schema.

    Name matching ignores case and underscores, so 'TimeStamp' maps to ``time_stamp``.
    Missing columns and values that cannot be cast become null. Extra columns are dropped.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    source_columns = {
        normalize_name(name): col(f"`{name.replace('`', '``')}`") for name in df.columns
    }
    target_schema = to_struct_type(TABLE_SCHEMAS[table])
    return df.select(
        *(
            source_columns.get(normalize_name(field.name), lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        )
    )


def read_plant_shots(
    spark: SparkSession,
    options: Mapping[str, str],
    since: datetime,
    until: datetime,
    time_column: str = "TimeStamp",
    num_partitions: int = 8,
) -> DataFrame:
    """Read shots in ``(since, until]`` from a plant's database using a partitioned read with predicate pushdown.

    ``options`` are passed to Spark's JDBC source and must include ``url`` and ``dbtable``.
    """
    source_df = spark.read.format("jdbc").load(
        partitionColumn=time_column,
        lowerBound=str(since),
        upperBound=str(until),
        numPartitions=num_partitions,
        **options,
    )
    filtered_df = source_df.filter(
        (col(time_column) > timestamp_literal(since))
        & (col(time_column) <= timestamp_literal(until))
    )
    return conform_to_schema(filtered_df, "shots")


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka records to the stored change feed's schema.

    Offsets are only unique within a partition, so the partition ID is packed into the low 16 bits of
    ``msg_offset``. This makes it unique across the topic and preserves per-key ordering.
    """
    return records.selectExpr(
        "shiftleft(offset, 16) + partition AS msg_offset",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(timestamp) AS msg_time",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int = 10_000_000,
) -> DataFrame:
    """Stream the change feed from Kafka, starting at the earliest offset or the consuming job's checkpoint."""
    options = {
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_offsets_per_trigger,
    }
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**options)
    )
    return kafka_records_to_messages(reader.load())
