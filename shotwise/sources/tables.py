"""Read input tables stored at ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from shotwise.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Scans with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
