"""Spark session setup, size thresholds, and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

_CHECKPOINT_DIR_LOCK = Lock()
# Scratch directories created by this run for intermediate tables. No other directories are ever deleted.
_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("scoped_tables")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that loop over ticks or batches reuse more generated classes than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("shotwise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass(frozen=True)
class StrategyThreshold:
    """A size threshold at which an operator switches strategy. A Spark config key overrides the default."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the threshold configured for the session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size in bytes of the broadcast side of a join.
BROADCAST_BYTES = StrategyThreshold("spark.shotwise.broadcastBytes", 32 << 20)
# Maximum rows per group in a task whose memory use is linear in the group size.
GROUP_ROWS = StrategyThreshold("spark.shotwise.groupRows", 50_000)
# Maximum rows per group in a task that holds the group's distance matrix.
MATRIX_ROWS = StrategyThreshold("spark.shotwise.matrixRows", 2_000)
# Maximum rows on either side of a tile, the unit of work for pairwise row comparisons.
TILE_ROWS = StrategyThreshold("spark.shotwise.tileRows", 8_192)
# Tile limit for nearest-neighbour searches. They prune most of a tile, and larger tiles reduce row replication.
REGION_ROWS = StrategyThreshold(TILE_ROWS.setting, 65_536)
# Maximum rows for tuning forests with Spark ML, which stores a weight per row and tree.
FOREST_ROWS = StrategyThreshold("spark.shotwise.forestRows", 200_000)
# Maximum rows for tuning perceptrons with Spark ML, which makes separate passes over the data for each model.
PERCEPTRON_ROWS = StrategyThreshold("spark.shotwise.perceptronRows", 200_000)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shotwise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shotwise-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize ``df`` and compute numeric or string aggregate metrics in the same pass.

    The metrics are read from the executed plan. An ``Observation`` would also work, but in Spark 4.1 it leaves the
    session in a state in which newly fitted Spark ML models cannot be sent to the executors.
    """
    name = f"measures_{uuid.uuid4().hex}"
    observed_df = df.observe(name, *metrics)
    materialized_df = materialize(observed_df)
    metric_values = observed_df._jdf.queryExecution().observedMetrics().apply(name)
    return materialized_df, [metric_values.get(index) for index in range(len(metrics))]


def materialize_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, which allows column pruning and gives accurate size statistics.

    A checkpoint keeps its plan's size estimate. Joins multiply estimates, so with iterative self-joins
    the number of digits in the estimate grows exponentially and query planning stalls.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path, compression=compression)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _SCRATCH_DIRS[materialized_df] = path
    _SCOPED_TABLES.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize_as_parquet`` results that are no longer needed. Ignore other DataFrames."""
    for df in dfs:
        if path := _SCRATCH_DIRS.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread created with ``materialize_as_parquet`` inside the block."""
    scoped_dfs: list[DataFrame] = []
    token = _SCOPED_TABLES.set(scoped_dfs)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        release_materialized(*scoped_dfs)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage, regardless of its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
