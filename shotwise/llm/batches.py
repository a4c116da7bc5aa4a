"""Helpers for splitting Arrow batches into bounded chunks within a task and converting list columns to/from NumPy."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shotwise.functions.frames import to_struct_type
from shotwise.session import get_task_count

Columns = Mapping[str, pa.Array | np.ndarray | list]

CHUNK_BYTES = 1 << 20
# Added to each row's text size so that chunks of very short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a limit.

    The 64 MiB default is costly because each task and its Python worker hold several off-heap copies of a batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows with the given sizes into slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(run_starts(offsets(sizes)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes`` of ``text`` plus one row. Texts are never split."""
    for batch in filter(len, batches):
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        yield from (
            batch[row_slice] for row_slice in bounded_slices(sizes, chunk_bytes)
        )


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to bounded chunks of a DataFrame with a ``text`` column, without a shuffle."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, chunk_bytes):
            yield _as_batch(kernel(chunk), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_buckets(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each ``bucket`` group. The caller must use enough buckets to bound the group size."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def apply_kernel(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_as_batch(kernel(pa.concat_batches(bucket.to_batches())), arrow_schema)]
        )

    return (
        df.repartition(get_task_count(df.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(apply_kernel, schema)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def flatten_list_array(list_array: pa.ListArray) -> np.ndarray:
    """Flatten a list array into a NumPy array in row order."""
    return list_array.flatten().to_numpy(zero_copy_only=False)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within its segment, given contiguous segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        offsets(sizes)[:-1], sizes
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
