"""Run NumPy kernels on bounded chunks of a DataFrame: batches, size-checked groups, tiles and shards.

A kernel takes and returns a mapping from column names to arrays. A column of equal-length arrays
is passed in as a matrix, and a returned matrix becomes an array column.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, count, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shotwise.functions.frames import null_safe_join, to_struct_type
from shotwise.operators.skew import LookupTable
from shotwise.operators.splits import seeded_hash
from shotwise.session import materialize, get_task_count

Arrays = Mapping[str, np.ndarray]
GroupKernel = Callable[[Arrays], Arrays]
TileKernel = Callable[[Arrays, Arrays], Arrays]
Tables = Iterator[pa.Table]

# Results from small groups are buffered and emitted in batches of about this many rows.
_RESULT_BATCH_ROWS = 10_000
# Shards stay small until there are enough for parallelism, then grow up to the maximum size.
_MIN_SHARD_ROWS = 4_000
_TARGET_SHARDS = 16
_MAX_SHARD_ROWS = 100_000
# Maximum number of partial sums merged by one task, or by the driver in the final step.
_FAN_IN = 16
_CELLS_PER_TASK = 4


def to_arrays(table: pa.Table | pa.RecordBatch, skip: Sequence[str] = ()) -> Arrays:
    """Convert the table's columns to NumPy arrays, excluding those in ``skip``."""
    arrays = {}
    for name, column in zip(table.column_names, table.columns):
        if name in skip:
            continue
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_list(column.type):
            flat_values = column.flatten().to_numpy(zero_copy_only=False)
            arrays[name] = flat_values.reshape(
                len(column), len(flat_values) // max(len(column), 1)
            )
        else:
            arrays[name] = column.to_numpy(zero_copy_only=False)
    return arrays


def to_struct_list_array(sizes: np.ndarray, fields: Arrays) -> pa.Array:
    """Build an array-of-structs column in which row ``i`` holds the next ``sizes[i]`` entries of ``fields``."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _to_arrow(values: np.ndarray | pa.Array, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if values.ndim == 1:
        return pa.array(values, data_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), data_type.value_type), data_type
    )


def _keyed_result(
    arrays: Arrays, group: pa.Table, keys: Sequence[str], schema: pa.Schema
) -> pa.Table:
    value_arrays = [
        _to_arrow(arrays[field.name], field.type) for field in list(schema)[len(keys) :]
    ]
    key_arrays = [pa.repeat(group[key][0], len(value_arrays[0])) for key in keys]
    return pa.Table.from_arrays(key_arrays + value_arrays, schema=schema)


def _keyed_schema(rows: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType(
        [*(rows.schema[key] for key in keys), *to_struct_type(schema)]
    ).toNullable()


def _repartition_and_group(rows: DataFrame, keys: Sequence[str]):
    """Group with a fixed partition count so adaptive query execution does not coalesce partitions by size."""
    return (
        rows.repartition(get_task_count(rows.sparkSession), *keys) if keys else rows
    ).groupBy(*keys)


def map_vectors(vectors: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a row-preserving matrix-to-matrix function to a column of equal-length arrays."""

    @arrow_udf("array<double>")
    def run(column: pa.Array) -> pa.Array:
        return _to_arrow(
            func(to_arrays(pa.table({"vector": column}))["vector"]),
            pa.list_(pa.float64()),
        )

    return run(vectors)


def map_batches(
    rows: DataFrame, kernel: Callable[[Arrays], Iterator[Arrays]], schema: str
) -> DataFrame:
    """Run ``kernel`` on each batch of rows without a shuffle. It may yield any number of results."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for result in kernel(to_arrays(batch)):
                yield pa.record_batch(
                    [
                        _to_arrow(result[field.name], field.type)
                        for field in arrow_schema
                    ],
                    arrow_schema,
                )

    return rows.mapInArrow(run, schema)


def _apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[Tables], Tables],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to an iterator over the groups in each partition.

    This replaces ``applyInArrow``, which opens a stream per group and so costs milliseconds for each short run of shots.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ends = {len(batch)}.union(
                *(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
            )
            yield from (batch[start:end] for start, end in pairwise([0, *sorted(ends)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        groups = groupby(
            split_by_key(batches), lambda chunk: [chunk[key][0] for key in keys]
        )
        for result in func(pa.Table.from_batches(list(group)) for _, group in groups):
            results += filter(len, result.to_batches())
            n_rows += len(result)
            if n_rows >= _RESULT_BATCH_ROWS:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    if not keys:
        return rows.repartition(1).mapInArrow(run, schema)
    return (
        rows.repartition(get_task_count(rows.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(run, schema)
    )


def map_groups(
    rows: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Run ``kernel`` on each group and prepend the key columns to its result. The caller must bound group sizes."""
    output_schema = _keyed_schema(rows, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run(group: pa.Table) -> pa.Table:
        return _keyed_result(kernel(to_arrays(group, keys)), group, keys, arrow_schema)

    return _apply_per_group(rows, keys, partial(map, run), output_schema)


def map_group_batches(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[list[Arrays]], list[Arrays]],
    schema: str,
    pack_rows: int,
) -> DataFrame:
    """Like ``map_groups``, but call ``kernel`` on batches of groups totalling about ``pack_rows`` rows."""
    output_schema = _keyed_schema(rows, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run(groups: Tables) -> Tables:
        for first in groups:
            batch, n_rows = [first], len(first)
            while n_rows < pack_rows and (group := next(groups, None)) is not None:
                batch.append(group)
                n_rows += len(group)
            for group, arrays in zip(
                batch, kernel([to_arrays(group, keys) for group in batch]), strict=True
            ):
                yield _keyed_result(arrays, group, keys, arrow_schema)

    return _apply_per_group(rows, keys, run, output_schema)


def filter_groups(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    predicate: Callable[[Arrays], np.ndarray],
) -> DataFrame:
    """Filter each group by the row mask ``predicate`` computes from ``columns``. The caller must bound group sizes."""

    def run(group: pa.Table) -> pa.Table:
        return group.filter(predicate(to_arrays(group.select(columns))))

    return _apply_per_group(rows, keys, partial(map, run), rows.schema)


def map_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    kernel: TileKernel,
    schema: str,
    tile_rows: int,
    symmetric: bool = False,
    left_weight_col: str | None = None,
) -> DataFrame:
    """Run ``kernel`` over all left and right rows with matching keys, in tiles of about ``tile_rows`` rows per side.

    Both sides need an ``id`` and are read twice, so they should be materialized. Oversized groups
    are hashed into buckets (``_lane`` on the left, ``_shard`` on the right), and ``kernel`` runs once
    per bucket pair. It should reduce the tile to a few rows per left row. If both sides hold the same
    rows and the computation is ``symmetric``, only the upper triangle of tiles is computed. If a left row
    represents several rows, ``left_weight_col`` names the column holding that count.
    """

    def count_buckets(
        rows: DataFrame, name: str, weight_col: str | None = None
    ) -> DataFrame:
        return rows.groupBy(*keys).agg(
            ceil((F.sum(weight_col) if weight_col else count("*")) / tile_rows).alias(
                name
            )
        )

    bucket_counts = LookupTable(
        null_safe_join(
            count_buckets(left_df, "_lanes", left_weight_col),
            count_buckets(right_df, "_shards"),
            keys,
        )
    )
    tile_keys = [*keys, "_lane", "_shard"]

    def group_by_tile(rows: DataFrame, salt_col: str, replica_col: str):
        salted = bucket_counts.onto(rows, keys).selectExpr(
            # Re-alias the columns so both sides can come from the same DataFrame.
            *(f"{name} AS {name}" for name in rows.columns),
            f"pmod(xxhash64(id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return _repartition_and_group(
            salted.where("_lane <= _shard") if symmetric else salted, tile_keys
        )

    output_schema = _keyed_schema(left_df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return arrow_schema.empty_table()
        return _keyed_result(
            kernel(to_arrays(left, tile_keys), to_arrays(right, tile_keys)),
            left,
            keys,
            arrow_schema,
        )

    return (
        group_by_tile(left_df, "_lane", "_shard")
        .cogroup(group_by_tile(right_df, "_shard", "_lane"))
        .applyInArrow(run, output_schema)
    )


def materialize_shards(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Materialize the rows in pseudorandom shards of bounded size, determined only by their unique keys and the seed."""
    n_rows = rows.count()
    n_shards = max(
        min(n_rows // _MIN_SHARD_ROWS + 1, _TARGET_SHARDS),
        n_rows // _MAX_SHARD_ROWS + 1,
    )
    return materialize(
        rows.repartition(n_shards, seeded_hash(seed, key)).sortWithinPartitions(
            seeded_hash(seed, key), key
        )
    )


def _serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a shard into a single row in Arrow IPC format."""
    if non_empty := list(filter(len, batches)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, non_empty[0].schema) as writer:
            writer.write_batch(pa.concat_batches(non_empty))
        yield pa.record_batch({"shard": [sink.getvalue().to_pybytes()]})


class ShardAggregator:
    """Run repeated passes over the output of ``materialize_shards``, each summing one fixed-shape array per shard.

    Partial sums are tree-aggregated in a fixed order, so the result is deterministic and the driver
    collects a bounded number of them regardless of partition count. Set ``many`` for many lightweight passes:
    each shard is also materialized as one binary value to avoid per-pass row conversion, and a task handles several.
    """

    def __init__(self, rows: DataFrame, many: bool = False):
        self._partitions = rows.rdd.getNumPartitions()
        self._in_cells = many
        self._rows = rows.withColumn("_part", spark_partition_id())
        if many:
            serialized = materialize(
                self._rows.mapInArrow(_serialize_shard, "shard binary")
            )
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            self._rows = serialized.coalesce(
                max(parallelism, -(-self._partitions // _CELLS_PER_TASK))
            )

    def of(self, kernel: Callable[[Arrays], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``kernel`` over all shards. Requires at least one row."""
        schema = "_part int, total binary"
        is_serialized = self._in_cells

        def serialize_partial(partition_id: int, total: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "_part": pa.array([partition_id], pa.int32()),
                    "total": [total.tobytes()],
                }
            )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Tables:
            if is_serialized:
                for batch in batches:
                    yield from (
                        pa.ipc.open_stream(payload.as_buffer()).read_all()
                        for payload in batch["shard"]
                    )
            elif non_empty := list(filter(len, batches)):
                yield pa.Table.from_batches(non_empty)

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in map(to_arrays, read_shards(batches)):
                yield serialize_partial(shard["_part"][0], kernel(shard).astype(float))

        def merge_partials(group: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(item.as_py()) for item in group.sort_by("_part")["total"]
            )
            return pa.Table.from_batches(
                [serialize_partial(group["_parent"][0].as_py(), total)]
            )

        partials = self._rows.mapInArrow(compute_partials, schema)
        n_partials = self._partitions
        while n_partials > _FAN_IN:
            children = partials.withColumn("_parent", expr(f"_part div {_FAN_IN}"))
            partials = children.groupBy("_parent").applyInArrow(merge_partials, schema)
            n_partials = -(-n_partials // _FAN_IN)
        return sum(np.frombuffer(total) for _, total in sorted(partials.collect()))
