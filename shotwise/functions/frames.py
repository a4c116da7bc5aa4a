"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from shotwise.functions.times import timestamp_literal

_COLUMNS_PER_METHOD = 12


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = to_struct_type(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def typed_literal(value, data_type: DataType) -> Column:
    """Convert a collected value to a literal of its original Spark type."""
    return (
        timestamp_literal(value) if isinstance(value, datetime) else lit(value)
    ).cast(data_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The output takes its join key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated once per row, in a small generated method.

    Catalyst inlines a projected expression into every filter that references it, which would parse the
    same string repeatedly. It also collapses wide projections into methods too large for the JVM to
    compile. Neither optimization applies to generator output.
    """
    select_exprs = {name: name for name in df.columns}
    for batch_index, names in enumerate(batched(columns, _COLUMNS_PER_METHOD)):
        struct_col = struct(*(columns[name].alias(name) for name in names))
        df = df.select("*", explode(array(struct_col)).alias(f"_values_{batch_index}"))
        select_exprs.update({name: f"_values_{batch_index}.{name}" for name in names})
    return df.selectExpr(*select_exprs.values())
