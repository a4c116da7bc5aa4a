"""Data skew handling: broadcast or salted lookup joins, and separate transforms for oversized groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shotwise.functions.frames import null_safe_join, typed_literal
from shotwise.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    materialize,
    materialize_with_metrics,
)

# At most this many keys can each hold more than 1/10,000 of the rows; the others need no salting.
_MAX_SALTED_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_sql("item", data_type.elementType)
        return f"8 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    if isinstance(data_type, MapType):
        accessors = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        return " + ".join(
            _byte_size_sql(f"{fn}({expr})", ArrayType(item_type))
            for fn, item_type in accessors.items()
        )
    return "8"


def estimate_total_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates the total in-memory size of rows with this schema."""
    row_bytes = " + ".join(
        _byte_size_sql(field.name, field.dataType) for field in schema
    )
    return F.expr(f"coalesce(sum(0L + {row_bytes}), 0)")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows for each salt."""
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / GROUP_ROWS.of(df)).alias("_salts")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
    )
    n_salts = coalesce("_salts", lit(1))
    # The partition ID distinguishes duplicate rows and is stable across task retries.
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), n_salts)
    left = null_safe_join(df, hot_keys, keys, "left").withColumn("_salt", salt)
    right = null_safe_join(lookup_df, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = null_safe_join(
        left.drop("_salts"), right.drop("_salts").hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


class LookupTable:
    """A table with a few rows per key, materialized with size metrics to choose a skew-safe join strategy."""

    def __init__(self, lookup_df: DataFrame):
        self.rows, (self.n_rows, self.n_bytes) = materialize_with_metrics(
            lookup_df, count("*"), estimate_total_bytes(lookup_df.schema)
        )

    def onto(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join to ``df`` by broadcast if this table is small, otherwise with salted keys. The join is null-safe."""
        if not keys:
            return join_lookup(df, self.rows, keys)
        if self.n_bytes <= BROADCAST_BYTES.of(df):
            return null_safe_join(df, broadcast(self.rows), keys, how)
        return _salted_join(df, self.rows, keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group lookup values to every row without shuffling a large group into one partition.

    Without keys, ``lookup_df`` must be the single row of a global aggregate, and is added as literal columns.
    """
    if not keys:
        values = zip(
            lookup_df.schema, lookup_df.first() or [None] * len(lookup_df.columns)
        )
        return df.withColumns(
            {
                field.name: typed_literal(value, field.dataType)
                for field, value in values
            }
        )
    return LookupTable(lookup_df).onto(df, keys, how)


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int, small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to the groups of at most ``limit`` rows and ``large`` to the others.

    ``small`` may hold an entire group in one task. ``large`` must produce the same result without doing so.
    """
    if not keys:
        return small(df) if df.count() <= limit else large(df)
    sizes = df.groupBy(*keys).agg(count("*").alias("_large_size"))
    oversized = LookupTable(sizes.filter(col("_large_size") > limit))
    if not oversized.n_rows:
        return small(df)
    flagged = oversized.onto(df, keys, "left")
    small_groups = flagged.filter("_large_size IS NULL").drop("_large_size")
    large_groups = flagged.filter("_large_size IS NOT NULL").drop("_large_size")
    return small(small_groups).unionByName(large(large_groups))
