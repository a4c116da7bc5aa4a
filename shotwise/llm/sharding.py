"""A reproducible shuffle into shards of equal row counts, implemented with DataFrame functions only.

Rows are indexed consecutively, and a seeded permutation maps each index to a position in the shuffled
order, from which the shard and slot are computed. The permutation is a Feistel network over the smallest
square domain that covers all indices, with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002).
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from shotwise.llm.corpus import materialize
from shotwise.operators.ordering import with_position

_FEISTEL_ROUNDS = 6


def permute_index(index: Column, count: int, seed: int = 0) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``count - 1``."""
    radix = isqrt(max(count, 1) - 1) + 1

    def apply_feistel_round(value: Column, round_key: Column) -> Column:
        left = call_function("div", value, lit(radix))
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(lit(seed), round_key, right), lit(radix))) % radix
        )

    def encrypt(value: Column) -> Column:
        return aggregate(
            lit(list(range(_FEISTEL_ROUNDS))), value.cast("long"), apply_feistel_round
        )

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encrypt(value))

    # Cycle walking visits each out-of-range value at most once, and at most that many rows need it.
    n_out_of_range = radix * radix - count
    permuted = encrypt(index)
    return aggregate(
        array_repeat(lit(0), when(permuted < count, 0).otherwise(n_out_of_range)),
        permuted,
        cycle_walk,
    )


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Rows are indexed by the ``order_by`` columns, so the result is independent of the input's physical layout.
    Nulls sort first. Tied rows get distinct positions, which they may swap between runs. Existing ``shard`` and
    ``slot`` columns are replaced, all other columns are preserved, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    tiebreaker = monotonically_increasing_id().alias("tie")
    packed = materialize(
        df.select(struct(*order_by).alias("key"), tiebreaker, struct("*").alias("row"))
    )
    numbered = with_position(packed, [], ["key", "tie"])
    shuffled = numbered.select(
        "row", permute_index(col("position"), packed.count(), seed).alias("place")
    )
    return shuffled.select(
        *(
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        (col("place") % n_shards).cast("int").alias("shard"),
        expr(f"place DIV {n_shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot.

    Range partitioning spreads slots across tasks, so a shard can be far larger than a single task could write.
    """
    partitioned = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)
