"""Deterministic shuffles, train/test splits and folds of labelled shots. Each shot needs a unique ``idx``.

Randomness comes from a hash of the key and the seed, so results do not depend on partitioning
or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from shotwise.operators.ordering import with_position

SEED = 42
FOLDS = 5


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the seed and the keys."""
    return xxhash64(xxhash64(*keys), lit(seed).cast("bigint"))


def _assign_subset(rows: DataFrame, is_train: Column, seed: int) -> DataFrame:
    ranked = with_position(rows, ["class_label"], [seeded_hash(seed, "idx"), "idx"])
    return ranked.select(
        *rows.columns, when(is_train, "train").otherwise("test").alias("subset")
    )


def shuffled(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_position``, a random permutation of 0 to n - 1."""
    ranked = with_position(rows, [], [seeded_hash(seed, "idx"), "idx"])
    return ranked.select(*rows.columns, col("position").alias("shuffle_position"))


def split_by_class(
    rows: DataFrame, percent: int = 70, seed: int = SEED, upwards: bool = False
) -> DataFrame:
    """Add ``subset``: 'train' for ``percent`` of each class, rounded down (up if ``upwards``), otherwise 'test'."""
    return _assign_subset(
        rows,
        expr(f"position < (group_size * {percent} + {99 if upwards else 0}) div 100"),
        seed,
    )


def split_for_novelty(
    rows: DataFrame, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Add ``subset``: 'train' for ``size`` normal shots, 'test' for the others and all outliers.

    If ``size`` is None or exceeds the number of normal shots n, the training size is ``4 * (n // 5)``.
    """
    train_size = expr("4 * (group_size div 5)")
    if size is not None:
        train_size = when(col("group_size") >= size, size).otherwise(train_size)
    return _assign_subset(
        rows, (col("class_label") == 0) & (col("position") < train_size), seed
    )


def with_stratified_folds(rows: DataFrame) -> DataFrame:
    """Add ``fold`` by splitting each class, in ``idx`` order, into ``FOLDS`` contiguous folds of nearly equal size."""
    ranked = with_position(rows, ["class_label"], ["idx"])
    return ranked.selectExpr(
        *rows.columns, f"int({FOLDS} * position div group_size) AS fold"
    )
