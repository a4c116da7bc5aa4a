"""Deduplicate rows by key and compute upserts against existing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, min_by, struct

from shotwise.functions.frames import null_safe_join


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, optionally with the key's row count as ``count_col``.

    Uses an aggregate rather than a window so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, count("*").alias("_copies"))
        .selectExpr(
            *(name if name in keys else f"_first.{name}" for name in df.columns),
            *([f"_copies AS {count_col}"] if count_col else []),
        )
    )


def compute_upserts(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``changes`` inserts or modifies. Columns absent from ``changes`` keep their existing values."""
    before = existing.select(*keys, struct(*existing.columns).alias("_before"))
    after = struct(
        *(
            name if name in changes.columns else f"_before.{name}"
            for name in existing.columns
        )
    )
    joined = null_safe_join(changes, before, keys, "left").select(
        "_before", after.alias("_after")
    )
    return joined.filter("_after IS DISTINCT FROM _before").select("_after.*")


def build_patches(
    updates: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Merge partial updates, each stored in a ``document`` map column, into one patch per key.

    A patch column is null if no update sets it. Otherwise its ``value`` field, which may itself be
    null, comes from the latest update by ``order_by`` that sets it.
    """
    return updates.groupBy(col("document")[key].alias(key)).agg(
        *(
            expr(
                f"max(IF(map_contains_key(document, '{name}'), "
                f"named_struct('at', {order_by}, 'value', document['{name}']), NULL)) AS {name}"
            )
            for name in columns
        )
    )


def apply_patches(existing: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Apply patches from ``build_patches`` and return the full row for each patched key."""
    patch_cols = {name: f"_patch_{name}" for name in patches.columns if name != key}
    return null_safe_join(
        patches.withColumnsRenamed(patch_cols), existing, [key], "left"
    ).selectExpr(
        *(
            (
                f"nvl2({patch_cols[name]}, {patch_cols[name]}.value, {name}) AS {name}"
                if name in patch_cols
                else name
            )
            for name in existing.columns
        )
    )
