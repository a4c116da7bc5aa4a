"""Weighted source mixing, implemented with DataFrame functions only.

Each source is assigned a word budget. Its documents are sampled in a seeded random order, over multiple epochs
if needed, until the budget is met exactly. Running totals are computed over range partitions, so a large source
is distributed across many tasks, and neither the size nor the number of sources is limited.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shotwise.llm.corpus import deduplicate_by_key, materialize
from shotwise.llm.words import WORD_PATTERN
from shotwise.operators.ordering import with_position, with_running_total
from shotwise.operators.skew import join_lookup

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_position(sources, [], [col("source").asc_nulls_last()])
        weight_idx = (col("position") % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            get(lit(list(map(float, weights))), weight_idx).alias("weight")
        )

    return assign_weights


def weights_by_name(weights: dict[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(float(default)))
    )


def with_source_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weighted portion of ``total_share`` times the total word count.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Each iteration runs one aggregation over the sources and increases the words allocated per unit of weight.
    """
    size = col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = max_epochs * size < scale * weight
        remaining_budget = total_share * F.sum(size) - F.sum(
            when(is_capped, max_epochs * size).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(scale * weight, (max_epochs * size).cast("double"))
            )
        scale = next_scale


def _row_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("key")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``source``, ``text_hash``, the row's ``size`` in words, its source's ``source_size`` and
    ``target``, and ``taken``, the words sampled across all epochs. Per source, ``taken`` sums to the rounded target.

    A null source is treated as a source of its own. Null or blank texts have size 0 and are never sampled.
    Duplicate rows and rows with a null id count as separate documents. Other columns are ignored, and empty
    input produces empty output.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    keyed_sizes = docs.select(
        _row_key(), size.alias("size"), monotonically_increasing_id().alias("row")
    )
    sizes = materialize(keyed_sizes.select("key.*", "size", "row"))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = with_source_targets(
        materialize(weighting(sources)), total_share, max_epochs
    )

    order_by = [xxhash64(lit(seed), "doc_id", "text_hash"), "doc_id", "row"]
    running_totals = join_lookup(
        with_running_total(sizes, ["source"], order_by, "size"), targets, ["source"]
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - col("weight_before"), lit(0))
    )
    n_sampled = full_epochs * col("size") + partial_epoch_words
    return running_totals.select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from ``plan_mix``, returning a row with the columns of ``docs`` each time a document is sampled.

    In each source, the document that exhausts the budget is truncated after its last sampled word, and its
    ``n_chars`` is updated if that column exists. Rows with the same id, source and text are all emitted from
    one representative row.
    """
    unique_docs = deduplicate_by_key(docs.select(_row_key(), struct("*").alias("row")))
    allocations = plan.filter("taken > 0").select(
        struct("doc_id", "source", "text_hash").alias("key"), "size", "taken"
    )
    samples = unique_docs.join(allocations, "key").select(
        "row",
        "size",
        explode(sequence("taken", lit(1), -col("size"))).alias("words_left"),
    )
    text_prefix = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, col("words_left").cast("int")),
        "",
    )
    truncated = col("row").withField("text", text_prefix)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length(text_prefix).cast(docs.schema["n_chars"].dataType)
        )
    return samples.select(
        when(expr("words_left < size"), truncated).otherwise(col("row")).alias("row")
    ).select("row.*")
