"""Time series operators: sampling intervals, resampling, and building and merging sliding windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
)

from shotwise.functions.frames import null_safe_join
from shotwise.operators.ordering import with_position, with_previous, with_running_total
from shotwise.operators.skew import join_lookup
from shotwise.session import materialize, get_task_count

# Input length of the sequence models, in time steps.
WINDOW_SIZE = 100
# Long series are partitioned into blocks of this many positions, so that no task holds an entire series.
BLOCK = 1024


def with_sampling_intervals(
    df: DataFrame, keys: Sequence[str], seconds: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add each series' ``n_intervals``, ``is_regular`` and ``step_seconds``, and each row's ``time_index``.

    A regularly sampled series is indexed by its timestamps. Any other is indexed by row position, with step 1.
    """
    indexed_df = with_position(df, keys, [seconds, *tiebreak])
    return join_lookup(
        indexed_df, summarize_sampling_intervals(indexed_df, keys, seconds), keys
    ).selectExpr(
        *df.columns,
        "n_intervals",
        "is_regular",
        "step_seconds",
        f"IF(is_regular, {seconds}, position) AS time_index",
    )


def summarize_sampling_intervals(
    indexed_df: DataFrame, keys: Sequence[str], seconds: str
) -> DataFrame:
    """Return ``n_values`` and sampling interval statistics per series. The input must have row positions."""
    intervals = with_previous(indexed_df, keys, seconds).withColumn(
        "step", col(seconds) - col("previous")
    )
    return (
        intervals.groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            count_distinct("step").alias("n_intervals"),
            F.min("step").alias("step"),
        )
        .withColumn("is_regular", expr("n_intervals = 1 AND step > 0"))
        .selectExpr(
            *keys,
            "n_values",
            "n_intervals",
            "is_regular",
            "IF(is_regular, step, 1) AS step_seconds",
        )
    )


def resample(
    df: DataFrame, keys: Sequence[str], seconds: str, width: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate each series into buckets of ``width`` seconds, aligned to its first timestamp.

    Returns ``bucket_start`` in seconds, ``position``, ``n_rows`` and the aggregates. Empty buckets are kept,
    with null aggregates; they are generated per block, so a long outage does not overload one task.
    """
    if width < 1:
        raise ValueError("the bucket width must be at least one second")
    bounds = materialize(
        df.groupBy(*keys).agg(
            F.min(seconds).alias("_from"), F.max(seconds).alias("_to")
        )
    )
    start = expr(f"{seconds} - ({seconds} - _from) % {width} AS bucket_start")
    aggregated = (
        join_lookup(df, bounds, keys)
        .groupBy(*keys, start)
        .agg(count("*").alias("n_rows"), *agg_exprs)
    )
    blocks = bounds.selectExpr(
        *keys,
        "_from",
        "_to",
        f"explode(sequence(_from, _to, {BLOCK * width}L)) AS _block",
    )
    buckets = blocks.repartition(
        get_task_count(df.sparkSession), *keys, "_block"
    ).selectExpr(
        "*",
        f"explode(sequence(_block, least(_to, _block + {BLOCK * width - 1}L), {width}L)) AS bucket_start",
    )
    buckets = buckets.selectExpr(
        *keys, "bucket_start", f"(bucket_start - _from) div {width} AS position"
    )
    return null_safe_join(buckets, aggregated, [*keys, "bucket_start"], "left").fillna(
        0, "n_rows"
    )


def _with_segment_start(indexed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_origin``, the position after the previous invalid row, or 0 if there is none."""
    counted = with_running_total(
        indexed_df.withColumn("_bad", expr("int(NOT _valid)")),
        keys,
        ["position"],
        "_bad",
    )
    segment_keys = [*keys, "weight_before"]
    return join_lookup(
        counted,
        counted.groupBy(*segment_keys).agg(F.min("position").alias("_origin")),
        segment_keys,
    )


def sliding_windows(
    indexed_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    length: int,
    step: int = 1,
    valid: Column | None = None,
) -> DataFrame:
    """Build windows of ``length`` positions at stride ``step``, with ``window_start`` and one array per column.

    Windows containing a row that is not ``valid`` are dropped, and the stride restarts after that
    row. Rows are shuffled once, in overlapping blocks, and only then exploded into windows.
    """
    if length < 1 or step < 1:
        raise ValueError("the window length and the step must be positive")
    flagged = indexed_df.withColumn("_valid", lit(True) if valid is None else valid)
    needs_segments = step > 1 and valid is not None
    flagged = (
        _with_segment_start(flagged, keys)
        if needs_segments
        else flagged.withColumn("_origin", lit(0))
    )
    block_rows = flagged.filter("_valid").selectExpr(
        *keys,
        f"struct(position, (position - _origin) % {step} = 0 AS _starts, {', '.join(columns)}) AS _row",
        f"explode(sequence(greatest(position - {length - 1}, 0) div {BLOCK}, position div {BLOCK})) AS _block",
    )
    blocks = (
        block_rows.repartition(get_task_count(indexed_df.sparkSession), *keys, "_block")
        .groupBy(*keys, "_block")
        .agg(sort_array(collect_list("_row")).alias("_rows"))
    )
    is_complete = (
        f"get(_rows, i + {length - 1}).position = _rows[i].position + {length - 1}"
    )
    starts_in_block = f"_rows[i]._starts AND _rows[i].position div {BLOCK} = _block"
    columnar = blocks.selectExpr(
        *keys,
        *(f"_rows.{name}" for name in ("position", *columns)),
        f"filter(sequence(0, size(_rows) - 1), i -> {starts_in_block} AND {is_complete}) AS _firsts",
    )
    return (
        columnar.select("*", explode_outer("_firsts").alias("_first"))
        .filter("_first IS NOT NULL")
        .selectExpr(
            *keys,
            "position[_first] AS window_start",
            *(f"slice({name}, _first + 1, {length}) AS {name}" for name in columns),
        )
    )


def merge_overlapping_windows(
    windows: DataFrame, keys: Sequence[str], array_col: str, first_position: int = 0
) -> DataFrame:
    """Merge overlapping windows, one row per ``window_start``, into a median per ``series_position``.

    Windows are shuffled to the blocks they overlap and only then exploded. A position has at most
    one value per window offset, which bounds the group size. Missing values are ignored.
    """
    window_end = f"window_start + size({array_col}) - 1"
    blocks = windows.filter(size(array_col) > 0).selectExpr(
        *keys,
        "window_start",
        array_col,
        f"explode(sequence(window_start div {BLOCK}, ({window_end}) div {BLOCK})) AS _block",
    )
    exploded = (
        blocks.repartition(get_task_count(windows.sparkSession), *keys, "_block")
        .select(
            *keys,
            "_block",
            "window_start",
            posexplode(array_col).alias("_place", "_value"),
        )
        .withColumn("series_position", col("window_start") + col("_place"))
        .filter(
            f"series_position div {BLOCK} = _block AND series_position >= {first_position}"
        )
        .filter("abs(_value) < double('inf')")
    )
    sorted_values = exploded.groupBy(*keys, "_block", "series_position").agg(
        sort_array(collect_list("_value")).alias("_all")
    )
    return sorted_values.selectExpr(
        *keys,
        "series_position",
        "bigint(size(_all)) AS n_predictions",
        "_all[(size(_all) - 1) div 2] / 2 + _all[size(_all) div 2] / 2 AS median_value",
    )
