"""Unit tests for operator correctness and cluster safety, using synthetic rows."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from shotwise.functions.frames import create_local_df
from shotwise.operators import series
from shotwise.operators.kernels import ShardAggregator, map_groups, map_tiles
from shotwise.operators.ordering import with_position, with_running_total
from shotwise.operators.quantiles import ValueCounts
from shotwise.operators.scaling import (
    fit_standard_scaler,
    impute_with_row_mean,
    standardize,
    unstandardize,
)
from shotwise.operators.skew import LookupTable, join_lookup
from shotwise.session import get_checkpoint_dir
from tests.support import assert_same_rows, to_sorted_pandas, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, n_rows=6000):
    """Build a skewed DataFrame in which two thirds of the rows have a null key."""
    return spark.range(n_rows).selectExpr(
        "id", "IF(id % 3 = 0, id % 100, NULL) AS name"
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_positions_and_running_totals_distribute_hot_key_across_partitions(spark):
    expected = to_sorted_pandas(make_skewed_df(spark), "id")
    groups = expected.groupby("name", dropna=False).id
    with settings(spark, NO_COALESCING):
        positioned_df = with_position(make_skewed_df(spark), ["name"], ["id"])
        assert max_partition_fraction(positioned_df) < 0.25
        actual = to_sorted_pandas(
            with_running_total(positioned_df, ["name"], ["id"], "id"), "id"
        )
    assert list(actual.position) == list(groups.cumcount()) and list(
        actual.group_size
    ) == list(groups.transform("size"))
    assert list(actual.weight_before) == list(groups.cumsum() - expected.id)


def test_large_lookup_is_not_broadcast_and_hot_key_is_salted(spark, no_broadcast):
    df = make_skewed_df(spark)
    with settings(spark, NO_COALESCING):
        joined_df = join_lookup(
            df, df.groupBy("name").agg(count("*").alias("size")), ["name"]
        )
        assert max_partition_fraction(joined_df) < 0.25
    assert_same_rows(
        joined_df,
        [(row_id, name, 4000 if name is None else 20) for row_id, name in df.collect()],
    )


@pytest.mark.parametrize(
    "holder",
    [
        "text",
        "binary(text)",
        "array(struct(text))",
        "map('key', text)",
        "map(text, array(1, NULL))",
    ],
)
def test_lookup_size_includes_long_values_in_scalar_and_nested_types(spark, holder):
    text_df = spark.range(4).selectExpr("id", "repeat('x', 10000) AS text")
    lookup = LookupTable(
        text_df.selectExpr("id", f"IF(id > 0, {holder}, NULL) AS fact")
    )
    assert lookup.n_rows == 4 and 30_000 < lookup.n_bytes < 31_000


def test_tiles_have_bounded_size_and_cover_each_row_pair_once(spark):
    def count_tile_rows(query_rows, reference_rows):
        ones = np.ones_like(query_rows["id"])
        return {
            "id": query_rows["id"],
            "met": ones * len(reference_rows["id"]),
            "company": ones * len(ones),
        }

    df = make_skewed_df(spark, 900)
    actual = to_sorted_pandas(
        map_tiles(
            df,
            df,
            ["name"],
            count_tile_rows,
            "id bigint, met bigint, company bigint",
            100,
        ),
        "id",
    )
    assert actual[["met", "company"]].max(axis=None) < 140
    assert list(actual.groupby("id").met.sum()) == [3, 600, 600] * 300


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark):
    def count_rows(group):
        return {"size": np.array([len(group["id"])])}

    df = make_skewed_df(spark).withColumn("half", expr("string(id % 2)"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = map_groups(df, ["name", "half"], count_rows, "size bigint")
        assert_same_rows(actual, df.groupBy("name", "half").count())


def test_tree_aggregation_sums_across_many_partitions(spark):
    total = ShardAggregator(spark.range(0, 1000, numPartitions=40)).of(
        lambda batch: np.array([len(batch["id"]), batch["id"].sum()])
    )
    assert total.tolist() == [1000, 499_500]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(rng.standard_t(1, (600, 3)), columns=list("abc")).round({"b": 0})
    pdf = pdf.mask(rng.random(pdf.shape) < 0.05).assign(id=range(600))
    pdf["name"] = (
        ["hot"] * 400 + [None] * 120 + ["blind"] * 60 + ["few"] * 19 + ["single"]
    )
    return pdf.assign(c=pdf.c.where(pdf.name != "blind"))


def to_spark_df(spark, readings):
    return spark.createDataFrame(readings).replace(float("nan"), None)


def test_quantiles_are_exact_for_groups_of_any_size(spark, readings, limits):
    probabilities = [0.0, 0.025, 0.5, 1.0]
    expected = [
        (
            group.name.iloc[0],
            column,
            (
                group[column].quantile(probabilities).tolist()
                if group[column].count()
                else None
            ),
        )
        for _, group in readings.groupby("name", dropna=False)
        for column in "abc"
    ]
    counts = ValueCounts(to_spark_df(spark, readings), ["name"], list("abc"))
    assert_same_rows(counts.named(counts.quantiles(probabilities)), expected)


@pytest.mark.parametrize(("length", "step"), [(1, 1), (4, 1), (4, 3), (11, 2), (2, 5)])
def test_sliding_windows_span_blocks_and_restart_after_invalid_rows(
    spark, monkeypatch, length, step
):
    monkeypatch.setattr(series, "BLOCK", 8)
    invalid_positions = [-1, 0, 17, 18, 45, 90]
    df = spark.range(90).selectExpr("id AS position", "id * 10 AS value")
    actual = series.sliding_windows(
        df, [], ["value"], length, step, valid=~col("position").isin(invalid_positions)
    )
    starts = [
        start
        for low, high in zip(invalid_positions, invalid_positions[1:])
        for start in range(low + 1, high - length + 1, step)
    ]
    assert_same_rows(
        actual,
        [
            (start, list(range(10 * start, 10 * (start + length), 10)))
            for start in starts
        ],
    )


def test_merging_overlapping_windows_restores_original_series(spark):
    df = spark.range(2500).selectExpr("id AS position", "sin(id) AS value")
    assert_same_rows(
        series.merge_overlapping_windows(
            series.sliding_windows(df, [], ["value"], 100), [], "value"
        ).drop("n_predictions"),
        df,
    )


def test_standardize_round_trip(spark, readings):
    df = to_spark_df(spark, readings)
    scaler = fit_standard_scaler(df, ["name"], "abc")
    assert_same_rows(
        unstandardize(
            standardize(df, ["name"], "abc", scaler), ["name"], "abc", scaler
        ),
        df,
    )


def test_nulls_are_imputed_with_row_mean(spark):
    df = create_local_df(
        spark, [(None, 2.0, 4.0), (None, None, None)], "a double, b double, c double"
    )
    assert_same_rows(impute_with_row_mean(df, "abc"), [(3.0, 2.0, 4.0)])
