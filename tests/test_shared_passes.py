"""Tests for tuning on large tables: models that share each pass over the shots match models trained separately."""

import numpy as np
import pytest
from shotwise.operators.kernels import ShardAggregator
from shotwise.sources.tables import read_table
from tests.support import settings


def spy_on_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)

    def record_call(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, record_call)
    return calls


def test_packed_and_unpacked_shards_produce_same_sums(spark):
    def compute_partial_sums(shard):
        return np.array([1, np.sqrt(shard["pair"]).sum()])

    df = (
        spark.range(0, 4000, numPartitions=40)
        .filter("id >= 100")
        .selectExpr("array(id / 3, id / 7) AS pair")
    )
    actual = ShardAggregator(df, many=True).of(compute_partial_sums)
    assert (
        list(actual) == list(ShardAggregator(df).of(compute_partial_sums))
        and actual[0] == 39
    )
