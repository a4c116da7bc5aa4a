"""Check t-SNE gradient descent optimizations against the naive implementation."""

import numpy as np
import pytest

from shotwise.operators.kernels import map_group_batches
from tests.support import assert_same_rows, settings


def test_group_batches_contain_complete_groups_and_have_bounded_size(spark):
    def count_rows_per_group(groups):
        assert len(groups) <= 4
        return [{"size": np.array([len(group["id"])])} for group in groups]

    df = spark.range(300).selectExpr("id", "nullif(id % 100, 0) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = map_group_batches(
            df, ["key"], count_rows_per_group, "size int", pack_rows=10
        )
        assert_same_rows(actual, [(key or None, 3) for key in range(100)])
