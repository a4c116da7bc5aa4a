"""Helpers for building small input tables and comparing results. All rows built here are synthetic."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shotwise.functions.frames import to_struct_type
from shotwise.schema import BASE_SENSORS, TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 9, 12)


def offset_timestamp(**offset) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to Parquet with the given rows. Missing fields are null; omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(to_struct_type(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def serialize_change_event(document: Mapping) -> str:
    return json.dumps({"payload": json.dumps({"fullDocument": document}, default=str)})


def feed(*documents: Mapping, sent_at: datetime = BASE_TIMESTAMP) -> list[dict]:
    """Build one change feed message per document, with offsets starting at 0."""
    return [
        {
            "msg_offset": offset,
            "msg_time": sent_at,
            "msg_value": serialize_change_event(doc),
        }
        for offset, doc in enumerate(documents)
    ]


def make_labelled_shots(values: np.ndarray, labels: Iterable[int]) -> list[dict]:
    """Build one production run of labelled shots, one minute apart, from the given base sensor values."""
    return [
        {
            "idx": idx,
            "machine_name": "m",
            "epoch_seconds": 60.0 * idx,
            "class_label": int(label),
        }
        | dict(zip(BASE_SENSORS, row))
        for idx, (row, label) in enumerate(zip(values.tolist(), labels))
    ]


def write_skewed_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, skewing about a third of the rows to one key or value and injecting nulls, NaNs and infinities."""
    rng = np.random.default_rng(7)
    skewed_columns = {
        "shots": ("machine_name", "additional_info_1"),
        "shot_landing": ("idx",),
        "shot_changes": ("msg_value",),
        "labeled_shots": ("machine_name", "epoch_seconds", *BASE_SENSORS),
        "vibration_readings": ("sensor_id",),
    }
    non_nullable_columns = {
        "idx",
        "doc_id",
        "reading_id",
        "sensor_id",
        "sheet_name",
        "row_no",
    }
    corruption_rates = {
        "shots": 0.01,
        "shot_landing": 0.03,
        "vibration_readings": 0.002,
        "defect_sheets": 0.05,
    }
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        template_row = dict(rows[-2])
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(
                    {
                        column: template_row[column]
                        for column in skewed_columns.get(name, ())
                    }
                )
            for column, value in row.items():
                if (
                    column not in non_nullable_columns
                    and rng.random() < corruption_rates.get(name, 0)
                ):
                    row[column] = (
                        rng.choice([math.inf, -math.inf, math.nan])
                        if isinstance(value, float)
                        else None
                    )
        if name in ("reconstructions", "window_predictions", "weight_points"):
            rows += [template_row] * (len(rows) // 2)
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.5f}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in result.columns))
        if isinstance(result, pa.Table)
        else result
    )
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a 1e-9 tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _values_match(left, right), f"{left} != {right}"
