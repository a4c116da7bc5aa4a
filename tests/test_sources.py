"""Tests for parsing malformed values, CDC messages and CSV files. All malformed test data is synthetic."""

import json
import re
from datetime import date, datetime, timezone
from itertools import product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shotwise.functions import cells, times
from shotwise.functions.frames import create_local_df
from shotwise.plans import defects, ingest
from shotwise.sources.connectors import conform_to_schema, kafka_records_to_messages
from shotwise.sources.csv_files import read_lines
from shotwise.sources.tables import read_table
from tests import support
from tests.support import (
    BASE_TIMESTAMP,
    offset_timestamp,
    assert_same_rows,
    write_tables,
)

PARSER_CASES = {
    cells.number: {" -1.5e2 ": -150.0, "+.5": 0.5, "3.": 3.0}
    | dict.fromkeys(
        ["", "nan", "inf", "1e999", "1d", "0x1p3", "1,204.5", "1.2.3", "1\n", "٣", None]
    ),
    cells.grouped_number: {"1,874": 1874.0, " 12 ": 12.0, "-": None, ",": None},
    cells.kilo_number: {
        "1.25K": 1250.0,
        "3 k": 3000.0,
        "-7": -7.0,
        "K": None,
        "OVER": None,
        None: None,
    },
    cells.valid_time: {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    | dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "0000-01-01 00:00:00",
        ]
    )
    | dict.fromkeys(
        [
            "2024-1-01 00:00:00",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00\n",
            " 2024-01-01 00:00:00",
        ]
    ),
    cells.valid_date: {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-30": None,
        "2024-02-29 ": None,
        "2024": None,
    },
    cells.stripped: {"　\t a\xa0b \xa0\n": "a\xa0b", "​x": "​x", "  ": ""},
}


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_cell_parsers(spark, reader):
    input_df = create_local_df(spark, zip(PARSER_CASES[reader]), "text string")
    assert (
        dict(input_df.select("text", reader("text")).collect()) == PARSER_CASES[reader]
    )


def test_number_parser_matches_decimal_regex_on_short_strings(spark):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("01.+-eE df\t", repeat=length)
    ]
    parsed_df = create_local_df(spark, zip(texts), "text string").select(
        "text", cells.number("text")
    )
    assert dict(parsed_df.collect()) == {
        text: float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    }


def test_time_arithmetic_ignores_daylight_saving_and_clamps_to_month_end(spark):
    timestamp = datetime(2024, 3, 31, 13, 30, 0, 250)
    seconds = int(timestamp.replace(tzinfo=timezone.utc).timestamp())
    result_df = create_local_df(spark, [(timestamp,)], "at timestamp_ntz").select(
        times.epoch_seconds("at"),
        times.from_epoch_micros(times.epoch_micros("at")),
        times.months_before(col("at"), 1),
    )
    assert tuple(result_df.first()) == (
        seconds,
        timestamp,
        datetime(2024, 2, 29, 13, 30, 0, 250),
    )


EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [
            '"',
            ",",
            "\\",
            "\n",
            "\r",
            "\r\n",
            " ",
            "\t",
            "#",
            "\0",
            "\ufeff",
            "idx",
            "점검",
        ]
    ),
    max_size=6,
)


# Shrinking is disabled because each example runs a full Spark job.
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    notes=st.lists(EDGE_CASE_TEXT.map("".join) | st.text(), min_size=150, max_size=150),
    reading=st.floats(-1e300, 1e300),
)
def test_shots_round_trip_through_csv_staging(spark, tmp_path_factory, notes, reading):
    timestamp = offset_timestamp(microseconds=123_456)
    rows = [
        {
            "idx": idx,
            "time_stamp": timestamp,
            "machine_name": note,
            "additional_info_2": note[::-1],
            "cycle_time": reading / (idx + 1),
        }
        for idx, note in enumerate(notes)
    ]
    ingested_df = ingest.ingest_shots(
        spark, write_tables(tmp_path_factory.mktemp("shots"), shots=rows)
    )
    assert sorted(map(tuple, ingested_df.select(*rows[0]).collect())) == [
        tuple(row.values()) for row in rows
    ]


def test_csv_staging_distinguishes_null_and_empty_tags(spark, tmp_path):
    point = {
        "measurement": "line25_scale",
        "field_name": "Weight",
        "field_value": 0.1 + 0.2,
        "point_time": offset_timestamp(milliseconds=7),
    }
    tags = [None, "", " ", "\\N", '""']
    data_dir = write_tables(
        tmp_path, weight_points=[point | {"cavity": tag} for tag in tags * 2]
    )
    ingested_df = ingest.ingest_weights(spark, data_dir, now=offset_timestamp(hours=1))
    assert_same_rows(
        ingested_df,
        [(point["point_time"], "line25_scale", None, tag, 0.1 + 0.2) for tag in tags],
    )


def test_csv_exports_are_parsed_with_per_file_headers(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        '\ufeffdefective,note,"produced"\r\n5,"a, ""b""","1,000"\r\n\r\n3\r\n,,\r\n8,total,1000\r\n'
    )
    (export_dir / "b.csv").write_text(
        "produced\n" + "".join(f"{number}\n" for number in range(2, 900)) + "total\n"
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        ledger_df = defects.parse_ledger(
            read_table(spark, write_tables(tmp_path), "defect_sheets"),
            read_lines(spark, str(export_dir)),
        )
    expected = [
        (2, 1000.0, 0.005),
        (4, 0.0, None),
        (5, 0.0, 0.0),
        *((line, float(line), 0.0) for line in range(2, 900)),
    ]
    assert_same_rows(ledger_df.select("row_no", "produced", "defect_rate"), expected)


def test_conform_to_schema_maps_source_names_and_fills_missing_columns(spark, tiny_dir):
    source_df = create_local_df(
        spark,
        [("7", BASE_TIMESTAMP, "ERR", 1, "x")],
        "idx string, TimeStamp timestamp_ntz, Cycle_Time string, NGmark int, other string",
    )
    shots_df = conform_to_schema(source_df, "shots")
    assert shots_df.dtypes == read_table(spark, tiny_dir, "shots").dtypes
    assert {
        name: value for name, value in shots_df.first().asDict().items() if value
    } == {"idx": 7, "time_stamp": BASE_TIMESTAMP, "ngmark": 1}


def test_kafka_records_get_unique_offsets_preserving_partition_order(spark):
    sent_at = BASE_TIMESTAMP.replace(tzinfo=timezone.utc)
    records = [
        (partition, offset, sent_at, None, f"{partition}/{offset}".encode())
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    kafka_df = create_local_df(
        spark,
        records,
        "partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    messages = sorted(kafka_records_to_messages(kafka_df).collect())
    assert [row.msg_value for row in messages] == ["0/0", "1/0", "0/1", "1/1"]
    assert len({row.msg_offset for row in messages}) == 4 and {
        row.msg_time for row in messages
    } == {BASE_TIMESTAMP}
