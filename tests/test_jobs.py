"""Job-level tests covering query plans, behaviour on empty input and the CLI."""

import logging
from pathlib import Path

import pytest

from shotwise import cli
from shotwise.plans import sequences
from shotwise.sinks.warehouse import Warehouse


def test_single_run_builds_windows_for_multiple_sensors_and_exports_csv_with_bom(
    spark, sample_dir, tmp_path
):
    selected_sensors = ["plasticizing_time", "max_switch_over_pressure"]
    first_sensor_df = sequences.prepare_sensor_windows(
        spark, sample_dir, out_dir=str(tmp_path), sensors=selected_sensors
    )
    second_sensor_df = (
        Warehouse(spark, str(tmp_path))
        .table(f"sensor_windows/{selected_sensors[1]}/windows")
        .read()
    )
    assert (
        first_sensor_df.count()
        == second_sensor_df.count()
        == second_sensor_df.exceptAll(first_sensor_df).count()
        > 0
    )
    sensors = "plasticizing_time,max_switch_over_pressure,cycle_time,max_injection_pressure,barrel_temperature_6"
    header = f"\ufefftime_stamp,{sensors}"
    assert {
        file.read_text().splitlines()[0]
        for file in Path(tmp_path, "exports/sensor_series").glob("*/*.csv")
    } == {header}


def test_cli_accepts_lists_and_requires_warehouse_for_resumable_jobs():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["time_buckets", "tables", "--methods", "min", "max"]
    ).methods == ["min", "max"]
    for job in ("ingest_cycle", "stream_main_product"):
        with pytest.raises(SystemExit):
            parser.parse_args([job, "tables"])


def test_help_and_readme_list_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    usage = cli.build_parser().format_help()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
