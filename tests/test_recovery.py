"""Failure recovery and restart tests for tables, ingest cycles and streams."""

from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from shotwise.functions.frames import create_local_df
from shotwise.plans import ingest
from shotwise.schema import FEATURES
from shotwise.sinks.folders import VersionedDirectory
from shotwise.sinks.tables import KeyedTable
from shotwise.sinks.warehouse import Warehouse
from shotwise.sources.arrivals import IncrementalFileSource
from shotwise.streaming import jobs as streams
from tests.support import (
    BASE_TIMESTAMP,
    offset_timestamp,
    assert_same_rows,
    feed,
    load,
    to_sorted_pandas,
    write_tables,
)


@contextmanager
def stopped_while_writing(folder: str, after_writes: int = 0):
    """Simulate a crash after data files are written to the folder but before the write is committed."""
    original_write = VersionedDirectory.write

    def write_with_failure(self, save, batch=None, whole=False):
        def save_and_raise(path):
            save(path)
            raise RuntimeError("simulated stop")

        should_fail = self.path.endswith(folder) and len(self.writes()) >= after_writes
        return original_write(
            self, save_and_raise if should_fail else save, batch, whole
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(VersionedDirectory, "write", write_with_failure)
        yield


def test_interrupted_replace_preserves_previous_table_version(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "with space")).table("numbers")
    table.replace(spark.range(3))
    with stopped_while_writing("numbers"):
        table.replace(spark.range(5))
    assert table.read().count() == 3
    table.replace(spark.range(5))
    for _ in range(2):
        table.append(spark.range(2), batch="once")
    assert table.read().count() == 7 and len(table.folder.unused()) == 2
    table.compact()
    assert table.read().count() == 7 and len(table.folder.current()) == 1


def test_forwarding_delivers_rows_exactly_once_after_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    source = warehouse.table("source")
    target = warehouse.table("target")
    for start in (0, 3):
        source.append(spark.range(start, start + 3))
        source.compact()
        source.forward_to(target)
    assert_same_rows(target.read(), spark.range(6))


def test_upserts_set_nulls_keep_other_columns_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    schema = "key int, a int, b int"
    table = Warehouse(spark, str(tmp_path)).keyed_table("store", ["key"], schema)
    table.load_once(
        create_local_df(spark, [(1, 1, 2), (None, 5, 6), (9, 9, 9), (4, 4, 4)], schema)
    )
    changes_df = create_local_df(
        spark, [(1, None), (2, 3), (None, 7)], "key int, a int"
    )
    assert [table.upsert(changes_df).count() for _ in range(3)] == [3, 0, 0]
    table.put(
        create_local_df(spark, [], schema),
        remove=create_local_df(spark, [(4,)], "key int"),
    )
    assert_same_rows(
        table.read(), [(1, None, 2), (2, 3, None), (None, 7, 6), (9, 9, 9)]
    )


def test_small_batch_reads_and_compacts_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    existing_rows = [
        {"idx": idx, "store_id": "s"}
        for idx in ["odd key", *(str(400_000 * step) for step in range(20))]
    ]
    store = ingest.open_shot_store(
        Warehouse(spark, str(tmp_path / "out")),
        write_tables(tmp_path, shot_store=existing_rows),
    )
    files_before = set(store.read().inputFiles())
    for value in "ab":
        changes_df = create_local_df(
            spark,
            [("7200000", value), ("7200001", value)],
            "idx string, cycle_time string",
        )
        assert {
            file.split("/")[-2] for file in store.stored_for(changes_df).inputFiles()
        } == {"part=7"}
        store.upsert(changes_df)
    files_after = set(store.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 9
        and len(files_before & files_after) == 8
    )
    counts_df = store.read().groupBy("cycle_time", "store_id").count()
    assert_same_rows(counts_df, [(None, "s", 20), ("b", "s", 1), ("b", None, 1)])


def test_ingest_backfills_missed_ticks_and_keeps_landing_and_archive_in_sync(
    spark, tiny_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    end = load(tiny_dir, "shots").time_stamp.max().to_pydatetime()
    start = end - timedelta(minutes=75)
    first_run_df = ingest.ingest_cycle(
        spark, tiny_dir, out_dir=warehouse.root, first_tick=start, last_tick=start
    )
    ticks = to_sorted_pandas(
        first_run_df.union(
            ingest.ingest_cycle(spark, tiny_dir, out_dir=warehouse.root)
        ),
        "tick",
    )
    assert list(ticks.tick) == [start + timedelta(minutes=15 * i) for i in range(6)]
    for (landing, archive), landed_counts in {
        ingest.SHOT_LANDING_TABLES: ticks.shots_landed,
        ingest.WEIGHT_LANDING_TABLES: ticks.weights_landed,
    }.items():
        assert warehouse.table(landing).read().count() == landed_counts.sum()
        assert_same_rows(
            warehouse.table(archive).read(), warehouse.table(landing).read()
        )


def make_shot_rows(*shots: tuple) -> list[dict]:
    return [
        {"idx": idx, "additional_info_1": product, "time_stamp": timestamp}
        for idx, (product, timestamp) in enumerate(shots)
    ]


@pytest.mark.parametrize("finished_ticks", [0, 1])
def test_shots_arriving_during_downtime_do_not_shift_tick_schedule(
    spark, tmp_path, monkeypatch, finished_ticks
):
    shots = [
        ("cap", offset_timestamp(minutes=minutes)) for minutes in (-50, -35, 0, 16)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with stopped_while_writing("shot_archive", finished_ticks):
        ingest.ingest_cycle(
            spark,
            write_tables(tmp_path, shots=make_shot_rows(*shots[:3])),
            out_dir=warehouse.root,
        )
    full_scans, original_read = [], KeyedTable.read
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table, **kwargs: full_scans.append(kwargs)
        or original_read(table, **kwargs),
    )
    data_dir = write_tables(tmp_path, shots=make_shot_rows(*shots))
    ingest.ingest_cycle(spark, data_dir, out_dir=warehouse.root)

    expected = zip(
        (offset_timestamp(minutes=minutes) for minutes in range(-45, 30, 15)),
        [1, 2, 2, 2, 3],
    )
    assert_same_rows(
        warehouse.table("journal/ingest").read().select("tick", "store_rows"), expected
    )
    assert_same_rows(
        *(warehouse.table(name).read() for name in ingest.SHOT_LANDING_TABLES)
    )
    assert len(full_scans) == 1 - finished_ticks
    for invalid_tick in (offset_timestamp(minutes=45), offset_timestamp(minutes=29)):
        with pytest.raises(ValueError, match="without a gap"):
            ingest.ingest_cycle(
                spark,
                data_dir,
                out_dir=warehouse.root,
                first_tick=invalid_tick,
                last_tick=invalid_tick,
            )


@pytest.mark.parametrize("batches", [1, 5])
def test_streams_handle_late_and_partial_documents_regardless_of_batch_count(
    spark, tmp_path, batches
):
    documents = [
        {
            "idx": "1",
            "time_stamp": offset_timestamp(seconds=0),
            "cycle_time": "1",
            "filling_time": "1",
        },
        {"idx": "2", "time_stamp": offset_timestamp(seconds=1800)},
        {"idx": "1", "time_stamp": offset_timestamp(seconds=2701), "cycle_time": None},
        {"idx": "2", "time_stamp": offset_timestamp(seconds=900), "cycle_time": ""},
        {"time_stamp": offset_timestamp(seconds=-900)},
    ]
    existing_rows = [
        {"idx": "1", "store_id": "s", "cycle_time": "0", "injection_time": "0"}
    ]
    data_dir = write_tables(
        tmp_path, shot_changes=feed(*documents), shot_store=existing_rows
    )
    expected_runs = [
        (None, offset_timestamp(seconds=-900), offset_timestamp(seconds=1800), 4),
        (None, offset_timestamp(seconds=2701), offset_timestamp(seconds=2701), 1),
    ]
    assert_same_rows(
        streams.stream_production_runs(spark, data_dir, batches=batches), expected_runs
    )
    store_df = streams.stream_upsert_shots(spark, data_dir, batches=batches)
    actual = store_df.select(
        "idx", "cycle_time", "filling_time", "injection_time", "store_id"
    )
    assert_same_rows(actual, [("1", None, "1", "0", "s"), ("2", "", None, None, None)])


def test_restarted_stream_consumes_only_new_messages(spark, tmp_path):
    shot = {"idx": "1", "additional_info_1": " cap", "time_stamp": BASE_TIMESTAMP}
    for name, documents in {
        "before": [shot],
        "after": [shot, shot, shot | {"idx": "2"}],
    }.items():
        data_dir = write_tables(tmp_path / name, shot_changes=feed(*documents))
        counts_df = streams.stream_daily_product_counts(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
    assert_same_rows(counts_df, [(BASE_TIMESTAMP.date(), "cap", 2)])


def test_late_weight_arriving_between_runs_is_ingested(spark, tmp_path):
    point = {
        "measurement": "line25_scale",
        "field_name": "Weight",
        "field_value": 1.0,
        "point_time": BASE_TIMESTAMP,
    }
    late_point = point | {"point_time": offset_timestamp(hours=-5)}
    for name, points in {
        "before": [point],
        "after": [point, point, late_point],
    }.items():
        data_dir = write_tables(tmp_path / name, weight_points=points)
        landed_df = streams.stream_ingest_weights(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
    assert_same_rows(
        landed_df.select("point_time"),
        [(offset_timestamp(hours=-5),), (BASE_TIMESTAMP,)],
    )


@pytest.mark.parametrize("as_new_file", [True, False])
def test_late_arriving_shot_with_lower_key_is_counted(spark, tmp_path, as_new_file):
    def write_and_run_stream(keys: list[int], mode: str) -> DataFrame:
        rows = [(idx, "cap", BASE_TIMESTAMP) for idx in keys]
        shots_df = create_local_df(
            spark,
            rows,
            "idx bigint, additional_info_1 string, time_stamp timestamp_ntz",
        )
        shots_df.write.parquet(str(tmp_path / "shots.parquet"), mode)
        return streams.stream_main_product(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )

    write_and_run_stream([5], "append")
    main_products_df = (
        write_and_run_stream([3], "append")
        if as_new_file
        else write_and_run_stream([3, 5], "overwrite")
    )
    assert_same_rows(main_products_df.select("n_shots"), [(2,)] * 7)
    assert (
        IncrementalFileSource(
            Warehouse(spark, str(tmp_path / "out")),
            str(tmp_path),
            "shots",
            "follow_main_product",
        ).files
        == []
    )


def test_scoring_is_deferred_until_first_model_is_registered(spark, tiny_dir, tmp_path):
    shot = {
        "additional_info_1": "KV-9000a",
        "time_stamp": BASE_TIMESTAMP,
    } | dict.fromkeys(FEATURES, "1")
    counts = []
    for n_messages, registry in {
        2: [],
        3: load(tiny_dir, "model_registry").to_dict("records"),
    }.items():
        data_dir = write_tables(
            tmp_path, shot_changes=feed(*[shot] * n_messages), model_registry=registry
        )
        counts.append(
            streams.stream_score_shots(
                spark, data_dir, out_dir=str(tmp_path / "out")
            ).count()
        )
    assert counts == [0, 3]
