"""Tests for the on-disk output of tables, exports and loads, including reruns and interrupted writes."""

import csv
import json
from pathlib import Path

import pytest

from shoptrail.operators.metrics import kpis, build_metric_views
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sinks.event_tables import EventStore, quarantine_invalid_events
from shoptrail.sinks.landing import export_landing, read_export
from shoptrail.sinks.metric_tables import (
    backfill,
    publish_dashboard,
    rebuild_kpi_table,
    refresh_kpi_table,
)
from shoptrail.sinks.table import PartitionedTable
from shoptrail.sources.tables import event_vocabulary, landing_lines, shop_events
from shoptrail.storage import Folder
from tests.compare import assert_same_rows, values
from tests.made_up import EDGE_CASE_PAGES, at, event


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        records, "day string, key string, value int"
    )


@pytest.fixture
def open_table(spark, rows, tmp_path):
    return lambda: PartitionedTable(spark, str(tmp_path), rows().schema, ["day"])


def test_upsert_rewrites_only_affected_partitions(open_table, rows, tmp_path):
    table = open_table()
    table.replace_all(rows(("mon", "a", 1), ("tue", "b", 1), ("tue", None, 1)))
    unaffected_files = list_data_files(tmp_path / "day=mon")
    for _ in range(2):
        table.upsert(rows(("tue", None, 2), ("wed", "c", 2)), ["key"])
        assert values(table.read()) == [
            ("mon", "a", 1),
            ("tue", "b", 1),
            ("tue", None, 2),
            ("wed", "c", 2),
        ]
    assert list_data_files(tmp_path / "day=mon") == unaffected_files
    assert not (tmp_path / "_replaced").exists()


def test_overwrite_archives_files_from_previous_run(open_table, rows, tmp_path):
    open_table().replace_all(rows(("mon", "a", 1), ("tue", "b", 1)))
    (tmp_path / "_notes.txt").write_text("someone else's")
    previous_file_names = {file.name for file in list_data_files(tmp_path)}
    open_table().replace_all(rows(("tue", "c", 2)))
    assert values(open_table().read()) == [("tue", "c", 2)]
    assert {
        file.name for file in list_data_files(tmp_path / "_replaced")
    } == previous_file_names
    assert (tmp_path / "_notes.txt").exists()


def test_crash_between_renames_causes_no_data_loss(open_table, rows, monkeypatch):
    table = open_table()
    table.replace_all(rows(("mon", "a", 1), ("mon", "b", 1)))

    def simulate_crash(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Folder, "move", simulate_crash)
        table.upsert(rows(("mon", "b", 2)), ["key"])
    assert values(open_table().read()) == [("mon", "a", 1), ("mon", "b", 2)]
    open_table().upsert(rows(("mon", "b", 2)), ["key"])
    assert values(open_table().read()) == [("mon", "a", 1), ("mon", "b", 2)]


def test_backfill_overwrites_previous_output(spark, raw, tmp_path):
    backfill(raw(event("10:00"), event(at("10:00", day=1))), str(tmp_path))
    backfill(raw(event("10:00"), event("10:00")), str(tmp_path))
    assert values(
        spark.read.parquet(str(tmp_path / "kpis")), "window_start", "events"
    ) == [(at("10:00"), 2)]
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("top_pages", "conversion")
    ] == [1, 1]


def test_reexporting_date_overwrites_only_its_partition(events, tmp_path):
    publish_dashboard(
        build_metric_views(events(event("10:00"), event(at("10:00", day=1)))),
        str(tmp_path),
    )
    tables = publish_dashboard(
        build_metric_views(events(event(at("12:00", day=1)))), str(tmp_path)
    )
    assert len(tables) == 3
    for tables_by_format in tables.values():
        assert list(tables_by_format) == ["parquet", "csv", "json"]
        for table in tables_by_format.values():
            assert values(table.read(), "window_start") == [
                (at("10:00"),),
                (at("12:00", day=1),),
            ]


def test_csv_export_is_readable_by_standard_parser(events, tmp_path):
    views = build_metric_views(
        events(*(event("10:00", page=page) for page in EDGE_CASE_PAGES))
    )
    publish_dashboard(views, str(tmp_path), ["csv"])
    (csv_path,) = list_data_files(
        tmp_path / "csv" / "top_pages" / "event_date=2024-03-09"
    )
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(row["page"] for row in csv.DictReader(csv_file)) == sorted(
            EDGE_CASE_PAGES
        )


def test_kpi_refresh_updates_existing_windows_and_is_idempotent(events, tmp_path):
    old_events = [event("10:00"), event(at("10:00", day=1)), event(at("11:00", day=1))]
    new_events = [event(at("10:00:30", day=1), "purchase"), event(at("10:00", day=2))]
    rebuild_kpi_table(events(*old_events), str(tmp_path))
    unaffected_files = list_data_files(tmp_path / "event_date=2024-03-09")
    for _ in range(2):
        kpis_df = refresh_kpi_table(
            events(*old_events, *new_events), events(*new_events), str(tmp_path)
        ).read()
        merge_actions = [
            action for _, action in values(kpis_df, "window_start", "merge_action")
        ]
        assert merge_actions == ["kept", "updated", "kept", "inserted"]
        assert_same_rows(
            kpis_df.drop("event_date", "merge_action"),
            kpis(events(*old_events, *new_events), exact=True),
        )
    assert list_data_files(tmp_path / "event_date=2024-03-09") == unaffected_files


def test_merging_landing_lines_is_idempotent(spark, awkward_dir, tmp_path):
    store = EventStore(spark, str(tmp_path))
    history_df = shop_events(spark, awkward_dir)
    initial_load = store.append(history_df)
    first_merge, second_merge = (
        store.merge(landing_lines(spark, awkward_dir)) for _ in range(2)
    )
    assert store.read(first_merge).count() > 0
    assert store.read(second_merge).isEmpty()
    assert_same_rows(store.read(initial_load), history_df)


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    history_df = shop_events(spark, awkward_dir)
    valid_df, quarantined_df = quarantine_invalid_events(
        history_df, event_vocabulary(spark, awkward_dir), str(tmp_path)
    )
    assert not valid_df.isEmpty()
    assert_same_rows(valid_df.union(quarantined_df.drop("reasons")), history_df)


def test_landing_files_are_complete_size_limited_uniquely_named_and_time_ordered(
    spark, raw, tmp_path
):
    timestamps = [
        at(time_of_day, day) for day in (2, 0, 1) for time_of_day in ("11:00", "10:00")
    ]
    history_df = raw(*map(event, timestamps), event("10:00", event_time=None))
    export_landing(history_df, str(tmp_path), events_per_file=1)
    files = sorted(list_data_files(tmp_path), key=lambda file: file.stat().st_mtime_ns)
    records = [json.loads(file.read_text()) for file in files]
    assert [record["event_time"] for record in records] == [
        *(ts.isoformat() for ts in sorted(timestamps)),
        None,
    ]
    days = [file.parent.name.partition("_")[0] for file in files]
    assert days == [*(str(ts.date()) for ts in sorted(timestamps)), "undated"]
    assert all(tuple(record) == EVENT_FIELDS for record in records)
    export_landing(history_df, str(tmp_path))
    assert len(list(tmp_path.glob("[!.]*"))) == 8
    assert read_export(spark, str(tmp_path)).count() == 14
