"""Tests for table maintenance (ID erasure, compaction, late-data merges), including reruns and interrupted runs."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.jobs.loads import event_store_compaction
from shoptrail.operators.enrich import enrich, enrich_timestamped
from shoptrail.sinks.batches import BatchTable, open_event_batch_table
from shoptrail.sinks.price_history import PriceHistory
from shoptrail.sinks.retention import RetainedEvents
from shoptrail.storage import Folder
from tests.compare import assert_same_rows, values
from tests.made_up import at, event, write_tables

LATEST_EVENT_TIME = at("12:00", day=8)
VISITS = [
    event("10:00", event_id="1", user_id="gone", session_id="shared"),
    event(
        LATEST_EVENT_TIME - timedelta(days=7, microseconds=1),
        event_id="2",
        user_id="gone",
        session_id=None,
    ),
    event(at("10:00", day=3), event_id="3", user_id=None, session_id="shared"),
    event("10:00", event_id="4", user_id="", session_id="shared"),
    event(
        LATEST_EVENT_TIME - timedelta(days=7),
        event_id="5",
        user_id="",
        session_id="other",
    ),
    event(LATEST_EVENT_TIME, event_id="6", user_id=None, session_id="other"),
]
EXPECTED_REMAINING_IDS = [(None, None)] * 3 + [
    ("", "shared"),
    ("", "other"),
    (None, "other"),
]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def ids(store: RetainedEvents) -> list[tuple]:
    return [
        row[1:] for row in values(store.read(), "event_id", "user_id", "session_id")
    ]


def run_with_injected_failure(
    monkeypatch, action, method_name: str, after: int
) -> None:
    """Run the action with a made-up outage in a step on a partition, once so many of them have gone well."""
    call_counter = count()
    original_method = getattr(Folder, method_name)

    def inject_failure(folder, relative_path, *args):
        if "=" in relative_path and next(call_counter) == after:
            raise OSError("made-up outage")
        original_method(folder, relative_path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Folder, method_name, inject_failure)
        action()


def test_erasure_recovers_from_failure_skips_unaffected_partitions_and_purges_ids(
    spark, raw, tmp_path, monkeypatch
):
    store = RetainedEvents(spark, str(tmp_path))
    store.catch_up(raw(*VISITS))
    unaffected_files = list_data_files(
        tmp_path / f"landed_date={LATEST_EVENT_TIME.date()}"
    )
    run_with_injected_failure(monkeypatch, store.erase_inactive_users, "move", after=1)
    assert ids(store) == EXPECTED_REMAINING_IDS
    names_before_retry = {file.name for file in list_data_files(tmp_path)}
    store.erase_inactive_users()
    assert ids(store) == EXPECTED_REMAINING_IDS
    assert (
        unaffected_files < list_data_files(tmp_path)
        and {file.name for file in list_data_files(tmp_path)} <= names_before_retry
    )
    assert all(
        "gone" not in pq.ParquetFile(file).read()["user_id"].to_pylist()
        for file in list_data_files(tmp_path)
    )


def test_erasure_warns_that_archived_files_may_contain_erased_ids(
    spark, raw, tmp_path, caplog
):
    store = RetainedEvents(spark, f"{tmp_path}/store")
    store.catch_up(raw(*VISITS))
    main(
        [
            "erase",
            f"--data={write_tables(tmp_path / 'data')}",
            f"--output={tmp_path}/store",
            "--retention=1",
        ]
    )
    assert ids(store) == [(None, None)] * 6
    assert f"{tmp_path}/store/_replaced may hold erased ids" in caplog.text


def test_catch_up_completes_latest_partition_without_restoring_erased_ids(
    spark, raw, tmp_path
):
    store = RetainedEvents(spark, str(tmp_path))
    new_event = event(LATEST_EVENT_TIME + timedelta(hours=1), event_id="7")
    store.catch_up(raw(*VISITS))
    store.erase_inactive_users()
    for _ in range(2):
        store.catch_up(raw(*VISITS, new_event))
        assert ids(store) == [*EXPECTED_REMAINING_IDS, ("u", "s")]


def test_compacts_only_completed_days_and_undated_events(spark, tmp_path):
    landing_times = [at("10:00", day=1), at("10:59", day=1), at("11:00", day=1)]
    event_times = [
        at("23:59:59.999999").isoformat(),
        at("00:00", day=1).isoformat(),
        "never",
    ]
    rows = [
        event(landed_at, event_time=ts, event_id=ts)
        for ts in event_times
        for landed_at in landing_times
    ]
    report_df = event_store_compaction(
        spark, write_tables(tmp_path, shop_events=rows)
    ).drop("bytes_after")
    assert values(report_df) == [
        ("2024-03-09", True, 3, 1, 2, 1),
        ("2024-03-10", False, 3, 1, 2, 2),
        (None, True, 3, 1, 2, 1),
    ]


@pytest.mark.parametrize("step", ["discard", "move"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, raw, tmp_path, monkeypatch, step
):
    store = open_event_batch_table(spark, str(tmp_path))
    batch_df = raw(event("10:00"), event(at("10:00", day=1)))
    for batch_id in range(2):
        store.append(enrich(batch_df), batch_id)
    run_with_injected_failure(
        monkeypatch, lambda: store.compact("2024-04-01"), step, after=1
    )
    assert_same_rows(store.read().drop("event_date"), batch_df.union(batch_df))
    store.compact("2024-04-01")
    assert len(list_data_files(tmp_path)) == 2
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("event_date", "batch_id"),
        batch_df.union(batch_df),
    )


def test_recompaction_rewrites_only_changed_partitions_and_ignores_replayed_batches(
    spark, raw, tmp_path
):
    store = open_event_batch_table(spark, str(tmp_path))
    batch_df = enrich(raw(event("10:00"), event(at("10:00", day=1))))
    store.load(batch_df.withColumn("number", F.explode(F.lit([0, 1]))), F.col("number"))
    store.compact("2024-04-01")
    unaffected_files = list_data_files(tmp_path / "event_date=2024-03-10")
    store.append(batch_df, 1)
    store.append(batch_df.filter("event_date = '2024-03-09'"), 2)
    main(["compact", f"--events={tmp_path}", "--before=2024-04-01"])
    assert list_data_files(tmp_path / "event_date=2024-03-10") == unaffected_files
    assert values(store.sizes(), "files") == [(1,), (1,)]
    assert values(store.read().groupBy("event_date").count()) == [
        ("2024-03-09", 3),
        ("2024-03-10", 2),
    ]


def test_compaction_splits_large_partition_into_files_near_target_size(spark, tmp_path):
    df = spark.range(20_000).select(
        F.xxhash64("id").alias("value"), F.lit("2024-03-09").alias("day")
    )
    store = BatchTable(spark, str(tmp_path), df.schema, "day")
    store.load(df, F.pmod("value", 30))
    store.compact("2024-04-01", target_bytes=40_000)
    assert all(
        20_000 < file.stat().st_size < 80_000 for file in list_data_files(tmp_path)
    )
    assert_same_rows(store.read(), df)


def test_late_arriving_prices_split_shift_and_remove_versions(spark, raw, tmp_path):
    def make_view(product_id: str, day: int, price: float) -> dict:
        return event(
            at("10:00", day), "product_view", product_id=product_id, price=price
        )

    old_events = [
        make_view("split", 0, 5.0),
        make_view("split", 2, 5.0),
        make_view("moved", 0, 5.0),
        make_view("moved", 2, 0.0),
    ]
    old_events += [
        make_view("removed", 0, 5.0),
        make_view("removed", 1, 9.0),
        make_view("removed", 2, 5.0),
        make_view("kept", 1, -1.0),
    ]
    late_events = [
        make_view("split", 1, 7.0),
        make_view("moved", 1, 0.0),
        make_view("removed", 1, 5.0),
    ]
    history = PriceHistory(spark, str(tmp_path))
    history.merge(raw(*old_events), enrich_timestamped(raw(*old_events)))
    day0, day1, day2 = (at("10:00", day) for day in range(3))
    for _ in range(2):
        history.merge(
            raw(*old_events, *late_events), enrich_timestamped(raw(*late_events))
        )
        assert values(history.read()) == [
            ("kept", 1, -1.0, day1, None, day1),
            ("moved", 1, 5.0, day0, day1, day0),
            ("moved", 2, 0.0, day1, None, day2),
            ("removed", 1, 5.0, day0, None, day2),
            ("split", 1, 5.0, day0, day1, day0),
            ("split", 2, 7.0, day1, day2, day1),
            ("split", 3, 5.0, day2, None, day2),
        ]
