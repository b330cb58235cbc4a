"""Integration tests for the live metrics job and the CLI, using real landing directories."""

import json
import logging
import os
import time
from datetime import timedelta
from pathlib import Path
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.cli import STREAMS, build_parser, main
from shoptrail.jobs.loads import landing_merge
from shoptrail.jobs.reports import kpis_1m, page_counts_5m
from shoptrail.sinks import batches
from shoptrail.sinks.landing import export_landing
from shoptrail.sources.landing import read_events, read_event_stream, read_line_stream
from shoptrail.sources.tables import shop_events
from shoptrail.storage import Folder
from shoptrail.streaming.feed import start_ingest
from shoptrail.streaming.live import (
    read_live_metrics,
    run_live_metrics,
    start_live_metrics,
)
from shoptrail.streaming.output import Output, start_queries, supervise_queries
from shoptrail.streaming.progress import IdleStreamListener, ProgressLogListener
from shoptrail.streaming.shoppers import GRID_SIDE, read_session_state
from tests.compare import assert_same_rows, values
from tests.made_up import to_json_line, at, event, table, write_tables

LATE_FILES = [["10:00:10", "10:00:20"], ["10:30"], ["10:00:30"], ["10:00:40", "10:25"]]


class LiveJobDirs:
    """Input, output and checkpoint directories of a streaming job."""

    def __init__(self, root: Path) -> None:
        self.input, self.output, self.checkpoint = (
            root / name for name in ("input", "output", "checkpoint")
        )
        self.folders = [str(self.input), str(self.output), str(self.checkpoint)]
        self.arguments = [
            f"--input={self.input}",
            f"--output={self.output}",
            f"--checkpoint={self.checkpoint}",
        ]
        self.input.mkdir()

    def land(self, *files: list[str | dict]) -> None:
        for rows in files:
            file_index = len(list(self.input.iterdir()))
            file = self.input / f"{file_index}.json"
            file.write_text(
                "\n".join(
                    to_json_line(event(row) if isinstance(row, str) else row)
                    for row in rows
                )
            )
            os.utime(file, (0, at("12:00").timestamp() + file_index))


@pytest.fixture
def shop(tmp_path) -> LiveJobDirs:
    return LiveJobDirs(tmp_path)


def read_minute_counts(spark, dirs, sink):
    return values(
        read_live_metrics(spark, str(dirs.output), sink)["kpis"],
        "window_start",
        "events",
    )


def test_file_sink_drops_late_events_and_console_sink_keeps_them(spark, shop):
    shop.land(*LATE_FILES)
    for sink in ("parquet", "console"):
        run_live_metrics(spark, *shop.folders, sink, cadence=None)
    assert read_minute_counts(spark, shop, "parquet") == [(at("10:00"), 2)]
    assert read_minute_counts(spark, shop, "console") == [
        (at("10:00"), 4),
        (at("10:25"), 1),
        (at("10:30"), 1),
    ]
    assert sorted(
        commit.parts[-4:-2] for commit in shop.checkpoint.rglob("commits/3")
    ) == [
        (sink, view)
        for sink in ("console", "parquet")
        for view in ("conversion", "kpis", "top_pages")
    ]


def test_backlog_events_in_closed_window_are_either_counted_or_recorded_as_late(
    spark, shop, tmp_path
):
    shop.land(*LATE_FILES)
    for job in ("kpis-by-device", "top-pages", "late-events"):
        path_args = [
            f"--output={tmp_path}/{job}",
            f"--checkpoint={shop.checkpoint}/{job}",
        ]
        main(["stream", job, f"--input={shop.input}", *path_args, "--once"])
    assert values(spark.read.parquet(f"{tmp_path}/kpis-by-device"), "events") == [(2,)]
    assert values(spark.read.parquet(f"{tmp_path}/top-pages"), "page_views") == [(2,)]
    assert values(spark.read.parquet(f"{tmp_path}/late-events"), "event_ts") == [
        (at("10:00:30"),),
        (at("10:00:40"),),
    ]


@pytest.mark.parametrize(
    "job", ["ingest", "stream top-pages", "stream late-events", "stream kpis-by-device"]
)
def test_rejects_new_checkpoint_for_existing_output(spark, shop, tmp_path, job):
    main([*job.split(), *shop.arguments, "--once"])
    with pytest.raises(ValueError, match="another checkpoint"):
        main([*job.split(), *shop.arguments, f"--checkpoint={tmp_path}/new", "--once"])


def test_idle_stream_emits_one_alert(spark, shop, tmp_path):
    session = spark.newSession()
    alerts_dir = tmp_path / "alerts"
    session.conf.set("spark.sql.streaming.noDataProgressEventInterval", "100ms")
    shop.land(["10:00"])
    events = read_event_stream(session, str(shop.input))
    output = Output(*shop.folders[1:], cadence=timedelta(0))
    query = STREAMS["outage-alerts"](events, output)
    query.processAllAvailable()
    session.streams.addListener(
        IdleStreamListener(Folder(session, str(alerts_dir)), timedelta(seconds=0.3))
    )
    shop.land(["10:01"])
    deadline = time.monotonic() + 120
    while not list(alerts_dir.glob("*.json")) and time.monotonic() < deadline:
        time.sleep(0.1)
    time.sleep(1)
    query.stop()
    (alert,) = (json.loads(file.read_text()) for file in alerts_dir.glob("*.json"))
    assert alert["silent_since"] < alert["alerted_at"]


def test_ingest_compacts_old_batches_without_duplicating_events_downstream(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    table_path = str(shop.output / "events")
    replica = Output(f"{tmp_path}/copy", f"{tmp_path}/copy-checkpoint", None)
    for hour in (10, 11, 12):
        shop.land([f"{hour}:00"], [f"{hour}:30"])
        supervise_queries(
            [
                start_ingest(
                    read_line_stream(spark, str(shop.input), 1),
                    Output(*shop.folders[1:], None),
                    1,
                )
            ]
        )
        supervise_queries(
            [replica.append(read_event_stream(spark, table_path, ingested=True))]
        )
    partitions = sorted(path.name for path in Path(table_path).glob("event_date=*/*"))
    assert partitions == ["batch_id=-4", "batch_id=4", "batch_id=5"]
    expected_ids = values(read_events(spark, str(shop.input)), "event_id")
    assert (
        values(read_events(spark, table_path, ingested=True), "event_id")
        == expected_ids
    )
    assert values(spark.read.parquet(replica.path), "event_id") == expected_ids


def test_session_state_writes_only_changed_sessions_without_state_store(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    history = [event("10:00", session_id=str(i)) for i in range(50)]
    shop.land(
        history,
        history,
        [event("09:00", "purchase", session_id="7")],
        [event("11:00", session_id="7")],
    )
    query = STREAMS["session-state"](
        read_event_stream(spark, str(shop.input), 1), Output(*shop.folders[1:], None)
    )
    supervise_queries([query])
    assert not query.lastProgress.stateOperators
    assert values(spark.read.parquet(str(shop.output)).groupBy("batch_id").count()) == [
        (-3, 50),
        (3, 1),
    ]
    sessions = read_session_state(spark, str(shop.output))
    assert values(sessions.filter("events > 2")) == [
        ("7", at("09:00"), at("11:00"), 4, "purchase", 10.0)
    ]


def test_restart_restores_open_windows_and_skips_processed_files(spark, shop):
    shop.land(["10:00", "10:30"])
    run_live_metrics(spark, *shop.folders, "parquet", cadence=None)
    (shop.input / "0.json").write_text(to_json_line(event("10:31")))
    shop.land(["10:00:30", "10:30:30", "11:00"])
    for _ in range(2):
        run_live_metrics(spark, *shop.folders, "parquet", cadence=None)
        assert read_minute_counts(spark, shop, "parquet") == [
            (at("10:00"), 1),
            (at("10:30"), 2),
        ]


@pytest.mark.parametrize(("guard", "written"), [([], 1), (["--max-lead=3600"], 2)])
def test_future_event_closes_all_windows_unless_max_lead_is_set(
    spark, shop, guard, written
):
    for rows in (["10:00", event(at("10:00", day=365))], ["10:30", "13:00"]):
        shop.land(rows)
        main(["live", *shop.arguments, "--sink=parquet", "--once", *guard])
    assert (
        read_minute_counts(spark, shop, "parquet")
        == [(at("10:00"), 1), (at("10:30"), 1)][:written]
    )


def test_kpi_upserts_with_watermark_drop_late_events_and_log_warnings(
    spark, shop, caplog
):
    session = spark.newSession()
    session.streams.addListener(ProgressLogListener())
    shop.land(*LATE_FILES)
    events = read_event_stream(session, str(shop.input), 1)
    output = Output(*shop.folders[1:], cadence=None)
    with caplog.at_level(logging.INFO, "shoptrail"):
        supervise_queries(
            [STREAMS["kpi-upserts"](events, output, lateness=timedelta(minutes=10))]
        )
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    stored = values(spark.read.parquet(str(shop.output)), "window_start", "events")
    assert stored == [(at("10:00"), 2), (at("10:25"), 1), (at("10:30"), 1)]
    first, second = (
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    )
    assert (
        "batch=2 rows=1" in first
        and "batch=3 rows=2" in second
        and second.endswith("dropped_late=1")
    )


def test_stream_options_are_applied_if_supported_and_rejected_otherwise(spark, shop):
    shop.land([event("10:00", country="DE"), "10:02"])
    main(
        [
            "stream",
            "kpis-by-device",
            *shop.arguments,
            "--once",
            "--by=country",
            "--lateness=0",
        ]
    )
    assert values(spark.read.parquet(str(shop.output)), "country", "events") == [
        ("DE", 1)
    ]
    with pytest.raises(SystemExit, match="takes no --by"):
        main(["stream", "user-visits", *shop.arguments, "--by=country"])


def test_closed_windows_are_published_as_one_file_per_day(spark, shop, tmp_path):
    shop.land(
        ["10:00", "11:00"],
        [event(at(event_time, day=1)) for event_time in ("10:00", "11:00")],
    )
    run_live_metrics(spark, *shop.folders, "parquet", cadence=None)
    main(
        [
            "publish",
            f"--metrics={shop.output}",
            f"--output={tmp_path}/board",
            "--date=2024-03-09",
        ]
    )
    (file,) = tmp_path.glob("board/parquet/kpis/event_date=*/part-*")
    assert values(spark.read.parquet(str(file)), "window_start") == [
        (at("10:00"),),
        (at("11:00"),),
    ]


def test_console_sink_shows_twenty_untruncated_rows_per_view(spark, shop, capsys):
    page = "long-" * 40
    shop.land([event("10:00", page=f"{page}{i}") for i in range(25)])
    main(["live", *shop.arguments, "--once"])
    stdout = capsys.readouterr().out
    assert all(
        f"{view}, batch 0" in stdout for view in ("kpis", "top_pages", "conversion")
    )
    assert stdout.count(page) == 20


def test_live_defaults_to_console_sink_one_file_per_batch_and_ten_second_trigger(shop):
    options = build_parser().parse_args(["live", *shop.arguments])
    assert (options.sink, options.files_per_batch, options.cadence) == (
        "console",
        1,
        timedelta(seconds=10),
    )


@pytest.mark.parametrize(
    "settings", [{"sink": "printer"}, {"sink": "console", "exact": True}]
)
def test_rejects_invalid_sink_settings(spark, shop, settings):
    with pytest.raises(ValueError, match="sink"):
        start_live_metrics(spark, *shop.folders, **settings)


def test_all_queries_stop_when_one_terminates(spark, shop):
    queries = start_live_metrics(spark, *shop.folders, "parquet")
    Timer(0.5, queries[1].stop).start()
    supervise_queries(queries)
    assert not any(query.isActive for query in queries)


def test_all_queries_stop_when_one_fails_or_cannot_start(spark, shop):
    def fail(*_):
        raise OSError("made-up outage")

    shop.land(["10:00"])
    lines = spark.readStream.text(str(shop.input))
    output = Output(str(shop.output), str(shop.checkpoint))
    with pytest.raises(StreamingQueryException, match="outage"):
        supervise_queries(
            [
                output.child("sound").append(lines),
                output.child("failing").each_batch(lines, fail),
            ]
        )
    assert not spark.streams.active
    with pytest.raises(OSError, match="outage"):
        start_queries([lambda: output.child("sound").append(lines), fail])
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("newest", "alerts"), [("10:40:00.000999", 0), ("10:40:00.001", 1)]
)
def test_abandoned_cart_is_reported_once_any_event_advances_watermark_past_timeout(
    spark, shop, newest, alerts
):
    shop.land([event("10:00", "cart_add"), event(newest, "search", session_id="other")])
    main(["stream", "abandoned-carts", *shop.arguments, "--once"])
    assert (
        spark.read.schema("session_id string").parquet(str(shop.output)).count()
        == alerts
    )


def test_ingest_quarantines_malformed_lines_verbatim(spark, shop):
    # Synthetic input: a truncated JSON line.
    truncated = '  {"page": "ho'
    (shop.input / "a.json").write_text(
        f"{to_json_line(event('10:00', 'purchase'))}\n{truncated}"
    )
    main(["ingest", *shop.arguments, "--once", "--files-per-batch=all"])
    assert values(
        spark.read.parquet(str(shop.output / "quarantine")), "raw_line", "outcome"
    ) == [(truncated, "broken")]
    stored = spark.read.parquet(str(shop.output / "events" / "event_date=2024-03-09"))
    assert values(stored, "event_ts", "event_hour", "revenue") == [
        (at("10:00"), 10, 10.0)
    ]


def test_live_views_can_read_from_ingested_table(spark, shop, tmp_path):
    path_args = [
        f"--input={shop.output}/events",
        f"--output={shop.output}",
        f"--checkpoint={tmp_path}/views",
    ]
    for event_times in (["10:00", "10:05"], ["10:05:30", "11:00"]):
        shop.land(event_times)
        main(["ingest", *shop.arguments, "--once"])
        main(["live", *path_args, "--ingested", "--sink=parquet", "--once"])
    assert read_minute_counts(spark, shop, "parquet") == [
        (at("10:00"), 1),
        (at("10:05"), 2),
    ]


@pytest.mark.parametrize(
    "job", sorted(STREAMS.keys() - {"kpi-upserts", "sliding-revenue", "session-state"})
)
def test_state_is_evicted_as_watermark_advances(job, side_by_side, tmp_path_factory):
    def count_state_rows(spark, job):
        def make_session(index, base_time):
            ids = {
                name: str(index)
                for name in ("user_id", "session_id", "page", "device_type")
            }
            return [
                event(base_time + timedelta(minutes=index), step, **ids)
                for step in ("cart_add", "purchase")
            ]

        spark.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
        )
        dirs = LiveJobDirs(tmp_path_factory.mktemp(job))
        dirs.land(
            [row for i in range(300) for row in make_session(i, at("00:00"))],
            make_session(0, at("00:00", day=1)),
        )
        query = STREAMS[job](
            read_event_stream(spark, str(dirs.input), 1),
            Output(*dirs.folders[1:], cadence=None),
        )
        supervise_queries([query])
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    replication_factor = GRID_SIDE if job == "cart-purchase-pairs" else 1
    assert 0 <= side_by_side(count_state_rows) <= 3 * replication_factor


def test_session_state_keeps_one_row_per_session_when_older_file_arrives(spark, shop):
    for file_index, day in enumerate((1, 0)):
        shop.land(["10:00"])
        os.utime(shop.input / f"{file_index}.json", (0, at("12:00", day).timestamp()))
        main(["stream", "session-state", *shop.arguments, "--once"])
    assert values(
        read_session_state(spark, str(shop.output)), "session_id", "events"
    ) == [("s", 2)]


def test_monitor_counts_events_by_file_arrival_time(spark, shop, awkward_dir):
    shop.land([event("10:00"), event("10:00", "unheard_of")])
    main(["monitor", *shop.arguments, f"--data={awkward_dir}", "--once"])
    assert values(
        spark.read.parquet(str(shop.output)), "landed_hour", "events", "bad_events"
    ) == [(at("12:00"), 2, 1)]


def test_multi_partition_export_replays_file_by_file_without_late_events(spark, shop):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hours = [at(f"{hour:02}:00") for hour in range(24)]
    export_landing(
        session.createDataFrame(table("shop_events", map(event, hours))).repartition(4),
        str(shop.input),
    )
    assert len(list(shop.input.glob("*/*.json"))) == 4
    run_live_metrics(session, *shop.folders, "parquet", cadence=None)
    assert read_minute_counts(session, shop, "parquet") == [
        (hour, 1) for hour in hours[:-1]
    ]


def test_rejects_backfill_into_streaming_output(spark, shop):
    shop.land(["10:00", "10:30"])
    run_live_metrics(spark, *shop.folders, "parquet", cadence=None)
    with pytest.raises(ValueError, match="streaming file sink"):
        main(["backfill", f"--input={shop.input}", f"--output={shop.output}"])


def test_late_events_job_preserves_watermark_across_empty_batches_and_retains_two_markers(
    spark, shop
):
    shop.land([], ["10:30"], ["10:25"], [], [], ["10:19", "10:20"])
    main(["stream", "late-events", *shop.arguments, "--once"])
    assert values(spark.read.parquet(str(shop.output)), "event_ts", "watermark") == [
        (at("10:19"), at("10:20"))
    ]
    assert len(list(shop.checkpoint.glob("newest-event-millis/*"))) == 2


def test_backfill_from_export_matches_batch_page_counts(spark, shop, awkward_dir):
    main(["export", f"--data={awkward_dir}", f"--output={shop.input}"])
    main(["backfill", f"--input={shop.input}", f"--output={shop.output}"])
    expected = page_counts_5m(spark, awkward_dir)
    assert_same_rows(
        spark.read.parquet(str(shop.output / "top_pages")).drop("event_date"), expected
    )


def test_cli_writes_job_output_and_single_dashboard_date(spark, tmp_path, awkward_dir):
    main(
        [
            "run",
            "rule_violations",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/rules",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rules").count() == 16
    main(
        [
            "dashboard",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/board",
            "--date=2024-03-10",
        ]
    )
    assert [path.name for path in tmp_path.glob("board/*/*/event_date=*")] == [
        "event_date=2024-03-10"
    ] * 9


def test_merge_seeds_store_and_is_idempotent(spark, tmp_path, awkward_dir):
    for _ in range(2):
        main(["merge", f"--data={awkward_dir}", f"--output={tmp_path}"])
    expected = shop_events(spark, awkward_dir).union(landing_merge(spark, awkward_dir))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("load_id", "event_date"), expected
    )


def test_cli_builds_and_refreshes_kpi_table_and_quarantines_invalid_events(
    spark, tmp_path
):
    old_events = [event("10:00"), event("11:00")]
    new_event = event("10:00", user_id=None, landed_at=at("00:00", day=1))
    main(
        [
            "refresh",
            f"--data={write_tables(tmp_path / 'before', shop_events=old_events)}",
            f"--output={tmp_path}/kpis",
        ]
    )
    updated_dir = write_tables(tmp_path / "after", shop_events=[*old_events, new_event])
    main(
        [
            "refresh",
            f"--data={updated_dir}",
            f"--output={tmp_path}/kpis",
            "--since=2024-03-10",
        ]
    )
    stored = spark.read.parquet(f"{tmp_path}/kpis")
    assert values(stored, "window_start", "merge_action") == [
        (at("10:00"), "updated"),
        (at("11:00"), "kept"),
    ]
    assert_same_rows(
        stored.drop("merge_action", "event_date"), kpis_1m(spark, updated_dir)
    )
    main(["quarantine", f"--data={updated_dir}", f"--output={tmp_path}"])
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "reasons") == [
        ("missing_field",)
    ]
