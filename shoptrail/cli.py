"""Command-line interface. The cluster, its size and the shared checkpoint directory come from the Spark config."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, date, datetime, timedelta
from inspect import signature

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from shoptrail.functions.times import utc_date
from shoptrail.jobs.catalog import JOBS
from shoptrail.operators.enrich import enrich_timestamped, enrich_timestamped_on_days
from shoptrail.operators.lateness import drop_future_events
from shoptrail.operators.metrics import LATENESS, VIEW_FIELDS, build_metric_views
from shoptrail.operators.traffic import MIN_OUTAGE_DURATION
from shoptrail.plans.scratch import scratch_scope
from shoptrail.sinks.batches import TARGET_FILE_BYTES, BatchTable
from shoptrail.sinks.event_tables import EventStore, quarantine_invalid_events
from shoptrail.sinks.landing import export_landing
from shoptrail.sinks.metric_tables import (
    backfill,
    publish_dashboard,
    rebuild_kpi_table,
    refresh_kpi_table,
)
from shoptrail.sinks.price_history import PriceHistory
from shoptrail.sinks.retention import RETENTION_PERIOD, RetainedEvents
from shoptrail.sources.landing import read_events, read_event_stream, read_line_stream
from shoptrail.sources.tables import (
    read_partitioned_shop_events,
    event_vocabulary,
    landing_lines,
    shop_events,
)
from shoptrail.storage import Folder
from shoptrail.streaming import feed, shoppers, windows
from shoptrail.streaming.live import (
    CONSOLE_ROWS,
    FILES_PER_BATCH,
    SINKS,
    read_live_metrics,
    run_live_metrics,
)
from shoptrail.streaming.output import TRIGGER_INTERVAL, Output, supervise_queries
from shoptrail.streaming.progress import IdleStreamListener, ProgressLogListener

SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
STREAMS = {
    "kpis-by-device": windows.start_split_kpis,
    "kpi-upserts": windows.start_kpi_upserts,
    "deduplicated-kpis": windows.start_deduplicated_kpis,
    "top-pages": windows.start_top_pages,
    "sliding-revenue": windows.start_sliding_revenue,
    "hourly-rollup": windows.start_hourly_rollup,
    "spike-alerts": windows.start_spike_alerts,
    "outage-alerts": windows.start_outage_alerts,
    "late-events": feed.start_late_events,
    "session-state": shoppers.start_session_state,
    "user-visits": shoppers.start_user_visits,
    "cart-purchase-pairs": shoppers.start_cart_purchase_pairs,
    "abandoned-carts": shoppers.start_abandoned_carts,
}
_PATH_OPTIONS = {
    "input": "folder in which JSON-lines event files land",
    "output": "folder to write to",
    "checkpoint": "folder in which the job keeps its progress",
    "data": "folder that holds the stored tables",
    "events": "event table of the ingest job, which must not be running",
    "metrics": "output folder of the live job's parquet sink",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    spark_conf = {**SESSION_DEFAULTS, **dict(options.conf)}
    spark = (
        SparkSession.builder.appName("shoptrail").config(map=spark_conf).getOrCreate()
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with _registered_listener(spark, ProgressLogListener()):
            options.command(spark, options)
    except KeyboardInterrupt:
        raise SystemExit("interrupted") from None


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(
        prog="shoptrail", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *path_options: str,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        for path_option in path_options:
            sub.add_argument(
                f"--{path_option}", required=True, help=_PATH_OPTIONS[path_option]
            )
        sub.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="Spark setting, as KEY=VALUE",
        )
        return sub

    def add_streaming_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *path_options: str,
    ) -> ArgumentParser:
        sub = add_command(name, handler, "input", "output", "checkpoint", *path_options)
        sub.add_argument(
            "--files-per-batch",
            type=limit,
            default=FILES_PER_BATCH,
            help="a number or 'all' (default 1)",
        )
        sub.add_argument(
            "--cadence",
            type=seconds,
            default=TRIGGER_INTERVAL,
            help="seconds between batches (default 10)",
        )
        sub.add_argument(
            "--once",
            dest="cadence",
            action="store_const",
            const=None,
            help="read what is there and stop",
        )
        return sub

    live = add_streaming_command("live", _live)
    live.add_argument(
        "--sink",
        choices=SINKS,
        default="console",
        help="where the views go (default console)",
    )
    live.add_argument(
        "--lateness",
        type=seconds,
        default=LATENESS,
        help="seconds to wait for events (default 600)",
    )
    live.add_argument(
        "--exact",
        action="store_true",
        help="count users and sessions exactly (parquet sink only)",
    )
    stream = add_streaming_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--lateness",
        type=seconds,
        help="seconds to wait for events (default: the job's own)",
    )
    stream.add_argument(
        "--by",
        action="append",
        help="field by which to split KPIs or alerts; may be repeated",
    )
    for sub in (live, stream):
        sub.add_argument(
            "--max-lead",
            type=seconds,
            help="ignore events dated over this many seconds after landing",
        )
    add_streaming_command("ingest", _ingest)
    add_streaming_command("monitor", _monitor, "data")
    for sub in (live, stream, add_command("backfill", _backfill, "input", "output")):
        sub.add_argument(
            "--ingested",
            action="store_true",
            help="the input is the event table that ingest writes",
        )
    add_command("export", _export, "data", "output")
    add_command("merge", _merge, "data", "output")
    add_command("quarantine", _quarantine, "data", "output")
    refresh = add_command("refresh", _refresh, "data", "output")
    refresh.add_argument(
        "--since",
        type=instant,
        help="when the first new event landed; without it all is rebuilt",
    )
    prices = add_command("prices", _prices, "data", "output")
    prices.add_argument(
        "--since",
        type=instant,
        help="when the first new event landed; without it all are taken in",
    )
    erase = add_command("erase", _erase, "data", "output")
    erase.add_argument(
        "--retention",
        type=days,
        default=RETENTION_PERIOD,
        help="days for which ids are kept (default 7)",
    )
    compact = add_command("compact", _compact, "events")
    compact.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC day left open",
    )
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="file size (default 128 MiB)",
    )
    for sub in (
        add_command("dashboard", _dashboard, "data", "output"),
        add_command("publish", _publish, "metrics", "output"),
    ):
        sub.add_argument(
            "--date", type=date.fromisoformat, help="publish only this UTC day"
        )
    run = add_command("run", _run, "data")
    run.add_argument("job", choices=JOBS, metavar="job", help=", ".join(JOBS))
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def days(text: str) -> timedelta:
    """Parse a duration given in days."""
    return timedelta(days=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def limit(text: str) -> int | None:
    """Parse an integer limit, or ``all`` for no limit."""
    return None if text == "all" else int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument."""
    key, value = text.split("=", 1)
    return key, value


def _live(spark: SparkSession, options: Namespace) -> None:
    """Keep the KPI, page and conversion views of a landing folder up to date."""
    option_names = (
        "files_per_batch",
        "cadence",
        "lateness",
        "max_lead",
        "exact",
        "ingested",
    )
    job_kwargs = {name: getattr(options, name) for name in option_names}
    run_live_metrics(
        spark,
        options.input,
        options.output,
        options.checkpoint,
        options.sink,
        **job_kwargs,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run the selected streaming job on a landing folder."""
    start_query = STREAMS[options.job]
    job_kwargs = {
        name: value
        for name in ("lateness", "by")
        if (value := getattr(options, name)) is not None
    }
    if unsupported := job_kwargs.keys() - signature(start_query).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{min(unsupported)}")
    events = read_event_stream(
        spark, options.input, options.files_per_batch, ingested=options.ingested
    )
    idle_listener = IdleStreamListener(
        Folder(spark, f"{options.output}/_feed_alerts"), MIN_OUTAGE_DURATION
    )
    with (
        _registered_listener(spark, idle_listener)
        if start_query is windows.start_outage_alerts
        else nullcontext()
    ):
        supervise_queries(
            [
                start_query(
                    drop_future_events(events, options.max_lead),
                    _build_output(options),
                    **job_kwargs,
                )
            ]
        )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest a landing folder into an enriched event table and a quarantine table."""
    supervise_queries(
        [
            feed.start_ingest(
                read_line_stream(spark, options.input, options.files_per_batch),
                _build_output(options),
            )
        ]
    )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Count invalid events per hour in a landing folder, validating against the stored vocabulary."""
    events = read_event_stream(spark, options.input, options.files_per_batch)
    supervise_queries(
        [
            feed.start_quality_monitor(
                events, _build_output(options), event_vocabulary(spark, options.data)
            )
        ]
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the metric views from a landing folder, with exact counts and all late events."""
    backfill(
        read_events(
            spark, options.input, fields=VIEW_FIELDS, ingested=options.ingested
        ),
        options.output,
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the stored events to a landing folder as daily files."""
    export_landing(shop_events(spark, options.data), options.output)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge new events from the landing lines into an event store seeded with the stored events."""
    store = EventStore(spark, options.output)
    store.seed(shop_events(spark, options.data))
    with scratch_scope(spark):
        store.merge(landing_lines(spark, options.data))


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split the stored events into new clean and quarantine tables."""
    quarantine_invalid_events(
        shop_events(spark, options.data),
        event_vocabulary(spark, options.data),
        options.output,
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Build a table of exact per-minute KPIs, or refresh only the minutes affected by new events."""
    stored_events = read_partitioned_shop_events(spark, options.data)
    if options.since:
        refresh_kpi_table(
            stored_events,
            enrich_timestamped(
                stored_events.filter(F.col("landed_at") >= options.since)
            ),
            options.output,
        )
    else:
        rebuild_kpi_table(enrich_timestamped(stored_events), options.output)


def _prices(spark: SparkSession, options: Namespace) -> None:
    """Build the product price history, or merge new events into it."""
    stored_events = read_partitioned_shop_events(spark, options.data)
    new_events = (
        stored_events.filter(F.col("landed_at") >= options.since)
        if options.since
        else stored_events
    )
    PriceHistory(spark, options.output).merge(
        stored_events, enrich_timestamped(new_events)
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Bring a copy of the stored events up to date, and erase the ids of its inactive users."""
    store = RetainedEvents(spark, options.output)
    store.catch_up(shop_events(spark, options.data))
    store.erase_inactive_users(options.retention)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the closed date partitions of the ingested event table into a few large files."""
    schema = (
        spark.read.parquet(options.events)
        .drop("batch_id", "event_date")
        .schema.add("event_date", "string")
    )
    BatchTable(spark, options.events, schema, "event_date").compact(
        options.before.isoformat(), options.file_bytes
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the metric views of the stored events as Parquet, CSV and JSON."""
    stored_events = read_partitioned_shop_events(spark, options.data)
    events = (
        enrich_timestamped_on_days(stored_events, [options.date.isoformat()])
        if options.date
        else enrich_timestamped(stored_events)
    )
    publish_dashboard(build_metric_views(events, exact=True), options.output)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the live job's closed windows as a few files per day instead of one per micro-batch."""
    date_filter = (
        utc_date("window_start") == options.date if options.date else F.lit(True)
    )
    views = read_live_metrics(spark, options.metrics, "parquet")
    publish_dashboard(
        {name: view.filter(date_filter) for name, view in views.items()}, options.output
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job on the stored tables."""
    with scratch_scope(spark):
        result = JOBS[options.job](spark, options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(CONSOLE_ROWS, truncate=False)


@contextmanager
def _registered_listener(
    spark: SparkSession, listener: StreamingQueryListener
) -> Iterator[None]:
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)


def _build_output(options: Namespace) -> Output:
    return Output(options.output, options.checkpoint, options.cadence)
