"""Run the streaming jobs by replaying stored tables as a stream. Each job returns the output it wrote."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.functions.commerce import count_type, sum_or_zero
from shoptrail.functions.times import parse_timestamp
from shoptrail.operators.enrich import SOURCE_FIELDS, enrich
from shoptrail.operators.intake import STORED
from shoptrail.operators.metrics import union_views
from shoptrail.schema import EVENT_FIELDS, PURCHASE
from shoptrail.sinks.formats import get_write_options
from shoptrail.sources.landing import parse_lines
from shoptrail.sources.tables import event_vocabulary, landing_lines, shop_events
from shoptrail.streaming import feed, shoppers, windows
from shoptrail.streaming.live import read_live_metrics, start_live_metrics
from shoptrail.streaming.output import Output
from shoptrail.streaming.replay import (
    Replay,
    batch_by_timestamp,
    batch_by_landing_day,
    replaying,
)

_WINDOW = "window_start timestamp, window_end timestamp"
_KPIS = (
    "events bigint, unique_users bigint, revenue double, purchases bigint, cart_adds bigint, "
    "cart_to_purchase_rate double"
)


def live_metrics_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the metric views to the console as landing lines arrive, and return their final complete result."""
    lines = landing_lines(spark, data_dir)
    return _replay_live_metrics(
        lines.select("raw_line", _batch_by_arrival_time(lines)), "console"
    )


def live_metrics_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the closed windows of the metric views to Parquet as landing lines arrive in daily batches."""
    return _replay_live_metrics(
        landing_lines(spark, data_dir).select("raw_line", batch_by_landing_day()),
        "parquet",
    )


def live_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the closed windows of the metric views to Parquet, with exact distinct user and session counts."""
    return _replay_live_metrics(
        landing_lines(spark, data_dir).select("raw_line", batch_by_landing_day()),
        "parquet",
        exact=True,
    )


def live_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the Parquet metrics job mid-replay, resume it from its checkpoint, then restart it with no new input."""
    events = shop_events(spark, data_dir)
    json_line = F.to_json(F.struct(*EVENT_FIELDS), get_write_options("json"))
    with replaying(
        events.select(json_line, _batch_by_event_time(events)), "text", single_step=True
    ) as replay:
        start_queries = partial(_start_live_metrics, spark, replay, "parquet")
        replay.run(start_queries, deliveries=replay.remaining // 2)
        replay.run(start_queries)
        replay.run(start_queries, deliveries=0)
    return union_views(read_live_metrics(spark, replay.output.path, "parquet"))


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing lines into event and quarantine tables, and return totals by outcome, date and hour."""
    lines = landing_lines(spark, data_dir)
    output = _replay(
        lines.select("*", _batch_by_arrival_time(lines)), feed.start_ingest
    )
    event_ddl = "event_type string, revenue double, event_date string, event_hour int"
    stored_events = _read_output(spark, output.child("events"), event_ddl)
    rejected_events = enrich(
        parse_lines(
            _read_output(
                spark, output.child("quarantine"), "raw_line string, outcome string"
            )
        )
    )
    return (
        stored_events.withColumn("outcome", F.lit(STORED))
        .unionByName(rejected_events.select(*stored_events.columns, "outcome"))
        .groupBy("outcome", "event_date", "event_hour")
        .agg(
            F.count("*").alias("line_count"),
            count_type(PURCHASE).alias("purchases"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def stream_kpis_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-minute KPIs by device type as each window closes."""
    batches = _build_daily_batches(spark, data_dir, "user_id", "device_type")
    output = _replay(batches, windows.start_split_kpis, single_step=True)
    return _read_output(spark, output, f"{_WINDOW}, device_type string, {_KPIS}")


def stream_kpis_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-minute KPIs so that late events update their window."""
    output = _replay(
        _build_ordered_batches(spark, data_dir, _batch_by_arrival_time, "user_id"),
        windows.start_kpi_upserts,
    )
    return _read_output(spark, output, f"{_WINDOW}, {_KPIS}")


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the three most viewed pages of each five-minute window as it closes."""
    output = _replay(
        _build_daily_batches(spark, data_dir, "page"),
        windows.start_top_pages,
        single_step=True,
    )
    return _read_output(
        spark, output, f"{_WINDOW}, rank_no int, page string, page_views bigint"
    )


def stream_dedup_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute traffic and revenue, deduplicating redelivered events."""
    output = _replay(
        _build_daily_batches(spark, data_dir, "event_id"),
        windows.start_deduplicated_kpis,
    )
    return _read_output(
        spark,
        output,
        f"{_WINDOW}, events bigint, revenue double, purchases bigint, cart_adds bigint",
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category over a one-hour window that slides every five minutes."""
    output = _replay(
        _build_ordered_batches(spark, data_dir, _batch_by_arrival_time, "category"),
        windows.start_sliding_revenue,
    )
    return _read_output(
        spark,
        output,
        f"{_WINDOW}, category string, purchases bigint, units bigint, revenue double",
    )


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up closed one-minute windows into hourly totals, including each hour's peak minute."""
    output = _replay(_build_daily_batches(spark, data_dir), windows.start_hourly_rollup)
    peak_ddl = "active_minutes bigint, peak_minute timestamp, peak_events bigint"
    return _read_output(
        spark,
        output,
        f"{_WINDOW}, events bigint, purchases bigint, revenue double, {peak_ddl}",
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a country's per-minute traffic spikes above its baseline from the previous hour."""
    output = _replay(
        _build_daily_batches(spark, data_dir, "country"), windows.start_spike_alerts
    )
    return _read_output(
        spark,
        output,
        "window_start timestamp, country string, events bigint, baseline_mean double",
    )


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for countries with no events for over five minutes."""
    batches = _build_ordered_batches(spark, data_dir, _batch_by_event_time, "country")
    output = _replay(batches, windows.start_outage_alerts, single_step=True)
    return _read_output(
        spark,
        output,
        "country string, active_since timestamp, silent_since timestamp, events bigint",
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events that arrive too late for the streaming per-minute KPIs to a side table."""
    output = _replay(
        _build_daily_batches(spark, data_dir, "event_id", "user_id", "landed_at"),
        feed.start_late_events,
    )
    timestamps_ddl = "landed_at timestamp, event_ts timestamp, window_end timestamp, watermark timestamp"
    return _read_output(
        spark,
        output,
        f"event_id string, user_id string, event_type string, {timestamps_ddl}",
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid events by arrival hour and device type."""
    events = shop_events(spark, data_dir)
    start_query = partial(
        feed.start_quality_monitor, vocabulary=event_vocabulary(spark, data_dir)
    )
    output = _replay(events.select("*", _batch_by_arrival_time(events)), start_query)
    errors_ddl = "missing_field bigint, bad_time bigint, unknown_type bigint, product_mismatch bigint, bad_events bigint"
    return _read_output(
        spark,
        output,
        f"landed_hour timestamp, device_type string, events bigint, {errors_ddl}",
    )


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of sessions and their progress through the purchase funnel."""
    output = _replay(
        _build_ordered_batches(spark, data_dir, _batch_by_arrival_time, "session_id"),
        shoppers.start_session_state,
    )
    return shoppers.read_session_state(spark, output.path)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, emitted after thirty minutes of inactivity."""
    batches = _build_ordered_batches(spark, data_dir, _batch_by_event_time, "user_id")
    output = _replay(batches, shoppers.start_user_visits, single_step=True)
    visit_ddl = "first_ts timestamp, last_ts timestamp, events bigint"
    return _read_output(
        spark, output, f"user_id string, {visit_ddl}, purchases bigint, revenue double"
    )


def stream_cart_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cart adds to purchases of the same product in the same session within the next thirty minutes."""
    batches = _build_ordered_batches(
        spark, data_dir, _batch_by_event_time, "event_id", "session_id", "product_id"
    )
    output = _replay(batches, shoppers.start_cart_purchase_pairs, single_step=True)
    pair_ddl = "cart_event_id string, purchase_event_id string, cart_ts timestamp, purchase_ts timestamp"
    return _read_output(
        spark, output, f"session_id string, product_id string, {pair_ddl}"
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for carts with no purchase within thirty minutes."""
    batches = _build_ordered_batches(
        spark, data_dir, _batch_by_event_time, "session_id", "user_id"
    )
    output = _replay(batches, shoppers.start_abandoned_carts, single_step=True)
    return _read_output(
        spark,
        output,
        "session_id string, cart_ts timestamp, deadline_ts timestamp, user_id string",
    )


def _batch_by_arrival_time(rows: DataFrame) -> Column:
    return batch_by_timestamp(rows, F.col("landed_at"))


def _batch_by_event_time(raw_events: DataFrame) -> Column:
    return batch_by_timestamp(raw_events, parse_timestamp(F.col("event_time")))


def _build_daily_batches(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Batch the stored events by landing day, selecting only the fields that enrichment and the job need."""
    return shop_events(spark, data_dir).select(
        *SOURCE_FIELDS, *fields, batch_by_landing_day()
    )


def _build_ordered_batches(
    spark: SparkSession,
    data_dir: str,
    order: Callable[[DataFrame], Column],
    *fields: str,
) -> DataFrame:
    """Like :func:`_build_daily_batches`, but batch by ``order``, for jobs unaffected by batch boundaries."""
    events = shop_events(spark, data_dir)
    return events.select(*SOURCE_FIELDS, *fields, order(events))


def _replay(
    deliveries: DataFrame,
    start_query: Callable[[DataFrame, Output], StreamingQuery],
    *,
    single_step: bool = False,
) -> Output:
    with replaying(deliveries, single_step=single_step) as replay:
        replay.run(lambda: start_query(replay.stream(), replay.output))
    return replay.output


def _read_output(spark: SparkSession, output: Output, columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.read.schema(schema).parquet(output.path).select(*schema.names)


def _start_live_metrics(
    spark: SparkSession, replay: Replay, sink: str, exact: bool = False
) -> list[StreamingQuery]:
    paths = (replay.inbox, replay.output.path, replay.output.checkpoint)
    return start_live_metrics(
        spark,
        *paths,
        sink,
        files_per_batch=None,
        cadence=replay.output.cadence,
        exact=exact,
    )


def _replay_live_metrics(
    deliveries: DataFrame, sink: str, exact: bool = False
) -> DataFrame:
    spark = deliveries.sparkSession
    with replaying(
        deliveries, "text", single_step=sink == "parquet" and not exact
    ) as replay:
        replay.run(partial(_start_live_metrics, spark, replay, sink, exact))
    return union_views(read_live_metrics(spark, replay.output.path, sink))
