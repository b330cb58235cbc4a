"""Streaming aggregations over event-time windows. Each takes a raw event stream and an output, and starts a query."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.baseline import Baseline, square
from shoptrail.functions.commerce import count_type, event_revenue, is_type
from shoptrail.functions.times import HOUR, MINUTE, interval, period_starts
from shoptrail.operators.enrich import enrich_timestamped
from shoptrail.operators.metrics import (
    KPI_WINDOW,
    LATENESS,
    as_event_time,
    kpis,
    count_events_by_page,
    top_pages,
    tumbling_window,
    apply_watermark,
    window_bounds,
)
from shoptrail.operators.traffic import (
    BASELINE_MINUTES,
    MIN_OUTAGE_DURATION,
    SPIKE_STDDEV_THRESHOLD,
)
from shoptrail.schema import CART_ADD, PURCHASE
from shoptrail.sinks.batches import BatchTable
from shoptrail.sinks.metric_tables import with_event_date
from shoptrail.streaming.output import (
    UNCOMPACTED_BATCHES,
    Output,
    using_large_state_settings,
)


def start_split_kpis(
    raw_events: DataFrame,
    output: Output,
    by: Sequence[str] = ("device_type",),
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append KPIs for each closed one-minute window, grouped by the ``by`` columns."""
    return output.append(
        kpis(apply_watermark(enrich_timestamped(raw_events), lateness), by=by)
    )


def start_kpi_upserts(
    raw_events: DataFrame, output: Output, lateness: timedelta | None = None
) -> StreamingQuery:
    """Upsert per-minute KPIs, so open windows appear immediately and late events update existing rows.

    With ``lateness=None``, windows never close, so state grows by one small row per minute.
    """
    return output.upsert(
        with_event_date(
            kpis(apply_watermark(enrich_timestamped(raw_events), lateness))
        ),
        ["window_start"],
        "event_date",
    )


def start_top_pages(
    raw_events: DataFrame,
    output: Output,
    count: int = 3,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append the top pages for each closed window. Ranking is per batch, as a window emits all its rows at once."""
    page_counts_df = count_events_by_page(
        apply_watermark(enrich_timestamped(raw_events), lateness)
    )
    table = BatchTable(
        raw_events.sparkSession, output.path, top_pages(page_counts_df, count).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(top_pages(batch_df, count), batch_id)
        table.merge_batches(batch_id - UNCOMPACTED_BATCHES)

    return output.each_batch(page_counts_df, write_batch)


def start_deduplicated_kpis(
    raw_events: DataFrame, output: Output, lateness: timedelta = LATENESS
) -> StreamingQuery:
    """Deduplicate events and append traffic and revenue for each closed one-minute window.

    Duplicates share an ID, timestamp, type, price and quantity; events with a null ID are all counted. An event's state
    is evicted once the watermark passes it. Deduplication uses an aggregation because, unlike ``dropDuplicates``, it
    combines rows before the shuffle, so a producer stuck in a retry loop cannot overload one task.
    """
    dedup_keys = ["event_id", "event_ts", "event_type", "price", "quantity"]
    deduplicated_df = (
        apply_watermark(enrich_timestamped(raw_events), lateness)
        .groupBy(*dedup_keys)
        .count()
    )
    weight = F.when(F.isnull("event_id"), F.col("count")).otherwise(1)
    measures = {
        "events": weight,
        "revenue": weight * event_revenue(),
        "purchases": weight * is_type(PURCHASE).cast("int"),
        "cart_adds": weight * is_type(CART_ADD).cast("int"),
    }
    per_minute_df = deduplicated_df.groupBy(tumbling_window(KPI_WINDOW)).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    with using_large_state_settings(raw_events.sparkSession):
        return output.append(
            per_minute_df.select(*window_bounds(), *measures), chained=True
        )


def start_sliding_revenue(
    raw_events: DataFrame,
    output: Output,
    width: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert purchases, units and revenue per category over sliding windows.

    With ``lateness=None``, all late events are counted and window state is never evicted.
    """
    sales_df = (
        apply_watermark(enrich_timestamped(raw_events), lateness)
        .filter(is_type(PURCHASE))
        .groupBy(F.window("event_ts", interval(width), interval(slide)), "category")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .select(*window_bounds(), "category", "purchases", "units", "revenue")
    )
    return output.upsert(
        with_event_date(sales_df), ["window_start", "category"], "event_date"
    )


def start_hourly_rollup(
    raw_events: DataFrame, output: Output, lateness: timedelta = LATENESS
) -> StreamingQuery:
    """Append each hour's totals and peak minute once its last one-minute window closes."""
    per_minute_df = (
        apply_watermark(enrich_timestamped(raw_events), lateness)
        .groupBy(tumbling_window(MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("events"),
            count_type(PURCHASE).alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
    )
    sum_cols = ("events", "purchases", "revenue")
    hourly_df = per_minute_df.groupBy(F.window("minute", interval(HOUR))).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.count("*").alias("active_minutes"),
        F.min(F.struct(-F.col("events"), "minute.start"))["start"].alias("peak_minute"),
        F.max("events").alias("peak_events"),
    )
    rollup_df = hourly_df.select(
        *window_bounds(), *sum_cols, "active_minutes", "peak_minute", "peak_events"
    )
    return output.append(rollup_df, chained=True)


def start_spike_alerts(
    raw_events: DataFrame,
    output: Output,
    by: Sequence[str] = ("country",),
    min_events: int = 5,
    baseline_minutes: int = BASELINE_MINUTES,
    deviations: float = SPIKE_STDDEV_THRESHOLD,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append an alert when a group's event count in a closed one-minute window spikes above its rolling baseline.

    Each window's count is exploded into its own minute and the later minutes whose baseline includes it. A second
    aggregation accumulates these until each window closes. This is ordinary aggregation state, so it survives restarts.
    """
    events_df = apply_watermark(enrich_timestamped(raw_events), lateness)
    is_current_minute = F.col("distance") == 0
    current_count, prior_count = (
        F.when(condition, F.col("count")).otherwise(0)
        for condition in (is_current_minute, ~is_current_minute)
    )
    per_minute_df = (
        events_df.groupBy(tumbling_window(MINUTE), *by)
        .count()
        .select(
            "*",
            F.posexplode(period_starts("window.start", baseline_minutes + 1, MINUTE)),
        )
        .select(
            *by,
            "count",
            F.col("pos").alias("distance"),
            as_event_time(F.col("col"), "event_ts", events_df),
        )
        .groupBy(tumbling_window(MINUTE), *by)
        .agg(
            F.sum(current_count).alias("events"),
            F.sum(prior_count).alias("total"),
            F.sum(square(prior_count)).alias("squares"),
        )
    )
    event_count = F.col("events")
    baseline = Baseline(F.col("total"), F.col("squares"), baseline_minutes)
    alerts_df = per_minute_df.filter(
        (event_count >= min_events) & baseline.is_exceeded_by(event_count, deviations)
    )
    window_start = F.col("window.start").alias("window_start")
    baseline_mean = baseline.mean.alias("baseline_mean")
    return output.append(
        alerts_df.select(window_start, *by, "events", baseline_mean), chained=True
    )


def start_outage_alerts(
    raw_events: DataFrame,
    output: Output,
    by: Sequence[str] = ("country",),
    silence: timedelta = MIN_OUTAGE_DURATION,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append an alert when a group is idle for longer than ``silence``, with its last active period's event count.

    Active periods are session windows, so events from any other group can close one before its own group recovers.
    A full outage stalls the watermark; ``progress.IdleStreamListener`` detects that case using wall-clock time.
    """
    active_periods_df = (
        apply_watermark(enrich_timestamped(raw_events), lateness)
        .groupBy(*by, F.session_window("event_ts", interval(silence)))
        .agg(
            F.min("event_ts").alias("active_since"),
            F.max("event_ts").alias("silent_since"),
            F.count("*").alias("events"),
        )
    )
    with using_large_state_settings(raw_events.sparkSession):
        return output.append(active_periods_df.drop("session_window"))
