"""Analysis of late-arriving events and their impact on the streaming views."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.commerce import sum_or_zero
from shoptrail.functions.times import (
    MINUTE,
    floor_to,
    parse_timestamp,
    seconds_between,
    shift,
    utc_date,
)
from shoptrail.operators.metrics import KPI_WINDOW, LATENESS
from shoptrail.plans.folds import max_agg
from shoptrail.plans.ordered import compute_time_bucket, with_running_aggregates
from shoptrail.plans.scratch import materialize

CANDIDATE_DELAY_MINUTES = (1, 5, 10, 30, 60, 360, 1440)
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def arrival_delays(
    events: DataFrame, by: Sequence[str] = ("device_type",)
) -> DataFrame:
    """Summarize delays per arrival date and group: event count, count over ten minutes, maximum and percentiles."""
    delay = seconds_between("event_ts", "landed_at")
    return (
        events.groupBy(utc_date("landed_at").alias("landed_date"), *by)
        .agg(
            F.count("*").alias("events"),
            F.count_if(delay > (10 * MINUTE).total_seconds()).alias("over_ten_minutes"),
            F.max(delay).alias("max_seconds"),
            F.percentile_approx(
                delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(DELAY_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def fast_clocks(
    events: DataFrame,
    by: Sequence[str] = ("device_type",),
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Summarize future-dated events per arrival date and group: event count, distinct users and maximum clock skew.

    An event timestamped after its arrival advances the watermark early, reducing the allowed lateness for all events.
    Those counted in ``beyond_allowance`` close windows that are still in progress.
    """
    skew_seconds = seconds_between("landed_at", "event_ts")
    return (
        events.filter(skew_seconds > 0)
        .groupBy(utc_date("landed_at").alias("landed_date"), *by)
        .agg(
            F.count("*").alias("early_events"),
            F.count_distinct("user_id").alias("users"),
            F.max(skew_seconds).alias("max_lead_seconds"),
            F.count_if(skew_seconds > lateness.total_seconds()).alias(
                "beyond_allowance"
            ),
        )
    )


def drop_future_events(
    raw_events: DataFrame, max_clock_skew: timedelta | None
) -> DataFrame:
    """Drop events timestamped more than ``max_clock_skew`` after their arrival. ``None`` disables the filter.

    A single far-future event would advance a streaming job's watermark, making all events until that time late.
    """
    if max_clock_skew is None:
        return raw_events
    is_future = parse_timestamp(F.col("event_time")) > shift(
        "landed_at", max_clock_skew
    )
    return raw_events.filter(~is_future.eqNullSafe(True))


def delay_tradeoff(
    events: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    width: timedelta = KPI_WINDOW,
) -> DataFrame:
    """Compute the streaming KPIs' lost events, lost revenue and affected windows for each candidate watermark delay."""
    is_dropped = (
        F.col("overdue_seconds") >= F.col("delay_minutes") * MINUTE.total_seconds()
    )
    candidate_delays = F.explode(F.lit(list(delay_minutes))).alias("delay_minutes")
    # Add a placeholder row per candidate delay, so that all are reported even when the input is empty.
    placeholders = events.sparkSession.range(1, numPartitions=1).select(
        candidate_delays
    )
    return (
        _with_overdue_seconds(_aggregate_arrivals(events, width), width)
        .select("*", candidate_delays)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("delay_minutes")
        .agg(
            sum_or_zero("events").alias("events"),
            sum_or_zero(F.when(is_dropped, F.col("events"))).alias("lost_events"),
            F.count_distinct(F.when(is_dropped, F.col("window_start"))).alias(
                "windows_affected"
            ),
            sum_or_zero(F.when(is_dropped, F.col("revenue"))).alias("lost_revenue"),
        )
    )


def sink_reconciliation(
    events: DataFrame, lateness: timedelta = LATENESS, width: timedelta = KPI_WINDOW
) -> DataFrame:
    """Return the windows in which an append-mode sink has fewer events than the complete data, with the reason.

    The status is ``open`` if the window is not yet emitted, ``missing`` if all its events were late, else ``short``.
    """
    arrivals = _aggregate_arrivals(events, width)
    closed_cutoff = arrivals.select(
        shift(F.max("latest_ts"), -lateness - width)
    ).scalar()
    is_late = F.coalesce(
        F.col("overdue_seconds") >= lateness.total_seconds(), F.lit(False)
    )
    is_appended = F.col("is_closed") & ~is_late
    window_totals = (
        _with_overdue_seconds(arrivals, width)
        .withColumn("is_closed", F.col("window_start") <= closed_cutoff)
        .groupBy("window_start", "is_closed")
        .agg(
            F.sum("events").alias("complete_events"),
            sum_or_zero(F.when(is_appended, F.col("events"))).alias("appended_events"),
            sum_or_zero(F.when(~is_appended, F.col("revenue"))).alias(
                "missing_revenue"
            ),
        )
    )
    status = (
        F.when(~F.col("is_closed"), "open")
        .when(F.col("appended_events") == 0, "missing")
        .otherwise("short")
    )
    return window_totals.filter(
        F.col("appended_events") < F.col("complete_events")
    ).select(
        "window_start",
        status.alias("status"),
        "complete_events",
        "appended_events",
        "missing_revenue",
    )


def _aggregate_arrivals(events: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate by arrival time and window, since events that share both are either all late or all on time."""
    return materialize(
        events.groupBy(
            "landed_at", floor_to("event_ts", width).alias("window_start")
        ).agg(
            F.count("*").alias("events"),
            F.sum("revenue").alias("revenue"),
            F.max("event_ts").alias("latest_ts"),
        )
    )


def _with_overdue_seconds(arrivals: DataFrame, width: timedelta) -> DataFrame:
    """Add the seconds from the window end to the maximum event time of earlier arrivals; null for the first arrival."""
    sort_key = F.unix_micros("landed_at")
    time_bucket = compute_time_bucket(arrivals, [], "landed_at")
    running_max = with_running_aggregates(
        arrivals, [], sort_key, time_bucket, strict=True, seen_ts=max_agg("latest_ts")
    )
    return running_max.withColumn(
        "overdue_seconds", seconds_between(shift("window_start", width), "seen_ts")
    )
