"""Time series analysis of traffic, including spike and outage detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.baseline import Baseline, square
from shoptrail.functions.columns import nulls_last_sort_keys
from shoptrail.functions.commerce import sum_or_zero
from shoptrail.functions.times import (
    DAY,
    MINUTE,
    floor_to,
    micros,
    period_starts,
    seconds_between,
    shift,
)
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.folds import total
from shoptrail.plans.ordered import (
    Timelines,
    with_next_row,
    with_running_aggregates,
    with_trailing_sums,
)
from shoptrail.plans.scratch import materialize

BASELINE_MINUTES = 60
SPIKE_STDDEV_THRESHOLD = 3
MIN_OUTAGE_DURATION = 5 * MINUTE


def detect_traffic_spikes(
    events: DataFrame,
    baseline_minutes: int = BASELINE_MINUTES,
    stddev_threshold: float = SPIKE_STDDEV_THRESHOLD,
) -> DataFrame:
    """Return each minute that has events with its trailing baseline mean, standard deviation and a spike flag.

    Empty minutes count as 0. Minutes too close to the first event to have a full baseline are excluded.
    """
    minute_counts = materialize(
        events.groupBy(_minute_window_start()).agg(F.count("*").alias("events"))
    )
    baseline = Baseline(
        F.col("earlier_events"), F.col("earlier_squares"), baseline_minutes
    )
    return _with_baseline_sums(minute_counts, baseline_minutes).select(
        "window_start",
        "events",
        baseline.mean.alias("baseline_mean"),
        baseline.stddev.alias("baseline_stddev"),
        baseline.is_exceeded_by(F.col("events"), stddev_threshold).alias("is_spike"),
    )


def spike_causes(
    events: DataFrame,
    dimensions: Sequence[str] = ("country", "device_type", "page"),
    top_n: int = 20,
    baseline_minutes: int = BASELINE_MINUTES,
) -> DataFrame:
    """Find each dimension's top contributing value for the ``top_n`` minutes furthest above their baseline mean.

    Excess counts are scaled by ``baseline_minutes`` and compared as integers, so rounding never breaks a tie.
    """
    dim_structs = F.array(
        *(
            F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
            for name in dimensions
        )
    )
    dimension_counts = materialize(
        events.groupBy(_minute_window_start(), *dimensions).count()
    )
    minute_counts = dimension_counts.groupBy("window_start").agg(
        F.sum("count").alias("events")
    )
    scaled_excess = F.col("events") * baseline_minutes - F.col("earlier_events")
    top_spikes = (
        _with_baseline_sums(minute_counts, baseline_minutes)
        .select(
            F.col("window_start").alias("spike"), "events", scaled_excess.alias("rise")
        )
        .orderBy(F.desc("rise"), "spike")
        .limit(top_n)
    )
    # Safe to broadcast: at most top_n * (baseline_minutes + 1) rows, regardless of input size.
    spike_windows = top_spikes.withColumn(
        "window_start", F.explode(period_starts("spike", baseline_minutes + 1, -MINUTE))
    )
    is_spike_minute = F.col("window_start") == F.col("spike")
    contributions = (
        dimension_counts.join(F.broadcast(spike_windows), "window_start")
        .select("*", F.inline(dim_structs))
        .groupBy("spike", "events", "rise", "dimension", "value")
        .agg(
            sum_or_zero(F.when(is_spike_minute, F.col("count"))).alias("value_events"),
            F.sum(
                F.when(is_spike_minute, -baseline_minutes).otherwise(1) * F.col("count")
            ).alias("fall"),
        )
        .filter(F.col("value_events") > 0)
    )
    top_contributor = F.min(
        F.struct("fall", *nulls_last_sort_keys("value"), "value_events")
    ).alias("top")
    return (
        contributions.groupBy("spike", "events", "rise", "dimension")
        .agg(top_contributor)
        .select(
            F.col("spike").alias("window_start"),
            "dimension",
            F.col("top.value").alias("top_value"),
            "events",
            (F.col("rise") / baseline_minutes).alias("excess"),
            "top.value_events",
            (-F.col("top.fall") / baseline_minutes).alias("value_excess"),
        )
    )


def traffic_gaps(
    events: DataFrame,
    by: str = "country",
    min_duration: timedelta = MIN_OUTAGE_DURATION,
) -> DataFrame:
    """Find runs of empty minutes between active minutes per value of ``by``. The views have no rows for these outages."""
    active_minutes = (
        filter_not_null(events, by).select(by, _minute_window_start()).distinct()
    )
    gaps = with_next_row(
        active_minutes, [by], ["window_start"], floor_to("window_start", DAY)
    ).select(
        by,
        shift("window_start", MINUTE).alias("gap_start"),
        F.col("next.window_start").alias("gap_end"),
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    empty_minutes = (gap_seconds / MINUTE.total_seconds()).cast("long")
    return gaps.filter(gap_seconds >= min_duration.total_seconds()).withColumn(
        "empty_minutes", empty_minutes
    )


def rapid_fire_users(
    events: DataFrame, duration: timedelta = MINUTE, threshold: int = 20
) -> DataFrame:
    """Find users with at least ``threshold`` events in a sliding window, with their peak and when it first occurs."""
    timelines = Timelines(filter_not_null(events, "user_id"), ["user_id"])
    event_counts = timelines.weighted("event_ts")
    has_bursts = timelines.has_bursts
    rolling_counts = with_trailing_sums(
        event_counts,
        ["user_id"],
        "event_ts",
        duration,
        has_bursts=has_bursts,
        recent=F.col("count"),
    )
    peak = F.when(
        F.col("recent") >= threshold, F.struct(-F.col("recent"), "event_ts", "recent")
    )
    users = rolling_counts.groupBy("user_id").agg(
        F.sum("count").alias("events"), F.min(peak).alias("peak")
    )
    return filter_not_null(users, "peak").select(
        "user_id",
        "events",
        F.col("peak.recent").alias("peak_events"),
        F.col("peak.event_ts").alias("peak_ts"),
    )


def count_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Count open, started and ended sessions per minute, including minutes with open sessions but no events.

    Uses a running sum of +1 at each session start and -1 at each end, so sessions are never expanded individually.
    """
    sessions = filter_not_null(events, "session_id").groupBy("session_id")
    boundaries = sessions.agg(
        F.array(F.min("event_ts"), F.max("event_ts")).alias("ends")
    ).select(F.posexplode("ends").alias("is_end", "event_ts"))
    deltas = materialize(
        boundaries.groupBy(_minute_window_start()).agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
    )
    day = floor_to("window_start", DAY)
    running_counts = with_running_aggregates(
        with_next_row(deltas, [], ["window_start"], day),
        [],
        F.col("window_start"),
        day,
        staying=total(F.col("started") - F.col("ended")),
    )
    fill_end = F.when(
        F.col("staying") > 0, shift("next.window_start", -MINUTE)
    ).otherwise(F.col("window_start"))
    is_change = F.col("minute") == F.col("window_start")
    started, ended = (
        F.when(is_change, F.col(name)).otherwise(0) for name in ("started", "ended")
    )
    return _explode_minutes(running_counts, F.col("window_start"), fill_end).select(
        F.col("minute").alias("window_start"),
        (F.col("staying") + ended).alias("open_sessions"),
        started.alias("started"),
        ended.alias("ended"),
    )


def _minute_window_start() -> Column:
    return floor_to("event_ts", MINUTE).alias("window_start")


def _with_baseline_sums(minute_counts: DataFrame, baseline_minutes: int) -> DataFrame:
    """Add the sum and sum of squares of the preceding minutes' ``events``, dropping rows without a full baseline."""
    count = F.col("events")
    duration = (baseline_minutes + 1) * MINUTE
    trailing_sums = with_trailing_sums(
        minute_counts, [], "window_start", duration, total=count, squares=square(count)
    )
    warmup_end = minute_counts.select(
        shift(F.min("window_start"), baseline_minutes * MINUTE)
    ).scalar()
    return trailing_sums.filter(F.col("window_start") >= warmup_end).withColumns(
        {
            "earlier_events": F.col("total") - count,
            "earlier_squares": F.col("squares") - square(count),
        }
    )


def _explode_minutes(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Repeat each row for every ``minute`` in ``[start, end]``, exploding by day first to bound the array size."""
    start = F.unix_micros(start)
    end = F.unix_micros(end)
    days = df.withColumn("_from", F.explode(F.sequence(start, end, F.lit(micros(DAY)))))
    chunk_end = F.least(F.col("_from") + micros(DAY - MINUTE), end)
    minutes = days.withColumn(
        "minute",
        F.explode(F.sequence("_from", chunk_end, F.lit(micros(MINUTE)).cast("long"))),
    )
    return minutes.withColumn("minute", F.timestamp_micros("minute")).drop("_from")
