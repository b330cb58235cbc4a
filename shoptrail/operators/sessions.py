"""Session metrics based on the producer's session IDs, and visits derived from inactivity gaps.

A session is all events with the same ``session_id``. It may have multiple users and any number of start events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import nulls_last_sort_keys
from shoptrail.functions.commerce import (
    count_type,
    is_type,
    sum_or_zero,
    event_time_if_type,
)
from shoptrail.functions.times import MINUTE, floor_to, shift, utc_date
from shoptrail.operators.enrich import filter_not_null
from shoptrail.operators.metrics import CONVERSION_WINDOW
from shoptrail.plans.groups import join_skewed_lookup
from shoptrail.plans.ordered import Timelines
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART_ADD, PURCHASE, SESSION_START

VISIT_INACTIVITY_GAP = 30 * MINUTE


def session_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``first_ts``, ``last_ts`` and ``events`` count of a session or visit."""
    return [
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("events"),
    ]


def build_session_timelines(events: DataFrame, *columns: str) -> Timelines:
    """Build time-bucketed session timelines with the given columns, excluding events without a session ID."""
    return Timelines(filter_not_null(events, "session_id"), ["session_id"], columns)


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time bounds, users, cart adds, purchases, revenue, and first and last non-null page."""
    timestamped_page = F.when(F.isnotnull("page"), F.struct("event_ts", "page"))
    return (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            *session_bounds_aggregates(),
            F.count_distinct("user_id").alias("users"),
            count_type(CART_ADD).alias("cart_adds"),
            count_type(PURCHASE).alias("purchases"),
            sum_or_zero("revenue").alias("revenue"),
            F.min(timestamped_page)["page"].alias("entry_page"),
            F.max(timestamped_page)["page"].alias("exit_page"),
        )
    )


def entry_page_outcomes(events: DataFrame) -> DataFrame:
    """Compute session count, bounce rate, conversion rate and revenue by the page and device of the first event.

    A session counts as a bounce if all its events have the same timestamp.
    """
    sessions = (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            F.min(
                F.struct("event_ts", *nulls_last_sort_keys("page", "device_type"))
            ).alias("entry"),
            F.max("event_ts").alias("last_ts"),
            F.bool_or(is_type(PURCHASE)).alias("purchased"),
            F.sum("revenue").alias("revenue"),
        )
    )
    entry = F.col("entry")
    return sessions.groupBy(
        entry["page"].alias("entry_page"), entry["device_type"].alias("device_type")
    ).agg(
        F.count("*").alias("sessions"),
        F.avg((entry["event_ts"] == F.col("last_ts")).cast("int")).alias("bounce_rate"),
        F.avg(F.col("purchased").cast("int")).alias("conversion_rate"),
        sum_or_zero("revenue").alias("revenue"),
    )


def session_integrity(
    events: DataFrame, window_duration: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Count sessions with data quality issues that distort the conversion view, by the date of their first event.

    The checks cover a missing start event, start events at different times, multiple users, and a purchase in a
    window without a start event.
    """
    session_windows = (
        filter_not_null(events, "session_id")
        .groupBy("session_id", floor_to("event_ts", window_duration))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.min(event_time_if_type(SESSION_START)).alias("first_start"),
            F.max(event_time_if_type(SESSION_START)).alias("last_start"),
            F.min("user_id").alias("lowest_user"),
            F.max("user_id").alias("highest_user"),
            F.bool_or(is_type(PURCHASE)).alias("purchased"),
        )
    )
    checks = {
        "no_start": F.min("first_start").isNull(),
        "many_starts": F.min("first_start") < F.max("last_start"),
        "many_users": F.min("lowest_user") < F.max("highest_user"),
        "split_conversion": F.bool_or(F.col("purchased") & F.isnull("first_start")),
    }
    sessions = session_windows.groupBy("session_id").agg(
        utc_date(F.min("first_ts")).alias("session_date"),
        *(check.alias(name) for name, check in checks.items()),
    )
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        *(F.count_if(name).alias(name) for name in checks),
    )


def with_visits(events: DataFrame, gap: timedelta = VISIT_INACTIVITY_GAP) -> DataFrame:
    """Add ``visit_no`` and ``visit_start`` to events with a user ID. Inactivity longer than ``gap`` ends a visit.

    Events in the same time bucket of width ``gap`` always belong to the same visit. Sessionization therefore runs on
    one summary row per user and bucket, and the events are never sorted by user. The events are read once and
    materialized with all their columns.
    """
    bucketed_events = materialize(filter_not_null(events, "user_id")).withColumn(
        "period", floor_to("event_ts", gap)
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    continues_visit = F.col("first_ts") <= shift(
        F.lag("last_ts").over(user_window), gap
    )
    visits = (
        bucketed_events.groupBy("user_id", "period")
        .agg(*session_bounds_aggregates())
        .withColumn(
            "begins_at", F.when(continues_visit, None).otherwise(F.col("first_ts"))
        )
        .select(
            "user_id",
            "period",
            "events",
            F.count("begins_at").over(user_window).alias("visit_no"),
            F.max("begins_at").over(user_window).alias("visit_start"),
        )
    )
    return join_skewed_lookup(
        bucketed_events, visits, ["user_id", "period"], demand="events"
    ).drop("period")
