"""Conversion metrics tracked per session or user, so rates are always between 0 and 1."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.commerce import is_type, rate, sum_or_zero, event_time_if_type
from shoptrail.functions.times import utc_date
from shoptrail.operators.enrich import filter_not_null
from shoptrail.operators.metrics import (
    CONVERSION_WINDOW,
    tumbling_window,
    window_bounds,
)
from shoptrail.operators.sessions import build_session_timelines
from shoptrail.plans.folds import max_agg, min_agg
from shoptrail.plans.groups import compute_salted_aggregates
from shoptrail.schema import (
    CART_ADD,
    CHECKOUT,
    PRODUCT_VIEW,
    PURCHASE,
    SEARCH,
    WISHLIST_ADD,
)


def session_outcomes(
    events: DataFrame, window_duration: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Compute the share of sessions with a purchase at any time, attributed to the window of their first event."""
    sessions = (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            F.min("event_ts").alias("event_ts"),
            F.bool_or(is_type(PURCHASE)).alias("purchased"),
        )
    )
    window_counts = sessions.groupBy(tumbling_window(window_duration)).agg(
        F.count("*").alias("sessions"),
        F.count_if("purchased").alias("purchase_sessions"),
    )
    conversion_rate = rate("purchase_sessions", "sessions").alias(
        "session_conversion_rate"
    )
    return window_counts.select(
        *window_bounds(), "sessions", "purchase_sessions", conversion_rate
    )


def cart_conversion(
    events: DataFrame, window_duration: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Compute the share of users with a cart add who purchase in the same window, at or after their first add."""
    users = (
        filter_not_null(events, "user_id")
        .filter(is_type(CART_ADD, PURCHASE))
        .groupBy(tumbling_window(window_duration), "user_id")
        .agg(
            F.min(event_time_if_type(CART_ADD)).alias("first_add"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    converted_users = F.count_if(F.col("last_purchase") >= F.col("first_add")).alias(
        "converted_users"
    )
    window_counts = (
        filter_not_null(users, "first_add")
        .groupBy("window")
        .agg(F.count("*").alias("cart_users"), converted_users)
    )
    conversion_rate = rate("converted_users", "cart_users").alias(
        "cart_conversion_rate"
    )
    return window_counts.select(
        *window_bounds(), "cart_users", "converted_users", conversion_rate
    )


def search_conversion(events: DataFrame) -> DataFrame:
    """Compute conversion and revenue for sessions with and without a search, by session start date.

    Only a search before the session's first purchase counts, since a later one cannot have led to it.
    """
    first_search = F.min(event_time_if_type(SEARCH))
    first_purchase = F.min(event_time_if_type(PURCHASE))
    sessions = (
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            utc_date(F.min("event_ts")).alias("session_date"),
            F.coalesce(first_search < first_purchase, first_search.isNotNull()).alias(
                "searched"
            ),
            first_purchase.alias("purchase_ts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return sessions.groupBy("session_date", "searched").agg(
        F.count("*").alias("sessions"),
        F.count("purchase_ts").alias("purchase_sessions"),
        rate(F.count("purchase_ts"), F.count("*")).alias("session_conversion_rate"),
        sum_or_zero("revenue").alias("revenue"),
    )


def wishlist_conversion(events: DataFrame) -> DataFrame:
    """Count wishlisted user-product pairs and those added to the cart or purchased, by date first wishlisted.

    The cart add or purchase may occur in any session and on any day, at or after the first wishlist add.
    """
    user_products = (
        filter_not_null(events, "user_id", "product_id")
        .filter(is_type(WISHLIST_ADD, CART_ADD, PURCHASE))
        .groupBy("user_id", "product_id")
        .agg(
            F.min(event_time_if_type(WISHLIST_ADD)).alias("first_wish"),
            F.max(event_time_if_type(CART_ADD)).alias("last_add"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    return (
        filter_not_null(user_products, "first_wish")
        .groupBy(utc_date("first_wish").alias("wish_date"))
        .agg(
            F.count("*").alias("wishes"),
            F.count_if(F.col("last_add") >= F.col("first_wish")).alias("carted"),
            F.count_if(F.col("last_purchase") >= F.col("first_wish")).alias(
                "purchased"
            ),
        )
        .withColumn("wish_conversion_rate", rate("purchased", "wishes"))
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count sessions that reach product view, cart add, checkout and purchase in order, by session start date.

    Consecutive steps may share a timestamp. The funnel is evaluated from both ends to avoid a sort: it is complete if
    the first add after the first view occurs no later than the last checkout before the last purchase.
    """
    sliced_events = build_session_timelines(events, "event_type").rows
    boundary_aggregates = {
        "first_ts": min_agg("event_ts"),
        "first_view": min_agg(event_time_if_type(PRODUCT_VIEW)),
        "last_purchase": max_agg(event_time_if_type(PURCHASE)),
    }
    mid_funnel_events = sliced_events.filter(is_type(CART_ADD, CHECKOUT)).select(
        "session_id", "slice", "event_type", "event_ts"
    )
    sessions = (
        compute_salted_aggregates(
            sliced_events, ["session_id"], "slice", **boundary_aggregates
        )
        .join(mid_funnel_events.distinct(), ["session_id", "slice"], "left")
        .groupBy("session_id", "first_ts", "first_view")
        .agg(
            F.min(
                F.when(
                    F.col("event_ts") >= F.col("first_view"),
                    event_time_if_type(CART_ADD),
                )
            ).alias("first_add"),
            F.max(event_time_if_type(CHECKOUT)).alias("last_checkout"),
            F.max(
                F.when(
                    F.col("event_ts") <= F.col("last_purchase"),
                    event_time_if_type(CHECKOUT),
                )
            ).alias("last_paid_checkout"),
        )
    )
    return sessions.groupBy(utc_date("first_ts").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count("first_add").alias("carted"),
        F.count_if(F.col("first_add") <= F.col("last_checkout")).alias("checked_out"),
        F.count_if(F.col("first_add") <= F.col("last_paid_checkout")).alias(
            "purchased"
        ),
    )
