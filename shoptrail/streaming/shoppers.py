"""Streaming jobs that track per-session or per-user state. Each starts a query on a raw event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.functions.columns import timestamp_desc_sort_keys, nulls_last_sort_keys
from shoptrail.functions.commerce import (
    count_type,
    is_type,
    sum_or_zero,
    event_time_if_type,
)
from shoptrail.functions.times import MICROSECOND, MINUTE, floor_to, interval, shift
from shoptrail.operators.enrich import filter_not_null, enrich_timestamped
from shoptrail.operators.metrics import LATENESS, as_event_time, apply_watermark
from shoptrail.operators.sessions import VISIT_INACTIVITY_GAP, session_bounds_aggregates
from shoptrail.plans.groups import salt_with_partition_id
from shoptrail.schema import CART_ADD, FUNNEL, PURCHASE
from shoptrail.sinks.batches import BatchTable
from shoptrail.streaming.output import Output, using_large_state_settings

CART_ABANDONMENT_TIMEOUT = 30 * MINUTE
GRID_SIDE = 4
_SESSION_CHANGE_SCHEMA = "session_id string, first_ts timestamp, last_ts timestamp, events bigint, stage bigint, revenue double"


def start_session_state(raw_events: DataFrame, output: Output) -> StreamingQuery:
    """Maintain a table of each session's time range, furthest funnel stage and revenue, including late events.

    The query is stateless: each batch appends one partial aggregate per affected session. Older batches are compacted
    periodically and :func:`read_session_state` merges the rest on read, so the cost of a batch does not grow with
    the history.
    """
    table = _open_session_changes(raw_events.sparkSession, output.path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_merge_session_changes(batch_df), batch_id)
        table.merge_batches(batch_id, _merge_session_changes)

    changes_df = filter_not_null(enrich_timestamped(raw_events), "session_id").select(
        "session_id",
        F.col("event_ts").alias("first_ts"),
        F.col("event_ts").alias("last_ts"),
        F.lit(1).alias("events"),
        F.zeroifnull(F.array_position(F.lit(list(FUNNEL)), F.col("event_type"))).alias(
            "stage"
        ),
        "revenue",
    )
    return output.each_batch(changes_df, write_batch)


def read_session_state(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_session_state` as one row per session. ``session_id`` filters are pushed down."""
    sessions_df = _merge_session_changes(_open_session_changes(spark, path).read())
    furthest_stage = F.lit(["browse", *FUNNEL])[F.col("stage")].alias("furthest_stage")
    return sessions_df.select(
        "session_id", "first_ts", "last_ts", "events", furthest_stage, "revenue"
    )


def start_user_visits(
    raw_events: DataFrame,
    output: Output,
    gap: timedelta = VISIT_INACTIVITY_GAP,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append each user visit and evict its state once the watermark confirms inactivity longer than ``gap``."""
    visits_df = (
        _prepare_keyed_stream(raw_events, ["user_id"], lateness)
        .groupBy("user_id", F.session_window("event_ts", interval(gap)))
        .agg(
            *session_bounds_aggregates(),
            count_type(PURCHASE).alias("purchases"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    with using_large_state_settings(raw_events.sparkSession):
        return output.append(visits_df.drop("session_window"))


def start_abandoned_carts(
    raw_events: DataFrame,
    output: Output,
    patience: timedelta = CART_ABANDONMENT_TIMEOUT,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append an alert for each cart add not followed by a purchase or another add within the ``patience`` timeout.

    Each add keeps a session window open for the timeout, while a purchase joins a window without extending it. When
    the watermark closes a window, its last add counts as abandoned unless a purchase occurred at or after it. Other
    events open no window and only advance the watermark.
    """
    events_df = _prepare_keyed_stream(raw_events, ["session_id"], lateness)
    # Shift event time forward by one microsecond so that a purchase exactly at the deadline still counts.
    shifted_ts = as_event_time(shift("event_ts", MICROSECOND), "ahead", events_df)
    gap_duration = (
        F.when(is_type(CART_ADD), interval(patience))
        .when(is_type(PURCHASE), interval(MICROSECOND))
        .otherwise(interval(timedelta(0)))
    )
    cart_add_struct = F.when(
        is_type(CART_ADD),
        F.struct(
            *timestamp_desc_sort_keys("event_ts"), *nulls_last_sort_keys("user_id")
        ),
    )
    carts_df = (
        events_df.select("session_id", "user_id", "event_type", shifted_ts)
        .withColumn("event_ts", shift("ahead", -MICROSECOND))
        .groupBy("session_id", F.session_window("ahead", gap_duration))
        .agg(
            F.min(cart_add_struct).alias("last_add"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .select(
            "session_id",
            F.col("last_add.event_ts").alias("cart_ts"),
            "last_add.user_id",
            "last_purchase",
        )
    )
    abandoned_df = carts_df.filter(
        F.isnull("last_purchase") | (F.col("last_purchase") < F.col("cart_ts"))
    )
    alerts_df = abandoned_df.select(
        "session_id",
        "cart_ts",
        shift("cart_ts", patience).alias("deadline_ts"),
        "user_id",
    )
    with using_large_state_settings(raw_events.sparkSession):
        return output.append(alerts_df)


def start_cart_purchase_pairs(
    raw_events: DataFrame,
    output: Output,
    patience: timedelta = CART_ABANDONMENT_TIMEOUT,
    lateness: timedelta = LATENESS,
    grid_side: int = GRID_SIDE,
) -> StreamingQuery:
    """Append each pair of a cart add and a same-session purchase of that product that follows within ``patience``.

    The join key includes a time bucket of that width, with each add replicated to its own bucket and the next, so only
    rows close in time are compared. Hot keys cannot be known in advance in a stream, so every key is salted over a
    grid: an add is replicated across one row and a purchase across one column, so each pair matches exactly once.
    This stores ``grid_side`` copies of every record. ``grid_side`` must not change when resuming from a checkpoint.
    """
    join_keys = ["session_id", "product_id"]
    events_df = _prepare_keyed_stream(raw_events, join_keys, lateness)
    time_bucket = floor_to("event_ts", patience)
    salt_cols = ["grid_row", "grid_column"]

    def salt_and_replicate(
        event_type: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted_df = events_df.filter(is_type(event_type)).withColumn(
            salt_col, (salt_with_partition_id("event_id") % grid_side).cast("int")
        )
        return salted_df.withColumn(
            replica_col, F.explode(F.lit(list(range(grid_side))))
        )

    cart_adds_df = salt_and_replicate(CART_ADD, *salt_cols).select(
        *join_keys,
        *salt_cols,
        F.explode(F.array(time_bucket, shift(time_bucket, patience))).alias("period"),
        F.col("event_id").alias("cart_event_id"),
        F.col("event_ts").alias("cart_ts"),
    )
    purchases_df = salt_and_replicate(PURCHASE, *reversed(salt_cols)).select(
        *join_keys,
        *salt_cols,
        time_bucket.alias("period"),
        F.col("event_id").alias("purchase_event_id"),
        F.col("event_ts").alias("purchase_ts"),
    )
    is_within_timeout = F.col("purchase_ts").between(
        F.col("cart_ts"), F.col("cart_ts") + patience
    )
    pairs_df = cart_adds_df.join(
        purchases_df, [*join_keys, *salt_cols, "period"]
    ).filter(is_within_timeout)
    with using_large_state_settings(raw_events.sparkSession):
        return output.append(
            pairs_df.select(
                *join_keys,
                "cart_event_id",
                "purchase_event_id",
                "cart_ts",
                "purchase_ts",
            )
        )


def _open_session_changes(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, StructType.fromDDL(_SESSION_CHANGE_SCHEMA))


def _merge_session_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("session_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.max("stage").alias("stage"),
        sum_or_zero("revenue").alias("revenue"),
    )


def _prepare_keyed_stream(
    raw_events: DataFrame, keys: list[str], lateness: timedelta
) -> DataFrame:
    return apply_watermark(
        filter_not_null(enrich_timestamped(raw_events), *keys), lateness
    )
