"""Page transition and path analysis. Within a session, events are ordered by time and then by page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.commerce import event_time_if_type
from shoptrail.functions.times import seconds_between
from shoptrail.operators.enrich import filter_not_null
from shoptrail.operators.sessions import build_session_timelines
from shoptrail.plans.folds import min_agg, total
from shoptrail.plans.graphs import compute_success_probability
from shoptrail.plans.groups import (
    compute_salted_aggregates,
    salt,
    get_top_n_per_group,
    with_group_aggregates,
)
from shoptrail.plans.ordered import Timelines, with_next_row
from shoptrail.plans.scratch import materialize
from shoptrail.schema import PURCHASE

_SORT_KEYS = ("event_ts", "page")


def page_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of each page transition. A null ``to_page`` is a session exit."""
    transitions = materialize(
        _get_page_transitions(_get_page_hits(build_session_timelines(events, "page")))
        .groupBy(F.col("page").alias("from_page"), "to_page")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )
    return with_group_aggregates(
        transitions, ["from_page"], salt("to_page"), all_moves=total("moves")
    ).select(
        "from_page",
        "to_page",
        "moves",
        (F.col("moves") / F.col("all_moves")).alias("move_share"),
        (F.col("seconds") / F.col("moves")).alias("mean_seconds"),
    )


def top_paths_to_purchase(
    events: DataFrame, length: int = 5, count: int = 50
) -> DataFrame:
    """Return the most common sequences of the last ``length`` pages before a session's first purchase.

    Consecutive hits on the same page count once. Each time bucket is truncated first, so a session sends at most
    ``length`` rows per bucket to the task that builds its path.
    """
    hits = _hits_before_first_purchase(events).filter("purchased")
    last_hits = _last_pages(
        _last_pages(hits, ["session_id", "slice"], length), ["session_id"], length
    )
    page_path = F.array_join(
        F.array_sort(F.collect_list(F.struct(*_SORT_KEYS)))["page"], " > "
    )
    path_counts = (
        last_hits.groupBy("session_id")
        .agg(page_path.alias("page_path"))
        .groupBy("page_path")
        .agg(F.count("*").alias("sessions"))
    )
    sort_keys = [F.desc("sessions"), F.asc("page_path")]
    ranked = get_top_n_per_group(
        path_counts.orderBy(*sort_keys).limit(count), [], sort_keys, count
    )
    return ranked.select("rank_no", "page_path", "sessions")


def page_purchase_chance(events: DataFrame, max_moves: int = 20) -> DataFrame:
    """Compute each page's probability of a purchase within ``max_moves`` steps, based on the observed transitions."""
    ends_in_purchase = F.isnull("to_page") & F.col("purchased")
    edges = (
        _get_page_transitions(_hits_before_first_purchase(events))
        .groupBy(
            F.col("page").alias("source"),
            F.col("to_page").alias("target"),
            ends_in_purchase.alias("succeeds"),
        )
        .agg(F.sum("moves").alias("weight"))
    )
    return compute_success_probability(edges, max_moves).toDF(
        "page", "moves", "purchase_chance"
    )


def _get_page_hits(sessions: Timelines) -> DataFrame:
    """Return one row per session, timestamp and non-null page, with its event ``count``."""
    return filter_not_null(sessions.weighted(*_SORT_KEYS), "page")


def _hits_before_first_purchase(events: DataFrame) -> DataFrame:
    """Return the hits strictly before each session's first purchase (all hits if none), with a ``purchased`` flag."""
    sessions = build_session_timelines(events, "page", "event_type")
    first_purchases = compute_salted_aggregates(
        sessions.rows,
        ["session_id"],
        "slice",
        purchase_ts=min_agg(event_time_if_type(PURCHASE)),
    )
    return (
        _get_page_hits(sessions)
        .join(first_purchases, ["session_id", "slice"])
        .withColumn("purchased", F.isnotnull("purchase_ts"))
        .filter(~F.col("purchased") | (F.col("event_ts") < F.col("purchase_ts")))
        .drop("purchase_ts")
    )


def _get_page_transitions(hits: DataFrame) -> DataFrame:
    """Return each hit's outgoing transitions: one to the next hit, plus a self-transition per duplicate event."""
    next_transition = F.struct(
        F.col("next.page").alias("to_page"),
        F.lit(1).cast("long").alias("moves"),
        seconds_between("event_ts", "next.event_ts").alias("seconds"),
    )
    self_transition = F.struct(
        F.col("page").alias("to_page"),
        (F.col("count") - 1).alias("moves"),
        F.lit(0.0).alias("seconds"),
    )
    hits_with_next = with_next_row(hits, ["session_id"], _SORT_KEYS, F.col("slice"))
    return hits_with_next.select(
        "*", F.inline(F.array(next_transition, self_transition))
    ).filter(F.col("moves") > 0)


def _last_pages(hits: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Collapse consecutive hits on the same page to the latest one, then keep the last ``length`` per group."""
    desc_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in _SORT_KEYS)
    )
    return (
        hits.withColumn(
            "stays", F.lag("page").over(desc_window).eqNullSafe(F.col("page"))
        )
        .filter(~F.col("stays"))
        .withColumn("distance", F.row_number().over(desc_window))
        .filter(F.col("distance") <= length)
        .select(*hits.columns)
    )
