"""User analytics: active user counts, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.commerce import is_type, rate
from shoptrail.functions.times import DAY, HOUR, floor_to, utc_date
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.folds import min_agg, total
from shoptrail.plans.graphs import connected_components
from shoptrail.plans.groups import generate_ordered_pairs, salt, with_group_aggregates
from shoptrail.plans.scratch import materialize
from shoptrail.schema import PURCHASE

# Sketches have 2^14 slots, which gives a relative standard error of about 0.8%.
SKETCH_LG_K = 14


def count_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Compute exact daily active, new and returning user counts, plus active users over the trailing ``days``.

    Each active day is expanded until the user's next active day, for at most ``days`` days. A user thus appears once
    per covered day, and the rolling metric needs no second distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    covered_days = F.least(
        F.date_diff(F.lead("day").over(user_window), "day"), F.lit(days)
    )
    expanded_user_days = (
        _get_active_user_days(events)
        .withColumns(
            {"is_first": F.row_number().over(user_window) == 1, "covered": covered_days}
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
    )
    is_active = F.col("age") == 0
    return (
        expanded_user_days.groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.count_if(is_active).alias("active_users"),
            F.count_if(is_active & F.col("is_first")).alias("new_users"),
            F.count_if(is_active & ~F.col("is_first")).alias("returning_users"),
            F.count("*").alias(f"active_users_{days}d"),
        )
        .filter(F.col("active_users") > 0)
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention rate by first-seen date cohort and day offset."""
    cohort_date = F.min("day").over(Window.partitionBy("user_id"))
    cohort_counts = (
        _get_active_user_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_offset"))
        .agg(
            F.count("*").alias("active_users"), F.count_if("purchased").alias("buyers")
        )
    )
    # Every cohort member is active on day 0, so the maximum active user count is the cohort size.
    cohorts = cohort_counts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    retention_rate = rate("active_users", "cohort_users").alias("retention_rate")
    return cohorts.select(
        "cohort_date",
        "day_offset",
        "cohort_users",
        "active_users",
        "buyers",
        retention_rate,
    )


def find_linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users transitively linked by shared sessions, returning each user's group ID and group size.

    The group ID is the group's minimum user ID. Event time is ignored. Each session links its users to its minimum
    user ID instead of generating all pairs.
    """
    user_sessions = materialize(
        filter_not_null(events, "user_id").select("session_id", "user_id").distinct()
    )
    session_members = filter_not_null(user_sessions, "session_id")
    edges = with_group_aggregates(
        session_members, ["session_id"], salt("user_id"), other=min_agg("user_id")
    )
    components = connected_components(
        edges.select(F.col("user_id").alias("node"), "other")
    )
    component_sizes = with_group_aggregates(
        components, ["root"], salt("node"), followers=total(F.lit(1))
    )
    linked_users = component_sizes.select(
        F.explode(F.array("node", "root")).alias("user_id"), "root", "followers"
    ).distinct()
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("root", "user_id").alias("group_id"),
            (F.coalesce("followers", F.lit(0)) + 1).alias("group_users"),
        )
    )


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Build one bounded-size row per hour with the event count and mergeable HLL sketches of users and sessions."""
    return events.groupBy(floor_to("event_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(_hash_id("user_id"), SKETCH_LG_K).alias("users"),
        F.hll_sketch_agg(_hash_id("session_id"), SKETCH_LG_K).alias("sessions"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_hourly_sketches` into hourly, daily and overall event counts and user and session estimates.

    An hour may have multiple rows, so late events only need to be aggregated and appended.
    """
    periods = {
        "hour": F.col("hour_start"),
        "day": floor_to("hour_start", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    grains = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("unique_sessions"),
        )
    )


def category_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience sizes and shared users for each pair of categories, ignoring event time.

    Events are reduced to one theta sketch per category in a single pass; only the sketches are paired.
    """
    audiences = materialize(
        filter_not_null(events, "category", "user_id")
        .groupBy("category")
        .agg(F.theta_sketch_agg(_hash_id("user_id"), SKETCH_LG_K).alias("sketch"))
        .withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    shared_users = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return generate_ordered_pairs(
        audiences, [], "category", F.lit(audiences.count())
    ).select(
        F.col("a.category").alias("category_a"),
        F.col("b.category").alias("category_b"),
        F.col("a.users").alias("users_a"),
        F.col("b.users").alias("users_b"),
        F.least(shared_users, "a.users", "b.users").alias("shared_users"),
    )


def _get_active_user_days(events: DataFrame) -> DataFrame:
    """Aggregate to one row per user and active day, which keeps per-user window partitions small."""
    user_days = filter_not_null(events, "user_id").groupBy(
        "user_id", utc_date("event_ts").alias("day")
    )
    return user_days.agg(F.bool_or(is_type(PURCHASE)).alias("purchased"))


def _hash_id(id_col: str) -> Column:
    """Hash a non-null ID to a number, because sketches skip the empty string even though it is a valid ID."""
    return F.when(F.isnotnull(id_col), F.xxhash64(id_col))
