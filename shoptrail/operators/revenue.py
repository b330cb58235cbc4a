"""Revenue analytics: day-over-day trends, buyer concentration, cart-to-purchase lag and attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import timestamp_desc_sort_keys, nulls_last_sort_keys
from shoptrail.functions.commerce import count_type, event_revenue, is_type, sum_or_zero
from shoptrail.functions.times import (
    DAY,
    HOUR,
    floor_to,
    period_starts,
    seconds_between,
    shift,
    utc_hour,
)
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.folds import min_agg, total
from shoptrail.plans.groups import join_skewed_lookup
from shoptrail.plans.ordered import (
    compute_time_bucket,
    with_range_aggregates,
    with_running_aggregates,
)
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART_ADD, PURCHASE, SESSION_START

DECILES = 10


def compute_day_over_day_revenue(events: DataFrame) -> DataFrame:
    """Compute hourly and day-to-date revenue, with prior-day values, for all 24 hours of each day with events."""
    measures = ("events", "purchases", "revenue")
    hourly_totals = events.groupBy(floor_to("event_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("events"),
        count_type(PURCHASE).alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_start", F.struct(*measures)))
    )
    all_hours = (
        hourly_totals.groupBy(floor_to("hour_start", DAY).alias("day"))
        .agg(by_hour.alias("by_hour"))
        .withColumn("hour_start", F.explode(period_starts("day", DAY // HOUR, HOUR)))
        .withColumns(
            {
                name: F.coalesce(F.col("by_hour")[F.col("hour_start")][name], F.lit(0))
                for name in measures
            }
        )
        .withColumn(
            "day_revenue",
            F.sum("revenue").over(Window.partitionBy("day").orderBy("hour_start")),
        )
        .withColumn("hour_of_day", utc_hour("hour_start"))
    )
    hour_window = Window.partitionBy("hour_of_day").orderBy("day")
    has_prior_day = F.lag("day").over(hour_window) == shift("day", -DAY)
    prior_day_columns = (
        F.when(has_prior_day, F.lag(name).over(hour_window)).alias(f"prior_{name}")
        for name in ("revenue", "day_revenue")
    )
    return all_hours.select("hour_start", *measures, "day_revenue", *prior_day_columns)


def compute_revenue_concentration(events: DataFrame) -> DataFrame:
    """Compute revenue per buyer decile, highest spenders first. Event time is ignored.

    Buyers are ranked without a global sort. Buyers with equal spend are grouped, and a running count over narrow
    spend buckets gives each group its rank range, which may span multiple deciles.
    """
    spend_counts = materialize(
        filter_not_null(events, "user_id", "price", "quantity")
        .filter(is_type(PURCHASE))
        .groupBy("user_id")
        .agg(F.sum(event_revenue()).alias("spend"))
        .groupBy("spend")
        .count()
    )
    spend = F.col("spend")
    total_buyers, total_spend = spend_counts.agg(
        sum_or_zero("count"), sum_or_zero(spend * F.col("count"))
    ).first()
    spend_bucket = F.floor(-F.signum(spend) * F.log1p(F.abs(spend)) * 1000)
    ranked = with_running_aggregates(
        spend_counts, [], -spend, spend_bucket, end_rank=total("count")
    )

    def get_first_rank(decile: int) -> Column:
        return F.lit(-(-(decile - 1) * total_buyers // DECILES)).cast("long")

    def count_buyers(decile: int) -> Column:
        start_rank = F.col("end_rank") - F.col("count")
        overlap = F.least("end_rank", get_first_rank(decile + 1)) - F.greatest(
            start_rank, get_first_rank(decile)
        )
        return F.struct(F.lit(decile).alias("decile"), overlap.alias("buyers"))

    return (
        ranked.select(
            "spend",
            F.inline(
                F.array(*(count_buyers(decile) for decile in range(1, DECILES + 1)))
            ),
        )
        .filter(F.col("buyers") > 0)
        .groupBy("decile")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum(spend * F.col("buyers")).alias("revenue"),
            F.min(spend).alias("min_spend"),
            F.max(spend).alias("max_spend"),
        )
        .withColumn(
            "revenue_share",
            F.col("revenue") / total_spend if total_spend > 0 else F.lit(0.0),
        )
    )


def cart_to_purchase_lag(events: DataFrame) -> DataFrame:
    """Compute each purchase's lag from the user's latest cart add of that product at or before the purchase.

    Ties are broken by lowest price. This as-of join avoids a range join by forward-filling the latest cart add over
    a combined timeline of cart adds and purchases.
    """
    keys = ["user_id", "product_id"]
    cart_add = F.when(
        is_type(CART_ADD),
        F.struct(*timestamp_desc_sort_keys("event_ts"), *nulls_last_sort_keys("price")),
    )
    required_columns = [*keys, "event_ts", "event_type", "event_id", "price"]
    events = materialize(
        events.filter(is_type(CART_ADD, PURCHASE)).select(*required_columns)
    )
    keyed_events = filter_not_null(events, *keys)
    timeline = keyed_events.groupBy(*keys, "event_ts").agg(
        F.min(cart_add).alias("added"), count_type(PURCHASE).alias("purchases")
    )
    forward_filled = with_running_aggregates(
        timeline,
        keys,
        F.col("event_ts"),
        compute_time_bucket(keyed_events, keys),
        latest=min_agg("added"),
    )
    matches = forward_filled.filter(F.col("purchases") > 0).drop("added")
    return join_skewed_lookup(
        events.filter(is_type(PURCHASE)),
        matches,
        [*keys, "event_ts"],
        demand="purchases",
    ).select(
        "event_id",
        *keys,
        "price",
        F.col("event_ts").alias("purchase_ts"),
        F.col("latest.event_ts").alias("cart_ts"),
        F.col("latest.price").alias("cart_price"),
        seconds_between("latest.event_ts", "event_ts").alias("lag_seconds"),
    )


def attribute_revenue(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Attribute revenue to the landing pages of sessions the buyer started within ``lookback`` before a purchase.

    Each session start is a touch. ``last_touch_revenue`` credits the latest touch and ``linear_revenue`` credits all
    touches equally; purchases with no touch are attributed to a null page. To avoid a range join, a backward range
    aggregation counts each purchase's touches, then a forward one sums each touch's revenue shares.
    """
    is_touch = is_type(SESSION_START) & F.isnotnull("page") & F.isnotnull("user_id")
    timeline = materialize(
        events.filter(is_type(PURCHASE) | is_touch)
        .groupBy("user_id", "event_ts", F.when(is_touch, F.col("page")).alias("page"))
        .agg(F.count("*").alias("copies"), sum_or_zero("revenue").alias("worth"))
    )
    touches = filter_not_null(timeline, "page").drop("worth")
    purchases = timeline.filter(F.isnull("page")).select("user_id", "event_ts", "worth")
    lookback_aggs = {
        "touches": total("copies"),
        "latest": min_agg(F.struct(*timestamp_desc_sort_keys("event_ts"), "page")),
    }
    purchase_stats = materialize(
        with_range_aggregates(
            purchases, touches, ["user_id"], "event_ts", -lookback, **lookback_aggs
        )
    )
    share_agg = total(F.col("worth") / F.col("touches"))
    shares = with_range_aggregates(
        touches,
        filter_not_null(purchase_stats, "touches"),
        ["user_id"],
        "event_ts",
        lookback,
        share=share_agg,
    )
    last_touch_credits = purchase_stats.select(
        "latest.page",
        "worth",
        F.when(F.isnull("touches"), F.col("worth")).alias("share"),
    )
    linear_credits = filter_not_null(shares, "share").select(
        "page", (F.col("share") * F.col("copies")).alias("share")
    )
    return (
        last_touch_credits.unionByName(linear_credits, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            sum_or_zero("worth").alias("last_touch_revenue"),
            sum_or_zero("share").alias("linear_revenue"),
        )
    )
