"""Product analytics: views, sales, cart abandonment and relationships between products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.commerce import (
    count_type,
    event_revenue,
    is_type,
    rate,
    sum_or_zero,
    event_time_if_type,
)
from shoptrail.functions.times import utc_date
from shoptrail.operators.enrich import filter_not_null
from shoptrail.operators.sessions import build_session_timelines
from shoptrail.plans.folds import total
from shoptrail.plans.graphs import page_rank
from shoptrail.plans.groups import (
    generate_ordered_pairs,
    salt,
    get_top_n_per_group,
    with_group_aggregates,
)
from shoptrail.plans.ordered import with_next_row
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART_ADD, PRODUCT_VIEW, PURCHASE


def product_performance(events: DataFrame) -> DataFrame:
    """Compute views, cart adds, purchases, buyers, units, revenue and cart-to-purchase rate per day and product."""
    return (
        filter_not_null(events, "product_id")
        .groupBy(utc_date("event_ts").alias("activity_date"), "product_id")
        .agg(
            count_type(PRODUCT_VIEW).alias("product_views"),
            count_type(CART_ADD).alias("cart_adds"),
            count_type(PURCHASE).alias("purchases"),
            F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias(
                "buyers"
            ),
            sum_or_zero(F.when(is_type(PURCHASE), F.col("quantity"))).alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("cart_to_purchase_rate", rate("purchases", "cart_adds"))
    )


def get_best_sellers(
    events: DataFrame, by: Sequence[str] = ("country", "category"), count: int = 5
) -> DataFrame:
    """Return the top products by units sold in each group, breaking ties by id. Event time is ignored."""
    sales = (
        filter_not_null(events, "product_id")
        .filter(is_type(PURCHASE))
        .groupBy(*by, "product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(event_revenue()).alias("revenue"),
        )
    )
    ranked = get_top_n_per_group(
        sales, by, [F.desc("units"), F.asc("product_id")], count
    )
    return ranked.select(*by, "rank_no", "product_id", "units", "revenue")


def abandoned_products(events: DataFrame) -> DataFrame:
    """Compute carts, abandoned carts and abandoned value per day and product, counting one cart per session.

    A session's last cart add of the product determines the date and the value (the highest on a tie). The cart is
    abandoned unless the session purchases the product at or after that time.
    """
    cart_add = F.when(
        is_type(CART_ADD),
        F.struct("event_ts", (F.col("price") * F.col("quantity")).alias("worth")),
    )
    carts = (
        filter_not_null(events, "session_id", "product_id")
        .filter(is_type(CART_ADD, PURCHASE))
        .groupBy("session_id", "product_id")
        .agg(
            F.max(cart_add).alias("last_add"),
            F.max(event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    is_abandoned = F.isnull("last_purchase") | (
        F.col("last_purchase") < F.col("last_add.event_ts")
    )
    return (
        filter_not_null(carts, "last_add")
        .groupBy(utc_date("last_add.event_ts").alias("activity_date"), "product_id")
        .agg(
            F.count("*").alias("carts"),
            F.count_if(is_abandoned).alias("abandoned_carts"),
            sum_or_zero(F.when(is_abandoned, F.col("last_add.worth"))).alias(
                "abandoned_value"
            ),
        )
    )


def heavy_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the products that account for at least ``min_share`` of a day's product views.

    The counts are exact: partial aggregation already combines views per product before the shuffle, so a sketch would
    save little.
    """
    view_counts = (
        filter_not_null(events, "product_id")
        .filter(is_type(PRODUCT_VIEW))
        .groupBy(utc_date("event_ts").alias("activity_date"), "product_id")
        .agg(F.count("*").alias("product_views"))
    )
    with_totals = with_group_aggregates(
        view_counts,
        ["activity_date"],
        salt("product_id"),
        day_views=total("product_views"),
    )
    return with_totals.filter(F.col("product_views") / F.col("day_views") >= min_share)


def compute_product_page_rank(
    events: DataFrame, damping: float = 0.85, iterations: int = 15
) -> DataFrame:
    """Compute PageRank of viewed products, where consecutive views of different products in a session form an edge."""
    sort_keys = ["event_ts", "product_id"]
    product_views = filter_not_null(events, "product_id").filter(is_type(PRODUCT_VIEW))
    session_views = build_session_timelines(product_views, "product_id").weighted(
        *sort_keys
    )
    transitions = materialize(
        with_next_row(session_views, ["session_id"], sort_keys, F.col("slice"))
        .groupBy(
            F.col("product_id").alias("source"),
            F.col("next.product_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = transitions.select(F.col("source").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    return page_rank(nodes, edges, damping, iterations).withColumnRenamed(
        "node", "product_id"
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs purchased together in at least two sessions, with their lift. Event time is ignored.

    A catch-all session can contain the whole catalogue, so to avoid a quadratic blowup each product is excluded from
    its largest basket before pairs are generated. Two products that share two baskets still co-occur in the smaller
    one, and the excluded baskets are then checked for each candidate pair. The result is exact, and the largest
    basket generates no pairs.
    """
    purchases = filter_not_null(events, "session_id", "product_id").filter(
        is_type(PURCHASE)
    )
    distinct_items = purchases.select(
        F.col("session_id").alias("basket"), "product_id"
    ).distinct()
    items = materialize(
        with_group_aggregates(
            distinct_items, ["basket"], salt("product_id"), size=total(F.lit(1))
        )
    )
    product_stats = materialize(
        items.groupBy("product_id").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket"))["basket"].alias("basket"),
        )
    )
    candidate_items = items.join(
        product_stats, ["basket", "product_id"], "left_anti"
    ).filter(F.col("size") > 1)
    pairs = (
        generate_ordered_pairs(candidate_items, ["basket"], "product_id", F.col("size"))
        .groupBy(
            F.col("a.product_id").alias("product_a"),
            F.col("b.product_id").alias("product_b"),
        )
        .agg(F.count("*").alias("met"))
    )
    for side, other in ("ab", "ba"):
        side_stats = product_stats.toDF(
            f"product_{side}", f"baskets_{side}", f"largest_{side}"
        )
        lookup = items.select(
            F.col("basket").alias(f"largest_{side}"),
            F.col("product_id").alias(f"product_{other}"),
            F.col("basket").alias(f"shared_{side}"),
        )
        pairs = pairs.join(side_stats, f"product_{side}").join(
            lookup, [f"largest_{side}", f"product_{other}"], "left"
        )
    excluded_basket_count = F.size(
        F.array_distinct(F.array_compact(F.array("shared_a", "shared_b")))
    )
    total_baskets = items.select(F.count_distinct("basket")).scalar()
    lift = (
        F.col("pair_baskets") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    )
    return (
        pairs.withColumn("pair_baskets", F.col("met") + excluded_basket_count)
        .filter(F.col("pair_baskets") >= 2)
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )
