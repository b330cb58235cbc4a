"""Item-to-item recommendations based on the order in which users first interact with products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.commerce import is_type
from shoptrail.models.holdout import HOLDOUT_DAYS, holdout_start
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.folds import total
from shoptrail.plans.groups import (
    salt,
    get_top_n_per_group,
    with_group_aggregates,
    join_skewed_lookup,
)
from shoptrail.plans.ordered import (
    compute_time_bucket,
    with_next_row,
    with_running_aggregates,
)
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART_ADD, PRODUCT_VIEW, PURCHASE

# Added to a product's total co-occurrence count to downweight chance co-occurrences of rarely seen products.
SMOOTHING = 10
_PAGE_LENGTH = 16
_TIE_GROUPS = 32


def recommend_products(
    events: DataFrame, top_k: int = 10, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend the ``top_k`` unseen products for each user, based on events before the holdout period.

    Two products co-occur each time a user's first interactions with them are consecutive. A candidate's score is its
    highest share of the co-occurrences of any product in the user's history. Other products rank below these, ordered
    by their number of users.

    The ranking is exact without scoring every user-product pair: a user who has seen n products can only be
    recommended one of the first ``top_k + n`` entries of a ranked list, so lists are read only to that depth. Related
    product lists are read past their first page only if the second could still change the user's top results.
    """
    interactions = materialize(
        filter_not_null(events, "user_id", "product_id")
        .filter(is_type(PRODUCT_VIEW, CART_ADD, PURCHASE))
        .groupBy("user_id", "product_id")
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    history = interactions.filter(
        F.col("first_ts") < holdout_start(interactions, "last_ts", holdout_days)
    ).drop("last_ts")
    search_depths = materialize(
        history.groupBy("user_id").agg((F.count("*") + top_k).alias("depth"))
    )
    anchors = history.join(search_depths, "user_id").select(
        "user_id", "depth", F.col("product_id").alias("anchor")
    )
    popularity = (
        history.groupBy("product_id")
        .agg(F.count("*").alias("weight"))
        .withColumn("score", -1 / F.col("weight"))
    )
    related_pages = _paginate(_related_products(history), ["anchor"])
    first_pages = materialize(
        _join_pages(anchors, _first_pages(related_pages), ["anchor"])
    )
    fallback_pages = _join_pages(
        search_depths.withColumn("page", _explode_page_range(0, _page_index("depth"))),
        _paginate(popularity, []),
        ["page"],
    )
    initial_top_k = materialize(
        _top_unseen_products(
            _entries(first_pages).union(_entries(fallback_pages)), history, top_k
        )
    )

    thresholds = initial_top_k.filter(F.col("rank_no") == top_k).select(
        "user_id", F.col("score").alias("bar")
    )
    anchors_to_expand = (
        filter_not_null(first_pages, "next_score")
        .join(thresholds, "user_id", "left")
        .filter("bar IS NULL OR next_score >= bar")
    )
    page_requests = anchors_to_expand.select(
        "user_id",
        "anchor",
        _explode_page_range(1, F.least(_page_index("depth"), "last_page")),
    )
    extra_candidates = _entries(
        _join_pages(page_requests, related_pages, ["anchor", "page"])
    )
    return _top_unseen_products(
        initial_top_k.drop("rank_no").union(extra_candidates), history, top_k
    ).select("user_id", "rank_no", "product_id")


def _top_unseen_products(
    candidates: DataFrame, history: DataFrame, top_k: int
) -> DataFrame:
    seen_products = history.select(
        "user_id", "product_id", F.lit(True).alias("is_known")
    )
    unseen_products = (
        candidates.unionByName(seen_products, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_known").alias("is_known"))
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )
    return get_top_n_per_group(
        unseen_products,
        ["user_id"],
        [F.desc("score"), _tie_group(), F.asc("product_id")],
        top_k,
    )


def _related_products(history: DataFrame) -> DataFrame:
    """Return related products per ``anchor``, with co-occurrence count (``weight``) and smoothed share (``score``)."""
    transitions = with_next_row(
        history,
        ["user_id"],
        ["first_ts", "product_id"],
        compute_time_bucket(history, ["user_id"], "first_ts"),
    )
    pair = (F.col("product_id"), F.col("next.product_id"))
    symmetric_pairs = (
        F.struct(source.alias("anchor"), target.alias("product_id"))
        for source, target in (pair, pair[::-1])
    )
    cooccurrences = materialize(
        filter_not_null(transitions, "next")
        .select(F.inline(F.array(*symmetric_pairs)))
        .groupBy("anchor", "product_id")
        .agg(F.count("*").alias("weight"))
    )
    with_totals = with_group_aggregates(
        cooccurrences, ["anchor"], salt("product_id"), all_links=total("weight")
    )
    return materialize(
        with_totals.withColumn(
            "score", F.col("weight") / (F.col("all_links") + SMOOTHING)
        )
    )


def _paginate(scored_products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each group's products by descending weight and collect them into one ``entries`` array per ``page``."""
    bucket_keys = [-F.col("weight"), _tie_group()]
    ranked = with_running_aggregates(
        scored_products,
        keys,
        F.struct(*bucket_keys, "product_id"),
        F.struct(*bucket_keys),
        place=total(F.lit(1)),
    )
    pages = ranked.groupBy(*keys, _page_index("place").alias("page")).agg(
        F.collect_list(F.struct("product_id", "score")).alias("entries")
    )
    return materialize(pages)


def _first_pages(pages: DataFrame) -> DataFrame:
    """Return each anchor's first-page ``entries``, highest second-page score (``next_score``) and ``last_page``."""
    return pages.groupBy("anchor").agg(
        F.min_by("entries", "page").alias("entries"),
        F.max(F.when(F.col("page") == 1, F.array_max("entries.score"))).alias(
            "next_score"
        ),
        F.max("page").alias("last_page"),
    )


def _join_pages(
    page_requests: DataFrame, pages: DataFrame, keys: list[str]
) -> DataFrame:
    """Join requests to pages. Page size is bounded, so pages for hot keys can be broadcast to avoid skew."""
    return join_skewed_lookup(
        page_requests,
        page_requests.groupBy(*keys).count().join(pages, keys, "left"),
        keys,
        demand="count",
    )


def _entries(user_pages: DataFrame) -> DataFrame:
    return user_pages.select("user_id", F.inline("entries"))


def _page_index(rank_col: str) -> Column:
    return F.floor((F.col(rank_col) - 1) / _PAGE_LENGTH)


def _explode_page_range(first_page: int, last_page: Column) -> Column:
    return F.explode(
        F.when(last_page >= first_page, F.sequence(F.lit(first_page), last_page))
    ).alias("page")


def _tie_group() -> Column:
    """Return a hash bucket that breaks ties ahead of product id, so many tied products can be ranked in parallel."""
    return F.pmod(F.crc32("product_id"), F.lit(_TIE_GROUPS))
