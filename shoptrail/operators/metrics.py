"""The three windowed views (KPIs, page counts, conversion) and their variants.

Each view has one definition for batch and streaming. Distinct counts are approximate by default, which keeps a
fixed-size sketch per window. With ``exact`` they use a two-stage aggregation, first per id and then per window,
so that a hot window is still distributed across the cluster; on a stream this requires append mode.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.commerce import count_type, is_type, rate
from shoptrail.functions.times import MINUTE, floor_to, interval, utc_date
from shoptrail.plans.groups import get_top_n_per_group
from shoptrail.schema import CART_ADD, PURCHASE, SESSION_START

# Window durations of the three views, and the watermark delay for late events.
KPI_WINDOW = MINUTE
PAGE_WINDOW = 5 * MINUTE
CONVERSION_WINDOW = 10 * MINUTE
LATENESS = 10 * MINUTE
# Relative standard deviation of approximate distinct counts.
DISTINCT_ERROR = 0.05

# The raw event fields that the three views depend on, and the columns that they read after enrichment.
VIEW_FIELDS = (
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "page",
    "price",
    "quantity",
)
VIEW_INPUTS = ("event_ts", "user_id", "session_id", "event_type", "page", "revenue")
_KPI_COLUMNS = ("events", "unique_users", "revenue", "purchases", "cart_adds")


def apply_watermark(
    events: DataFrame, lateness: timedelta | None = LATENESS
) -> DataFrame:
    """Set a watermark on ``event_ts`` with a delay of ``lateness``. With ``None``, windows never close."""
    return (
        events
        if lateness is None
        else events.withWatermark("event_ts", interval(lateness))
    )


def as_event_time(timestamp: Column, name: str, events: DataFrame) -> Column:
    """Alias a derived timestamp with the metadata set by :func:`apply_watermark`, so the same watermark applies."""
    return timestamp.alias(name, metadata=events.schema["event_ts"].metadata)


def tumbling_window(width: timedelta) -> Column:
    """Return the ``window`` grouping column: epoch-aligned event-time windows, start inclusive and end exclusive."""
    return F.window("event_ts", interval(width))


def window_bounds() -> list[Column]:
    """Flatten the ``window`` grouping column into ``window_start`` and ``window_end``."""
    return [
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]


def kpis(
    events: DataFrame,
    width: timedelta = KPI_WINDOW,
    by: Sequence[str] = (),
    *,
    exact: bool = False,
    error: float = DISTINCT_ERROR,
) -> DataFrame:
    """Compute events, users, revenue, purchases, cart adds and cart-to-purchase rate for each non-empty window.

    The rate is a ratio of two counts and does not match events by user; see ``conversion.cart_conversion`` for that.
    """
    if exact:
        aggregated = (
            _aggregate_kpis_per_user(events, [tumbling_window(width), *by])
            .groupBy("window", *by)
            .agg(*_kpi_merge_aggregates())
        )
    else:
        unique_users = F.approx_count_distinct("user_id", error).alias("unique_users")
        aggregated = events.groupBy(tumbling_window(width), *by).agg(
            unique_users, *_alias_columns(_additive_kpis())
        )
    return aggregated.select(
        *window_bounds(), *by, *_KPI_COLUMNS, _cart_to_purchase_rate()
    )


def kpi_cube(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute exact KPIs for every subset of the dimensions.

    ``rollup_level`` is a bitmask of the rolled-up dimensions, with the last one as the lowest bit. It distinguishes
    subtotals from groups of null values. Events are pre-aggregated per user before the cube expands the rows.
    """
    level = F.grouping_id().cast("int").alias("rollup_level")
    aggregated = (
        _aggregate_kpis_per_user(events, dimensions)
        .cube(*dimensions)
        .agg(level, *_kpi_merge_aggregates(users_repeat=True))
    )
    return aggregated.select(
        "rollup_level", *dimensions, *_KPI_COLUMNS, _cart_to_purchase_rate()
    )


def count_events_by_page(
    events: DataFrame, width: timedelta = PAGE_WINDOW
) -> DataFrame:
    """Count events of any type per window and page. Null pages form their own group."""
    page_counts = events.groupBy(tumbling_window(width), "page").count()
    return page_counts.select(
        *window_bounds(), "page", F.col("count").alias("page_views")
    )


def top_pages(page_counts: DataFrame, count: int = 3) -> DataFrame:
    """Return the top pages per window of :func:`count_events_by_page`, breaking ties by name with nulls last."""
    window_keys = ["window_start", "window_end"]
    ranked = get_top_n_per_group(
        page_counts,
        window_keys,
        [F.desc("page_views"), F.asc_nulls_last("page")],
        count,
    )
    return ranked.select(*window_keys, "rank_no", "page", "page_views")


def conversion(
    events: DataFrame,
    width: timedelta = CONVERSION_WINDOW,
    *,
    exact: bool = False,
    error: float = DISTINCT_ERROR,
) -> DataFrame:
    """Compute started sessions, purchasing sessions and the conversion rate for each non-empty window.

    A session can start in one window and purchase in the next, so the rate may exceed 1;
    ``conversion.session_outcomes`` tracks individual sessions instead.
    """
    session_ids = _conversion_session_ids()
    if exact:
        # Other event types are null in both id columns; they only ensure that their window appears in the output.
        distinct_ids = events.groupBy(
            tumbling_window(width), *_alias_columns(session_ids)
        ).count()
        aggregated = distinct_ids.groupBy("window").agg(
            *(F.count(name).alias(name) for name in session_ids)
        )
    else:
        approx_counts = {
            name: F.approx_count_distinct(session_id, error)
            for name, session_id in session_ids.items()
        }
        aggregated = events.groupBy(tumbling_window(width)).agg(
            *_alias_columns(approx_counts)
        )
    conversion_rate = rate("purchase_sessions", "sessions").alias(
        "session_conversion_rate"
    )
    return aggregated.select(*window_bounds(), *session_ids, conversion_rate)


def count_events_by_type(
    events: DataFrame, event_types: DataFrame, width: timedelta = KPI_WINDOW
) -> DataFrame:
    """Count events per non-empty window and known type, including zeros, with a null-type row for all other events.

    ``event_types`` must be unique on ``event_type`` and may be of any size. It is joined after aggregation, and its
    cross join with the windows is no larger than the output.
    """
    known_types = event_types.select(F.col("event_type").alias("listed"))
    map_entry = F.when(F.isnotnull("listed"), F.struct("listed", "count"))
    window_counts = (
        events.groupBy(tumbling_window(width), "event_type")
        .count()
        .join(known_types, F.col("event_type") == F.col("listed"), "left")
        .groupBy("window")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("counts"),
            F.sum(F.when(F.isnull("listed"), F.col("count"))).alias("rest"),
        )
    )
    all_types = event_types.select("event_type").union(
        events.sparkSession.range(1).select(F.lit(None))
    )
    count = F.when(F.isnull("event_type"), F.col("rest")).otherwise(
        F.try_element_at("counts", "event_type")
    )
    return window_counts.crossJoin(all_types).select(
        *window_bounds(), "event_type", F.zeroifnull(count).alias("events")
    )


def compute_estimate_accuracy(
    events: DataFrame, error: float = DISTINCT_ERROR
) -> DataFrame:
    """Compare each window's approximate and exact distinct counts, and summarize the error per day and ``measure``.

    Windows with no ids are excluded, since their estimate of 0 is always exact.
    """
    measures = {"unique_users": (KPI_WINDOW, F.col("user_id"))}
    measures.update(
        (name, (CONVERSION_WINDOW, session_id))
        for name, session_id in _conversion_session_ids().items()
    )
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            floor_to("event_ts", width).alias("window_start"),
            id_col.alias("id"),
        )
        for name, (width, id_col) in measures.items()
    )
    window_counts = (
        events.select(F.inline(F.array(*measure_structs)))
        .filter(F.isnotnull("id"))
        .distinct()
        .groupBy("measure", "window_start")
        .agg(
            F.count("*").alias("truth"),
            F.approx_count_distinct("id", error).alias("estimate"),
        )
    )
    abs_error = F.abs(F.col("estimate") - F.col("truth"))
    return window_counts.groupBy(
        utc_date("window_start").alias("activity_date"), "measure"
    ).agg(
        F.count("*").alias("windows"),
        F.count_if(abs_error > 0).alias("wrong_windows"),
        F.max(abs_error).alias("max_error"),
        F.avg(abs_error / F.col("truth")).alias("mean_relative_error"),
    )


def build_metric_views(
    events: DataFrame, *, exact: bool = False
) -> dict[str, DataFrame]:
    """Build the three views, keyed by output directory name."""
    return {
        "kpis": kpis(events, exact=exact),
        "top_pages": count_events_by_page(events),
        "conversion": conversion(events, exact=exact),
    }


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the views into one DataFrame with a ``view_name`` column, filling missing columns with null."""
    tagged_views = (
        view.withColumn("view_name", F.lit(name)) for name, view in views.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_views,
    )
    key_columns = ["view_name", "window_start", "window_end", "page"]
    return combined.select(
        *key_columns, *(name for name in combined.columns if name not in key_columns)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _conversion_session_ids() -> dict[str, Column]:
    """Return the session id column to count for each conversion measure; it is null for other event types."""
    measure_types = {"sessions": SESSION_START, "purchase_sessions": PURCHASE}
    return {
        name: F.when(is_type(event_type), F.col("session_id"))
        for name, event_type in measure_types.items()
    }


def _additive_kpis() -> dict[str, Column]:
    return {
        "events": F.count("*"),
        "revenue": F.sum("revenue"),
        "purchases": count_type(PURCHASE),
        "cart_adds": count_type(CART_ADD),
    }


def _aggregate_kpis_per_user(
    events: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    return events.groupBy(*keys, "user_id").agg(*_alias_columns(_additive_kpis()))


def _kpi_merge_aggregates(users_repeat: bool = False) -> list[Column]:
    """Return the aggregate expressions that merge the partial results of :func:`_aggregate_kpis_per_user`."""
    unique_users = F.count_distinct("user_id") if users_repeat else F.count("user_id")
    return [
        (unique_users if name == "unique_users" else F.sum(name)).alias(name)
        for name in _KPI_COLUMNS
    ]


def _cart_to_purchase_rate() -> Column:
    return rate("purchases", "cart_adds").alias("cart_to_purchase_rate")
