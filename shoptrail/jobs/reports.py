"""Batch reports built from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import (
    conversion,
    intake,
    journeys,
    lateness,
    metrics,
    products,
    quality,
    revenue,
    sessions,
    traffic,
    users,
)
from shoptrail.operators.enrich import enrich, enrich_timestamped
from shoptrail.plans.scratch import materialize
from shoptrail.sources.landing import parse_lines
from shoptrail.sources.tables import (
    event_vocabulary,
    landing_files,
    landing_lines,
    shop_events,
)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every event with its timestamp, UTC date and hour, and revenue."""
    return enrich(shop_events(spark, data_dir).drop("landed_at"))


def kpis_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute traffic and revenue KPIs with exact user counts."""
    return metrics.kpis(enrich_timestamped(shop_events(spark, data_dir)), exact=True)


def kpis_1m_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute KPIs in one small shuffle, approximating user counts as the streaming job does."""
    return metrics.kpis(enrich_timestamped(shop_events(spark, data_dir)))


def kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-minute KPIs by country."""
    return metrics.kpis(
        enrich_timestamped(shop_events(spark, data_dir)), by=["country"], exact=True
    )


def kpis_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs for every combination of day, country and device, with subtotals."""
    return metrics.kpi_cube(
        enrich_timestamped(shop_events(spark, data_dir)),
        ["event_date", "country", "device_type"],
    )


def page_counts_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per page in five-minute windows."""
    return metrics.count_events_by_page(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def top_pages_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages by event count in each five-minute window."""
    return metrics.top_pages(page_counts_5m(spark, data_dir))


def conversion_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of started and purchasing sessions, and their ratio, in ten-minute windows."""
    return metrics.conversion(
        enrich_timestamped(shop_events(spark, data_dir)), exact=True
    )


def conversion_10m_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute conversion in one small shuffle, approximating session counts as the streaming job does."""
    return metrics.conversion(enrich_timestamped(shop_events(spark, data_dir)))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streaming views' approximate user and session counts with the exact counts, per day."""
    return metrics.compute_estimate_accuracy(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute by type, grouping all types outside the vocabulary together."""
    event_types = quality.get_allowed_values(
        event_vocabulary(spark, data_dir), "event_type"
    )
    return metrics.count_events_by_type(
        enrich_timestamped(shop_events(spark, data_dir)), event_types
    )


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions that eventually purchase, by ten-minute session start window."""
    return conversion.session_outcomes(enrich_timestamped(shop_events(spark, data_dir)))


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users with a cart add who then purchase in the same ten-minute window."""
    return conversion.cart_conversion(enrich_timestamped(shop_events(spark, data_dir)))


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily conversion and revenue for sessions with and without a search."""
    return conversion.search_conversion(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def wishlist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's wishlisted products that the same user later adds to the cart and purchases."""
    return conversion.wishlist_conversion(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each step of the ordered funnel: product view, cart add, checkout, purchase."""
    return conversion.funnel(enrich_timestamped(shop_events(spark, data_dir)))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes with traffic more than three standard deviations above the preceding hour's mean."""
    return traffic.detect_traffic_spikes(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def spike_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country, device and page that contributed most to each of the twenty sharpest traffic increases."""
    return traffic.spike_causes(enrich_timestamped(shop_events(spark, data_dir)))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more minutes with no events from a country."""
    return traffic.traffic_gaps(enrich_timestamped(shop_events(spark, data_dir)))


def rapid_fire_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with twenty or more events within a minute, a rate that suggests automated traffic."""
    return traffic.rapid_fire_users(enrich_timestamped(shop_events(spark, data_dir)))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active sessions in each minute."""
    return traffic.count_concurrent_sessions(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its length, entry and exit pages, cart adds, purchases and revenue."""
    return sessions.session_summary(enrich_timestamped(shop_events(spark, data_dir)))


def session_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session id integrity issues that distort the conversion view, per day."""
    return sessions.session_integrity(enrich_timestamped(shop_events(spark, data_dir)))


def entry_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate, conversion and revenue by session entry page and device."""
    return sessions.entry_page_outcomes(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a visit, starting a new one after more than thirty minutes of user inactivity."""
    visits = sessions.with_visits(enrich_timestamped(shop_events(spark, data_dir)))
    return visits.select("event_id", "user_id", "event_ts", "visit_no", "visit_start")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions, exit rates and transition times."""
    return journeys.page_transitions(enrich_timestamped(shop_events(spark, data_dir)))


def top_paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty most common page sequences immediately before a session's first purchase."""
    return journeys.top_paths_to_purchase(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a purchase within twenty transitions from each page."""
    return journeys.page_purchase_chance(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active, new, returning and seven-day active users."""
    return users.count_active_users(enrich_timestamped(shop_events(spark, data_dir)))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning and purchasing users on each subsequent day, by first-seen date cohort."""
    return users.retention(enrich_timestamped(shop_events(spark, data_dir)))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user ids that share sessions, e.g. after a sign-in or on a shared device."""
    return users.find_linked_user_groups(shop_events(spark, data_dir))


def unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per hour, per day and overall from materialized hourly sketches."""
    return users.roll_up_sketches(
        materialize(
            users.build_hourly_sketches(
                enrich_timestamped(shop_events(spark, data_dir))
            )
        )
    )


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return users.category_audience_overlap(shop_events(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, cart adds and sales per product."""
    return products.product_performance(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and country."""
    return products.get_best_sellers(shop_events(spark, data_dir))


def abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cart abandonment and abandoned value per product."""
    return products.abandoned_products(enrich_timestamped(shop_events(spark, data_dir)))


def heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least one percent of a day's product views."""
    return products.heavy_products(enrich_timestamped(shop_events(spark, data_dir)))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same session, with their lift."""
    return products.bought_together(shop_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over product-to-product browsing transitions."""
    return products.compute_product_page_rank(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly revenue and the daily running total with the previous day."""
    return revenue.compute_day_over_day_revenue(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by buyer spend decile."""
    return revenue.compute_revenue_concentration(shop_events(spark, data_dir))


def cart_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the user's latest cart add of the product, with the lag and the price when added."""
    return revenue.cart_to_purchase_lag(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the entry pages of sessions the buyer started in the 24 hours before purchasing."""
    return revenue.attribute_revenue(enrich_timestamped(shop_events(spark, data_dir)))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of event arrival delay, per day and device type."""
    return lateness.arrival_delays(enrich_timestamped(shop_events(spark, data_dir)))


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events timestamped after their arrival, which close streaming windows early, per day and device type."""
    return lateness.fast_clocks(enrich_timestamped(shop_events(spark, data_dir)))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the events and revenue the streaming KPIs would drop under each of seven watermark delays."""
    return lateness.delay_tradeoff(enrich_timestamped(shop_events(spark, data_dir)))


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where the append-mode KPI files undercount the complete totals, with the cause."""
    return lateness.sink_reconciliation(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that violate each schema and vocabulary rule."""
    return quality.rule_violations(
        shop_events(spark, data_dir), event_vocabulary(spark, data_dir)
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event history, keeping the first copy of each redelivered event."""
    return quality.deduplicate(shop_events(spark, data_dir))


def parse_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landing line with the event schema and classify it as ok, mistyped or broken."""
    return parse_lines(landing_lines(spark, data_dir)).drop("landed_at", "raw_line")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file as complete, lost, truncated, unlogged or shadowed by a reused file name."""
    return intake.file_audit(
        landing_files(spark, data_dir), landing_lines(spark, data_dir)
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the landing files, including those the schema ignores."""
    return intake.schema_drift(landing_lines(spark, data_dir))
