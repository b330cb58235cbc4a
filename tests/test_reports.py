"""Tests for boundary conditions and tie-breaking in the reports, using hand-written events."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.baseline import Baseline, square
from shoptrail.functions.times import seconds_between, utc_date
from shoptrail.operators import (
    conversion,
    journeys,
    lateness,
    products,
    quality,
    revenue,
    sessions,
    traffic,
    users,
)
from shoptrail.operators.enrich import enrich_timestamped
from shoptrail.operators.metrics import count_events_by_type
from shoptrail.schema import FUNNEL
from shoptrail.sources.tables import VOCABULARY_SCHEMA, shop_events
from tests.compare import values
from tests.made_up import at, event


def test_large_count_exactly_at_threshold_is_not_a_spike(spark):
    scale = 10**10
    # The counts 1, 2 and 3 have a mean of 2 and a sample standard deviation of 1.
    history = spark.range(1, 4).select((F.col("id") * scale).alias("count"))
    baseline = Baseline(F.sum("count"), F.sum(square(F.col("count"))), 3)
    flags = [
        baseline.is_exceeded_by(F.lit(count), 2.5)
        for count in (scale * 9 // 2, scale * 9 // 2 + 1, 0)
    ]
    assert tuple(history.agg(baseline.mean, baseline.stddev, *flags).first()) == (
        2 * scale,
        scale,
        False,
        True,
        False,
    )


def test_baseline_includes_empty_minutes(events):
    df = events(event("10:00"), event("10:01"), event("10:02"), event("12:00"))
    spikes = traffic.detect_traffic_spikes(df, baseline_minutes=2)
    assert values(spikes) == [
        (at("10:02"), 1, 1.0, 0.0, False),
        (at("12:00"), 1, 0.0, 0.0, True),
    ]


def test_rolling_window_excludes_event_at_lower_bound(events):
    event_times = [
        "10:09:00",
        "10:09:00.000001",
        "10:09:30",
        "10:10:00",
        "10:10:00",
        "10:10:30",
    ]
    df = events(*map(event, event_times), event("10:09", user_id="slow"))
    assert values(traffic.rapid_fire_users(df, threshold=2)) == [
        ("u", 6, 4, at("10:10"))
    ]


def test_session_stays_open_across_days_of_inactivity(events):
    per_minute = traffic.count_concurrent_sessions(
        events(event("23:59"), event(at("00:01", day=3)))
    )
    totals = per_minute.agg(
        F.count("*"),
        F.count_distinct("window_start"),
        F.max("open_sessions"),
        F.sum("started"),
    )
    assert tuple(totals.first()) == (2 * 1440 + 3, 2 * 1440 + 3, 1, 1)


def test_gap_equal_to_inactivity_timeout_continues_visit(events):
    visits = sessions.with_visits(
        events(event("10:00"), event("10:30"), event("11:00:00.000001"))
    )
    assert values(visits, "visit_no", "visit_start") == [(1, at("10:00"))] * 2 + [
        (2, at("11:00:00.000001"))
    ]


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(events):
    steps_by_session = {
        "at once": [("10:00", step) for step in FUNNEL],
        "skips": [
            ("10:00", "product_view"),
            ("10:01", "checkout"),
            ("10:02", "purchase"),
        ],
        "returns": [
            ("09:00", "cart_add"),
            ("10:00", "product_view"),
            ("10:01", "checkout"),
            ("15:00", "cart_add"),
        ],
        "idle": [("10:00", "search")],
    }
    df = events(
        *(
            event(*step, session_id=name)
            for name, steps in steps_by_session.items()
            for step in steps
        )
    )
    assert values(conversion.funnel(df).drop("session_date")) == [(4, 3, 2, 1, 1)]


def test_path_collapses_consecutive_duplicate_pages_across_hours_and_ends_before_purchase(
    events,
):
    page_views = [
        event(f"{10 + hour}:00", page=page) for hour, page in enumerate("abcdddefg")
    ]
    df = events(*page_views, event("18:00", "purchase", page=None))
    assert values(journeys.top_paths_to_purchase(df)) == [(1, "b > c > d > e > f", 1)]


def test_purchase_probability_respects_transition_limit(events):
    df = events(
        event("10:00", page="a"), event("10:01", page="b"), event("10:02", "purchase")
    )
    assert values(journeys.page_purchase_chance(df, max_moves=1)) == [
        ("a", 1, 0.0),
        ("b", 1, 1.0),
    ]
    assert values(journeys.page_purchase_chance(df, max_moves=2)) == [
        ("a", 1, 1.0),
        ("b", 1, 1.0),
    ]


def test_large_purchase_causes_no_precision_loss_in_other_attributions(events):
    df = events(
        event("09:00", "session_start", page="before"),
        event("10:00", "purchase", price=0.25),
        event(at("09:00", day=3), "session_start", page="huge"),
        event(at("09:00", day=4), "purchase", price=1e300),
        event(at("09:30", day=4), "session_start", page="after"),
        event(at("10:00", day=4), "purchase", price=0.5),
    )
    assert values(revenue.attribute_revenue(df)) == [
        ("after", 0.5, 0.5),
        ("before", 0.25, 0.25),
        ("huge", 1e300, 1e300),
    ]


def test_buyers_with_equal_revenue_are_split_across_deciles(raw):
    df = raw(*(event("10:00", "purchase", user_id=f"u{i}") for i in range(15)))
    assert values(revenue.compute_revenue_concentration(df), "decile", "buyers") == [
        (n, 1 + n % 2) for n in range(1, 11)
    ]


def test_oversized_basket_is_counted_but_not_exploded_into_pairs(spark):
    """Exploding this basket would produce five billion pairs, so the test would never finish."""
    large_basket = spark.range(100_000).select(
        F.lit("catch-all").alias("session_id"), F.col("id").cast("string")
    )
    small_baskets = spark.createDataFrame(
        [("a", "1"), ("a", "2"), ("a", "new"), ("b", "1")]
    )
    df = (
        large_basket.union(small_baskets)
        .toDF("session_id", "product_id")
        .withColumn("event_type", F.lit("purchase"))
    )
    assert values(products.bought_together(df)) == [("1", "2", 2, 3, 2, 1.0)]


def test_late_events_can_be_appended_to_hourly_sketches(events):
    early = users.build_hourly_sketches(
        events(event("10:00", user_id=""), event("10:00", session_id=None))
    )
    late = users.build_hourly_sketches(
        events(event("10:30"), event("11:00", user_id=None, session_id=None))
    )
    assert values(users.roll_up_sketches(early.union(late))) == [
        ("all", None, 4, 2, 1),
        ("day", at("00:00"), 4, 2, 1),
        ("hour", at("10:00"), 3, 2, 1),
        ("hour", at("11:00"), 1, 0, 0),
    ]


def test_overlap_stays_accurate_for_audiences_exceeding_sketch_size(spark):
    def make_audience(category, start, end):
        return spark.range(start, end).select(
            F.lit(category).alias("category"), F.col("id").alias("user_id")
        )

    (row,) = users.category_audience_overlap(
        make_audience("a", 0, 300_000).union(make_audience("b", 200_000, 400_000))
    ).collect()
    assert row[2:] == pytest.approx((300_000, 200_000, 100_000), rel=0.04)


@pytest.mark.parametrize("tables", ["stored", "awkward"])
def test_delay_quantiles_are_within_rank_error_tolerance(
    spark, data_root, awkward_dir, tables
):
    df = enrich_timestamped(
        shop_events(
            spark, awkward_dir if tables == "awkward" else str(data_root / "sf0.1")
        )
    )
    sorted_delays_col = F.sort_array(
        F.collect_list(seconds_between("event_ts", "landed_at"))
    )
    grouped = df.groupBy(utc_date("landed_at"), "device_type").agg(sorted_delays_col)
    delays_by_group = {
        (day, device): delays for day, device, delays in grouped.collect()
    }
    report = lateness.arrival_delays(df).collect()
    assert len(report) == len(delays_by_group)
    for row in report:
        delays = delays_by_group[row.landed_date, row.device_type]
        size = len(delays)
        assert (row.events, row.over_ten_minutes, row.max_seconds) == (
            size,
            sum(d > 600 for d in delays),
            delays[-1],
        )
        for name, quantile in lateness.DELAY_QUANTILES.items():
            min_rank = max(floor((quantile - 0.001) * size), 1)
            max_rank = min(ceil((quantile + 0.001) * size) + 1, size)
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]


def test_deduplicate_keeps_first_record_and_flags_nulls_in_different_columns_as_conflict(
    raw,
):
    df = raw(
        event("10:00", event_id="x", user_id="same", session_id=None),
        event("10:00", event_id="x", user_id=None, session_id="same"),
        *[event("10:00", event_id=None)] * 2,
        event("10:00", event_id="y", landed_at=at("12:00")),
        event("10:00", event_id="y"),
    )
    assert values(
        quality.deduplicate(df),
        "event_id",
        "user_id",
        "landed_at",
        "copies",
        "conflicting",
    ) == [
        ("x", "same", at("10:00"), 2, True),
        ("y", "u", at("10:00"), 2, False),
        *[(None, "u", at("10:00"), 1, False)] * 2,
    ]


def test_counts_all_five_thousand_allowed_event_types(spark, events):
    vocabulary = spark.createDataFrame(
        [("event_type", str(n), False) for n in range(5000)], VOCABULARY_SCHEMA
    )
    df = events(
        event("10:00", "4999"),
        event("10:00", "4999"),
        event("10:00", "5000"),
        event("10:01", None),
    )
    counts = count_events_by_type(
        df, quality.get_allowed_values(vocabulary, "event_type")
    )
    assert counts.count() == 2 * 5001
    assert values(
        counts.filter("events > 0"), "window_start", "event_type", "events"
    ) == [
        (at("10:00"), "4999", 2),
        (at("10:00"), None, 1),
        (at("10:01"), None, 1),
    ]
