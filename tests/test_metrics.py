"""Tests for the KPI, top pages and conversion views, using hand-written events."""

import pytest

from shoptrail.functions.times import HOUR
from shoptrail.operators.metrics import (
    conversion,
    compute_estimate_accuracy,
    kpi_cube,
    kpis,
    count_events_by_page,
    top_pages,
    count_events_by_type,
)
from tests.compare import values
from tests.made_up import at, event

parametrize_exact = pytest.mark.parametrize("exact", [False, True])


@parametrize_exact
def test_kpis(events, exact):
    duplicate = event("10:00:59.999999")
    df = events(
        duplicate,
        duplicate,
        event("10:01", "cart_add", user_id=None),
        event("10:01", "purchase", user_id="", quantity=2),
        event("10:01:30", "purchase"),
        event("10:01:30", "Purchase", price=5.0, quantity=1),
        event("10:05", "purchase", price=None),
        event("10:06", "purchase", price=None),
        event("10:06"),
        event("10:07", event_time="x"),
    )
    assert values(kpis(df, exact=exact)) == [
        (at("10:00"), at("10:01"), 2, 1, 0.0, 0, 0, 0.0),
        (at("10:01"), at("10:02"), 4, 2, 30.0, 2, 1, 2.0),
        (at("10:05"), at("10:06"), 1, 1, None, 1, 0, 0.0),
        (at("10:06"), at("10:07"), 2, 1, 0.0, 1, 0, 0.0),
    ]


@parametrize_exact
def test_kpis_support_custom_window_duration_and_grouping_keys(events, exact):
    df = events(
        event("10:00"), event("10:59", country=None), event("10:30", user_id="v")
    )
    result = kpis(df, HOUR, by=["country"], exact=exact)
    assert values(result, "window_end", "country", "unique_users") == [
        (at("11:00"), "US", 2),
        (at("11:00"), None, 1),
    ]


def test_lower_relative_error_improves_distinct_count_estimate(events):
    df = events(*(event("10:00", user_id=f"u{i}") for i in range(5000)))
    assert kpis(df).first().unique_users == pytest.approx(5000, rel=0.15)
    assert kpis(df, error=0.02).first().unique_users == pytest.approx(5000, rel=0.06)


def test_accuracy_report_matches_comparison_of_approximate_and_exact_views(events):
    rows = [
        event(
            f"10:{i % 3}0", step, user_id=f"u{i % 700}", session_id=f"{step}{i % 500}"
        )
        for i in range(1000)
        for step in ("session_start", "purchase")
    ]
    df = events(
        *rows,
        event("11:00", user_id=None),
        event("12:00", user_id=""),
        event("13:00", event_time=None),
    )
    report = {
        row.measure: tuple(row)[2:] for row in compute_estimate_accuracy(df).collect()
    }
    for view, measure in (
        (kpis, "unique_users"),
        (conversion, "sessions"),
        (conversion, "purchase_sessions"),
    ):
        estimates, actuals = (
            dict(values(view(df, exact=exact), "window_start", measure))
            for exact in (False, True)
        )
        abs_errors = {
            start: abs(estimates[start] - actual)
            for start, actual in actuals.items()
            if actual
        }
        mean_rel_error = sum(
            error / actuals[start] for start, error in abs_errors.items()
        ) / len(abs_errors)
        assert mean_rel_error > 0
        mismatches = sum(map(bool, abs_errors.values()))
        assert report[measure] == pytest.approx(
            (len(abs_errors), mismatches, max(abs_errors.values()), mean_rel_error)
        )


@parametrize_exact
def test_conversion_counts_session_starts_and_purchases_in_their_own_windows(
    events, exact
):
    df = events(
        event("10:08", "session_start"),
        event("10:09", "session_start"),
        event("10:09", "session_start", session_id=None),
        event("10:11", "purchase"),
        event("10:20"),
        event("10:30", "session_start", session_id="a"),
        event("10:31", "purchase", session_id="a"),
        event("10:32", "purchase", session_id="b"),
    )
    assert values(conversion(df, exact=exact).drop("window_end")) == [
        (at("10:00"), 1, 0, 0.0),
        (at("10:10"), 0, 1, 0.0),
        (at("10:20"), 0, 0, 0.0),
        (at("10:30"), 1, 2, 2.0),
    ]


def test_page_ranking_counts_all_event_types_and_breaks_ties_by_name_nulls_last(events):
    df = events(
        event("10:00", "purchase"),
        event("10:04", "search"),
        *(event("10:01", page=page) for page in (None, "b", "B")),
    )
    assert values(count_events_by_page(df), "page", "page_views") == [
        ("B", 1),
        ("b", 1),
        ("home", 2),
        (None, 1),
    ]
    assert values(top_pages(count_events_by_page(df)), "rank_no", "page") == [
        (1, "home"),
        (2, "B"),
        (3, "b"),
    ]


def test_counts_allowed_event_types_and_groups_others_under_null(spark, events):
    df = events(
        event("10:00", "wishlist_add"), event("10:00", None), event("10:00", "other")
    )
    allowed_types = spark.createDataFrame(
        [("wishlist_add",), ("search",)], "event_type string"
    )
    counts = count_events_by_type(df, allowed_types)
    assert values(counts, "event_type", "events") == [
        ("search", 0),
        ("wishlist_add", 1),
        (None, 2),
    ]
    assert values(
        count_events_by_type(df, allowed_types.limit(0)), "event_type", "events"
    ) == [(None, 3)]


def test_cube_counts_distinct_users_per_level_and_distinguishes_totals_from_nulls(
    events,
):
    cube = kpi_cube(events(event("10:00"), event("10:00", country=None)), ["country"])
    assert values(cube, "rollup_level", "country", "events", "unique_users") == [
        (0, "US", 1, 1),
        (0, None, 1, 1),
        (1, None, 2, 1),
    ]
