"""Tests for event enrichment: timestamp parsing, calendar columns and revenue."""

import pytest

from shoptrail.operators.enrich import enrich
from shoptrail.session import overriding
from tests.compare import values
from tests.made_up import INVALID_TIMESTAMPS, at, event

TIMESTAMP_CASES = {
    "2024-03-10T02:30:00+00:00": at("02:30", day=1),
    "2024-03-10T02:30:00": at("02:30", day=1),
    "2024-03-10T02:30:00.123Z": at("02:30:00.123", day=1),
    "2024-03-10T02:30:00.000001+05:30": at("21:00:00.000001"),
    "2024-03-09T23:30:00-08:00": at("07:30", day=1),
    "2024-03-09 10:00:00": at("10:00"),
    "2024-03-09T10:00:00+0100": at("09:00"),
    "1969-12-31T23:59:59.5Z": at("23:59:59.5").replace(year=1969, month=12, day=31),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_columns_are_utc_regardless_of_session_time_zone(spark, raw, zone):
    with overriding(spark, {"spark.sql.session.timeZone": zone}):
        enriched_df = enrich(
            raw(*(event("10:00", event_time=text) for text in TIMESTAMP_CASES))
        )
        assert values(
            enriched_df, "event_time", "event_ts", "event_date", "event_hour"
        ) == sorted(
            (text, event_ts, event_ts.date().isoformat(), event_ts.hour)
            for text, event_ts in TIMESTAMP_CASES.items()
        )


def test_invalid_timestamps_become_null_without_dropping_rows(raw):
    enriched_df = enrich(
        raw(*(event("10:00", event_time=text) for text in INVALID_TIMESTAMPS))
    )
    assert values(enriched_df, "event_ts", "event_date", "event_hour") == [
        (None, None, None)
    ] * len(INVALID_TIMESTAMPS)


@pytest.mark.parametrize(
    ("event_type", "price", "quantity", "revenue"),
    [
        ("purchase", 2.5, 3, 7.5),
        ("purchase", -2.5, 2, -5.0),
        ("purchase", None, 3, None),
        ("purchase", 2.5, None, None),
        ("Purchase", 2.5, 3, 0.0),
        ("cart_add", None, 1, 0.0),
        (None, 2.5, 3, 0.0),
    ],
)
def test_computes_revenue_only_for_purchases(raw, event_type, price, quantity, revenue):
    assert values(
        enrich(raw(event("10:00", event_type, price=price, quantity=quantity))),
        "revenue",
    ) == [(revenue,)]
