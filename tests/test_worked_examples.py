"""Compare job output with hand-computed results on small synthetic datasets covering boundary values and ties."""

from datetime import date, timedelta

import pytest

from shoptrail.jobs.catalog import JOBS
from shoptrail.streaming import replay
from tests.compare import values
from tests.made_up import at, event, write_tables

DAYS = [date(2024, 3, 9) + timedelta(days=offset) for offset in range(9)]
TOMORROW = at("00:00", day=1)


def add(when, **fields) -> dict:
    return event(when, "cart_add", **fields)


def buy(when, **fields) -> dict:
    return event(when, "purchase", **fields)


def make_landing_line(
    file_id: int, line_no: int, raw_line: str = "{}", time_of_day: str = "10:00"
) -> dict:
    return {
        "file_id": file_id,
        "line_no": line_no,
        "landed_at": at(time_of_day),
        "raw_line": raw_line,
    }


def make_landing_file(
    file_id: int, file_name: str, events_written: int, time_of_day: str = "10:00"
) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "written_at": at(time_of_day),
        "events_written": events_written,
    }


def make_example(
    *shop_events: dict, gives: list[tuple], where: str = "true", **tables: list[dict]
) -> tuple:
    return {"shop_events": shop_events, **tables}, where, gives


EXAMPLES = {
    "session_outcomes": make_example(
        event("10:09:59.999999", session_id="a"),
        buy("12:00", session_id="a"),
        event("10:00", session_id="b"),
        event("10:10", session_id="c"),
        buy("10:10", session_id=None),
        gives=[
            (at("10:00"), at("10:10"), 2, 1, 0.5),
            (at("10:10"), at("10:20"), 1, 0, 0.0),
        ],
    ),
    "cart_conversion": make_example(
        *(
            add("10:05", user_id=user)
            for user in ("tie", "before", "next window", "never", None)
        ),
        add("10:06", user_id="tie"),
        buy("10:05", user_id="tie"),
        buy("10:04:59.999999", user_id="before"),
        buy("10:10", user_id="next window"),
        gives=[(at("10:00"), at("10:10"), 4, 1, 0.25)],
    ),
    "rule_violations": make_example(
        event("10:00", user_id="", session_id=None),
        event("10:00", event_time=None, page="sports"),
        event("10:00", event_time="", quantity=0),
        event("10:00", "Purchase", price=1.0),
        buy("10:00", category=None, country="US "),
        where="violations > 0",
        gives=[
            ("bad_time", 1, 5),
            ("missing_event_time", 1, 5),
            ("missing_session_id", 1, 5),
            ("product_fields_missing", 1, 5),
            ("product_fields_unexpected", 1, 5),
            ("unknown_country", 1, 5),
            ("unknown_event_type", 1, 5),
            ("unknown_page", 1, 5),
        ],
    ),
    "stream_top_pages": make_example(
        *(event("10:04:59.999999", page=page) for page in (None, "b", "B", "z", "z")),
        event("10:05"),
        event("10:15"),
        event("10:00", page=None, landed_at=TOMORROW),
        gives=[
            (at("10:00"), at("10:05"), *entry)
            for entry in ((1, "z", 2), (2, "B", 1), (3, "b", 1))
        ],
    ),
    "stream_dedup_kpis": make_example(
        buy("10:00:40", event_id="x"),
        *[add("10:00:40", event_id=None)] * 2,
        event("10:10:30"),
        buy("10:00:40", event_id="x", landed_at=TOMORROW),
        buy("10:00:40", event_id="x", quantity=2, landed_at=TOMORROW),
        event("10:00:30", landed_at=TOMORROW),
        event("10:00:30.000001", landed_at=TOMORROW),
        event("10:11", landed_at=TOMORROW),
        gives=[(at("10:00"), at("10:01"), 5, 30.0, 2, 2)],
    ),
    "stream_sliding_revenue": make_example(
        buy("10:00"),
        buy("10:59:59.999999", quantity=2, price=None),
        buy("11:00", landed_at=TOMORROW, category=None),
        add("10:00"),
        where="purchases > 1 OR minute(window_start) = 5",
        gives=[
            (at("09:05"), at("10:05"), "home", 1, 1, 10.0),
            (at("10:00"), at("11:00"), "home", 2, 3, 10.0),
            (at("10:05"), at("11:05"), "home", 1, 2, None),
            (at("10:05"), at("11:05"), None, 1, 1, 10.0),
        ],
    ),
    "stream_hourly_rollup": make_example(
        *map(event, ("10:00", "10:20", "10:20:30", "10:59", "11:00", "11:10")),
        buy("10:59:59.999999"),
        event("10:59", landed_at=TOMORROW),
        gives=[(at("10:00"), at("11:00"), 5, 1, 10.0, 3, at("10:20"), 2)],
    ),
    "stream_spike_alerts": make_example(
        event("08:59"),
        *[event("09:00")] * 3,
        *[event("10:00")] * 5,
        *[event("10:00", country="DE")] * 4,
        *[event("10:01", country=None)] * 5,
        event("10:11"),
        gives=[(at("10:00"), "US", 5, 0.05)],
    ),
    "stream_outage_alerts": make_example(
        *map(event, ("10:00", "10:05", "10:10:00.000001", "11:00")),
        event("10:45", country="DE"),
        event("10:45:00.001", country=None),
        gives=[
            ("DE", at("10:45"), at("10:45"), 1),
            ("US", at("10:00"), at("10:05"), 2),
            ("US", at("10:10:00.000001"), at("10:10:00.000001"), 1),
        ],
    ),
    "stream_user_visits": make_example(
        event("10:00"),
        buy("10:30", session_id="other"),
        event("11:00:00.001"),
        event("11:00", user_id="just over"),
        event("11:40", user_id="newest"),
        gives=[
            ("just over", at("11:00"), at("11:00"), 1, 0, 0.0),
            ("u", at("10:00"), at("10:30"), 2, 1, 10.0),
        ],
    ),
    "stream_cart_purchase_pairs": make_example(
        add("10:10", event_id="add"),
        *(
            buy(time, event_id=None)
            for time in (
                "10:09:59.999999",
                "10:10",
                "10:40",
                "10:40",
                "10:40:00.000001",
            )
        ),
        buy("10:20", product_id="other"),
        buy("10:20", session_id="other"),
        gives=[
            ("s", "p", "add", None, at("10:10"), at(time))
            for time in ("10:10", "10:40", "10:40")
        ],
    ),
    "spike_causes": make_example(
        *[event("09:00")] * 30,
        *[event("09:59")] * 30,
        event("10:00", page="home"),
        event("10:00", page="cart", country="DE", device_type=None),
        event("10:00", page=None),
        gives=[
            (at("10:00"), "country", "DE", 3, 2.0, 1, 1.0),
            (at("10:00"), "device_type", "mobile", 3, 2.0, 2, 1.0),
            (at("10:00"), "page", "cart", 3, 2.0, 1, 1.0),
        ],
    ),
    "traffic_gaps": make_example(
        *map(event, ("10:00", "10:05:59.999999", "10:11")),
        event("10:08", country="DE"),
        gives=[("US", at("10:06"), at("10:11"), 5)],
    ),
    "session_summary": make_example(
        event("09:00", page=None, user_id=None),
        add("10:00", page="b"),
        buy("10:00", page="a", price=None),
        buy("11:00", page="y", user_id="", quantity=3),
        event("11:00", page="z"),
        gives=[("s", at("09:00"), at("11:00"), 5, 2, 1, 2, 30.0, "a", "z")],
    ),
    "session_integrity": make_example(
        *[event("10:00", "session_start", session_id="sound")] * 2,
        buy("10:09:59.999999", session_id="sound", user_id=None),
        *(
            event(time, "session_start", session_id="split")
            for time in ("10:00", "10:09")
        ),
        buy("10:10", session_id="split"),
        event("23:59", session_id="shared"),
        event(TOMORROW, session_id="shared", user_id=""),
        gives=[(DAYS[0], 3, 1, 1, 1, 1)],
    ),
    "entry_page_outcomes": make_example(
        event("10:00", page=None, device_type="desktop"),
        event("10:00", device_type=None),
        event("10:00"),
        event("10:00", session_id="stays"),
        buy("10:00:00.000001", session_id="stays", page="cart"),
        gives=[("home", "mobile", 2, 0.5, 0.5, 10.0)],
    ),
    "page_transitions": make_example(
        event("10:00", page="b"),
        *[event("10:00", page="a")] * 2,
        event("10:00:01", page=None),
        event("10:00:01.5", page="c"),
        gives=[
            ("a", "a", 1, 0.5, 0.0),
            ("a", "b", 1, 0.5, 0.0),
            ("b", "c", 1, 1.0, 1.5),
            ("c", None, 1, 1.0, None),
        ],
    ),
    "active_users_daily": make_example(
        event("23:59:59.999999", user_id="early"),
        event(at("00:00", day=6)),
        event(at("00:00", day=7)),
        event(at("00:00", day=8), user_id=None),
        gives=[(DAYS[0], 1, 1, 0, 1), (DAYS[6], 1, 1, 0, 2), (DAYS[7], 1, 0, 1, 1)],
    ),
    "user_retention": make_example(
        event("23:59:59.999999"),
        event("10:00", user_id="once"),
        *[buy(TOMORROW)] * 2,
        event(TOMORROW, user_id="later"),
        gives=[
            (DAYS[0], 0, 2, 2, 0, 1.0),
            (DAYS[0], 1, 2, 1, 1, 0.5),
            (DAYS[1], 0, 1, 1, 0, 1.0),
        ],
    ),
    "product_performance": make_example(
        event("10:00", "product_view"),
        add("10:00", user_id="browser"),
        buy("10:00", quantity=2),
        buy("23:59:59.999999", user_id=None, price=None),
        buy(TOMORROW, quantity=None),
        gives=[
            (DAYS[0], "p", 1, 1, 2, 1, 3, 20.0, 2.0),
            (DAYS[1], "p", 0, 0, 1, 1, 0, 0.0, 0.0),
        ],
    ),
    "top_products_by_category": make_example(
        *(buy("10:00", product_id=product) for product in "edcbA"),
        buy("10:00", product_id="z", quantity=2, price=1.0, event_time=None),
        buy("10:00", country=None, quantity=-1),
        gives=[
            ("US", "home", 1, "z", 2, 2.0),
            *(
                ("US", "home", rank, product, 1, 10.0)
                for rank, product in enumerate("Abcd", 2)
            ),
            (None, "home", 1, "p", -1, -10.0),
        ],
    ),
    "heavy_products": make_example(
        *(
            event("10:00", "product_view", product_id=product)
            for product in ["top"] * 197 + ["limit"] * 2 + ["below"]
        ),
        add("10:00", product_id="below"),
        gives=[(DAYS[0], "limit", 2, 200), (DAYS[0], "top", 197, 200)],
    ),
    "revenue_day_over_day": make_example(
        buy("09:59:59.999999"),
        buy("10:00", quantity=2),
        buy(at("10:00", day=1), price=None),
        event(at("10:00", day=3)),
        where="events > 0",
        gives=[
            (at("09:00"), 1, 1, 10.0, 10.0, None, None),
            (at("10:00"), 1, 1, 20.0, 30.0, None, None),
            (at("10:00", day=1), 1, 1, 0.0, 0.0, 20.0, 30.0),
            (at("10:00", day=3), 1, 0, 0.0, 0.0, None, None),
        ],
    ),
    "cart_to_purchase_lag": make_example(
        add("09:00", price=1.0),
        *(
            add("10:00", price=price, session_id="earlier")
            for price in (None, 8.0, 7.0)
        ),
        buy("08:59:59.999999", event_id="1"),
        buy("10:00", event_id="2"),
        buy("10:00:00.5", event_id="3"),
        gives=[
            ("1", "u", "p", 10.0, at("08:59:59.999999"), None, None, None),
            ("2", "u", "p", 10.0, at("10:00"), at("10:00"), 7.0, 0.0),
            ("3", "u", "p", 10.0, at("10:00:00.5"), at("10:00"), 7.0, 0.5),
        ],
    ),
    "watermark_delay_tradeoff": make_example(
        event("10:06"),
        event("09:00", landed_at=at("10:06")),
        buy("10:00:59.999999", landed_at=at("10:07")),
        event("10:01", landed_at=at("10:07")),
        where="delay_minutes <= 10",
        gives=[(1, 4, 2, 2, 10.0), (5, 4, 1, 1, 10.0), (10, 4, 0, 0, 0.0)],
    ),
    "sink_reconciliation": make_example(
        *map(buy, ("09:00", "10:00", "10:01", "10:11")),
        *(buy(time, landed_at=at("10:12")) for time in ("09:30", "10:00")),
        gives=[
            (at("09:30"), "missing", 1, 0, 10.0),
            (at("10:00"), "short", 2, 1, 10.0),
            (at("10:01"), "open", 1, 0, 10.0),
            (at("10:11"), "open", 1, 0, 10.0),
        ],
    ),
    "landing_file_audit": make_example(
        landing_files=[
            make_landing_file(1, "a", 2, "11:00"),
            make_landing_file(2, "a", 1),
            make_landing_file(3, "a", 2),
            make_landing_file(4, "A", 0),
        ],
        landing_lines=[
            make_landing_line(1, 1),
            make_landing_line(1, 2, ""),
            make_landing_line(3, 1, '{"page'),
            make_landing_line(4, 1),
            make_landing_line(5, 1),
        ],
        gives=[
            (1, "a", 2, 2, 1, "complete", True),
            (2, "a", 1, 0, 0, "missing", False),
            (3, "a", 2, 1, 1, "short", True),
            (4, "A", 0, 1, 0, "long", False),
            (5, None, None, 1, 0, "unlogged", False),
        ],
    ),
    "landing_schema_drift": make_example(
        landing_lines=[
            make_landing_line(1, 1, '{"price": 1, "Page": {"page": 1}}'),
            make_landing_line(1, 2, '{"price": "1"}'),
            make_landing_line(2, 1, '{"price": 2.5}', "11:00"),
            make_landing_line(3, 1, '{"price": 3', "12:00"),
        ],
        gives=[
            ("Page", "object", False, 1, at("10:00"), at("10:00")),
            ("price", "number", True, 2, at("10:00"), at("11:00")),
            ("price", "string", True, 1, at("10:00"), at("10:00")),
        ],
    ),
    "search_conversion": make_example(
        *(
            event("10:00", "search", session_id=session)
            for session in ("before", "tie", "only")
        ),
        buy("10:00:00.000001", session_id="before"),
        buy("10:00", session_id="tie", quantity=2),
        gives=[(DAYS[0], False, 1, 1, 1.0, 20.0), (DAYS[0], True, 2, 1, 0.5, 10.0)],
    ),
    "wishlist_conversion": make_example(
        *(
            event(ts, "wishlist_add", product_id=product)
            for product in "pq"
            for ts in (at("10:00"), TOMORROW)
        ),
        add("10:00"),
        buy("11:00", session_id="other"),
        add("09:59:59.999999", product_id="q"),
        buy("11:00", product_id="q", user_id="other"),
        gives=[(DAYS[0], 2, 1, 1, 0.5)],
    ),
    "abandoned_products": make_example(
        add("10:00", session_id="tie"),
        buy("10:00", session_id="tie"),
        add("09:00", price=99.0),
        buy("09:30"),
        *(add("10:00", price=price) for price in (3.0, 4.0, None)),
        gives=[(DAYS[0], "p", 2, 1, 4.0)],
    ),
    "fast_clocks": make_example(
        *(
            event(time, landed_at=at("10:00"))
            for time in ("10:00", "10:00:00.000001", "10:10", "10:10:00.5")
        ),
        gives=[(DAYS[0], "mobile", 3, 1, 600.5, 1)],
    ),
}


@pytest.fixture(scope="module", autouse=True)
def streams_use_several_state_partitions():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "ROWS_PER_STATE_PARTITION", 1)
        yield


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_result(name, side_by_side, tmp_path_factory):
    def check(spark, name):
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        tables, predicate, _ = EXAMPLES[name]
        return values(
            JOBS[name](
                spark, write_tables(tmp_path_factory.mktemp(name), **tables)
            ).filter(predicate)
        )

    assert side_by_side(check) == EXAMPLES[name][2]
