"""Synthetic events and tables for the tests, including deliberately corrupted lines."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.schema import (
    EVENT_FIELDS,
    FUNNEL,
    PAGE_VIEW,
    PRODUCT_FIELDS,
    SEARCH,
    SESSION_START,
    WISHLIST_ADD,
)

# Daylight saving time starts in North America the next day, which exposes any arithmetic done in local time.
MIDNIGHT = datetime(2024, 3, 9, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
NUMERIC_FIELD_TYPES = {"price": pa.float64(), "quantity": pa.int32()}
SCHEMAS = {
    "shop_events": [
        *((name, NUMERIC_FIELD_TYPES.get(name, pa.string())) for name in EVENT_FIELDS),
        ("landed_at", TIMESTAMP_TYPE),
    ],
    "landing_lines": [
        ("file_id", pa.int64()),
        ("line_no", pa.int32()),
        ("landed_at", TIMESTAMP_TYPE),
        ("raw_line", pa.string()),
    ],
    "landing_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("written_at", TIMESTAMP_TYPE),
        ("events_written", pa.int32()),
    ],
    "event_vocabulary": [
        ("field_name", pa.string()),
        ("field_value", pa.string()),
        ("needs_product", pa.bool_()),
    ],
}
EVENT_TYPES = (SESSION_START, PAGE_VIEW, SEARCH, *FUNNEL)
VOCABULARY = [
    {
        "field_name": field,
        "field_value": value,
        "needs_product": field == "event_type" and value in FUNNEL,
    }
    for field, values in {
        "event_type": EVENT_TYPES,
        "page": ("home", "search", "cart"),
        "category": ("home", "sports"),
        "device_type": ("mobile", "desktop"),
        "country": ("US", "DE"),
    }.items()
    for value in values
]
EDGE_CASE_PAGES = (
    "",
    " ",
    " home ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "#tag",
    "null",
)
EDGE_CASE_PAGES += (
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{SHOPPING TROLLEY}",
    "x" * 8000,
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "yesterday",
    "1709031845",
    "2024",
    "10:00:00",
    "27/02/2024 11:04",
    "2024-02-30T10:00:00Z",
)
MALFORMED_LINES = (
    "",
    "   ",
    "null",
    "[]",
    "17",
    "not json",
    "{'page': 'home'}",
    '{"page": "home"',
    '{"page": "ho',
)

_id_counter = count()


def at(time_of_day: str, day: int = 0) -> datetime:
    """A time of day, such as ``10:00`` or ``10:00:59.999999``, so many days after :data:`MIDNIGHT`."""
    return datetime.fromisoformat(f"{MIDNIGHT.date()}T{time_of_day}+00:00") + timedelta(
        days=day
    )


def event(when: datetime | str, event_type: str | None = PAGE_VIEW, **fields) -> dict:
    """Build a valid event with no ingestion delay, overriding the defaults with ``fields``."""
    event_ts = at(when) if isinstance(when, str) else when
    product = {"product_id": "p", "category": "home", "price": 10.0, "quantity": 1}
    return {
        "event_id": f"e{next(_id_counter)}",
        "event_time": event_ts.isoformat(),
        "user_id": "u",
        "session_id": "s",
        "event_type": event_type,
        "page": "home",
        "device_type": "mobile",
        "country": "US",
        **(product if event_type in FUNNEL else dict.fromkeys(PRODUCT_FIELDS)),
        "landed_at": event_ts,
        **fields,
    }


def to_json_line(row: dict) -> str:
    return json.dumps(
        {name: value for name, value in row.items() if name != "landed_at"}
    )


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all four tables as Parquet. Omitted tables default to empty, except for the vocabulary."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, {"event_vocabulary": VOCABULARY, **rows}.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int, num_events: int = 2500) -> str:
    """Write tables with frequent edge cases: ties, boundary values, nulls, duplicates, late events and one hot key."""
    rng = random.Random(seed)
    stored_events = _make_edge_case_events(rng, num_events)
    landing_events = _make_edge_case_events(rng, num_events // 3) + rng.sample(
        stored_events, num_events // 20
    )
    lines = [_make_edge_case_line(rng, row) for row in landing_events]
    for line_no, line in enumerate(lines, 1):
        line["line_no"] = line_no
    files = [
        {
            "file_id": file_id,
            "file_name": f"events-{rng.randrange(15)}.json",
            "written_at": MIDNIGHT + timedelta(hours=rng.randrange(3)),
            "events_written": sum(line["file_id"] == file_id for line in lines)
            + rng.choice([0, 0, 1, -1]),
        }
        for file_id in range(3, 40)
    ]
    wishlist_events = [
        {**row, "event_type": WISHLIST_ADD}
        for row in rng.sample(stored_events, num_events // 25)
    ]
    return write_tables(
        folder,
        shop_events=stored_events + wishlist_events,
        landing_lines=lines,
        landing_files=files,
    )


def _make_edge_case_events(rng: random.Random, num_events: int) -> list[dict]:
    rows: list[dict] = []
    while len(rows) < num_events:
        if rows and rng.random() < 0.12:
            original = rng.choice(rows)
            overrides = rng.choice(
                [
                    {},
                    {},
                    {"page": None},
                    {"price": 1.0},
                    {"landed_at": at("12:00", day=4)},
                ]
            )
            rows.append({**original, **overrides})
        else:
            rows.append(_make_edge_case_event(rng))
    return rows


def _make_edge_case_event(rng: random.Random) -> dict:
    def generate_id(prefix: str, cardinality: int) -> str:
        return "" if rng.random() < 1 / 3 else f"{prefix}{rng.randrange(cardinality)}"

    # Coarse timestamps with microsecond jitter put many events exactly 1, 10 or 30 minutes or 24 hours apart.
    event_ts = MIDNIGHT + timedelta(
        days=rng.choice([0, 1, 1, 2, 4]),
        hours=rng.choice([0, 0, 5, 23, 23]),
        minutes=rng.choice([0, 0, 0, 1, 9, 10, 19, 20, 29, 30, 40, 49, 50, 59]),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1, 999]),
    )
    delay = timedelta(minutes=rng.choice([0, 0, 0, 0, -2, 1, 11, 12, 61, 1500]))
    row = event(
        event_ts,
        rng.choice([*EVENT_TYPES, *EVENT_TYPES, *FUNNEL, "Purchase", "purchase ", ""]),
        event_time=_format_timestamp_randomly(rng, event_ts),
        user_id=generate_id("u", 40),
        session_id=generate_id("s", 150),
        page=rng.choice(
            EDGE_CASE_PAGES if rng.random() < 0.15 else ("home", "search", "cart")
        ),
        device_type=rng.choice(["mobile", "desktop", "Mobile"]),
        country=rng.choice(["US", "US", "DE", "us", ""]),
        landed_at=(event_ts + delay).replace(microsecond=0),
    )
    if row["product_id"] or rng.random() < 0.05:
        row["product_id"] = generate_id("p", 25)
        row["category"] = rng.choice(["home", "sports", "Home", ""])
        row["price"] = rng.choice([0.0, -5.25, 0.5, 19.75, 19.75, 1e6])
        row["quantity"] = rng.choice([1, 1, 2, 0, -1])
    return {
        name: None if name != "landed_at" and rng.random() < 0.04 else value
        for name, value in row.items()
    }


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(INVALID_TIMESTAMPS)
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    local_iso = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([330, -480])))
    ).isoformat()
    return rng.choice([timestamp.isoformat(), naive_iso, f"{naive_iso}Z", local_iso])


def _make_edge_case_line(rng: random.Random, row: dict) -> dict:
    corruptions = [
        {"price": "19.75"},
        {"price": "NaN"},
        {"price": {"amount": 1}},
        {"price": 20},
        {"quantity": 1.0},
        {"quantity": 2**31},
        {"quantity": True},
        {"quantity": [1]},
        {"product_id": 17},
        {"page": False},
        {"Page": "home", "context": {"page": "cart"}, "tags": [], "a.b": None, "": 1},
    ]
    text = to_json_line(
        {**row, **(rng.choice(corruptions) if rng.random() < 0.2 else {})}
    )
    if rng.random() < 0.1:
        text = rng.choice(
            [
                *MALFORMED_LINES,
                "{}",
                f"[{text}]",
                text[:-1],
                text[: rng.randrange(len(text))],
            ]
        )
    return {
        "file_id": rng.randrange(30),
        "landed_at": row["landed_at"],
        "raw_line": text,
    }
