"""Tests for parsing landing lines."""

from shoptrail.operators.enrich import enrich_timestamped
from shoptrail.operators.metrics import VIEW_FIELDS, kpis
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.landing import parse_lines, read_events
from tests.compare import values
from tests.made_up import MALFORMED_LINES, to_json_line, event

# Synthetic lines covering each kind of corruption, mapped to their expected status and non-null fields.
LINE_PARSING_CASES = {
    "{}": ("ok", {}),
    ' {"quantity": 2, "page": " a\\"b\\n"} ': ("ok", {"page": ' a"b\n', "quantity": 2}),
    '{"Page": "home", "context": {"page": "home"}, "price": null}': ("ok", {}),
    '{"product_id": 17, "page": true, "price": 20}': (
        "ok",
        {"product_id": "17", "page": "true", "price": 20.0},
    ),
    '{"price": "1.5", "page": "a"}': ("mistyped", {"page": "a"}),
    '{"price": "NaN", "page": "a"}': ("mistyped", {"page": "a"}),
    '{"price": {"quantity": 5}, "quantity": 2}': ("mistyped", {"quantity": 2}),
    '{"quantity": 1.0, "price": 1e2}': ("mistyped", {"price": 100.0}),
    '{"quantity": 2147483648}': ("mistyped", {}),
    '[{"page": "home"}]': ("broken", {}),
    '{"price": NaN, "page": "a"}': ("broken", {}),
    '{"quantity": 1, "page": "a\t}': ("broken", {}),
    **dict.fromkeys(MALFORMED_LINES, ("broken", {})),
}


def test_parses_status_and_fields_for_each_line(spark):
    parsed_rows = parse_lines(
        spark.createDataFrame(
            [(line,) for line in LINE_PARSING_CASES], "raw_line string"
        )
    ).collect()
    actual = {
        row.raw_line: (
            row.status,
            {name: row[name] for name in EVENT_FIELDS if row[name] is not None},
        )
        for row in parsed_rows
    }
    assert actual == LINE_PARSING_CASES


def test_reads_directory_recursively_and_skips_hidden_files(spark, tmp_path):
    (tmp_path / "collector-1").mkdir()
    (tmp_path / "collector-1" / "a.json").write_text('{"page": "a"}\r\n{"page": "cut')
    (tmp_path / "b.json").write_text('{"page": "b"}\n')
    (tmp_path / ".c.json.partial").write_text('{"page": "c"}\n')
    assert values(read_events(spark, str(tmp_path)), "page") == [
        ("a",),
        ("b",),
        (None,),
    ]


def test_json_array_lines_produce_no_events(spark, tmp_path):
    line = to_json_line(event("10:00", "purchase"))
    (tmp_path / "a.json").write_text(f"{line}\n[{line},{line}]\n[{line}]")
    events = enrich_timestamped(read_events(spark, str(tmp_path), fields=VIEW_FIELDS))
    assert values(kpis(events), "events", "revenue") == [(1, 10.0)]
