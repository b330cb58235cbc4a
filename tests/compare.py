"""Helpers for comparing a job's output with its reference SQL."""

import math
from collections.abc import Callable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.jobs.definitions import load_sql_definition

TABLES = ("shop_events", "landing_lines", "landing_files", "event_vocabulary")

Tolerance = Callable[[dict], float]


def _build_tolerances(rel_tol: float, *columns: str) -> dict[str, Tolerance]:
    return {
        column: lambda row, column=column: 3 + rel_tol * row[column]
        for column in columns
    }


_USER_TOLERANCES = _build_tolerances(0.3, "unique_users")
# The conversion rate is a ratio of two estimates, so ``assert_matches_reference_sql`` checks it against those instead.
_SESSION_TOLERANCES = {
    **_build_tolerances(0.3, "sessions", "purchase_sessions"),
    "session_conversion_rate": lambda row: math.inf,
}

# Maximum difference allowed between each estimated column and the exact value from the reference SQL.
TOLERANCES: dict[str, dict[str, Tolerance]] = {
    "kpis_1m_estimated": _USER_TOLERANCES,
    "stream_kpis_by_device": _USER_TOLERANCES,
    "stream_kpis_upsert": _USER_TOLERANCES,
    "conversion_10m_estimated": _SESSION_TOLERANCES,
    "live_metrics_console": {**_USER_TOLERANCES, **_SESSION_TOLERANCES},
    "live_metrics_parquet": {**_USER_TOLERANCES, **_SESSION_TOLERANCES},
    "live_metrics_restart": {**_USER_TOLERANCES, **_SESSION_TOLERANCES},
    "unique_users_rollup": _build_tolerances(0.03, "unique_users", "unique_sessions"),
    "category_audience_overlap": _build_tolerances(
        0.03, "users_a", "users_b", "shared_users"
    ),
}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timezone-aware timestamps."""
    rows = df.select(*columns or df.columns).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    result_df: DataFrame, job_name: str, data_dir: str
) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual = _strip_timezones(result_df.toArrow())
    assert_same_table(
        actual,
        run_sql(load_sql_definition(job_name), data_dir),
        TOLERANCES.get(job_name, {}),
    )
    if "session_conversion_rate" in actual.column_names:
        for row in actual.to_pylist():
            expected = row["sessions"] and row["purchase_sessions"] / row["sessions"]
            assert row["session_conversion_rate"] == expected
    return actual.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow(), {})


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerances: Mapping[str, Tolerance]
) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(actual, tolerances), _sort_rows(expected, tolerances), strict=False
    ):
        for column, value in expected_row.items():
            if value is None or actual_row[column] is None:
                matches = actual_row[column] is value
            elif column in tolerances:
                matches = abs(actual_row[column] - value) <= tolerances[column](
                    expected_row
                )
            elif isinstance(value, float):
                matches = math.isclose(
                    actual_row[column], value, rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = actual_row[column] == value
            assert (
                matches
            ), f"{column} differs:\n   got {actual_row}\nwanted {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_rows(table: pa.Table, tolerances: Mapping[str, Tolerance]) -> list[dict]:
    """Sort rows by the non-estimated columns, floats last, so floating-point error cannot misalign them."""
    exact_fields = (field for field in table.schema if field.name not in tolerances)
    sort_fields = sorted(exact_fields, key=lambda field: field.type == pa.float64())

    def sort_key(row: dict) -> list:
        values = (row[field.name] for field in sort_fields)
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(table.to_pylist(), key=sort_key)
