"""Derived event columns shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import evaluate_once
from shoptrail.functions.commerce import event_revenue
from shoptrail.functions.times import parse_timestamp, utc_date_text, utc_hour

SOURCE_FIELDS = ("event_time", "event_type", "price", "quantity")
DERIVED_COLUMNS = ("event_ts", "event_date", "event_hour", "revenue")


def enrich(raw_events: DataFrame) -> DataFrame:
    """Add ``event_ts``, ``event_date``, ``event_hour`` and ``revenue``. Unparseable timestamps yield nulls."""
    return raw_events.withColumn(
        "event_ts", evaluate_once(parse_timestamp(F.col("event_time")))
    ).withColumns(
        {
            "event_date": utc_date_text("event_ts"),
            "event_hour": utc_hour("event_ts"),
            "revenue": event_revenue(),
        }
    )


def enrich_timestamped(raw_events: DataFrame) -> DataFrame:
    """Enrich events and drop those without a valid timestamp."""
    return filter_not_null(enrich(raw_events), "event_ts")


def enrich_timestamped_on_days(raw_events: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return :func:`enrich_timestamped` events for the given UTC days, pruning ``event_date`` partitions if present."""
    date_filter = F.col("event_date").cast("string").isin(*days)
    return enrich_timestamped(
        raw_events.filter(date_filter)
        if "event_date" in raw_events.columns
        else raw_events
    ).filter(date_filter)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the predicate is pushed down to the file scan."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df
