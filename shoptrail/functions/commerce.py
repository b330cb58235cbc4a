"""Column expressions for event revenue, counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import PURCHASE


def is_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types. Case- and whitespace-sensitive; false for a null type."""
    return F.isnotnull("event_type") & F.col("event_type").isin(*event_types)


def count_type(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return F.count_if(is_type(event_type))


def event_time_if_type(event_type: str) -> Column:
    """Return the event timestamp if the event has the given type, otherwise null."""
    return F.when(is_type(event_type), F.col("event_ts"))


def event_revenue() -> Column:
    """Return price times quantity for purchases (null if either is null), and 0 for all other events."""
    return F.when(is_type(PURCHASE), F.col("price") * F.col("quantity")).otherwise(0.0)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in each group, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts, or 0 if the denominator is 0. The result is not clamped and may exceed 1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
