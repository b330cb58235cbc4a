"""Time-based split between training and holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, floor_to, shift

HOLDOUT_DAYS = 2


def holdout_start(
    df: DataFrame, timestamp_col: str, days: int = HOLDOUT_DAYS
) -> Column:
    """Return the start of the last ``days`` UTC days in ``df`` as a literal. With ``days=0``, all rows precede it."""
    start = shift(floor_to(F.max(timestamp_col), DAY), (1 - days) * DAY)
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(start)).first()[0]).cast("long")
    )
