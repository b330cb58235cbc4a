"""Hourly traffic forecasts based on each group's daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, floor_to, period_starts, utc_date, utc_hour
from shoptrail.models.holdout import HOLDOUT_DAYS, holdout_start
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.scratch import materialize

TRIMMED_PERCENT = 20


def traffic_forecast(
    events: DataFrame,
    group_col: str = "country",
    hours: int = 48,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return forecast and actual hourly event counts per group, from the start of the holdout period.

    The forecast is a trimmed mean of the same hour on earlier days, excluding the top and bottom 20% so that a single
    spike or outage does not skew the baseline. Each day is weighted by the square of its number of (group, hour) pairs
    with traffic, so a spurious date caused by clock errors has negligible weight. With ``holdout_days=0``, the
    forecast covers hours beyond the end of the data.
    """
    counts = materialize(
        filter_not_null(events, group_col)
        .groupBy(group_col, floor_to("event_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("events"))
    )
    cutoff = holdout_start(counts, "hour_start", holdout_days)
    training_counts = counts.filter(F.col("hour_start") < cutoff)
    hourly_profile = _compute_hourly_profile(training_counts, group_col)
    return (
        training_counts.select(group_col)
        .distinct()
        .withColumn("hour_start", F.explode(period_starts(cutoff, hours, HOUR)))
        .withColumn("hour_of_day", utc_hour("hour_start"))
        .join(hourly_profile, [group_col, "hour_of_day"], "left")
        .join(counts, [group_col, "hour_start"], "left")
        .fillna(0, ["events", "forecast"])
        .select(group_col, "hour_start", "events", "forecast")
    )


def _compute_hourly_profile(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute the weighted trimmed mean per group and hour of day. Missing counts act as zeros in the lower tail."""
    dated_counts = counts.withColumns(
        {"day": utc_date("hour_start"), "hour_of_day": utc_hour("hour_start")}
    )
    day_weights = dated_counts.groupBy("day").agg(
        (F.count("*") * F.count("*")).alias("weight")
    )
    total_weight = day_weights.select(F.sum("weight")).scalar()
    lower = TRIMMED_PERCENT * total_weight
    upper = (100 - TRIMMED_PERCENT) * total_weight
    weight = 100 * F.col("weight")
    window_spec = Window.partitionBy(group_col, "hour_of_day").orderBy(
        F.desc("events"), "day"
    )
    ranked = dated_counts.join(day_weights, "day").withColumn(
        "reach", F.sum(weight).over(window_spec)
    )
    retained_weight = F.greatest(
        F.least("reach", upper) - F.greatest(F.col("reach") - weight, lower), F.lit(0)
    )
    return (
        ranked.withColumns(
            {
                "part": F.col("events").cast("double") * retained_weight,
                "whole": upper - lower,
            }
        )
        .groupBy(group_col, "hour_of_day")
        .agg((F.sum("part") / F.max("whole")).alias("forecast"))
    )
