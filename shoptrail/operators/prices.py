"""Product price history derived from events, as validity periods with a constant price (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.folds import total
from shoptrail.plans.ordered import (
    compute_time_bucket,
    with_next_row,
    with_running_aggregates,
)
from shoptrail.plans.scratch import materialize


def get_price_observations(events: DataFrame) -> DataFrame:
    """Return the minimum price per product and timestamp, as a period from ``valid_from`` to ``last_seen_ts``."""
    priced_events = filter_not_null(events, "product_id", "price").withColumnRenamed(
        "event_ts", "valid_from"
    )
    min_prices = priced_events.groupBy("product_id", "event_date", "valid_from").agg(
        F.min("price").alias("price")
    )
    return min_prices.withColumn("last_seen_ts", F.col("valid_from"))


def build_price_versions(
    periods: DataFrame, keys: Sequence[str], scratch_dir: str | None = None
) -> DataFrame:
    """Merge each key's consecutive periods with the same price into versions numbered from 1.

    ``valid_to`` is the start of the next version. A key's periods must not overlap. The output is also valid input,
    so daily versions can be merged across days. Intermediate tables are written to ``scratch_dir``, which defaults
    to the shared scratch directory.
    """
    periods = materialize(
        periods.select(*keys, "valid_from", "last_seen_ts", "price"), scratch_dir
    )
    time_bucket = compute_time_bucket(periods, keys, "valid_from")
    periods_with_next = materialize(
        with_next_row(periods, keys, ["valid_from", "price"], time_bucket), scratch_dir
    )
    end_flag = (~F.col("next.price").eqNullSafe(F.col("price"))).cast("long")
    numbered = with_running_aggregates(
        periods_with_next,
        keys,
        F.col("valid_from"),
        time_bucket,
        closed=total(end_flag),
    )
    return numbered.groupBy(
        *keys, (F.col("closed") - end_flag + 1).alias("version_no"), "price"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max(F.when(end_flag == 1, F.col("next.valid_from"))).alias("valid_to"),
        F.max("last_seen_ts").alias("last_seen_ts"),
    )
