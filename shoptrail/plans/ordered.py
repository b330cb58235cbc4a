"""Skew-resistant ordered window computations.

A window partitioned by user or session puts all rows for a key in one task, and an ID shared by all guests can hold a
third of the data. These functions split each key's rows into buckets along the sort order, process the buckets in
parallel, and combine only one or two rows per bucket. The results match those of a plain window.

Windows over an entire key, and unpartitioned windows, therefore scale with buckets rather than rows: 144 time buckets
per day, plus a bounded number during bursts, regardless of event count.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.columns import any_of
from shoptrail.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_to,
    micros,
    shift,
)
from shoptrail.plans.folds import Aggregation, total, get_aggregation_inputs
from shoptrail.plans.groups import find_hot_keys
from shoptrail.plans.scratch import materialize

# The first width fits most sessions in one bucket and spreads an always-active ID over 144 tasks per day. Each finer
# width evenly divides the previous one, and the finest holds only 1,000 distinct timestamps.
BUCKET_WIDTHS = (10 * MINUTE, SECOND, MILLISECOND)
# A bucket is too large for one task if it reaches both this fraction of all rows and this row count.
HOT_BUCKET_SHARE = 0.001
CROWDED_ROWS = 20_000
# Divides 1,000 evenly, so a whole-millisecond range has a whole-microsecond bucket width.
_BUCKETS_PER_RANGE = 125


def compute_time_bucket(
    df: DataFrame, keys: Sequence[str], ts_col: Column | str = "event_ts"
) -> Column:
    """Return a time bucket expression: ten minutes wide, refined to seconds or milliseconds during a key's bursts.

    Runs one counting pass, and a second only if it finds a burst. The counts affect partitioning, never results.
    """
    return _build_bucket_levels(df, keys, ts_col)[-1]


class Timelines:
    """Per-key events, exposed as ``rows`` with their :func:`compute_time_bucket` value in the ``slice`` column.

    Events are read and parsed once, then materialized with only the keys, the timestamp and the extra ``columns``.
    """

    def __init__(
        self, events: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
    ) -> None:
        events = materialize(events.select(*keys, "event_ts", *columns))
        *coarser_levels, bucket_expr = _build_bucket_levels(events, keys, "event_ts")
        self.rows = events.withColumn("slice", bucket_expr)
        self._slice_keys = [*keys, "slice"]
        self.has_bursts = bool(coarser_levels)

    def weighted(self, *columns: str) -> DataFrame:
        """Return the keys, bucket and given columns, with the ``count`` of events that each row represents.

        A burst may consist of duplicates that bucketing cannot split, so they are aggregated. Without bursts, each
        event keeps its own row, which avoids a shuffle.
        """
        if self.has_bursts:
            return self.rows.groupBy(*self._slice_keys, *columns).count()
        return self.rows.select(
            *self._slice_keys, *columns, F.lit(1).cast("long").alias("count")
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    bucket_expr: Column,
    *,
    strict: bool = False,
    **aggs: Aggregation,
) -> DataFrame:
    """Add running aggregates per key, up to and including each row's ``sort_key``, or excluding it if ``strict``.

    ``sort_key`` must be non-null, and an integer if ``strict``. ``bucket_expr`` must be non-decreasing in it. Each
    bucket is seeded with one extra row that aggregates the key's earlier buckets; its null sort key orders it first.
    """
    bucketed = df.withColumns(
        {"_slice": bucket_expr, "_position": sort_key, **get_aggregation_inputs(aggs)}
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_position")
    running_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -1 if strict else Window.currentRow
    )
    return (
        bucketed.unionByName(
            _fold_slices(bucketed, keys, preceding_buckets, aggs),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(running_window)
                for name, agg in aggs.items()
            }
        )
        .filter(F.isnotnull("_position"))
        .drop("_slice", "_position")
    )


def with_next_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_expr: Column
) -> DataFrame:
    """Add ``next``, a struct of the ``order`` columns from the key's next row, or null for its last row.

    Rows of a key that tie on ``order`` must be exact duplicates, and ``bucket_expr`` must be non-decreasing in it.
    """
    next_row = F.lead(F.struct(*order))
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    bucketed = df.withColumn("_slice", bucket_expr).withColumns(
        {
            "next": next_row.over(bucket_window),
            "_opens_slice": F.row_number().over(bucket_window) == 1,
        }
    )
    is_last_in_bucket = F.col("next").isNull()
    boundary_rows = (
        bucketed.filter(F.col("_opens_slice") | is_last_in_bucket)
        .withColumn(
            "_across",
            next_row.over(Window.partitionBy(*keys).orderBy(*order, is_last_in_bucket)),
        )
        .filter(is_last_in_bucket)
        .select(*df.columns, F.col("_across").alias("next"))
    )
    return (
        bucketed.filter(~is_last_in_bucket)
        .select(*df.columns, "next")
        .unionByName(boundary_rows)
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    duration: timedelta,
    *,
    has_bursts: bool = False,
    **counts: Column,
) -> DataFrame:
    """Add per-key sums of integer values over the trailing window ``(ts_col - duration, ts_col]``.

    Rows near the end of a bucket are replicated into the next, so buckets can be processed independently. Each sum is
    the difference of two cumulative frames, because Spark recomputes a sliding frame for every row. These buckets must
    be wider than ``duration``, so ``has_bursts`` selects a more expensive plan that supports any bucket width.
    """
    if has_bursts:
        return _aggregate_across_buckets(
            materialize(df), keys, ts_col, duration, counts
        )
    bucket_width = 10 * duration
    row_bucket = floor_to(ts_col, bucket_width)
    expiry_bucket = floor_to(shift(ts_col, duration), bucket_width)
    bucketed = df.withColumn("_position", F.unix_micros(ts_col)).withColumn(
        "_slice",
        F.explode(
            F.when(row_bucket == expiry_bucket, F.array(row_bucket)).otherwise(
                F.array(row_bucket, expiry_bucket)
            )
        ),
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_position")
    running_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -micros(duration)
    )
    sums = {
        name: F.sum(count).over(running_window)
        - F.coalesce(F.sum(count).over(expired_window), F.lit(0))
        for name, count in counts.items()
    }
    return (
        bucketed.withColumns(sums)
        .filter(F.col("_slice") == row_bucket)
        .drop("_slice", "_position")
    )


def with_range_aggregates(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    duration: timedelta,
    **aggs: Aggregation,
) -> DataFrame:
    """Add aggregates to each probe over its key's points from the probe timestamp to ``duration`` later, inclusive.

    Equivalent to aggregating a range join, without generating the pairs. A negative duration looks back, and probes
    must be distinct rows. The duration is a whole number of buckets, so a range covers part of the probe's bucket,
    some full buckets, and the complementary part of the farthest bucket. The two partial buckets use running
    aggregates, one forward and one backward. Nothing is subtracted, which supports minima and prevents one very large
    value from causing precision loss in nearby sums.
    """
    bucket_width, remainder = divmod(micros(abs(duration)), _BUCKETS_PER_RANGE)
    if remainder or not bucket_width:
        raise ValueError(
            "the reach must be a whole number of milliseconds other than 0"
        )
    position = F.unix_micros(ts_col) * (1 if duration < timedelta(0) else -1)
    offset = F.pmod(position, F.lit(bucket_width))
    bucket_cols = {"_slice": position - offset, "_offset": offset}
    timeline = points.withColumns(
        {**bucket_cols, **get_aggregation_inputs(aggs)}
    ).select(*keys, *bucket_cols, *aggs)
    timeline = timeline.unionByName(
        probes.withColumns(bucket_cols), allowMissingColumns=True
    )

    is_probe = F.isnotnull(ts_col)
    range_micros = _BUCKETS_PER_RANGE * bucket_width
    full_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(bucket_width - range_micros, -bucket_width)
    )
    # Sort the aggregate of the full buckets first so that it seeds the forward running aggregate.
    seed_rows = _fold_slices(timeline, keys, full_buckets_window, aggs).withColumns(
        {"_direction": F.lit(1), "_offset": F.lit(-1)}
    )
    segments = (
        timeline.withColumn("_direction", F.explode(F.lit([1, -1])))
        .withColumn(
            "_slice",
            F.col("_slice")
            - F.when(is_probe & (F.col("_direction") < 0), range_micros).otherwise(0),
        )
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumnRenamed("_slice", "_part")
    )
    segment_keys = [*keys, "_part", "_direction"]
    sort_key = F.timestamp_micros(F.col("_direction") * F.col("_offset"))
    if _build_skew_predicate(timeline, [*keys, "_slice"]) is None:
        running_window = Window.partitionBy(*segment_keys).orderBy(sort_key)
        aggregated = segments.withColumns(
            {
                name: agg.aggregate(name).over(running_window)
                for name, agg in aggs.items()
            }
        )
    else:
        segments = materialize(segments)
        running_aggs = {
            name: Aggregation(F.col(name), agg.aggregate) for name, agg in aggs.items()
        }
        aggregated = with_running_aggregates(
            segments,
            segment_keys,
            sort_key,
            compute_time_bucket(segments, segment_keys, sort_key),
            **running_aggs,
        )
    final_aggs = (agg.aggregate(name).alias(name) for name, agg in aggs.items())
    return aggregated.filter(is_probe).groupBy(*probes.columns).agg(*final_aggs)


def _build_bucket_levels(
    df: DataFrame, keys: Sequence[str], ts_col: Column | str
) -> list[Column]:
    """Return bucket expressions from coarsest to finest, each subdividing the previous level's hot buckets."""
    levels = [floor_to(ts_col, BUCKET_WIDTHS[0])]
    for bucket_width in BUCKET_WIDTHS[1:]:
        is_hot = _build_skew_predicate(df, [*keys, levels[-1]])
        if is_hot is None:
            break
        levels.append(
            F.when(is_hot, floor_to(ts_col, bucket_width)).otherwise(levels[-1])
        )
    return levels


def _build_skew_predicate(df: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a predicate matching rows in groups too large for one task, or ``None`` if there are no such groups."""
    key_hash = F.xxhash64(*keys)
    hot_hashes = [
        hash_value
        for (hash_value,) in find_hot_keys(
            df, [key_hash], HOT_BUCKET_SHARE, CROWDED_ROWS
        )
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _aggregate_across_buckets(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    duration: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute trailing sums as running totals, adding each row's counts and subtracting them ``duration`` later."""
    is_addition = F.col("_sign") > 0
    deltas = df.withColumn("_sign", F.explode(F.lit([1, -1])))
    delta_ts = F.when(is_addition, F.col(ts_col)).otherwise(shift(ts_col, duration))
    sums = {name: total(F.col("_sign") * count) for name, count in counts.items()}
    return (
        with_running_aggregates(
            deltas, keys, delta_ts, compute_time_bucket(deltas, keys, delta_ts), **sums
        )
        .filter(is_addition)
        .drop("_sign")
    )


def _fold_slices(
    df: DataFrame,
    keys: Sequence[str],
    window: WindowSpec,
    aggs: Mapping[str, Aggregation],
) -> DataFrame:
    """Aggregate over a window of other buckets for each key and bucket, dropping rows whose aggregates are all null."""
    agg_exprs = (
        agg.aggregate(agg.aggregate(name)).over(window).alias(name)
        for name, agg in aggs.items()
    )
    return (
        df.groupBy(*keys, "_slice")
        .agg(*agg_exprs)
        .filter(any_of(map(F.isnotnull, aggs)))
    )
