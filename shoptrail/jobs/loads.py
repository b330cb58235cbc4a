"""Batch jobs that write tables or files, then read back and return the results."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, HOUR, floor_to
from shoptrail.operators.enrich import enrich, enrich_timestamped
from shoptrail.operators.metrics import VIEW_FIELDS, build_metric_views, union_views
from shoptrail.plans.scratch import materialize, new_scratch_path, temporary_folder
from shoptrail.sinks.batches import open_event_batch_table
from shoptrail.sinks.event_tables import EventStore, quarantine_invalid_events
from shoptrail.sinks.landing import export_landing, read_export
from shoptrail.sinks.metric_tables import (
    backfill,
    publish_dashboard,
    rebuild_kpi_table,
    refresh_kpi_table,
)
from shoptrail.sinks.price_history import PriceHistory
from shoptrail.sinks.retention import RetainedEvents
from shoptrail.sources.landing import read_events
from shoptrail.sources.tables import (
    read_partitioned_shop_events,
    event_vocabulary,
    landing_lines,
    shop_events,
)


def landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event history as daily JSON-lines files that the streaming job can replay."""
    landing_dir = new_scratch_path(spark, "landing")
    export_landing(shop_events(spark, data_dir), landing_dir)
    return read_export(spark, landing_dir)


def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metric views from landing files in one run, with exact counts and all late events."""
    with temporary_folder(spark, "landing") as temp_dir:
        landing_lines(spark, data_dir).select("raw_line").write.text(
            f"{temp_dir}/files"
        )
        tables = backfill(
            read_events(spark, f"{temp_dir}/files", fields=VIEW_FIELDS),
            new_scratch_path(spark, "metrics"),
        )
    return union_views(
        {name: table.read().drop("event_date") for name, table in tables.items()}
    )


def landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing lines into a copy of the event history, and return the newly inserted events."""
    store = EventStore(spark, new_scratch_path(spark, "events"))
    store.seed(shop_events(spark, data_dir))
    return store.read(store.merge(landing_lines(spark, data_dir)))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into clean and quarantine tables, and return the invalid events with rejection reasons."""
    events = shop_events(spark, data_dir)
    vocabulary = event_vocabulary(spark, data_dir)
    _, rejected_events = quarantine_invalid_events(
        events, vocabulary, new_scratch_path(spark, "checked")
    )
    return rejected_events


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metric views by date as Parquet, CSV and JSON, and return the top-pages view from each format."""
    views = build_metric_views(
        enrich_timestamped(shop_events(spark, data_dir)), exact=True
    )
    tables = publish_dashboard(views, new_scratch_path(spark, "dashboard"))["top_pages"]
    exported_views = (
        table.read().select(
            F.lit(file_format).alias("file_format"),
            "event_date",
            *views["top_pages"].columns,
        )
        for file_format, table in tables.items()
    )
    return reduce(DataFrame.unionByName, exported_views)


def kpis_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table without the latest arrival day, then incrementally refresh it with that day's events."""
    stored_events = read_partitioned_shop_events(spark, data_dir)
    path = new_scratch_path(spark, "kpis")
    is_new = F.col("landed_at") >= _get_latest_arrival_day(stored_events)
    rebuild_kpi_table(enrich_timestamped(stored_events.filter(~is_new)), path)
    return (
        refresh_kpi_table(
            stored_events, enrich_timestamped(stored_events.filter(is_new)), path
        )
        .read()
        .drop("event_date")
    )


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history to a store, erase the ids of users inactive for over seven days, and return its events."""
    store = RetainedEvents(spark, new_scratch_path(spark, "events"))
    store.catch_up(shop_events(spark, data_dir))
    store.erase_inactive_users()
    return store.read()


def event_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly loads of the history, compact the closed date partitions, and return per-partition statistics."""
    events = shop_events(spark, data_dir)
    store = open_event_batch_table(spark, new_scratch_path(spark, "events"))
    first_open_day = _get_latest_arrival_day(events).date().isoformat()
    arrival_hour = F.floor(F.unix_seconds("landed_at") / HOUR.total_seconds())
    store.load(
        enrich(events), arrival_hour - events.select(F.min(arrival_hour)).scalar()
    )
    stats_before = materialize(
        store.sizes().select(
            F.col("event_date").alias("day"), F.col("files").alias("files_before")
        )
    )
    store.compact(first_open_day)
    stats_after = store.sizes().toDF("day_after", "files_after", "bytes_after")
    event_date = F.col("event_date")
    return (
        store.read()
        .groupBy(
            event_date,
            (event_date.isNull() | (event_date < first_open_day)).alias("finished"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_id").alias("event_ids"),
        )
        .join(stats_before, event_date.eqNullSafe(F.col("day")))
        .join(stats_after, event_date.eqNullSafe(F.col("day_after")))
        .drop("day", "day_after")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity intervals, then merge in the latest arrival day's events."""
    stored_events = read_partitioned_shop_events(spark, data_dir)
    history = PriceHistory(spark, new_scratch_path(spark, "prices"))
    is_new = F.col("landed_at") >= _get_latest_arrival_day(stored_events)
    history.merge(
        stored_events.filter(~is_new), enrich_timestamped(stored_events.filter(~is_new))
    )
    history.merge(stored_events, enrich_timestamped(stored_events.filter(is_new)))
    return history.read()


def _get_latest_arrival_day(raw_events: DataFrame) -> datetime:
    """Return the start of the latest UTC day on which events landed, or the epoch if there are none."""
    epoch_seconds = raw_events.agg(
        F.unix_seconds(floor_to(F.max("landed_at"), DAY))
    ).first()[0]
    return datetime.fromtimestamp(epoch_seconds or 0, UTC)
