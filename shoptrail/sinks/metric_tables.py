"""Materialize metric views as tables partitioned by the UTC date of their windows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import floor_to, utc_date_text
from shoptrail.operators.enrich import enrich_timestamped, enrich_timestamped_on_days
from shoptrail.operators.metrics import (
    KPI_WINDOW,
    VIEW_INPUTS,
    kpis,
    build_metric_views,
)
from shoptrail.plans.scratch import materialize, temporary_folder
from shoptrail.session import run_concurrently
from shoptrail.sinks.formats import FILE_FORMATS
from shoptrail.sinks.table import PartitionedTable


def with_event_date(
    view: DataFrame, timestamp_column: str = "window_start"
) -> DataFrame:
    """Add the partition column ``event_date``."""
    return view.withColumn("event_date", utc_date_text(timestamp_column))


def open_daily_table(
    view: DataFrame, path: str, file_format: str = "parquet"
) -> PartitionedTable:
    """Open the table at ``path`` with the view's schema, partitioned by ``event_date``."""
    return PartitionedTable(
        view.sparkSession,
        path,
        with_event_date(view).schema,
        ["event_date"],
        file_format,
    )


def repartition_by_day(view: DataFrame) -> DataFrame:
    """Add ``event_date`` and rebalance on it, so a small day is written as one file and a large day by many tasks."""
    return with_event_date(view).hint("rebalance", "event_date")


def backfill(raw_events: DataFrame, output_dir: str) -> dict[str, PartitionedTable]:
    """Rebuild the three views with exact counts, overwriting any previous backfill in ``output_dir``.

    Events are parsed once and materialized as a narrow table shared by all views.
    """
    spark = raw_events.sparkSession
    with temporary_folder(spark, "backfill") as temp_dir:
        views = build_metric_views(
            materialize(enrich_timestamped(raw_events).select(*VIEW_INPUTS), temp_dir),
            exact=True,
        )
        tables = {
            name: open_daily_table(view, f"{output_dir}/{name}")
            for name, view in views.items()
        }
        run_concurrently(
            spark,
            (
                partial(tables[name].replace_all, repartition_by_day(view))
                for name, view in views.items()
            ),
        )
    return tables


def publish_dashboard(
    views: Mapping[str, DataFrame],
    output_dir: str,
    file_formats: Sequence[str] = FILE_FORMATS,
) -> dict[str, dict[str, PartitionedTable]]:
    """Write each view to ``<output_dir>/<format>/<view>`` and return the tables keyed by view and format.

    Only the date partitions present in a view are overwritten, so views of one day's events re-export just that day.
    """

    def publish_view(name: str, view: DataFrame) -> dict[str, PartitionedTable]:
        tables = {
            fmt: open_daily_table(view, f"{output_dir}/{fmt}/{name}", fmt)
            for fmt in file_formats
        }
        with temporary_folder(spark, "dashboard") as temp_dir:
            df = repartition_by_day(materialize(view, temp_dir))
            run_concurrently(
                spark,
                (partial(table.replace_partitions, df) for table in tables.values()),
            )
        return tables

    spark = next(iter(views.values())).sparkSession
    published_tables = run_concurrently(
        spark, (partial(publish_view, name, view) for name, view in views.items())
    )
    return dict(zip(views, published_tables, strict=True))


def rebuild_kpi_table(events: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the table with exact per-minute KPIs. Each row's ``merge_action`` is ``kept`` until it is refreshed."""
    kpi_df = kpis(events, exact=True).withColumn("merge_action", F.lit("kept"))
    table = open_daily_table(kpi_df, path)
    table.replace_all(repartition_by_day(kpi_df))
    return table


def refresh_kpi_table(
    raw_events: DataFrame, new_events: DataFrame, path: str
) -> PartitionedTable:
    """Recompute and upsert the minute windows affected by ``new_events``, which ``raw_events`` must include.

    A window is marked ``inserted`` if it contains only new events, otherwise ``updated``. This depends on the events
    rather than the table state, so the refresh is idempotent. If the events are partitioned by ``event_date``, only
    the affected partitions are read.
    """
    window_start = floor_to("event_ts", KPI_WINDOW)
    with temporary_folder(raw_events.sparkSession, "refresh") as temp_dir:
        affected_windows = materialize(
            new_events.groupBy(window_start.alias("window_start")).count(), temp_dir
        )
        affected_dates = [
            row.event_date
            for row in with_event_date(affected_windows)
            .select("event_date")
            .distinct()
            .collect()
        ]
        affected_events = enrich_timestamped_on_days(raw_events, affected_dates).join(
            affected_windows,
            window_start == affected_windows["window_start"],
            "left_semi",
        )
        merge_action = F.when(F.col("count") == F.col("events"), "inserted").otherwise(
            "updated"
        )
        kpi_df = (
            kpis(affected_events, exact=True)
            .join(affected_windows, "window_start")
            .withColumn("merge_action", merge_action)
            .drop("count")
        )
        table = open_daily_table(kpi_df, path)
        table.upsert(with_event_date(kpi_df), ["window_start"])
    return table
