"""Streaming job that reads a landing directory and updates the KPI, page and conversion views."""

from collections.abc import Callable
from contextlib import nullcontext
from datetime import timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.enrich import enrich_timestamped
from shoptrail.operators.lateness import drop_future_events
from shoptrail.operators.metrics import (
    LATENESS,
    VIEW_FIELDS,
    build_metric_views,
    apply_watermark,
)
from shoptrail.schema import EVENT_SCHEMA
from shoptrail.sinks.table import PartitionedTable
from shoptrail.sources.landing import read_event_stream
from shoptrail.streaming.output import (
    TRIGGER_INTERVAL,
    Output,
    using_large_state_settings,
    start_queries,
    supervise_queries,
)

FILES_PER_BATCH = 1
CONSOLE_ROWS = 20
_CONSOLE_LOCK = Lock()


def start_view_queries(
    raw_events: DataFrame,
    output: Output,
    sink: str = "console",
    *,
    lateness: timedelta = LATENESS,
    exact: bool = False,
) -> list[StreamingQuery]:
    """Start one query per view on any raw event stream, with a separate checkpoint per view and sink.

    The ``console`` sink prints the latest rows of each view after every micro-batch, including open windows and late
    events, and writes the full result to ``console/<view>`` under the output directory. The ``parquet`` sink appends a
    window to the ``<view>`` directory once the watermark (maximum event time minus ``lateness``) passes its end, and
    then drops late events for that window. Exact distinct counts (``exact``) require the ``parquet`` sink.
    """
    if sink not in SINKS:
        raise ValueError(f"sink must be one of {', '.join(SINKS)}, not {sink!r}")
    if exact and sink != "parquet":
        raise ValueError("exact counts need the parquet sink")
    views = build_metric_views(
        apply_watermark(enrich_timestamped(raw_events), lateness), exact=exact
    )
    sink_output = Output(
        _get_result_dir(output.path, sink),
        f"{output.checkpoint}/{sink}",
        output.cadence,
    )
    start_sink = partial(Output.append, chained=True) if exact else SINKS[sink]
    with (
        using_large_state_settings(raw_events.sparkSession) if exact else nullcontext()
    ):
        return start_queries(
            partial(start_sink, sink_output.child(name), view)
            for name, view in views.items()
        )


def start_live_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    sink: str = "console",
    *,
    files_per_batch: int | None = FILES_PER_BATCH,
    cadence: timedelta | None = TRIGGER_INTERVAL,
    lateness: timedelta = LATENESS,
    max_lead: timedelta | None = None,
    exact: bool = False,
    ingested: bool = False,
) -> list[StreamingQuery]:
    """Call :func:`start_view_queries` on a JSON Lines directory, or on the ingest job's event table if ``ingested``.

    If ``max_lead`` is set, events timestamped more than ``max_lead`` after their file's arrival are dropped and do not
    advance the watermark.
    """
    source_events = read_event_stream(
        spark, input_dir, files_per_batch, fields=VIEW_FIELDS, ingested=ingested
    )
    raw_events = drop_future_events(source_events, max_lead)
    return start_view_queries(
        raw_events,
        Output(output_dir, checkpoint_dir, cadence),
        sink,
        lateness=lateness,
        exact=exact,
    )


def run_live_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    sink: str = "console",
    **settings,
) -> None:
    """Run :func:`start_live_metrics` until one query terminates or fails, then stop the other two.

    With ``cadence=None``, all three queries process the available files before stopping.
    """
    queries = start_live_metrics(
        spark, input_dir, output_dir, checkpoint_dir, sink, **settings
    )
    supervise_queries(
        queries, until_all_end=settings.get("cadence", TRIGGER_INTERVAL) is None
    )


def read_live_metrics(
    spark: SparkSession, output_dir: str, sink: str = "console"
) -> dict[str, DataFrame]:
    """Read the metrics the streaming job has written so far, keyed by view name."""
    empty_views = build_metric_views(
        enrich_timestamped(spark.createDataFrame([], EVENT_SCHEMA))
    )
    return {
        name: spark.read.schema(view.schema)
        .parquet(f"{_get_result_dir(output_dir, sink)}/{name}")
        .select(*view.columns)
        for name, view in empty_views.items()
    }


def _get_result_dir(output_dir: str, sink: str) -> str:
    return output_dir if sink == "parquet" else f"{output_dir}/{sink}"


def _start_console_sink(output: Output, view: DataFrame) -> StreamingQuery:
    """Start a query that writes the full view after each micro-batch and prints its latest rows.

    Spark's built-in console sink would collect all rows to the driver.
    """
    snapshot = view.withColumn("snapshot", F.lit("latest"))
    table = PartitionedTable(
        view.sparkSession, output.path, snapshot.schema, ["snapshot"]
    )
    view_name = output.path.rpartition("/")[2]
    sort_order = [
        F.desc(name) for name in ("window_start", "page_views") if name in view.columns
    ]

    def write_and_show_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(batch_df)
        with _CONSOLE_LOCK:
            print(f"{view_name}, batch {batch_id}")
            table.read().select(*view.columns).orderBy(*sort_order).show(
                CONSOLE_ROWS, truncate=False
            )

    return output.each_batch(snapshot, write_and_show_batch, "complete")


SINKS: dict[str, Callable[[Output, DataFrame], StreamingQuery]] = {
    "console": _start_console_sink,
    "parquet": Output.append,
}
