"""Streaming jobs for event ingestion, data quality monitoring and late event capture."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import floor_to, shift, utc_date_text
from shoptrail.operators.enrich import DERIVED_COLUMNS, enrich_timestamped
from shoptrail.operators.intake import STORED, classify_lines
from shoptrail.operators.metrics import KPI_WINDOW, LATENESS
from shoptrail.operators.quality import count_hourly_errors
from shoptrail.schema import EVENT_FIELDS
from shoptrail.session import run_concurrently
from shoptrail.sinks.batches import BatchTable
from shoptrail.storage import Folder
from shoptrail.streaming.output import UNCOMPACTED_BATCHES, Output


def start_ingest(
    lines: DataFrame, output: Output, fresh_batches: int = UNCOMPACTED_BATCHES
) -> StreamingQuery:
    """Parse each raw line once and route it to one of two tables under the output directory.

    ``events`` stores valid events, enriched and partitioned by ``event_date``, for downstream jobs.
    ``quarantine`` stores rejected lines unchanged, with their ``outcome``. Batches older than ``fresh_batches`` are
    compacted into large files, so downstream streams must not lag by more than that many batches.
    """
    is_valid = F.col("outcome") == STORED

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter(is_valid).select(*EVENT_FIELDS, "landed_at", *DERIVED_COLUMNS)

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.filter(~is_valid).select(*lines.columns, "outcome")

    # Valid rows no longer need their raw text, and nulling it halves the size of the cached batch.
    classified_df = classify_lines(lines).withColumn(
        "raw_line", F.when(~is_valid, F.col("raw_line"))
    )
    spark = lines.sparkSession
    tables = {
        select_valid: BatchTable(
            spark,
            output.child("events").path,
            select_valid(classified_df).schema,
            "event_date",
        ),
        select_rejected: BatchTable(
            spark,
            output.child("quarantine").path,
            select_rejected(classified_df).schema,
        ),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                spark,
                [
                    partial(table.append, selector(batch_df), batch_id)
                    for selector, table in tables.items()
                ],
            )
        finally:
            batch_df.unpersist()
        for table in tables.values():
            table.merge_batches(batch_id - fresh_batches)

    return output.each_batch(classified_df, write_batch)


def start_quality_monitor(
    raw_events: DataFrame, output: Output, vocabulary: DataFrame
) -> StreamingQuery:
    """Upsert event and error counts by arrival hour and device type."""
    error_counts_df = count_hourly_errors(raw_events, vocabulary).withColumn(
        "landed_date", utc_date_text("landed_hour")
    )
    return output.upsert(error_counts_df, ["landed_hour", "device_type"], "landed_date")


def start_late_events(
    raw_events: DataFrame,
    output: Output,
    width: timedelta = KPI_WINDOW,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append the late events that an append-mode view drops from closed windows, with the watermark at arrival.

    Spark does not expose the rows it drops, so this job tracks the same watermark independently.
    """
    tracker = _MaxEventTimeTracker(
        Folder(raw_events.sparkSession, f"{output.checkpoint}/newest-event-millis")
    )

    def filter_late_events(df: DataFrame, max_event_millis: int | None) -> DataFrame:
        window_end = shift(floor_to("event_ts", width), width).alias("window_end")
        watermark = shift(
            F.timestamp_millis(F.lit(max_event_millis).cast("long")), -lateness
        ).alias("watermark")
        annotated_df = df.select(
            "event_id",
            "user_id",
            "event_type",
            "landed_at",
            "event_ts",
            window_end,
            watermark,
        )
        # While the watermark is null, a plain comparison would be optimised away along with the scan.
        return annotated_df.filter(
            F.greatest("window_end", "watermark").eqNullSafe(F.col("watermark"))
        )

    events_df = enrich_timestamped(raw_events)
    table = BatchTable(
        events_df.sparkSession, output.path, filter_late_events(events_df, None).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_millis = tracker.after(batch_id - 1)
        observation = Observation()
        max_millis = F.greatest(
            F.max(F.unix_millis("event_ts")), F.lit(previous_max_millis).cast("long")
        )
        table.append(
            filter_late_events(
                batch_df.observe(observation, max_millis.alias("millis")),
                previous_max_millis,
            ),
            batch_id,
        )
        tracker.note(batch_id, observation.get.get("millis", previous_max_millis))
        table.merge_batches(batch_id - UNCOMPACTED_BATCHES)

    return output.each_batch(events_df, write_batch)


class _MaxEventTimeTracker:
    """Tracks the maximum event time as of each batch, persisted in marker directory names to survive restarts."""

    def __init__(self, markers: Folder) -> None:
        self._markers = markers
        self._own_batches: set[int] = set()

    def after(self, batch_id: int) -> int | None:
        return max(map(int, self._markers.names(str(batch_id))), default=None)

    def note(self, batch_id: int, epoch_millis: int | None) -> None:
        if epoch_millis is None:
            return
        if not self._markers.exists(str(batch_id)):
            self._own_batches.add(batch_id)
        self._markers.make(f"{batch_id}/{epoch_millis}")
        # Only the current batch can be retried, and a retry needs only the previous batch's marker.
        if batch_id - 2 in self._own_batches:
            self._own_batches.remove(batch_id - 2)
            self._markers.discard(str(batch_id - 2))
