"""Sinks, checkpoints and query lifecycle management for streaming jobs."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.functions.times import SECOND, interval
from shoptrail.session import using_default_settings, overriding
from shoptrail.sinks.table import PartitionedTable
from shoptrail.storage import Folder

TRIGGER_INTERVAL = 10 * SECOND
# Recent batches stay uncompacted because downstream streams may be reading them: one day at the default trigger.
UNCOMPACTED_BATCHES = 8640
_POLL_SECONDS = 0.2
_JOB_ID = "_job"
# Allows chained stateful operators by filtering late rows with the previous batch's watermark, not the current one.
_MULTIPLE_STATEFUL_OPERATORS_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
# Without Hadoop's native libraries, the default manager spawns several processes per checkpoint file on a local disk.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Output:
    """A streaming job's output path, checkpoint location and trigger interval.

    Restarting with the same paths resumes the job. Reusing an output with a new checkpoint is rejected, because batch
    IDs would reset and new batches would be mistaken for retries. With ``cadence=None``, the job processes the
    available files and then stops.
    """

    path: str
    checkpoint: str
    cadence: timedelta | None = TRIGGER_INTERVAL

    def child(self, name: str) -> "Output":
        """Return an output that uses the ``name`` subdirectory of both the output and checkpoint paths."""
        return replace(
            self, path=f"{self.path}/{name}", checkpoint=f"{self.checkpoint}/{name}"
        )

    def append(self, df: DataFrame, *, chained: bool = False) -> StreamingQuery:
        """Append finalised rows to Parquet exactly once. Set ``chained`` for multiple stateful operators."""
        with self._starting(df.sparkSession, chained):
            return self._writer(df, "append").format("parquet").start(self.path)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partition_by: str
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a Parquet table, rewriting the partitions that each batch changes."""
        table = PartitionedTable(df.sparkSession, self.path, df.schema, [partition_by])
        return self.each_batch(
            df, lambda batch_df, _: table.upsert(batch_df, keys), "update"
        )

    def each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be retried after a failure."""
        with self._starting(df.sparkSession, chained=False):
            return self._writer(df, output_mode).foreachBatch(process_batch).start()

    def tuned(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context manager that applies session defaults suited to the checkpoint's file system."""
        return using_default_settings(
            spark,
            (
                _LOCAL_DISK_SETTINGS
                if Folder(spark, self.checkpoint).scheme == "file"
                else {}
            ),
        )

    @contextmanager
    def _starting(self, spark: SparkSession, chained: bool) -> Iterator[None]:
        self._bind_folders(spark)
        with self.tuned(spark), overriding(
            spark, {_MULTIPLE_STATEFUL_OPERATORS_KEY: str(chained).lower()}
        ):
            yield

    def _bind_folders(self, spark: SparkSession) -> None:
        """Tag the checkpoint and output with the same job ID, so the output cannot be used with another checkpoint."""
        checkpoint_markers, output_markers = (
            Folder(spark, f"{root}/{_JOB_ID}") for root in (self.checkpoint, self.path)
        )
        checkpoint_job_ids = checkpoint_markers.names()
        output_job_ids = output_markers.names()
        if output_job_ids and output_job_ids != checkpoint_job_ids:
            raise ValueError(
                f"{self.path} was written with another checkpoint; use that one or a new output folder"
            )
        job_id = checkpoint_job_ids[0] if checkpoint_job_ids else uuid4().hex
        checkpoint_markers.make(job_id)
        output_markers.make(job_id)

    def _writer(self, df: DataFrame, output_mode: str) -> DataStreamWriter:
        trigger = (
            {"availableNow": True}
            if self.cadence is None
            else {"processingTime": interval(self.cadence)}
        )
        writer = df.writeStream.queryName(self.path).outputMode(output_mode)
        return writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)


def using_large_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for starting jobs whose state grows with the number of events or users.

    State is stored on disk in RocksDB instead of on the heap. Session windows are merged before the shuffle, so a
    hot key sends a few partial sessions to its task instead of all its events.
    """
    return using_default_settings(spark, _LARGE_STATE_SETTINGS)


def start_queries(
    query_factories: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already running."""
    queries: list[StreamingQuery] = []
    with ExitStack() as stack:
        stack.callback(stop_all, queries)
        for start_query in query_factories:
            queries.append(start_query())
        stack.pop_all()
    return queries


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop every query, even if stopping one of them fails."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)


def supervise_queries(
    queries: Sequence[StreamingQuery], *, until_all_end: bool = False
) -> None:
    """Block until any query terminates (all of them with ``until_all_end``) or one fails, then stop them all.

    Other queries in the Spark session are neither awaited nor stopped.
    """
    should_stop = all if until_all_end else any
    try:
        # Poll in Python instead of blocking inside Spark, so a KeyboardInterrupt stops the queries gracefully.
        while not should_stop([_has_terminated(query) for query in queries]):
            time.sleep(_POLL_SECONDS)
    finally:
        stop_all(queries)


def _has_terminated(query: StreamingQuery) -> bool:
    """Return whether the query has terminated, raising its exception if it failed."""
    if query.isActive:
        return False
    query.awaitTermination()
    return True
