"""Replay historical data as micro-batches to backfill or test a streaming job."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from math import isqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import utc_date
from shoptrail.plans.scratch import new_scratch_path, temporary_folder
from shoptrail.session import overriding
from shoptrail.storage import Folder
from shoptrail.streaming.output import Output, stop_all

ROWS_PER_STATE_PARTITION = 5_000
# At this many state partitions, per-partition metrics make up about half of what a task reports.
CHEAP_STATE_PARTITIONS = 64
# Only chained stateful operators need a no-data batch after each input batch to catch up with the watermark.
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

StartedQueries = StreamingQuery | Sequence[StreamingQuery]


def batch_by_landing_day() -> Column:
    """Return a ``delivery`` column that batches rows by UTC arrival date, so late events are still late on replay."""
    return F.unix_date(utc_date("landed_at")).alias("delivery")


def batch_by_timestamp(
    rows: DataFrame, timestamp_col: Column, deliveries: int = 3
) -> Column:
    """Return a ``delivery`` column that batches rows by quantiles of their distinct epoch seconds, nulls first."""
    epoch_seconds = F.unix_seconds(timestamp_col)
    quantiles = [index / deliveries for index in range(1, deliveries)]
    boundaries = (
        rows.select(epoch_seconds.alias("second"))
        .distinct()
        .agg(F.percentile_approx("second", quantiles))
        .first()[0]
    )
    above_boundary_flags = (
        F.coalesce(epoch_seconds > boundary, F.lit(False)).cast("int")
        for boundary in boundaries or ()
    )
    return sum(above_boundary_flags, F.lit(0)).alias("delivery")


class Replay:
    """Stages rows as files, which :meth:`run` moves into the source directory one ``delivery`` partition at a time.

    Each partition is written in parallel and published with one directory rename, so it forms exactly one micro-batch
    regardless of file count. It is processed with the watermark from all earlier batches. ``output`` provides new
    output and checkpoint paths. Set ``single_step`` for a job with one stateful operator to halve its batch count.
    """

    def __init__(
        self, rows: DataFrame, folder: str, file_format: str, single_step: bool
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.drop("delivery").schema
        self._file_format = file_format
        self._folder = Folder(self._spark, folder)
        self._folder.make("inbox")
        self.inbox = self._folder.path("inbox")
        results_dir = new_scratch_path(self._spark, "stream")
        self.output = Output(
            f"{results_dir}/output", f"{results_dir}/checkpoint", timedelta(0)
        )

        self._waiting, rows_per_batch = self._stage(rows)
        batch_settings = {_NO_DATA_BATCHES_KEY: str(not single_step).lower()}
        self._settings = {**batch_settings, **self._state_partitions(rows_per_batch)}
        if single_step:
            # A final empty batch flushes the windows closed by the last input batch.
            rows.drop("delivery").limit(0).write.save(
                self._folder.path("waiting/closing"), file_format
            )
            self._waiting.append("closing")

    @property
    def remaining(self) -> int:
        """The number of batches not yet replayed."""
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the source directory."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.load(self.inbox, self._file_format)

    def run(
        self, start_job: Callable[[], StartedQueries], deliveries: int | None = None
    ) -> None:
        """Start a job, replay the next ``deliveries`` batches (all by default) and stop it. Call again to resume."""
        with overriding(self._spark, self._settings), self.output.tuned(self._spark):
            started = start_job()
            queries = [started] if isinstance(started, StreamingQuery) else started
            try:
                _await_idle(queries)
                for batch_dir in self._waiting[:deliveries]:
                    self._folder.move(
                        f"waiting/{batch_dir}", f"inbox/{batch_dir.replace('=', '-')}"
                    )
                    self._waiting.remove(batch_dir)
                    _await_idle(queries)
            finally:
                stop_all(queries)

    def _stage(self, rows: DataFrame) -> tuple[list[str], int]:
        """Write one directory per batch and return the ordered directory names and the mean row count per batch."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy("delivery").save(
            self._folder.path("waiting"), self._file_format
        )
        batch_dirs = sorted(
            self._folder.names("waiting"),
            key=lambda name: int(name.removeprefix("delivery=")),
        )
        return batch_dirs, (
            observation.get["rows"] // len(batch_dirs) if batch_dirs else 0
        )

    def _state_partitions(self, rows_per_batch: int) -> dict[str, str]:
        """Choose the shuffle partition count. AQE cannot coalesce state partitions, and each writes files every batch.

        Each task also reports a metric per partition, so metric volume is quadratic in the partition count. Beyond one
        partition per core or :data:`CHEAP_STATE_PARTITIONS`, the count therefore grows only with the square root of
        the row count. The latter threshold applies even on large clusters, regardless of ``spark.default.parallelism``.
        """
        config_key = "spark.sql.shuffle.partitions"
        size_based_partitions = rows_per_batch // ROWS_PER_STATE_PARTITION + 1
        base_limit = min(
            self._spark.sparkContext.defaultParallelism, CHEAP_STATE_PARTITIONS
        )
        max_partitions = max(base_limit, isqrt(size_based_partitions))
        return {
            config_key: str(
                min(
                    size_based_partitions,
                    max_partitions,
                    int(self._spark.conf.get(config_key)),
                )
            )
        }


@contextmanager
def replaying(
    rows: DataFrame, file_format: str = "parquet", *, single_step: bool = False
) -> Iterator[Replay]:
    """Stage rows for replay in ``delivery`` order, and delete the staged files on exit."""
    with temporary_folder(rows.sparkSession, "replay") as folder:
        yield Replay(rows, folder, file_format, single_step)


def _await_idle(queries: Sequence[StreamingQuery]) -> None:
    # Wait twice: the first call may return based on a file listing that began before the new files were moved in.
    for query in (*queries, *queries):
        query.processAllAvailable()
