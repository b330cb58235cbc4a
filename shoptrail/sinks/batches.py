"""Tables partitioned by batch ID, with compaction to limit the number of small files."""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoptrail.schema import STORED_EVENT_SCHEMA
from shoptrail.session import overriding
from shoptrail.sinks.table import UNSORTED_WRITE_SETTINGS, PartitionedTable

TARGET_FILE_BYTES = 128 << 20
# Inputs merged at each of the two compaction levels. With ten-second batches, the second level spans about a day.
FAN_IN = 96
# Each date adds a union branch to the query plan, so a long history is compacted in several jobs.
DATES_PER_SWAP = 32
# Streaming jobs compact on separate threads and must not mistake each other's overrides for the session's settings.
_MERGE_LOCK = Lock()
# Spark's directory name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CombineFn = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A Parquet table partitioned as ``[<date column>=<day>/]batch_id=<number>``, with exactly-once batch appends.

    A compacted partition has ID ``-n`` if its last batch is ``n - 1``. Each date is compacted in a single swap of the
    underlying :class:`PartitionedTable`, so :meth:`read` returns every row exactly once even after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by_date: str | None = None,
    ) -> None:
        self._spark = spark
        self._by_date = by_date
        self._folders = [*filter(None, [by_date]), "batch_id"]
        table_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._table = PartitionedTable(spark, path, table_schema, self._folders)
        self._last_added: int | None = None

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read().drop("batch_id")

    def sizes(self) -> DataFrame:
        """Return the number of data ``files`` and their total ``bytes`` per date."""
        date = F.nullif(
            F.regexp_extract("partition", "=([^/]*)/", 1), F.lit(_NULL_DATE_PARTITION)
        ).alias(self._by_date)
        return (
            self._table.sizes()
            .groupBy(date)
            .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Idempotent, even after the batch has been compacted."""
        is_new = self._last_added is not None and batch_id > self._last_added
        covering_partitions = (
            []
            if is_new
            else [
                name
                for name in self._table.partitions()
                if _parse_batch_id(name) < -batch_id
            ]
        )
        already_compacted = {
            f"{name.rpartition('=')[0]}={batch_id}" for name in covering_partitions
        }
        self._table.add_partitions(
            self._arranged(df, F.lit(batch_id)), unless=already_compacted
        )
        self._last_added = batch_id

    def load(self, df: DataFrame, batch_id: Column) -> None:
        """Bulk load a new table, assigning each row to the batch given by the ``batch_id`` expression."""
        self._table.add_partitions(self._arranged(df, batch_id))

    def merge_batches(
        self, end_batch_id: int, combine: CombineFn | None = None
    ) -> None:
        """If ``end_batch_id`` is a multiple of :data:`FAN_IN` or its square, compact that many preceding batches.

        When called for every batch, this rewrites each row twice regardless of history length. For tables without a
        date partition, ``combine`` can aggregate the rows into a smaller, equivalent set.
        """
        if end_batch_id <= 0 or end_batch_id % FAN_IN:
            return
        start_batch_id = end_batch_id - (
            FAN_IN if end_batch_id % FAN_IN**2 else FAN_IN**2
        )
        if partitions := [
            name
            for name in self._table.partitions()
            if start_batch_id <= _parse_last_batch_id(name) < end_batch_id
        ]:
            self._merge(
                self._table.sizes(partitions).collect(), TARGET_FILE_BYTES, combine
            )

    def compact(self, before: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact null dates and dates earlier than ``before`` (``yyyy-MM-dd``) into files of about ``target_bytes``.

        A date is skipped once its files average at least half that size, allowing for one extra file. Small files
        shrink considerably when merged, so a date may need a second pass to reach this threshold.
        """
        while True:
            self._table.finish_interrupted_swaps()
            partition_stats = self._table.sizes().collect()
            file_counts, total_bytes = _sum_by_date(
                partition_stats, "files"
            ), _sum_by_date(partition_stats, "bytes")
            eligible_dates = (
                date
                for date in file_counts
                if date == _NULL_DATE_PARTITION or date < before
            )
            dates_to_compact = {
                date
                for date in eligible_dates
                if file_counts[date] > 1 + 2 * total_bytes[date] / target_bytes
            }
            if not dates_to_compact:
                return
            self._merge(
                [
                    row
                    for row in partition_stats
                    if _parse_partition_date(row.partition) in dates_to_compact
                ],
                target_bytes,
            )

    def _arranged(self, df: DataFrame, batch_id: Column) -> DataFrame:
        batch_df = df.withColumn("batch_id", batch_id.cast("long"))
        return batch_df.hint("rebalance", *self._folders) if self._by_date else batch_df

    def _merge(
        self,
        partition_stats: Sequence[Row],
        target_bytes: int,
        combine: CombineFn | None = None,
    ) -> None:
        """Compact the partitions into one per date, with one task per output file. Shuffles only with ``combine``."""
        file_counts = {
            date: max(1, size // target_bytes)
            for date, size in _sum_by_date(partition_stats, "bytes").items()
        }
        partitions_by_date = defaultdict(list)
        for row in partition_stats:
            partitions_by_date[_parse_partition_date(row.partition)].append(
                row.partition
            )
        settings = {
            **UNSORTED_WRITE_SETTINGS,
            # Bin-pack whole files up to the target by size alone, regardless of the number of cores.
            "spark.sql.files.maxPartitionBytes": str(target_bytes),
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
            # Spark would otherwise run a union of single-partition inputs as one task.
            "spark.sql.unionOutputPartitioning": "false",
        }
        with _MERGE_LOCK, overriding(self._spark, settings):
            for offset in range(0, len(file_counts), DATES_PER_SWAP):
                dates = sorted(file_counts)[offset : offset + DATES_PER_SWAP]
                compacted_df = reduce(
                    DataFrame.union,
                    (
                        self._merged(
                            partitions_by_date[date], file_counts[date], combine
                        )
                        for date in dates
                    ),
                )
                self._table.replace_partitions(
                    compacted_df,
                    superseded=[
                        name for date in dates for name in partitions_by_date[date]
                    ],
                )

    def _merged(
        self, partitions: Sequence[str], num_files: int, combine: CombineFn | None
    ) -> DataFrame:
        """Return one date's rows in at most ``num_files`` Spark partitions, tagged with the compacted batch ID."""
        df = self._table.read(partitions).drop("batch_id")
        df = (
            combine(df).repartition(num_files, *df.columns)
            if combine
            else df.coalesce(num_files)
        )
        return df.withColumn(
            "batch_id",
            F.lit(-max(map(_parse_last_batch_id, partitions)) - 1).cast("long"),
        )


def open_event_batch_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a table of raw events partitioned by ``event_date``, such as the ingest job's output."""
    schema = StructType([*STORED_EVENT_SCHEMA, StructField("event_date", StringType())])
    return BatchTable(spark, path, schema, "event_date")


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _parse_last_batch_id(folder: str) -> int:
    return max(_parse_batch_id(folder), -_parse_batch_id(folder) - 1)


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("/")[0].partition("=")[2]


def _sum_by_date(partition_stats: Sequence[Row], metric: str) -> Counter[str]:
    totals = Counter()
    for row in partition_stats:
        totals[_parse_partition_date(row.partition)] += row[metric]
    return totals
