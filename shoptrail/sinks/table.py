"""Hive-style partitioned tables with partition-level overwrites."""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.plans.scratch import materialize
from shoptrail.sinks.formats import get_read_options, get_write_options
from shoptrail.storage import Folder

# A task that writes to only a few partitions can keep a writer open for each, avoiding a sort and spill.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_STAGING = "_staging"
_READY = "_ready"
_SUPERSEDED = "_superseded"
_REPLACED = "_replaced"
_FILE_SINK_LOG = "_spark_metadata"


class PartitionedTable:
    """A table in Hive-style ``column=value`` directories, readable by any tool. Supports one writer at a time.

    New partitions are written to a hidden staging directory and then renamed into place. If a crash interrupts a swap,
    :meth:`read` treats it as committed and it is completed before the next write, so no data is lost even when a table
    is rebuilt from its own rows. Replaced partitions that this instance did not write are archived under
    ``_replaced``, hidden from readers, instead of being deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._file_format = file_format
        self._own_stages: set[str] = set()
        self._own_partitions: set[tuple[str, ...]] = set()
        if self._folder.exists(_FILE_SINK_LOG):
            raise ValueError(
                f"{path} belongs to a streaming file sink, whose log would hide other files from Spark"
            )
        self._folder.make()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current contents of the given partitions, or of the whole table by default."""

        def build_reader() -> DataFrameReader:
            reader = self._spark.read.format(self._file_format).schema(self._schema)
            return reader.options(**get_read_options(self._file_format))

        return self._load(build_reader, partitions, self._schema.names)

    def sizes(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return the number of data ``files`` and their total ``bytes`` per ``partition``, without opening any file."""
        files = self._load(
            lambda: self._spark.read.format("binaryFile"),
            partitions,
            ["path", "length"],
        )
        partition_pattern = "/".join(f"{column}=[^/]*" for column in self._partition_by)
        partition_name = F.regexp_extract("path", f"({partition_pattern})/[^/]*$", 1)
        return files.groupBy(partition_name.alias("partition")).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def partitions(self) -> list[str]:
        """Complete pending swaps and list all partition names. Intended for a writer about to replace partitions."""
        self.finish_interrupted_swaps()
        return self._partitions("")

    def leftovers(self) -> list[str]:
        """List hidden directories containing files from earlier runs. Only the table's owner may delete them."""
        return [
            self._folder.path(hidden_dir)
            for hidden_dir in (_REPLACED, _STAGING)
            if self._folder.names(hidden_dir)
        ]

    def add_partitions(self, df: DataFrame, unless: Collection[str] = ()) -> None:
        """Add the partitions present in ``df``, skipping any that already exist or are listed in ``unless``.

        A new parent directory is published with all its partitions in a single rename. Retrying an interrupted call
        completes it, and a stream reading the table never sees a row twice.
        """
        staging_dir, partitions = self._stage(df)
        for partition in (name for name in partitions if name not in unless):
            segments = partition.split("/")
            prefixes = (
                "/".join(segments[:depth]) for depth in range(1, len(segments) + 1)
            )
            if missing_dir := next(
                (prefix for prefix in prefixes if not self._folder.exists(prefix)), None
            ):
                self._folder.move(f"{staging_dir}/{missing_dir}", missing_dir)
        self._clear(staging_dir)

    def replace_partitions(
        self, df: DataFrame, superseded: Collection[str] = ()
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their names.

        The ``superseded`` partitions, whose rows ``df`` replaces, are removed in the same swap.
        """
        self.finish_interrupted_swaps()
        staging_dir, partitions = self._stage(df)
        if partitions_to_remove := set(superseded).difference(partitions):
            self._folder.write(
                f"{staging_dir}/{_SUPERSEDED}",
                "\n".join(sorted(partitions_to_remove)).encode(),
            )
        self._folder.make(f"{staging_dir}/{_READY}")
        self.finish_interrupted_swaps()
        self._clear(staging_dir)
        return partitions

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        written_partitions = self.replace_partitions(df)
        for partition in set(self._partitions("")).difference(written_partitions):
            self._retire(partition)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes`` on ``keys``, rewriting only the affected partitions.

        Each key must always map to the same non-null partition. The operation is idempotent.
        """
        (partition_column,) = self._partition_by
        self.finish_interrupted_swaps()
        # Materialize the changes: they are read three times, and a streaming micro-batch must be computed only once.
        temp_dir = f"{_STAGING}/{uuid4().hex}"
        changes = materialize(changes, self._folder.path(temp_dir))
        partition_values = [
            row[partition_column]
            for row in changes.select(partition_column).distinct().collect()
        ]
        if partition_values:
            stored_df = self.read().filter(
                F.col(partition_column).isin(partition_values)
            )
            unchanged_df = stored_df.join(
                changes,
                [stored_df[key].eqNullSafe(changes[key]) for key in keys],
                "left_anti",
            )
            self.replace_partitions(
                unchanged_df.unionByName(changes).hint("rebalance", partition_column)
            )
        self._folder.discard(temp_dir)

    def finish_interrupted_swaps(self) -> None:
        """Complete pending swaps by moving all fully staged partitions into place."""
        for staging_dir, partitions, superseded in self._pending_swaps():
            for partition in superseded:
                self._retire(partition)
            for partition in partitions:
                self._retire(partition)
                self._folder.move(f"{staging_dir}/{partition}", partition)
            self._clear(staging_dir)

    def _load(
        self,
        build_reader: Callable[[], DataFrameReader],
        partitions: Sequence[str] | None,
        columns: Sequence[str],
    ) -> DataFrame:
        swaps = list(self._pending_swaps()) if partitions is None else []
        if partitions is None and not swaps:
            return build_reader().load(self._folder.root).select(*columns)
        stale_partitions = {
            name for _, staged, superseded in swaps for name in (*staged, *superseded)
        }
        partitions_by_dir = {
            "": partitions or sorted(set(self._partitions("")) - stale_partitions)
        }
        partitions_by_dir.update(
            (staging_dir, staged) for staging_dir, staged, _ in swaps
        )
        dfs = [
            build_reader()
            .load([f"{base_path}/{name}" for name in names], basePath=base_path)
            .select(*columns)
            for base_path, names in zip(
                map(self._folder.path, partitions_by_dir), partitions_by_dir.values()
            )
            if names
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _stage(self, df: DataFrame) -> tuple[str, list[str]]:
        staging_dir = f"{_STAGING}/{uuid4().hex}"
        self._own_stages.add(staging_dir)
        writer = df.select(*self._schema.names).write.partitionBy(*self._partition_by)
        try:
            writer.options(**get_write_options(self._file_format)).save(
                self._folder.path(staging_dir), self._file_format
            )
        except Exception:
            self._clear(staging_dir)
            raise
        partitions = self._partitions(staging_dir)
        self._own_partitions.update(
            (name, *self._folder.names(f"{staging_dir}/{name}")) for name in partitions
        )
        return staging_dir, partitions

    def _clear(self, staging_dir: str) -> None:
        if staging_dir in self._own_stages:
            self._own_stages.remove(staging_dir)
            self._folder.discard(staging_dir)

    def _partitions(self, base_dir: str) -> list[str]:
        """List the leaf partition directories under ``base_dir`` as relative paths."""
        paths = [""]
        for column in self._partition_by:
            paths = [
                f"{parent}{name}/"
                for parent in paths
                for name in self._folder.names(f"{base_dir}/{parent}")
                if name.startswith(f"{column}=")
            ]
        return [partition.rstrip("/") for partition in paths]

    def _pending_swaps(self) -> Iterator[tuple[str, list[str], list[str]]]:
        """Yield ``(staging_dir, partitions, superseded)`` for each swap marked ready that has partitions to move."""
        for staging_dir in (
            f"{_STAGING}/{name}" for name in self._folder.names(_STAGING)
        ):
            if self._folder.exists(f"{staging_dir}/{_READY}") and (
                partitions := self._partitions(staging_dir)
            ):
                manifest_path = f"{staging_dir}/{_SUPERSEDED}"
                superseded = (
                    self._folder.read(manifest_path).decode().splitlines()
                    if self._folder.exists(manifest_path)
                    else []
                )
                yield staging_dir, partitions, superseded

    def _retire(self, partition: str) -> None:
        # Spark file names are unique, so a matching file listing proves that this instance wrote the partition.
        fingerprint = (partition, *self._folder.names(partition))
        if fingerprint in self._own_partitions:
            self._folder.discard(partition)
            self._own_partitions.remove(fingerprint)
        elif self._folder.exists(partition):
            self._folder.move(partition, f"{_REPLACED}/{uuid4().hex}/{partition}")
