"""Helpers for running Python functions over Arrow batches on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import flatten
from shoptrail.plans.scratch import get_checkpoint_root
from shoptrail.storage import Folder

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_checkpoint_root(spark))
    name = f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    folder.write(name, archive.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
    _shipped_contexts.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield columns in schema order, as lists, NumPy or Arrow arrays."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of a text or binary column. An oversized row gets its own batch."""
    for batch in batches:
        _, offsets = flatten(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end
