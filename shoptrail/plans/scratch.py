"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import overriding
from shoptrail.storage import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_SCOPE_KEY = "spark.shoptrail.scratchScope"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is removed on process exit.
    """
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(_get_process_temp_dir().name).as_uri()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root for intermediate tables: the active :func:`scratch_scope`, or else the checkpoint directory."""
    return spark.conf.get(_SCRATCH_SCOPE_KEY, None) or get_checkpoint_root(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root. It is not cleaned up, as a returned DataFrame may still read it."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the scratch root and remove it on exit."""
    parent = Folder(spark, get_scratch_root(spark))
    name = f"{label}-{uuid4().hex}"
    parent.make(name)
    try:
        yield parent.path(name)
    finally:
        parent.discard(name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch writes to a temporary directory and remove it on exit.

    Results read their intermediate tables lazily, so they must be written or collected inside the block.
    """
    with temporary_folder(spark, "scope") as folder, overriding(
        spark, {_SCRATCH_SCOPE_KEY: folder}
    ):
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet under ``folder`` (the scratch root by default) and read it back.

    This truncates lineage, avoids rescanning the input in later steps, and gives Spark accurate size statistics, so it
    broadcasts the table in a join only when it is small.
    """
    spark = df.sparkSession
    path = (
        f"{folder}/table-{uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shoptrail-", ignore_cleanup_errors=True)
