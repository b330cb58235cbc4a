"""Readers for tables stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schema import STORED_EVENT_SCHEMA

LANDING_LINES_SCHEMA = (
    "file_id bigint, line_no int, landed_at timestamp, raw_line string"
)
LANDING_FILES_SCHEMA = (
    "file_id bigint, file_name string, written_at timestamp, events_written int"
)
VOCABULARY_SCHEMA = "field_name string, field_value string, needs_product boolean"


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned event history, including each row's ``landed_at`` timestamp."""
    return read_partitioned_shop_events(spark, data_dir).select(
        *STORED_EVENT_SCHEMA.names
    )


def read_partitioned_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`shop_events`, but include any partition columns, such as ``event_date``."""
    return _read_table(spark, data_dir, "shop_events", STORED_EVENT_SCHEMA)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landing files that have not been loaded yet."""
    return _read_table(spark, data_dir, "landing_lines", LANDING_LINES_SCHEMA)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the producer's manifest of the landing files it wrote."""
    return _read_table(spark, data_dir, "landing_files", LANDING_FILES_SCHEMA)


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the allowed values for categorical event fields, including which event types require a product."""
    return _read_table(spark, data_dir, "event_vocabulary", VOCABULARY_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
