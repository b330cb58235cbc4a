"""Read JSON Lines event files with the fixed event schema.

All jobs read the files as text and share the same line parser. Spark's JSON source is not used because it would expand
a line containing an array into multiple events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.columns import evaluate_once
from shoptrail.schema import EVENT_FIELDS, EVENT_SCHEMA, STORED_EVENT_SCHEMA
from shoptrail.sinks.batches import open_event_batch_table
from shoptrail.storage import Folder

_CORRUPT_RECORD_FIELD = StructField("_rejected_line", StringType())
# By default, Spark's parser is more lenient than the JSON standard.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}
# Matches the single-batch partitions of the ingest job's table. Compacted partitions have negative batch IDs.
_UNCOMPACTED_BATCH_GLOB = "event_date=*/batch_id=[0-9]*"


def is_json_object(line: Column | str) -> Column:
    """Check whether the line is a complete JSON object. False for blank and truncated lines."""
    parsed = F.from_json(line, StructType([_CORRUPT_RECORD_FIELD]), _PARSE_OPTIONS)
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(_CORRUPT_RECORD_FIELD.name))
    )


def parse_lines(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse ``fields`` from ``raw_line`` and add a ``status`` column. No line raises an error or is dropped.

    A ``broken`` line is not a complete JSON object, and all its fields are null. In a ``mistyped`` line, price or
    quantity has the wrong JSON type, and only that field is null. All others are ``ok``, even with missing or extra
    keys.
    """
    parsed = F.from_json(
        "raw_line",
        StructType([*(EVENT_SCHEMA[name] for name in fields), _CORRUPT_RECORD_FIELD]),
        _PARSE_OPTIONS,
    )
    event = F.col("_event")
    # Only the few corrupt records are parsed a second time.
    status = (
        F.when(event.isNotNull() & event[_CORRUPT_RECORD_FIELD.name].isNull(), "ok")
        .when(is_json_object("raw_line"), "mistyped")
        .otherwise("broken")
    )
    field_columns = (
        F.when(F.col("status") != "broken", event[name]).alias(name) for name in fields
    )
    parsed_df = lines.withColumn("_event", parsed).withColumn(
        "status", evaluate_once(status)
    )
    return parsed_df.select(*lines.columns, "status", *field_columns)


def read_events(
    spark: SparkSession,
    path: str,
    *,
    fields: Sequence[str] = EVENT_FIELDS,
    ingested: bool = False,
) -> DataFrame:
    """Read event ``fields`` recursively from a landing directory, with the file modification time as ``landed_at``.

    A mistyped number becomes null, and a malformed line becomes a row of nulls. With ``ingested``, ``path`` is instead
    the ingest job's table, in which the events have already been parsed for all readers.
    """
    if ingested:
        return open_event_batch_table(spark, path).read().select(*fields, "landed_at")
    return _parse_events(
        spark.read.option("recursiveFileLookup", "true").text(path), fields
    )


def read_event_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    *,
    fields: Sequence[str] = EVENT_FIELDS,
    ingested: bool = False,
) -> DataFrame:
    """Like :func:`read_events`, but as a stream that reads each new file once, oldest first.

    ``files_per_batch=None`` means no limit. For an ingested table, only uncompacted batches are read, so compaction
    does not produce duplicate events.
    """
    reader = _build_stream_reader(spark, path, files_per_batch)
    if ingested:
        return (
            reader.schema(STORED_EVENT_SCHEMA)
            .parquet(f"{path}/{_UNCOMPACTED_BATCH_GLOB}")
            .select(*fields, "landed_at")
        )
    return _parse_events(reader.text(path), fields)


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_event_stream`, but return each line unparsed as ``raw_line``."""
    return _select_raw_lines(
        _build_stream_reader(spark, path, files_per_batch).text(path)
    )


def _build_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataStreamReader:
    # Create the directory in case the job starts before the producer has written any files.
    Folder(spark, path).make()
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def _parse_events(text_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return parse_lines(_select_raw_lines(text_df), fields).select(*fields, "landed_at")


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
