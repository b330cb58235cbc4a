"""Validation, deduplication and auditing of raw landing lines before they are loaded into the event store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.enrich import enrich, filter_not_null
from shoptrail.operators.quality import is_missing_required_field
from shoptrail.plans.scratch import materialize
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.landing import STRICT_JSON_OPTIONS, parse_lines, is_json_object

STORED = "stored"
# Maps Spark type names to JSON type names. Any type not listed is a JSON number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse and enrich each line, and add its ``outcome``: the first validation error, or ``stored`` if valid."""
    outcome = (
        F.when(F.col("status") == "broken", "broken")
        .when(F.isnull("event_ts"), "bad_time")
        .when(is_missing_required_field(), "missing_field")
        .otherwise(STORED)
    )
    return enrich(parse_lines(lines)).withColumn("outcome", outcome).drop("status")


def get_new_events(lines: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the earliest-arriving event for each ``event_id`` in ``lines`` that is not already stored."""
    first_event = F.min_by(
        F.struct(*EVENT_FIELDS, "landed_at"),
        F.struct("landed_at", "file_id", "line_no"),
    )
    deduplicated = (
        filter_not_null(parse_lines(lines), "event_id")
        .groupBy("event_id")
        .agg(first_event.alias("event"))
    )
    candidates = materialize(deduplicated.select("event.*"))
    # For a small batch, Spark broadcasts its ids to filter the store scan, so only redelivered ids are shuffled.
    redelivered_ids = (
        stored_events.select("event_id")
        .distinct()
        .join(candidates, "event_id", "left_semi")
    )
    return candidates.join(redelivered_ids, "event_id", "left_anti")


def file_audit(file_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the producer's log with the number of lines received for each file.

    ``name_reused`` flags a file that reuses an earlier file's name, which a streaming file source would skip.
    """
    line_counts = lines.groupBy("file_id").agg(
        F.count("*").alias("lines_received"),
        F.count_if(~is_json_object("raw_line")).alias("broken_lines"),
    )
    # Join back on file id rather than name, so that a heavily reused name does not become a hot key.
    first_uses = file_log.groupBy("file_name").agg(
        F.min(F.struct("written_at", "file_id"))["file_id"].alias("file_id")
    )
    status = (
        F.when(F.isnull("file_name"), "unlogged")
        .when(F.col("lines_received") == F.col("events_written"), "complete")
        .when(F.col("lines_received") == 0, "missing")
        .when(F.col("lines_received") < F.col("events_written"), "short")
        .otherwise("long")
    )
    return (
        file_log.join(
            first_uses.select("file_id", F.lit(True).alias("is_first_use")),
            "file_id",
            "left",
        )
        .join(line_counts, "file_id", "full")
        .fillna(0, ["lines_received", "broken_lines"])
        .select(
            "file_id",
            "file_name",
            "events_written",
            "lines_received",
            "broken_lines",
            status.alias("status"),
            (F.isnotnull("file_name") & F.isnull("is_first_use")).alias("name_reused"),
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type: whether the key is in the schema, line count and first/last arrival."""
    entries = F.explode(
        F.from_json("raw_line", "map<string, variant>", STRICT_JSON_OPTIONS)
    ).alias("json_key", "value")
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "<", 1
    )
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return (
        lines.select("landed_at", entries)
        .groupBy(
            "json_key",
            F.coalesce(type_map[spark_type], F.lit("number")).alias("json_type"),
        )
        .agg(
            F.col("json_key").isin(*EVENT_FIELDS).alias("declared"),
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
