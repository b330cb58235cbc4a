"""Validation of raw events against the schema and the vocabulary, and deduplication of redelivered events.

The vocabulary is joined without a hint: Spark broadcasts it if it is small enough, and uses a shuffle join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import any_of, nulls_last_sort_keys
from shoptrail.functions.times import HOUR, floor_to, parse_timestamp
from shoptrail.operators.enrich import filter_not_null
from shoptrail.schema import EVENT_FIELDS, PRODUCT_FIELDS, REQUIRED_FIELDS

CATEGORICAL_FIELDS = ("event_type", "page", "category", "device_type", "country")
ERROR_FLAGS = ("missing_field", "bad_time", "unknown_type", "product_mismatch")


def get_allowed_values(vocabulary: DataFrame, field: str) -> DataFrame:
    """Return the allowed values of a field, in a column named after it."""
    return _entries(vocabulary, field).select(F.col("field_value").alias(field))


def is_missing_required_field() -> Column:
    """Return whether any required field is null. Empty strings do not count as missing."""
    return any_of(F.isnull(field) for field in REQUIRED_FIELDS)


def rule_violations(raw_events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass over the events."""
    joined = raw_events
    for field in CATEGORICAL_FIELDS:
        joined = _join_vocabulary(joined, vocabulary, field)
    rules = {
        **{f"missing_{field}": F.isnull(field) for field in REQUIRED_FIELDS},
        "bad_time": _has_invalid_timestamp(),
        **{
            f"unknown_{field}": _is_unknown_value(field) for field in CATEGORICAL_FIELDS
        },
        "product_fields_missing": _is_missing_product(),
        "product_fields_unexpected": _has_unexpected_product(),
    }
    counts = joined.agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    unpivoted = counts.unpivot("checked_rows", list(rules), "rule_name", "violations")
    return unpivoted.select("rule_name", "violations", "checked_rows")


def with_error_flags(raw_events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a boolean column for each validation error in :data:`ERROR_FLAGS`."""
    flags = (
        is_missing_required_field(),
        _has_invalid_timestamp(),
        _is_unknown_value("event_type"),
        _is_missing_product() | _has_unexpected_product(),
    )
    joined = _join_vocabulary(raw_events, vocabulary, "event_type")
    return joined.select(
        *raw_events.columns,
        *(flag.alias(name) for name, flag in zip(ERROR_FLAGS, flags, strict=True)),
    )


def split_by_validity(
    raw_events: DataFrame, vocabulary: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split events into valid and rejected. Rejected events list their errors as comma-separated ``reasons``."""
    flagged = with_error_flags(raw_events, vocabulary)
    reasons = F.concat_ws(",", *(F.when(F.col(flag), flag) for flag in ERROR_FLAGS))
    valid_events = flagged.filter(~_has_error()).drop(*ERROR_FLAGS)
    rejected_events = (
        flagged.filter(_has_error()).withColumn("reasons", reasons).drop(*ERROR_FLAGS)
    )
    return valid_events, rejected_events


def count_hourly_errors(raw_events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count events and validation errors per arrival hour and device type, for batch or streaming input."""
    return (
        with_error_flags(raw_events, vocabulary)
        .groupBy(floor_to("landed_at", HOUR).alias("landed_hour"), "device_type")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(flag).alias(flag) for flag in ERROR_FLAGS),
            F.count_if(_has_error()).alias("bad_events"),
        )
    )


def deduplicate(raw_events: DataFrame) -> DataFrame:
    """Keep the earliest-arriving record per ``event_id``, with a ``copies`` count and a ``conflicting`` flag.

    Ties are broken by the smallest payload. Events with a null id cannot be deduplicated, so all are kept.
    """
    payload_fields = [field for field in EVENT_FIELDS if field != "event_id"]
    deduplicated = (
        filter_not_null(raw_events, "event_id")
        .groupBy("event_id")
        .agg(
            F.min(F.struct("landed_at", *nulls_last_sort_keys(*payload_fields))).alias(
                "first"
            ),
            F.count("*").alias("copies"),
            (
                F.min(F.struct(*payload_fields)) != F.max(F.struct(*payload_fields))
            ).alias("conflicting"),
        )
        .select(
            "event_id",
            *(f"first.{field}" for field in (*payload_fields, "landed_at")),
            "copies",
            "conflicting",
        )
    )
    null_id_events = raw_events.filter(F.isnull("event_id")).select(
        *EVENT_FIELDS,
        "landed_at",
        F.lit(1).alias("copies"),
        F.lit(False).alias("conflicting"),
    )
    return deduplicated.unionByName(null_id_events)


def _entries(vocabulary: DataFrame, field: str) -> DataFrame:
    return vocabulary.filter(F.col("field_name") == field)


def _join_vocabulary(df: DataFrame, vocabulary: DataFrame, field: str) -> DataFrame:
    """Add ``<field>_needs_product``, which is null if and only if the field's value is not in the vocabulary."""
    lookup = _entries(vocabulary, field).select("field_value", "needs_product")
    return df.join(lookup.toDF(field, f"{field}_needs_product"), field, "left")


def _is_unknown_value(field: str) -> Column:
    return F.isnotnull(field) & F.isnull(f"{field}_needs_product")


def _has_invalid_timestamp() -> Column:
    return F.isnotnull("event_time") & parse_timestamp(F.col("event_time")).isNull()


def _is_missing_product() -> Column:
    return F.col("event_type_needs_product").eqNullSafe(True) & any_of(
        map(F.isnull, PRODUCT_FIELDS)
    )


def _has_unexpected_product() -> Column:
    return F.col("event_type_needs_product").eqNullSafe(False) & any_of(
        map(F.isnotnull, PRODUCT_FIELDS)
    )


def _has_error() -> Column:
    return any_of(map(F.col, ERROR_FLAGS))
