"""Anonymize inactive users while retaining their events for traffic and revenue metrics."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.times import DAY, shift, utc_date_text
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.groups import split_by_candidate_keys, join_skewed_lookup
from shoptrail.plans.scratch import materialize, temporary_folder
from shoptrail.schema import STORED_EVENT_SCHEMA
from shoptrail.session import overriding
from shoptrail.sinks.table import UNSORTED_WRITE_SETTINGS, PartitionedTable

LOG = logging.getLogger(__name__)
RETENTION_PERIOD = 7 * DAY
# Files below this size are compacted when their partition is rewritten, so repeated erasure does not accumulate them.
SMALL_FILE_BYTES = 4 << 20
_ID_COLUMNS = ("user_id", "session_id")


class RetainedEvents:
    """An event store partitioned by UTC landing date, with support for enforcing a retention period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            [*STORED_EVENT_SCHEMA, StructField("landed_date", StringType())]
        )
        self._spark = spark
        self._table = PartitionedTable(spark, path, schema, ["landed_date"])

    def read(self) -> DataFrame:
        """Read the currently stored events."""
        return self._table.read().drop("landed_date")

    def catch_up(self, raw_events: DataFrame) -> None:
        """Incrementally load events newer than the store's ``landed_at`` high-water mark. Idempotent."""
        df = raw_events.withColumn("landed_date", utc_date_text("landed_at"))
        stored_df = self._table.read()
        max_landed_micros, max_landed_date = stored_df.agg(
            F.unix_micros(F.max("landed_at")), F.max("landed_date")
        ).first()
        if max_landed_date:
            df = df.filter(
                F.col("landed_at") > F.timestamp_micros(F.lit(max_landed_micros))
            )
            if df.isEmpty():
                return
            df = df.unionByName(
                stored_df.filter(F.col("landed_date") == max_landed_date)
            )
        self._table.replace_partitions(df.hint("rebalance", "landed_date"))

    def erase_inactive_users(self, retention: timedelta = RETENTION_PERIOD) -> None:
        """Null the user and session IDs of users inactive for longer than ``retention`` as of the latest ``landed_at``.

        Anonymous events in those users' sessions also have their session ID nulled. Only affected partitions are
        rewritten, in a single swap, so the operation is idempotent and safe to retry after an interruption. Replaced
        files written by this instance are deleted. Files from earlier runs are only archived, and a warning logs their
        location.
        """
        self._table.finish_interrupted_swaps()
        stored_df = self._table.read()
        with temporary_folder(self._spark, "retention") as temp_dir:
            expired_owners, affected_dates = _find_expired_owners(
                stored_df, retention, temp_dir
            )
            if affected_dates:
                anonymized_df = _erase_owner_ids(
                    stored_df.filter(F.col("landed_date").isin(affected_dates)),
                    expired_owners,
                    temp_dir,
                )
                with overriding(self._spark, UNSORTED_WRITE_SETTINGS):
                    self._table.replace_partitions(anonymized_df)
        for leftover_dir in self._table.leftovers():
            LOG.warning(
                "files of earlier runs in %s may hold erased ids until you delete them",
                leftover_dir,
            )


def _retention_key() -> Column:
    """Build the ``owner`` key that determines erasure: the user ID, falling back to the session ID."""
    return F.coalesce(
        F.concat(F.lit("u"), "user_id"), F.concat(F.lit("s"), "session_id")
    ).alias("owner")


def _find_expired_owners(
    stored_df: DataFrame, retention: timedelta, folder: str
) -> tuple[DataFrame, list[str]]:
    """Return each expired ``owner`` with its ``events`` count, and the landing dates of those events."""
    aggregations = [
        F.sum("events").alias("events"),
        F.max("landed_at").alias("landed_at"),
    ]
    activity = materialize(
        stored_df.withColumn("events", F.lit(1))
        .groupBy(*_ID_COLUMNS, "landed_date")
        .agg(*aggregations),
        folder,
    )
    has_expired = F.col("landed_at") < shift(
        activity.select(F.max("landed_at")).scalar(), -retention
    )
    users = filter_not_null(activity, "user_id").groupBy("user_id").agg(*aggregations)
    users = users.filter(has_expired).select(
        "user_id", "events", F.lit(True).alias("has_expired")
    )
    expired_activity = join_skewed_lookup(
        filter_not_null(activity, "user_id"), users, ["user_id"], "events", folder
    ).filter("has_expired")
    expired_activity = materialize(expired_activity.select(*activity.columns), folder)
    expired_sessions = expired_activity.select("session_id").distinct()
    activity_to_erase = expired_activity.unionByName(
        activity.filter(F.isnull("user_id")).join(
            expired_sessions, "session_id", "left_semi"
        )
    )
    affected_dates = [
        row.landed_date
        for row in activity_to_erase.select("landed_date").distinct().collect()
    ]
    return (
        materialize(
            activity_to_erase.groupBy(_retention_key()).agg(
                F.sum("events").alias("events")
            ),
            folder,
        ),
        affected_dates,
    )


def _erase_owner_ids(
    stored_df: DataFrame, expired_owners: DataFrame, folder: str
) -> DataFrame:
    """Null the ID columns of expired owners. Only candidate matches and rows from small files are shuffled."""
    is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
    keyed_df = stored_df.select(
        "*", _retention_key(), is_small_file.alias("in_small_file")
    )
    candidate_df, unaffected_df = split_by_candidate_keys(
        keyed_df, F.col("owner"), expired_owners.select("owner")
    )
    flagged_df = join_skewed_lookup(
        candidate_df,
        expired_owners.withColumn("is_erased", F.lit(True)),
        ["owner"],
        "events",
        folder,
    )
    anonymized_df = flagged_df.withColumns(
        {name: F.when(F.isnull("is_erased"), F.col(name)) for name in _ID_COLUMNS}
    ).drop("is_erased")
    rebalanced_df = (
        anonymized_df.unionByName(unaffected_df.filter("in_small_file"))
        .select(*stored_df.columns)
        .hint("rebalance", "landed_date")
    )
    return rebalanced_df.union(
        unaffected_df.filter(~F.col("in_small_file")).select(*stored_df.columns)
    )
