"""Product price history (SCD Type 2) with support for late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.enrich import filter_not_null, enrich_timestamped_on_days
from shoptrail.operators.prices import get_price_observations, build_price_versions
from shoptrail.plans.scratch import materialize, temporary_folder
from shoptrail.sinks.table import PartitionedTable

PRODUCT_BUCKETS = 16
_DAILY_KEYS = ["product_id", "event_date"]
_DAILY_SCHEMA = "product_id string, price double, valid_from timestamp, last_seen_ts timestamp, event_date string"
_VERSIONS_SCHEMA = (
    "product_id string, version_no bigint, price double, valid_from timestamp, valid_to timestamp, "
    "last_seen_ts timestamp, product_group bigint"
)


class PriceHistory:
    """Two tables under one directory: per-day price periods in ``daily`` and the full history in ``versions``.

    The ``daily`` table keeps merges cheap, because events are re-read only for the dates that received new rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._daily = PartitionedTable(
            spark, f"{path}/daily", StructType.fromDDL(_DAILY_SCHEMA), ["event_date"]
        )
        self._versions = PartitionedTable(
            spark,
            f"{path}/versions",
            StructType.fromDDL(_VERSIONS_SCHEMA),
            ["product_group"],
        )

    def read(self) -> DataFrame:
        """Return one row per product and version. Reverting to an earlier price starts a new version."""
        return self._versions.read().drop("product_group")

    def merge(self, raw_events: DataFrame, new_events: DataFrame) -> None:
        """Merge the timestamped ``new_events``, which ``raw_events`` must include. The result matches a full rebuild.

        New events may split, shift or remove versions of any age. The merge is idempotent, and retrying an interrupted
        merge completes it.
        """
        with temporary_folder(raw_events.sparkSession, "prices") as temp_dir:
            affected_keys = materialize(
                filter_not_null(new_events, "product_id", "price")
                .select(*_DAILY_KEYS)
                .distinct(),
                temp_dir,
            )
            affected_dates = [
                row.event_date
                for row in affected_keys.select("event_date").distinct().collect()
            ]
            observations = get_price_observations(
                enrich_timestamped_on_days(raw_events, affected_dates)
            ).join(affected_keys, _DAILY_KEYS, "left_semi")
            self._daily.upsert(
                build_price_versions(observations, _DAILY_KEYS, temp_dir).drop(
                    "version_no", "valid_to"
                ),
                _DAILY_KEYS,
            )
            daily_periods = self._daily.read().join(
                affected_keys.select("product_id").distinct(), "product_id", "left_semi"
            )
            versions = build_price_versions(daily_periods, ["product_id"], temp_dir)
            bucketed_versions = versions.withColumn(
                "product_group", F.crc32("product_id") % PRODUCT_BUCKETS
            )
            self._versions.upsert(bucketed_versions, ["product_id"])
