"""Event tables: a deduplicating event store, plus clean and quarantine outputs."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.operators.enrich import enrich
from shoptrail.operators.intake import get_new_events
from shoptrail.operators.quality import split_by_validity
from shoptrail.schema import STORED_EVENT_SCHEMA
from shoptrail.session import run_concurrently
from shoptrail.sinks.table import PartitionedTable


class EventStore:
    """An append-only event table partitioned by load and ``event_date``. Each load commits with a single rename."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition_columns = ["load_id", "event_date"]
        schema = StructType(
            [
                *STORED_EVENT_SCHEMA,
                *(StructField(name, StringType()) for name in partition_columns),
            ]
        )
        self._table = PartitionedTable(spark, path, schema, partition_columns)

    def append(self, raw_events: DataFrame) -> str:
        """Append the events unchanged and return the load ID."""
        load_id = f"load-{uuid4().hex}"
        enriched_df = enrich(raw_events).hint("rebalance", "event_date")
        self._table.add_partitions(enriched_df.withColumn("load_id", F.lit(load_id)))
        return load_id

    def seed(self, raw_events: DataFrame) -> None:
        """Load the initial event history if the store is empty."""
        if self.read().isEmpty():
            self.append(raw_events)

    def merge(self, lines: DataFrame) -> str:
        """Append events with unseen IDs from the landing lines and return the load ID. Safe to retry."""
        return self.append(get_new_events(lines, self.read()))

    def read(self, *load_ids: str) -> DataFrame:
        """Read events from the given loads, or from all loads if none are given."""
        df = self._table.read()
        return (df.filter(F.col("load_id").isin(*load_ids)) if load_ids else df).drop(
            "load_id", "event_date"
        )


def quarantine_invalid_events(
    raw_events: DataFrame, vocabulary: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Create the ``clean`` and ``quarantine`` tables under ``output_dir`` and return DataFrames that read them."""
    spark = raw_events.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    valid_df, invalid_df = split_by_validity(raw_events, vocabulary)
    return tuple(
        run_concurrently(
            spark,
            [
                partial(write_and_reload, valid_df, "clean"),
                partial(write_and_reload, invalid_df, "quarantine"),
            ],
        )
    )
