"""Export stored events as landing files that the streaming job can replay."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import parse_timestamp, utc_date_text
from shoptrail.plans.groups import salt_with_partition_id
from shoptrail.schema import EVENT_FIELDS, EVENT_SCHEMA
from shoptrail.sinks.formats import get_write_options
from shoptrail.storage import Folder

UNDATED = "undated"
EVENTS_PER_FILE = 500_000


def export_landing(
    raw_events: DataFrame, landing_dir: str, events_per_file: int = EVENTS_PER_FILE
) -> None:
    """Append events to a landing directory as JSON Lines, with one ``<UTC day>_<export id>`` subdirectory per day.

    Events without a parseable timestamp go to an ``undated`` subdirectory. The rest are sorted by event time across
    files, because once a file reaches the end of the day, a replay would drop that day's remaining events as late.
    Files are staged in a hidden directory and given increasing modification times, which determine the order a stream
    reads them in. The days are then published in order, each with a single rename.
    """
    folder = Folder(raw_events.sparkSession, landing_dir)
    export_id = uuid4().hex
    staging_dir = f"_export-{export_id}"
    keyed_df = raw_events.withColumns(
        {
            "event_ts": parse_timestamp(F.col("event_time")),
            "tie": salt_with_partition_id("event_id"),
        }
    )
    sorted_df = (
        keyed_df.repartitionByRange("event_ts", "tie")
        .withColumn("day", F.coalesce(utc_date_text("event_ts"), F.lit(UNDATED)))
        .sortWithinPartitions("day", "event_ts")
        .select(*EVENT_FIELDS, "day")
    )
    writer = sorted_df.write.partitionBy("day").options(
        maxRecordsPerFile=events_per_file, **get_write_options("json")
    )
    writer.json(folder.path(staging_dir))
    day_dirs = [f"{staging_dir}/{partition}" for partition in folder.names(staging_dir)]
    files = [
        f"{day_dir}/{name}"
        for day_dir in day_dirs
        for name in sorted(folder.names(day_dir), key=_part_file_sort_key)
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(folder.set_modified, files, count(time.time_ns() // 1_000_000)))
    for day_dir in day_dirs:
        folder.move(day_dir, f"{day_dir.rpartition('=')[2]}_{export_id}")
    folder.discard(staging_dir)


def read_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read exported events, adding a ``slice_date`` parsed from each file's parent directory name."""
    slice_date = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "_", 1
    ).try_cast("date")
    events = spark.read.schema(EVENT_SCHEMA).json(landing_dir, recursiveFileLookup=True)
    return events.select(slice_date.alias("slice_date"), *EVENT_FIELDS)


def _part_file_sort_key(part_name: str) -> tuple[int, ...]:
    """Parse the task number and file counter from a name like ``part-00017-<id>.c002.json``."""
    return tuple(
        map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.json", part_name).groups())
    )
