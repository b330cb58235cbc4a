"""Tests for how a replay chooses the number of state partitions for a streaming job."""

import pytest
from pyspark import SparkContext

from shoptrail.jobs.catalog import JOBS
from shoptrail.streaming import replay
from tests.made_up import to_json_line, at, event, write_tables
from tests.test_scale import collect_tasks_by_stage

STATEFUL_JOBS = [
    "live_metrics_exact",
    "stream_hourly_rollup",
    "stream_spike_alerts",
    "stream_dedup_kpis",
    "stream_top_pages",
]


@pytest.fixture(scope="module")
def large_delivery(spark, tmp_path_factory):
    """Write one day of events, enough to fill four partitions per core at one row per partition."""
    rows = [
        event("10:00", event_id=str(n))
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    file_metadata = {"file_id": 1, "landed_at": at("10:00")}
    lines = [
        {**file_metadata, "line_no": n, "raw_line": to_json_line(row)}
        for n, row in enumerate(rows)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "ROWS_PER_STATE_PARTITION", 1)
        yield write_tables(
            tmp_path_factory.mktemp("delivery"), shop_events=rows, landing_lines=lines
        )


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_state_partitions_are_bounded_by_core_count(
    name, spark, side_by_side, large_delivery
):
    def get_max_tasks_per_stage(spark, name):
        spark.conf.set("spark.sql.shuffle.partitions", "2000")
        return max(
            map(
                len,
                collect_tasks_by_stage(
                    spark, lambda: JOBS[name](spark, large_delivery)
                ).values(),
            )
        )

    cores = spark.sparkContext.defaultParallelism
    assert cores <= side_by_side(get_max_tasks_per_stage) <= 2 * cores


class TestHighParallelism:
    @pytest.fixture(scope="class")
    @classmethod
    def wide_delivery(cls, tmp_path_factory):
        """Write one day of events, enough to fill 80 partitions, with default parallelism patched to 1000."""
        rows = [event("10:00", event_id=str(n)) for n in range(80)]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(replay, "ROWS_PER_STATE_PARTITION", 1)
            patch.setattr(SparkContext, "defaultParallelism", 1000)
            yield write_tables(tmp_path_factory.mktemp("wide"), shop_events=rows)

    @pytest.mark.parametrize(
        "name",
        [
            "stream_hourly_rollup",
            "stream_spike_alerts",
            "stream_dedup_kpis",
            "stream_top_pages",
        ],
    )
    def test_state_partitions_are_capped(self, name, side_by_side, wide_delivery):
        def get_max_tasks_per_stage(spark, name):
            spark.conf.set("spark.sql.shuffle.partitions", "2000")
            return max(
                map(
                    len,
                    collect_tasks_by_stage(
                        spark, lambda: JOBS[name](spark, wide_delivery)
                    ).values(),
                )
            )

        assert side_by_side(get_max_tasks_per_stage) == 64
