"""Tests for the corpus operators when every Python task fails after producing its output and is retried."""

from collections.abc import Iterator

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import queries

FAIL_FIRST_ATTEMPTS_KEY = "spark.test.loseFirstAttempts"
JOBS = [
    queries.exact_copies,
    queries.near_duplicates,
    queries.repeated_sentences,
    queries.repeated_bytes,
    queries.packed_sequences,
    queries.stored_tokens,
]


@pytest.fixture(scope="module", autouse=True)
def losable_tasks(spark) -> Iterator[None]:
    """Patch ``mapInArrow`` so each task's first attempt fails after yielding its last batch, in sessions that opt in."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def patched_map_in_arrow(df: DataFrame, func, schema) -> DataFrame:
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a loss made up for the test")

        return original_map_in_arrow(
            df,
            (
                fail_first_attempt
                if df.sparkSession.conf.get(FAIL_FIRST_ATTEMPTS_KEY, None)
                else func
            ),
            schema,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
        yield


def count_failed_tasks(spark: SparkSession, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.numFailedTasks for stage in stages)


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_drop_or_duplicate_rows(job, side_by_side, sample_dir):
    def check(spark, job):
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        baseline_rows = sorted(job(spark, sample_dir).collect())
        spark.conf.set(FAIL_FIRST_ATTEMPTS_KEY, "true")
        spark.sparkContext.setJobGroup(
            f"losing-{job.__name__}", "every first attempt is lost"
        )
        assert sorted(job(spark, sample_dir).collect()) == baseline_rows
        assert count_failed_tasks(spark, f"losing-{job.__name__}") > 0

    side_by_side(check)
