"""Tests for the execution cost of file compaction."""

from pyspark.sql import functions as F

from shoptrail.sinks import batches
from tests.compare import assert_same_rows, values
from tests.test_scale import rows_shuffled_in, collect_tasks_by_stage


def test_compacts_each_date_partition_in_its_own_task_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "DATES_PER_SWAP", 2)
    day = F.get(F.lit(["2024-03-09", "2024-03-10"]), (F.col("id") % 3).cast("int"))
    df = spark.range(3000).withColumn("day", day)
    table = batches.BatchTable(spark, str(tmp_path), df.schema, "day")
    table.load(df, F.col("id") % 2)

    def compact_and_read():
        table.compact("2024-04-01")
        return table.read()

    tasks = [
        task
        for stage in collect_tasks_by_stage(spark, compact_and_read).values()
        for task in stage
    ]
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert sum(map(rows_shuffled_in, tasks)) < 100
    assert [task["Peak Execution Memory"] for task in write_tasks] == [0, 0, 0]
    assert values(table.sizes(), "files") == [(1,)] * 3
    assert_same_rows(table.read(), df)
