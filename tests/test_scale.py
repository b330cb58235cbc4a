"""Scalability tests that check query plans and how rows are distributed across tasks."""

import json
import re
from collections import defaultdict
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.jobs.catalog import JOBS
from shoptrail.models.propensity import purchase_propensity
from shoptrail.models.recommendations import recommend_products
from shoptrail.operators import conversion, journeys, revenue, sessions
from shoptrail.operators.enrich import enrich_timestamped, enrich_timestamped_on_days
from shoptrail.operators.metrics import VIEW_FIELDS, count_events_by_page
from shoptrail.plans import ordered
from shoptrail.sinks.event_tables import EventStore
from shoptrail.sinks.metric_tables import refresh_kpi_table
from shoptrail.sources.landing import read_events, read_event_stream
from shoptrail.sources.tables import read_partitioned_shop_events, shop_events
from shoptrail.streaming.output import Output, supervise_queries
from shoptrail.streaming.shoppers import start_cart_purchase_pairs
from tests.made_up import to_json_line, at, event

KEYED_JOBS = [
    "kpis_1m",
    "session_summary",
    "session_integrity",
    "sessionize_events",
    "purchase_funnel",
    "page_transitions",
    "top_paths_to_purchase",
    "rapid_fire_users",
    "user_retention",
    "cart_to_purchase_lag",
    "purchase_attribution",
    "bought_together",
    "deduplicate_events",
    "landing_export",
    "purchase_propensity",
]
SINGLE_SCAN_OPERATORS = [
    revenue.cart_to_purchase_lag,
    conversion.funnel,
    journeys.page_transitions,
    journeys.top_paths_to_purchase,
    journeys.page_purchase_chance,
    sessions.with_visits,
    purchase_propensity,
]
HOT_IDS_SQL = "'hot' AS event_id, 'hot' AS user_id, 'hot' AS session_id"
ONE_SECOND_BURST_SQL = (
    "printf('2024-02-28T12:00:00.%06dZ', hash(event_id) % 1000000) AS event_time"
)
# Each scenario skews a third of the rows: hot keys, hot keys in a one-second burst, or duplicates of one purchase.
SKEW_SCENARIOS = {
    "hot_ids": f"SELECT * REPLACE ({HOT_IDS_SQL}) FROM third",
    "burst": f"SELECT * REPLACE ({HOT_IDS_SQL}, {ONE_SECOND_BURST_SQL}) FROM third",
    "copies": "SELECT one.* FROM third, (FROM stored WHERE price > 0 AND event_type = 'purchase' LIMIT 1) AS one",
}
# Lower Spark's size thresholds so that it plans the small test tables as it would large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module", autouse=True)
def small_bursts_count():
    """Lower the library's skew threshold so that the small test tables exceed it."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "CROWDED_ROWS", 1000)
        yield


@pytest.fixture(scope="module")
def skewed(data_root, tmp_path_factory) -> dict[str, str]:
    data_dirs = {skew: str(tmp_path_factory.mktemp(skew)) for skew in SKEW_SCENARIOS}
    for skew, skew_sql in SKEW_SCENARIOS.items():
        skewed_events = duckdb.sql(f"""
            WITH stored AS (FROM '{data_root}/sf0.1/shop_events.parquet'),
            third AS (FROM stored WHERE hash(event_id) % 3 = 0)
            FROM (FROM stored WHERE hash(event_id) % 3 > 0 UNION ALL {skew_sql}) ORDER BY random()
        """)
        skewed_events.write_parquet(
            f"{data_dirs[skew]}/shop_events.parquet", row_group_size=8192
        )
    return data_dirs


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tasks_by_stage(spark, action) -> dict[int, list[dict]]:
    """Run the action, materialize its result, and return the event log's task metrics grouped by stage."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    start_offset = log_path.stat().st_size
    tag = uuid4().hex
    spark.sparkContext.setLocalProperty("measured", tag)
    action().write.format("noop").mode("append").save()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    stage_ids = set()
    tasks_by_stage = defaultdict(list)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in (line for line in log_file if line.endswith(b"}\n")):
            if (
                line.startswith(b'{"Event":"SparkListenerJobStart"')
                and tag.encode() in line
            ):
                stage_ids.update(json.loads(line)["Stage IDs"])
            elif line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task = json.loads(line)
                if task["Stage ID"] in stage_ids:
                    tasks_by_stage[task["Stage ID"]].append(task["Task Metrics"])
    return tasks_by_stage


def rows_shuffled_in(task: dict) -> int:
    return task["Shuffle Read Metrics"]["Total Records Read"]


def rows_made_from_a_shuffle(task: dict) -> int:
    written = (
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        + task["Output Metrics"]["Records Written"]
    )
    return written if rows_shuffled_in(task) else 0


def measure_max_task_share(spark, action, count_rows=rows_shuffled_in) -> float:
    """Run the action and return the largest fraction of a stage's rows handled by one task, ignoring small stages."""
    for key, value in LARGE_SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    counts_by_stage = (
        list(map(count_rows, tasks))
        for tasks in collect_tasks_by_stage(spark, action).values()
    )
    return max(
        max(row_counts) / sum(row_counts)
        for row_counts in counts_by_stage
        if sum(row_counts) >= 5000
    )


@pytest.mark.parametrize("skew", SKEW_SCENARIOS)
@pytest.mark.parametrize("name", KEYED_JOBS)
def test_tasks_stay_balanced_with_skewed_keys(name, skew, side_by_side, skewed):
    def check(spark, name, skew):
        return measure_max_task_share(spark, lambda: JOBS[name](spark, skewed[skew]))

    assert side_by_side(check) < 0.2


def test_candidate_generation_stays_balanced_with_hot_product(spark):
    session = spark.newSession()
    user_id = F.col("id") % 20_000
    views_df = session.range(40_000, numPartitions=8).select(
        user_id.cast("string").alias("user_id"),
        F.when(F.col("id") == user_id, "leader")
        .otherwise((user_id % 300).cast("string"))
        .alias("product_id"),
        F.lit("product_view").alias("event_type"),
        F.timestamp_seconds("id").alias("event_ts"),
    )
    assert (
        measure_max_task_share(
            session,
            lambda: recommend_products(views_df, 10, 0),
            rows_made_from_a_shuffle,
        )
        < 0.2
    )


def test_cart_purchase_join_stays_balanced_with_hot_key(spark, tmp_path):
    session = spark.newSession()
    lines = (
        to_json_line(event("10:00", event_type, event_id=str(i)))
        for i in range(200)
        for event_type in ("cart_add", "purchase")
    )
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "a.json").write_text("\n".join(lines))

    def run_stream_join():
        output = Output(f"{tmp_path}/pairs", f"{tmp_path}/checkpoint", None)
        supervise_queries(
            [
                start_cart_purchase_pairs(
                    read_event_stream(session, f"{tmp_path}/input"), output
                )
            ]
        )
        return session.read.parquet(output.path)

    assert (
        measure_max_task_share(session, run_stream_join, rows_made_from_a_shuffle) < 0.2
    )
    assert session.read.parquet(f"{tmp_path}/pairs").count() == 200 * 200


@pytest.mark.parametrize(
    "operator", SINGLE_SCAN_OPERATORS, ids=lambda operator: operator.__name__
)
def test_each_event_is_read_and_parsed_once(operator, side_by_side, awkward_dir):
    def check(spark, operator):
        events_df = shop_events(spark, awkward_dir)
        parse_count = spark.sparkContext.accumulator(0)
        counting_udf = F.udf(
            lambda value: parse_count.add(1) or value
        ).asNondeterministic()
        operator(
            enrich_timestamped(
                events_df.withColumn("event_time", counting_udf("event_time"))
            )
        ).collect()
        return parse_count.value / events_df.count()

    assert side_by_side(check) == 1


def test_kpi_refresh_and_dashboard_prune_date_partitions(spark, raw, tmp_path):
    path_args = [f"--data={tmp_path}", f"--output={tmp_path}/result"]
    store = EventStore(spark, f"{tmp_path}/shop_events.parquet")
    store.append(raw(event("10:00"), event(at("10:00", day=1))))
    # Deliberately corrupt the first day's partition so that any read of it fails.
    (corrupt_file,) = tmp_path.glob("*/*/event_date=2024-03-09/part-*")
    corrupt_file.write_bytes(b"not parquet")
    events_df = read_partitioned_shop_events(spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^]]*event_date",
        get_physical_plan(enrich_timestamped_on_days(events_df, ["2024-03-10"])),
    )
    kpi_table = refresh_kpi_table(
        events_df,
        enrich_timestamped(raw(event(at("10:00", day=1)))),
        f"{tmp_path}/kpis",
    )
    assert kpi_table.read().count() == 1
    main(["dashboard", *path_args, "--date=2024-03-10"])
    assert spark.read.parquet(f"{tmp_path}/result/parquet/kpis").count() == 1


def test_naive_window_causes_task_skew(spark, skewed):
    session = spark.newSession()
    row_number = F.row_number().over(
        Window.partitionBy("session_id").orderBy("event_time")
    )
    assert (
        measure_max_task_share(
            session, lambda: shop_events(session, skewed["hot_ids"]).select(row_number)
        )
        > 0.3
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("enriched_events", 0),
        ("parse_landing_lines", 0),
        ("kpis_1m_estimated", 1),
        ("page_counts_5m", 1),
        ("conversion_10m_estimated", 1),
        ("kpis_1m", 2),
        ("conversion_10m", 2),
    ],
)
def test_view_plans_have_one_scan_expected_shuffles_and_no_python_udfs(
    spark, awkward_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "Python" not in plan


def test_event_time_is_parsed_once_and_unused_columns_are_pruned(
    spark, awkward_dir, tmp_path
):
    table_plan = get_physical_plan(
        count_events_by_page(enrich_timestamped(shop_events(spark, awkward_dir)))
    )
    landing_plan = get_physical_plan(
        count_events_by_page(
            enrich_timestamped(read_events(spark, str(tmp_path), fields=VIEW_FIELDS))
        )
    )
    assert (
        table_plan.count("substring(event_time")
        == landing_plan.count("substring(event_time")
        == 1
    )
    assert "ReadSchema: struct<event_time:string,page:string>" in table_plan
    assert (
        landing_plan.count("StructField(page,") == 1 and "country" not in landing_plan
    )


def test_event_type_filters_and_rank_limits_are_pushed_down(spark, awkward_dir):
    assert "EqualTo(event_type,product_view)" in get_physical_plan(
        JOBS["heavy_products"](spark, awkward_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(JOBS["top_products_by_category"](spark, awkward_dir)),
    )
