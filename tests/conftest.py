import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.enrich import enrich_timestamped
from tests.made_up import table, write_edge_case_tables

# Tests read task metrics from Spark's event log but don't need the large query plan events.
UNLOGGED_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]
# Retry failed tasks, as a cluster would.
TASK_ATTEMPTS = 2
# Without these options, hundreds of tiny queries would spend most of their time in the optimising JIT compiler.
SHORT_RUN_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master(f"local[*,{TASK_ATTEMPTS}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("event-log")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(UNLOGGED_EVENTS))
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JAVA_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def raw(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a raw events DataFrame from synthetic rows."""
    return lambda *rows: spark.createDataFrame(table("shop_events", rows))


@pytest.fixture
def events(raw) -> Callable[..., DataFrame]:
    """Return a factory that builds enriched events, the operators' input, from synthetic rows."""
    return lambda *rows: enrich_timestamped(raw(*rows))


@pytest.fixture(scope="session")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_cases) -> Callable[[Callable], object]:
    """Return a runner that calls ``check(session, **parameters)`` for the current parametrised test case.

    Jobs on small inputs are mostly idle, so the first case submits all selected cases to run concurrently,
    each in its own SparkSession.
    """
    pool, futures = started_cases

    def run(check: Callable) -> object:
        test_id = request.node.nodeid.partition("[")[0]
        for case in request.session.items:
            if case.nodeid.startswith(f"{test_id}[") and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        return futures[request.node.nodeid].result()

    return run
