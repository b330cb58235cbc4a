"""Check the built-in jobs against their reference SQL."""

import pytest

from shoptrail.jobs import replays
from shoptrail.jobs.catalog import JOBS
from shoptrail.plans import ordered
from tests.compare import assert_matches_reference_sql
from tests.made_up import write_tables

REPLAY_JOBS = [name for name, job in JOBS.items() if job.__module__ == replays.__name__]
TIME_BUCKETED_JOBS = [
    "cart_to_purchase_lag",
    "page_purchase_chance",
    "page_transitions",
    "product_browse_rank",
    "purchase_attribution",
    "purchase_funnel",
    "rapid_fire_users",
    "sink_reconciliation",
    "top_paths_to_purchase",
]


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(name, side_by_side, tmp_path):
    data_dir = write_tables(tmp_path)
    fixed_row_counts = {"rule_violations": 16, "watermark_delay_tradeoff": 7}
    assert side_by_side(
        lambda spark, name: len(JOBS[name](spark, data_dir).collect())
    ) == fixed_row_counts.get(name, 0)


class TestBursts:
    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def a_few_rows_are_a_burst(cls):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ordered, "CROWDED_ROWS", 2)
            yield

    @pytest.mark.parametrize("name", TIME_BUCKETED_JOBS)
    def test_finer_time_buckets_do_not_change_results(
        self, name, side_by_side, awkward_dir
    ):
        def check(spark, name):
            return assert_matches_reference_sql(
                JOBS[name](spark, awkward_dir), name, awkward_dir
            )

        assert side_by_side(check) > 0
