"""Tests that erasing a few users from a large store shuffles few rows and that prefiltering preserves results."""

import pytest

from shoptrail.plans import groups
from shoptrail.sinks import retention
from tests.compare import assert_same_rows
from tests.made_up import at, event
from tests.test_scale import rows_shuffled_in, collect_tasks_by_stage

ACTIVE_EVENTS = [
    event(at("10:00", day), event_id=str(n), user_id=f"u{n % 200}", session_id="open")
    for day, count in ((0, 10_000), (8, 200))
    for n in range(count)
]
# The session ID deliberately collides with an active user's ID.
EXPIRED_EVENTS = [
    event("10:00", user_id=user, session_id="u1")
    for user in (None, *(f"gone{n}" for n in range(50)))
]
ANONYMIZED_EVENTS = [
    {**row, "user_id": None, "session_id": None} for row in EXPIRED_EVENTS
]


@pytest.fixture
def store(spark, raw, tmp_path) -> retention.RetainedEvents:
    event_store = retention.RetainedEvents(spark, str(tmp_path))
    event_store.catch_up(raw(*ACTIVE_EVENTS, *EXPIRED_EVENTS))
    return event_store


def test_erasure_does_not_shuffle_active_user_rows(spark, raw, store, monkeypatch):
    monkeypatch.setattr(retention, "SMALL_FILE_BYTES", 0)

    def erase_and_read():
        store.erase_inactive_users()
        return store.read()

    stages = collect_tasks_by_stage(spark, erase_and_read).values()
    assert (
        max(sum(map(rows_shuffled_in, tasks)) for tasks in stages)
        < len(ACTIVE_EVENTS) / 10
    )
    assert_same_rows(store.read(), raw(*ACTIVE_EVENTS, *ANONYMIZED_EVENTS))


def test_prefilter_false_positives_are_not_erased_and_small_partitions_keep_one_file(
    raw, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "SIEVE_WORDS", 1)
    store.erase_inactive_users()
    assert_same_rows(store.read(), raw(*ACTIVE_EVENTS, *ANONYMIZED_EVENTS))
    assert len(list(tmp_path.rglob("part-*"))) == 2
