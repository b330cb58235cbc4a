import math
from collections import Counter
from fractions import Fraction

import pytest

from shoptrail.llm import queries
from shoptrail.llm.mixing import (
    MixTargets,
    fair_schedule,
    mix_sources,
    compute_tempered_targets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df


def make_documents_by_source(spark, sizes: dict):
    return make_documents_df(
        spark,
        [
            (doc_id, "text", None, source)
            for doc_id, source in enumerate(Counter(sizes).elements())
        ],
    )


def brute_force_schedule(shares: dict, num_slots: int) -> list[tuple]:
    """Return ``(source, block, release, deadline)`` per slot, earliest deadline first, without relying on periodicity."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(num_slots):
        candidates = [
            (
                s,
                block_counts[s],
                math.floor(block_counts[s] / w),
                math.ceil((block_counts[s] + 1) / w),
            )
            for s, w in weights.items()
        ]
        schedule.append(
            min(
                (entry for entry in candidates if entry[2] <= slot),
                key=lambda entry: entry[3],
            )
        )
        block_counts[schedule[-1][0]] += 1
    return schedule


@pytest.mark.parametrize(
    "shares", [{"a": 5, "b": 3, None: 2}, {"a": 14, **dict.fromkeys("bcdefgh", 2)}]
)
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    spark, shares
):
    rows = fair_schedule(
        make_documents_by_source(spark, {source: 40 for source in shares} | {"a": 99}),
        MixTargets(shares),
        2,
    ).collect()
    expected = brute_force_schedule(shares, max(row.slot for row in rows) + 20)
    assert all(
        expected[row.slot] == (row.source, row.block, row.release, row.deadline)
        for row in rows
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert Counter(Counter(row.slot for row in rows).values()) == {
        2: len(rows) // 2,
        1: 1,
    }

    source_by_slot = {row.slot: row.source for row in rows}
    first_gap = min(set(range(len(expected))) - set(source_by_slot))
    assert all(row.in_mix == (row.slot < first_gap) for row in rows)
    block_counts = Counter()
    for slot in range(first_gap):
        block_counts[source_by_slot[slot]] += 1
        assert all(
            abs(block_counts[s] - (slot + 1) * Fraction(share, sum(shares.values())))
            < 1
            for s, share in shares.items()
        )


def test_missing_sources_are_ignored_and_unlisted_sources_are_not_scheduled(spark):
    rows = fair_schedule(
        make_documents_by_source(spark, {"a": 3, "b": 1, "c": 2}),
        MixTargets({"a": 3, "gone": 5, "b": 1}),
        1,
    ).collect()
    assert Counter(
        (row.source, row.weight, row.slot is None, row.in_mix) for row in rows
    ) == {
        ("a", 0.75, False, True): 3,
        ("b", 0.25, False, True): 1,
        ("c", 0.0, True, False): 2,
    }


def test_tempering_downweights_largest_source(spark):
    small_sources = [f"small{i}" for i in range(4)]
    docs_df = make_documents_by_source(
        spark, {"large": 400, "middle": 100, **dict.fromkeys(small_sources, 25)}
    )
    targets = compute_tempered_targets(docs_df, keep=1 / 3)
    quotas = {"large": 80, "middle": 40, **dict.fromkeys(small_sources, 20)}
    assert (
        dict(targets.weights.collect()) == pytest.approx(quotas)
        and targets.budget == 200
    )
    source_order = [
        row.source for row in mix_sources(docs_df, targets, block_docs=1).collect()
    ]
    assert source_order == [source for source, *_ in brute_force_schedule(quotas, 200)]


def test_thousands_of_sources_stay_within_one_block_of_target(spark):
    target_weights = {"hot": 2500.5, None: 70.0} | {
        f"light{i}": 1 + i / 2000 for i in range(3000)
    }
    docs_df = make_documents_by_source(
        spark,
        {source: math.ceil(2 * weight) for source, weight in target_weights.items()},
    )
    weights_df = spark.createDataFrame(
        list(target_weights.items()), "source string, weight double"
    )
    rows = fair_schedule(docs_df, MixTargets(weights_df), 1).collect()
    total_weight = sum(target_weights.values())

    actual_weights = {
        row.source: Fraction(row.weight).limit_denominator(10**7) for row in rows
    }
    assert sum(actual_weights.values()) == 1
    assert all(
        abs(actual_weights[source] * total_weight / weight - 1) < 0.044
        for source, weight in target_weights.items()
    )
    for row in rows:
        weight = actual_weights[row.source]
        assert (row.release, row.deadline) == (
            math.floor(row.block / weight),
            math.ceil((row.block + 1) / weight),
        )
        # A source lags its target most just before one of its slots, and leads it most just after.
        assert (
            row.slot * weight - row.block < 1
            and row.block + 1 - (row.slot + 1) * weight < 1
        )

    slots = {row.slot for row in rows}
    first_gap = min(set(range(len(rows) + 1)) - slots)
    assert len(slots) == len(rows) == docs_df.count()
    assert all(row.in_mix == (row.slot < first_gap) for row in rows)


def test_tiny_source_is_fully_included_without_truncating_mix(spark):
    docs_df = make_documents_by_source(spark, {"large": 1000, "middle": 249, None: 1})
    mixed_df = mix_sources(docs_df, compute_tempered_targets(docs_df), block_docs=1)
    # The large source's quota is 1250 * sqrt(1000) / (sqrt(1000) + sqrt(249) + 1) documents.
    assert Counter(row.source for row in mixed_df.collect()) == {
        "large": 817,
        "middle": 249,
        None: 1,
    }


@pytest.mark.parametrize(
    "sizes", [{"only": 37}, dict.fromkeys("abcdefg", 10)], ids=["one", "equal"]
)
def test_keeps_all_documents_when_corpus_matches_targets(sizes, side_by_side):
    def check(spark, sizes):
        docs_df = make_documents_by_source(spark, sizes)
        assert (
            Counter(
                row.source
                for row in mix_sources(
                    docs_df, compute_tempered_targets(docs_df)
                ).collect()
            )
            == sizes
        )

    side_by_side(check)


def test_quotas_below_one_document_still_fill_the_budget(spark):
    sizes = {f"site{i}": 1 for i in range(50)}
    assert (
        fair_schedule(make_documents_by_source(spark, sizes), MixTargets(sizes, 20))
        .filter("in_mix")
        .count()
        == 20
    )


def test_source_with_fractional_share_meets_its_quota(spark):
    # At a resolution of 100, the rare source's exact share is 1.9.
    sizes = {"common": 1962, "rare": 38}
    rows = (
        fair_schedule(
            make_documents_by_source(spark, sizes),
            MixTargets(sizes, 2000, resolution=100),
            1,
        )
        .filter("in_mix")
        .collect()
    )
    assert Counter(row.source for row in rows) == sizes
    assert all(row.release <= row.slot < row.deadline for row in rows)
    rare_positions = [
        position
        for position, row in enumerate(sorted(rows, key=lambda row: row.slot))
        if row.source == "rare"
    ]
    assert all(
        position * Fraction(38, 2000) - num_scheduled < 1
        for num_scheduled, position in enumerate(rare_positions)
    )


def test_job_schedules_every_document_without_python_udfs(
    spark, sample_dir, sample_texts
):
    schedule_df = queries.source_mix(spark, sample_dir)
    assert set(
        collect_by_doc_id(schedule_df.filter("slot IS NOT NULL"), "slot")
    ) == set(sample_texts)
    assert not any(
        keyword in schedule_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "RDD")
    )


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_negative_and_non_finite_weights(no_docs, weight):
    with pytest.raises(ValueError, match="finite and not negative"):
        fair_schedule(no_docs, MixTargets({"a": weight}))


def test_handles_edge_case_rows(odd_docs):
    schedule_df = fair_schedule(odd_docs, compute_tempered_targets(odd_docs)).filter(
        "slot IS NOT NULL"
    )
    assert collect_by_doc_id(schedule_df, "source") == dict.fromkeys(
        EDGE_CASE_TEXTS, "web"
    ) | {0: None}


def test_handles_empty_table(no_docs):
    assert fair_schedule(no_docs, compute_tempered_targets(no_docs)).count() == 0
