from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import near_dedup, queries
from shoptrail.llm.arrays import mix64
from shoptrail.llm.dart_minhash import signature
from shoptrail.llm.near_dedup import Similarity, near_duplicates
from shoptrail.llm.text import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)
from tests.test_scale import collect_tasks_by_stage

COLUMNS = ("class_id", "class_size", "kept")


def brute_force_near_dedup(texts: dict[int, str]) -> dict:
    shingle_counts = {}
    for doc_id, text in texts.items():
        tokens = split_words(text) or [" ".join(text.split())]
        shingle_counts[doc_id] = Counter(
            tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
        )
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if overlap and 5 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - overlap
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {
        doc_id: (min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    }


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [4]),
        ([0.25, 2.5, 0.5], [0.75, 1.5, 0]),
        ([3] * 5000, [2] * 5000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    elements = mix64(np.arange(len(ours), dtype=np.uint64))
    ours = np.array(ours)
    theirs = np.array(theirs)
    match_rate = np.mean(
        signature(elements, ours, 4096) == signature(elements, theirs, 4096)
    )
    assert match_rate == pytest.approx(
        np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum(), abs=0.03
    )


def test_tuning_lsh_bands_improves_recall_at_low_threshold():
    def count_candidate_pairs(similarity: Similarity) -> int:
        num_hashes = similarity.bands * similarity.band_rows
        num_candidates = 0
        # Each pair of sets shares 40 of 80 distinct elements (Jaccard similarity 0.5).
        for elements in mix64(np.arange(200 * 80, dtype=np.uint64)).reshape(200, 80):
            matches = signature(elements[:60], np.ones(60), num_hashes) == signature(
                elements[20:], np.ones(60), num_hashes
            )
            num_candidates += matches.reshape(similarity.bands, -1).all(axis=1).any()
        return num_candidates

    assert (
        count_candidate_pairs(Similarity()) < 150
        and count_candidate_pairs(Similarity.tuned(0.5)) == 200
    )
    assert Similarity.tuned(0.8) == Similarity()
    with pytest.raises(ValueError, match="too few"):
        Similarity.tuned(0.01)


def test_intersection_sizes_are_exact_for_rare_and_common_items():
    rng = np.random.default_rng(1)
    sets = [
        np.flatnonzero(rng.random(6000) < np.linspace(0, 1, 6000)) for _ in range(40)
    ]
    overlaps = near_dedup._intersection_sizes(sets)
    assert all(
        overlaps[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(40), 2)
    )


def test_clustering_uses_inclusive_threshold_shingle_counts_and_transitive_matches(
    spark,
):
    def make_prefix(seed: int, num_shingles: int) -> str:
        return " ".join(generate_text(seed, 200).split()[: num_shingles + 4])

    texts = [
        make_prefix(1, 100),
        make_prefix(1, 80).upper(),
        make_prefix(1, 64),
        make_prefix(2, 100),
        make_prefix(2, 79),
    ]
    texts += [f"{generate_text(3, 40)} " * 2, f"{generate_text(3, 40)} " * 4]
    cluster_ids = collect_by_doc_id(
        near_duplicates(make_documents_df(spark, enumerate(texts))), "class_id"
    )
    assert cluster_ids == dict(enumerate([0, 0, 0, 3, 4, 5, 6]))


def test_finds_all_matches_in_large_candidate_groups(spark):
    passage = generate_text(1, 150)
    texts = [
        replace_random_words(generate_text(2, 200), seed, 1 + seed % 6)
        for seed in range(60)
    ] + [generate_text(2, 200)] * 60
    texts += [f"{passage} {generate_text(100 + seed, 45)}" for seed in range(40)]
    texts += [replace_random_words(text, 5, 3) for text in texts[-20:]]
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        Similarity(block_docs=3, block_shingles=600),
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_near_dedup(
        dict(enumerate(texts))
    )


def test_tiles_cover_cross_cluster_pairs_without_self_joining_large_cluster(
    spark, tmp_path
):
    cluster_ids = [0] + [1] * 600 + [601, 602, 602]
    rows = [
        (0, doc_id, 5000 if doc_id == 300 else 100, cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    members_df = spark.createDataFrame(
        rows, "pivot long, doc_id long, cost long, class_id long"
    )
    tiles = defaultdict(list)
    for row in near_dedup._build_cross_cluster_tiles(
        members_df, Similarity(block_shingles=300), str(tmp_path)
    ).collect():
        tiles[tuple(row.tile)].append(row.doc_id)
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs >= {
        (a, b)
        for a, b in combinations(range(len(cluster_ids)), 2)
        if cluster_ids[a] != cluster_ids[b]
    }
    # Only two of the 202 blocks contain documents outside the large cluster.
    assert len(tiles) <= 2 * 202 and max(map(len, tiles.values())) == 6


def test_texts_without_candidates_are_not_shuffled(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "documents")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [generate_text(seed, 5000) for seed in range(60)]
    make_documents_df(
        session, enumerate([*texts, replace_random_words(texts[0], 1, 5)])
    ).write.parquet(path)

    def run_near_dedup():
        near_duplicates(session.read.parquet(path)).write.parquet(f"{tmp_path}/classes")
        return session.read.parquet(f"{tmp_path}/classes")

    tasks = [
        task
        for stage in collect_tasks_by_stage(session, run_near_dedup).values()
        for task in stage
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < sum(map(len, texts)) / 4
    )
    assert collect_by_doc_id(
        session.read.parquet(f"{tmp_path}/classes"), "class_id"
    ) == {n: n % 60 for n in range(61)}


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_by_doc_id(
        queries.near_duplicates(spark, sample_dir), *COLUMNS
    ) == brute_force_near_dedup(sample_texts)


def test_handles_edge_case_rows(odd_docs):
    assert collect_by_doc_id(
        near_duplicates(odd_docs), *COLUMNS
    ) == brute_force_near_dedup(EDGE_CASE_TEXTS)


def test_handles_empty_table(no_docs):
    assert collect_by_doc_id(near_duplicates(no_docs), *COLUMNS) == {}
