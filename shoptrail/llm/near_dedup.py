"""Near-duplicate clustering: DartMinHash LSH generates candidates, and exact weighted Jaccard similarity verifies them.

Candidate pairs are never materialised. LSH buckets with the same minimum document id (the pivot) form a candidate
group, whose texts are compared in tiles of bounded size; a tile emits only enough edges to connect its similar texts.
A multi-tile group is resolved once it forms a single cluster. Otherwise its documents that could still match another
cluster are also compared across tiles, so no candidate is dropped regardless of bucket size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import run_start_mask
from shoptrail.llm.dart_minhash import (
    signature,
    split_into_unit_intervals,
    weighted_shingles,
)
from shoptrail.llm.tables import (
    select_doc_texts,
    spill,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
    exclude_documents,
)
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.plans.folds import max_agg, min_agg, total
from shoptrail.plans.graphs import connected_components
from shoptrail.plans.groups import (
    salt,
    split_by_candidate_keys,
    with_group_aggregates,
    join_skewed_lookup,
)
from shoptrail.plans.scratch import temporary_folder

_CHUNK_BYTES = 2 << 20
# For block sizing, a long text with few words costs one shingle per this many characters.
_CHARS_PER_SHINGLE = 16
_RARE_ITEM_THRESHOLD = 16
_COLUMN_BATCH_SIZE = 2048
_EPSILON = 1e-6


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings: similarity threshold, LSH parameters and per-task size limits.

    With 24 bands of 5 rows, the false negative rate is 1 in 14,000 at a similarity of exactly 0.8, and 1 in two billion
    at 0.9. A block holds about ``block_docs`` documents or ``block_shingles`` shingles, and a tile one or two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    block_docs: int = 1000
    block_shingles: int = 500_000

    @classmethod
    def tuned(
        cls,
        threshold: float,
        shingle_words: int = shingle_words,
        max_miss_rate: float = 1e-4,
    ) -> "Similarity":
        """Return the most selective settings whose false negative rate at ``threshold`` is at most ``max_miss_rate``.

        The default bands suit thresholds of 0.8 and above. At 0.5 they would miss about half of the pairs.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and not above 1")
        num_hashes = cls.bands * cls.band_rows
        for rows in range(num_hashes, 0, -1):
            if (1 - threshold**rows) ** (num_hashes // rows) <= max_miss_rate:
                return cls(threshold, shingle_words, num_hashes // rows, rows)
        raise ValueError(
            f"{num_hashes} hashes are too few for a threshold of {threshold}"
        )


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the minimum id in its cluster), ``class_size`` and ``kept``.

    Two documents share an edge if the Jaccard similarity of their frequency-weighted word shingles meets the threshold,
    ignoring case and punctuation. Each connected component is a cluster.

    Null texts are treated as empty, and blank texts form one cluster. A text shorter than a shingle matches only texts
    with the same words, and long texts are not truncated. Rows with a null id are dropped, the rest are deduplicated
    by id, other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(select_doc_texts(docs), similarity)
    with_sizes = with_group_aggregates(
        clusters, ["class_id"], salt("doc_id"), class_size=total(F.lit(1))
    )
    return with_sizes.select(
        "doc_id",
        "class_id",
        "class_size",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per cluster, as selected by :func:`near_duplicates`, with all columns unchanged."""
    return exclude_documents(
        docs,
        _cluster_documents(select_doc_texts(docs), similarity).filter(
            F.col("doc_id") != F.col("class_id")
        ),
    )


def _cluster_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(doc_id, class_id)``. Documents with identical shingles are represented by the one with the lowest id."""
    with temporary_folder(texts.sparkSession, "near-duplicates") as folder:
        hash_fn = partial(_compute_signatures, similarity=similarity)
        hashed = spill(
            map_batches(
                texts,
                hash_fn,
                "doc_id long, digest binary, cost long, bands array<long>",
            ),
            folder,
        )
        docs = with_group_aggregates(
            hashed,
            ["digest"],
            salt("doc_id"),
            twin=min_agg("doc_id"),
            twins=total(F.lit(1)),
        )
        docs = spill(docs.drop("digest"), folder)
        representatives = docs.filter(F.col("doc_id") == F.col("twin"))
        members = _build_candidate_groups(representatives, similarity, folder)
        # Most documents have no candidate match, so keep their texts out of the joins below.
        candidates, _ = split_by_candidate_keys(
            texts, F.col("doc_id"), members.select("doc_id")
        )
        candidates = spill(candidates, folder)
        tiles = members.select(
            "pivot", F.pmod(F.xxhash64("doc_id"), "blocks").alias("tile"), "doc_id"
        )
        roots = connected_components(
            spill(_find_duplicate_edges(tiles, candidates, similarity), folder)
        )
        unresolved = _filter_unresolved_members(members, roots, folder)
        if not unresolved.isEmpty():
            eligible = _prune_candidates(unresolved, candidates, similarity, folder)
            tiles = spill(
                _build_cross_cluster_tiles(eligible, similarity, folder), folder
            )
            roots = connected_components(
                spill(
                    _find_duplicate_edges(tiles, candidates, similarity), folder
                ).union(roots)
            )
        clusters = _with_cluster_id(
            representatives.select("twin", "twins"), "twin", roots
        )
        return spill(
            join_skewed_lookup(
                docs.select("doc_id", "twin"), clusters, ["twin"], "twins", folder
            ).drop("twin")
        )


def _build_candidate_groups(
    signatures: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Return ``(pivot, doc_id, cost, blocks)``: the members of each pivot's buckets and the group's block count."""
    entries = signatures.select("doc_id", "cost", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    with_pivots = join_skewed_lookup(
        entries, buckets.filter("members > 1"), ["bucket"], "members", folder
    )
    members = spill(
        with_pivots.filter(F.isnotnull("pivot"))
        .select("pivot", "doc_id", "cost")
        .distinct(),
        folder,
    )
    with_group_cost = with_group_aggregates(
        members, ["pivot"], salt("doc_id"), load=total("cost")
    )
    num_blocks = F.ceil(F.col("load") / similarity.block_shingles)
    return spill(
        with_group_cost.select(*members.columns, num_blocks.alias("blocks")), folder
    )


def _with_cluster_id(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", key), key, "left")
    return joined.select(*df.columns, F.coalesce("root", key).alias("class_id"))


def _filter_unresolved_members(
    members: DataFrame, roots: DataFrame, folder: str
) -> DataFrame:
    """Return the members of candidate groups that span multiple blocks and still contain multiple clusters."""
    groups = _with_cluster_id(
        members.filter("blocks > 1").drop("blocks"), "doc_id", roots
    )
    bounds = with_group_aggregates(
        groups,
        ["pivot"],
        salt("doc_id"),
        low=min_agg("class_id"),
        high=max_agg("class_id"),
    )
    return spill(
        bounds.filter(F.col("low") != F.col("high")).select(*groups.columns), folder
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Keep members that can still match: the fraction of their shingles found in other clusters meets the threshold.

    This prunes, in linear time, the many unrelated documents that hash to one bucket because of shared boilerplate.
    """
    shingles = map_batches(
        members.select("doc_id", "class_id").distinct().join(texts, "doc_id"),
        partial(_extract_shingles, shingle_words=similarity.shingle_words),
        "doc_id long, class_id long, shingle long, weight long",
    )
    shingles = spill(shingles, folder)
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("class_id") != F.max("class_id")).alias("is_shared"),
    )
    flagged = join_skewed_lookup(
        shingles, shingle_stats.filter("is_shared"), ["shingle"], "holders", folder
    )
    margin = F.sum(
        F.when(F.col("is_shared"), F.col("weight"))
    ) - similarity.threshold * F.sum("weight")
    eligible = (
        flagged.groupBy("doc_id")
        .agg(margin.alias("surplus"))
        .filter(F.col("surplus") > -_EPSILON)
    )
    return spill(members.join(eligible, "doc_id", "left_semi"), folder)


def _build_cross_cluster_tiles(
    members: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Build tiles that cover every cross-cluster pair within each candidate group.

    Blocks are ordered by cluster, and each is paired only with blocks from the end of its first cluster onwards. Blocks
    within one cluster are never paired, so the tile count for a large cluster with a few outliers is linear in its size.
    """
    block_size = similarity.block_shingles
    # Cap each member's cost at one block so that no block is empty.
    cost = F.least("cost", F.lit(block_size))
    ranked = with_exclusive_prefix_sum(
        members, "before", cost, ["class_id", "doc_id"], ["pivot"], folder
    )
    blocked = spill(
        ranked.withColumn("block", F.floor(F.col("before") / block_size)), folder
    )

    runs = blocked.groupBy("pivot", "class_id", "block").agg(
        F.max(F.col("before") + cost).alias("end")
    )
    runs = with_group_aggregates(
        runs, ["pivot", "class_id"], salt("block"), class_end=max_agg("end")
    )
    blocks = runs.groupBy("pivot", "block").agg(
        F.min("class_end").alias("class_end"), F.max("end").alias("end")
    )
    blocks = with_group_aggregates(
        blocks,
        ["pivot"],
        salt("block"),
        last_block=max_agg("block"),
        last_end=max_agg("end"),
    )
    to_pair = blocks.filter("class_end < last_end").repartition(
        get_shuffle_partitions(members.sparkSession), "pivot", "block"
    )
    pairs = to_pair.withColumn(
        "other",
        F.explode(F.sequence(F.floor(F.col("class_end") / block_size), "last_block")),
    )

    tile_key = F.array("block", "other")
    sides = pairs.select(
        "pivot",
        tile_key.alias("tile"),
        F.explode(F.array_distinct(tile_key)).alias("side"),
    )
    return (
        sides.withColumnRenamed("side", "block")
        .join(blocked, ["pivot", "block"])
        .select("pivot", "tile", "doc_id")
    )


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = _find_component_roots(
            _build_adjacency_matrix(tile["text"].to_pylist(), similarity)
        )
        is_duplicate = ids[roots] != ids
        return pa.table({"node": ids[is_duplicate], "other": ids[roots[is_duplicate]]})

    tile_texts = tiles.join(texts, "doc_id").repartition(
        get_shuffle_partitions(texts.sparkSession), "pivot", "tile"
    )
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "node long, other long"
    )


def _compute_signatures(batches: Batches, similarity: Similarity) -> Columns:
    min_cost = similarity.block_shingles // similarity.block_docs
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        rows = []
        for text in batch["text"].to_pylist():
            shingles, weights = weighted_shingles(text, similarity.shingle_words)
            hashes = signature(
                shingles, weights, similarity.bands * similarity.band_rows
            )
            bands = hashes.reshape(similarity.bands, -1).sum(axis=1).view(np.int64)
            digest = xxhash.xxh3_128_digest(shingles.tobytes() + weights.tobytes())
            rows.append(
                (
                    digest,
                    max(int(weights.sum()), len(text) // _CHARS_PER_SHINGLE, min_cost),
                    bands,
                )
            )
        yield batch["doc_id"], *zip(*rows)


def _extract_shingles(batches: Batches, shingle_words: int) -> Columns:
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        shingles, weights = zip(
            *(
                weighted_shingles(text, shingle_words)
                for text in batch["text"].to_pylist()
            )
        )
        doc_keys = batch.select(["doc_id", "class_id"]).take(
            np.repeat(range(len(weights)), list(map(len, weights)))
        )
        yield *doc_keys.columns, np.concatenate(shingles).view(
            np.int64
        ), np.concatenate(weights)


def _build_adjacency_matrix(texts: list[str], similarity: Similarity) -> np.ndarray:
    """Return a boolean matrix marking the pairs of texts in a tile that meet the similarity threshold."""
    bags = [
        split_into_unit_intervals(*weighted_shingles(text, similarity.shingle_words))[0]
        for text in texts
    ]
    sizes = np.array([len(bag) for bag in bags])
    overlaps = _intersection_sizes(bags)
    return overlaps + _EPSILON >= similarity.threshold * (
        sizes[:, None] + sizes - overlaps
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes (off-diagonal only). Rare items are counted directly, common ones by matmul."""
    items = np.concatenate(sets)
    order = items.argsort()
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    item_ids = np.cumsum(run_start_mask(items[order]))
    item_freqs = np.bincount(item_ids)[item_ids]

    overlaps = np.zeros((len(sets), len(sets)))
    is_rare = (item_freqs > 1) & (item_freqs <= _RARE_ITEM_THRESHOLD)
    rare_item_ids = item_ids[is_rare]
    rare_set_ids = set_ids[is_rare]
    for offset in range(1, min(len(sets), _RARE_ITEM_THRESHOLD)):
        matches = np.flatnonzero(rare_item_ids[offset:] == rare_item_ids[:-offset])
        np.add.at(
            overlaps.reshape(-1),
            rare_set_ids[matches] * len(sets) + rare_set_ids[matches + offset],
            1.0,
        )
    overlaps = overlaps + overlaps.T

    is_common = item_freqs > _RARE_ITEM_THRESHOLD
    columns = np.cumsum(run_start_mask(item_ids[is_common])) - 1
    rows = set_ids[is_common]
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch_slice = slice(*columns.searchsorted([start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sets), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
