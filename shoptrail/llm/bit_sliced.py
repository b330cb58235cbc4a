"""Exact top-k inner-product search over a bit-sliced index.

Each block of rows stores one bitmap per dimension and bit position. Query scores are summed from those bitmaps with
full adders, 64 rows per machine word, and the top rows are selected by scanning from the most significant bit. See
Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).
"""

import math
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import expand_counts
from shoptrail.llm.tables import deduplicate_by_id, spill, get_shuffle_partitions
from shoptrail.llm.tasks import Batches, Columns, map_batches, ship_package
from shoptrail.plans.groups import get_top_n_per_group

SCALE = 1024
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 512
MAX_COMPONENT = 2.0**53


def quantize(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``(vec_id, components)``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Vectors are dropped if they are null or contain a null, a non-finite value or a scaled magnitude of 2**53 or more.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    valid_vectors = deduplicated.filter(
        F.forall(scaled, lambda x: F.abs(x) < MAX_COMPONENT)
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("components"),
    )


def build_index(vectors: DataFrame, rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Build a bit-sliced index of quantized vectors, with one row per block of about ``rows_per_block`` vectors."""
    ship_package(vectors.sparkSession)
    blocked_vectors, _ = _assign_blocks(vectors, rows_per_block)
    return spill(
        blocked_vectors.groupBy("block").applyInArrow(
            _bit_slice_block, "ids binary, lows array<long>, slices binary"
        )
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, k: int, queries_per_block: int = BLOCK_QUERIES
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each quantized query's top ``k`` matches by inner product.

    Each pair of query block and index block is searched within a task, so neither side has to fit on one machine.
    A query never matches its own id, and ties go to the smaller id. Vectors of unequal length are zero-padded. A score
    that overflows 64 bits is ranked exactly but returned as null. If there are fewer than ``k`` candidates, all are
    returned. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocked_queries, num_query_blocks = _assign_blocks(queries, queries_per_block)
    query_blocks = blocked_queries.groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "components")).alias("queries")
    )
    num_partitions = get_shuffle_partitions(index.sparkSession)
    num_stripes = math.ceil(4 * num_partitions / num_query_blocks)
    index_blocks = index.withColumn("stripe", F.pmod(F.hash("ids"), num_stripes))
    index_blocks = index_blocks.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    query_blocks = query_blocks.withColumn(
        "stripe", F.explode(index_blocks.select(F.collect_set("stripe")).scalar())
    )
    tiles = index_blocks.repartition(num_partitions, "stripe", "block").join(
        query_blocks.hint("merge"), ["stripe", "block"]
    )
    candidates = map_batches(
        tiles,
        partial(_search_tiles, k=k),
        "query_id long, vec_id long, score decimal(38,0)",
    )
    top_matches = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    )
    return top_matches.select(
        "query_id",
        F.col("rank_no").alias("rank"),
        "vec_id",
        F.col("score").try_cast("long"),
    )


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the attributes in ``slices[attribute, bit]`` as bit slices, least significant first.

    Weights must be non-negative. Each set bit of a weight contributes its attribute's slices, shifted. The bitmaps at
    each bit position are then reduced three at a time by carry-save adders, and carries propagate to the next position.
    """
    _, num_bits, num_words = slices.shape
    attributes, shifts = np.nonzero(
        (weights[:, None] >> np.arange(int(weights.max()).bit_length())) & 1
    )
    bit_positions = (shifts[:, None] + np.arange(num_bits)).ravel()
    bitmap_indices = (attributes[:, None] * num_bits + np.arange(num_bits)).ravel()
    max_sum = sum(weights.tolist()) * ((1 << num_bits) - 1)
    sum_slices = np.zeros((max_sum.bit_length(), num_words), np.uint64)
    carries = []
    for position in range(len(sum_slices)):
        addends = np.concatenate(
            [
                slices.reshape(-1, num_words)[
                    bitmap_indices[bit_positions == position]
                ],
                *carries,
            ]
        )
        carries = []
        while num_adders := len(addends) // 3:
            a = addends[:num_adders]
            b = addends[num_adders : 2 * num_adders]
            c = addends[2 * num_adders : 3 * num_adders]
            partial_sum = a ^ b
            carries.append((a & b) | (partial_sum & c))
            c ^= partial_sum
            addends = addends[2 * num_adders :]
        if len(addends) == 2:
            carries.append(addends[:1] & addends[1:])
        sum_slices[position] = np.bitwise_xor.reduce(addends)
    return sum_slices


def top_k_rows(score_slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the ``k`` eligible rows with the highest bit-sliced scores. Ties go to earlier rows."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in score_slices[::-1]:
        candidates = selected | (tied & bit_slice)
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = candidates, tied & ~bit_slice
    return np.concatenate((_set_bit_positions(selected), _set_bit_positions(tied)))[:k]


def _assign_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    num_blocks = max(1, math.ceil(vectors.count() / block_size))
    return (
        vectors.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")
        ),
        num_blocks,
    )


def _bit_slice_block(block: pa.Table) -> pa.Table:
    """Bit-slice a block in id order, subtracting each dimension's minimum so that no sign bit is needed."""
    block = block.sort_by("vec_id")
    components = block["components"].combine_chunks()
    rows, dimensions = expand_counts(components.value_lengths().to_numpy())
    values = np.zeros((dimensions.max(initial=0) + 1, block.num_rows), np.int64)
    values[dimensions, rows] = components.flatten().to_numpy()
    min_values = values.min(axis=1)
    values -= min_values[:, None]
    bit_positions = range(max(1, int(values.max()).bit_length()))
    slices = np.stack(
        [_pack_bitmap((values & (1 << position)) != 0) for position in bit_positions],
        axis=1,
    )
    return pa.table(
        {
            "ids": [block["vec_id"].to_numpy().tobytes()],
            "lows": [min_values],
            "slices": [slices.tobytes()],
        }
    )


def _search_tiles(batches: Batches, k: int) -> Columns:
    for batch in batches:
        for row in range(batch.num_rows):
            [tile] = batch.slice(row, 1).to_pylist()
            if matches := _search_tile(np.frombuffer(tile["ids"], np.int64), tile, k):
                yield zip(*matches)


def _search_tile(ids: np.ndarray, tile: dict, k: int) -> list[tuple]:
    min_values = tile["lows"]
    slices = np.frombuffer(tile["slices"], np.uint64).reshape(
        len(min_values), -1, math.ceil(len(ids) / 64)
    )
    # A negative weight uses the attribute's bitwise complement, which offsets every row's score by the same constant.
    signed_slices = np.concatenate((slices, ~slices))
    all_ones = (1 << slices.shape[1]) - 1
    matches = []
    for query in tile["queries"]:
        weights = (query["components"] + [0] * len(min_values))[: len(min_values)]
        score_offset = sum(
            weight * (min_value + all_ones * (weight < 0))
            for weight, min_value in zip(weights, min_values)
        )
        score_slices = weighted_sum(
            signed_slices, np.maximum(np.outer([1, -1], weights).ravel(), 0)
        )
        for row in top_k_rows(
            score_slices, _pack_bitmap(ids != query["vec_id"]), k
        ).tolist():
            bits = ((score_slices[:, row // 64] >> (row % 64)) & 1).tolist()
            score = score_offset + sum(
                bit << position for position, bit in enumerate(bits)
            )
            matches.append((query["vec_id"], ids[row], Decimal(score)))
    return matches


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    padded = np.zeros((*mask.shape[:-1], 64 * math.ceil(mask.shape[-1] / 64)), bool)
    padded[..., : mask.shape[-1]] = mask
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
