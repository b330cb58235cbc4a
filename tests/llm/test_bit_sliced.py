import math
import random

import duckdb
import pyarrow as pa

from shoptrail.llm import queries
from shoptrail.llm.bit_sliced import build_index, quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])


def run_search(spark, rows, k, block_rows=16_384, block_queries=512) -> list[tuple]:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    vectors_df = quantize(with_conflicting_columns(spark.createDataFrame(table)))
    return sorted(
        map(
            tuple,
            top_inner_products(
                build_index(vectors_df, block_rows), vectors_df, k, block_queries
            ).collect(),
        )
    )


def brute_force_top_k(rows, k) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            expected.append(
                (
                    query_id,
                    rank,
                    vec_id,
                    scores[vec_id] if abs(scores[vec_id]) < 2**63 else None,
                )
            )
    return expected


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL)
    result_df = queries.top_inner_products(spark, sample_dir)
    assert result_df.dtypes == list(
        zip(expected.columns, ["bigint", "int", "bigint", "bigint"])
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_breaks_ties_by_smallest_id_within_and_across_blocks(spark):
    rng = random.Random(1)
    vectors = [rng.choices([-0.7, -0.0001, 0.0, 0.3], k=4) for _ in range(200)] + [
        [0.3, 0.3, 0.0, -0.7]
    ] * 100
    rows = list(zip(rng.sample(range(-500, 500), 300), vectors))
    assert run_search(
        spark, rows, 7, block_rows=70, block_queries=90
    ) == brute_force_top_k(rows, 7)


def test_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    valid_rows = [
        (1, [1.0, -2.0]),
        (2, []),
        (3, [0.5]),
        (4, [0.1, 0.2, 9.0] * 700),
        (5, [4e9, -1e9]),
        (6, [5e9, 0.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf]),
        (11, [1e30]),
        (None, [1.0]),
    ]
    duplicate_id_rows = [(1, [1.0, -2.0]), (3, [0.6])]
    assert run_search(
        spark, valid_rows + invalid_rows + duplicate_id_rows, 10
    ) == brute_force_top_k(valid_rows, 10)


def test_single_vector_or_empty_table_returns_no_results(spark):
    assert run_search(spark, [(0, [1.0])], 10) == run_search(spark, [], 10) == []
