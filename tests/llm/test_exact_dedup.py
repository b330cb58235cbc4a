import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest

from shoptrail.llm import exact_dedup, queries
from shoptrail.llm.exact_dedup import ContentTable, drop_exact_copies, exact_copies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force_exact_dedup(texts: dict[int, str]) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return {
        doc_id: (
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_COPIES_SQL)
    result_df = queries.exact_copies(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_normalisation_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\v\f\r\nb",
        "a b ",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        "ab",
        "a\nb\n\n",
    ]
    assert collect_by_doc_id(
        exact_copies(make_documents_df(spark, enumerate(texts))), "keep_id"
    ) == dict(enumerate([0, 0, 2, 3, 4, 5, 2]))


@pytest.mark.parametrize(
    ("ids", "table_bytes"),
    [
        (range(59, -1, -1), exact_dedup.TABLE_BYTES),
        (random.Random(1).sample(range(60), 60), 1000),
    ],
    ids=["descending", "shuffled"],
)
def test_keeps_smallest_id_regardless_of_row_order(spark, ids, table_bytes):
    texts = {doc_id: generate_text(doc_id % 5, 10) for doc_id in ids}
    docs_df = spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).coalesce(2)
    assert collect_by_doc_id(
        exact_copies(docs_df, table_bytes), *COLUMNS
    ) == brute_force_exact_dedup(texts)
    assert set(collect_by_doc_id(drop_exact_copies(docs_df), "text")) == set(range(5))


def test_overflowing_buckets_are_split_until_they_fit(spark, monkeypatch):
    texts = {
        doc_id: generate_text(0 if doc_id % 3 == 0 else doc_id % 200, 10)
        for doc_id in range(600)
    }
    resolve_calls = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: resolve_calls.append(1) or original_resolve(*args),
    )
    result_df = exact_copies(make_documents_df(spark, texts.items()), table_bytes=400)
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_exact_dedup(texts)
    assert len(resolve_calls) > 2


def test_content_table_handles_fingerprint_collisions():
    table = ContentTable(max_bytes=20 * exact_dedup.ENTRY_OVERHEAD_BYTES)
    assert [table.owner(7, bytes([i]), i) for i in range(21)] == [*range(20), None]
    assert [table.owner(7, bytes([i]), 99) for i in range(21)] == [*range(20), None]


def test_handles_edge_case_rows(odd_docs):
    assert collect_by_doc_id(
        exact_copies(odd_docs), *COLUMNS
    ) == brute_force_exact_dedup(EDGE_CASE_TEXTS)


def test_handles_empty_table(no_docs):
    assert collect_by_doc_id(exact_copies(no_docs), *COLUMNS) == {}
