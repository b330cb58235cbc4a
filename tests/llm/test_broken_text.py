"""Tests for invalid UTF-8, which appears in crawled data because neither Parquet nor Spark validates strings."""

import hashlib

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.tables import read_documents
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_text

# Synthetic corruption: two bytes that are never valid in UTF-8, and a truncated multi-byte character.
INVALID_UTF8_SUFFIXES = {1: b"\xff", 2: b"\xfe", 3: b"\xff", 4: b"\xe6\x97"}
TEXT_PREFIX = f"Released under the MIT License. {generate_text(1, 40)} "
TEXTS = {
    doc_id: TEXT_PREFIX.encode() + suffix
    for doc_id, suffix in INVALID_UTF8_SUFFIXES.items()
}
TEXT_DECODING_QUERIES = [
    queries.predicted_languages,
    queries.found_licenses,
    queries.near_duplicates,
    queries.repeated_sentences,
    queries.packed_sequences,
    queries.stored_tokens,
]


def write_corpus(spark: SparkSession, output_dir, texts: dict[int, bytes]) -> str:
    docs_df = make_documents_df(
        spark,
        [(doc_id, text.hex(), "aa", "web") for doc_id, text in texts.items()],
        partitions=1,
    )
    docs_df.withColumn("text", F.unhex("text").cast("string")).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def broken_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("broken"), TEXTS)


@pytest.fixture(scope="module")
def mended_dir(spark, tmp_path_factory) -> str:
    valid_texts = {
        doc_id: text.decode(errors="replace").encode() for doc_id, text in TEXTS.items()
    }
    return write_corpus(spark, tmp_path_factory.mktemp("mended"), valid_texts)


@pytest.mark.parametrize("job", TEXT_DECODING_QUERIES)
def test_invalid_bytes_decode_to_replacement_character(
    job, side_by_side, broken_dir, mended_dir
):
    def check(spark, job):
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        actual = sorted(job(spark, broken_dir).collect())
        assert {row.doc_id for row in actual} == set(TEXTS)
        assert actual == sorted(job(spark, mended_dir).collect())

    side_by_side(check)


def test_exact_dedup_distinguishes_invalid_bytes(spark, broken_dir):
    actual = collect_by_doc_id(
        queries.exact_copies(spark, broken_dir), "kept", "text_sha256"
    )
    assert actual == {
        doc_id: (doc_id != 3, hashlib.sha256(text).hexdigest())
        for doc_id, text in TEXTS.items()
    }


def test_suffix_dedup_distinguishes_invalid_bytes(spark, broken_dir):
    actual = collect_by_doc_id(queries.repeated_bytes(spark, broken_dir), "n_removed")
    assert actual == {1: 0, 2: len(TEXT_PREFIX), 3: len(TEXTS[3]), 4: len(TEXT_PREFIX)}


def test_language_filter_preserves_invalid_bytes(spark, broken_dir):
    filtered_df = corpus_pipeline.language_stage(
        spark, read_documents(spark, broken_dir), broken_dir
    )
    assert (
        collect_by_doc_id(
            filtered_df.withColumn("text", F.col("text").cast("binary")), "text"
        )
        == TEXTS
    )
