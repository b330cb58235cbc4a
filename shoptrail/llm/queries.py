"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes the full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    bit_sliced,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    packing,
    sentence_dedup,
    suffix_dedup,
    token_store,
)
from shoptrail.llm.tables import read_documents, read_embeddings
from shoptrail.llm.tokenizing import Vocabulary, ids_crc32
from shoptrail.plans.scratch import new_scratch_path

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.components, c.components)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalising whitespace."""
    return exact_dedup.exact_copies(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of up to 2,048 tokens."""
    return packing_report(read_documents(spark, data_dir))


def packing_report(docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Pack documents with the word-level vocabulary and return each chunk's metadata and token id checksum."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    checksum = ids_crc32(F.col("ids"), vocabulary.id_type).alias("ids_crc32")
    chunks = packing.pack_by_powers_of_two(docs, vocabulary, order=order)
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-sentence spans that occur earlier in the corpus."""
    return sentence_dedup.remove_repeated_spans(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents with sources weighted by the square root of size, downsampling only those above target."""
    docs = read_documents(spark, data_dir)
    return mixing.fair_schedule(docs, mixing.compute_tempered_targets(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store in the shared scratch folder, read it back and summarise each document."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    path = new_scratch_path(spark, "tokens")
    token_store.write_token_store(read_documents(spark, data_dir), path, vocabulary)
    checksum = ids_crc32(F.col("ids"), vocabulary.id_type).alias("ids_crc32")
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a hash of the remainder."""
    return suffix_dedup.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` 20% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def found_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, if any."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each vector whose id is divisible by 100."""
    vectors = bit_sliced.quantize(read_embeddings(spark, data_dir))
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return bit_sliced.top_inner_products(bit_sliced.build_index(vectors), queries, k=10)
