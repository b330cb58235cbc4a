"""Corpus table readers and DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.plans.groups import split_by_candidate_keys, get_top_n_per_group
from shoptrail.plans.scratch import materialize
from shoptrail.session import overriding

_SPILL_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def get_write_order(df: DataFrame) -> Column | None:
    """Return a sort key for the order in which Spark wrote the rows to Parquet, or None if not read from files."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    task_id = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    file_idx = F.regexp_extract(
        metadata["file_name"], r"[-.]c(\d+)(\.[a-z]\w*)?\.parquet$", 1
    ).try_cast("long")
    return F.struct(
        task_id.alias("task"),
        file_idx.alias("file"),
        metadata["row_index"].alias("row"),
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by ``content`` with nulls last.

    The duplicate check shuffles only the ids, so a table with unique ids avoids a full shuffle.
    """
    valid_df = df.filter(F.isnotnull(key))
    if valid_df.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return valid_df
    nested_df = valid_df.select(key, F.struct("*").alias("row"))
    order = [F.col("row")[content].asc_nulls_last(), F.to_json("row")]
    return get_top_n_per_group(nested_df, [key], order, 1).select("row.*")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, applying :func:`deduplicate_by_id` and replacing null text with an empty string."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), text_or_empty()
    )


def select_doc_bytes(docs: DataFrame) -> DataFrame:
    """Like :func:`select_doc_texts`, but return ``text`` as raw bytes, preserving invalid UTF-8."""
    content = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), content
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those whose ``doc_id`` is in ``excluded``, preserving all columns.

    Only candidate matches are shuffled for the anti join; all other documents bypass it.
    """
    ids = spill(excluded.select(F.col("doc_id").cast("long")))
    candidates, unmatched = split_by_candidate_keys(
        deduplicate_by_id(docs), F.col("doc_id").cast("long"), ids
    )
    ids = ids.toDF("dropped_id")
    return unmatched.union(
        candidates.join(ids, F.col("doc_id") == ids["dropped_id"], "left_anti")
    )


def spill(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Run :func:`materialize` tuned for large rows: small Arrow batches, zstd compression and shuffle file cleanup."""
    with overriding(df.sparkSession, _SPILL_SETTINGS):
        return materialize(df, folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small, CPU-heavy partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    folder: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows with the same keys.

    To handle groups of any size, rows are range-partitioned evenly and summed locally, and only one total per range
    and key is combined across partitions. ``order`` must be unique within each group, and keys must not be null.
    Range partitioning reads the input twice.
    """
    partitioned = spill(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        folder,
    )
    totals = partitioned.groupBy(*keys, "_range").agg(F.sum(value).alias("_total"))
    totals_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = totals.select(
        *keys,
        "_range",
        (F.sum("_total").over(totals_window) - F.col("_total")).alias("_base"),
    )
    local_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_base") + F.sum(value).over(local_window) - value
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, prefix_sum.alias(output_col)
    )
