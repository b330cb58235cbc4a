"""Build training sequences from raw documents: language ID, exact and near deduplication, mixing and packing.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns and values. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.exact_dedup import drop_exact_copies
from shoptrail.llm.language_id import drop_unidentified, train_language_model
from shoptrail.llm.mixing import mix_sources, compute_tempered_targets
from shoptrail.llm.near_dedup import drop_near_duplicates
from shoptrail.llm.queries import packing_report
from shoptrail.llm.tables import read_documents, spill, get_write_order
from shoptrail.plans.scratch import scratch_scope, get_scratch_root


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's language labels."""
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. Drop null ids; keep one row per id."""
    return drop_exact_copies(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Drop null ids; keep one row per id."""
    return drop_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size.

    Only sources above their target share are downsampled. Null is treated as a separate source.
    """
    return mix_sources(docs, compute_tempered_targets(docs))


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack token ids into sequences of power-of-two length, in mixing order. Null text yields only the EOS token."""
    return packing_report(docs, get_write_order(docs))


STAGES = [
    ("language_id", language_stage),
    ("exact_dedup", exact_dedup_stage),
    ("near_dedup", near_dedup_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each to Parquet. Only the final table is kept."""
    docs = read_documents(spark, data_dir)
    output_root = get_scratch_root(spark)
    with scratch_scope(spark):
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = spill(
                stage(spark, docs, data_dir),
                output_root if stage_number == len(STAGES) else None,
            )
    return docs
