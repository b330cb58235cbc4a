"""Pack training sequences by power-of-two decomposition, with no padding or cross-document attention.

See Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence Length Curriculum" (2024).
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_binary_array, lengths_to_offsets
from shoptrail.llm.tables import select_doc_texts, spill, with_exclusive_prefix_sum
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.llm.tokenizing import CHUNK_BYTES, Vocabulary

MAX_LENGTH = 2048


def pack_by_powers_of_two(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize documents and split them into chunks whose lengths are powers of two.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids``, which holds token ids of the vocabulary's ``id_type``.

    Each document is split into as many ``max_length`` chunks as fit, and the remainder by the binary representation
    of its length, longest first. Each chunk is its own sequence, so ``offset`` is 0. Sequence ids start at 0 and are
    ordered by descending length, then by the document's ``order`` if given, ``doc_id`` and ``start``. Each length
    therefore forms a bucket of consecutive ids to sample batches from.

    Null or empty text yields one chunk containing only the end token. Texts are never truncated, and duplicate texts
    are packed separately. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored,
    and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    chunks = map_batches(
        select_doc_texts(docs),
        partial(_decompose, vocabulary=vocabulary, max_length=max_length),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    chunks = spill(chunks)
    join_keys = ["length", "doc_id", "start"]
    chunk_keys = chunks.select(*join_keys)
    bucket_order = ["doc_id", "start"]
    if order is not None:
        doc_order = (
            docs.select("doc_id", order.alias("turn"))
            .groupBy("doc_id")
            .agg(F.min("turn").alias("turn"))
        )
        chunk_keys = chunk_keys.join(doc_order, "doc_id")
        bucket_order = ["turn", *bucket_order]
    sequence_ids = with_exclusive_prefix_sum(
        chunk_keys, "sequence_id", F.lit(1), [F.desc("length"), *bucket_order]
    )
    return chunks.join(sequence_ids, join_keys).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def _decompose(batches: Batches, vocabulary: Vocabulary, max_length: int) -> Columns:
    sizes = max_length >> np.arange(max_length.bit_length())
    for batch in split_batches(batches, "text", CHUNK_BYTES):
        ids, doc_offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(doc_offsets)
        counts = doc_tokens[:, None] // sizes
        counts[:, 1:] %= 2
        rows, size_idx = np.divmod(
            np.repeat(np.arange(counts.size), counts.ravel()), len(sizes)
        )
        lengths = sizes[size_idx]
        offsets = lengths_to_offsets(lengths)
        yield batch["doc_id"].take(rows), offsets[:-1] - doc_offsets[
            rows
        ], lengths, doc_tokens[rows], to_binary_array(ids, offsets)
