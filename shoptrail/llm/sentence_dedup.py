"""Deduplicate passages with a sliding window of sentences, keeping only the first occurrence of each span."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.tables import select_doc_texts, spill
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.llm.text import sentences
from shoptrail.plans.groups import join_skewed_lookup
from shoptrail.plans.scratch import temporary_folder

_CHUNK_BYTES = 2 << 20
_SPAN_KEY = ["hash_low", "hash_high"]


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define which spans of consecutive sentences are compared.

    A span normally has ``sentences`` sentences. Spans shorter than ``min_chars`` are extended, since a few short
    sentences can repeat by chance. Fewer sentences also form a span if they reach ``long_chars``, since a chance match
    is unlikely at that length.
    """

    sentences: int = 3
    min_chars: int = 50
    long_chars: int = 200

    def spans(self, lengths: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the ``[start, end)`` sentence range of every span, given the sentence lengths."""
        offsets = [0, *accumulate(lengths)]
        for start in range(len(lengths)):
            for end in range(start + 1, len(offsets)):
                n_chars = offsets[end] - offsets[start]
                if end - start >= self.sentences and n_chars >= self.min_chars:
                    yield start, end
                    break
                if n_chars >= self.long_chars:
                    yield start, end


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from the corpus.

    Returns one row per document: ``doc_id``, ``n_sentences``, ``n_removed``, ``chars_removed`` and the remaining
    ``text``.

    Spans are compared by a 128-bit hash of their whitespace-normalised text. A sentence is removed if it is in a span
    that also occurs in a document with a smaller id, or earlier in the same document. Matching uses the original
    input, not the text left after removal. Texts without duplicates are unchanged, and removal never merges two lines.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    texts = select_doc_texts(docs)
    with temporary_folder(docs.sparkSession, "sentence-spans") as folder:
        spans = map_batches(
            texts,
            partial(_hash_spans, rule=rule),
            "hash_low long, hash_high long, doc_id long, first int, end int, is_echo boolean",
        )
        spans = spill(spans, folder)
        span_stats = spans.groupBy(*_SPAN_KEY).agg(
            F.min("doc_id").alias("owner"), F.count("*").alias("occurrences")
        )
        matched = join_skewed_lookup(
            spans,
            spill(span_stats.filter("occurrences > 1"), folder),
            _SPAN_KEY,
            "occurrences",
            folder,
        )
        duplicates = matched.filter(
            F.col("is_echo") | (F.col("doc_id") > F.col("owner"))
        )
        removed_indices = F.array_distinct(
            F.flatten(F.collect_list(F.sequence("first", F.col("end") - 1)))
        )
        removals = spill(
            duplicates.groupBy("doc_id").agg(removed_indices.alias("covered"))
        )
    return map_batches(
        texts.join(removals, "doc_id", "left"),
        _remove_sentences,
        "doc_id long, n_sentences long, n_removed long, chars_removed long, text string",
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Columns:
    """Emit one row per span with its hash. ``is_echo`` flags duplicates of an earlier span in the same document."""
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        digests, rows = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            normalised, seen = [
                " ".join(sentence.split()) for sentence in sentences(text)
            ], set()
            for start, end in rule.spans([len(sentence) for sentence in normalised]):
                digest = xxhash.xxh3_128_digest(
                    " ".join(normalised[start:end]).encode()
                )
                digests.append(digest)
                rows.append((doc_id, start, end, digest in seen))
                seen.add(digest)
        if rows:
            yield *np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T, *zip(
                *rows
            )


def _remove_sentences(batches: Batches) -> Columns:
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        rows = []
        for text, removed_indices in zip(
            batch["text"].to_pylist(), batch["covered"].to_pylist()
        ):
            doc_sentences = sentences(text)
            remaining = (
                _join_remaining_sentences(doc_sentences, set(removed_indices))
                if removed_indices
                else text
            )
            rows.append(
                (
                    len(doc_sentences),
                    len(removed_indices or ()),
                    len(text) - len(remaining),
                    remaining,
                )
            )
        yield batch["doc_id"], *zip(*rows)


def _join_remaining_sentences(
    doc_sentences: list[str], removed_indices: set[int]
) -> str:
    remaining = []
    for index, sentence in enumerate(doc_sentences):
        if index not in removed_indices:
            remaining.append(sentence)
        elif "\n" in sentence and remaining and "\n" not in remaining[-1].lstrip():
            remaining[-1] = remaining[-1].rstrip() + "\n"
    return "".join(remaining)
