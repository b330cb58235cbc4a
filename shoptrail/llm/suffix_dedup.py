"""Exact substring deduplication across documents, using suffix arrays with hash-based comparisons.

A *window* is the substring of the minimum match length at a given position. Its *anchor* is its minimizer: the
smallest hash among its fixed-length shorter substrings. Equal windows have equal anchors, so the corpus suffix array
can be partitioned by anchor. Adjacent windows usually share an anchor and are shuffled together as one *segment*.

1. List the segments without their bytes, and keep those whose anchor occurs in more than one document.
2. Load their bytes and partition by anchor. Windows of a skewed anchor are partitioned by their own hash instead.
3. Sort each partition's suffixes so equal windows are adjacent. All but those with the lowest doc id are duplicates.
4. Remove the byte ranges covered by duplicate windows from the documents.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    expand_counts,
)
from shoptrail.llm.suffix_sort import (
    BASES,
    find_first_equal_suffixes,
    powers,
    prefix_hashes,
)
from shoptrail.llm.tables import select_doc_bytes, spill, get_shuffle_partitions
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.plans.scratch import temporary_folder

MATCH_BYTES = 50
MAX_MATCH_BYTES = 500
SKEW_THRESHOLD = 4096
MAX_HOT_ANCHORS = 1 << 18
_CHUNK_HOT_THRESHOLD = 8
_CHUNK_BYTES = 4 << 20
_STRIDE = 1 << 16
_SORT_BYTES = 1 << 19
# A span of windows is packed into one integer ("place"): the start position, then this many bits for the count.
_COUNT_BITS = 10


class _Segments(NamedTuple):
    """A batch of segments with their bytes concatenated in ``data``.

    The packed span of a single window may have a count above 1 if repeats of that window cover the span without gaps.
    """

    doc_ids: np.ndarray
    places: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def windows(self, match_bytes: int) -> np.ndarray:
        return np.diff(self.offsets) - match_bytes + 1


class _Windows(NamedTuple):
    """Comparison results, one entry per window.

    ``owners`` is the segment index, ``steps`` the offset within that segment, ``earliest`` the index of the first
    equal window, and ``is_repeat`` whether that first occurrence is in an earlier document.
    """

    owners: np.ndarray
    steps: np.ndarray
    earliest: np.ndarray
    is_repeat: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove substrings that also occur in an earlier document.

    Returns one row per document: ``doc_id``, ``n_bytes``, the merged ``removed`` ranges ``(start, end)``, and the
    ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of length ``match_bytes`` that also occurs in a
    document with a smaller id. Matching uses the original input and never crosses document boundaries; duplicates
    within one document are ignored. Removal may split a multibyte character. Anchors with more than ``crowd`` segments
    are split to mitigate skew, which does not affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= match_bytes <= MAX_MATCH_BYTES:
        raise ValueError(f"match_bytes must lie between 1 and {MAX_MATCH_BYTES}")
    spark = docs.sparkSession
    texts = select_doc_bytes(docs)
    with temporary_folder(spark, "suffixes") as folder:
        segments = _find_candidate_segments(texts, match_bytes, crowd, folder)
        partitioned = segments.filter(F.isnotnull("key")).repartition(
            get_shuffle_partitions(spark), "key"
        )
        duplicates = map_batches(
            partitioned.sortWithinPartitions("key", "doc_id"),
            partial(_sort_and_compare, match_bytes=match_bytes),
            "doc_id long, place long",
        )
        duplicates = spill(duplicates, folder).union(
            segments.filter(F.isnull("key")).select("doc_id", "place")
        )
        removals = spill(
            duplicates.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("place").alias("places"))
        )
    deduplicated = map_batches(
        texts.join(removals, "doc_id", "left"),
        partial(_remove_duplicate_ranges, match_bytes=match_bytes),
        "doc_id long, n_bytes long, start array<long>, end array<long>, kept binary",
    )
    return deduplicated.select(
        "doc_id", "n_bytes", F.arrays_zip("start", "end").alias("removed"), "kept"
    )


def _find_candidate_segments(
    texts: DataFrame, match_bytes: int, crowd: int, folder: str
) -> DataFrame:
    """Return ``(key, doc_id, place, content)`` for candidate duplicates. A null key marks a confirmed duplicate."""
    segments = map_batches(
        texts,
        partial(
            _list_segments,
            match_bytes=match_bytes,
            hot=_find_hot_anchors(texts, match_bytes, crowd),
        ),
        "anchor long, doc_id long, place long, is_hot boolean",
    )
    by_anchor = Window.partitionBy("anchor")
    is_skewed = F.max("is_hot").over(by_anchor) | (F.count("*").over(by_anchor) > crowd)
    is_shared = F.col("is_hot") | (
        F.min("doc_id").over(by_anchor) != F.max("doc_id").over(by_anchor)
    )
    key = F.when(~is_skewed, F.col("anchor"))
    shared = segments.select(
        "doc_id", "place", key.alias("key"), is_shared.alias("is_shared")
    ).filter("is_shared")
    doc_spans = (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "key")).alias("runs"))
    )
    with temporary_folder(texts.sparkSession, "segments") as temp_folder:
        candidates = map_batches(
            texts.join(spill(doc_spans, temp_folder), "doc_id"),
            partial(_fetch_segments, match_bytes=match_bytes),
            "key long, doc_id long, place long, content binary",
        )
        return spill(candidates, folder)


def _find_hot_anchors(texts: DataFrame, match_bytes: int, crowd: int) -> np.ndarray:
    """Return up to :data:`MAX_HOT_ANCHORS` anchors whose segment metadata alone would overload a single task."""

    def count_batch_anchors(batches: Batches) -> Columns:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            anchors, counts = np.unique(
                _segment_texts(batch["text"], match_bytes)[0], return_counts=True
            )
            yield anchors[counts >= _CHUNK_HOT_THRESHOLD], counts[
                counts >= _CHUNK_HOT_THRESHOLD
            ]

    counts = (
        map_batches(texts, count_batch_anchors, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_anchors = (
        counts.filter(F.col("n") > crowd)
        .orderBy(F.desc("n"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy()


def _list_segments(batches: Batches, match_bytes: int, hot: np.ndarray) -> Columns:
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        anchors, rows, spans = _segment_texts(batch["text"], match_bytes)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        is_hot = pc.is_in(anchors, pa.array(hot)).to_numpy(zero_copy_only=False)
        anchors[is_hot] ^= mix64(doc_ids[is_hot].view(np.uint64)).view(np.int64)
        yield anchors, doc_ids, spans, is_hot


def _segment_texts(
    texts: pa.Array, match_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, row index and packed span. Long runs of one anchor become several segments."""
    data, offsets = flatten(texts)
    anchor_bytes = max(1, match_bytes * 9 // 20)
    n_hashes = match_bytes - anchor_bytes + 1
    boundaries = np.concatenate((offsets, offsets - match_bytes + 1))
    segments = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - match_bytes + 1, _STRIDE):
        anchors = _sliding_minimum(
            _rolling_hash(data[base : base + _STRIDE + match_bytes - 1], anchor_bytes),
            n_hashes,
        )
        is_start = run_start_mask(anchors)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_start))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        run, part = expand_counts(-(-lengths // n_hashes))
        starts = starts[run] + part * n_hashes
        counts = np.minimum(lengths[run] - part * n_hashes, n_hashes)
        rows = offsets.searchsorted(base + starts, "right") - 1
        in_bounds = base + starts + match_bytes <= offsets[rows + 1]
        segments.append(
            np.stack(
                (
                    anchors[starts],
                    rows,
                    _pack_spans(base + starts - offsets[rows], counts),
                )
            )[:, in_bounds]
        )
    return tuple(np.ascontiguousarray(np.concatenate(segments, axis=1)))


def _fetch_segments(batches: Batches, match_bytes: int) -> Columns:
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        batch = batch.sort_by("doc_id")
        spans, keys = batch["runs"].flatten().flatten()
        runs = pa.table(
            {"row": batch["runs"].value_parent_indices(), "place": spans, "key": keys}
        )
        runs = runs.sort_by([("row", "ascending"), ("place", "ascending")])
        for chunk, segments in _load_segment_bytes(
            batch, runs.filter(runs["key"].is_valid()), match_bytes
        ):
            yield chunk["key"], segments.doc_ids, segments.places, to_binary_array(
                segments.data, segments.offsets
            )
        for _, segments in _load_segment_bytes(
            batch, runs.filter(runs["key"].is_null()), match_bytes
        ):
            yield from _deduplicate_hot_windows(segments, match_bytes)


def _load_segment_bytes(
    batch: pa.RecordBatch, runs: pa.Table, match_bytes: int
) -> Iterator[tuple[pa.RecordBatch, _Segments]]:
    data, offsets = flatten(batch["text"])
    for chunk in runs.to_batches(_SORT_BYTES // (2 * match_bytes)):
        rows = chunk["row"].to_numpy()
        spans = chunk["place"].to_numpy()
        starts, counts = _unpack_spans(spans)
        lengths = counts + match_bytes - 1
        content = data[concat_ranges(offsets[rows] + starts, lengths)]
        yield chunk, _Segments(
            batch["doc_id"].to_numpy()[rows],
            spans,
            content,
            lengths_to_offsets(lengths),
        )


def _deduplicate_hot_windows(segments: _Segments, match_bytes: int) -> Columns:
    """Deduplicate the windows of skewed anchors map-side, so only first occurrences are shuffled for comparison.

    In periodic text, equal windows overlap and are kept or removed together, so one row can represent hundreds.
    """
    if not len(segments.places):
        return
    windows = _compare_windows(segments, np.arange(len(segments.places)), match_bytes)
    doc_ids, spans = _find_duplicate_runs(segments, windows, match_bytes)
    yield pa.nulls(len(spans), pa.int64()), doc_ids, spans, pa.nulls(
        len(spans), pa.binary()
    )

    order = windows.earliest.argsort(kind="stable")
    segment_idx, window_offsets, first_match, _ = (
        column[order[~windows.is_repeat[order]]] for column in windows
    )
    positions = _unpack_spans(segments.places[segment_idx])[0] + window_offsets
    is_start = run_start_mask(first_match) | run_start_mask(
        positions >> (_COUNT_BITS - 1)
    )
    run_starts = np.flatnonzero(
        is_start | (np.diff(positions, prepend=0) > match_bytes)
    )
    counts = np.maximum.reduceat(positions, run_starts) - positions[run_starts] + 1
    starts = segments.offsets[segment_idx[run_starts]] + window_offsets[run_starts]
    content = np.lib.stride_tricks.sliding_window_view(segments.data, match_bytes)[
        starts
    ].ravel()
    yield (
        _rolling_hash(segments.data, match_bytes)[starts],
        segments.doc_ids[segment_idx[run_starts]],
        _pack_spans(positions[run_starts], counts),
        to_binary_array(content, np.arange(len(starts) + 1) * match_bytes),
    )


def _sort_and_compare(batches: Batches, match_bytes: int) -> Columns:
    """Find duplicate spans in segments sorted by key and document, processing blocks of bounded size.

    Whole segments are compared first, since all windows of a duplicate segment are duplicates too. When a key
    continues into the next block, only its distinct segments are carried over.
    """
    carryover = []
    for batch in split_batches(batches, "content", _SORT_BYTES):
        block = pa.concat_batches([*carryover, batch])
        keys = block["key"].to_numpy()
        segments = _Segments(
            block["doc_id"].to_numpy(),
            block["place"].to_numpy(),
            *flatten(block["content"]),
        )
        first_match = find_first_equal_suffixes(
            segments.data, segments.offsets[:-1], np.diff(segments.offsets), keys
        )
        is_duplicate = segments.doc_ids > segments.doc_ids[first_match]
        yield segments.doc_ids[is_duplicate], segments.places[is_duplicate]

        remaining = np.flatnonzero(~is_duplicate)
        is_key_start = np.append(run_start_mask(keys[remaining]), True)
        candidates = remaining[~(is_key_start[:-1] & is_key_start[1:])]
        yield _find_duplicate_runs(
            segments, _compare_windows(segments, candidates, match_bytes), match_bytes
        )
        carryover = [
            block.filter((keys == keys[-1]) & (first_match == np.arange(len(keys))))
        ]


def _compare_windows(
    segments: _Segments, candidates: np.ndarray, match_bytes: int
) -> _Windows:
    """Find equal windows in the candidate segments by suffix sorting to window depth, bucketed by prefix hash."""
    candidate_idx, window_offsets = expand_counts(
        segments.windows(match_bytes)[candidates]
    )
    segment_idx = candidates[candidate_idx]
    starts = segments.offsets[segment_idx] + window_offsets
    doc_ids = segments.doc_ids[segment_idx]
    buckets = _rolling_hash(segments.data, (match_bytes + 1) // 2)[starts]
    first_match = find_first_equal_suffixes(
        segments.data, starts, np.full(len(starts), match_bytes), buckets
    )
    return _Windows(
        segment_idx, window_offsets, first_match, doc_ids > doc_ids[first_match]
    )


def _find_duplicate_runs(
    segments: _Segments, windows: _Windows, match_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and packed span of each run of duplicate windows."""
    run_starts = np.flatnonzero(
        run_start_mask(windows.is_repeat) | (windows.steps == 0)
    )
    counts = np.diff(run_starts, append=len(windows.steps))[
        windows.is_repeat[run_starts]
    ]
    run_starts = run_starts[windows.is_repeat[run_starts]]
    segment_idx = windows.owners[run_starts]
    positions, span_counts = _unpack_spans(segments.places[segment_idx])
    extra_windows = span_counts - segments.windows(match_bytes)[segment_idx]
    return segments.doc_ids[segment_idx], _pack_spans(
        positions + windows.steps[run_starts], counts + extra_windows
    )


def _remove_duplicate_ranges(batches: Batches, match_bytes: int) -> Columns:
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["places"]):
            starts, ends = (
                _merge_byte_ranges(spans.values.to_numpy(), match_bytes)
                if spans.is_valid
                else ([], [])
            )
            remaining = b"".join(
                text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
            )
            rows.append((len(text), starts, ends, remaining))
        yield batch["doc_id"], *zip(*rows)


def _merge_byte_ranges(
    spans: np.ndarray, match_bytes: int
) -> tuple[list[int], list[int]]:
    """Merge the overlapping or adjacent byte ranges covered by packed spans, and return their starts and ends."""
    starts, counts = _unpack_spans(np.sort(spans))
    ends = np.maximum.accumulate(starts + counts + match_bytes - 1)
    gaps = starts[1:] > ends[:-1]
    return [int(starts[0]), *starts[1:][gaps].tolist()], [
        *ends[:-1][gaps].tolist(),
        int(ends[-1]),
    ]


def _pack_spans(starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    return (starts << _COUNT_BITS) | counts


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> _COUNT_BITS, spans & ((1 << _COUNT_BITS) - 1)


def _rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a position-independent polynomial hash of every substring of ``width`` bytes."""
    base_powers, inverse_powers = _power_tables(len(data).bit_length())
    prefixes = prefix_hashes(data, base_powers)
    sums = prefixes[width:] - prefixes[:-width]
    return (sums * inverse_powers[: len(sums)]).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@cache
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base and of its inverse, the latter scaled to mix every byte into the high bits."""
    return powers(BASES[0], 1 << bits), powers(
        pow(BASES[0], -1, 1 << 64), 1 << bits
    ) * np.uint64(BASES[1])
