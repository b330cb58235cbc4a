import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries, suffix_dedup
from shoptrail.llm.suffix_dedup import remove_repeated_bytes
from shoptrail.llm.suffix_sort import BASES, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)


def brute_force_suffix_dedup(texts: dict[int, str], width: int = 50) -> dict:
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows, mask = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + width] = b"x" * width
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        expected[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", mask)],
            kept_bytes,
        )
    return expected


def collect_results(result_df) -> dict:
    return collect_by_doc_id(result_df, "n_bytes", "removed", "kept")


def assert_suffixes_sorted(
    text: bytes, depth: int, num_buckets: int, bases=BASES
) -> None:
    starts = np.arange(len(text))
    data = np.frombuffer(text, np.uint8)
    depths = np.minimum(len(text) - starts, depth)
    order, equals_previous = sort_suffixes(
        data, starts, depths, starts % num_buckets, bases
    )
    suffixes = [(start % num_buckets, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    assert list(equals_previous) == [
        a == b for a, b in zip([None, *suffixes], suffixes)
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.text("ab\0é", max_size=200), st.integers(1, 300), st.integers(1, 3))
def test_suffix_order_matches_byte_string_order(text, depth, num_buckets):
    assert_suffixes_sorted(text.encode(), depth, num_buckets)


def test_detects_hash_collisions_and_retries_with_next_base():
    # With hash base 1, all permutations of a string collide.
    text = bytes(random.Random(1).choices(b"ab", k=400))
    with pytest.raises(RuntimeError, match="collide"):
        assert_suffixes_sorted(text, 50, 1, [1])
    assert_suffixes_sorted(text, 50, 1, [1, *BASES])


def test_match_requires_fifty_bytes_from_an_earlier_document(spark):
    text = generate_text(1, 60)
    texts = [
        text[:100],
        text[100:200],
        f"<{text[:49]}>",
        f"[{text[10:60]}]",
        text[75:125],
        generate_text(2, 20) * 2,
    ]
    texts += [text[:50] + text[150:200], "é" * 25, "é" * 24 + "è", "é" * 26]
    removed = collect_by_doc_id(
        remove_repeated_bytes(make_documents_df(spark, enumerate(texts))), "removed"
    )
    assert {doc_id: spans for doc_id, spans in removed.items() if spans} == {
        3: [(1, 51)],
        6: [(0, 100)],
        9: [(0, 52)],
    }


@pytest.mark.parametrize(
    ("width", "crowd"), [(50, 4096), (50, 5), (50, 30), (9, 40), (1, 4096)]
)
def test_skewed_anchors_and_periodic_texts_match_brute_force(spark, width, crowd):
    rng = random.Random(width)
    texts = [
        replace_random_words(generate_text(1, 60), seed, seed % 4) for seed in range(60)
    ]
    texts += [
        f"{generate_text(seed, 10)} {generate_text(0, 5)} {generate_text(-seed, 10)}"
        for seed in range(2, 60)
    ]
    texts += [
        "".join(rng.choices(["a", "a" * 30, "ab" * 20, "b"], k=12)) for _ in range(40)
    ]
    texts += [
        f"{generate_text(seed, 5)} {'of the ' * 100 * seed}{generate_text(0, 4) * 30}"
        for seed in range(6)
    ]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_results(
        remove_repeated_bytes(make_documents_df(spark, texts.items()), width, crowd)
    ) == brute_force_suffix_dedup(texts, width)


def test_finds_duplicates_when_key_spans_multiple_sort_blocks(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SORT_BYTES", 1)
    contents = [b"abcde", b"vwxyz", b"abcde", b"?bcde"]
    segments = {
        "key": [7] * 4,
        "doc_id": range(4),
        "place": [suffix_dedup._pack_spans(0, 2)] * 4,
        "content": contents,
    }
    batches = suffix_dedup._sort_and_compare([pa.record_batch(segments)], match_bytes=4)
    duplicates = {
        (doc_id, *suffix_dedup._unpack_spans(span))
        for columns in batches
        for doc_id, span in zip(*columns)
    }
    assert duplicates == {(2, 0, 2), (3, 1, 1)}


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_by_doc_id(
        queries.repeated_bytes(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_suffix_dedup(
            sample_texts
        ).items()
    }


def test_handles_edge_case_documents(odd_docs):
    assert collect_results(remove_repeated_bytes(odd_docs)) == brute_force_suffix_dedup(
        EDGE_CASE_TEXTS
    )


def test_handles_empty_table(no_docs):
    assert collect_results(remove_repeated_bytes(no_docs)) == {}
