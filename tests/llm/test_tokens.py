"""Check tokenization, packing and the token store against the reference tokenizer applied to whole texts."""

import json
import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import queries, tokenizing
from shoptrail.llm.packing import pack_by_powers_of_two
from shoptrail.llm.token_store import read_token_store, write_token_store
from shoptrail.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
NON_ASCII_WHITESPACE = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()
]
FRAGMENTS = [
    *" \n\t\r\x1c.,'aZ7éΣİ語🙂",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "\N{COMBINING ACUTE ACCENT}",
]

load_cached_vocabulary = cache(Vocabulary.load)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_with_reference(name: str, text: str, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text, add_special_tokens=False).ids, eos_id]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u2").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.sampled_from([" ", *NON_ASCII_WHITESPACE])
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    assert encode_texts(load_cached_vocabulary(name, 1), texts) == [
        encode_with_reference(name, text, 1) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoding_matches_reference_for_european_unicode_blocks(name):
    texts = [f"{char}{char} {char}a A{char}." for char in map(chr, range(0x600))]
    assert encode_texts(load_cached_vocabulary(name, 1), texts) == [
        encode_with_reference(name, text, 1) for text in texts
    ]


def test_encoding_matches_reference_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert encode_texts(
            load_cached_vocabulary(WORDS, 1), [generate_text(seed, 100)]
        ) == [encode_with_reference(WORDS, generate_text(seed, 100), 1)]


def test_other_tokenizers_encode_whole_texts_and_large_ids_use_32_bits(tmp_path):
    config = json.loads(tokenizer(BYTES).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    vocabulary = Vocabulary.load(path.name, 70_000, str(tmp_path))
    assert encode_texts(vocabulary, ["one, two.\nthree"]) == [
        encode_with_reference(str(path), "one, two.\nthree", 70_000)
    ]


def test_packs_power_of_two_chunks_with_consecutive_ids_across_buckets(spark):
    chunks_df = pack_by_powers_of_two(
        make_documents_df(spark, [(7, "a " * 20), (3, "a " * 5)]),
        load_cached_vocabulary(WORDS, 1),
        max_length=8,
    )
    assert sorted(
        map(
            tuple,
            chunks_df.select(
                "sequence_id", "doc_id", "start", "length", "doc_tokens"
            ).collect(),
        )
    ) == [
        (0, 7, 0, 8, 21),
        (1, 7, 8, 8, 21),
        (2, 3, 0, 4, 6),
        (3, 7, 16, 4, 21),
        (4, 3, 4, 2, 6),
        (5, 7, 20, 1, 21),
    ]


def assert_packed(report_df, texts):
    chunks = sorted(report_df.collect())
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))
    tokens_by_doc = {
        doc_id: encode_with_reference(WORDS, text, 1) for doc_id, text in texts.items()
    }
    next_start = dict.fromkeys(texts, 0)
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        assert (start, doc_tokens, offset) == (
            next_start[doc_id],
            len(tokens_by_doc[doc_id]),
            0,
        )
        assert length.bit_count() == 1 and length <= 2048
        assert checksum == crc32(tokens_by_doc[doc_id][start : start + length])
        next_start[doc_id] += length
    assert next_start == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_every_token_is_in_exactly_one_chunk(spark, sample_dir, sample_texts):
    assert_packed(queries.packed_sequences(spark, sample_dir), sample_texts)


def test_packing_handles_edge_case_documents_and_empty_table(odd_docs, no_docs):
    assert_packed(queries.packing_report(odd_docs), EDGE_CASE_TEXTS)
    assert_packed(queries.packing_report(no_docs), {})


def test_max_length_must_be_a_power_of_two(no_docs):
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(
            no_docs, load_cached_vocabulary(WORDS, 1), max_length=1000
        )


def test_token_store_round_trip(spark, sample_dir, sample_texts):
    tokens_by_doc = {
        doc_id: encode_with_reference(BYTES, text, 2)
        for doc_id, text in sorted(sample_texts.items())
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = {
        doc_id: (start, len(tokens), crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    }
    assert (
        collect_by_doc_id(
            queries.stored_tokens(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_shards_are_dictionary_compressed_zstd_frames_in_doc_id_order(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(500)}
    write_token_store(
        make_documents_df(spark, texts.items()),
        str(tmp_path),
        load_cached_vocabulary(BYTES, 2),
        shard_bytes=3000,
    )
    dictionary = zstandard.ZstdCompressionDict((tmp_path / "dictionary").read_bytes())
    shards = sorted((tmp_path / "shards").iterdir())
    compressed = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    arrays = [
        np.array(encode_with_reference(BYTES, text, 2), "<u2").tobytes()
        for text in texts.values()
    ]
    assert len(shards) > 8 and decompressed == b"".join(arrays)
    assert len(compressed) < 0.9 * sum(
        len(zstandard.compress(array)) for array in arrays
    )

    # Deliberately corrupt one document's frame. Only reads that include that document should fail.
    entry = pq.read_table(
        tmp_path / "index", filters=[("doc_id", "=", 41)]
    ).to_pylist()[0]
    corrupted = bytearray((shard := tmp_path / "shards" / entry["shard"]).read_bytes())
    corrupted[entry["offset"] + entry["size"] - 1] ^= 0xFF
    shard.write_bytes(corrupted)
    assert collect_by_doc_id(
        read_token_store(spark, str(tmp_path), F.col("doc_id") == 42), "ids"
    ) == {42: arrays[42]}
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path), F.col("doc_id") == 41).collect()

    (tmp_path / ".dictionary.crc").unlink()
    (tmp_path / "dictionary").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


def test_token_store_handles_edge_case_documents(spark, odd_docs, tmp_path):
    path = str(tmp_path / "a store")
    write_token_store(odd_docs, path, load_cached_vocabulary(BYTES, 2))
    stored = {
        doc_id: unpack_token_ids(ids)
        for doc_id, ids in collect_by_doc_id(
            read_token_store(spark, path), "ids"
        ).items()
    }
    assert stored == {
        doc_id: encode_with_reference(BYTES, text, 2)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_store_can_be_read_but_not_overwritten(spark, no_docs, tmp_path):
    write_token_store(no_docs, str(tmp_path), load_cached_vocabulary(BYTES, 2))
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(no_docs, str(tmp_path), load_cached_vocabulary(BYTES, 2))
