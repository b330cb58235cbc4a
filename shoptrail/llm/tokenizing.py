"""Encode texts as token ids using a ``tokenizers`` file, with a per-word cache to avoid repeated tokenization."""

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm.arrays import to_binary_array, flatten

CHUNK_BYTES = 2 << 20
REMEMBERED_BYTES = 24 << 20
_TEXTS_PER_CALL = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps for which no token spans a _word_offsets boundary, and splitting there does not change the tokens.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPER = {"type": "ByteLevel", "add_prefix_space": False}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = b"\xc2\x9a\x80\x81"
# Latin, Greek and Cyrillic letters. No pair composes under NFC, so the steps above process each independently.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and its end-of-document id. Serialized with the job, so executors need no access to the file."""

    definition: bytes
    end_id: int
    id_type: str

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        max_id = max(
            end_id, max(Tokenizer.from_buffer(definition).get_vocab().values())
        )
        return cls(
            zlib.compress(definition, 1), end_id, "<u2" if max_id < 1 << 16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        ids, offsets = _load_encoder(self.definition).encode(texts)
        return np.insert(
            ids.astype(self.id_type), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def ids_crc32(ids: Column, id_type: str) -> Column:
    """Compute the CRC-32 of serialized ids as little-endian 32-bit integers, regardless of their stored width."""

    @F.arrow_udf("long")
    def compute_checksums(serialized: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(item.as_buffer(), id_type).astype("<u4")
            for item in serialized
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return compute_checksums(ids)


class _Encoder:
    """Encodes word by word with a cache when that is known to be safe for the tokenizer, otherwise text by text."""

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_words = _supports_per_word_encoding(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        if self._by_words:
            letter_map = {
                letter: pieces[0][1:]
                for letter in _LETTERS
                if len(pieces := self._pieces(f"a{letter}")) == 1
            }
            self._spelling = str.maketrans(
                {**letter_map, " ": self._pieces(" a")[0][:-1], "\n": "\n"}
            )
            self._plain_word = f"^ ?[{''.join(letter_map)}]+$"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_words:
            data, text_offsets = flatten(texts)
            word_offsets = _word_offsets(data, text_offsets)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            ids = self._recall(words.dictionary).take(words.indices)
            text_starts = word_offsets.searchsorted(text_offsets)
        else:
            ids = pa.array(self._ask(texts.to_pylist()), _TOKEN_IDS_TYPE)
            text_starts = slice(None)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_starts]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing and caching any misses.

        A full cache evicts its newer half, since frequent words tend to appear early.
        """
        if self._memory.nbytes > REMEMBERED_BYTES:
            self._memory = self._memory.slice(0, len(self._memory) // 2)
        word_indices = pc.index_in(self._memory["word"], value_set=words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = self._memory["ids"].filter(word_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._learn(words.take(misses).cast(pa.string()))
        if len(misses):
            self._memory = pa.concat_tables(
                [self._memory, pa.table({"word": words.take(misses), "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.concatenate((hits, misses)).argsort()
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Plain-letter words map to one known pre-token, so they go directly to the model."""
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        pieces = "\n".join(
            words.filter(is_plain).to_numpy(zero_copy_only=False)
        ).translate(self._spelling)
        plain_ids = (
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, pieces.split())
        )
        ids = pa.array(
            [*self._ask(words.filter(~is_plain).to_pylist()), *plain_ids],
            _TOKEN_IDS_TYPE,
        )
        return ids.take(is_plain.argsort(kind="stable").argsort())

    def _ask(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text``, returning the pieces that the tokenizer's model would receive."""
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> _Encoder:
    return _Encoder(zlib.decompress(definition))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: between texts, where whitespace starts, before a comma or period, after a lone newline."""
    previous, current = data[:-1], data[1:]
    is_visible = previous > ord(" ")
    is_visible[1:] &= (previous[1:] < 0x80) | ~_is_any(
        data[:-2], _UNICODE_WHITESPACE_BYTES
    )
    is_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible & _is_any(current, b" \n")) | (
        is_letter & _is_any(current, b",.")
    )
    is_boundary[1:-1] |= (
        is_boundary[:-2]
        & (previous == ord("\n"))
        & (current >= ord("A"))
        & (current <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_any(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(component: str) -> list[dict]:
        return (
            config[component].get(f"{component.replace('_', '')}s", [config[component]])
            if config.get(component)
            else []
        )

    def matches_any(step: dict, *specs: dict) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer") or [{}]
    added_tokens = config.get("added_tokens", [])
    return (
        all(matches_any(step, *_LOCAL_NORMALIZERS) for step in get_steps("normalizer"))
        and matches_any(splitter, *_WORD_SPLITTERS)
        and all(matches_any(step, _BYTE_MAPPER) for step in remaining_steps)
        and all(re.fullmatch(r"<[^\s,.]*>", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not config["model"].get("dropout")
    )
