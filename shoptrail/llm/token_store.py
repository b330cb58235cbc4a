"""Store token ids in binary shards, with one Zstandard frame per document and a shared, trained dictionary.

A store is a directory containing:

- ``dictionary``: the Zstandard dictionary, which lets short documents compress well independently;
- ``shards/*.zst``: a skippable frame with the dictionary's SHA-256, then one frame per document. Documents are sorted
  by id within each shard and across shards in file name order;
- ``index``: Parquet rows ``doc_id, shard, offset, size, n_tokens, start``, so one range read fetches a document;
- ``manifest.json``: the id type and the dictionary's SHA-256. It is written last and marks the store as complete.
"""

import hashlib
import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_binary_array
from shoptrail.llm.tables import (
    select_doc_texts,
    spill,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.llm.tokenizing import CHUNK_BYTES, Vocabulary
from shoptrail.plans.scratch import temporary_folder
from shoptrail.storage import Folder

DICTIONARY_BYTES = 110 << 10
SAMPLE_DOCS = 2000
SAMPLE_DOC_BYTES = 8 << 10
SHARD_BYTES = 256 << 20
COMPRESSION_LEVEL = 3
# Magic number of a frame that Zstandard decoders skip.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sample_docs: int = SAMPLE_DOCS,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize all documents into a new store at ``path``, which must be accessible from every executor.

    The dictionary is trained on at most ``sample_docs`` texts of up to :data:`SAMPLE_DOC_BYTES`, sampled by id hash.
    If the sample is too small to train on, the dictionary is empty and frames are compressed without one. Shards are
    renamed into place only when complete and task retries are idempotent, so the write tolerates executor loss.

    A null or empty text is stored as just the end-of-document id, and each text is one frame regardless of length.
    Identical texts are not deduplicated. Rows with a null id are dropped, rows that share an id count as one document,
    other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    store = Folder(spark, path)
    if store.names():
        raise FileExistsError(f"{path} is not empty")
    texts = select_doc_texts(docs)
    dictionary = _train_dictionary(texts, vocabulary, sample_docs)
    store.make("shards")
    store.write("dictionary", dictionary)
    frame_locations = map_batches(
        texts.repartitionByRange(
            get_shuffle_partitions(spark), "doc_id"
        ).sortWithinPartitions("doc_id"),
        partial(
            _write_shards,
            uri=store.uri,
            vocabulary=vocabulary,
            dictionary=dictionary,
            shard_bytes=shard_bytes,
        ),
        "doc_id long, shard string, offset long, size long, n_tokens long",
    )
    with temporary_folder(spark, "token-index") as folder:
        index = with_exclusive_prefix_sum(
            spill(frame_locations, folder),
            "start",
            F.col("n_tokens"),
            ["doc_id"],
            folder=folder,
        )
        index.write.parquet(store.path("index"))
    manifest = {
        "id_type": vocabulary.id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    store.write("manifest.json", json.dumps(manifest).encode())


def read_token_store(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, optionally filtering the index by ``predicate``.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds integers of the manifest's
    ``id_type``. Only the selected frames are read. A corrupt frame or a dictionary mismatch raises an error.
    """
    store = Folder(spark, path)
    manifest = json.loads(store.read("manifest.json"))
    dictionary = store.read("dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {path} is not the one that the store was written with"
        )
    index = spark.read.parquet(store.path("index")).filter(
        F.lit(True) if predicate is None else predicate
    )
    return map_batches(
        index.repartitionByRange(
            get_shuffle_partitions(spark), "doc_id"
        ).sortWithinPartitions("doc_id"),
        partial(
            _read_frames,
            uri=store.uri,
            dictionary=dictionary,
            id_bytes=np.dtype(manifest["id_type"]).itemsize,
        ),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _train_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, sample_docs: int
) -> bytes:
    def encode_batches(batches: Batches) -> Columns:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            yield batch["doc_id"], to_binary_array(*vocabulary.encode(batch["text"]))

    short_texts = texts.filter(F.octet_length("text") <= SAMPLE_DOC_BYTES)
    sample_doc_ids = (
        short_texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    )
    sample = map_batches(
        texts.join(F.broadcast(sample_doc_ids), "doc_id"),
        encode_batches,
        "doc_id long, ids binary",
    ).collect()
    training_data = [bytes(ids) for _, ids in sorted(sample)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, training_data, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _encode_frames(
    batches: Batches, vocabulary: Vocabulary, dictionary: bytes, shard_bytes: int
) -> Iterator[tuple]:
    """Yield ``(shard number, doc_id, n_tokens, frame)`` for each document in a partition."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, compression_dict, write_checksum=True, write_dict_id=False
    )
    bytes_written = 0
    for batch in split_batches(batches, "text", CHUNK_BYTES):
        ids, offsets = vocabulary.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            frame = compressor.compress(token_ids.tobytes())
            yield bytes_written // shard_bytes, doc_id, len(token_ids), frame
            bytes_written += len(frame)


def _write_shards(
    batches: Batches,
    uri: str,
    vocabulary: Vocabulary,
    dictionary: bytes,
    shard_bytes: int,
) -> Columns:
    fs, root = FileSystem.from_uri(f"{uri}/shards")
    for shard_number, frames in groupby(
        _encode_frames(batches, vocabulary, dictionary, shard_bytes), itemgetter(0)
    ):
        shard = f"{TaskContext.get().partitionId():07d}-{shard_number:05d}.zst"
        temp_path = f"{root}/.{uuid4().hex}"
        entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as output:
            offset = output.write(_shard_header(dictionary))
            for _, doc_id, n_tokens, frame in frames:
                entries.append((doc_id, shard, offset, len(frame), n_tokens))
                offset += output.write(frame)
        fs.move(temp_path, f"{root}/{shard}")
        yield zip(*entries)


def _read_frames(
    batches: Batches, uri: str, dictionary: bytes, id_bytes: int
) -> Columns:
    fs, root = FileSystem.from_uri(f"{uri}/shards")
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _shard_header(dictionary)
    index = (entry for batch in batches for entry in batch.to_pylist())
    for shard, entries in groupby(index, itemgetter("shard")):
        with fs.open_input_file(f"{root}/{shard}") as source:
            if source.read(len(header)) != header:
                raise ValueError(f"shard {shard} was written with another dictionary")
            for _, chunk in groupby(
                entries, lambda entry: entry["start"] * id_bytes // CHUNK_BYTES
            ):
                rows = []
                for entry in chunk:
                    ids = decompressor.decompress(
                        source.read_at(entry["size"], entry["offset"])
                    )
                    rows.append(
                        (entry["doc_id"], entry["start"], len(ids) // id_bytes, ids)
                    )
                yield zip(*rows)
