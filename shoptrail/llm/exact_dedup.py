"""Exact deduplication by Grace hashing.

Records are spilled to shared storage and hash-partitioned into buckets. Each bucket is loaded into an open-addressing
table that compares full texts. Overflow records are spilled again and repartitioned with a new hash until none remain.
"""

import hashlib
import math
import re
from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.tables import (
    select_doc_bytes,
    spill,
    get_shuffle_partitions,
    exclude_documents,
)
from shoptrail.llm.tasks import Batches, Columns, split_batches, map_batches
from shoptrail.plans.folds import min_agg, total
from shoptrail.plans.groups import salt, with_group_aggregates
from shoptrail.plans.scratch import temporary_folder

TABLE_BYTES = 32 << 20
ENTRY_OVERHEAD_BYTES = 200
TARGET_LOAD_FACTOR = 0.5
BUCKETS_PER_TASK = 16
_CHUNK_BYTES = 4 << 20

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEATED_SPACES = re.compile(rb"  +")


class ContentTable:
    """A size-bounded, linear-probing hash table mapping each full text to the first document id seen with it."""

    def __init__(self, max_bytes: int) -> None:
        self._room = max_bytes
        self._entries = 0
        self._slots: list[tuple[int, bytes, int] | None] = [None] * 8

    @property
    def full(self) -> bool:
        """Whether the table rejects new texts. An empty table always accepts one text of any length."""
        return self._entries > 0 and self._room <= 0

    def owner(self, fingerprint: int, content: bytes, doc_id: int) -> int | None:
        """Look up or insert ``content`` and return its first document id, or None if it is new and the table is full."""
        slot = self._probe(fingerprint, content)
        if entry := self._slots[slot]:
            return entry[2]
        if self.full:
            return None
        self._slots[slot] = (fingerprint, content, doc_id)
        self._room -= len(content) + ENTRY_OVERHEAD_BYTES
        self._entries += 1
        if 2 * self._entries > len(self._slots):
            self._grow()
        return doc_id

    def _probe(self, fingerprint: int, content: bytes) -> int:
        slot = fingerprint % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry[0] != fingerprint or entry[1] != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        entries, self._slots = filter(None, self._slots), [None] * (
            4 * len(self._slots)
        )
        for entry in entries:
            self._slots[self._probe(entry[0], entry[1])] = entry


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group exact duplicates and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each document.

    Texts are hashed and compared after collapsing each run of ASCII whitespace to one space. Each group keeps its
    smallest id. ``table_bytes`` limits how much text a task holds in memory and does not affect the result.

    Null text is treated as empty, and texts of any length are compared in full. Rows with a null id are dropped, the
    rest are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    with temporary_folder(docs.sparkSession, "exact-copies") as folder:
        combined = map_batches(
            select_doc_bytes(docs),
            partial(_map_side_combine, table_bytes=table_bytes),
            "doc_id long, stand_in long, text_sha256 string, fingerprint long, size long, content binary",
        )
        records = spill(combined, folder)
        representatives = records.filter(F.col("doc_id") == F.col("stand_in"))
        group_ids = _resolve(
            representatives.select("stand_in", "fingerprint", "size", "content"),
            table_bytes,
            folder,
        )
        members = spill(
            records.select("doc_id", "stand_in", "text_sha256").join(
                group_ids, "stand_in"
            )
        )
    members_with_stats = with_group_aggregates(
        members,
        ["owner"],
        salt("doc_id"),
        keep_id=min_agg("doc_id"),
        group_size=total(F.lit(1)),
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return members_with_stats.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Drop the duplicates identified by :func:`exact_copies`, leaving all columns unchanged."""
    return exclude_documents(docs, exact_copies(docs).filter(~F.col("kept")))


def _map_side_combine(batches: Batches, table_bytes: int) -> Columns:
    """Map nearby duplicates in a partition to one representative so that frequent texts do not cause bucket skew."""
    table = ContentTable(table_bytes)
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        records = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            content = _REPEATED_SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))
            fingerprint = xxhash.xxh3_64_intdigest(content) >> 1
            if table.full:
                table = ContentTable(table_bytes)
            representative_id = table.owner(fingerprint, content, doc_id)
            digest = hashlib.sha256(content).hexdigest()
            payload = content if representative_id == doc_id else None
            records.append(
                (
                    doc_id,
                    representative_id,
                    digest,
                    fingerprint,
                    len(content) + ENTRY_OVERHEAD_BYTES,
                    payload,
                )
            )
        yield zip(*records)


def _resolve(
    records: DataFrame, table_bytes: int, folder: str, level: int = 0
) -> DataFrame:
    """Return ``(stand_in, owner)`` for spilled records by probing this level's buckets and recursing on the overflow.

    ``owner`` only identifies a duplicate group. It need not be the group's smallest id, which may have been mapped to
    any of the group's representatives.
    """
    total_bytes = records.agg(F.sum("size")).first()[0]
    if total_bytes is None:
        return records.select("stand_in", F.col("stand_in").alias("owner"))
    num_buckets = max(
        math.ceil(total_bytes / (table_bytes * TARGET_LOAD_FACTOR)),
        BUCKETS_PER_TASK * get_shuffle_partitions(records.sparkSession),
    )
    bucketed = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(level), "fingerprint"), num_buckets)
    )
    probed = map_batches(
        bucketed.repartition("bucket").sortWithinPartitions("bucket", "stand_in"),
        partial(_probe_buckets, table_bytes=table_bytes),
        "stand_in long, owner long, fingerprint long, size long, content binary",
    )
    probed = spill(probed, folder)
    resolved_overflow = _resolve(
        probed.filter(F.isnull("owner")).drop("owner"), table_bytes, folder, level + 1
    )
    return (
        probed.filter(F.isnotnull("owner"))
        .select("stand_in", "owner")
        .unionByName(resolved_overflow)
    )


def _probe_buckets(batches: Batches, table_bytes: int) -> Columns:
    """Probe each bucket with its own hash table. Tables never evict, so equal texts all resolve or all overflow."""
    current_bucket, table = None, None
    for batch in split_batches(batches, "content", _CHUNK_BYTES):
        group_ids, overflow = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("bucket", "fingerprint", "content", "stand_in")
        )
        for bucket, fingerprint, content, representative_id in zip(*columns):
            if bucket != current_bucket:
                current_bucket = bucket
                table = ContentTable(table_bytes)
            group_ids.append(table.owner(fingerprint, content, representative_id))
            overflow.append(content if group_ids[-1] is None else None)
        yield batch["stand_in"], group_ids, batch["fingerprint"], batch[
            "size"
        ], overflow
