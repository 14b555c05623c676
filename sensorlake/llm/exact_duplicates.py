"""Exact duplicates by an index of live text digests behind cuckoo filters.

The index is a table with one row per shard. A shard holds a cuckoo filter of
16-bit fingerprints and, behind it, the stored SHA-256 keys in buckets with the
largest id and the number of copies of each. A digest that the filter does not
know is new; a hit is settled by comparing the whole digest with its bucket.
Deleted digests leave filter and bucket. When an insertion finds no free slot,
the filter doubles and is filled again from the stored keys.

Copies are counted per input partition before anything is shuffled, so a text
that makes up a third of all rows reaches its shard as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.storage import saved

SLOTS, KICKS = 4, 200
SHARD_KEYS = 200_000
INDEX = "shard int, slots binary, digests binary, ids binary, copies binary"


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each digest has two possible buckets."""

    def __init__(self, buckets: int = 64, slots: bytes | None = None):
        self.table = [0] * (buckets * SLOTS) if slots is None else np.frombuffer(slots, np.uint16).tolist()
        self.mask = len(self.table) // SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a * SLOTS:a * SLOTS + SLOTS] or mark in self.table[b * SLOTS:b * SLOTS + SLOTS]

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.table[i] == old:
                self.table[i] = new
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """False when no slot was found; one earlier fingerprint is then lost and the filter must be refilled."""
        mark, a, b = self._places(digest)
        if self._swap(a, 0, mark) or self._swap(b, 0, mark):
            return True
        for turn in range(KICKS):
            i = b * SLOTS + turn % SLOTS
            mark, self.table[i] = self.table[i], mark
            b = self._other(b, mark)
            if self._swap(b, 0, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        if not self._swap(a, mark, 0):
            self._swap(b, mark, 0)


class Shard:
    """Live digests of one shard: the filter, and the stored keys in buckets by their first two bytes."""

    def __init__(self, state: pd.DataFrame | None = None):
        self.filter, self.buckets = CuckooFilter(), {}
        if state is not None and len(state):
            row = state.iloc[0]
            self.filter = CuckooFilter(slots=row.slots)
            for i, (doc, n) in enumerate(zip(np.frombuffer(row.ids, np.int64).tolist(), np.frombuffer(row.copies, np.int64).tolist())):
                key = row.digests[32 * i:32 * i + 32]
                self.buckets.setdefault(key[:2], {})[key] = (doc, n)

    def keys(self) -> Iterator[bytes]:
        return (key for bucket in self.buckets.values() for key in bucket)

    def add(self, digest: bytes, doc_id: int, copies: int) -> None:
        bucket = self.buckets.setdefault(digest[:2], {})
        if digest in self.filter and digest in bucket:
            doc, n = bucket[digest]
            bucket[digest] = max(doc, doc_id), n + copies
            return
        bucket[digest] = doc_id, copies
        if not self.filter.insert(digest):
            self._grow()

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.buckets.get(digest[:2], {}).pop(digest, None):
            self.filter.delete(digest)

    def _grow(self) -> None:
        buckets = self.filter.mask + 1
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.insert, self.keys())):
                return

    def state(self, shard: int) -> pd.DataFrame:
        keys = list(self.keys())
        held = [self.buckets[k[:2]][k] for k in keys]
        return pd.DataFrame({
            "shard": [shard], "slots": [np.array(self.filter.table, np.uint16).tobytes()], "digests": [b"".join(keys)],
            "ids": [np.array([d for d, _ in held], np.int64).tobytes()],
            "copies": [np.array([n for _, n in held], np.int64).tobytes()]})


NO_ID = -(1 << 63)


def new_index(spark) -> DataFrame:
    return spark.createDataFrame([], INDEX)


def update_index(index: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Apply ``digest, doc_id, copies`` to the index; ``copies`` of 0 deletes the digest.

    Deletions come before insertions of the same call. ``shards`` must stay the
    same for the life of an index; about 200,000 keys a shard keep a task small.
    """
    def apply(key, state, rows):
        shard = Shard(state)
        for digest in rows.digest[rows.copies == 0]:
            shard.remove(digest)
        rows = rows[rows.copies > 0]
        for digest, doc_id, copies in zip(rows.digest, rows.doc_id.tolist(), rows.copies.tolist()):
            shard.add(digest, doc_id, copies)
        return shard.state(key[0])

    sharded = changes.select(F.pmod(F.hash("digest"), F.lit(shards)).alias("shard"), "digest",
                             F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "copies")
    return index.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInPandas(apply, INDEX)


def live_digests(index: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of every live digest."""
    def read(batches):
        for batch in batches:
            for row in batch.itertuples():
                ids = pd.Series(np.frombuffer(row.ids, np.int64)).astype("Int64")
                yield pd.DataFrame({
                    "digest": [row.digests[i:i + 32] for i in range(0, len(row.digests), 32)],
                    "keep_id": ids.mask(ids == NO_ID), "group_size": np.frombuffer(row.copies, np.int64)})

    return index.mapInPandas(read, "digest binary, keep_id long, group_size long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; null counts as empty. The largest
    ``doc_id`` of equal texts stays. Rows repeated under that id are all marked
    as kept; a null id only stays where the whole group has none. Other columns
    are not read.
    """
    digests = saved(documents.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")), "digests")
    shards = max(1, -(-digests.count() // SHARD_KEYS))
    counted = digests.groupBy("digest", F.spark_partition_id().alias("part")).agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    index = saved(update_index(new_index(documents.sparkSession), counted, shards), "digest-index")
    return digests.join(live_digests(index), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
