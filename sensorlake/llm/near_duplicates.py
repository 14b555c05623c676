"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard.

A text's set holds its distinct five-word shingles (lower-cased A-Z, words
between ASCII white space; a shorter text is one shingle). Two fixed
permutations of the 32-bit ring give all signature coordinates: the first
places every shingle, the second is shifted by one place per coordinate.
Documents that agree on a whole band of coordinates are candidates, and a link
needs ``100 * |A and B| >= 75 * |A or B|`` on the full sets.

Work grows with distinct texts, not with copies. Documents with equal sets
become one vertex. In every bucket the members are first compared with the
smallest one, so a bucket of m near copies costs m comparisons. Only buckets
that still hold several components are compared further, across components.
Whole texts are fetched only for pairs that can still be links by a bound that
never rejects one: a 2048-bit parity map of each set, where the bits in which two
maps differ count no more than the shingles in which the sets differ.

Of pairs at exactly 0.75, 2 in 100,000 share no bucket; at 0.8 it is 1 in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sensorlake.llm.components import components
from sensorlake.llm.grams import mix, shingle_sets
from sensorlake.llm.storage import saved

WORDS, BANDS, ROWS = 5, 40, 5
LINK = 75
PARITY_BITS, FOLDED = 2048, 4
LAST = (1 << 63) - 1

_STEP = 2048


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Coordinate k is the smallest value of the second permutation, shifted by k places."""
    placed = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    low = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(placed), _STEP):
        x = placed[i:i + _STEP] + shifts
        x *= np.uint32(0x9E3779B1)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x85EBCA77)
        np.minimum(low, x.min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band, different for equal coordinates of different bands."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in low.reshape(bands, -1).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of shingles falls on it; before it, the map folded to 256 bits."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    lanes = np.packbits(odd.astype(bool)).view(np.int64)
    return np.concatenate([np.bitwise_xor.reduce(lanes.reshape(-1, FOLDED), axis=0), lanes])


def _may_link() -> Column:
    """A link needs ``7 * |A xor B| <= |A| + |B|``; sizes, folded maps and maps give lower bounds of the left side."""
    differ = [F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i]))
              for i in range(FOLDED + PARITY_BITS // 64)]
    total = F.col("n_a") + F.col("n_b")
    return reduce(Column.__and__, (7 * least <= total for least in (
        F.abs(F.col("n_a") - F.col("n_b")), reduce(Column.__add__, differ[:FOLDED]), reduce(Column.__add__, differ[FOLDED:]))))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, keys, parities = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), WORDS):
            sizes.append(len(shingles))
            sets.append(_set_key(shingles) if len(shingles) else None)
            keys.append(band_keys(signature(shingles, BANDS * ROWS), BANDS))
            parities.append(parity_map(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(parities, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "parity"])


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    places = np.arange(len(shingles), dtype=np.uint64)
    return b"".join(mix(shingles + mix(places + np.uint64(salt))).sum(dtype=np.uint64).tobytes()
                    for salt in (11, 1 << 40))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """|A and B| of every pair of texts; each distinct text of a batch is cut into shingles once."""
    for batch in batches:
        both = pa.chunked_array([batch.column("text_a"), batch.column("text_b")]).combine_chunks().dictionary_encode()
        sets = list(shingle_sets(both.dictionary, WORDS))
        at = both.indices.to_numpy().reshape(2, -1)
        shared = [len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in at.T]
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64())], names=["a", "b", "shared"])


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are links, judged on the whole texts of both sides."""
    side = lambda x: texts.select(F.col("vertex").alias(x), F.col("text").alias(f"text_{x}"))
    wide = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    shared = wide.mapInArrow(_shared, f"a {kind}, b {kind}, shared long")
    return pairs.join(shared, ["a", "b"]).where(
        100 * F.col("shared") >= LINK * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def _across(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share a bucket, lie in different components and may still be linked."""
    placed = members.where("m > 2").join(groups.withColumnRenamed("node", "vertex"), "vertex", "left").select(
        "bucket", "vertex", F.coalesce("root", "vertex").alias("root"), (F.col("vertex") == F.col("head")).alias("is_head"))
    still = placed.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("bucket")
    left = placed.where("not is_head").join(still, "bucket").join(sets, "vertex")
    side = lambda x: left.select("bucket", F.col("vertex").alias(x),
                                 *[F.col(c).alias(f"{c}_{x}") for c in ("n", "root", "parity")])
    return side("a").join(side("b"), "bucket").where("a < b and root_a != root_b").where(
        _may_link()).select("a", "b", "n_a", "n_b").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept, text_key``.

    ``component_id`` is the smallest ``doc_id`` that links reach, and that
    document is the one kept. A text without words (or null) is linked with
    nothing and kept. Repeated rows share a component. A null ``doc_id`` ranks
    last; a component of such rows only has a null id and is kept. ``text_key`` is
    the text's ``xxhash64`` (null as empty), which tells rows with one id apart.
    Other columns of ``documents`` are not read.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = documents.select("doc_id", key.alias("text_key"), "text")
    signed = saved(rows.mapInArrow(
        _sign, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, parity array<long>"), "signatures")

    vertex = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "text_key")
    sets = saved(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min_by(F.struct(F.col("n_shingles").alias("n"), "bands", "parity"), vertex).alias("x"),
        F.min(vertex).alias("vertex")).select("set_key", "vertex", "x.*"), "shingle-sets")

    banded = sets.select("vertex", F.explode("bands").alias("bucket"))
    heads = banded.groupBy("bucket").agg(F.min("vertex").alias("head"), F.count("*").alias("m"))
    members = saved(banded.join(heads.where("m > 1"), "bucket"), "buckets")

    side = lambda x: sets.select(F.col("vertex").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))
    stars = members.where("vertex > head").select(F.col("head").alias("a"), F.col("vertex").alias("b")).distinct() \
        .join(side("a"), "a").join(side("b"), "b") \
        .where(_may_link()).select("a", "b", "n_a", "n_b")
    texts = rows.select(vertex.alias("vertex"), "text")
    groups = components(_linked(saved(stars, "pairs"), texts))
    more = _linked(saved(_across(members, groups, sets), "pairs"), texts)
    final = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    of_set = sets.join(final.withColumnRenamed("node", "vertex"), "vertex", "left").select(
        "set_key", F.coalesce("root.doc_id", "vertex.doc_id").alias("component"))
    return signed.select("doc_id", "n_shingles", "set_key", "text_key").join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(
            F.nullif("component", F.lit(LAST))).alias("component_id"), "text_key"
    ).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")
