"""Removal of long passages that occur more than once in a corpus.

A byte goes when some ``SIZE``-byte string covers it that also starts elsewhere, in
the same text or another. Every such string (a window) belongs to the run of 73 bytes
in it with the smallest hash, its anchor, so equal windows share an anchor and its place:

1. Neighbouring windows with one anchor form a stretch. Anchors that occur once end here.
2. A stretch whose text recurs as a whole is repeated.
3. Stretches that share an anchor but differ are compared as suffixes. They are dealt
   into buckets by anchor; there each shard of texts gets its Burrows-Wheeler transform,
   and the transforms are merged by refining their interleave round by round. A border
   between suffixes appears in the round after their common prefix, so the suffixes
   without a border after the last round share a whole window. A symbol is ``WIDTH``
   bytes read at every offset, so a round of refinement compares that many at once.
4. Anchors with more than ``CROWDED`` different stretches, such as the edge of a passage
   that a third of all texts quote, would overfill a bucket. Their windows are
   counted by hash instead, which spreads them over all tasks.

Windows count as equal when two 64-bit hashes agree. Null texts are empty; texts below
``SIZE`` bytes keep everything. Rows repeated under one id count as separate texts.
Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sensorlake.llm.grams import mix
from sensorlake.llm.storage import saved

SIZE = 200
WIDTH = 100
ROUNDS = SIZE // WIDTH
#: Anchors of a window: a power of two, for the sliding minimum.
CHOICES = 128
ANCHOR = SIZE - CHOICES + 1
#: Windows handled at once; their places fit the low bits of a packed hash.
BLOCK = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
BUCKET_BYTES = 4 << 20
SHARD_BYTES = 1 << 20
CROWDED = 2048

_BASE = 0x9E3779B97F4A7C15
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int) -> np.ndarray:
    steps = np.full(max(BLOCK + SIZE, 2 * BUCKET_BYTES) + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_tables: list[np.ndarray] = []
_places = np.arange(BLOCK + CHOICES, dtype=np.uint64)


class Hashes:
    """Hashes of any substring of ``raw``, from one running sum."""

    def __init__(self, raw: np.ndarray):
        if not _tables:
            _tables.extend(_powers(b) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        if len(raw) >= len(_tables[0]):
            raise ValueError(f"{len(raw)} bytes are more than a block holds")
        self.total = np.zeros(len(raw) + 1, np.uint64)
        letters = _LETTER[raw]
        letters *= _tables[0][:len(raw)]
        np.cumsum(letters, out=self.total[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * _tables[1][start])

    def every(self, size: int) -> np.ndarray:
        """The substrings of ``size`` bytes at every place; their high bits are the well-mixed ones."""
        n = max(0, len(self.total) - size)
        out = self.total[size:] - self.total[:n]
        out *= _tables[1][:n]
        out ^= out >> np.uint64(32)
        out *= np.uint64(_BASE)
        return out


def stretches(raw: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, text hash, first window, number of windows) of every stretch, by blocks."""
    for at in range(0, len(raw) - SIZE + 1, BLOCK):
        hashes = Hashes(raw[at:at + BLOCK + SIZE - 1])
        anchors = hashes.every(ANCHOR)
        least = anchors & ~PLACE
        least |= _places[:len(anchors)]
        step = 1
        while step < CHOICES:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        count = np.concatenate([first[1:], [len(least)]]) - first
        text = hashes.between(first, first + count + SIZE - 1)
        yield anchors[least[first] & PLACE], text ^ mix(count.astype(np.uint64)), first + at, count


def _distribute(symbols: np.ndarray) -> np.ndarray:
    """The stable order of 32-bit symbols, by two passes over 16 bits."""
    low = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    return low[np.argsort((symbols >> 16).astype(np.uint16)[low], kind="stable")]


def transform(first: np.ndarray, before: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ``lo`` to ``hi`` in order of their first ``ROUNDS`` symbols, and the symbol before each."""
    symbols = [first[lo:hi]]
    for _ in range(ROUNDS - 1):
        follow = np.zeros(hi - lo, first.dtype)
        follow[:-WIDTH] = symbols[-1][WIDTH:]
        follow[symbols[-1] == 0] = 0
        symbols.append(follow)
    order = np.arange(hi - lo)
    for symbol in reversed(symbols):
        order = order[_distribute(symbol[order])]
    return order + lo, before[lo:hi][order]


def merge(transforms: list[np.ndarray], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms; returns each row's shard and the number of its interval.

    ``ends`` counts each shard's empty suffixes, which come first. Rows of one interval
    share their first ``ROUNDS`` symbols. Only the interleave changes between rounds:
    each shard's rows keep their own order.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    empty = np.repeat(np.arange(len(transforms), dtype=np.uint16), ends)
    interval = np.zeros(len(shard), np.int32)
    before = np.empty(len(shard), np.uint32)
    for _ in range(ROUNDS):
        for i, symbols in enumerate(transforms):
            before[shard == i] = symbols
        rows = np.flatnonzero(before)
        rows = rows[_distribute(before[rows])]
        symbol, last = before[rows], interval[rows]
        border = np.ones(len(rows), bool)
        border[1:] = (symbol[1:] != symbol[:-1]) | (last[1:] != last[:-1])
        shard = np.concatenate([empty, shard[rows]])
        interval = np.concatenate([np.zeros(len(empty), np.int32), np.cumsum(border, dtype=np.int32)])
    return shard, interval


def repeated_windows(texts: list[bytes], shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For every text of ``SIZE`` bytes or more, whether the window at each place occurs twice in all."""
    if not texts:
        return []
    # Each text gets one more place, so that every offset has its own empty suffix.
    raw = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8)
    stop = np.cumsum([len(t) + 1 for t in texts])
    start = stop - [len(t) + 1 for t in texts]
    symbols = Hashes(raw).every(WIDTH)
    whole = np.ones(len(raw), bool)
    for back in range(1, WIDTH + 1):
        whole[stop - back] = False
    first = np.zeros(len(raw), np.uint32)
    first[whole] = np.unique(symbols[whole[:len(symbols)]], return_inverse=True)[1] + 1
    before = np.zeros(len(raw), np.uint32)
    before[WIDTH:] = first[:-WIDTH]
    cuts = [0]
    for end in stop:
        if end - cuts[-1] >= shard_bytes or end == stop[-1]:
            cuts.append(int(end))
    parts = [transform(first, before, lo, hi) for lo, hi in zip(cuts, cuts[1:])]
    shard, interval = merge([b for _, b in parts], [int((first[lo:hi] == 0).sum()) for lo, hi in zip(cuts, cuts[1:])])
    again = np.bincount(interval)[interval] > 1
    found = np.zeros(len(raw), bool)
    for i, (order, _) in enumerate(parts):
        found[order] = again[shard == i]
    return [found[a:b - SIZE] for a, b in zip(start, stop)]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _text(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8) if value.is_valid else np.empty(0, np.uint8)


_STRETCH = "doc_id {id}, text_key long, anchor long, stretch long, start long, windows long"


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, parts = [], []
        for i, text in enumerate(batch["text"]):
            for part in stretches(_text(text)):
                row.append(np.full(len(part[0]), i))
                parts.append(part)
        if parts:
            rows = pa.array(np.concatenate(row))
            columns = [np.concatenate(c).view(np.int64) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["text_key"].take(rows), *map(pa.array, columns)],
                ["doc_id", "text_key", "anchor", "stretch", "start", "windows"])


_PIECE = "anchor long, stretch long, piece binary, at long, window long"


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every wanted stretch, or its windows' hashes where the anchor is crowded."""
    names = ["anchor", "stretch", "piece", "at", "window"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            raw, rows = _text(text), []
            for w in wanted.as_py():
                part = raw[w["start"]:w["start"] + w["windows"] + SIZE - 1]
                if w["crowded"]:
                    hashes = Hashes(part).every(SIZE).view(np.int64).tolist()
                    rows += [(w["anchor"], w["stretch"], None, i, h) for i, h in enumerate(hashes)]
                else:
                    rows.append((w["anchor"], w["stretch"], part.tobytes(), None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


_RANGE = "anchor long, stretch long, at long, n long"


def _merge_bucket(table: pa.Table) -> pa.Table:
    """Ranges of repeated windows in the different stretches of one bucket.

    Only stretches with one anchor share windows, so a bucket that got more than its share of
    anchors is merged in parts of whole anchors. One anchor is at most ``CROWDED`` short stretches."""
    distinct = dict(zip(zip(table["anchor"].to_pylist(), table["stretch"].to_pylist()), table["piece"].to_pylist()))
    parts, size = [{}], 0
    for _, same in groupby(sorted(distinct), key=lambda key: key[0]):
        same = {key: distinct[key] for key in same}
        more = sum(map(len, same.values()))
        if size + more > BUCKET_BYTES:
            parts.append({})
            size = 0
        parts[-1] |= same
        size += more
    out = [(*key, int(a), int(n)) for part in parts for key, found in zip(part, repeated_windows(list(part.values())))
           for a, n in zip(*_runs(found))]
    columns = zip(*out) if out else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "stretch", "at", "n"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    for batch in batches:
        kept, spans = [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            raw = _text(text)
            if ranges.is_valid:
                at, n = (ranges.values.field(c).to_numpy() for c in ("at", "n"))
                depth = np.zeros(len(raw) + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + n + SIZE - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans.append([{"start": int(a), "length": int(b)} for a, b in zip(*_runs(gone))])
                raw = raw[~gone]
            else:
                spans.append([])
            kept.append(raw.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_bytes"], pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


def _same(a: DataFrame, b: DataFrame, *names: str) -> Column:
    return F.expr("true") if not names else _same(a, b, *names[1:]) & a[names[0]].eqNullSafe(b[names[0]])


def _compared(stretch: DataFrame, texts: DataFrame) -> DataFrame:
    """Ranges of repeated windows of stretches that share an anchor with different ones."""
    kinds = saved(stretch.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "text_key", "start", "windows"))), "stretches")
    crowded = saved(kinds.groupBy("anchor").count().where(F.col("count") > CROWDED).select(
        "anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    wanted = kinds.join(crowded, "anchor", "left").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
        "anchor", "stretch", "start", "windows", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))
    pieces = saved(texts.join(wanted, _same(texts, wanted, "doc_id", "text_key")).select("text", "wanted")
                   .mapInArrow(_cut_pieces, _PIECE), "pieces")
    size = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    merged = (pieces.where("piece is not null")
              .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(2 * size // BUCKET_BYTES + 1)).alias("bucket"))
              .applyInArrow(_merge_bucket, _RANGE))
    # Rows repeated under one id cut the same piece twice: a window counts once per stretch and place.
    windows = pieces.where("piece is null").select("anchor", "stretch", "at", "window")
    several = saved(windows.groupBy("anchor", "window").agg(
        F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a != b").select("anchor", "window"), "repeated-windows")
    counted = windows.join(several, ["anchor", "window"]).select("anchor", "stretch", "at", F.lit(1).cast("long").alias("n")).distinct()
    whole = kinds.where("copies > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("at"), F.col("windows").alias("n"))
    return whole.unionByName(merged).unionByName(counted)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes``, ``removed`` spans (start, length) and ``kept`` bytes."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    found = texts.where(F.octet_length("text") >= SIZE).mapInArrow(
        _find_stretches, _STRETCH.format(id=docs.schema["doc_id"].dataType.simpleString()))
    # Saved, as Spark splits a frequent key of a join only where no aggregate shares the join's stage.
    shared = saved(found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed")).where("n > 1").drop("n"), "shared-anchors")
    found = saved(found.join(shared, "anchor"), "shared-stretches")
    mixed = found.where("mixed")
    ranges = mixed.drop("windows").join(_compared(mixed, texts), ["anchor", "stretch"]).select(
        "doc_id", "text_key", (F.col("start") + F.col("at")).alias("at"), "n")
    ranges = found.where("not mixed").select("doc_id", "text_key", F.col("start").alias("at"), F.col("windows").alias("n")).unionByName(ranges)
    ranges = ranges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("at", "n")).alias("ranges"))
    return texts.join(ranges, _same(texts, ranges, "doc_id", "text_key"), "left").select(
        texts.doc_id, F.octet_length("text").cast("long").alias("n_bytes"), "text", "ranges").mapInArrow(
        _remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                 "removed array<struct<start: long, length: long>>, kept binary")
