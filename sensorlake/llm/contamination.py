"""Benchmark passages in documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of ten consecutive words; a shorter item is
one window. A document holds a window only if it holds the window's rarest
three-word shingle, so that shingle alone (the necessary prefix for full
containment) is looked up. A hit must leave room for the whole window before and
behind it in the text, and then every word of the window is compared.

Benchmark items go to the tasks in blocks of bounded size, and documents are
scanned where they lie: no document word is shuffled, and neither a long
document nor a passage that many documents share gathers anything in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.grams import ALPHANUMERIC, runs, words
from sensorlake.llm.storage import saved

WINDOW, SHINGLE = 10, 3
#: Text of one block. A Python worker takes about 35 times as much for its index.
BLOCK_BYTES = 16 << 20


class WindowIndex:
    """Distinct windows of one block of items, sorted by their rarest shingle.

    Windows are places in the items' words, so the index takes a few numbers a word."""

    def __init__(self, items: pa.Table):
        ids = pa.array(items.column("item_id").to_pylist(), pa.string()).dictionary_encode()
        self.names, item = ids.dictionary.to_pylist(), ids.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        parts = list(words(items.column("text"), ALPHANUMERIC))
        self.words = np.concatenate([np.empty(0, np.uint64), *(part.hashes for part in parts)])
        n_words = np.concatenate([np.empty(0, np.int64), *(np.diff(part.first) for part in parts)]).astype(np.int64)
        stop = np.cumsum(n_words)
        self.groups, self.owners, self.ends = [], np.empty(0, np.int64), np.zeros(1, np.int64)
        for length in range(1, WINDOW + 1):
            whole = np.flatnonzero(n_words == length)
            start = stop[whole] - length
            if length == WINDOW:
                whole = np.repeat(np.arange(len(n_words)), np.maximum(n_words - WINDOW + 1, 0))
                start = np.flatnonzero(np.arange(len(self.words)) + WINDOW <= np.repeat(stop, n_words))
            if len(start):
                self._add(length, start, item[whole])

    def _add(self, length: int, start: np.ndarray, item: np.ndarray) -> None:
        """Windows of one length: each distinct one once, with the items that have it."""
        _, first, which = np.unique(runs(self.words, length)[start], return_index=True, return_inverse=True)
        pairs = np.unique(which * len(self.names) + item)
        known = len(self.ends) - 1
        self.ends = np.concatenate([self.ends, len(self.owners) + np.cumsum(np.bincount(pairs // len(self.names)))])
        self.owners = np.concatenate([self.owners, pairs % len(self.names)])
        start, size = start[first], min(SHINGLE, length)
        shingles = runs(self.words, size)
        _, where, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        counts = counts[where]
        place = np.zeros(len(start), np.int64)
        for j in range(1, length - size + 1):
            place[counts[start + j] < counts[start + place]] = j
        key = shingles[start + place]
        order = np.argsort(key, kind="stable")
        self.groups.append((size, length, key[order], place[order], start[order], order + known))

    def items(self, window: int) -> list[str]:
        return [self.names[i] for i in self.owners[self.ends[window]:self.ends[window + 1]]]

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Start, window and length of every occurrence in one run of words."""
        shingles = {}
        for size, length, keys, places, starts, at in self.groups:
            if size not in shingles:
                shingles[size] = runs(hashes, size)
            here = shingles[size]
            lo, hi = (np.searchsorted(keys, here, side) for side in ("left", "right")) if len(here) else ([], [])
            hits = np.flatnonzero(np.asarray(hi) > np.asarray(lo))
            if not len(hits):
                continue
            many = hi[hits] - lo[hits]
            spot = np.repeat(hits, many)
            which = np.repeat(lo[hits] - np.cumsum(many) + many, many) + np.arange(many.sum())
            start = spot - places[which]
            fits = (start >= 0) & (start + length <= len(hashes))
            start, which = start[fits], which[fits]
            same = np.ones(len(start), bool)
            for j in range(length):
                same[same] = hashes[start[same] + j] == self.words[starts[which[same]] + j]
            yield start[same], at[which[same]], length


@lru_cache(maxsize=1)
def _index(block: Broadcast) -> WindowIndex:
    """The index of a block, built once in each Python worker and kept for its next tasks."""
    return WindowIndex(block.value)


FOUND = "n_words long, n_hit long, hits binary, items array<string>"


def _scanner(block, carried: list[str]):
    """Adds one block's hits to those of earlier blocks, which arrive as bits per word."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(block)
        for batch in batches:
            earlier = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist()) \
                if "hits" in batch.schema.names else None
            rows = []
            for part in words(batch.column("text"), ALPHANUMERIC):
                of_row = _by_row(index, part)
                for a, b in zip(part.first[:-1], part.first[1:]):
                    hit, items = of_row(a, b)
                    if earlier:
                        bits, known = next(earlier)
                        hit = hit | np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
                        items = items.union(known)
                    rows.append((b - a, hit.sum(), np.packbits(hit).tobytes(), sorted(items)))
            n_words, n_hit, hits, items = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in carried), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                names=[*carried, "n_words", "n_hit", "hits", "items"])
    return scan


def _by_row(index: WindowIndex, part):
    """Occurrences of a whole slice of texts at once, then told apart by row."""
    found = [(s, w, np.full(len(s), n)) for s, w, n in index.matches(part.hashes)]
    start, window, length = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
    row = np.searchsorted(part.first, start, "right") - 1
    inside = start + length <= part.first[row + 1] if len(start) else np.empty(0, bool)
    order = np.argsort(start[inside], kind="stable")
    start, window, length = start[inside][order], window[inside][order], length[inside][order]

    def of(a: int, b: int):
        i, j = np.searchsorted(start, [a, b])
        if i == j:
            return np.zeros(b - a, bool), set()
        edge = np.zeros(b - a + 1, int)
        np.add.at(edge, start[i:j] - a, 1)
        np.add.at(edge, start[i:j] - a + length[i:j], -1)
        return np.cumsum(edge[:-1]) > 0, {x for w in np.unique(window[i:j]) for x in index.items(w)}
    return of


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Items as text ids and texts, in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``documents``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z as
    a-z. ``n_hit`` counts the words inside any occurrence of a window of
    ``benchmark`` (``item_id, text``); ``items`` has the sorted ids, as strings,
    of the items with a window in the text. Null and wordless texts have neither
    words nor hits, and such items no windows. Repeated rows give repeated rows,
    items without an id are named ``null``, and other columns are not read.
    ``doc_id`` may be of any type, a struct of a whole row included.
    """
    spark, found = documents.sparkSession, documents.select("doc_id", "text")
    kind = found.schema["doc_id"].dataType.simpleString()
    blocks = _blocks(benchmark)
    for i, block in enumerate(blocks, 1):
        last = i == len(blocks)
        found = found.mapInArrow(
            _scanner(spark.sparkContext.broadcast(block.toArrow()), ["doc_id"] if last else ["doc_id", "text"]),
            f"doc_id {kind}, {'' if last else 'text string, '}{FOUND}")
        found = found if last else saved(found, "scanned")
    return found.drop("hits")
