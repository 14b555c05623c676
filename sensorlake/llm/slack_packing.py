"""Documents packed into token windows by minimum bin slack, with hardly any padding.

A window is padded to the full length unless its own length is a power of two. Long
documents fill whole windows first; their last tokens and all shorter documents are
the stock. Every window takes the longest piece in stock and the multiset of others
that comes closest to the capacity, found by a subset-sum over bitsets. What is still
missing is cut from the next piece, and the last tokens of all go into windows whose
lengths are powers of two, so that no padding is left.

How many pieces have each length decides on everything: at most as many numbers as a
window has tokens, however large the corpus. They are planned in one place, windows
that look alike at once; pieces are numbered within their length and find their
places in parallel. Only documents that the plan cuts are encoded a second time.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from sensorlake.llm.packing import WordTokens
from sensorlake.llm.storage import saved

LENGTH = 4096
END = 2
SALTS = 64

#: By piece length and token in it: where the pieces numbered from ``number`` on go, as rows of
#: (number, number within the run of windows, pieces per window, first window, offset, tokens).
Places = dict[tuple[int, int], np.ndarray]


@cache
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def closest_filling(stock: np.ndarray, room: int) -> Counter:
    """Lengths, with counts, that add up as close to ``room`` as the stock allows.

    Bit t of ``sums`` says that some of the lengths seen so far add up to t. Copies of
    a length enter in bundles of 1, 2, 4 and so on. Going back through the bundles,
    one was taken exactly where its sum could not be reached without it.
    """
    sums, bundles, mask = 1, [], (2 << room) - 1
    for size in np.flatnonzero(stock[:room + 1])[::-1].tolist():
        copies, bundle = min(room // size, int(stock[size])), 1
        while copies and not sums >> room:
            bundle = min(bundle, copies)
            bundles.append((size, bundle, sums))
            sums |= sums << size * bundle & mask
            copies -= bundle
            bundle *= 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, Counter()
    for size, bundle, before in reversed(bundles):
        if not before >> total & 1:
            taken[size] += bundle
            total -= size * bundle
    return taken


def plan_windows(counts: np.ndarray, capacity: int) -> Places:
    """Places for ``counts[n]`` pieces of each length n up to ``capacity``, a power of two."""
    stock, total = counts.astype(np.int64), int((counts * np.arange(len(counts))).sum())
    shelves = defaultdict(list, {n: [(n, 0, 0, int(stock[n]))] for n in np.flatnonzero(stock).tolist()})
    places, window = defaultdict(list), 0

    def take(size: int, used: int, copies: int, times: int, offset: int) -> None:
        """Put the first ``used`` tokens of pieces into the next ``times`` windows, and the rest back."""
        stock[size] -= copies * times
        done = 0
        while done < copies * times:
            length, start, number, n = shelves[size].pop()
            now = min(n, copies * times - done)
            places[length, start].append((number, done, copies, window, offset, used))
            if n > now:
                shelves[size].append((length, start, number + now, n - now))
            if used < size:
                shelves[size - used].append((length, start + used, number, now))
                stock[size - used] += now
            done += now

    while total:
        room = capacity if total >= capacity else 1 << total.bit_length() - 1
        longest = int(np.flatnonzero(stock)[-1])
        filling = Counter()
        if longest <= room:
            stock[longest] -= 1
            filling = closest_filling(stock, room - longest) + Counter([longest])
            stock[longest] += 1
        missing = room - sum(size * n for size, n in filling.items())
        need = Counter(filling)
        if missing:
            rest = np.flatnonzero(stock - np.bincount(list(filling.elements()), minlength=len(stock)))
            cut = int(rest[-1])
            need[cut] += 1
        times = min(total // room if room == capacity else 1, *(int(stock[size]) // n for size, n in need.items()))
        offset = 0
        for size, n in sorted(filling.items(), reverse=True):
            take(size, size, n, times, offset)
            offset += size * n
        if missing:
            take(cut, missing, 1, times, offset)
        total -= room * times
        window += times
    return {key: np.array(sorted(rows)) for key, rows in places.items()}


def _measured(documents: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Every document's full windows and the rest, with the digest of the ids in each."""
    end = np.array([END], "<u4").tobytes()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(vocabulary)
        for batch in batches:
            rows = []
            for doc, key, ids in zip(batch.doc_id, batch.text_key, tokens.ids(batch.text.tolist())):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    rows.append((doc, key, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            out = pd.DataFrame(rows, columns=["doc_id", "text_key", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return documents.mapInPandas(
        measure, "doc_id long, text_key binary, start long, length long, ids_crc32 long, doc_tokens long")


def _digests(documents: DataFrame, cuts: DataFrame, vocabulary: str) -> DataFrame:
    """``text_key, start, length, ids_crc32`` of the parts that the plan cut."""
    wanted = saved(cuts.groupBy("text_key").agg(
        F.min_by("doc_id", F.struct("doc_id")).alias("cut_id"), F.collect_set(F.struct("start", "length")).alias("parts")), "cuts")
    wanted = wanted.withColumnRenamed("text_key", "cut_key")
    texts = documents.join(
        wanted, documents.doc_id.eqNullSafe(wanted.cut_id) & (documents.text_key == wanted.cut_key)).select("text", "text_key", "parts")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = _tokens(vocabulary), np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = [(key, p["start"], p["length"], zlib.crc32((ids + end)[4 * p["start"]:4 * (p["start"] + p["length"])]))
                    for key, parts, ids in zip(batch.text_key, batch.parts, tokens.ids(batch.text.tolist())) for p in parts]
            yield pd.DataFrame(rows, columns=["text_key", "start", "length", "ids_crc32"])

    found = texts.mapInPandas(digest, "text_key binary, start long, length long, ids_crc32 long")
    return saved(found.dropDuplicates(["text_key", "start", "length"]), "cut-digests")


def pack_windows(documents: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``vocabulary`` is a tokenizer file that every executor can read and ``length`` a power
    of two. Ids end with the end id, so a null or empty text is one token. Repeated rows
    are packed each; a null ``doc_id`` is kept. Other columns are not read.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    documents = documents.select(F.col("doc_id").cast("long"), text.alias("text"),
                                 F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"))
    salt = F.pmod(F.xxhash64("doc_id", "start", "text_key"), F.lit(SALTS))
    pieces = saved(_measured(documents, vocabulary, length).withColumn("salt", salt), "measured")
    held = pieces.groupBy("length", "salt").count().toPandas().sort_values(["length", "salt"])
    counts = np.zeros(length + 1, np.int64)
    np.add.at(counts, held.length.to_numpy(int), held["count"].to_numpy(int))
    first = dict(zip(zip(held.length, held.salt), held.groupby("length")["count"].cumsum() - held["count"]))
    shared = spark.sparkContext.broadcast((plan_windows(counts, length), first))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, first = shared.value
        for batch in batches:
            rows = []
            for row, (size, salt, number) in enumerate(zip(batch.length, batch.salt, batch.number)):
                number, at = number - 1 + first[size, salt], 0
                while at < size:
                    here = places[size, at]
                    begin, done, copies, window, offset, used = here[np.searchsorted(here[:, 0], number, "right") - 1].tolist()
                    turn, copy = divmod(number - begin + done, copies)
                    rows.append((row, at, used, window + turn, offset + copy * used))
                    at += used
            row, at, used, window, offset = np.array(rows, np.int64).reshape(-1, 5).T
            out = batch.iloc[row]
            yield out.assign(start=out.start + at, length=used, ids_crc32=out.ids_crc32.where(used == out.length).astype("Int64"),
                             sequence_id=window, offset=offset).drop(columns=["salt", "number"])

    numbered = pieces.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "start", "text_key")).cast("long"))
    columns = ("doc_id long, text_key binary, start long, length long, ids_crc32 long, doc_tokens long, "
               "sequence_id long, offset long")
    placed = saved(numbered.mapInPandas(place, columns), "placed")
    whole, cuts = placed.where("ids_crc32 is not null"), placed.where("ids_crc32 is null").drop("ids_crc32")
    cuts = cuts.join(_digests(documents, cuts, vocabulary), ["text_key", "start", "length"])
    return whole.unionByName(cuts).drop("text_key")
