"""Documents packed into token sequences of a fixed length by bin completion.

Only longer documents are cut, into pieces of the sequence length. What matters
for packing is how many pieces have each length: at most as many numbers as a
sequence has tokens, however large the corpus. Those counts are planned in one
place and the plan is a list of fillings with repeats; the pieces themselves are
numbered within their length and take their places from the plan in parallel.

Planning is a branch-and-bound over fillings around the longest piece left:
fillings that another one dominates (the same pieces, or longer ones in their
place) are left out, a branch ends when its waste exceeds what a better plan may
waste, and the best-fit plan is the incumbent from the start.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from sensorlake.llm.storage import saved

LENGTH = 4096
END = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
#: Texts whose new words are encoded together.
TOGETHER = 50
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SALTS = 64
#: Steps that the search may take, and fillings it may stack, before it settles for the incumbent.
EFFORT, DEPTH = 20_000, 200

Filling = tuple[tuple[int, int], ...]


class WordTokens:
    """Token ids of whole texts, remembered by word.

    The vocabulary's tokens never reach across a space, nor from a letter or digit
    to a mark after it, and ignore case. A text's ids are therefore those of its
    words in a row, and a word's those of its stem and of the marks behind it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(path), {"": b""}
        names = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        for i in range(0, len(texts), TOGETHER):
            split = [text.replace("\n", " ").split(" ") for text in texts[i:i + TOGETHER]]
            self._learn(set().union(*split))
            for parts in split:
                yield b"".join(map(self.known.__getitem__, parts))

    def _learn(self, parts: set[str]) -> None:
        """Encode new words, those of letters in one go: each ends with the only token that ends a word."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        halves = {w: self._halves(w) for w in parts if w not in self.known}
        new = [w for w in {x for pair in halves.values() for x in pair} if w not in self.known]
        letters = [w for w in new if w.isalpha()]
        ids = self._encode([" ".join(letters)])[0]
        ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(ends) == len(letters):
            raw = ids.tobytes()
            self.known |= {w: raw[i:j] for w, i, j in zip(letters, [0, *ends.tolist()], ends.tolist())}
            new = [w for w in new if not w.isalpha()]
        self.known |= {w: ids.tobytes() for w, ids in zip(new, self._encode(new))}
        self.known |= {w: self.known[stem] + self.known[marks] for w, (stem, marks) in halves.items()}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _halves(word: str) -> tuple[str, str]:
        stem = word.rstrip(MARKS)
        if not stem.isalnum():
            return word, ""
        return stem.lower() if stem.isascii() else stem, word[len(stem):]


def default_vocabulary() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def _tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def pieces(documents: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's ids and the end id."""
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(vocabulary)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.doc_id, tokens.ids(batch.text.tolist())):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """The longest piece, then always the longest that still fits; a filling is repeated while its pieces last."""
    left, plan = left.copy(), []
    lengths = np.flatnonzero(left)
    while len(lengths):
        room, filling, top = capacity, [], len(lengths)
        while room and (top := min(top, int(np.searchsorted(lengths, room, "right")))):
            size = int(lengths[top - 1])
            n = min(room // size, int(left[size]))
            filling.append((size, n))
            room -= n * size
            top -= 1
        times = min(int(left[size]) // n for size, n in filling)
        for size, n in filling:
            left[size] -= n * times
        plan.append((tuple(filling), times))
        lengths = lengths[left[lengths] > 0]
    return plan


def _fullest(left: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Best fit by whole fillings: the longest piece, and the fullest completion that the next longest ones allow.

    Bit t of ``sums`` says that some of the pieces seen so far add up to t.
    """
    left, plan = left.copy(), []
    while len(lengths := np.flatnonzero(left)):
        top = int(lengths[-1])
        room = capacity - top
        left[top] -= 1
        sums, steps, mask = 1, [], (2 << room) - 1
        for size in lengths[:int(np.searchsorted(lengths, room, "right"))][::-1].tolist():
            for _ in range(min(room // size, int(left[size]))):
                more = sums | sums << size & mask
                if more == sums:
                    break
                steps.append((size, sums))
                sums = more
            if sums >> room:
                break
        total, taken = sums.bit_length() - 1, Counter([top])
        for size, before in reversed(steps):
            if not before >> total & 1:
                taken[size] += 1
                total -= size
        left[top] += 1
        times = min(int(left[size]) // n for size, n in taken.items())
        for size, n in taken.items():
            left[size] -= n * times
        plan.append((tuple(taken.items()), times))
    return plan


def _fillings(left: np.ndarray, room: int, top: int, waste: int, effort: list[int]) -> Iterator[Filling]:
    """Undominated fillings of ``room`` with lengths up to ``top``, fullest first along each branch."""
    effort[0] -= 1
    if effort[0] < 0:
        return
    lengths = np.flatnonzero(left[:min(top, room) + 1])[::-1]
    if not len(lengths):
        if room <= waste:
            yield ()
        return
    for size in map(int, lengths):
        if effort[0] < 0:
            return
        if size * int(left[1:size + 1].sum()) + waste < room:
            return
        most = min(room // size, int(left[size]))
        for n in range(most, 0, -1):
            for rest in _fillings(left, room - n * size, size - 1, waste, effort):
                if room - n * size - sum(s * k for s, k in rest) < size or n == most:
                    yield ((size, n), *rest)


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, in as few sequences as found.

    ``counts[n]`` pieces have length n. The best-fit plan stands if it meets the
    lower bound of the total length; otherwise bin completion looks for a plan
    with one sequence less, again and again, within ``EFFORT`` steps.
    """
    best = min(_fullest(counts, capacity), _best_fit(counts, capacity), key=lambda plan: sum(n for _, n in plan))
    total = int((counts * np.arange(len(counts))).sum())
    effort = [EFFORT]

    def complete(left: np.ndarray, waste: int, depth: int = 0) -> list[tuple[Filling, int]] | None:
        used = np.flatnonzero(left)
        if not len(used):
            return []
        rest = _best_fit(left, capacity)
        if capacity * sum(n for _, n in rest) - int((left * np.arange(len(left))).sum()) <= waste:
            return rest
        if depth == DEPTH:
            return None
        top = int(used[-1])
        left[top] -= 1
        for filling in _fillings(left, capacity - top, top, waste, effort):
            effort[0] -= len(rest)
            if effort[0] < 0:
                break
            taken = dict(filling)
            taken[top] = taken.get(top, 0) + 1
            left[top] += 1
            times = min(int(left[s]) // n for s, n in taken.items())
            lost = capacity - sum(s * n for s, n in taken.items())
            times = min(times, waste // lost) if lost else times
            for s, n in taken.items():
                left[s] -= n * times
            more = complete(left, waste - lost * times, depth + 1) if times else None
            for s, n in taken.items():
                left[s] += n * times
            left[top] -= 1
            if more is not None:
                left[top] += 1
                return [(tuple(taken.items()), times), *more]
        left[top] += 1
        return None

    while (used := sum(n for _, n in best)) > -(-total // capacity):
        better = complete(counts.copy(), (used - 1) * capacity - total)
        if better is None:
            break
        best = better
    return best


def _places(plan: list[tuple[Filling, int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, first sequence, offset): the pieces from that number on."""
    taken: dict[int, int] = {}
    out: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for filling, times in plan:
        offset = 0
        for size, n in filling:
            for _ in range(n):
                at = taken.get(size, 0)
                out.setdefault(size, []).append((at, sequence, offset))
                taken[size] = at + times
                offset += size
        sequence += times
    return {size: np.array(rows) for size, rows in out.items()}


def pack_documents(documents: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``vocabulary`` is a tokenizer file that every executor can read. Ids end with
    the end id, so a null or empty text is one piece of one token. Repeated rows
    are packed each; a null ``doc_id`` is kept. Other columns are not read.
    """
    spark = documents.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS))
    cut = saved(pieces(documents, vocabulary, length).withColumn("salt", salt), "pieces")
    held = cut.groupBy("length", "salt").count().toPandas().sort_values(["length", "salt"])
    counts = np.zeros(length + 1, np.int64)
    np.add.at(counts, held.length.to_numpy(int), held["count"].to_numpy(int))
    first = {(n, s): at for n, s, at in zip(held.length, held.salt, held.groupby("length")["count"].cumsum() - held["count"])}
    shared = spark.sparkContext.broadcast((_places(plan_sequences(counts, length)), first))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, first = shared.value
        for batch in batches:
            number = batch.number.to_numpy() + np.array([first[k] for k in zip(batch.length, batch.salt)], int) - 1
            rows = [places[n][np.searchsorted(places[n][:, 0], i, "right") - 1] for n, i in zip(batch.length, number)]
            at, sequence, offset = np.array(rows, int).reshape(-1, 3).T
            yield batch.assign(sequence_id=sequence + number - at, offset=offset).drop(columns=["salt", "number"])

    numbered = cut.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")).cast("long"))
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(place, columns)
