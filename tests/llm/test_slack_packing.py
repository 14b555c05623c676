"""Windows of tokens: every id once, gapless, and no padding left."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import slack_packing as S
from sensorlake.llm.packing import default_vocabulary


def padding(lengths, capacity):
    return sum(0 if n & n - 1 == 0 else capacity - n for n in lengths)


def windows_of(counts, capacity):
    """Lengths of the planned windows, after checking that every token has one place."""
    places, spans = S.plan_windows(counts, capacity), defaultdict(list)
    for size in np.flatnonzero(counts).tolist():
        for number in range(counts[size]):
            at = 0
            while at < size:
                begin, done, copies, window, offset, used = max(r.tolist() for r in places[size, at] if r[0] <= number)
                turn, copy = divmod(number - begin + done, copies)
                spans[window + turn].append((offset + copy * used, used))
                at += used
            assert at == size
    for parts in spans.values():
        at = 0
        for offset, used in sorted(parts):
            assert offset == at
            at += used
    return [sum(used for _, used in parts) for parts in spans.values()]


@pytest.mark.parametrize("seed", range(12))
def test_plan_leaves_no_padding(seed):
    draw = random.Random(seed)
    counts = np.zeros(65, np.int64)
    for _ in range(draw.choice([1, 3, 60])):
        counts[draw.randint(1, 64)] += draw.choice([1, 2, 500])
    lengths = windows_of(counts, 64)
    assert sum(lengths) == (counts * np.arange(65)).sum()
    assert max(lengths) <= 64 and padding(lengths, 64) == 0


def test_only_awkward_lengths():
    counts = np.zeros(65, np.int64)
    counts[47] = 1001
    assert padding(windows_of(counts, 64), 64) == 0


def test_closest_filling_equals_all_subsets():
    draw = random.Random(5)
    for _ in range(200):
        items = [draw.randint(1, 20) for _ in range(draw.randint(0, 9))]
        room = draw.randint(0, 40)
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        stock = np.bincount(items, minlength=41)
        taken = S.closest_filling(stock, room)
        assert all(n <= stock[size] for size, n in taken.items())
        assert sum(size * n for size, n in taken.items()) == max(s for s in sums if s <= room)


def check(df, rows, length):
    """Every document's ids, end id included, lie in the pieces; returns the windows' lengths."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    ids = [(doc, np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [S.END], "<u4")) for doc, text in rows]
    found = df.collect()
    spans = defaultdict(list)
    for r in found:
        spans[r.sequence_id].append((r.offset, r.length))
    for parts in spans.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts])[:-1].tolist()
    known = {doc: x for doc, x in ids}
    for r in found:
        assert r.doc_tokens == len(known[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(known[r.doc_id][r.start:r.start + r.length].tobytes())
    covered = Counter((r.doc_id, i) for r in found for i in range(r.start, r.start + r.length))
    copies = Counter(doc for doc, _ in rows)
    assert covered == Counter({(doc, i): copies[doc] for doc, x in known.items() for i in range(len(x))})
    return [sum(p[1] for p in parts) for parts in spans.values()]


def test_pieces_of_documents(spark):
    draw = random.Random(2)
    words = ["the", "river", "runs", "Étude", "zyxw!", "42"]
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 300])))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "same text"), (102, "same text"), (None, "no id at all")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, length long, sequence_id string")
    lengths = check(S.pack_windows(df, default_vocabulary(), 64), rows, 64)
    assert max(lengths) <= 64 and padding(lengths, 64) == 0


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert S.pack_windows(df, default_vocabulary()).count() == 0
