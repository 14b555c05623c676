"""Repeated passages against a plain count of every 200-byte string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import repeated_passages as R


def plain(texts):
    """What stays of each text, and how many runs go."""
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        out.append((bytes(c for c, g in zip(t, gone) if not g), sum(part != b"" for part in bytes(gone).split(b"\0"))))
    return out


def made_up_texts():
    """Random letters with shared passages around the limit, edits, periods and odd rows."""
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage, long = letters(400), letters(3000)
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, long, long, long[:1500] + "#" + long[1501:]]
    texts += [letters(rng.randrange(300)) + passage[a:a + n] + letters(rng.randrange(300))
              for n in (150, 170, 198, 199, 200, 201, 250) for a in (0, 3, 50, 90)]
    return texts + [letters(700) + passage[:190] + letters(100) + passage[:190]]


@pytest.mark.parametrize("crowded", [2048, 2])
def test_matches_a_plain_count(spark, monkeypatch, crowded):
    monkeypatch.setattr(R, "CROWDED", crowded)
    rows = [(i, t, "extra") for i, t in enumerate(made_up_texts())] + [(None, "q" * 150 + "r" * 150, "extra")]
    rows += [(900, "".join(map(str, range(300))), "extra")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = R.remove_repeats(docs).collect()
    want = plain([(t or "").encode() for _, t, _ in rows])
    assert sorted((str(r.doc_id), bytes(r.kept), len(r.removed)) for r in got) == sorted(
        (str(i), *w) for (i, _, _), w in zip(rows, want))
    assert all(r.n_bytes == len(r.kept) + sum(s.length for s in r.removed) for r in got)


def test_no_rows(spark):
    assert R.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("shard_bytes", [1, 2000, 1 << 20])
def test_merged_transforms_find_every_repeated_window(shard_bytes):
    texts = [t.encode() for t in made_up_texts() if t and len(t.encode()) >= 200]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = [[seen[t[i:i + 200]] > 1 for i in range(len(t) - 199)] for t in texts]
    assert [found.tolist() for found in R.repeated_windows(texts, shard_bytes)] == want


def test_overfull_bucket_is_merged_in_parts(monkeypatch):
    """A bucket far beyond its size gives what it gives as a whole."""
    rows = []
    for text in made_up_texts():
        raw = np.frombuffer((text or "").encode(), np.uint8)
        for anchors, stretch, start, windows in R.stretches(raw):
            rows += [(int(a) >> 1, int(s) >> 1, raw[i:i + n + R.SIZE - 1].tobytes()) for a, s, i, n in zip(anchors, stretch, start, windows)]
    table = pa.table([pa.array(c) for c in zip(*rows)], ["anchor", "stretch", "piece"])
    ranges = lambda: sorted(map(tuple, zip(*R._merge_bucket(table).to_pydict().values())))
    whole = ranges()
    monkeypatch.setattr(R, "BUCKET_BYTES", 2_000)
    assert len(whole) > 10 and ranges() == whole


def test_blocks_of_a_long_text_agree(monkeypatch, spark):
    monkeypatch.setattr(R, "BLOCK", 500)
    texts = made_up_texts()
    got = R.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == dict(enumerate(k for k, _ in plain([(t or "").encode() for t in texts])))
