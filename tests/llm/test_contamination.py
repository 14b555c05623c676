"""Hit words and items against a search of every window at every place."""

from __future__ import annotations

import random
import re

from sensorlake.llm import contamination as C

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(documents, items):
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in documents:
        w, hit, found = _words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out)


def result(spark, documents, items):
    d = spark.createDataFrame(documents, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    return sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in C.contamination(d, b).collect())


def made_up():
    """Made-up items and documents that quote parts of them."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "ß9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 7, 10, 11, 30])))) for i in range(30, 60)]
    items += [(7, None), (8, "..."), (9, items[5][1])]
    documents = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.randrange(50))
        for _ in range(rng.randrange(3)):
            quoted = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(quoted))
            text += quoted[a:a + rng.randrange(5, 25)]
        documents.append((i, rng.choice([" ", ", ", "--"]).join(text).swapcase()))
    return documents + [(500, None), (501, ""), (501, "")], items


def test_matches_brute_force(spark):
    documents, items = made_up()
    assert result(spark, documents, items) == brute(documents, items)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    documents, items = made_up()
    monkeypatch.setattr(C, "BLOCK_BYTES", 700)
    assert result(spark, documents, items) == brute(documents, items)


def test_whole_tables(spark, sf001):
    rows = [[tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(k, "text").collect()]
            for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert result(spark, *rows) == brute(*rows)


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a")]) == []
    assert result(spark, [(1, "a b")], []) == [(1, 2, 0, [])]
