"""Block-max search against all examples, and accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from sensorlake.llm import toxicity as T


def test_block_search_equals_comparing_all_examples():
    rng = np.random.default_rng(2)
    terms, examples = 40, 700
    rows = pd.DataFrame([(e, 10 * e, e % 3 == 0, t, int(rng.integers(1, 5))) for e in range(examples)
                         for t in rng.choice(terms, rng.integers(1, 6), replace=False)],
                        columns=["example", "doc_id", "toxic", "term", "n"])
    idf = rng.random(terms) + 1
    index = T.BlockIndex.build(np.arange(terms, dtype=np.uint64), idf, 0.1, rows)
    full = np.zeros((examples, terms))
    full[index.example, np.repeat(np.arange(terms), np.diff(index.start[::index.most.shape[1]]))] = index.weight
    assert np.allclose((full ** 2).sum(axis=1), 1)
    for _ in range(100):
        at = np.sort(rng.choice(terms, rng.integers(1, 7), replace=False))
        query = rng.random(len(at))
        places, near = index.nearest(at, query)
        every = full[:, at] @ query
        order = np.lexsort((np.arange(examples), -every.round(12)))[:T.NEIGHBOURS]
        order = order[every[order] > 0]
        assert places.tolist() == order.tolist() and np.allclose(near, every[order])


def test_held_out_documents(spark):
    """Made-up texts of nonsense words; insults are made up as well and mark the toxic ones."""
    rng = random.Random(6)
    plain, insults = [f"w{i}é" for i in range(400)], [f"zork{i}" for i in range(8)]
    rows = []
    for i in range(1500):
        toxic = int(rng.random() < 0.2)
        rows.append((i, " ".join(rng.choices(plain, k=80) + rng.choices(insults, k=3) * toxic).title(), toxic))
    extra = [(9001, None), (9002, ""), (9002, ""), (9003, "zork1 " * 50_000), (None, "w1é")]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(*r, 0.5) for r in extra], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    got = {r.row.doc_id: r for r in T.score(documents, T.train(documents, labels)).collect()}
    assert all((got[i].score >= T.REJECT) == bool(y) for i, _, y in rows if not i % 3)
    assert got[9003].score >= T.REJECT and got[9003].neighbours
    assert got[9001].score == got[9002].score == got[None].score < 0.1


def test_only_near_copies_with_one_label_are_merged(spark):
    """Made-up texts with a shared header, and one family of near copies with both labels."""
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    header, family = text(40), text(80)
    rows = [(i, f"{header} {text(40)}" + " zork" * (i % 2), i % 2) for i in range(200)]
    rows += [(1000 + i, f"{family} zork end{i}", int(i > 5)) for i in range(12)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    index = T.train(documents, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    assert sorted(index.ids.tolist()) == [*range(1, 200, 2), 1000, 1006]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert T.score(documents, T.train(documents, labels)).first().score == 0
    assert T.score(documents.limit(0), T.train(documents.limit(0), labels)).count() == 0
