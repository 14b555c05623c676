"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string, window int"


def brute_force(rows, every, k=5):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    out = set()
    for anchor, a, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            band = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(band, 1)}
    return out


def mined(spark, rows, every):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found = [tuple(r) for r in H.hard_negatives(df, F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("n,wide,labels,sample", [(300, 8, 3, 2048), (900, 40, 4, 40), (60, 3, 12, 20)])
def test_equals_all_pairs(spark, monkeypatch, n, wide, labels, sample):
    monkeypatch.setattr(H, "SAMPLE", sample)
    monkeypatch.setattr(H, "BLOCK", 20)
    draw = random.Random(n)
    rows = [(i, [draw.gauss(0.1, 0.3 / (1 + d / 9)) for d in range(wide)], draw.randrange(labels)) for i in range(n)]
    rows += [(n + i, rows[7][1], i % labels) for i in range(n // 3)]  # copies of one vector
    assert mined(spark, rows, 10) == brute_force(rows, 10)


def test_threshold_pairs_are_all_found():
    draw = np.random.default_rng(1)
    for wide in (5, 16, 50):
        anchors, rows = (np.floor(draw.normal(0, 80, (n, wide)) / (1 + np.arange(wide) / 4)) for n in (30, 400))
        scores, allowed = anchors @ rows.T, draw.random((30, 400)) < 0.8
        for share in (0.5, 0.99, 1.0):
            low = np.quantile(scores, share, axis=1)
            i, j, found = H.threshold_pairs(anchors, rows, low, allowed)
            assert set(zip(i.tolist(), j.tolist())) == set(map(tuple, np.argwhere((scores >= low[:, None]) & allowed).tolist()))
            assert (found == scores[i, j]).all()


def test_unusable_rows_take_no_part(spark):
    good = [(i, [0.5, 0.1 * i], i % 2) for i in range(12)]
    bad = [(None, [1.0, 1.0], 0), (20, None, 0), (21, [1.0, None], 0), (22, [1.0, float("nan")], 1), (23, [1.0, float("inf")], 1),
           (24, [1.0, 1.0], None)]
    assert mined(spark, good + bad, 10) == brute_force(good, 10)


def test_short_and_empty_vectors(spark):
    rows = [(i, [0.5, 0.1 * i], i % 2) for i in range(12)]
    filled = rows + [(30, [0.7, 0.0], 0), (31, [0.0, 0.0], 1)]
    assert mined(spark, rows + [(30, [0.7], 0), (31, [], 1)], 10) == brute_force(filled, 10)


def test_nothing_to_mine(spark):
    assert not mined(spark, [], 10)
    assert not mined(spark, [(1, [1.0], 0)], 10)
    assert not mined(spark, [(0, [1.0], 0), (1, [1.0], 0)], 10)
