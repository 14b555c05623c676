"""Groups of equal texts, and the index under insertion, deletion and growth."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from sensorlake.llm import exact_duplicates as E


def test_groups_match_plain_grouping(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    rows += [(9_000_001, None), (9_000_002, ""), (9_000_002, ""), (9_000_003, "é "), (9_000_004, "é"), (None, "alone")]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    want = []
    for doc, text in rows:
        ids = [x for x in groups[text or ""] if x is not None]
        keep = max(ids, default=None)
        want.append((doc, keep, len(groups[text or ""]), doc == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    got = E.exact_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert E.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filter_keeps_what_is_live_and_forgets_the_rest():
    rng = random.Random(1)
    shard, live = E.Shard(), {}
    for step in range(6000):
        key = hashlib.sha256(str(rng.randrange(3000)).encode()).digest()
        if rng.random() < 0.3:
            shard.remove(key)
            live.pop(key, None)
        else:
            shard.add(key, step, 1)
            live[key] = step
    assert set(shard.keys()) == set(live)
    assert all(key in shard.filter for key in live)
    false = sum(hashlib.sha256(f"other{i}".encode()).digest() in shard.filter for i in range(20000))
    assert false < 20


def test_index_takes_changes_over_several_calls(spark):
    change = lambda *rows: spark.createDataFrame(
        [(bytearray(hashlib.sha256(t.encode()).digest()), d, n) for t, d, n in rows], "digest binary, doc_id long, copies long")
    index = E.update_index(E.new_index(spark), change(("a", 1, 1), ("b", 2, 1), ("a", 5, 2)), 3)
    index = E.update_index(index, change(("b", 0, 0), ("c", 7, 1), ("zz", 0, 0)), 3)
    index = E.update_index(index, change(("b", 9, 1)), 3)
    name = {hashlib.sha256(t.encode()).digest(): t for t in "abc"}
    assert sorted((name[bytes(r.digest)], r.keep_id, r.group_size) for r in E.live_digests(index).collect()) == [
        ("a", 5, 3), ("b", 9, 1), ("c", 7, 1)]
