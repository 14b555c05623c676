"""Each stage's decisions on a few made-up documents, toxic ones included."""

from __future__ import annotations

import random

import corpus_pipeline as P


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n=60: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    clean = [(i, text(), i % 7) for i in range(200)]
    toxic = [(1000 + i, text() + " zorkish blarg zorkish", 0) for i in range(40)]
    item = text(25)
    copies = [(2000, clean[0][1], 5), (2000, clean[0][1], 5), (2001, None, 1), (2002, "", 1), (None, "no id", 1)]
    near = [(2100, clean[1][1] + " end", 3)]
    leaked = [(2200, text() + " " + item + " " + text(), 3)]
    docs = spark.createDataFrame(clean + toxic + copies + near + leaked, "doc_id long, text string, score int")
    spark.createDataFrame([(i, 0) for i, _, _ in clean[:150]] + [(i, 1) for i, _, _ in toxic[:30]], "doc_id long, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    left = {i for i, _, _ in clean} | {2000, 2002, None, 2100, 2200}
    for name, gone in (("toxicity", None), ("exact duplicates", {0}), ("near duplicates", {2100}), ("benchmark passages", {2200})):
        docs = P.saved(dict(P.STAGES)[name](spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "score"]
        ids = [r.doc_id for r in docs.collect()]
        left -= gone or set()
        assert set(ids) == left | ({2001} if gone is None else set())
        assert gone is None or len(ids) == len(left)
    packed = P.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left


def test_empty_table(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
