"""Links, components and set sizes against all pairs compared by brute force."""

from __future__ import annotations

import random

from sensorlake.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def _sets(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute(rows):
    sets = [_sets(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[find(i)] = min(doc, low.get(find(i), doc))
    return sorted((doc, len(sets[i]), low[find(i)]) for i, (doc, _) in enumerate(rows))


def result(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(df).collect())


def test_made_up_families_match_brute_force(spark):
    """Made-up texts: chains of edits, exact copies, case changes, short and empty ones."""
    rng = random.Random(5)
    rows, words = [], [f"w{i}" for i in range(3000)]
    for family in range(25):
        text = rng.choices(words, k=rng.choice([3, 8, 60, 400]))
        for _ in range(rng.choice([1, 2, 9])):
            if rng.random() < 0.8:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text).upper() if rng.random() < 0.2 else "\t".join(text))
    rows += ["", None, " \n", "one", "ONE", "é x", "É x", "a b c d e " * 4000]
    rng.shuffle(rows)
    rows = [(i * 3 + 1, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    assert result(df) == brute(rows)


def test_crowded_bucket_keeps_every_component(spark):
    """Texts around one shared half: buckets mix several components."""
    rng = random.Random(8)
    shared = [f"s{i}" for i in range(120)]
    rows = []
    for family in range(12):
        own = [f"f{family}x{i}" for i in range(70)]
        for _ in range(6):
            text = shared + own
            text[rng.randrange(len(text))] = f"n{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    assert result(spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA)) == brute(rows)


def test_documents_match_brute_force(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    assert result(documents) == brute(rows)


def test_empty_and_null_rows(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b", ""), (4, "A B", ""), (4, "A B", ""), (None, None, "")], SCHEMA)).collect()
    assert sorted(str((r.doc_id, r.component_id, r.kept)) for r in rows) == [
        "(4, 4, True)", "(4, 4, True)", "(None, 4, False)", "(None, None, True)"]
