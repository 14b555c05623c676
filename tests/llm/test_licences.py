"""Licence statements against a comparison of every template with every passage."""

from __future__ import annotations

import random
import re

from sensorlake.llm.licences import TEMPLATES, THRESHOLD, licence_statements

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _bigrams(text):
    w = WORD.findall((text or "").lower())
    return list(zip(w, w[1:]))


#: Words before the numbers of list items, which are no versions.
BEFORE_ITEMS = {"met", "disclaimer", "distribution", "organization"}


def right_version(template, passage, follows):
    needed = {(a, b) for a, b in template if b.isdigit() and a not in BEFORE_ITEMS}
    whole = {b for a, b in needed if a == "version" or (b, "clause") in template} - {a for a, b in needed if a.isdigit()}
    return needed <= passage and not any(a in whole and b in set("123456789") for a, b in passage | follows)


def brute(text):
    grams, every, found, owner = _bigrams(text), [], {}, {}
    for name, template in TEMPLATES:
        t = _bigrams(template)
        for i in range(max(1, len(grams) - len(t) + 1)):
            passage = set(grams[i:i + len(t)])
            shared, both = len(passage & set(t)), len(passage) + len(set(t))
            if 2 * shared / both >= THRESHOLD and right_version(set(t), passage, set(grams[i + len(t):i + len(t) + 1])):
                at = [j for j in range(i, min(i + len(t), len(grams))) if grams[j] in t]
                every.append((both - 3 * shared, -2 * shared / both, i, name, range(at[0], at[-1] + 2)))
    for _, dice, _, name, words in sorted(every, key=lambda x: x[:4]):
        if all(owner.get(w, name) == name for w in words):
            owner.update(dict.fromkeys(words, name))
            found[name] = max(found.get(name, 0), round(-dice, 9))
    return found


def result(df):
    return sorted((str(r.doc_id), sorted((x.licence, round(x.dice, 9)) for x in r.licences)) for r in licence_statements(df).collect())


def test_changed_wordings(spark):
    """Made-up documents that quote licence statements with some words changed."""
    rng, rows = random.Random(9), []
    for i in range(150):
        text = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            quoted = rng.choice(TEMPLATES)[1].split()
            for _ in range(rng.randrange(4)):
                quoted[rng.randrange(len(quoted))] = "other"
            text += quoted + [f"x{i}"] * rng.randrange(3)
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, ""), (201, ""), (202, "license"), (None, "released under the MIT\nLICENSE")]
    want = sorted((str(i), sorted(brute(t).items())) for i, t in rows)
    assert sum(bool(w[1]) for w in want) > 50
    assert result(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, licences int")) == want
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []


def test_licences_that_share_wording(spark):
    """Every wording names its own licence alone, also with a word changed, and two licences in one text are both found."""
    rows = [(i, f"Copyright someone. {text} And more.") for i, (_, text) in enumerate(TEMPLATES)]
    long = [(1000 + i, text.replace("software", "program", 1)) for i, (_, text) in enumerate(TEMPLATES) if len(text) > 600]
    text = {name: text for name, text in TEMPLATES}
    both = [(2000, text["LGPL-3.0"] + " x " + text["GPL-3.0"] + " y " + text["LGPL-3.0"])]
    got = dict(result(spark.createDataFrame(rows + long + both, "doc_id long, text string")))
    assert all([n for n, _ in got[str(i)]] == [TEMPLATES[i % 1000][0]] for i, _ in rows + long)
    assert got["2000"] == [("GPL-3.0", 1.0), ("LGPL-3.0", 1.0)]


def test_versions_and_close_relatives(spark):
    """Made-up notices of licences that differ from others by a number, a word or a missing clause."""
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{}"
    later = "; either version {}, or (at your option) any later version."
    texts = {
        "GPL-1.0": gnu.format("General Public License", later.format("1")),
        "GPL-2.0": gnu.format("General Public License version 2", "."),
        "LGPL-2.0": gnu.format("Library General Public License", later.format("2 of the License")),
        "LGPL-2.1": gnu.format("Lesser General Public License", later.format("2.1 of the License")),
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 License.",
        "CC-BY-SA-2.5": "Licensed under CC BY-SA 2.5",
        "BSD-4-Clause": "Licensed under the BSD 4-Clause License",
        "MIT-0": dict(TEMPLATES)["MIT-0"], "MIT": [t for n, t in TEMPLATES if n == "MIT"][-1],
        None: "Licensed under the Apache License, Version 1.1",
    }
    rows = [(i, f"Made up. {t} End.") for i, t in enumerate(texts.values())]
    got = dict(result(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: [n for n, _ in got[str(i)]] for i, _ in rows} == {i: [n] if n else [] for i, n in enumerate(texts)}


def test_documents(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect() if "icense" in r.text]
    got = dict(result(documents))
    assert all(got[str(i)] == sorted(brute(t).items()) for i, t in rows[:40])
    named = {str(i) for i, _ in rows}
    assert all(bool(x) == (i in named) for i, x in got.items())
