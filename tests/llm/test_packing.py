"""Tokens against the tokenizer itself, gapless sequences, and plans against known optima."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from sensorlake.llm import packing as P


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, P.VOCABULARY)


def check_plan(counts, capacity):
    plan = P.plan_sequences(counts, capacity)
    used = np.zeros_like(counts)
    for filling, times in plan:
        assert sum(s * n for s, n in filling) <= capacity
        for s, n in filling:
            used[s] += n * times
    assert (used == counts).all()
    return sum(n for _, n in plan)


def test_completion_finds_known_optima():
    """Made-up full sequences cut at random: some need the search, as best fit takes one more."""
    rng, searched = random.Random(4), 0
    for _ in range(80):
        counts = np.zeros(51, int)
        sequences = rng.randrange(1, 9)
        for _ in range(sequences):
            room = 50
            while room:
                size = rng.randrange(min(8, room), room + 1)
                counts[size] += 1
                room -= size
        searched += sum(n for _, n in P._best_fit(counts, 50)) > sequences
        assert check_plan(counts, 50) == sequences
    assert searched


def test_sequences_are_gapless_and_hold_the_tokenizer_ids(spark, documents, vocabulary):
    from tokenizers import Tokenizer
    odd = [(None, "null id"), (1_000_001, None), (1_000_002, ""), (1_000_002, ""), (1_000_003, "a\x1cb \t\r\n c d e don't İΣ Σ. ́x"),
           (1_000_004, "<|endoftext|> x<|startoftext|>y 12 ½"), (1_000_005, "ab " * 30_000)]
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()] + odd
    got = P.pack_documents(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, length string"), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = []
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for i in range(0, len(ids), 4096):
            part = np.array(ids[i:i + 4096], "<u4")
            want.append((doc, i // 4096, i, len(part), zlib.crc32(part.tobytes())))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-sum(r.length for r in got) // 4096)


def test_empty_table(spark, vocabulary):
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
