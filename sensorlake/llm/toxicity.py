"""Toxicity by the nearest labelled examples in exact TF-IDF cosine.

Training reads a bounded sample of labelled documents and keeps the words that
stand out in toxic ones; how many documents hold each of these words is counted
over the whole corpus. Every labelled example becomes a unit vector over them.

The examples lie in an inverted index of blocks, with the largest weight of each
word in each block. A document's query visits blocks by falling upper bound and
stops when no block left can reach its nearest neighbours so far, which gives the
same neighbours as comparing all of them. Their votes, weighted by similarity and
drawn to the toxic share of examples without any such word, are the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.grams import ALPHANUMERIC, words
from sensorlake.llm.near_duplicates import near_duplicates
from sensorlake.llm.storage import saved

#: Labelled rows used for training, and words kept of them, at most.
EXAMPLES, VOCABULARY = 20_000, 4_000
#: Least likelihood ratio (G squared) of a word between toxic and other examples;
#: at least half of the examples with the word must be toxic as well.
EVIDENCE = 15.0
NEIGHBOURS, PRIOR_VOTES = 25, 1.0
BLOCK = 64
REJECT = 0.7


@dataclass
class BlockIndex:
    """Unit vectors of labelled examples by word, cut into blocks of ``BLOCK`` examples."""

    vocabulary: np.ndarray
    idf: np.ndarray
    prior: float
    ids: np.ndarray
    toxic: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    start: np.ndarray
    most: np.ndarray

    @classmethod
    def build(cls, vocabulary, idf, prior, rows: pd.DataFrame) -> BlockIndex:
        """``rows``: example, doc_id, toxic, term (place in the vocabulary) and n of every word of an example."""
        rows = rows.assign(weight=(1 + np.log(rows.n)) * idf[rows.term])
        rows["weight"] /= np.sqrt((rows.weight ** 2).groupby(rows.example).transform("sum"))
        lead = rows.sort_values(["weight", "term"], ascending=False).drop_duplicates("example")
        order = lead.sort_values(["term", "example"])
        place = pd.Series(np.arange(len(order)), order.example)
        rows["place"] = place[rows.example].to_numpy()
        rows = rows.sort_values(["term", "place"])
        blocks = -(-len(order) // BLOCK)
        cell = rows.term.to_numpy(np.int64) * blocks + rows.place.to_numpy() // BLOCK
        most = np.zeros(len(vocabulary) * blocks, np.float64)
        np.maximum.at(most, cell, rows.weight)
        start = np.searchsorted(cell, np.arange(len(vocabulary) * blocks + 1))
        return cls(vocabulary, idf, prior, order.doc_id.to_numpy(), order.toxic.to_numpy(float), rows.place.to_numpy(),
                   rows.weight.to_numpy(), start, most.reshape(len(vocabulary), blocks))

    def nearest(self, terms: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples that share a word; ties go to the lower place."""
        bound = query @ self.most[terms]
        blocks, places, near = self.most.shape[1], np.empty(0, int), np.empty(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(near) == NEIGHBOURS and bound[b] < near[-1] - 1e-12:
                break
            cosine = np.zeros(BLOCK)
            for term, q in zip(terms, query):
                part = slice(self.start[term * blocks + b], self.start[term * blocks + b + 1])
                cosine[self.example[part] - b * BLOCK] += q * self.weight[part]
            hit = np.flatnonzero(cosine)
            places, near = np.concatenate([places, hit + b * BLOCK]), np.concatenate([near, cosine[hit]])
            order = np.lexsort((places, -near.round(12)))[:NEIGHBOURS]
            places, near = places[order], near[order]
        return places, near

    def score(self, terms: np.ndarray, n: np.ndarray) -> tuple[float, list[int]]:
        if not len(terms):
            return self.prior, []
        query = (1 + np.log(n)) * self.idf[terms]
        places, near = self.nearest(terms, query / np.sqrt((query ** 2).sum()))
        votes = (near * self.toxic[places]).sum() + PRIOR_VOTES * self.prior
        return float(votes / (near.sum() + PRIOR_VOTES)), self.ids[places].tolist()


def _bags(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the sorted vocabulary and counts of every text's words."""
    for part in words(texts, ALPHANUMERIC):
        at = np.minimum(np.searchsorted(vocabulary, part.hashes), max(0, len(vocabulary) - 1))
        held = np.flatnonzero(vocabulary[at] == part.hashes) if len(vocabulary) else np.empty(0, int)
        for a, b in zip(*(np.searchsorted(held, x) for x in (part.first[:-1], part.first[1:]))):
            yield np.unique(at[held[a:b]], return_counts=True)


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every example with their counts."""
    for batch in batches:
        found, counts = [], []
        for part in words(batch.column("text"), ALPHANUMERIC):
            for a, b in zip(part.first[:-1], part.first[1:]):
                word, n = np.unique(part.hashes[a:b], return_counts=True)
                found.append(word.view(np.int64))
                counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), batch.column("toxic"),
             pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "toxic", "words", "counts"])


def train(documents: DataFrame, labels: DataFrame) -> BlockIndex:
    """An index of at most ``EXAMPLES`` rows of ``labels`` (``doc_id, toxic``).

    The sample is the rows with the smallest hash of ``doc_id``. Of near copies with
    the same label one example stays, so a family of copies does not vouch for its own
    words; texts without words count as copies.
    Without labels of both kinds the vocabulary is empty and every score is the
    toxic share.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = saved(documents.select("doc_id", "text").join(chosen, "doc_id").select(
        F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "toxic", "text"), "examples")
    copies = near_duplicates(examples).select(
        "doc_id", "text_key", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component")).distinct()
    first = F.struct("doc_id", "text_key")
    bags = saved(examples.mapInArrow(
        _words_of, "doc_id long, text_key long, toxic long, words array<long>, counts array<long>"
    ).join(copies, ["doc_id", "text_key"]).groupBy("component", "toxic").agg(
        F.min_by(F.struct("doc_id", "text_key", "words", "counts"), first).alias("x")
    ).select(F.xxhash64("x.doc_id", "x.text_key").alias("example"), "x.doc_id", "toxic", "x.words", "x.counts"), "labelled")
    n, bad = (float(x or 0) for x in bags.agg(F.count("*"), F.sum("toxic")).first())
    terms = bags.select("example", "doc_id", "toxic", F.explode(F.arrays_zip("words", "counts")).alias("t")).select(
        "example", "doc_id", "toxic", F.col("t.words").alias("word"), F.col("t.counts").alias("n"))
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / of)).otherwise(0.0)
    share = bad / n if n else 0.0
    held = terms.groupBy("word").agg(F.count("*").cast("double").alias("all"), F.sum("toxic").cast("double").alias("bad"))
    chosen_words = held.where((F.col("bad") > F.col("all") * share) & (2 * F.col("bad") >= F.col("all"))).withColumn("evidence", 2 * (
        part(F.col("bad"), F.col("all") * share) + part(F.col("all") - F.col("bad"), F.col("all") * (1 - share)))
    ).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "word").limit(VOCABULARY).select("word")
    vocabulary = np.sort(np.array([r.word for r in chosen_words.collect()], np.int64).view(np.uint64))
    spark = documents.sparkSession
    places = spark.createDataFrame([(int(w), i) for i, w in enumerate(vocabulary.view(np.int64))], "word long, term int")
    rows = terms.join(places, "word").select("example", "doc_id", "toxic", "term", "n").toPandas()
    plain = n - rows.example.nunique(), bad - rows.drop_duplicates("example").toxic.sum()
    return BlockIndex.build(vocabulary, _idf(documents, vocabulary), float((plain[1] + share) / (plain[0] + 1)), rows)


def _idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequencies over the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for terms, _ in _bags(batch.column("text"), vocabulary):
                held[terms] += 1
                held[-1] += 1
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(held[at], pa.int64())], names=["term", "n"])

    found = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(len(vocabulary) + 1)
    for r in found:
        held[r.term] = r.n
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 1


def score(documents: DataFrame, index: BlockIndex) -> DataFrame:
    """``row`` (all columns of the document), ``score`` from 0 to 1 and the ``neighbours`` that voted.

    A null or empty text, like any text without a telling word, scores the toxic
    share of such examples and has no neighbours.
    """
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "text")
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            scores, near = zip(*(index.score(*bag) for bag in _bags(batch.column("text"), index.vocabulary))) \
                if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.int64()))],
                names=["row", "score", "neighbours"])

    return rows.mapInArrow(judge, f"row {rows.schema['row'].dataType.simpleString()}, score double, neighbours array<long>")
