"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what goes on: documents
with all their columns, and from the last stage their token pieces. Every stage is
written before the next one reads it. Null and empty texts are clean; one of them
stays after exact deduplication. Extra columns pass through unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorlake.llm import contamination, exact_duplicates, near_duplicates, packing, toxicity
from sensorlake.llm.storage import saved


def _key(docs: DataFrame):
    return F.xxhash64(F.coalesce(docs.text, F.lit("")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learned from all of ``labels``."""
    index = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, index).where(F.col("score") < toxicity.REJECT).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text: that with the largest id, and one of rows repeated under it."""
    found = exact_duplicates.exact_duplicates(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("digest"))
    found = saved(found.groupBy("digest", "doc_id", "kept").count(), "exact-duplicates")
    digest = F.unhex(F.sha2(F.coalesce(docs.text, F.lit("")).cast("binary"), 256))
    same = lambda rows, other: (rows.digest == other.digest) & rows.doc_id.eqNullSafe(other.doc_id)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", digest.alias("digest"))
    other = found.where("not kept or count > 1")
    single = rows.join(other, same(rows, other), "left_anti").select("row.*")
    again = found.where("kept and count > 1")
    if again.isEmpty():
        return single
    return single.unionByName(rows.join(again, same(rows, again), "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _key(docs).alias("text_key"))
    same = rows.doc_id.eqNullSafe(dropped.doc_id) & (rows.text_key == dropped.text_key)
    return rows.join(dropped, same, "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of ``benchmark``."""
    found = contamination.contamination(
        docs.select(F.struct("*").alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select("doc_id.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
