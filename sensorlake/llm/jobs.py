"""Runnable corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables: ``documents``, ``pages``,
``benchmark``, ``labels``, ``conversations`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorlake.llm import (
    contamination, exact_duplicates, hard_negatives, licences, main_text, near_duplicates, packing, prefix_trie, repeated_passages,
    slack_packing, toxicity, url_rules, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate component and whether it stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what repeated passages take from it, and a digest of the rest."""
    found = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the share of its words that repeat benchmark passages."""
    found = contamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page address with the rule that decides on it."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.rules_table(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_text(_table(spark, data_dir, "pages"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence statements in it."""
    found = licences.licence_statements(_table(spark, data_dir, "documents"))
    return found.withColumn("licence", F.get("licences", F.lit(0))["licence"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.default_vocabulary())


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labels stays unused to measure it."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = lambda doc: F.crc32(doc.cast("string").cast("binary")) % 3 == 1
    index = toxicity.train(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(documents.select("doc_id", "text"), index).select(
        "row.doc_id", F.coalesce(held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"), "neighbours")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from a web archive written of all pages."""
    return warc.archived(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct opening of conversations, with how many share it and what that saves."""
    return prefix_trie.prefix_trie(_table(spark, data_dir, "conversations"))


def padding_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces in windows of 4,096 tokens or a power of two, cut where that saves padding."""
    return slack_packing.pack_windows(_table(spark, data_dir, "documents"), packing.default_vocabulary())


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, for training a retrieval model."""
    return hard_negatives.hard_negatives(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
