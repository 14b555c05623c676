"""State of a stream by bin, in Spark's state store.

A bin is summarised from its own rows alone. A batch therefore costs what it brings,
however late its rows are: it touches the bins they belong to and lands new versions of
their summaries. What connects neighbouring bins is settled when the summaries are read,
which are few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.streaming.sources import exists

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def land_summaries(kept: DataFrame, summarise: Callable[[DataFrame], DataFrame], out: str) -> None:
    """Run the streaming aggregation ``kept`` over all available input. Its groups stay on the
    executors' disks; ``summarise`` turns those that a batch changed into summaries. They land in
    ``out/summaries`` under their batch id, so a batch repeated after a restart overwrites its own."""
    spark = kept.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{out}/summaries/batch_id={batch_id}")

    provider = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        query = (kept.writeStream.outputMode("update").foreachBatch(land)
                 .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.unset(PROVIDER) if provider is None else spark.conf.set(PROVIDER, provider)


def latest_summaries(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of every key's summary."""
    if not exists(spark, f"{out}/summaries"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(f"{out}/summaries")
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("row"))
    return newest.select(*keys, "row.*")
