"""Host liveness kept current from the uptime stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.channels import UPTIME
from sensorlake.operators.health import classify_liveness, host_serial
from sensorlake.streaming.sources import exists


def stream_liveness(spark: SparkSession, stream: DataFrame, roster: DataFrame, sites: DataFrame,
                    as_of: str, out: str, lookback_days: int = 30) -> DataFrame:
    """Newest uptime time per (node, host serial) is kept in the streaming
    aggregation state (update mode); each batch appends its changed rows to
    ``out/last_seen``. The report reads that table, takes the newest row
    per host and classifies the roster, silent hosts included."""
    lo = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {lookback_days} DAYS")
    up = (stream.where((F.col("name") == UPTIME) & F.col("host").isNotNull()
                       & (F.col("ts") >= lo) & (F.col("ts") <= F.lit(as_of).cast("timestamp")))
          .groupBy("node", host_serial().alias("serial")).agg(F.max("ts").alias("last_seen")))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/last_seen/batch_id={batch_id}")

    q = (up.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if exists(spark, f"{out}/last_seen"):
        seen = (spark.read.parquet(f"{out}/last_seen").groupBy("node", "serial")
                .agg(F.max("last_seen").alias("last_seen")))
    else:
        seen = spark.createDataFrame([], "node string, serial string, last_seen timestamp")
    return classify_liveness(roster, seen, sites, as_of)
