"""Fault episodes maintained as archived bins arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.quality import BOUNDS, fault_episodes
from sensorlake.streaming.state import land_summaries, latest_summaries

BIN = ["node", "instrument", "channel", "bin_ts"]
#: What decides between repeats of a bin: the earliest chunk, then the earliest build.
ORDER = ["chunk_start", "built_at", "n", "mean", "std"]


def bounds_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(ch, *b) for ch, b in BOUNDS.items()],
        "channel string, soft_lo double, hard_lo double, typ_hi double, hard_hi double, "
        "units string, factor double")


def stream_fault_episodes(spark: SparkSession, stream: DataFrame, out: str, max_gap_s: int = 3600,
                          finish: bool = True) -> DataFrame:
    """Run the bin stream to completion and return the episodes.

    The stream is joined to the static bounds table, so only bounded channels flow on. The
    state holds the row that counts of each bin, repeats resolved; a batch lands the bins it
    touches. Flagged bins at most ``max_gap_s`` apart are one episode, so a late bin may start,
    extend, join, split or withdraw episodes of any age. An episode is closed once the newest
    bin seen is more than ``max_gap_s`` after its end; with ``finish`` open ones are returned too.
    """
    # A null comes after all values.
    order = F.struct(*[part for c in ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    kept = (stream.join(F.broadcast(bounds_table(spark).select("channel")), "channel")
            .groupBy(*BIN).agg(F.min(order).alias("first")))
    land_summaries(kept, lambda changed: changed.select(*BIN, "first.mean"), out)
    bins = latest_summaries(spark, out, BIN, "node string, instrument string, channel string, bin_ts timestamp, mean double")
    episodes = fault_episodes(bins, max_gap_s)
    if not finish:
        newest = F.lit(bins.agg(F.max("bin_ts")).first()[0])
        episodes = episodes.where(F.unix_micros("end_ts") + max_gap_s * 1_000_000 < F.unix_micros(newest))
    return episodes
