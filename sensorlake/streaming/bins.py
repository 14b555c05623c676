"""Continuous 5-minute bin statistics and counter increments, late rows included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.wind import u_component, v_component
from sensorlake.operators.binning import COUNTER_NAMES, FIVE_MINUTES, readings
from sensorlake.operators.channels import archive_channels, lookup
from sensorlake.streaming.state import land_summaries, latest_summaries

SPEED, DIRECTION = "wxt.wind.speed", "wxt.wind.direction"
SUMMARY = ("node string, name string, bin_us long, mean double, n long, std double, "
           "first double, last double, rise double")


def _with_wind(samples: DataFrame) -> DataFrame:
    """Samples, and the components ``u`` and ``v`` of the times with both speed and direction."""
    speed, direction = (F.max(F.when(F.col("name") == name, F.col("x"))) for name in (SPEED, DIRECTION))
    times = samples.groupBy("node", "bin_us", "us").agg(
        F.collect_list(F.struct("name", "x")).alias("channels"), speed.alias("speed"), direction.alias("direction"))
    wind = F.array(*[F.struct(F.lit(name).alias("name"), component("speed", "direction").alias("x"))
                     for name, component in (("u", u_component), ("v", v_component))])
    return times.select("node", "bin_us", "us", F.inline(F.concat("channels", F.filter(wind, lambda w: w.x.isNotNull()))))


def _summaries(bins: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per channel and bin: mean, count, SD, first and last value, and the sum of rises between them."""
    samples = (bins.select("node", "bin_us", F.inline("readings"))
               .groupBy("node", "bin_us", "us", F.element_at(F.array(*map(F.lit, names)), F.col("name") + 1).alias("name"))
               .agg(F.avg("x").alias("x")))
    if SPEED in names and DIRECTION in names:
        samples = _with_wind(samples)
    before = Window.partitionBy("node", "bin_us", "name").orderBy("us").rowsBetween(Window.unboundedPreceding, -1)
    valid = F.when(F.col("x").isNotNull(), F.col("us"))
    return (samples.withColumn("step", F.col("x") - F.last("x", ignorenulls=True).over(before))
            .groupBy("node", "name", "bin_us")
            .agg(F.avg("x").alias("mean"), F.count("x").alias("n"), F.stddev_samp("x").alias("std"),
                 F.min_by("x", valid).alias("first"), F.max_by("x", valid).alias("last"),
                 F.sum(F.when(F.col("step") > 0, F.col("step")).otherwise(0.0)).alias("rise")))


def _run(spark: SparkSession, stream: DataFrame, names: Sequence[str], out: str, seconds: int,
         lateness_s: int, finish: bool) -> DataFrame:
    """Newest summary of every bin, with ``rise`` counted from the last valid value of earlier bins."""
    us, width = F.unix_micros("ts"), F.lit(seconds * 1_000_000)
    number = lookup({name: i for i, name in enumerate(names)}, "name")
    kept = (readings(stream, names).select("node", (us - F.pmod(us, width)).alias("bin_us"), number.alias("name"), us.alias("us"), "x")
            .groupBy("node", "bin_us").agg(F.collect_list(F.struct("name", "us", "x")).alias("readings")))
    land_summaries(kept, lambda changed: _summaries(changed, names), out)
    bins = latest_summaries(spark, out, ["node", "name", "bin_us"], SUMMARY)
    earlier = Window.partitionBy("node", "name").orderBy("bin_us").rowsBetween(Window.unboundedPreceding, -1)
    step = F.greatest(F.col("first") - F.last("last", ignorenulls=True).over(earlier), F.lit(0.0))
    bins = bins.withColumn("rise", F.coalesce("rise", F.lit(0.0)) + F.coalesce(step, F.lit(0.0)))
    if not finish:
        newest = bins.agg(F.max("bin_us")).first()[0]
        bins = bins.where(F.col("bin_us") <= F.lit(newest) - lateness_s * 1_000_000)
    return bins.withColumn("bin_ts", F.timestamp_micros("bin_us"))


def stream_bin_stats(spark: SparkSession, stream: DataFrame, out: str,
                     lateness_s: int = 3 * 86_400, seconds: int = FIVE_MINUTES,
                     finish: bool = True) -> DataFrame:
    """Run the stream to completion (available data) and return the bins.

    The state holds the readings of each node and bin, so a row behind the lateness
    bound still reaches its bin, and no landed row is ever read again. With
    ``finish`` (the input is complete) all bins are returned; without it only those at
    least ``lateness_s`` older than the newest, and a later run resumes from the checkpoint.
    """
    table = archive_channels()
    bins = _run(spark, stream, [raw for _, raw, _, _ in table], out, seconds, lateness_s, finish)
    wind = F.col("name").isin("u", "v")
    instrument, channel = ({raw: row[i] for row in table for raw in [row[1]]} for i in (0, 2))
    named = bins.where(F.col("name") != DIRECTION).select(
        "node", F.when(wind, F.lit("wxt")).otherwise(lookup(instrument, "name")).alias("instrument"),
        F.when(wind, F.col("name")).otherwise(lookup(channel, "name")).alias("channel"), "bin_ts", "mean", "n", "std", "rise")
    rain = F.col("channel") == "rain"
    return named.select("node", "instrument", "channel", "bin_ts", F.when(rain, F.col("rise")).otherwise(F.col("mean")).alias("mean"),
                        "n", F.when(~rain, F.col("std")).alias("std"))


def stream_counter_increments(spark: SparkSession, stream: DataFrame, out: str,
                              lateness_s: int = 3 * 86_400, seconds: int = FIVE_MINUTES,
                              finish: bool = True) -> DataFrame:
    """Run the stream to completion and return the rise of each counter per bin.

    State, late rows and ``finish`` are as in :func:`stream_bin_stats`. A summary knows the
    first and last value of its bin, so a reading that arrives late changes its own bin's
    summary, and the step into the next bin follows from both.
    """
    bins = _run(spark, stream, COUNTER_NAMES, out, seconds, lateness_s, finish)
    return bins.where("n > 0").select("node", "name", "bin_ts", F.col("rise").alias("rain_mm"), F.col("n").alias("samples"))
