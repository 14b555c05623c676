"""Raw readings to regular time bins.

The archive's core: raw long-form readings are coerced to numbers, readings
that share a timestamp are averaged into one sample, wind speed and direction
are paired into vector components, counters are differenced into reset-safe
increments, and everything is summarised per fixed-width bin.

Shuffle plan of :func:`bin_statistics`: one exchange keyed by node and bin
averages duplicates, pairs wind and summarises the bins; rain rows alone take
further, small exchanges for their ordered step. No ordered window is ever
partitioned by node alone, so a node that holds a large share of all rows
still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import ceil_bin, floor_bin
from sensorlake.functions.values import reading
from sensorlake.functions.wind import from_direction, u_component, v_component, vector_speed
from sensorlake.operators.channels import WXT, archive_channels, lookup
from sensorlake.operators.series import resample_mean

FIVE_MINUTES = 300


def null_double() -> Column:
    return F.lit(None).cast("double")


def readings(obs: DataFrame, raw_names: Iterable[str], sensor: str | None = None) -> DataFrame:
    """Rows of the given raw names (and sensor tag) with the parsed value ``x``.

    ``name IN (...)`` and ``sensor = ...`` reach the Parquet scan as pushed
    filters; the value is parsed once, here.
    """
    df = obs.where(F.col("name").isin(list(raw_names)))
    if sensor is not None:
        df = df.where(F.col("sensor") == F.lit(sensor))
    return df.withColumn("x", reading("value"))


def in_range(df: DataFrame, start: str | None, end: str | None, ts: str = "ts") -> DataFrame:
    """Half-open time range ``[start, end)``; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(ts) < F.lit(end).cast("timestamp"))
    return df


def samples(df: DataFrame, keys: Sequence[str], ts: str = "ts", x: str = "x") -> DataFrame:
    """One sample per series and timestamp: the mean of the non-null values
    sharing it (null when all are null)."""
    return df.groupBy(*keys, ts).agg(F.avg(x).alias(x))


def by_bin(rd: DataFrame, bin_ts: Column) -> DataFrame:
    """Readings with their bin, shuffled by node and bin: averaging repeats, pairing the channels
    of one time and summarising the bins need no further exchange."""
    return rd.select("node", bin_ts.alias("bin_ts"), "ts", "name", "x").repartition("node", "bin_ts")


def binned_samples(rd: DataFrame, bin_ts: int | Column) -> DataFrame:
    """One sample per (node, ts, name), the mean of the values sharing it, with its bin (a
    column, or a length in seconds)."""
    rows = by_bin(rd, floor_bin("ts", bin_ts) if isinstance(bin_ts, int) else bin_ts)
    return rows.groupBy("node", "bin_ts", "ts", "name").agg(F.avg("x").alias("x"))


def pivot_samples(df: DataFrame, keys: Sequence[str], columns: dict[str, str],
                  ts: str = "ts", presence: bool = False,
                  extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``(keys, ts)`` with one column per raw name holding the
    mean of its non-null values at that exact time.

    With ``presence`` a ``has_<column>`` flag tells a channel that reported
    only unusable values apart from one that did not report at all.
    """
    aggs = []
    for raw, col in columns.items():
        hit = F.col("name") == F.lit(raw)
        aggs.append(F.avg(F.when(hit, F.col("x"))).alias(col))
        if presence:
            aggs.append(F.bool_or(hit).alias(f"has_{col}"))
    return df.groupBy(*keys, ts).agg(*aggs, *extra)


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, col: str, out: str = "prev",
                  distinct: bool = False, bucket_s: int = 86_400, also: dict[str, str] | None = None) -> DataFrame:
    """Add ``out``: the previous non-null ``col`` in ``ts`` order per series
    ``keys`` (null before the first), and the same for further columns given in
    ``also`` with their output names. With ``distinct``, identical rows are
    reduced to one first (pass only the keys, ``ts`` and ``col``).

    Plan: one exchange on (series, UTC day). The de-duplication, the ordered
    scan within each day, the per-day last value and the patch join all reuse
    it; only the small table of day-last values is shuffled again, to carry
    the last value of all earlier days into each day. So one long, hot series
    never lands in a single task, and raw rows cross the network once. The
    series key is carried as non-null copies (null keys group with the empty
    string) so the patch join is a plain equi-join on the existing
    partitioning and adds no inferred filter below it. ``bucket_s`` sets the
    time bucket (a UTC day by default); a narrower bucket splits an extremely
    dense series into more tasks at the cost of a larger carry table.
    """
    day, columns = "__pday", list(({col: out} | (also or {})).items())
    ks = [f"__pk{i}" for i in range(len(keys))]
    d = df.select("*", *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(kk) for k, kk in zip(keys, ks)],
                  F.floor(F.unix_micros(ts) / F.lit(bucket_s * 1_000_000)).cast("long").alias(day)
                  ).repartition(*ks, day)
    if distinct:
        # Every column is a grouping key here (callers pass only the series
        # keys, ts and col), so the reduction stays a hash aggregate.
        d = d.dropDuplicates()
    w = Window.partitionBy(*ks, day).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"__pin{i}") for i, (c, _) in enumerate(columns)])
    # The ordering is null for rows without a value, so max_by skips them; a
    # filter here would be pushed into the scan and split the shared input.
    last = d.groupBy(*ks, day).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"__plast{i}") for i, (c, _) in enumerate(columns)])
    # Buckets without any value pass on what came before them.
    earlier = Window.partitionBy(*ks).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*ks, day, *[
        F.last(f"__plast{i}", ignorenulls=True).over(earlier).alias(f"__pc{i}") for i in range(len(columns))])
    j = d.join(carry, [*ks, day], "left")
    return j.select(*df.columns, *[F.coalesce(f"__pin{i}", f"__pc{i}").alias(name) for i, (_, name) in enumerate(columns)])


# Counters can report at 12 Hz; hourly buckets keep one bucket of a dense
# counter to about 43,000 rows, while the carry table stays a small fraction
# of the input (one row per counter and hour with data).
COUNTER_BUCKET_S = 3_600


def counter_steps(df: DataFrame, keys: Sequence[str], ts: str = "ts", x: str = "x",
                  bucket_s: int = COUNTER_BUCKET_S) -> DataFrame:
    """Add ``step``: the rise of a running counter since the previous valid
    sample of its series, 0 on a reset and on the first sample, null where
    ``x`` is null. Expects one row per series and timestamp; ordering is
    split by day as in :func:`with_previous`."""
    stepped = with_previous(df, keys, ts, x, "__prev", bucket_s=bucket_s)
    prev = F.col("__prev")
    d = F.col(x) - prev
    step = (F.when(F.col(x).isNull(), null_double())
            .when(prev.isNull(), F.lit(0.0))
            .when(d > 0, d).otherwise(F.lit(0.0)))
    return stepped.withColumn("step", step).drop("__prev")


def clean_observations(obs: DataFrame) -> DataFrame:
    """Weather and air-quality readings as numbers with output channel names
    and units; unmapped names (housekeeping and others) are dropped."""
    table = archive_channels()
    inst = {raw: i for i, raw, _, _ in table}
    chan = {raw: c for _, raw, c, _ in table}
    unit = {raw: u for _, raw, _, u in table}
    return (readings(obs, list(inst))
            .select("node", lookup(inst, "name").alias("instrument"),
                    lookup(chan, "name").alias("channel"), "ts",
                    F.col("x").alias("value"), lookup(unit, "name").alias("units")))


def wide_weather(obs: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Weather readings, one row per (node, ts), one column per channel."""
    cols = {raw: ch for raw, ch, _ in WXT}
    return pivot_samples(readings(obs, list(cols)), ["node"], cols, extra=extra)


def wide_observations(obs: DataFrame) -> DataFrame:
    """One row per node and exact timestamp with the six weather channels,
    readings at the same time averaged (a channel absent is a null column)."""
    return wide_weather(obs).select("node", "ts", *[ch for _, ch, _ in WXT])


def bin_statistics(obs: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Mean, valid count and sample SD per node, instrument, channel and bin.

    Wind is summarised as vector components ``u`` and ``v`` over timestamps
    where speed and direction are both valid (plus scalar ``wind_speed``);
    ``rain`` holds the sum of positive counter steps from the previous valid
    sample, with ``std`` null. A bin whose rows are all unusable keeps a row
    with ``n = 0``.

    Compact long rows cross one exchange keyed by ``(node, bin_ts)``. Averaging
    duplicates, pairing wind and summarising the bins then need no further
    exchange; the channel is taken from the aggregate so that branch filters
    stay above it and every branch reuses that single exchange (one scan of the
    raw table). Channels of different branches never meet in one bin row, so
    each branch is summarised before the union.
    """
    table = archive_channels()
    raw_names = [raw for _, raw, _, _ in table]
    ids = F.create_map(*[v for i, raw in enumerate(raw_names, 1) for v in (F.lit(raw), F.lit(i))])
    insts = F.array(*[F.lit(i) for i, _, _, _ in table])
    chans = F.array(*[F.lit(c) for _, _, c, _ in table])
    rd = readings(obs, raw_names).select("node", floor_bin("ts", seconds).alias("bin_ts"), "ts", "name", "x")
    rows = rd.repartition("node", "bin_ts")
    dedup = (rows.groupBy("node", "bin_ts", "ts", "name")
             .agg(F.avg("x").alias("x"), F.max(F.element_at(ids, F.col("name"))).alias("__id"))
             .select("node", "bin_ts", "ts", "x",
                     F.element_at(insts, F.col("__id")).alias("instrument"),
                     F.element_at(chans, F.col("__id")).alias("channel")))
    series = ["node", "instrument", "channel"]
    scalar = (dedup.where(~F.col("channel").isin("rain", "wind_dir"))
              .withColumn("step", null_double()))
    # Repeats are averaged while speed and direction are paired, not in a step before.
    pairs = (pivot_samples(rows, ["node", "bin_ts"], {"wxt.wind.speed": "s", "wxt.wind.direction": "d"})
             .where(F.col("s").isNotNull() & F.col("d").isNotNull()))
    wind = pairs.select(
        "node", "bin_ts", F.lit("wxt").alias("instrument"),
        F.inline(F.array(
            F.struct(F.lit("u").alias("channel"), u_component("s", "d").alias("x")),
            F.struct(F.lit("v").alias("channel"), v_component("s", "d").alias("x")))),
        null_double().alias("step"))
    rain = counter_steps(dedup.where(F.col("channel") == "rain"), series)
    return (summarise_bins(scalar, series).unionByName(summarise_bins(wind, series))
            .unionByName(summarise_bins(rain, series)))


def summarise_bins(long: DataFrame, series: Sequence[str]) -> DataFrame:
    """Aggregate of samples ``x`` (and counter ``step``) per series and ``bin_ts``."""
    is_rain = F.col("channel") == "rain"
    return (long.groupBy(*series, "bin_ts")
            .agg(F.avg("x").alias("__avg"), F.count("x").alias("n"),
                 F.stddev_samp("x").alias("__sd"), F.sum("step").alias("__steps"))
            .select(*series, "bin_ts",
                    F.when(is_rain, F.coalesce("__steps", F.lit(0.0)))
                    .otherwise(F.col("__avg")).alias("mean"),
                    "n",
                    F.when(is_rain, null_double()).otherwise(F.col("__sd")).alias("std")))


COUNTER_NAMES = ("wxt.rain.accumulation", "env.raingauge.total_acc")


def counter_increments(obs: DataFrame, names: Sequence[str] = COUNTER_NAMES,
                       seconds: int = FIVE_MINUTES) -> DataFrame:
    """Reset-safe accumulation per (node, counter name, bin): the sum of
    positive steps from the previous valid sample, and the valid sample count.
    Only bins holding a valid sample appear."""
    smp = samples(readings(obs, names), ["node", "name"])
    stepped = counter_steps(smp, ["node", "name"])
    return (stepped.groupBy("node", "name", floor_bin("ts", seconds).alias("bin_ts"))
            .agg(F.sum("step").alias("rain_mm"), F.count("x").alias("samples"))
            .where(F.col("samples") > 0)
            .select("node", "name", "bin_ts",
                    F.coalesce("rain_mm", F.lit(0.0)).alias("rain_mm"), "samples"))


def wind_pairs(obs: DataFrame, seconds: int) -> DataFrame:
    """Speed and direction samples at one (node, ts) with their bin, and u and v where both
    are valid."""
    cols = {"wxt.wind.speed": "speed", "wxt.wind.direction": "direction"}
    wide = pivot_samples(by_bin(readings(obs, list(cols)), floor_bin("ts", seconds)), ["node", "bin_ts"], cols)
    both = F.col("speed").isNotNull() & F.col("direction").isNotNull()
    return (wide.withColumn("u", F.when(both, u_component("speed", "direction")))
            .withColumn("v", F.when(both, v_component("speed", "direction"))))


def vector_wind_bins(obs: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Vector-averaged wind per node and bin: mean components, pair count,
    vector speed, from-direction and scalar mean speed."""
    return (wind_pairs(obs, seconds)
            .groupBy("node", "bin_ts")
            .agg(F.avg("u").alias("u_mean"), F.avg("v").alias("v_mean"),
                 F.count("u").alias("pairs"), F.avg("speed").alias("scalar_speed"))
            .where(F.col("pairs") > 0)
            .select("node", "bin_ts", "u_mean", "v_mean", "pairs",
                    vector_speed("u_mean", "v_mean").alias("vector_speed"),
                    from_direction("u_mean", "v_mean").alias("direction"),
                    "scalar_speed"))


def block_bin(ts: str, seconds: float, closed: str = "left", label: str = "left",
              offset_s: float = 0) -> Column:
    """Bin label under a closure and labelling convention."""
    if closed == "left":
        edge = floor_bin(ts, seconds, offset_s)
    else:
        edge = ceil_bin(ts, seconds, offset_s)
    if closed == label:
        return edge
    shift = F.expr(f"INTERVAL {int(round(seconds * 1e6))} MICROSECONDS")
    return edge + shift if label == "right" else edge - shift


def block_stats(rd: DataFrame, seconds: float, closed: str = "left", label: str = "left", offset_s: float = 0) -> DataFrame:
    """Mean, maximum, count and first valid value per node, name and block of readings."""
    return (binned_samples(rd, block_bin("ts", seconds, closed, label, offset_s)).where(F.col("x").isNotNull())
            .groupBy("node", "name", "bin_ts")
            .agg(F.avg("x").alias("mean"), F.max("x").alias("max"),
                 F.count("x").alias("count"), F.min_by("x", "ts").alias("first")))


def two_stage_mean(smp: DataFrame, keys: Sequence[str], inner: float = 1,
                   outer: float = 10) -> DataFrame:
    """Unweighted mean of inner-bin means within each outer bin.

    ``outer`` is a multiple of ``inner``. Samples that already carry their outer bin as
    ``bin_ts`` (see :func:`binned_samples`) are not shuffled again."""
    if "bin_ts" not in smp.columns:
        smp = smp.withColumn("bin_ts", floor_bin("ts", outer))
    first = (smp.where(F.col("x").isNotNull())
             .groupBy(*keys, "bin_ts", floor_bin("ts", inner).alias("__inner"))
             .agg(F.avg("x").alias("__m")))
    return (first.groupBy(*keys, "bin_ts")
            .agg(F.avg("__m").alias("value"), F.count("__m").alias("seconds")))


def hourly_channel_means(obs: DataFrame) -> DataFrame:
    """Plain hourly mean and number of valid samples of every sensor channel.

    A series is one node, sensor, serial and name. All channels are treated alike: wind
    directions are averaged as numbers and counters stay counters."""
    series = ["node", "sensor", "serial", "name"]
    rows = obs.where(F.col("sensor").isNotNull()).withColumn("mean", reading("value")).where(F.col("mean").isNotNull())
    hours = resample_mean(samples(rows, series, x="mean"), series, "ts", ["mean"], 3_600, counts=True)
    return hours.select(*series, F.col("bin_ts").alias("hour"), "mean", F.col("n_mean").alias("n"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names): independent statements of what the jobs above return.

_CHANNEL_VALUES = ", ".join(f"('{raw}', '{inst}', '{ch}', '{u}')" for inst, raw, ch, u in archive_channels())
_PARSED = ("CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9 "
           "THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END")
_BIN5 = "to_timestamp((epoch_us(ts) // 300000000) * 300)"

CLEAN_OBSERVATIONS_SQL = f"""
WITH m(name, instrument, channel, units) AS (VALUES {_CHANNEL_VALUES})
SELECT o.node, m.instrument, m.channel, o.ts, {_PARSED} AS value, m.units
FROM observations o JOIN m ON o.name = m.name
"""

WIDE_OBSERVATIONS_SQL = f"""
WITH r AS (SELECT node, ts, name, {_PARSED} AS x FROM observations
           WHERE name IN ('wxt.env.temp', 'wxt.env.humidity', 'wxt.env.pressure',
                          'wxt.rain.accumulation', 'wxt.wind.speed', 'wxt.wind.direction'))
SELECT node, ts,
  avg(CASE WHEN name = 'wxt.env.temp' THEN x END) AS temp,
  avg(CASE WHEN name = 'wxt.env.humidity' THEN x END) AS humidity,
  avg(CASE WHEN name = 'wxt.env.pressure' THEN x END) AS pressure,
  avg(CASE WHEN name = 'wxt.rain.accumulation' THEN x END) AS rain,
  avg(CASE WHEN name = 'wxt.wind.speed' THEN x END) AS wind_speed,
  avg(CASE WHEN name = 'wxt.wind.direction' THEN x END) AS wind_dir
FROM r GROUP BY node, ts
"""

BIN_STATISTICS_SQL = f"""
WITH m(name, instrument, channel, units) AS (VALUES {_CHANNEL_VALUES}),
r AS (SELECT o.node, m.instrument, m.channel, o.ts, {_PARSED} AS x
      FROM observations o JOIN m ON o.name = m.name),
s AS (SELECT node, instrument, channel, ts, avg(x) AS x FROM r GROUP BY node, instrument, channel, ts),
w AS (SELECT node, ts, max(CASE WHEN channel = 'wind_speed' THEN x END) AS sp,
             max(CASE WHEN channel = 'wind_dir' THEN x END) AS d
      FROM s WHERE instrument = 'wxt' AND channel IN ('wind_speed', 'wind_dir') GROUP BY node, ts),
p AS (SELECT * FROM w WHERE sp IS NOT NULL AND d IS NOT NULL),
rain AS (SELECT node, instrument, channel, ts, x,
           last_value(x IGNORE NULLS) OVER (PARTITION BY node ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
         FROM s WHERE channel = 'rain'),
u AS (
  SELECT node, instrument, channel, ts, x, CAST(NULL AS DOUBLE) AS step FROM s
  WHERE channel NOT IN ('rain', 'wind_dir')
  UNION ALL SELECT node, 'wxt', 'u', ts, -sp * sin(radians(d)), NULL FROM p
  UNION ALL SELECT node, 'wxt', 'v', ts, -sp * cos(radians(d)), NULL FROM p
  UNION ALL SELECT node, instrument, channel, ts, x,
    CASE WHEN x IS NULL THEN NULL WHEN prev IS NULL THEN 0.0
         WHEN x - prev > 0 THEN x - prev ELSE 0.0 END FROM rain)
SELECT node, instrument, channel, {_BIN5} AS bin_ts,
  CASE WHEN channel = 'rain' THEN coalesce(sum(step), 0.0) ELSE avg(x) END AS mean,
  count(x) AS n,
  CASE WHEN channel = 'rain' THEN NULL ELSE stddev_samp(x) END AS std
FROM u GROUP BY node, instrument, channel, bin_ts
"""

COUNTER_INCREMENTS_SQL = f"""
WITH s AS (SELECT node, name, ts, avg({_PARSED}) AS x FROM observations
           WHERE name IN ('wxt.rain.accumulation', 'env.raingauge.total_acc') GROUP BY node, name, ts),
q AS (SELECT *, last_value(x IGNORE NULLS) OVER (PARTITION BY node, name ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s)
SELECT node, name, {_BIN5} AS bin_ts,
  coalesce(sum(CASE WHEN x IS NOT NULL AND prev IS NOT NULL AND x - prev > 0 THEN x - prev END), 0.0)
    AS rain_mm,
  count(x) AS samples
FROM q GROUP BY node, name, bin_ts HAVING count(x) > 0
"""

VECTOR_WIND_BINS_SQL = f"""
WITH s AS (SELECT node, name, ts, avg({_PARSED}) AS x FROM observations
           WHERE name IN ('wxt.wind.speed', 'wxt.wind.direction') GROUP BY node, name, ts),
w AS (SELECT node, ts, max(CASE WHEN name = 'wxt.wind.speed' THEN x END) AS sp,
             max(CASE WHEN name = 'wxt.wind.direction' THEN x END) AS d FROM s GROUP BY node, ts),
b AS (SELECT node, {_BIN5} AS bin_ts,
        avg(CASE WHEN sp IS NOT NULL AND d IS NOT NULL THEN -sp * sin(radians(d)) END) AS u_mean,
        avg(CASE WHEN sp IS NOT NULL AND d IS NOT NULL THEN -sp * cos(radians(d)) END) AS v_mean,
        count(CASE WHEN sp IS NOT NULL AND d IS NOT NULL THEN 1 END) AS pairs,
        avg(sp) AS scalar_speed
      FROM w GROUP BY node, bin_ts)
SELECT node, bin_ts, u_mean, v_mean, pairs, sqrt(u_mean * u_mean + v_mean * v_mean) AS vector_speed,
  CASE WHEN u_mean = 0 AND v_mean = 0 THEN NULL
       ELSE fmod(fmod(degrees(atan2(-u_mean, -v_mean)), 360) + 360, 360) END AS direction,
  scalar_speed
FROM b WHERE pairs > 0
"""

RIGHT_CLOSED_RESAMPLE_SQL = f"""
WITH s AS (SELECT node, name, ts, avg({_PARSED}) AS x FROM observations
           WHERE name IN ('wxt.env.temp', 'wxt.wind.speed') GROUP BY node, name, ts)
SELECT node, name, to_timestamp(((epoch_us(ts) + 9999999) // 10000000) * 10) AS bin_ts,
  avg(x) AS mean, max(x) AS max, count(x) AS count, arg_min(x, ts) AS first
FROM s WHERE x IS NOT NULL GROUP BY node, name, bin_ts
"""

TWO_STAGE_MEAN_SQL = f"""
WITH s AS (SELECT node, name, ts, avg({_PARSED}) AS x FROM observations
           WHERE name IN ('wxt.env.temp', 'wxt.wind.speed') GROUP BY node, name, ts),
one AS (SELECT node, name, epoch_us(ts) // 1000000 AS sec, avg(x) AS m FROM s
        WHERE x IS NOT NULL GROUP BY node, name, sec)
SELECT node, name, to_timestamp((sec // 10) * 10) AS bin_ts, avg(m) AS value, count(m) AS seconds
FROM one GROUP BY node, name, bin_ts
"""

HOURLY_CHANNEL_MEANS_SQL = f"""
WITH s AS (SELECT node, sensor, serial, name, ts, avg({_PARSED}) AS x FROM observations WHERE sensor IS NOT NULL GROUP BY ALL)
SELECT node, sensor, serial, name, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, avg(x) AS mean, count(x) AS n
FROM s WHERE x IS NOT NULL GROUP BY ALL
"""
