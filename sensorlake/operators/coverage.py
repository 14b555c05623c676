"""Coverage of the raw stream and the archive: which channels, devices,
tags and bins are present, and how densely."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin, seconds_between, utc_date
from sensorlake.functions.values import reading, to_number
from sensorlake.operators import channels as C
from sensorlake.operators.instruments import registered_devices
from sensorlake.operators.stats import exact_quantiles

EXPECTED = {"wxt": sorted(C.names(C.WXT)), "aqt": sorted(C.names(C.AQT))}
INSTRUMENT_PREFIX = {"wxt": "wxt.", "aqt": "aqt."}


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def missing_channels_in(obs: DataFrame, start: str | dt.datetime, chunk_days: float = 3) -> DataFrame:
    """Per (node, instrument, chunk) with any row of the instrument: sorted
    expected raw names with no row in the chunk (empty when complete)."""
    width = int(chunk_days * 86_400 * 1_000_000)
    s0 = F.unix_micros(_ts(start))
    idx = F.floor((F.unix_micros("ts") - s0) / F.lit(width))
    inst = (F.when(F.col("name").startswith("wxt."), F.lit("wxt"))
            .when(F.col("name").startswith("aqt."), F.lit("aqt")))
    base = obs.select("node", "name", "ts").withColumn("instrument", inst).where(
        F.col("instrument").isNotNull())
    flags = [F.bool_or(F.col("name") == n).alias(f"__has{i}")
             for i, n in enumerate(EXPECTED["wxt"] + EXPECTED["aqt"])]
    agg = (base.groupBy("node", "instrument",
                        F.timestamp_micros(s0 + idx * F.lit(width)).alias("chunk_start"))
           .agg(*flags))
    names = EXPECTED["wxt"] + EXPECTED["aqt"]
    wxt_missing = F.array_compact(F.array(*[
        F.when(~F.col(f"__has{i}"), F.lit(n)) for i, n in enumerate(names) if n.startswith("wxt.")]))
    aqt_missing = F.array_compact(F.array(*[
        F.when(~F.col(f"__has{i}"), F.lit(n)) for i, n in enumerate(names) if n.startswith("aqt.")]))
    missing = F.array_sort(F.when(F.col("instrument") == "wxt", wxt_missing).otherwise(aqt_missing))
    return agg.select("node", "instrument", "chunk_start", missing.alias("missing"))


def missing_devices(sites: DataFrame, obs: DataFrame) -> DataFrame:
    """Registered devices (non-null serial) with no observation row at all.
    Observations are reduced to distinct (node, serial) of registered
    devices before the anti join, so only a small table is shuffled."""
    dev = (registered_devices(sites).where(F.col("serial").isNotNull())
           .groupBy("node", "serial")
           .agg(F.min(F.struct("instrument", "label")).alias("__d"))
           .select("node", F.col("__d.instrument").alias("instrument"), "serial",
                   F.col("__d.label").alias("label")))
    seen = (obs.where(F.col("serial").isNotNull()).select("node", "serial")
            .join(dev.select("node", "serial"), ["node", "serial"], "left_semi").distinct())
    return dev.join(seen, ["node", "serial"], "left_anti")


def deployed_on(day: str) -> tuple[Column, Column]:
    """Whether the row's ``instrument`` was deployed on ``day`` by its ``deployments`` (null when
    unknown), and the entries of that instrument."""
    entries = F.filter("deployments", lambda d: d["instrument"] == F.col("instrument"))
    t = F.col(day)
    active = F.exists(entries, lambda d: d["start_date"].isNotNull() & (d["start_date"] <= t)
                      & (d["end_date"].isNull() | (t <= d["end_date"])))
    unknown = F.exists(entries, lambda d: d["start_date"].isNull())
    deployed = (F.when(F.coalesce(F.size("deployments"), F.lit(0)) <= 0, F.lit(None).cast("boolean"))
                .when(F.size(entries) == 0, F.lit(False))
                .when(active, F.lit(True))
                .when(unknown, F.lit(None).cast("boolean"))
                .otherwise(F.lit(False)))
    return deployed, entries


def deployment_status(sites: DataFrame, first_day: str, last_day: str,
                      instruments: Sequence[str] = tuple(C.INSTRUMENTS)) -> DataFrame:
    """Three-valued deployment status per node, instrument and day, and the
    instrument's earliest known start. Evaluated per row from the nested
    deployment list; no join is needed."""
    grid = sites.select(
        "node", "deployments",
        F.explode(F.array(*[F.lit(i) for i in instruments])).alias("instrument"),
    ).select("*", F.explode(F.sequence(F.lit(first_day).cast("date"),
                                       F.lit(last_day).cast("date"))).alias("day"))
    deployed, entries = deployed_on("day")
    start = F.array_min(F.transform(F.filter(entries, lambda d: d["start_date"].isNotNull()),
                                    lambda d: d["start_date"]))
    return grid.select("node", "instrument", "day", deployed.alias("deployed"),
                       start.alias("start_date"))


#: Steps are whole microseconds, so even ranges 1 % wide hold few different steps of a dense series.
STEP_RANGES = 100


def infer_cadence(obs: DataFrame) -> DataFrame:
    """Median, min and max step between consecutive distinct timestamps of
    every raw (node, name) series with at least two distinct times."""
    # Raw series can run at 12 Hz: hourly buckets bound each ordered task. Steps from one
    # bucket to the next come from the first and last time of each, so no row is joined.
    series = ["node", "name"]
    times = obs.select(*series, "ts", floor_bin("ts", 3_600).alias("hour")).repartition(*series, "hour")
    within = times.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy(*series, "hour").orderBy("ts")))
    ends = times.groupBy(*series, "hour").agg(F.min("ts").alias("ts"), F.max("ts").alias("last"))
    between = ends.withColumn("prev_ts", F.lag("last").over(Window.partitionBy(*series).orderBy("hour")))
    # Repeated times have no step between them.
    steps = (within.select(*series, "ts", "prev_ts").unionByName(between.select(*series, "ts", "prev_ts"))
             .where(F.col("ts") > F.col("prev_ts")).select(*series, seconds_between("ts", "prev_ts").alias("step")))
    med = exact_quantiles(steps, ["node", "name"], "step", {"median_step_s": 0.5}, with_range=True, per_e=STEP_RANGES)
    return med.select("node", "name", F.col("n").alias("steps"), "median_step_s",
                      F.col("min").alias("min_step_s"), F.col("max").alias("max_step_s"))


def coverage_fraction(bins: DataFrame) -> DataFrame:
    """Monthly coverage per (node, instrument): present bins over the bins
    the series' median step would fill; empty months inside the span are 0."""
    present = (bins.where(F.col("n") > 0).select("node", "instrument", "bin_ts").distinct())
    w = Window.partitionBy("node", "instrument").orderBy("bin_ts")
    steps = present.withColumn("__step", seconds_between("bin_ts", F.lag("bin_ts").over(w)))
    per = (steps.groupBy("node", "instrument")
           .agg(F.count("*").alias("times"), F.median("__step").alias("step_s"),
                F.min("bin_ts").alias("first"), F.max("bin_ts").alias("last"))
           .where((F.col("times") >= 3) & (F.col("step_s") > 0)))
    months = per.select(
        "node", "instrument", "step_s",
        F.explode(F.sequence(F.trunc(utc_date("first"), "month"), F.trunc(utc_date("last"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counts = (present.groupBy("node", "instrument", F.trunc(utc_date("bin_ts"), "month").alias("month"))
              .agg(F.count("*").alias("present")))
    out = months.join(counts, ["node", "instrument", "month"], "left")
    secs = (F.unix_timestamp(F.add_months("month", 1).cast("timestamp"))
            - F.unix_timestamp(F.col("month").cast("timestamp"))).cast("double")
    present_n = F.coalesce("present", F.lit(0)).cast("long")
    return out.select("node", "instrument", "month", present_n.alias("present"), "step_s",
                      (present_n / (secs / F.col("step_s"))).alias("coverage"))


PM_CHANNELS = ("pm1", "pm25", "pm10")
GAS_CHANNELS = ("co", "no", "no2", "o3", "temp", "humidity", "pressure")


def subsystem_coverage(resolved: DataFrame) -> DataFrame:
    """Particle and gas coverage per node; particle bins where every member
    mean is exactly zero count as dropped."""
    aq = resolved.where(F.col("instrument") == "aqt")
    is_pm = F.col("channel").isin(list(PM_CHANNELS))
    is_gas = F.col("channel").isin(list(GAS_CHANNELS))
    per_bin = aq.groupBy("node", "bin_ts").agg(
        F.coalesce(F.bool_or(is_pm & (F.col("n") > 0)), F.lit(False)).alias("pm"),
        F.coalesce(F.bool_or(is_gas & (F.col("n") > 0)), F.lit(False)).alias("gas"),
        F.count_if(is_pm & (F.col("mean") == 0)).alias("pm_zero"))
    per_node = per_bin.groupBy("node").agg(
        F.count_if("pm").alias("pm_present"),
        F.count_if(F.col("pm") & (F.col("pm_zero") >= len(PM_CHANNELS))).alias("pm_dropped"),
        F.count_if("gas").alias("gas_present"))
    rows = per_node.select("node", F.inline(F.array(
        F.struct(F.lit("pm").alias("group"), F.col("pm_present").alias("present_bins"),
                 F.col("pm_dropped").alias("dropped_bins")),
        F.struct(F.lit("gas").alias("group"), F.col("gas_present").alias("present_bins"),
                 F.lit(0).cast("long").alias("dropped_bins")))))
    return rows.where(F.col("present_bins") > 0).select(
        "node", "group", "present_bins", "dropped_bins",
        (F.col("dropped_bins") / F.col("present_bins")).alias("dropped_share"),
        (F.col("present_bins") - F.col("dropped_bins")).alias("kept_bins"))


def daily_coverage(resolved: DataFrame, sites: DataFrame) -> DataFrame:
    """Per day, how much of the weather, particle and gas record of a node is there, beside
    whether its instrument was deployed. The expected number of bins follows from the series'
    median step; series with fewer than three times are left out."""
    is_pm, is_gas = F.col("channel").isin(list(PM_CHANNELS)), F.col("channel").isin(list(GAS_CHANNELS))
    air, valid = F.col("instrument") == "aqt", F.col("n") > 0
    present = resolved.groupBy("node", "bin_ts").agg(
        F.bool_or((F.col("instrument") == "wxt") & valid).alias("wxt"), F.bool_or(air & is_gas & valid).alias("aqt_gas"),
        (F.bool_or(air & is_pm & valid) & (F.count_if(air & is_pm & (F.col("mean") == 0)) < len(PM_CHANNELS))).alias("aqt_pm"))
    times = present.select("node", "bin_ts", F.explode(F.array_compact(F.array(*[
        F.when(F.col(c), F.lit(c)) for c in ("wxt", "aqt_pm", "aqt_gas")]))).alias("subsystem"))
    series = ["node", "subsystem"]
    steps = times.withColumn("step", seconds_between("bin_ts", F.lag("bin_ts").over(Window.partitionBy(*series).orderBy("bin_ts"))))
    per = (steps.groupBy(*series).agg(F.count("*").alias("times"), F.median("step").alias("step_s"),
                                      F.min("bin_ts").alias("first"), F.max("bin_ts").alias("last")).where("times >= 3"))
    days = per.select(*series, "step_s", F.explode(F.sequence(utc_date("first"), utc_date("last"))).alias("day"))
    counts = times.groupBy(*series, utc_date("bin_ts").alias("day")).agg(F.count("*").alias("present"))
    rows = (days.join(counts, [*series, "day"], "left").withColumn("present", F.coalesce("present", F.lit(0)))
            .withColumn("instrument", F.substring("subsystem", 1, 3))
            .join(sites.select("node", "deployments", F.lit(True).alias("registered")), "node", "left"))
    return rows.select(*series, "day", "present", "step_s", (F.col("present") * F.col("step_s") / 86_400).alias("coverage"),
                       F.when(F.col("registered"), deployed_on("day")[0]).alias("deployed"))


def sampling_regime(resolved: DataFrame, channel: str = "temp", dense: int = 100) -> DataFrame:
    """Samples per bin of one channel: overall and dense medians, empty
    bins and the last dense bin, which dates a cadence change."""
    t = resolved.where(F.col("channel") == channel)
    return t.groupBy("node", "instrument").agg(
        F.count("*").alias("bins"),
        F.median(F.col("n").cast("double")).alias("median_n"),
        F.median(F.when(F.col("n") > dense, F.col("n").cast("double"))).alias("dense_median_n"),
        F.count_if(F.col("n") == 0).alias("empty_bins"),
        F.max(F.when(F.col("n") > dense, F.col("bin_ts"))).alias("last_dense_bin"))


def tag_presence(obs: DataFrame, tag: str = "avg_frequency") -> DataFrame:
    return obs.groupBy("node", utc_date("ts").alias("day")).agg(
        F.count("*").alias("rows"),
        F.coalesce(F.bool_or(F.map_contains_key("meta", tag)), F.lit(False)).alias(
            "has_avg_frequency"))


def tag_top_values(obs: DataFrame, k: int = 10) -> DataFrame:
    """Ten most frequent values of each tag key; rows lacking the key (or
    holding a null value) count as a null value."""
    total = obs.select(F.count("*")).scalar()
    pairs = obs.select(F.explode("meta").alias("tag", "value"))
    counted = pairs.groupBy("tag", "value").agg(F.count("*").alias("rows"))
    with_value = counted.where(F.col("value").isNotNull())
    nulls = (counted.groupBy("tag")
             .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("__had"))
             .select("tag", F.lit(None).cast("string").alias("value"),
                     (total - F.col("__had")).alias("rows")))
    allrows = with_value.unionByName(nulls).where(F.col("rows") > 0)
    w = Window.partitionBy("tag").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return (allrows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tag", "value", F.col("rank").cast("int"), F.col("rows").cast("long")))


def node_stream_profile(obs: DataFrame, sentinel_max: float = -9999.0) -> DataFrame:
    x = to_number("value")
    valid = x.isNotNull() & ~F.isnan(x) & (x > sentinel_max)
    return obs.groupBy("node").agg(
        F.count("*").alias("rows"), F.count_distinct("name").alias("names"),
        F.count_if(x <= sentinel_max).alias("sentinels"), F.count_if(valid).alias("valid"),
        F.min(F.when(valid, x)).alias("min_value"), F.max(F.when(valid, x)).alias("max_value"))


def plugin_short_name(plugin: str | Column = "plugin") -> Column:
    """Plugin name without registry path and version."""
    p = F.col(plugin) if isinstance(plugin, str) else plugin
    return F.substring_index(F.substring_index(p, "/", -1), ":", 1)


def plugin_activity(obs: DataFrame, start: str, end: str, seconds: int = 3600) -> DataFrame:
    """Rows per node, plugin and hour over ``[start, end)``, zero-filled,
    with each hour's share of the pair's busiest hour."""
    rows = obs.where(F.col("plugin").isNotNull()).select(
        "node", plugin_short_name().alias("plugin"), "ts")
    pairs = rows.select("node", "plugin").distinct()
    counts = (rows.where((F.col("ts") >= _ts(start)) & (F.col("ts") < _ts(end)))
              .groupBy("node", "plugin", floor_bin("ts", seconds).alias("hour"))
              .agg(F.count("*").alias("rows")))
    hours = F.sequence(_ts(start), _ts(end) - F.expr(f"INTERVAL {seconds} SECONDS"),
                       F.expr(f"INTERVAL {seconds} SECONDS"))
    grid = pairs.select("node", "plugin", F.explode(hours).alias("hour"))
    full = grid.join(counts, ["node", "plugin", "hour"], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("long"))
    peak = F.max("rows").over(Window.partitionBy("node", "plugin"))
    return full.select("node", "plugin", "hour", "rows",
                       (F.col("rows") / (peak + F.lit(1e-9))).alias("share"))


def describe_series(obs: DataFrame) -> DataFrame:
    """Per raw weather and air-quality name: rows, span, nodes and
    valid-value statistics (median exact, from a value histogram)."""
    rows = (obs.where((F.col("name").startswith("wxt.") | F.col("name").startswith("aqt."))
                      & (F.col("name") != "aqt.house.datetime"))
            .select("name", "node", "ts", reading("value").alias("x")))
    basic = rows.groupBy("name").agg(
        F.count("*").alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("node").alias("nodes"), F.count("x").alias("n"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"))
    med = exact_quantiles(rows, ["name"], "x", {"median": 0.5}).drop("n")
    return basic.join(med, "name", "left").select(
        "name", "rows", "first_ts", "last_ts", "nodes", "n", "min", "max", "mean", "median")


SUBSYSTEMS = [("wxt", "wxt", None), ("pm", "aqt", PM_CHANNELS), ("gas", "aqt", GAS_CHANNELS)]


def coverage_vs_plan(resolved: DataFrame, sites: DataFrame) -> DataFrame:
    """Site x subsystem x month grid over the archive's months. Where a
    deployment of the instrument overlaps the month: 'covered' when the
    subsystem has a bin with samples in it, else 'gap'. Elsewhere: 'unplanned'
    when it has such a bin (also for nodes outside the registry), 'unknown' when
    the site records no deployments at all, else 'not_deployed'. Particle and
    gas subsystems share the air-quality deployments."""
    group = F.lit(None).cast("string")
    for name, inst, chans in reversed(SUBSYSTEMS):
        cond = F.col("instrument") == inst
        if chans is not None:
            cond = cond & F.col("channel").isin(list(chans))
        group = F.when(cond, F.lit(name)).otherwise(group)
    present = (resolved.where(F.col("n") > 0).withColumn("subsystem", group)
               .where(F.col("subsystem").isNotNull())
               .groupBy("node", "subsystem", F.trunc(utc_date("bin_ts"), "month").alias("month"))
               .agg(F.count("*").alias("bins")))
    # The archive's first and last month enter as scalar subqueries, so every
    # planned series expands its own month list without any join.
    lo = present.select(F.min("month")).scalar()
    hi = present.select(F.max("month")).scalar()
    inst_of = F.create_map(*[v for n, i, _ in SUBSYSTEMS for v in (F.lit(n), F.lit(i))])
    plan = sites.select("node", "site", "deployments",
                        F.explode(F.array(*[F.lit(n) for n, _, _ in SUBSYSTEMS])).alias("subsystem"))
    grid = plan.select("*", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m_end = F.date_sub(F.add_months("month", 1), 1)
    inst = F.element_at(inst_of, F.col("subsystem"))
    overlap = F.exists(F.coalesce("deployments", F.array()), lambda d: (d["instrument"] == inst) & (
        d["start_date"].isNull() | (d["start_date"] <= m_end))
        & (d["end_date"].isNull() | (d["end_date"] >= F.col("month"))))
    planned = grid.select("node", "site", "subsystem", "month", overlap.alias("__deployed"),
                          (F.coalesce(F.size("deployments"), F.lit(0)) < 1).alias("__unrecorded"))
    has_data = F.col("bins") > 0
    return planned.join(present, ["node", "subsystem", "month"], "full").select(
        "node", "site", "subsystem", "month",
        F.when(F.col("__deployed") & has_data, F.lit("covered")).when(F.col("__deployed"), F.lit("gap"))
        .when(has_data, F.lit("unplanned")).when(F.col("__unrecorded"), F.lit("unknown"))
        .otherwise(F.lit("not_deployed")).alias("status"))


# Reference SQL (DuckDB dialect) for the raw-stream profiles above.
TAG_PRESENCE_SQL = """
SELECT node, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
  count(*) AS rows,
  coalesce(bool_or(list_contains(map_keys(meta), 'avg_frequency')), false) AS has_avg_frequency
FROM observations GROUP BY ALL
"""

NODE_STREAM_PROFILE_SQL = """
WITH r AS (SELECT node, name, TRY_CAST(trim(value) AS DOUBLE) AS x FROM observations)
SELECT node, count(*) AS rows, count(DISTINCT name) AS names,
  count(*) FILTER (WHERE x <= -9999) AS sentinels,
  count(*) FILTER (WHERE NOT isnan(x) AND x > -9999) AS valid,
  min(x) FILTER (WHERE NOT isnan(x) AND x > -9999) AS min_value,
  max(x) FILTER (WHERE NOT isnan(x) AND x > -9999) AS max_value
FROM r GROUP BY node
"""

INFER_CADENCE_SQL = """
WITH d AS (SELECT DISTINCT node, name, ts FROM observations),
s AS (SELECT node, name,
        (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY node, name ORDER BY ts))) / 1e6 AS step
      FROM d)
SELECT node, name, count(step) AS steps, quantile_cont(step, 0.5) AS median_step_s,
  min(step) AS min_step_s, max(step) AS max_step_s
FROM s WHERE step IS NOT NULL GROUP BY node, name
"""

MISSING_CHANNELS_SQL = f"""
WITH r AS (
  SELECT node, name, CASE WHEN name LIKE 'wxt.%' THEN 'wxt' WHEN name LIKE 'aqt.%' THEN 'aqt' END AS instrument,
    to_timestamp(epoch(TIMESTAMPTZ '2025-06-01 00:00:00+00')
      + ((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00')) // 259200000000) * 259200)
      AS chunk_start
  FROM observations),
g AS (SELECT node, instrument, chunk_start, list(DISTINCT name) AS names FROM r
      WHERE instrument IS NOT NULL GROUP BY ALL)
SELECT node, instrument, chunk_start,
  list_sort(list_filter(CASE WHEN instrument = 'wxt' THEN {EXPECTED["wxt"]} ELSE {EXPECTED["aqt"]} END,
                        lambda e: NOT list_contains(names, e))) AS missing
FROM g
"""

SAMPLING_REGIME_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, instrument, channel, bin_ts
  ORDER BY chunk_start NULLS LAST, built_at NULLS LAST, n NULLS LAST, mean NULLS LAST,
  std NULLS LAST) AS rn FROM bins) WHERE rn = 1 AND channel = 'temp')
SELECT node, instrument, count(*) AS bins, quantile_cont(n, 0.5) AS median_n,
  quantile_cont(n, 0.5) FILTER (WHERE n > 100) AS dense_median_n,
  count(*) FILTER (WHERE n = 0) AS empty_bins, max(bin_ts) FILTER (WHERE n > 100) AS last_dense_bin
FROM b GROUP BY node, instrument
"""

PLUGIN_ACTIVITY_SQL = """
WITH r AS (SELECT node, split_part(split_part(plugin, '/', -1), ':', 1) AS plugin, ts
           FROM observations WHERE plugin IS NOT NULL),
pairs AS (SELECT DISTINCT node, plugin FROM r),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-01 00:00:00+00',
                                        TIMESTAMPTZ '2025-06-14 23:00:00+00', INTERVAL 1 HOUR)) AS hour),
c AS (SELECT node, plugin, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*) AS rows
      FROM r WHERE ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-15 00:00:00+00'
      GROUP BY ALL),
g AS (SELECT p.node, p.plugin, h.hour, coalesce(c.rows, 0) AS rows
      FROM pairs p CROSS JOIN hours h LEFT JOIN c ON p.node = c.node AND p.plugin = c.plugin AND h.hour = c.hour)
SELECT node, plugin, hour, rows, rows / (max(rows) OVER (PARTITION BY node, plugin) + 1e-9) AS share FROM g
"""

_RESOLVED = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, instrument, channel, bin_ts
  ORDER BY chunk_start NULLS LAST, built_at NULLS LAST, n NULLS LAST, mean NULLS LAST,
  std NULLS LAST) AS rn FROM bins) WHERE rn = 1"""

COVERAGE_FRACTION_SQL = """
WITH p AS (SELECT DISTINCT node, instrument, bin_ts FROM bins WHERE n > 0),
s AS (SELECT *, (epoch_us(bin_ts) - epoch_us(lag(bin_ts) OVER (PARTITION BY node, instrument
        ORDER BY bin_ts))) / 1e6 AS step FROM p),
ser AS (SELECT node, instrument, count(*) AS times, quantile_cont(step, 0.5) AS step_s,
          min(bin_ts) AS first, max(bin_ts) AS last FROM s GROUP BY node, instrument),
ok AS (SELECT * FROM ser WHERE times >= 3 AND step_s > 0),
m AS (SELECT node, instrument, step_s, unnest(generate_series(
        date_trunc('month', CAST(first AS DATE)), date_trunc('month', CAST(last AS DATE)),
        INTERVAL 1 MONTH)) AS month FROM ok),
c AS (SELECT node, instrument, date_trunc('month', CAST(bin_ts AS DATE)) AS month, count(*) AS present
      FROM p GROUP BY ALL)
SELECT m.node, m.instrument, CAST(m.month AS DATE) AS month, coalesce(c.present, 0) AS present, m.step_s,
  coalesce(c.present, 0) / ((epoch(m.month + INTERVAL 1 MONTH) - epoch(m.month)) / m.step_s) AS coverage
FROM m LEFT JOIN c ON m.node = c.node AND m.instrument = c.instrument AND CAST(m.month AS DATE) = CAST(c.month AS DATE)
"""

SUBSYSTEM_COVERAGE_SQL = f"""
WITH b AS ({_RESOLVED}),
a AS (SELECT * FROM b WHERE instrument = 'aqt'),
pb AS (SELECT node, bin_ts,
    bool_or(channel IN ('pm1', 'pm25', 'pm10') AND n > 0) AS pm,
    bool_or(channel IN ('co', 'no', 'no2', 'o3', 'temp', 'humidity', 'pressure') AND n > 0) AS gas,
    count(*) FILTER (WHERE channel IN ('pm1', 'pm25', 'pm10') AND mean = 0) AS pm_zero
  FROM a GROUP BY node, bin_ts),
g AS (SELECT node, 'pm' AS "group", count(*) FILTER (WHERE pm) AS present_bins,
        count(*) FILTER (WHERE pm AND pm_zero >= 3) AS dropped_bins FROM pb GROUP BY node
      UNION ALL
      SELECT node, 'gas', count(*) FILTER (WHERE gas), 0 FROM pb GROUP BY node)
SELECT node, "group", present_bins, dropped_bins, dropped_bins / present_bins AS dropped_share,
  present_bins - dropped_bins AS kept_bins
FROM g WHERE present_bins > 0
"""

DEPLOYMENT_STATUS_SQL = """
WITH g AS (SELECT node, deployments, unnest(['wxt', 'aqt', 'bme680', 'raingauge', 'mfr', 'sapflow']) AS instrument
           FROM sites),
d AS (SELECT *, CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-06-14', INTERVAL 1 DAY)) AS DATE)
        AS day FROM g),
e AS (SELECT *, list_filter(coalesce(deployments, []), lambda x: x.instrument = instrument) AS ent FROM d)
SELECT node, instrument, day,
  CASE WHEN len(coalesce(deployments, [])) = 0 THEN NULL
       WHEN len(ent) = 0 THEN false
       WHEN len(list_filter(ent, lambda x: x.start_date IS NOT NULL AND x.start_date <= day
                AND (x.end_date IS NULL OR day <= x.end_date))) > 0 THEN true
       WHEN len(list_filter(ent, lambda x: x.start_date IS NULL)) > 0 THEN NULL
       ELSE false END AS deployed,
  list_min(list_transform(list_filter(ent, lambda x: x.start_date IS NOT NULL), lambda x: x.start_date))
    AS start_date
FROM e
"""

TAG_TOP_VALUES_SQL = """
WITH total AS (SELECT count(*) AS n FROM observations),
kv AS (SELECT unnest(map_entries(meta)) AS e FROM observations WHERE meta IS NOT NULL),
c AS (SELECT e.key AS tag, e.value AS value, count(*) AS rows FROM kv GROUP BY ALL),
nn AS (SELECT tag, value, rows FROM c WHERE value IS NOT NULL),
nulls AS (SELECT tag, CAST(NULL AS VARCHAR) AS value, (SELECT n FROM total) - sum(rows) AS rows
          FROM nn GROUP BY tag),
a AS (SELECT * FROM nn UNION ALL SELECT * FROM nulls WHERE rows > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY rows DESC, value ASC NULLS LAST) AS rk FROM a)
SELECT tag, value, CAST(rk AS INTEGER) AS rank, CAST(rows AS BIGINT) AS rows FROM r WHERE rk <= 10
"""

DESCRIBE_SERIES_SQL = """
WITH r AS (SELECT name, node, ts, CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE))
             OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9 THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END AS x
           FROM observations
           WHERE (name LIKE 'wxt.%' OR name LIKE 'aqt.%') AND name <> 'aqt.house.datetime')
SELECT name, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT node) AS nodes,
  count(x) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, quantile_cont(x, 0.5) AS median
FROM r GROUP BY name
"""

MISSING_DEVICES_SQL = """
WITH dev AS (SELECT node, e.instrument AS instrument, e.serial AS serial, e.label AS label,
               row_number() OVER (PARTITION BY node, e.serial ORDER BY e.instrument, e.label) AS k
             FROM (SELECT node, unnest(devices) AS e FROM sites) WHERE e.serial IS NOT NULL)
SELECT node, instrument, serial, label FROM dev
WHERE k = 1 AND NOT EXISTS (SELECT 1 FROM observations o WHERE o.node = dev.node AND o.serial = dev.serial)
"""

DAILY_COVERAGE_SQL = f"""
WITH b AS ({_RESOLVED}),
p AS (SELECT node, bin_ts, coalesce(bool_or(instrument = 'wxt' AND n > 0), false) AS wxt,
        coalesce(bool_or(instrument = 'aqt' AND n > 0 AND channel IN ('co', 'no', 'no2', 'o3', 'temp', 'humidity', 'pressure')), false) AS gas,
        coalesce(bool_or(instrument = 'aqt' AND n > 0 AND channel LIKE 'pm%'), false)
          AND count(*) FILTER (instrument = 'aqt' AND channel LIKE 'pm%' AND mean = 0) < 3 AS pm FROM b GROUP BY ALL),
t AS (SELECT node, 'wxt' AS subsystem, 'wxt' AS instrument, bin_ts FROM p WHERE wxt
      UNION ALL SELECT node, 'aqt_gas', 'aqt', bin_ts FROM p WHERE gas UNION ALL SELECT node, 'aqt_pm', 'aqt', bin_ts FROM p WHERE pm),
k AS (SELECT *, (epoch_us(bin_ts) - epoch_us(lag(bin_ts) OVER (PARTITION BY node, subsystem ORDER BY bin_ts))) / 1e6 AS step FROM t),
s AS (SELECT node, subsystem, instrument, median(step) AS step_s, min(bin_ts) AS f, max(bin_ts) AS l FROM k GROUP BY ALL HAVING count(*) >= 3),
d AS (SELECT node, subsystem, instrument, step_s, CAST(unnest(generate_series(CAST(f AS DATE), CAST(l AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
c AS (SELECT node, subsystem, CAST(bin_ts AS DATE) AS day, count(*) AS present FROM t GROUP BY ALL),
e AS (SELECT d.*, coalesce(c.present, 0) AS present, x.deployments,
        list_filter(coalesce(x.deployments, []), lambda y: y.instrument = d.instrument) AS ent
      FROM d LEFT JOIN c ON c.node = d.node AND c.subsystem = d.subsystem AND c.day = d.day LEFT JOIN sites x ON x.node = d.node)
SELECT node, subsystem, day, present, step_s, present * step_s / 86400 AS coverage,
  CASE WHEN len(coalesce(deployments, [])) = 0 THEN NULL WHEN len(ent) = 0 THEN false
       WHEN len(list_filter(ent, lambda y: y.start_date IS NOT NULL AND y.start_date <= day AND (y.end_date IS NULL OR day <= y.end_date))) > 0
         THEN true
       WHEN len(list_filter(ent, lambda y: y.start_date IS NULL)) > 0 THEN NULL ELSE false END AS deployed
FROM e
"""
