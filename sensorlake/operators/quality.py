"""Quality control of archived bins: physical bounds, flags, masks, fault
episodes and their diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import utc_date
from sensorlake.operators.stats import exact_quantiles

# Physical bounds per channel: soft_lo, hard_lo, typ_hi, hard_hi, bound units,
# and the factor from stored units to bound units (NO, NO2 and O3 are stored
# in ppm but bounded in ppb).
BOUNDS = {
    "co": (-0.5, 0.0, 10.0, 50.0, "ppm", 1.0),
    "no": (-5.0, 0.0, 200.0, 2000.0, "ppb", 1000.0),
    "no2": (-5.0, 0.0, 150.0, 2000.0, "ppb", 1000.0),
    "o3": (-5.0, 0.0, 120.0, 1000.0, "ppb", 1000.0),
    "pm1": (-1.0, 0.0, 50.0, 2000.0, "ug m-3", 1.0),
    "pm25": (-1.0, 0.0, 75.0, 2000.0, "ug m-3", 1.0),
    "pm10": (-1.0, 0.0, 150.0, 5000.0, "ug m-3", 1.0),
}
FLAG_CLASSES = ("hard_fault", "baseline_suspect", "extreme")

# Known events that explain extreme values: date, label, recurs every year.
KNOWN_EVENTS = [
    ("2025-05-16", "dust_storm", False),
    ("2000-07-04", "july4_fireworks", True),
]


def _bound(i: int, channel: str | Column = "channel") -> Column:
    ch = F.col(channel) if isinstance(channel, str) else channel
    m = F.create_map(*[v for k, b in BOUNDS.items() for v in (F.lit(k), F.lit(b[i]))])
    return F.try_element_at(m, ch)


def bounded_value(mean: str = "mean", channel: str = "channel") -> Column:
    """The mean in bound units (null for channels without bounds)."""
    return F.col(mean) * _bound(5, channel)


def flag_columns(value: Column, channel: str = "channel") -> dict[str, Column]:
    """The four quality flags; each is false (never null) for a null value."""
    soft_lo, hard_lo, typ_hi, hard_hi = (_bound(i, channel) for i in range(4))
    return {
        "impossible": F.coalesce((value < hard_lo) | (value > hard_hi), F.lit(False)),
        "hard_fault": F.coalesce((value < soft_lo) | (value > hard_hi), F.lit(False)),
        "baseline_suspect": F.coalesce((value >= soft_lo) & (value < hard_lo), F.lit(False)),
        "extreme": F.coalesce((value >= typ_hi) & (value <= hard_hi), F.lit(False)),
    }


def quality_flags(resolved: DataFrame) -> DataFrame:
    value = bounded_value()
    flags = flag_columns(F.col("value"))
    return (resolved.where(F.col("channel").isin(list(BOUNDS)))
            .select("node", "channel", "bin_ts", value.alias("value"))
            .select("node", "channel", "bin_ts", "value",
                    *[c.alias(k) for k, c in flags.items()]))


def quality_summary(resolved: DataFrame) -> DataFrame:
    """Per node and bounded channel: bins in the node's whole air-quality
    span (empty bins included) and the count of each flag."""
    aq = resolved.where(F.col("instrument") == "aqt")
    span = aq.groupBy("node").agg(
        ((F.unix_micros(F.max("bin_ts")) - F.unix_micros(F.min("bin_ts"))) / F.lit(300_000_000)
         + 1).cast("long").alias("total_bins"))
    counts = (quality_flags(aq).groupBy("node", "channel")
              .agg(*[F.count_if(k).alias(k) for k in
                     ("impossible", "hard_fault", "baseline_suspect", "extreme")]))
    return counts.join(span, "node").select(
        "node", "channel", "total_bins", "impossible", "hard_fault", "baseline_suspect", "extreme")


def mask_faults(resolved: DataFrame) -> DataFrame:
    """Null hard-fault means of bounded channels, keeping the raw mean and a
    flag; other channels and null means pass through unflagged."""
    bad = flag_columns(bounded_value())["hard_fault"]
    return resolved.select(
        "node", "instrument", "channel", "bin_ts", F.col("mean").alias("raw_mean"),
        bad.alias("bad"),
        F.when(bad, F.lit(None).cast("double")).otherwise(F.col("mean")).alias("clean_mean"))


def mask_sparse(resolved: DataFrame, own_min: int = 2, shared_min: int = 100,
                shared_channel: str = "temp") -> DataFrame:
    """Null means of bins with too few samples: by the row's own count, and
    by the count of ``shared_channel`` in the same node, instrument and bin."""
    w = Window.partitionBy("node", "bin_ts", "instrument")
    shared_n = F.max(F.when(F.col("channel") == shared_channel, F.col("n"))).over(w)
    return resolved.select(
        "node", "instrument", "channel", "bin_ts",
        F.when(F.col("n") >= own_min, F.col("mean")).alias("own_mean"),
        F.when(shared_n >= shared_min, F.col("mean")).alias("shared_mean"))


def flagged_bins(resolved: DataFrame) -> DataFrame:
    """One row per flagged bin and class (hard fault, baseline suspect, extreme)."""
    flags = flag_columns(bounded_value())
    return (resolved.where(F.col("channel").isin(list(BOUNDS)))
            .select("node", "channel", "bin_ts",
                    F.explode(F.array_compact(F.array(*[
                        F.when(flags[c], F.lit(c)) for c in FLAG_CLASSES]))).alias("class")))


def sessionize(flagged: DataFrame, keys: list[str], ts: str = "bin_ts",
               max_gap_s: int = 3600) -> DataFrame:
    """Group time-ordered rows into episodes: a step over ``max_gap_s``
    starts a new one. One row per episode with first, last and count.

    Series here are binned (one row per bin at most), so a per-series
    ordered window stays bounded by the series' time span."""
    w = Window.partitionBy(*keys).orderBy(ts)
    gap = F.unix_micros(ts) - F.unix_micros(F.lag(ts).over(w))
    new = F.when(gap.isNull() | (gap > F.lit(max_gap_s * 1_000_000)), 1).otherwise(0)
    numbered = flagged.withColumn("__new", new).withColumn(
        "__episode", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "__episode")
            .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
                 F.count("*").alias("n_bins"))
            .drop("__episode"))


def fault_episodes(resolved: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    return sessionize(flagged_bins(resolved), ["node", "channel", "class"], "bin_ts", max_gap_s) \
        .select("node", "channel", "class", "start_ts", "end_ts", "n_bins")


def episode_diagnostics(episodes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Spread of bin SDs over each episode's whole span, flagged or not.

    The range join is bucketed: each episode is expanded to the UTC days it
    covers and meets bins on (node, channel, day), then on the interval."""
    ep_days = episodes.select(
        "node", "channel", "class", "start_ts", "end_ts",
        F.explode(F.sequence(utc_date("start_ts"), utc_date("end_ts"))).alias("day"))
    b = resolved.select("node", "channel", "bin_ts", "std", utc_date("bin_ts").alias("day"))
    joined = ep_days.join(b, ["node", "channel", "day"], "left").where(
        F.col("bin_ts").isNull() | F.col("bin_ts").between(F.col("start_ts"), F.col("end_ts")))
    key = ["node", "channel", "class", "start_ts", "end_ts"]
    spread = exact_quantiles(joined, key, "std", {"std_median": 0.5}, with_range=True)
    stats = (episodes.select(*key).join(spread, key, "left")
             .select(*key, F.col("min").alias("std_min"), F.col("max").alias("std_max"), "std_median"))
    med = F.col("std_median")
    behaviour = (F.when(med < 0.001, F.lit("stuck")).when(med > 1, F.lit("noisy"))
                 .otherwise(F.lit("mixed")))
    return stats.select("node", "channel", "class", "start_ts", "end_ts", "std_min", "std_max",
                        "std_median", behaviour.alias("behaviour"))


def event_tags(start: str | Column, end: str | Column,
               events: list[tuple[str, str, bool]] = KNOWN_EVENTS) -> Column:
    """Sorted distinct labels of known events within a day of the interval;
    yearly events are tried in every year from the start's to the end's."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    lo = s - F.expr("INTERVAL 1 DAY")
    hi = e + F.expr("INTERVAL 1 DAY")
    parts = []
    for date, label, yearly in events:
        d = F.lit(date).cast("date")
        if yearly:
            hit = F.exists(F.sequence(F.year(s), F.year(e)), lambda y: F.make_date(
                y, F.lit(int(date[5:7])), F.lit(int(date[8:10]))).cast("timestamp").between(lo, hi))
        else:
            hit = d.cast("timestamp").between(lo, hi)
        parts.append(F.when(hit, F.lit(label)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def annotate_extreme_episodes(episodes: DataFrame) -> DataFrame:
    return (episodes.where(F.col("class") == "extreme")
            .select("node", "channel", "start_ts", "end_ts", "n_bins",
                    event_tags("start_ts", "end_ts").alias("tags")))


def quality_inventory(episodes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every episode with its SD diagnostics, behaviour and event tags."""
    diag = episode_diagnostics(episodes, resolved)
    tags = F.when(F.col("class") == "extreme", event_tags("start_ts", "end_ts")).otherwise(
        F.array().cast("array<string>"))
    return (episodes.join(diag, ["node", "channel", "class", "start_ts", "end_ts"], "left")
            .select("node", "channel", "class", "start_ts", "end_ts", "n_bins", "std_min",
                    "std_max", "std_median", "behaviour", tags.alias("tags")))


# Reference SQL (DuckDB dialect): repeats resolved by earliest chunk, then
# the bounds applied to each kept bin.
_BOUND_VALUES = ", ".join(f"('{c}', {b[0]}, {b[1]}, {b[2]}, {b[3]}, {b[5]})" for c, b in BOUNDS.items())
RESOLVED_BINS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, instrument, channel, bin_ts
  ORDER BY chunk_start NULLS LAST, built_at NULLS LAST, n NULLS LAST, mean NULLS LAST,
  std NULLS LAST) AS rn FROM bins) WHERE rn = 1
"""

QUALITY_FLAGS_SQL = f"""
WITH b AS ({RESOLVED_BINS_SQL}),
k(channel, soft_lo, hard_lo, typ_hi, hard_hi, f) AS (VALUES {_BOUND_VALUES}),
v AS (SELECT b.node, b.channel, b.bin_ts, b.mean * k.f AS value, k.* EXCLUDE (channel, f)
      FROM b JOIN k ON b.channel = k.channel)
SELECT node, channel, bin_ts, value,
  coalesce(value < hard_lo OR value > hard_hi, false) AS impossible,
  coalesce(value < soft_lo OR value > hard_hi, false) AS hard_fault,
  coalesce(value >= soft_lo AND value < hard_lo, false) AS baseline_suspect,
  coalesce(value >= typ_hi AND value <= hard_hi, false) AS extreme
FROM v
"""

MASK_FAULTS_SQL = f"""
WITH b AS ({RESOLVED_BINS_SQL}),
k(channel, soft_lo, hard_lo, typ_hi, hard_hi, f) AS (VALUES {_BOUND_VALUES}),
v AS (SELECT b.node, b.instrument, b.channel, b.bin_ts, b.mean,
        coalesce(b.mean * k.f < k.soft_lo OR b.mean * k.f > k.hard_hi, false) AS bad
      FROM b LEFT JOIN k ON b.channel = k.channel)
SELECT node, instrument, channel, bin_ts, mean AS raw_mean, bad,
  CASE WHEN bad THEN NULL ELSE mean END AS clean_mean
FROM v
"""

MERGE_ARCHIVE_CHUNKS_SQL = f"""
SELECT node, instrument, channel, bin_ts, mean, n, std, units, chunk_start FROM ({RESOLVED_BINS_SQL})
"""

QUALITY_SUMMARY_SQL = f"""
WITH b AS ({RESOLVED_BINS_SQL}),
k(channel, soft_lo, hard_lo, typ_hi, hard_hi, f) AS (VALUES {_BOUND_VALUES}),
span AS (SELECT node, (epoch_us(max(bin_ts)) - epoch_us(min(bin_ts))) // 300000000 + 1 AS total_bins
         FROM b WHERE instrument = 'aqt' GROUP BY node),
v AS (SELECT b.node, b.channel, b.mean * k.f AS x, k.* EXCLUDE (channel, f)
      FROM b JOIN k ON b.channel = k.channel WHERE b.instrument = 'aqt')
SELECT v.node, v.channel, any_value(span.total_bins) AS total_bins,
  count(*) FILTER (WHERE x < hard_lo OR x > hard_hi) AS impossible,
  count(*) FILTER (WHERE x < soft_lo OR x > hard_hi) AS hard_fault,
  count(*) FILTER (WHERE x >= soft_lo AND x < hard_lo) AS baseline_suspect,
  count(*) FILTER (WHERE x >= typ_hi AND x <= hard_hi) AS extreme
FROM v JOIN span ON v.node = span.node GROUP BY v.node, v.channel
"""

MASK_SPARSE_BINS_SQL = f"""
WITH b AS ({RESOLVED_BINS_SQL}),
t AS (SELECT node, instrument, bin_ts, n AS tn FROM b WHERE channel = 'temp')
SELECT b.node, b.instrument, b.channel, b.bin_ts,
  CASE WHEN b.n >= 2 THEN b.mean END AS own_mean,
  CASE WHEN t.tn >= 100 THEN b.mean END AS shared_mean
FROM b LEFT JOIN t ON b.node = t.node AND b.instrument = t.instrument AND b.bin_ts = t.bin_ts
"""

_FLAGGED_SQL = f"""
WITH b AS ({RESOLVED_BINS_SQL}),
k(channel, soft_lo, hard_lo, typ_hi, hard_hi, f) AS (VALUES {_BOUND_VALUES}),
v AS (SELECT b.node, b.channel, b.bin_ts, b.mean * k.f AS x, k.soft_lo, k.hard_lo, k.typ_hi, k.hard_hi
      FROM b JOIN k ON b.channel = k.channel),
fl AS (SELECT node, channel, bin_ts, 'hard_fault' AS class FROM v WHERE x < soft_lo OR x > hard_hi
       UNION ALL SELECT node, channel, bin_ts, 'baseline_suspect' FROM v WHERE x >= soft_lo AND x < hard_lo
       UNION ALL SELECT node, channel, bin_ts, 'extreme' FROM v WHERE x >= typ_hi AND x <= hard_hi),
g AS (SELECT *, CASE WHEN epoch_us(bin_ts) - epoch_us(lag(bin_ts) OVER (
        PARTITION BY node, channel, class ORDER BY bin_ts)) <= 3600000000 THEN 0 ELSE 1 END AS new FROM fl),
e AS (SELECT *, sum(new) OVER (PARTITION BY node, channel, class ORDER BY bin_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g)
"""

FAULT_EPISODES_SQL = _FLAGGED_SQL + """
SELECT node, channel, class, min(bin_ts) AS start_ts, max(bin_ts) AS end_ts, count(*) AS n_bins
FROM e GROUP BY node, channel, class, ep
"""

_EPISODES_CTE = f"""
eps AS (SELECT node, channel, class, min(bin_ts) AS start_ts, max(bin_ts) AS end_ts, count(*) AS n_bins
        FROM e GROUP BY node, channel, class, ep),
diag AS (SELECT eps.node, eps.channel, eps.class, eps.start_ts, eps.end_ts, min(b.std) AS std_min,
           max(b.std) AS std_max, quantile_cont(b.std, 0.5) AS std_median
         FROM eps JOIN b ON eps.node = b.node AND eps.channel = b.channel
           AND b.bin_ts BETWEEN eps.start_ts AND eps.end_ts
         GROUP BY eps.node, eps.channel, eps.class, eps.start_ts, eps.end_ts),
tagged AS (SELECT *, list_sort(list_distinct(list_filter([
    CASE WHEN CAST(DATE '2025-05-16' AS TIMESTAMPTZ) BETWEEN start_ts - INTERVAL 1 DAY
              AND end_ts + INTERVAL 1 DAY THEN 'dust_storm' END,
    CASE WHEN len(list_filter(range(year(start_ts), year(end_ts) + 1),
              lambda y: CAST(make_date(y, 7, 4) AS TIMESTAMPTZ) BETWEEN start_ts - INTERVAL 1 DAY
                        AND end_ts + INTERVAL 1 DAY)) > 0 THEN 'july4_fireworks' END],
    lambda t: t IS NOT NULL))) AS tags FROM eps)
"""

EPISODE_DIAGNOSTICS_SQL = _FLAGGED_SQL + "," + _EPISODES_CTE + """
SELECT node, channel, class, start_ts, end_ts, std_min, std_max, std_median,
  CASE WHEN std_median < 0.001 THEN 'stuck' WHEN std_median > 1 THEN 'noisy' ELSE 'mixed' END AS behaviour
FROM diag
"""

ANNOTATE_EXTREME_EPISODES_SQL = _FLAGGED_SQL + "," + _EPISODES_CTE + """
SELECT node, channel, start_ts, end_ts, n_bins, tags FROM tagged WHERE class = 'extreme'
"""

QUALITY_INVENTORY_REPORT_SQL = _FLAGGED_SQL + "," + _EPISODES_CTE + """
SELECT t.node, t.channel, t.class, t.start_ts, t.end_ts, t.n_bins, d.std_min, d.std_max, d.std_median,
  CASE WHEN d.std_median < 0.001 THEN 'stuck' WHEN d.std_median > 1 THEN 'noisy' ELSE 'mixed' END
    AS behaviour,
  CASE WHEN t.class = 'extreme' THEN t.tags ELSE CAST([] AS VARCHAR[]) END AS tags
FROM tagged t JOIN diag d ON t.node = d.node AND t.channel = d.channel AND t.class = d.class
  AND t.start_ts = d.start_ts
"""
