"""Ozone study: air-quality gases paired with wind of the same node, and the
roses, rankings and background series built on the pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin, local_wall_time
from sensorlake.functions.wind import KNOTS_PER_MS, from_direction, sector
from sensorlake.operators.series import calendar_filter

LOCAL_TZ = "America/Chicago"
SEASON_MONTHS = (4, 5, 6, 7, 8, 9)
DAYPARTS = [("overnight", 0), ("morning", 6), ("afternoon", 12), ("evening", 18)]
WIND_CLASSES_KN = [2.0, 4.0, 8.0, 12.0, 16.0]
POLLUTANT_CLASSES_PPB = [0.0, 10.0, 20.0, 30.0, 45.0]


def _pick(instrument: str, channel: str, min_n: int = 2) -> Column:
    hit = (F.col("instrument") == instrument) & (F.col("channel") == channel)
    return F.max(F.when(hit & (F.col("n") >= min_n), F.col("mean")))


def ppb_clipped(ppm: Column) -> Column:
    """ppm to ppb with negatives set to 0 (null stays null)."""
    v = ppm * F.lit(1000.0)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)


def paired_sides(resolved: DataFrame, min_n: int = 2) -> DataFrame:
    """Per (node, bin_ts): both sides of the pairing and whether each side
    has any row. Bins are already partitioned by (node, bin_ts), so the
    pairing is one aggregate and needs no join."""
    return resolved.groupBy("node", "bin_ts").agg(
        F.bool_or(F.col("instrument") == "aqt").alias("__air"),
        F.bool_or(F.col("instrument") == "wxt").alias("__wind"),
        _pick("aqt", "o3", min_n).alias("__o3"), _pick("aqt", "no2", min_n).alias("__no2"),
        _pick("aqt", "temp", min_n).alias("temp_aqt"),
        _pick("wxt", "wind_speed", min_n).alias("__ws"), _pick("wxt", "u", min_n).alias("__u"),
        _pick("wxt", "v", min_n).alias("__v"), _pick("wxt", "temp", min_n).alias("temp_wxt"))


def joined_pairs(resolved: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Inner pairing of air-quality and wind bins of one node in UTC, with
    local wall time; wdir may be null."""
    s = paired_sides(resolved).where(F.col("__air") & F.col("__wind"))
    return s.select(
        "node", "bin_ts", local_wall_time("bin_ts", tz).alias("local_ts"),
        ppb_clipped(F.col("__o3")).alias("o3"), ppb_clipped(F.col("__no2")).alias("no2"),
        "temp_aqt", (F.col("__ws") * F.lit(KNOTS_PER_MS)).alias("wspd_kn"),
        from_direction("__u", "__v").alias("wdir"), "temp_wxt")


def pair_aqt_wxt(resolved: DataFrame, year: int = 2024, tz: str = LOCAL_TZ) -> DataFrame:
    return (joined_pairs(resolved, tz)
            .where(F.col("wdir").isNotNull() & (F.year("local_ts") == year))
            .select("node", "bin_ts", "local_ts", "o3", "no2", "temp_aqt", "wspd_kn", "wdir",
                    "temp_wxt"))


def pairing_counts(resolved: DataFrame, year: int = 2024, tz: str = LOCAL_TZ) -> DataFrame:
    j = joined_pairs(resolved, tz).where(F.year("local_ts") == year)
    counts = j.groupBy("node", F.month("local_ts").alias("month")).agg(
        F.count("*").alias("joined"), F.count("wdir").alias("paired"))
    grid = j.select("node").distinct().select(
        "node", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return grid.join(counts, ["node", "month"], "left").select(
        "node", F.col("month").cast("int"), F.coalesce("joined", F.lit(0)).cast("long").alias("joined"),
        F.coalesce("paired", F.lit(0)).cast("long").alias("paired"))


def gas_calendar_grid(resolved: DataFrame, year: int = 2024, tz: str = LOCAL_TZ, min_n: int = 2) -> DataFrame:
    """Hourly ozone and nitrogen dioxide by local day and hour, with colour limits per node
    and gas: the 2nd and 98th percentile of its hourly means."""
    local = local_wall_time("bin_ts", tz)
    hours = (resolved.where((F.col("instrument") == "aqt") & F.col("channel").isin("o3", "no2") & (F.col("n") >= min_n))
             .where(F.year(local) == year)
             .groupBy("node", F.col("channel").alias("gas"), F.to_date(local).alias("day"), F.hour(local).alias("hour"))
             .agg(F.avg(ppb_clipped(F.col("mean"))).alias("mean_ppb")).where(F.col("mean_ppb").isNotNull()))
    of_gas = Window.partitionBy("node", "gas")  # at most one row per hour of the year
    return hours.select("node", "gas", "day", "hour", "mean_ppb", F.percentile("mean_ppb", F.lit(0.02)).over(of_gas).alias("lo_ppb"),
                        F.percentile("mean_ppb", F.lit(0.98)).over(of_gas).alias("hi_ppb"))


def pairing_diagnosis(resolved: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Why a pairing of air quality and wind is thin: joined and paired bins per node and
    local year beside the time span of both sides. Nodes without a joined bin keep one row."""
    years = joined_pairs(resolved, tz).groupBy("node", F.year("local_ts").alias("year")).agg(
        F.count("*").alias("joined"), F.count("wdir").alias("paired"))
    span = lambda side: [f(F.when(F.col("instrument") == side, F.col("bin_ts"))).alias(f"{side}_{end}")
                         for f, end in ((F.min, "first"), (F.max, "last"))]
    return (resolved.groupBy("node").agg(*span("aqt"), *span("wxt")).join(years, "node", "left")
            .select("node", "year", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("joined", "paired")],
                    "aqt_first", "aqt_last", "wxt_first", "wxt_last"))


def _mean_if_enough(col: str, w: Window, min_count: int) -> Column:
    return F.when(F.count(col).over(w) >= min_count, F.avg(col).over(w))


def rolling_ozone_means(resolved: DataFrame, year: int = 2024, tz: str = LOCAL_TZ,
                        centred: tuple[int, int] = (-144, 143), centred_min: int = 6,
                        trailing: int = 12, trailing_min: int = 3) -> DataFrame:
    """Hourly ozone with a centred and a trailing rolling mean per node; the
    windows count rows (hours present), not clock time."""
    aq = resolved.where((F.col("instrument") == "aqt") & F.col("channel").isin("o3", "no2"))
    v = ppb_clipped(F.when(F.col("n") >= 2, F.col("mean")))
    hourly = (aq.withColumn("__v", v)
              .groupBy("node", floor_bin("bin_ts", 3600).alias("hour"))
              .agg(F.avg(F.when(F.col("channel") == "o3", F.col("__v"))).alias("o3_hourly"),
                   F.avg(F.when(F.col("channel") == "no2", F.col("__v"))).alias("__no2"))
              .where((F.year(local_wall_time("hour", tz)) == year)
                     & (F.col("o3_hourly").isNotNull() | F.col("__no2").isNotNull())))
    w = Window.partitionBy("node").orderBy("hour")
    return hourly.select(
        "node", "hour", "o3_hourly",
        _mean_if_enough("o3_hourly", w.rowsBetween(*centred), centred_min).alias("centred"),
        _mean_if_enough("o3_hourly", w.rowsBetween(-(trailing - 1), 0), trailing_min).alias("trailing"))


def season(pairs: DataFrame) -> DataFrame:
    """Pairs in the ozone season (local months April to September)."""
    return calendar_filter(pairs, "local_ts", months=SEASON_MONTHS)


def top_ozone_days(pairs: DataFrame, k: int = 3, q: float = 0.99, tz: str = LOCAL_TZ) -> DataFrame:
    hourly = (season(pairs).groupBy("node", floor_bin("bin_ts", 3600).alias("hour"))
              .agg(F.avg("o3").alias("o3_h")).where(F.col("o3_h").isNotNull()))
    daily = (hourly.groupBy("node", F.to_date(local_wall_time("hour", tz)).alias("day"))
             .agg(F.percentile("o3_h", q).alias("q99"), F.max("o3_h").alias("peak")))
    w = Window.partitionBy("node").orderBy(F.col("q99").desc(), F.col("day").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("node", F.col("rank").cast("int"), "day", "q99", "peak"))


def event_context(top: DataFrame, pairs: DataFrame) -> DataFrame:
    """Paired rows from the local day before each top day to the end of the
    day after; the range join is an equi-join on (node, local date)."""
    ev = top.select("node", "rank", "day",
                    F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("__d"))
    p = pairs.withColumn("__d", F.to_date("local_ts"))
    return ev.join(p, ["node", "__d"]).select(
        "node", "rank", "day", "bin_ts", "local_ts", "o3", "no2", "wspd_kn", "wdir", "temp_wxt")


def _pollutants(df: DataFrame) -> DataFrame:
    return df.select("*", F.inline(F.array(
        F.struct(F.lit("o3").alias("pollutant"), F.col("o3").alias("value")),
        F.struct(F.lit("no2").alias("pollutant"), F.col("no2").alias("value")))))


def sector_mean(pairs: DataFrame, min_count: int = 5) -> DataFrame:
    s = _pollutants(season(pairs)).where(F.col("value").isNotNull())
    stats = (s.groupBy("node", "pollutant", sector("wdir").alias("sector"))
             .agg(F.count("*").alias("rows"), F.avg("value").alias("__m")))
    grid = (season(pairs).select("node").distinct()
            .select("node", F.explode(F.array(F.lit("o3"), F.lit("no2"))).alias("pollutant"))
            .select("node", "pollutant", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("sector")))
    j = grid.join(stats, ["node", "pollutant", "sector"], "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    return j.select("node", "pollutant", F.col("sector").cast("int"), rows.alias("rows"),
                    F.when(rows >= min_count, F.col("__m")).alias("mean"))


def class_lower_edge(value: Column, edges: list[float]) -> Column:
    """Lower edge of the half-open class holding ``value`` (last unbounded);
    null below the first edge."""
    expr = F.lit(None).cast("double")
    for e in edges:
        expr = F.when(value >= F.lit(e), F.lit(e)).otherwise(expr)
    return expr


def _pct_rose(df: DataFrame, keys: list[str], cls: str) -> DataFrame:
    counts = df.groupBy(*keys, "sector", cls).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*keys))
    return counts.withColumn("pct", F.lit(100.0) * F.col("rows") / total)


def daypart_wind_rose(pairs: DataFrame) -> DataFrame:
    s = season(pairs).where(F.col("wspd_kn").isNotNull() & (F.col("wspd_kn") >= WIND_CLASSES_KN[0]))
    part = F.element_at(F.array(*[F.lit(n) for n, _ in DAYPARTS]),
                        (F.floor(F.hour("local_ts") / 6) + 1).cast("int"))
    df = s.select("node", part.alias("daypart"), sector("wdir", centred=True).alias("sector"),
                  class_lower_edge(F.col("wspd_kn"), WIND_CLASSES_KN).alias("speed_class"))
    return _pct_rose(df, ["node", "daypart"], "speed_class").select(
        "node", "daypart", "sector", "speed_class", "rows", "pct")


def lake_breeze_days(pairs: DataFrame, least_kn: float = 2.0, onshore: tuple[float, float] = (45.0, 135.0)) -> DataFrame:
    """Days on which the wind turns onshore from morning (local hours 6 to 11) to afternoon (12 to
    17), with the ozone of both. A breeze day has less than half of its morning rows onshore and at
    least half of its afternoon rows; it is unknown without rows in either part. Calms don't count."""
    rows = season(pairs).where(F.col("wspd_kn") >= least_kn).withColumn("part", F.floor(F.hour("local_ts") / 6)).where("part in (1, 2)")
    aggs = []
    for name, part in (("morning", 1), ("afternoon", 2)):
        of = lambda x: F.when(F.col("part") == part, x)
        aggs += [F.count(of(F.lit(1))).alias(f"{name}_rows"), F.avg(of(F.col("wdir").between(*onshore).cast("int"))).alias(f"{name}_onshore"),
                 F.avg(of(F.col("o3"))).alias(f"{name}_o3")]
    breeze = (F.col("morning_onshore") < 0.5) & (F.col("afternoon_onshore") >= 0.5)
    known = F.col("morning_onshore").isNotNull() & F.col("afternoon_onshore").isNotNull()
    return rows.groupBy("node", F.to_date("local_ts").alias("day")).agg(*aggs).select(
        "node", "day", "morning_rows", "afternoon_rows", "morning_onshore", "afternoon_onshore", F.when(known, breeze).alias("lake_breeze"),
        "morning_o3", "afternoon_o3")


def pollutant_rose(pairs: DataFrame) -> DataFrame:
    s = _pollutants(season(pairs)).where(F.col("value").isNotNull())
    df = s.select("node", "pollutant", sector("wdir", centred=True).alias("sector"),
                  class_lower_edge(F.col("value"), POLLUTANT_CLASSES_PPB).alias("class_lo"))
    return _pct_rose(df, ["node", "pollutant"], "class_lo").select(
        "node", "pollutant", "sector", "class_lo", "rows", "pct")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_RESOLVED_SQL = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, instrument, channel, bin_ts
  ORDER BY chunk_start NULLS LAST, built_at NULLS LAST, n NULLS LAST, mean NULLS LAST,
  std NULLS LAST) AS rn FROM bins) WHERE rn = 1"""

_SIDES_CTE = f"""
rb AS ({_RESOLVED_SQL}),
m AS (SELECT node, instrument, channel, bin_ts, CASE WHEN n >= 2 THEN mean END AS v FROM rb),
air AS (SELECT node, bin_ts, max(v) FILTER (WHERE channel = 'o3') AS o3m, max(v) FILTER (WHERE channel = 'no2') AS no2m,
          max(v) FILTER (WHERE channel = 'temp') AS temp_aqt FROM m WHERE instrument = 'aqt' GROUP BY ALL),
wnd AS (SELECT node, bin_ts, max(v) FILTER (WHERE channel = 'wind_speed') AS ws, max(v) FILTER (WHERE channel = 'u') AS u,
          max(v) FILTER (WHERE channel = 'v') AS vv, max(v) FILTER (WHERE channel = 'temp') AS temp_wxt
        FROM m WHERE instrument = 'wxt' GROUP BY ALL),
joined AS (SELECT a.node, a.bin_ts, timezone('America/Chicago', a.bin_ts) AS local_ts,
    CASE WHEN a.o3m * 1000 < 0 THEN 0.0 ELSE a.o3m * 1000 END AS o3,
    CASE WHEN a.no2m * 1000 < 0 THEN 0.0 ELSE a.no2m * 1000 END AS no2, a.temp_aqt, w.ws * 1.943844 AS wspd_kn,
    CASE WHEN w.u IS NULL OR w.vv IS NULL OR (w.u = 0 AND w.vv = 0) THEN NULL
         ELSE fmod(fmod(degrees(atan2(-w.u, -w.vv)), 360) + 360, 360) END AS wdir, w.temp_wxt
  FROM air a JOIN wnd w ON a.node = w.node AND a.bin_ts = w.bin_ts),
pairs AS (SELECT * FROM joined WHERE wdir IS NOT NULL AND year(local_ts) = 2024),
season AS (SELECT * FROM pairs WHERE month(local_ts) BETWEEN 4 AND 9)"""

PAIR_AQT_WXT_SQL = "WITH" + _SIDES_CTE + """
SELECT node, bin_ts, local_ts, o3, no2, temp_aqt, wspd_kn, wdir, temp_wxt FROM pairs
"""

PAIRING_COUNTS_SQL = "WITH" + _SIDES_CTE + """,
y AS (SELECT * FROM joined WHERE year(local_ts) = 2024),
g AS (SELECT node, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT node FROM y)),
c AS (SELECT node, month(local_ts) AS month, count(*) AS joined, count(wdir) AS paired FROM y GROUP BY ALL)
SELECT g.node, CAST(g.month AS INTEGER) AS month, coalesce(c.joined, 0) AS joined, coalesce(c.paired, 0) AS paired
FROM g LEFT JOIN c ON g.node = c.node AND g.month = c.month
"""

ROLLING_OZONE_MEANS_SQL = f"""
WITH rb AS ({_RESOLVED_SQL}),
v AS (SELECT node, channel, to_timestamp((epoch_us(bin_ts) // 3600000000) * 3600) AS hour,
        CASE WHEN n >= 2 THEN CASE WHEN mean * 1000 < 0 THEN 0.0 ELSE mean * 1000 END END AS x
      FROM rb WHERE instrument = 'aqt' AND channel IN ('o3', 'no2')),
h AS (SELECT node, hour, avg(x) FILTER (WHERE channel = 'o3') AS o3_hourly,
        avg(x) FILTER (WHERE channel = 'no2') AS no2 FROM v GROUP BY ALL),
k AS (SELECT * FROM h WHERE year(timezone('America/Chicago', hour)) = 2024
      AND (o3_hourly IS NOT NULL OR no2 IS NOT NULL))
SELECT node, hour, o3_hourly,
  CASE WHEN count(o3_hourly) OVER c >= 6 THEN avg(o3_hourly) OVER c END AS centred,
  CASE WHEN count(o3_hourly) OVER t >= 3 THEN avg(o3_hourly) OVER t END AS trailing
FROM k
WINDOW c AS (PARTITION BY node ORDER BY hour ROWS BETWEEN 144 PRECEDING AND 143 FOLLOWING),
       t AS (PARTITION BY node ORDER BY hour ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

_TOP_CTE = """,
hourly AS (SELECT node, to_timestamp((epoch_us(bin_ts) // 3600000000) * 3600) AS hour, avg(o3) AS o3_h
           FROM season GROUP BY ALL),
daily AS (SELECT node, CAST(timezone('America/Chicago', hour) AS DATE) AS day,
            quantile_cont(o3_h, 0.99) AS q99, max(o3_h) AS peak FROM hourly WHERE o3_h IS NOT NULL GROUP BY ALL),
top AS (SELECT node, CAST(rk AS INTEGER) AS rank, day, q99, peak FROM (
          SELECT *, row_number() OVER (PARTITION BY node ORDER BY q99 DESC, day) AS rk FROM daily) WHERE rk <= 3)"""

TOP_OZONE_DAYS_SQL = "WITH" + _SIDES_CTE + _TOP_CTE + "\nSELECT * FROM top\n"

EVENT_CONTEXT_SQL = "WITH" + _SIDES_CTE + _TOP_CTE + """
SELECT t.node, t.rank, t.day, p.bin_ts, p.local_ts, p.o3, p.no2, p.wspd_kn, p.wdir, p.temp_wxt
FROM top t JOIN pairs p ON t.node = p.node
  AND p.local_ts >= CAST(t.day - INTERVAL 1 DAY AS TIMESTAMP) AND p.local_ts < CAST(t.day + INTERVAL 2 DAY AS TIMESTAMP)
"""

_POLLUTANTS = """
pl AS (SELECT node, local_ts, wdir, wspd_kn, 'o3' AS pollutant, o3 AS value FROM season
       UNION ALL SELECT node, local_ts, wdir, wspd_kn, 'no2', no2 FROM season)"""

SECTOR_MEAN_SQL = "WITH" + _SIDES_CTE + "," + _POLLUTANTS + """,
s AS (SELECT node, pollutant, CAST(floor(fmod(fmod(wdir, 360) + 360, 360) / 22.5) AS INTEGER) AS sector, value
      FROM pl WHERE value IS NOT NULL),
st AS (SELECT node, pollutant, sector, count(*) AS rows, avg(value) AS m FROM s GROUP BY ALL),
g AS (SELECT node, pollutant, CAST(unnest(range(0, 16)) AS INTEGER) AS sector
      FROM (SELECT DISTINCT node FROM season) CROSS JOIN (VALUES ('o3'), ('no2')) p(pollutant))
SELECT g.node, g.pollutant, g.sector, coalesce(st.rows, 0) AS rows, CASE WHEN st.rows >= 5 THEN st.m END AS mean
FROM g LEFT JOIN st ON g.node = st.node AND g.pollutant = st.pollutant AND g.sector = st.sector
"""

DAYPART_WIND_ROSE_SQL = "WITH" + _SIDES_CTE + """,
s AS (SELECT node, CASE WHEN hour(local_ts) < 6 THEN 'overnight' WHEN hour(local_ts) < 12 THEN 'morning'
        WHEN hour(local_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS daypart,
        CAST(floor(fmod(fmod(wdir + 11.25, 360) + 360, 360) / 22.5) AS INTEGER) AS sector,
        CASE WHEN wspd_kn >= 16 THEN 16.0 WHEN wspd_kn >= 12 THEN 12.0 WHEN wspd_kn >= 8 THEN 8.0
             WHEN wspd_kn >= 4 THEN 4.0 ELSE 2.0 END AS speed_class
      FROM season WHERE wspd_kn IS NOT NULL AND wspd_kn >= 2),
c AS (SELECT node, daypart, sector, speed_class, count(*) AS rows FROM s GROUP BY ALL)
SELECT *, 100.0 * rows / sum(rows) OVER (PARTITION BY node, daypart) AS pct FROM c
"""

POLLUTANT_ROSE_SQL = "WITH" + _SIDES_CTE + "," + _POLLUTANTS + """,
s AS (SELECT node, pollutant, CAST(floor(fmod(fmod(wdir + 11.25, 360) + 360, 360) / 22.5) AS INTEGER) AS sector,
        CASE WHEN value >= 45 THEN 45.0 WHEN value >= 30 THEN 30.0 WHEN value >= 20 THEN 20.0
             WHEN value >= 10 THEN 10.0 ELSE 0.0 END AS class_lo
      FROM pl WHERE value IS NOT NULL),
c AS (SELECT node, pollutant, sector, class_lo, count(*) AS rows FROM s GROUP BY ALL)
SELECT *, 100.0 * rows / sum(rows) OVER (PARTITION BY node, pollutant) AS pct FROM c
"""

GAS_CALENDAR_GRID_SQL = f"""
WITH h AS (SELECT node, channel AS gas, CAST(timezone('America/Chicago', bin_ts) AS DATE) AS day,
             CAST(hour(timezone('America/Chicago', bin_ts)) AS INTEGER) AS hour, avg(greatest(mean * 1000, 0)) AS mean_ppb
           FROM ({_RESOLVED_SQL}) WHERE instrument = 'aqt' AND channel IN ('o3', 'no2') AND n >= 2 AND mean IS NOT NULL
             AND year(timezone('America/Chicago', bin_ts)) = 2024 GROUP BY ALL)
SELECT *, quantile_cont(mean_ppb, 0.02) OVER (PARTITION BY node, gas) AS lo_ppb,
  quantile_cont(mean_ppb, 0.98) OVER (PARTITION BY node, gas) AS hi_ppb FROM h
"""

PAIRING_DIAGNOSIS_SQL = "WITH" + _SIDES_CTE + """,
s AS (SELECT node, min(bin_ts) FILTER (instrument = 'aqt') AS aqt_first, max(bin_ts) FILTER (instrument = 'aqt') AS aqt_last,
        min(bin_ts) FILTER (instrument = 'wxt') AS wxt_first, max(bin_ts) FILTER (instrument = 'wxt') AS wxt_last FROM bins GROUP BY node),
y AS (SELECT node, CAST(year(local_ts) AS INTEGER) AS year, count(*) AS joined, count(wdir) AS paired FROM joined GROUP BY ALL)
SELECT s.node, y.year, coalesce(y.joined, 0) AS joined, coalesce(y.paired, 0) AS paired, s.* EXCLUDE (node)
FROM s LEFT JOIN y ON s.node = y.node
"""

LAKE_BREEZE_DAYS_SQL = "WITH" + _SIDES_CTE + """,
d AS (SELECT node, CAST(local_ts AS DATE) AS day, hour(local_ts) // 6 AS part, o3, CASE WHEN wdir BETWEEN 45 AND 135 THEN 1.0 ELSE 0.0 END AS onshore
      FROM season WHERE wspd_kn >= 2 AND hour(local_ts) BETWEEN 6 AND 17),
g AS (SELECT node, day, count(*) FILTER (part = 1) AS morning_rows, count(*) FILTER (part = 2) AS afternoon_rows,
        avg(onshore) FILTER (part = 1) AS morning_onshore, avg(onshore) FILTER (part = 2) AS afternoon_onshore,
        avg(o3) FILTER (part = 1) AS morning_o3, avg(o3) FILTER (part = 2) AS afternoon_o3 FROM d GROUP BY ALL)
SELECT *, CASE WHEN morning_onshore IS NOT NULL AND afternoon_onshore IS NOT NULL THEN morning_onshore < 0.5 AND afternoon_onshore >= 0.5 END AS lake_breeze
FROM g
"""
