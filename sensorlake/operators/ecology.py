"""Derived environmental products: vapour pressure deficit, sap flow and
its alignment with VPD, net radiation, pressure harmonisation, rolling
cross-instrument comparison, and sun-position products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.physics import SAP_DEFAULTS, net_radiation, sap_flux_columns, vapour_pressure_deficit
from sensorlake.functions.solar import compass_label, with_solar_position
from sensorlake.functions.timebins import floor_bin, local_wall_time
from sensorlake.operators.binning import readings
from sensorlake.operators.stats import exact_quantiles

LOCAL_TZ = "America/Chicago"


def vpd_from_weather(weather: DataFrame) -> DataFrame:
    return weather.select("node", "bin_ts", "temp", "humidity",
                          vapour_pressure_deficit("temp", "humidity").alias("vpd_hpa"))


def sap_vpd_alignment(sap: DataFrame, vpd: DataFrame, seconds: int = 1800) -> DataFrame:
    """Tree flow beside the site's VPD on a common grid; many trees share a
    node's VPD (a many-to-one join on node and bin)."""
    flow = (sap.groupBy("node", "serial", "label", floor_bin("ts", seconds).alias("bin_ts"))
            .agg(F.avg("inner").alias("inner_30")).where(F.col("inner_30").isNotNull()))
    v = (vpd.groupBy("node", floor_bin("bin_ts", seconds).alias("bin_ts"))
         .agg(F.avg("vpd_hpa").alias("vpd_30")))
    return flow.join(v, ["node", "bin_ts"], "left").select(
        "node", "serial", "label", "bin_ts", "inner_30", "vpd_30")


def sap_flux(sap: DataFrame, params: dict | None = None) -> DataFrame:
    p = dict(SAP_DEFAULTS, **(params or {}))
    cols = sap_flux_columns("inner", **p)
    return sap.select("node", "serial", "ts", "inner", *[c.alias(k) for k, c in cols.items()])


def daily_tree_water_use(sap: DataFrame, vpd: DataFrame, seconds: int = 1800, tz: str = LOCAL_TZ) -> DataFrame:
    """Water drawn by each metered tree per local day, in kg, and the day's mean vapour
    pressure deficit over the same half hours. Missing half hours add nothing."""
    kg_h = sap_flux_columns("inner", **SAP_DEFAULTS)["kg_h"]
    flow = (sap.groupBy("node", "serial", "label", floor_bin("ts", seconds).alias("bin_ts")).agg(F.avg(kg_h).alias("kg_h"))
            .where(F.col("kg_h").isNotNull()))
    air = vpd.groupBy("node", floor_bin("bin_ts", seconds).alias("bin_ts")).agg(F.avg("vpd_hpa").alias("vpd"))
    return (flow.join(air, ["node", "bin_ts"], "left")
            .groupBy("node", "serial", "label", F.to_date(local_wall_time("bin_ts", tz)).alias("day"))
            .agg(F.count("*").alias("bins"), (F.sum("kg_h") * (seconds / 3600)).alias("water_kg"), F.avg("vpd").alias("mean_vpd_hpa")))


def diel_grid(sap: DataFrame, seconds: int = 1800, tz: str = LOCAL_TZ) -> DataFrame:
    b = (sap.groupBy("node", "serial", floor_bin("ts", seconds).alias("bin_ts"))
         .agg(F.avg("inner").alias("m")).where(F.col("m").isNotNull()))
    local = local_wall_time("bin_ts", tz)
    return (b.groupBy("node", "serial", F.dayofyear(local).alias("doy"),
                      (F.hour(local) + F.minute(local) / F.lit(60.0)).alias("hod"))
            .agg(F.avg("m").alias("mean"))
            .select("node", "serial", F.col("doy").cast("int"), "hod", "mean"))


def with_net_radiation(soil: DataFrame) -> DataFrame:
    return soil.select("node", "serial", "ts", net_radiation(
        "in_shortwave", "out_shortwave", "in_longwave", "out_longwave").alias("net_w_m2"))


PRESSURE_NAMES = ("wxt.env.pressure", "aqt.env.pressure", "env.pressure", "barometric_pressure")


def harmonize_pressure(obs: DataFrame, pa_threshold: float = 10_000.0) -> DataFrame:
    """Scale each pressure series (node, name, sensor) to hPa when its median
    says it is in pascals; the median comes from a value histogram."""
    rows = (readings(obs, PRESSURE_NAMES)
            .where((F.col("name") != "env.pressure") | (F.col("sensor") == "bme680"))
            .where(F.col("x").isNotNull()).select("node", "name", "sensor", "ts", "x"))
    keys = ["node", "name", "sensor"]
    med = exact_quantiles(rows, keys, "x", {"median": 0.5}).select(
        *[F.col(k).alias(f"__m_{k}") for k in keys],
        F.when(F.col("median") > pa_threshold, F.lit(0.01)).otherwise(F.lit(1.0)).alias("factor"))
    cond = [rows[k].eqNullSafe(med[f"__m_{k}"]) for k in keys]
    return rows.join(med, cond).select(
        "node", "name", "sensor", "ts", (F.col("x") * F.col("factor")).alias("value_hpa"), "factor")


def rolling_time_mean(df: DataFrame, keys: list[str], ts: str, value: str,
                      half_s: int = 1800) -> DataFrame:
    """Centred time-window mean over ``(t - half, t + half]``; the frame is
    a range on epoch microseconds, so it follows time, not row counts."""
    w = (Window.partitionBy(*keys).orderBy(F.unix_micros(ts))
         .rangeBetween(-half_s * 1_000_000 + 1, half_s * 1_000_000))
    return df.withColumn("rolling", F.avg(value).over(w))


def rolling_instrument_comparison(weather: DataFrame, air: DataFrame, ambient: DataFrame) -> DataFrame:
    temps = (weather.select("node", F.lit("wxt").alias("instrument"), "bin_ts", "temp")
             .unionByName(air.select("node", F.lit("aqt").alias("instrument"), "bin_ts", "temp"))
             .unionByName(ambient.select("node", F.lit("bme680").alias("instrument"), "bin_ts", "temp"))
             .where(F.col("temp").isNotNull()))
    return rolling_time_mean(temps, ["node", "instrument"], "bin_ts", "temp").select(
        "node", "instrument", "bin_ts", "temp", "rolling")


def hourly_sun(sites: DataFrame, start: str, end: str) -> DataFrame:
    """Sun azimuth and elevation per site for every hour start in [start, end]."""
    hours = F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"),
                       F.expr("INTERVAL 1 HOUR"))
    s = sites.select("node", "lat", "lon", F.explode(hours).alias("ts"))
    return with_solar_position(s, "ts", "lat", "lon").select("node", "ts", "azimuth", "elevation")


def daylight_table(sites: DataFrame, first_day: str, last_day: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean local sunrise, solar noon and sunset per site, from minute-by-
    minute elevation over each local day."""
    days = sites.select("node", "lat", "lon", F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    mins = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(1439))).alias("m"))
    midnight = F.to_utc_timestamp(F.col("day").cast("timestamp"), tz)
    ts = F.timestamp_micros(F.unix_micros(midnight) + F.col("m").cast("long") * F.lit(60_000_000))
    e = (with_solar_position(mins.withColumn("ts", ts), "ts", "lat", "lon", elevation="el")
         .select("node", "day", (F.col("m") / F.lit(60.0)).alias("h"), "el"))
    per_day = (e.groupBy("node", "day")
               .agg(F.count_if(F.col("el") > 0).alias("up"),
                    F.min(F.when(F.col("el") > 0, F.col("h"))).alias("sunrise_h"),
                    F.max(F.when(F.col("el") > 0, F.col("h"))).alias("sunset_h"),
                    F.max_by("h", "el").alias("noon_h"))
               .where(F.col("up") >= 2))
    return per_day.groupBy("node").agg(
        F.count("*").alias("days"), F.avg("sunrise_h").alias("sunrise_h"),
        F.avg("noon_h").alias("noon_h"), F.avg("sunset_h").alias("sunset_h"))


def solar_artifact_grid(candidates: DataFrame, sites: DataFrame, az_deg: float = 5.0,
                        el_deg: float = 2.0) -> DataFrame:
    """Light-rain gauge candidates by sun position at the middle of their
    hour: daytime cells of ``az_deg`` x ``el_deg`` with count and mean
    amount, the node's peak-mean cell with its compass label, and day and
    night totals. Optical artifacts cluster at particular sun positions."""
    c = candidates.join(sites.select("node", "lat", "lon"), "node")
    mid = c.withColumn("mid", F.timestamp_micros(F.unix_micros("hour") + F.lit(1_800_000_000)))
    s = with_solar_position(mid, "mid", "lat", "lon", azimuth="az", elevation="el").select(
        "node", "acc_mm", "az", "el")
    totals = s.groupBy("node").agg(F.count_if(F.col("el") > 0).alias("day_total"),
                                   F.count_if(F.col("el") <= 0).alias("night_total"))
    cells = (s.where(F.col("el") > 0)
             .groupBy("node", (F.floor(F.col("az") / az_deg) * az_deg).alias("az_lo"),
                      (F.floor(F.col("el") / el_deg) * el_deg).alias("el_lo"))
             .agg(F.count("*").alias("candidates"), F.avg("acc_mm").alias("mean_mm")))
    w = Window.partitionBy("node").orderBy(F.col("mean_mm").desc(), "az_lo", "el_lo")
    return (cells.withColumn("is_peak", F.row_number().over(w) == 1)
            .withColumn("compass", compass_label(F.col("az_lo") + F.lit(az_deg / 2)))
            .join(totals, "node")
            .select("node", "az_lo", "el_lo", "candidates", "mean_mm", "is_peak", "compass",
                    "day_total", "night_total"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), built on the instrument views' statements.

def _ecology_sql():
    from sensorlake.operators.instruments import (
        AIR_QUALITY_VIEW_SQL, AMBIENT_VIEW_SQL, SAP_PROBE_VIEW_SQL, SOIL_LOGGER_VIEW_SQL, WEATHER_VIEW_SQL)
    vpd = """CASE WHEN temp IS NULL OR humidity IS NULL THEN NULL
      WHEN temp > 0 THEN 6.1121 * exp((18.678 - temp / 234.5) * temp / (257.14 + temp)) * (1 - humidity / 100.0)
      ELSE 6.1115 * exp((23.036 - temp / 333.7) * temp / (279.82 + temp)) * (1 - humidity / 100.0) END"""
    out = {}
    out["vpd_from_weather"] = f"""
SELECT node, bin_ts, temp, humidity, {vpd} AS vpd_hpa FROM ({WEATHER_VIEW_SQL})
"""
    out["sap_flux"] = f"""
WITH s AS ({SAP_PROBE_VIEW_SQL}),
f AS (SELECT node, serial, ts, "inner", 1.7304 * "inner" - 0.0013 * "inner" * "inner"
              + 0.0002 * "inner" * "inner" * "inner" AS vc
      FROM s)
SELECT node, serial, ts, "inner", vc, vc * 0.55 * ((1200 + 4182 * 1.0) / 4182.0) AS vs,
  vc * 0.55 * ((1200 + 4182 * 1.0) / 4182.0) * 100.0 / 1000.0 AS kg_h FROM f
"""
    out["daily_tree_water_use"] = f"""
WITH f AS (SELECT node, serial, to_timestamp((epoch_us(ts) // 1800000000) * 1800) AS bin_ts, avg(kg_h) AS kg_h
           FROM ({out["sap_flux"]}) GROUP BY ALL),
l AS (SELECT node, serial, min(label) AS label FROM ({SAP_PROBE_VIEW_SQL}) GROUP BY ALL),
v AS (SELECT node, to_timestamp((epoch_us(bin_ts) // 1800000000) * 1800) AS bin_ts, avg({vpd}) AS vpd FROM ({WEATHER_VIEW_SQL}) GROUP BY ALL)
SELECT f.node, f.serial, l.label, CAST(timezone('America/Chicago', f.bin_ts) AS DATE) AS day, count(*) AS bins,
  sum(f.kg_h) * 0.5 AS water_kg, avg(v.vpd) AS mean_vpd_hpa
FROM f JOIN l ON l.node = f.node AND l.serial = f.serial LEFT JOIN v ON v.node = f.node AND v.bin_ts = f.bin_ts
WHERE f.kg_h IS NOT NULL GROUP BY ALL
"""
    out["net_radiation"] = f"""
SELECT node, serial, ts, (in_shortwave - out_shortwave) + (in_longwave - out_longwave) AS net_w_m2
FROM ({SOIL_LOGGER_VIEW_SQL})
"""
    bin30 = "to_timestamp((epoch_us(ts) // 1800000000) * 1800)"
    out["diel_grid"] = f"""
WITH b AS (SELECT node, serial, {bin30} AS bin_ts, avg("inner") AS m FROM ({SAP_PROBE_VIEW_SQL}) GROUP BY ALL),
l AS (SELECT node, serial, timezone('America/Chicago', bin_ts) AS lt, m FROM b WHERE m IS NOT NULL)
SELECT node, serial, CAST(dayofyear(lt) AS INTEGER) AS doy, hour(lt) + minute(lt) / 60.0 AS hod, avg(m) AS mean
FROM l GROUP BY ALL
"""
    out["sap_vpd_alignment"] = f"""
WITH f AS (SELECT node, serial, label, {bin30} AS bin_ts, avg("inner") AS inner_30
           FROM ({SAP_PROBE_VIEW_SQL}) GROUP BY ALL),
v AS (SELECT node, to_timestamp((epoch_us(bin_ts) // 1800000000) * 1800) AS bin_ts, avg({vpd}) AS vpd_30
      FROM ({WEATHER_VIEW_SQL}) GROUP BY ALL)
SELECT f.node, f.serial, f.label, f.bin_ts, f.inner_30, v.vpd_30 FROM f
LEFT JOIN v ON f.node = v.node AND f.bin_ts = v.bin_ts WHERE f.inner_30 IS NOT NULL
"""
    out["rolling_instrument_comparison"] = f"""
WITH t AS (SELECT node, 'wxt' AS instrument, bin_ts, temp FROM ({WEATHER_VIEW_SQL})
           UNION ALL SELECT node, 'aqt', bin_ts, temp FROM ({AIR_QUALITY_VIEW_SQL})
           UNION ALL SELECT node, 'bme680', bin_ts, temp FROM ({AMBIENT_VIEW_SQL})),
n AS (SELECT * FROM t WHERE temp IS NOT NULL)
SELECT node, instrument, bin_ts, temp, avg(temp) OVER (PARTITION BY node, instrument ORDER BY epoch_us(bin_ts)
  RANGE BETWEEN 1799999999 PRECEDING AND 1800000000 FOLLOWING) AS rolling FROM n
"""
    parsed = ("CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9 "
              "THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END")
    out["harmonize_pressure"] = f"""
WITH r AS (SELECT node, name, sensor, ts, {parsed} AS x FROM observations
           WHERE name IN ('wxt.env.pressure', 'aqt.env.pressure', 'env.pressure', 'barometric_pressure')
             AND (name <> 'env.pressure' OR sensor = 'bme680')),
v AS (SELECT * FROM r WHERE x IS NOT NULL),
m AS (SELECT node, name, sensor, CASE WHEN quantile_cont(x, 0.5) > 10000 THEN 0.01 ELSE 1.0 END AS factor
      FROM v GROUP BY ALL)
SELECT v.node, v.name, v.sensor, v.ts, v.x * m.factor AS value_hpa, m.factor FROM v
JOIN m ON v.node = m.node AND v.name = m.name AND v.sensor IS NOT DISTINCT FROM m.sensor
"""
    return out


ECOLOGY_SQL = _ecology_sql()
