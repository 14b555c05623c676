"""Heat in the city: heat stress by day, and how much warmer a node is than its airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.physics import heat_index
from sensorlake.functions.timebins import floor_bin, local_wall_time
from sensorlake.operators.instruments import WEATHER_VIEW_SQL
from sensorlake.operators.precip import INGEST_AIRPORT_REPORTS_SQL, NEAREST_REPORTING_STATION_SQL
from sensorlake.operators.quality import RESOLVED_BINS_SQL

LOCAL_TZ = "America/Chicago"
#: Lowest heat index, in degrees Fahrenheit, of each warning level.
WARNINGS_F = {"caution_h": 80, "extreme_caution_h": 90, "danger_h": 103, "extreme_danger_h": 125}


def heat_stress_days(resolved: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per node and local day: hours with temperature and humidity, the highest heat index in
    degrees Celsius, and hours at or above each warning level."""
    mean = lambda channel: F.avg(F.when((F.col("channel") == channel) & ~F.isnan("mean"), F.col("mean")))
    hours = (resolved.where(F.col("instrument") == "wxt").groupBy("node", floor_bin("bin_ts", 3_600).alias("hour"))
             .agg(mean("temp").alias("temp"), mean("humidity").alias("humidity"))
             .where(F.col("temp").isNotNull() & F.col("humidity").isNotNull())
             .withColumn("index", heat_index(F.col("temp") * 1.8 + 32, F.col("humidity"))))
    return hours.groupBy("node", F.to_date(local_wall_time("hour", tz)).alias("day")).agg(
        F.count("*").alias("hours"), ((F.max("index") - 32) / 1.8).alias("max_index_c"),
        *[F.count_if(F.col("index") >= least).alias(name) for name, least in WARNINGS_F.items()])


def heat_island_profile(weather: DataFrame, reports: DataFrame, nearest: DataFrame, sites: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """How much warmer each node is than its nearest airport, by local hour of day.

    ``weather`` is a weather view, ``reports`` parsed airport reports, each once. Only hours
    that both sides cover are compared."""
    own = weather.groupBy("node", floor_bin("bin_ts", 3_600).alias("hour")).agg(F.avg("temp").alias("temp"))
    airport = reports.groupBy("station", floor_bin("valid_ts", 3_600).alias("hour")).agg(F.avg("tmpc").alias("tmpc"))
    both = own.join(nearest.select("node", "station"), "node").join(airport, ["station", "hour"])
    difference = both.withColumn("diff", F.col("temp") - F.col("tmpc")).where(F.col("diff").isNotNull())
    profile = difference.groupBy("node", "station", F.hour(local_wall_time("hour", tz)).alias("local_hour")).agg(
        F.count("*").alias("hours"), F.avg("diff").alias("mean_diff"), F.max("diff").alias("max_diff"), F.min("diff").alias("min_diff"))
    return profile.join(sites.select("node", "site", "lat", "lon"), "node").select(
        "node", "site", "lat", "lon", "station", "local_hour", "hours", "mean_diff", "max_diff", "min_diff")


HEAT_STRESS_DAYS_SQL = f"""
WITH h AS (SELECT node, to_timestamp((epoch_us(bin_ts) // 3600000000) * 3600) AS hour,
             avg(mean) FILTER (channel = 'temp') * 1.8 + 32 AS t, avg(mean) FILTER (channel = 'humidity') AS r
           FROM ({RESOLVED_BINS_SQL}) WHERE instrument = 'wxt' AND mean IS NOT NULL AND NOT isnan(mean) GROUP BY ALL),
s AS (SELECT *, (t + 0.5 * (t + 61 + 1.2 * (t - 68) + 0.094 * r)) / 2 AS simple FROM h WHERE t IS NOT NULL AND r IS NOT NULL),
i AS (SELECT *, CASE WHEN simple < 80 THEN simple ELSE
        -42.379 + 2.04901523 * t + 10.14333127 * r - 0.22475541 * t * r - 0.00683783 * t * t - 0.05481717 * r * r
        + 0.00122874 * t * t * r + 0.00085282 * t * r * r - 0.00000199 * t * t * r * r
        - CASE WHEN r < 13 AND t BETWEEN 80 AND 112 THEN (13 - r) / 4 * sqrt((17 - abs(t - 95)) / 17) ELSE 0 END
        + CASE WHEN r > 85 AND t BETWEEN 80 AND 87 THEN (r - 85) / 10 * (87 - t) / 5 ELSE 0 END END AS index FROM s)
SELECT node, CAST(timezone('America/Chicago', hour) AS DATE) AS day, count(*) AS hours, (max(index) - 32) / 1.8 AS max_index_c,
  count(*) FILTER (index >= 80) AS caution_h, count(*) FILTER (index >= 90) AS extreme_caution_h,
  count(*) FILTER (index >= 103) AS danger_h, count(*) FILTER (index >= 125) AS extreme_danger_h
FROM i GROUP BY ALL
"""

HEAT_ISLAND_PROFILE_SQL = f"""
WITH near AS ({NEAREST_REPORTING_STATION_SQL}), rep AS ({INGEST_AIRPORT_REPORTS_SQL.replace("FROM airport_reports", "FROM (SELECT DISTINCT * FROM airport_reports)")}),
w AS (SELECT node, to_timestamp((epoch_us(bin_ts) // 3600000000) * 3600) AS hour, avg(temp) AS temp FROM ({WEATHER_VIEW_SQL}) GROUP BY ALL),
a AS (SELECT station, to_timestamp((epoch_us(valid_ts) // 3600000000) * 3600) AS hour, avg(tmpc) AS tmpc FROM rep GROUP BY ALL),
d AS (SELECT w.node, near.station, CAST(hour(timezone('America/Chicago', w.hour)) AS INTEGER) AS local_hour, w.temp - a.tmpc AS diff
      FROM w JOIN near ON near.node = w.node JOIN a ON a.station = near.station AND a.hour = w.hour
      WHERE w.temp IS NOT NULL AND a.tmpc IS NOT NULL)
SELECT d.node, s.site, s.lat, s.lon, d.station, d.local_hour, count(*) AS hours, avg(diff) AS mean_diff, max(diff) AS max_diff, min(diff) AS min_diff
FROM d JOIN sites s ON s.node = d.node GROUP BY ALL
"""
