"""What simpler ways of reducing raw readings cost, compared with those of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin
from sensorlake.functions.wind import angle_difference, from_direction, u_component, v_component
from sensorlake.operators.binning import _BIN5, _PARSED, COUNTER_BUCKET_S, FIVE_MINUTES, wide_weather, with_previous
from sensorlake.operators.channels import WXT


def method_difference_report(obs: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Per node, the error of averaging wind directions as plain numbers, and the rain lost
    by differencing only neighbouring rows of the wide table.

    ``mean_dir_diff`` is the mean angle between the plain mean direction and that of the mean
    wind vector, over the ``dir_bins`` that have both. ``bridged_mm`` sums the counter's rises
    from one valid sample to the next. ``adjacent_mm`` leaves out those with any other weather
    reading of the node between the two samples, since a row without rain breaks a difference
    of neighbouring rows; ``lost_mm`` is what that misses.
    """
    wide = wide_weather(obs)
    pairs = F.col("wind_speed").isNotNull() & F.col("wind_dir").isNotNull()
    bins = wide.groupBy("node", floor_bin("ts", seconds).alias("bin_ts")).agg(
        F.avg("wind_dir").alias("plain"), F.avg(F.when(pairs, u_component("wind_speed", "wind_dir"))).alias("u"),
        F.avg(F.when(pairs, v_component("wind_speed", "wind_dir"))).alias("v"))
    wind = bins.groupBy("node").agg(
        F.count(F.abs(angle_difference("plain", from_direction("u", "v")))).alias("dir_bins"),
        F.avg(F.abs(angle_difference("plain", from_direction("u", "v")))).alias("mean_dir_diff"))
    steps = with_previous(wide.select("node", "ts", "rain", F.struct("rain").alias("row")), ["node"], "ts", "rain", "before",
                          bucket_s=COUNTER_BUCKET_S, also={"row": "neighbour"})
    rise = F.coalesce(F.greatest(F.col("rain") - F.col("before"), F.lit(0.0)), F.lit(0.0))
    rise = F.when(F.col("rain").isNotNull() & F.col("before").isNotNull(), rise).otherwise(0.0)
    rain = steps.groupBy("node").agg(F.sum(rise).alias("bridged_mm"),
                                     F.sum(F.when(F.col("neighbour.rain").isNotNull(), rise).otherwise(0.0)).alias("adjacent_mm"))
    return wind.join(rain, "node").select("node", "dir_bins", "mean_dir_diff", "bridged_mm", "adjacent_mm",
                                          (F.col("bridged_mm") - F.col("adjacent_mm")).alias("lost_mm"))


METHOD_DIFFERENCE_REPORT_SQL = f"""
WITH s AS (SELECT node, name, ts, avg({_PARSED}) AS x FROM observations
           WHERE name IN ({", ".join(f"'{raw}'" for raw, _, _ in WXT)}) GROUP BY ALL),
w AS (SELECT node, ts, max(x) FILTER (name = 'wxt.rain.accumulation') AS rain,
        max(x) FILTER (name = 'wxt.wind.speed') AS sp, max(x) FILTER (name = 'wxt.wind.direction') AS d FROM s GROUP BY ALL),
b AS (SELECT node, {_BIN5} AS bin_ts, avg(d) AS plain, avg(-sp * sin(radians(d))) AS u, avg(-sp * cos(radians(d))) AS v
      FROM w GROUP BY ALL),
k AS (SELECT node, abs(fmod(plain - degrees(atan2(-u, -v)) + 900, 360) - 180) AS diff FROM b
      WHERE plain IS NOT NULL AND (u <> 0 OR v <> 0)),
p AS (SELECT *, last_value(rain IGNORE NULLS) OVER before AS valid, lag(rain) OVER (PARTITION BY node ORDER BY ts) AS neighbour
      FROM w WINDOW before AS (PARTITION BY node ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT node, coalesce(sum(greatest(rain - valid, 0)) FILTER (rain IS NOT NULL AND valid IS NOT NULL), 0) AS bridged_mm,
        coalesce(sum(greatest(rain - neighbour, 0)) FILTER (rain IS NOT NULL AND neighbour IS NOT NULL), 0) AS adjacent_mm
      FROM p GROUP BY node)
SELECT r.node, count(k.diff) AS dir_bins, avg(k.diff) AS mean_dir_diff, any_value(bridged_mm) AS bridged_mm,
  any_value(adjacent_mm) AS adjacent_mm, any_value(bridged_mm - adjacent_mm) AS lost_mm
FROM r LEFT JOIN k ON k.node = r.node GROUP BY r.node
"""
