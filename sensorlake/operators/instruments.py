"""Instrument views: each instrument's channels as a wide table, at native
timestamps or as bin means, for every capable node at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin, utc_date
from sensorlake.functions.values import is_valid
from sensorlake.functions.wind import from_direction, u_component, v_component
from sensorlake.operators import channels as C
from sensorlake.operators.binning import FIVE_MINUTES, binned_samples, by_bin, in_range, pivot_samples, readings
from sensorlake.operators.series import head_tail


def capable_nodes(sites: DataFrame, flag: str) -> DataFrame:
    """Nodes whose registry entry claims an instrument (one row per node)."""
    return sites.where(F.col(flag)).select("node").distinct()


def registered_devices(sites: DataFrame, instrument: str | None = None) -> DataFrame:
    """Registered meters and loggers: one row per device entry."""
    dev = sites.select("node", F.explode("devices").alias("d")).select(
        "node", F.col("d.instrument").alias("instrument"), F.col("d.serial").alias("serial"),
        F.col("d.label").alias("label"), F.col("d.lat").alias("lat"), F.col("d.lon").alias("lon"))
    if instrument is not None:
        dev = dev.where(F.col("instrument") == instrument)
    return dev


def earliest_value(rows: DataFrame, keys: Sequence[str], column: str, ts: str = "ts",
                   first: DataFrame | None = None) -> DataFrame:
    """``column`` of the earliest row per key (smallest value on ties).

    The earliest time per key (``first``: keys and ``__first``, e.g. taken
    from an aggregate the job computes anyway) is small; only rows at that
    time are joined back, so no large sort is needed for a string result."""
    if first is None:
        first = rows.groupBy(*keys).agg(F.min(ts).alias("__first"))
    at_first = rows.join(first, [*keys], "inner").where(F.col(ts) == F.col("__first"))
    return at_first.groupBy(*keys).agg(F.min(column).alias(column))


def _mean_columns(table: list[tuple[str, str, str]]) -> list[Column]:
    return [F.avg(F.when(F.col("name") == raw, F.col("x"))).alias(col) for raw, col, _ in table]


def weather_view(obs: DataFrame, sites: DataFrame, start: str | None, end: str | None,
                 seconds: int = FIVE_MINUTES) -> DataFrame:
    """Six weather channels as bin means per capable node; rain stays a
    counter and wind direction is the from-direction of the mean vector."""
    rd = in_range(readings(obs, C.names(C.WXT)), start, end).join(
        capable_nodes(sites, "has_wxt"), "node", "left_semi")
    # One row per time with all channels: wind is paired there, so every reading is held once.
    columns = {raw: col for raw, col, _ in C.WXT}
    wide = pivot_samples(by_bin(rd, floor_bin("ts", seconds)), ["node", "bin_ts"], columns)
    binned = (wide.groupBy("node", "bin_ts")
              .agg(*[F.avg(col).alias(col) for col in columns.values() if col != "wind_dir"],
                   F.avg(u_component("wind_speed", "wind_dir")).alias("__u"),
                   F.avg(v_component("wind_speed", "wind_dir")).alias("__v"), F.min("ts").alias("__t0")))
    first = binned.groupBy("node").agg(F.min("__t0").alias("__first"))
    sensor = earliest_value(rd, ["node"], "sensor", first=first)
    return (binned.join(sensor, "node", "left")
            .select("node", "bin_ts", "sensor", "temp", "humidity", "pressure", "rain",
                    "wind_speed", from_direction("__u", "__v").alias("wind_dir")))


def air_quality_view(obs: DataFrame, sites: DataFrame, start: str | None, end: str | None,
                     seconds: int = FIVE_MINUTES) -> DataFrame:
    """Ten air-quality channels as bin means per capable node (stored units)."""
    rd = in_range(readings(obs, C.names(C.AQT)), start, end).join(
        capable_nodes(sites, "has_aqt"), "node", "left_semi")
    smp = binned_samples(rd, seconds)
    binned = (smp.groupBy("node", "bin_ts")
              .agg(*_mean_columns(C.AQT), F.min("ts").alias("__t0")))
    first = binned.groupBy("node").agg(F.min("__t0").alias("__first"))
    sensor = earliest_value(rd, ["node"], "sensor", first=first)
    return binned.join(sensor, "node", "left").select(
        "node", "bin_ts", "sensor", *[col for _, col, _ in C.AQT])


def ambient_view(obs: DataFrame, sites: DataFrame, start: str | None, end: str | None,
                 seconds: int = FIVE_MINUTES) -> DataFrame:
    """Ambient-sensor channels as bin means, only from readings tagged with
    the ambient sensor model (other sensors reuse the names)."""
    rd = in_range(readings(obs, C.names(C.AMBIENT), sensor=C.AMBIENT_SENSOR), start, end).join(
        capable_nodes(sites, "has_bme680"), "node", "left_semi")
    smp = binned_samples(rd, seconds)
    return (smp.groupBy("node", "bin_ts")
            .agg(*_mean_columns(C.AMBIENT)))


def rain_gauge_view(obs: DataFrame, sites: DataFrame, start: str | None,
                    end: str | None) -> DataFrame:
    """Gauge channels at native timestamps, one row per node and time."""
    rd = in_range(readings(obs, C.names(C.RAIN_GAUGE)), start, end).join(
        capable_nodes(sites, "has_raingauge"), "node", "left_semi")
    return pivot_samples(rd, ["node"], {raw: col for raw, col, _ in C.RAIN_GAUGE})


def _device_view(obs: DataFrame, sites: DataFrame, instrument: str,
                 table: list[tuple[str, str, str]]) -> DataFrame:
    dev = (registered_devices(sites, instrument).groupBy("node", "serial")
           .agg(F.min("label").alias("label")))
    rd = (readings(obs, C.names(table)).where(F.col("serial").isNotNull())
          .join(dev.select("node", "serial"), ["node", "serial"], "left_semi"))
    wide = pivot_samples(rd, ["node", "serial"], {raw: col for raw, col, _ in table})
    return wide, dev


def sap_probe_view(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Sap-flow readings per registered meter at native timestamps, labelled
    by tree; readings of unregistered meters are dropped."""
    wide, dev = _device_view(obs, sites, "sapflow", C.SAP_FLOW)
    return wide.join(dev, ["node", "serial"], "inner").select(
        "node", "serial", "label", "ts", "inner", "outer", "battery")


def soil_logger_view(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Soil and radiation logger readings per registered logger at native
    timestamps; all nineteen columns always exist."""
    wide, _ = _device_view(obs, sites, "mfr", C.SOIL_LOGGER)
    return wide.select("node", "serial", "ts", *[col for _, col, _ in C.SOIL_LOGGER])


def latest_readings(obs: DataFrame, k: int = 5) -> DataFrame:
    """Rows at the ``k`` latest distinct timestamps of every raw series
    (node, name, sensor). The rank filter becomes a per-partition group
    limit before the exchange, so only a few rows per series move."""
    return (head_tail(obs.select("node", "name", "sensor", "ts", "value"), ["node", "name", "sensor"], "ts",
                      k, newest=True)
            .select("node", "name", "sensor", "ts", F.col("rank").cast("int"), "value"))


def sensor_instrument(sensor: str | Column) -> Column:
    return C.lookup(dict(C.SENSOR_INSTRUMENT), sensor)


def first_data(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Earliest valid reading of each deployed instrument at or after its
    deployment start (over all data when the start is unknown).

    Valid readings are first reduced to the earliest time per node,
    instrument and UTC day; only that small table meets the deployments."""
    daily = (obs.where(F.col("sensor").isin([s for s, _ in C.SENSOR_INSTRUMENT]))
             .where(is_valid("value"))
             .groupBy("node", sensor_instrument("sensor").alias("instrument"),
                      utc_date("ts").alias("day"))
             .agg(F.min("ts").alias("first_ts")))
    dep = (sites.select("node", F.posexplode("deployments").alias("pos", "d"))
           .select("node", "pos", F.col("d.instrument").alias("instrument"),
                   F.col("d.start_date").alias("start_date")))
    joined = dep.join(
        daily, (dep.node == daily.node) & (dep.instrument == daily.instrument)
        & (dep.start_date.isNull() | (daily.day >= dep.start_date)), "left")
    return (joined.groupBy(dep.node, "pos", dep.instrument, dep.start_date)
            .agg(F.min(daily.first_ts).alias("first_ts"))
            .select("node", "instrument", "start_date", "first_ts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_PARSED = ("CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9 "
           "THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END")
_BIN5 = "to_timestamp((epoch_us(ts) // 300000000) * 300)"
_RANGE = ("ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-15 00:00:00+00'")


def _names(table) -> str:
    return ", ".join(f"'{raw}'" for raw, _, _ in table)


def _means(table) -> str:
    return ",\n  ".join(f"avg(CASE WHEN name = '{raw}' THEN x END) AS {col}" for raw, col, _ in table)


def _view_sql(table, flag: str, sensor: str | None, with_sensor: bool, wind: bool) -> str:
    sensor_cond = f" AND sensor = '{sensor}'" if sensor else ""
    scalar = [t for t in table if t[1] != "wind_dir"]
    cols = ", ".join(c for _, c, _ in scalar)
    wind_cte = ""
    wind_col, wind_join = "", ""
    if wind:
        wind_cte = f""",
w AS (SELECT node, ts, max(CASE WHEN name = 'wxt.wind.speed' THEN x END) AS sp,
             max(CASE WHEN name = 'wxt.wind.direction' THEN x END) AS d FROM s GROUP BY node, ts),
uv AS (SELECT node, {_BIN5} AS bin_ts, avg(-sp * sin(radians(d))) AS u, avg(-sp * cos(radians(d))) AS v
       FROM w WHERE sp IS NOT NULL AND d IS NOT NULL GROUP BY ALL)"""
        wind_col = (", CASE WHEN uv.u IS NULL OR uv.v IS NULL OR (uv.u = 0 AND uv.v = 0) THEN NULL "
                    "ELSE fmod(fmod(degrees(atan2(-uv.u, -uv.v)), 360) + 360, 360) END AS wind_dir")
        wind_join = " LEFT JOIN uv ON b.node = uv.node AND b.bin_ts = uv.bin_ts"
    sens_cte, sens_col, sens_join = "", "", ""
    if with_sensor:
        sens_cte = """,
f AS (SELECT node, min(ts) AS t0 FROM r GROUP BY node),
sens AS (SELECT r.node, min(r.sensor) AS sensor FROM r JOIN f ON r.node = f.node AND r.ts = f.t0
         GROUP BY r.node)"""
        sens_col = ", sens.sensor"
        sens_join = " LEFT JOIN sens ON b.node = sens.node"
    return f"""
WITH r AS (SELECT node, ts, name, sensor, {_PARSED} AS x FROM observations
           WHERE name IN ({_names(table)}){sensor_cond} AND {_RANGE}
             AND node IN (SELECT node FROM sites WHERE {flag})),
s AS (SELECT node, name, ts, avg(x) AS x FROM r GROUP BY node, name, ts),
b AS (SELECT node, {_BIN5} AS bin_ts,
  {_means(scalar)}
  FROM s GROUP BY ALL){wind_cte}{sens_cte}
SELECT b.node, b.bin_ts{sens_col}, {", ".join("b." + c for c in cols.split(", "))}{wind_col}
FROM b{wind_join}{sens_join}
"""


WEATHER_VIEW_SQL = _view_sql(C.WXT, "has_wxt", None, True, True)
AIR_QUALITY_VIEW_SQL = _view_sql(C.AQT, "has_aqt", None, True, False)
AMBIENT_VIEW_SQL = _view_sql(C.AMBIENT, "has_bme680", C.AMBIENT_SENSOR, False, False)

RAIN_GAUGE_VIEW_SQL = f"""
WITH r AS (SELECT node, ts, name, {_PARSED} AS x FROM observations
           WHERE name IN ({_names(C.RAIN_GAUGE)}) AND {_RANGE}
             AND node IN (SELECT node FROM sites WHERE has_raingauge))
SELECT node, ts,
  {_means(C.RAIN_GAUGE)}
FROM r GROUP BY node, ts
"""


def _device_sql(table, instrument: str, label: bool) -> str:
    cols = ", ".join(c for _, c, _ in table)
    lab = "d.label, " if label else ""
    return f"""
WITH dev AS (SELECT node, e.serial AS serial, min(e.label) AS label
             FROM (SELECT node, unnest(devices) AS e FROM sites) WHERE e.instrument = '{instrument}'
             GROUP BY node, e.serial),
r AS (SELECT o.node, o.serial, o.ts, o.name, {_PARSED} AS x FROM observations o
      WHERE o.name IN ({_names(table)}) AND o.serial IS NOT NULL),
p AS (SELECT node, serial, ts,
  {_means(table)}
  FROM r GROUP BY node, serial, ts)
SELECT p.node, p.serial, {lab}p.ts, {", ".join("p." + c for c in cols.split(", "))}
FROM p JOIN dev d ON p.node = d.node AND p.serial = d.serial
"""


SAP_PROBE_VIEW_SQL = _device_sql(C.SAP_FLOW, "sapflow", True)
SOIL_LOGGER_VIEW_SQL = _device_sql(C.SOIL_LOGGER, "mfr", False)

LATEST_READINGS_SQL = """
SELECT node, name, sensor, ts, CAST(rk AS INTEGER) AS rank, value FROM (
  SELECT node, name, sensor, ts, value,
    dense_rank() OVER (PARTITION BY node, name, sensor ORDER BY ts DESC) AS rk FROM observations)
WHERE rk <= 5
"""

FIRST_DATA_SQL = f"""
WITH dep AS (SELECT node, e.instrument AS instrument, e.start_date AS start_date, row_number() OVER () AS k
             FROM (SELECT node, unnest(deployments) AS e FROM sites)),
v AS (SELECT node, ts, CASE sensor WHEN 'vaisala-wxt536' THEN 'wxt' WHEN 'vaisala-aqt530' THEN 'aqt'
        WHEN 'bme680' THEN 'bme680' WHEN 'rg-15' THEN 'raingauge' WHEN 'sfm1x' THEN 'sapflow'
        WHEN 'mfr-logger' THEN 'mfr' END AS instrument
      FROM observations WHERE {_PARSED} IS NOT NULL)
SELECT dep.node, dep.instrument, dep.start_date, min(v.ts) AS first_ts
FROM dep LEFT JOIN v ON dep.node = v.node AND dep.instrument = v.instrument
  AND (dep.start_date IS NULL OR v.ts >= CAST(dep.start_date AS TIMESTAMPTZ))
GROUP BY dep.k, dep.node, dep.instrument, dep.start_date
"""
