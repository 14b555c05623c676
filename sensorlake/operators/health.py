"""Fleet health: compute-host rosters and liveness, sensor status grids,
daily uptime, and cross-checks between co-located instruments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import utc_date
from sensorlake.functions.values import reading
from sensorlake.operators import channels as C
from sensorlake.operators.series import ROLE_ORDER
from sensorlake.operators.stats import exact_quantiles

# Canary channel per sensor: key, raw name, registry flag, required sensor
# tag (or None), look-back in minutes, whether a zero reading counts as up.
CANARIES = [
    ("wxt", "wxt.env.temp", "has_wxt", None, 360, False),
    ("aqt_gas", "aqt.gas.ozone", "has_aqt", None, 360, False),
    ("aqt_pm", "aqt.particle.pm2.5", "has_aqt", None, 360, False),
    ("bme680", "env.temperature", "has_bme680", "bme680", 360, False),
    ("raingauge", "env.raingauge.rint", "has_raingauge", None, 30, True),
    ("sapflow", "uncorrected_inner", "has_sapflow", None, 360, False),
    ("mfr", "air_temperature", "has_mfr", None, 360, False),
]

# Order of source preference when choosing a node's compute roster.
SOURCE_PRIORITY = ["bulk", "single", "cache"]


def _ts(v: str) -> Column:
    return F.lit(v).cast("timestamp")


def flatten_manifests(manifests: DataFrame) -> DataFrame:
    """One row per compute host with a serial; nodes without id dropped."""
    return (manifests.where(F.col("vsn").isNotNull())
            .select("vsn", "site_id", "source", "fetched_at", F.explode("computes").alias("c"))
            .where(F.col("c.serial_no").isNotNull() & (F.trim("c.serial_no") != ""))
            .select("vsn", "site_id", "source", "fetched_at", F.col("c.name").alias("role"),
                    F.col("c.serial_no").alias("serial_no"),
                    F.coalesce("c.is_active", F.lit(True)).alias("is_active"),
                    F.col("c.hw_model").alias("hw_model")))


def resolve_roster(manifests: DataFrame) -> DataFrame:
    """Each node's roster from its best usable snapshot: bulk, then single,
    then a cached copy; the latest fetch among equals."""
    prio = F.array_position(F.array(*[F.lit(s) for s in SOURCE_PRIORITY]), F.col("source"))
    usable = manifests.where(F.col("vsn").isNotNull() & (F.size("computes") > 0))
    w = Window.partitionBy("vsn").orderBy(
        F.when(prio > 0, prio).otherwise(F.lit(999)), F.col("fetched_at").desc_nulls_last())
    best = usable.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return (best.select("vsn", "source", "fetched_at", F.explode("computes").alias("c"))
            .where(F.col("c.serial_no").isNotNull() & (F.trim("c.serial_no") != ""))
            .select("vsn", F.col("c.name").alias("role"), F.col("c.serial_no").alias("serial_no"),
                    F.coalesce("c.is_active", F.lit(True)).alias("is_active"), "source",
                    "fetched_at", (F.col("source") == "cache").alias("from_cache")))


def host_serial(host: str | Column = "host") -> Column:
    """Host text before the first '.', less its first 4 characters, upper-cased."""
    h = F.col(host) if isinstance(host, str) else host
    return F.upper(F.substring(F.substring_index(h, ".", 1), F.lit(5), F.length(h)))


def last_seen_hosts(obs: DataFrame, as_of: str, lookback_days: int = 30) -> DataFrame:
    """Newest uptime time per (node, host serial) within the look-back."""
    up = obs.where((F.col("name") == C.UPTIME) & F.col("host").isNotNull()
                   & (F.col("ts") >= _ts(as_of) - F.expr(f"INTERVAL {lookback_days} DAYS"))
                   & (F.col("ts") <= _ts(as_of)))
    return up.groupBy("node", host_serial().alias("serial")).agg(F.max("ts").alias("last_seen"))


def classify_liveness(roster: DataFrame, seen: DataFrame, sites: DataFrame, as_of: str) -> DataFrame:
    """Join a roster to last-seen times and grade each host: 0 inactive,
    3 fresh (<= 3 min), 2 lagging (<= 6 min), 1 older or never seen."""
    j = (roster.join(seen, (roster.vsn == seen.node) & (roster.serial_no == seen.serial), "left")
         .drop("node", "serial"))
    j = j.join(sites.select(F.col("node").alias("vsn"), "site"), "vsn", "left")
    age = (F.unix_micros(_ts(as_of)) - F.unix_micros("last_seen")) / F.lit(60e6)
    code = (F.when(~F.col("is_active"), 0).when(F.col("age_min").isNull(), 1)
            .when(F.col("age_min") <= 3, 3).when(F.col("age_min") <= 6, 2).otherwise(1))
    a = F.col("age_min")
    text = (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 90, F.concat(F.bround(a).cast("long").cast("string"), F.lit("m")))
            .when(a < 2880, F.concat(F.bround(a / 60).cast("long").cast("string"), F.lit("h")))
            .otherwise(F.concat(F.bround(a / 1440).cast("long").cast("string"), F.lit("d"))))
    return (j.withColumn("age_min", age)
            .select("site", "vsn", "role", "serial_no", "is_active", "from_cache", "last_seen",
                    "age_min", code.cast("int").alias("code"), text.alias("age_text")))


def host_liveness(manifests: DataFrame, obs: DataFrame, sites: DataFrame, as_of: str) -> DataFrame:
    return classify_liveness(resolve_roster(manifests), last_seen_hosts(obs, as_of), sites, as_of)


def host_counts(sites: DataFrame, obs: DataFrame, as_of: str, hours: int = 6) -> DataFrame:
    """Roster-free liveness per site: newest core and auxiliary host ages
    and live auxiliary hosts against the expected number."""
    up = obs.where((F.col("name") == C.UPTIME)
                   & (F.col("ts") >= _ts(as_of) - F.expr(f"INTERVAL {hours} HOURS"))
                   & (F.col("ts") <= _ts(as_of)))
    core = F.col("host").endswith("ws-nxcore")
    aux = F.col("host").endswith("ws-rpi")
    agg = up.groupBy("node").agg(F.max(F.when(core, F.col("ts"))).alias("__core"),
                                 F.max(F.when(aux, F.col("ts"))).alias("__aux"),
                                 F.count_distinct(F.when(aux, F.col("host"))).alias("rpi_live"))

    def age(c: str) -> Column:
        return (F.unix_micros(_ts(as_of)) - F.unix_micros(c)) / F.lit(60e6)

    return (sites.select("node", "site", "has_lorawan").join(agg, "node", "left")
            .select("node", "site", age("__core").alias("nxcore_age_min"),
                    age("__aux").alias("rpi_age_min"),
                    F.coalesce("rpi_live", F.lit(0)).cast("long").alias("rpi_live"),
                    F.when(F.col("has_lorawan"), 2).otherwise(1).cast("int").alias("rpi_expected")))


def canary_rows(obs: DataFrame) -> DataFrame:
    """Canary readings tagged with their sensor key, parsed."""
    keyed = None
    for key, name, _, tag, _, _ in CANARIES:
        cond = F.col("name") == name
        if tag is not None:
            cond = cond & (F.col("sensor") == tag)
        keyed = F.when(cond, F.lit(key)) if keyed is None else keyed.when(cond, F.lit(key))
    return (obs.where(F.col("name").isin([c[1] for c in CANARIES]))
            .select("node", "ts", keyed.alias("sensor_key"), reading("value").alias("x"))
            .where(F.col("sensor_key").isNotNull()))


def _sensor_grid(sites: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(k).alias("sensor"), F.col(flag).alias("configured"))
               for k, _, flag, _, _, _ in CANARIES]
    return sites.select("node", "site", F.inline(F.array(*entries)))


def network_status(sites: DataFrame, obs: DataFrame, as_of: str, probe_n: int = 5) -> DataFrame:
    """Site x sensor: -1 not configured, 1 when one of the first readings of
    the recent look-back is valid and non-zero (zero allowed for the gauge),
    else 0."""
    look = F.create_map(*[v for k, _, _, _, m, _ in CANARIES for v in (F.lit(k), F.lit(m))])
    zero_ok = F.create_map(*[v for k, _, _, _, _, z in CANARIES for v in (F.lit(k), F.lit(z))])
    longest = max(c[4] for c in CANARIES)
    rows = (canary_rows(obs.where((F.col("ts") >= _ts(as_of) - F.expr(f"INTERVAL {longest} MINUTES"))
                                  & (F.col("ts") <= _ts(as_of))))
            .where(F.col("ts") >= _ts(as_of) - F.make_dt_interval(
                F.lit(0), F.lit(0), F.element_at(look, F.col("sensor_key")))))
    w = Window.partitionBy("node", "sensor_key").orderBy("ts")
    first = rows.withColumn("__r", F.rank().over(w)).where(F.col("__r") <= probe_n)
    ok = F.col("x").isNotNull() & ((F.col("x") != 0) | F.element_at(zero_ok, F.col("sensor_key")))
    up = first.groupBy("node", F.col("sensor_key").alias("sensor")).agg(F.bool_or(ok).alias("__ok"))
    grid = _sensor_grid(sites).join(up, ["node", "sensor"], "left")
    status = (F.when(~F.coalesce("configured", F.lit(False)), -1)
              .when(F.coalesce("__ok", F.lit(False)), 1).otherwise(0))
    return grid.select("node", "site", "sensor", status.cast("int").alias("status"))


HOST_STATES = {0: "inactive", 1: "down", 2: "lagging", 3: "fresh"}
SENSOR_STATES = {-1: "not_configured", 0: "silent", 1: "reporting"}


def network_health_report(liveness: DataFrame, status: DataFrame, sites: DataFrame) -> DataFrame:
    """Hosts and sensors of every node in reading order, numbered from 1 per node.

    ``liveness`` and ``status`` are the results of :func:`host_liveness` and
    :func:`network_status`. Hosts come first, by role in ``ROLE_ORDER``, then other roles
    alphabetically, and equal roles by serial number; sensors follow in the order of
    ``CANARIES``. Hosts down or lagging and silent sensors need attention."""
    state = lambda code, names: F.element_at(F.create_map(*[F.lit(x) for item in names.items() for x in item]), F.col(code))
    hosts = liveness.select(
        "vsn", F.lit("host").alias("kind"), F.col("role").alias("item"), "serial_no", state("code", HOST_STATES).alias("state"),
        "age_min", "from_cache")
    sensors = status.select(
        F.col("node").alias("vsn"), F.lit("sensor").alias("kind"), F.col("sensor").alias("item"),
        state("status", SENSOR_STATES).alias("state"))
    place = F.array_position(F.array(*[F.lit(x) for x in [*ROLE_ORDER, *[c[0] for c in CANARIES]]]), F.col("item"))
    is_sensor = F.col("kind") == "sensor"
    known = F.when(is_sensor | (place <= len(ROLE_ORDER)), F.nullif(place, F.lit(0)))
    order = Window.partitionBy("vsn").orderBy(
        is_sensor, known.asc_nulls_last(), F.col("item").asc_nulls_last(), "serial_no", "state", "age_min", "from_cache")
    return (hosts.unionByName(sensors, allowMissingColumns=True).withColumn("position", F.row_number().over(order))
            .join(sites.select(F.col("node").alias("vsn"), "site"), "vsn", "left")
            .select("vsn", "site", "position", "kind", "item", "serial_no", "state", "age_min", "from_cache",
                    F.col("state").isin("down", "lagging", "silent").alias("attention")))


def daily_uptime(sites: DataFrame, obs: DataFrame, first_day: str, last_day: str,
                 probe_n: int = 3) -> DataFrame:
    """Per configured (node, sensor) and UTC day: up when one of the day's
    first readings of the canary is valid and non-zero; with totals."""
    lo = F.lit(first_day).cast("date")
    hi = F.lit(last_day).cast("date")
    # A plain timestamp range reaches the Parquet scan; the day test then
    # keeps exactly the UTC days asked for.
    t0 = F.lit(first_day).cast("timestamp")
    t1 = F.lit(last_day).cast("timestamp") + F.expr("INTERVAL 1 DAY")
    rows = canary_rows(obs.where((F.col("ts") >= t0) & (F.col("ts") < t1))
                       .where((utc_date("ts") >= lo) & (utc_date("ts") <= hi))) \
        .withColumn("day", utc_date("ts"))
    w = Window.partitionBy("node", "sensor_key", "day").orderBy("ts")
    first = rows.withColumn("__r", F.rank().over(w)).where(F.col("__r") <= probe_n)
    up = (first.groupBy("node", F.col("sensor_key").alias("sensor"), "day")
          .agg(F.bool_or(F.col("x").isNotNull() & (F.col("x") != 0)).alias("__up")))
    grid = (_sensor_grid(sites).where(F.col("configured"))
            .select("node", "sensor", F.explode(F.sequence(lo, hi)).alias("day")))
    out = grid.join(up, ["node", "sensor", "day"], "left").withColumn(
        "up", F.when(F.coalesce("__up", F.lit(False)), 1).otherwise(0).cast("int"))
    per = Window.partitionBy("node", "sensor")
    days = F.datediff(hi, lo) + 1
    return out.select("node", "sensor", "day", "up", days.cast("long").alias("days_total"),
                      F.sum("up").over(per).cast("long").alias("days_up"))


def sensor_agreement(obs: DataFrame, probe_n: int = 20, tolerance: float = 5.0) -> DataFrame:
    """Daily comparison of weather-station and ambient-sensor temperature
    from each day's first valid readings."""
    a = F.col("name") == "wxt.env.temp"
    b = (F.col("name") == "env.temperature") & (F.col("sensor") == "bme680")
    rows = (obs.where(F.col("name").isin("wxt.env.temp", "env.temperature"))
            .select("node", "ts", F.when(a, "a").when(b, "b").alias("src"),
                    reading("value").alias("x"))
            .where(F.col("src").isNotNull() & F.col("x").isNotNull())
            .withColumn("day", utc_date("ts")))
    w = Window.partitionBy("node", "day", "src").orderBy("ts")
    first = rows.withColumn("__r", F.rank().over(w)).where(F.col("__r") <= probe_n)
    m = first.groupBy("node", "day").agg(
        F.avg(F.when(F.col("src") == "a", F.col("x"))).alias("a_mean"),
        F.avg(F.when(F.col("src") == "b", F.col("x"))).alias("b_mean"))
    diff = F.col("a_mean") - F.col("b_mean")
    return m.select("node", "day", "a_mean", "b_mean", diff.alias("diff"),
                    (F.abs(diff) > tolerance).alias("disagree"))


def probe_diagnostics(obs: DataFrame) -> DataFrame:
    """Per sap-flow meter (registered or not): counts, median inner flow,
    battery range and fault flags."""
    rows = (obs.where(F.col("name").isin("uncorrected_inner", "battery_voltage")
                      & F.col("serial").isNotNull())
            .select("node", "serial", "name", reading("value").alias("x")))
    inner = F.col("name") == "uncorrected_inner"
    base = rows.groupBy("node", "serial").agg(
        F.count_if(inner).alias("rows"), F.count(F.when(inner, F.col("x"))).alias("n"),
        F.min(F.when(~inner, F.col("x"))).alias("battery_min"),
        F.max(F.when(~inner, F.col("x"))).alias("battery_max"),
        F.count_if(inner & (F.col("x") < 0)).alias("__neg"),
        F.max(F.when(inner, F.abs("x"))).alias("__amax")).where(F.col("rows") > 0)
    med = exact_quantiles(rows.where(inner), ["node", "serial"], "x", {"median": 0.5}).drop("n")
    j = base.join(med, ["node", "serial"], "left")
    return j.select(
        "node", "serial", "rows", "n", (F.col("rows") - F.col("n")).alias("nulls"), "median",
        "battery_min", "battery_max", (F.col("n") == 0).alias("all_null"),
        ((F.col("n") > 0) & (F.col("__neg") * 2 > F.col("n"))).alias("mostly_negative"),
        ((F.col("n") > 0) & (F.col("__amax") < 1)).alias("tiny"))


# Reference SQL (DuckDB dialect).
FLATTEN_MANIFESTS_SQL = """
SELECT vsn, site_id, source, fetched_at, c.name AS role, c.serial_no AS serial_no,
  coalesce(c.is_active, true) AS is_active, c.hw_model AS hw_model
FROM (SELECT vsn, site_id, source, fetched_at, unnest(computes) AS c FROM manifests
      WHERE vsn IS NOT NULL)
WHERE c.serial_no IS NOT NULL AND trim(c.serial_no) <> ''
"""

PROBE_DIAGNOSTICS_SQL = """
WITH r AS (SELECT node, serial, name,
    CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9
         THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END AS x
  FROM observations WHERE name IN ('uncorrected_inner', 'battery_voltage') AND serial IS NOT NULL),
g AS (SELECT node, serial,
    count(*) FILTER (WHERE name = 'uncorrected_inner') AS rows,
    count(x) FILTER (WHERE name = 'uncorrected_inner') AS n,
    quantile_cont(x, 0.5) FILTER (WHERE name = 'uncorrected_inner') AS median,
    min(x) FILTER (WHERE name = 'battery_voltage') AS battery_min,
    max(x) FILTER (WHERE name = 'battery_voltage') AS battery_max,
    count(*) FILTER (WHERE name = 'uncorrected_inner' AND x < 0) AS neg,
    max(abs(x)) FILTER (WHERE name = 'uncorrected_inner') AS amax
  FROM r GROUP BY node, serial)
SELECT node, serial, rows, n, rows - n AS nulls, median, battery_min, battery_max, n = 0 AS all_null,
  n > 0 AND neg * 2 > n AS mostly_negative, coalesce(n > 0 AND amax < 1, false) AS tiny
FROM g WHERE rows > 0
"""

_PARSED_SQL = ("CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9 "
               "THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END")
_AS_OF_SQL = "TIMESTAMPTZ '2025-06-15 00:00:00+00'"

_ROSTER_CTE = """
roster AS (
  SELECT vsn, c.name AS role, c.serial_no AS serial_no, coalesce(c.is_active, true) AS is_active, source,
    fetched_at, source = 'cache' AS from_cache
  FROM (SELECT *, unnest(computes) AS c FROM (
          SELECT *, row_number() OVER (PARTITION BY vsn ORDER BY
            CASE source WHEN 'bulk' THEN 1 WHEN 'single' THEN 2 WHEN 'cache' THEN 3 ELSE 999 END,
            fetched_at DESC NULLS LAST) AS rk
          FROM manifests WHERE vsn IS NOT NULL AND len(computes) > 0) WHERE rk = 1)
  WHERE c.serial_no IS NOT NULL AND trim(c.serial_no) <> '')"""

RESOLVE_ROSTER_SQL = "WITH" + _ROSTER_CTE + "\nSELECT * FROM roster\n"

HOST_LIVENESS_SQL = "WITH" + _ROSTER_CTE + f""",
seen AS (SELECT node, upper(substr(split_part(host, '.', 1), 5)) AS serial, max(ts) AS last_seen
         FROM observations WHERE name = 'sys.uptime' AND host IS NOT NULL
           AND ts >= {_AS_OF_SQL} - INTERVAL 30 DAY AND ts <= {_AS_OF_SQL} GROUP BY ALL),
j AS (SELECT s.site, r.vsn, r.role, r.serial_no, r.is_active, r.from_cache, seen.last_seen,
        (epoch_us({_AS_OF_SQL}) - epoch_us(seen.last_seen)) / 60e6 AS age_min
      FROM roster r LEFT JOIN seen ON r.vsn = seen.node AND r.serial_no = seen.serial
      LEFT JOIN sites s ON r.vsn = s.node)
SELECT site, vsn, role, serial_no, is_active, from_cache, last_seen, age_min,
  CAST(CASE WHEN NOT is_active THEN 0 WHEN age_min IS NULL THEN 1 WHEN age_min <= 3 THEN 3
            WHEN age_min <= 6 THEN 2 ELSE 1 END AS INTEGER) AS code,
  CASE WHEN age_min IS NULL THEN NULL
       WHEN age_min < 90 THEN CAST(CAST(round_even(age_min, 0) AS BIGINT) AS VARCHAR) || 'm'
       WHEN age_min < 2880 THEN CAST(CAST(round_even(age_min / 60, 0) AS BIGINT) AS VARCHAR) || 'h'
       ELSE CAST(CAST(round_even(age_min / 1440, 0) AS BIGINT) AS VARCHAR) || 'd' END AS age_text
FROM j
"""

HOST_COUNTS_SQL = f"""
WITH u AS (SELECT node, host, ts FROM observations WHERE name = 'sys.uptime'
           AND ts >= {_AS_OF_SQL} - INTERVAL 6 HOUR AND ts <= {_AS_OF_SQL}),
a AS (SELECT node, max(ts) FILTER (WHERE host LIKE '%ws-nxcore') AS core,
        max(ts) FILTER (WHERE host LIKE '%ws-rpi') AS aux,
        count(DISTINCT host) FILTER (WHERE host LIKE '%ws-rpi') AS rpi_live FROM u GROUP BY node)
SELECT s.node, s.site, (epoch_us({_AS_OF_SQL}) - epoch_us(a.core)) / 60e6 AS nxcore_age_min,
  (epoch_us({_AS_OF_SQL}) - epoch_us(a.aux)) / 60e6 AS rpi_age_min, coalesce(a.rpi_live, 0) AS rpi_live,
  CAST(CASE WHEN s.has_lorawan THEN 2 ELSE 1 END AS INTEGER) AS rpi_expected
FROM sites s LEFT JOIN a ON s.node = a.node
"""

_CANARY_VALUES = ", ".join(f"('{k}', '{n}', '{f}', {repr(t) if t else 'NULL'}, {m}, {str(z).lower()})"
                           for k, n, f, t, m, z in CANARIES)
_GRID_SQL = " UNION ALL ".join(f"SELECT node, site, '{k}' AS sensor, {f} AS configured FROM sites"
                               for k, _, f, _, _, _ in CANARIES)

NETWORK_STATUS_SQL = f"""
WITH c(sensor, name, flag, tag, lookback, zero_ok) AS (VALUES {_CANARY_VALUES}),
r AS (SELECT o.node, c.sensor, o.ts, {_PARSED_SQL} AS x, c.zero_ok FROM observations o
      JOIN c ON o.name = c.name AND (c.tag IS NULL OR o.sensor = c.tag)
      WHERE o.ts >= {_AS_OF_SQL} - to_minutes(c.lookback) AND o.ts <= {_AS_OF_SQL}),
k AS (SELECT *, rank() OVER (PARTITION BY node, sensor ORDER BY ts) AS rk FROM r),
up AS (SELECT node, sensor, bool_or(x IS NOT NULL AND (x <> 0 OR zero_ok)) AS ok FROM k WHERE rk <= 5
       GROUP BY ALL),
g AS ({_GRID_SQL})
SELECT g.node, g.site, g.sensor, CAST(CASE WHEN NOT coalesce(g.configured, false) THEN -1
  WHEN coalesce(up.ok, false) THEN 1 ELSE 0 END AS INTEGER) AS status
FROM g LEFT JOIN up ON g.node = up.node AND g.sensor = up.sensor
"""

DAILY_UPTIME_SQL = f"""
WITH c(sensor, name, flag, tag, lookback, zero_ok) AS (VALUES {_CANARY_VALUES}),
r AS (SELECT o.node, c.sensor, o.ts, CAST(o.ts AS DATE) AS day, {_PARSED_SQL} AS x FROM observations o
      JOIN c ON o.name = c.name AND (c.tag IS NULL OR o.sensor = c.tag)
      WHERE CAST(o.ts AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-14'),
k AS (SELECT *, rank() OVER (PARTITION BY node, sensor, day ORDER BY ts) AS rk FROM r),
up AS (SELECT node, sensor, day, bool_or(x IS NOT NULL AND x <> 0) AS ok FROM k WHERE rk <= 3 GROUP BY ALL),
g AS (SELECT node, sensor, CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-06-14',
        INTERVAL 1 DAY)) AS DATE) AS day FROM ({_GRID_SQL}) WHERE configured),
j AS (SELECT g.node, g.sensor, g.day, CAST(CASE WHEN coalesce(up.ok, false) THEN 1 ELSE 0 END AS INTEGER) AS up
      FROM g LEFT JOIN up ON g.node = up.node AND g.sensor = up.sensor AND g.day = up.day)
SELECT node, sensor, day, up, 14 AS days_total, sum(up) OVER (PARTITION BY node, sensor) AS days_up FROM j
"""

SENSOR_AGREEMENT_SQL = f"""
WITH r AS (SELECT node, ts, CAST(ts AS DATE) AS day,
             CASE WHEN name = 'wxt.env.temp' THEN 'a' WHEN name = 'env.temperature' AND sensor = 'bme680'
                  THEN 'b' END AS src, {_PARSED_SQL} AS x
           FROM observations WHERE name IN ('wxt.env.temp', 'env.temperature')),
v AS (SELECT * FROM r WHERE src IS NOT NULL AND x IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY node, day, src ORDER BY ts) AS rk FROM v),
m AS (SELECT node, day, avg(x) FILTER (WHERE src = 'a') AS a_mean, avg(x) FILTER (WHERE src = 'b') AS b_mean
      FROM k WHERE rk <= 20 GROUP BY node, day)
SELECT node, day, a_mean, b_mean, a_mean - b_mean AS diff, abs(a_mean - b_mean) > 5 AS disagree FROM m
"""

NETWORK_HEALTH_REPORT_SQL = f"""
WITH h AS ({HOST_LIVENESS_SQL}), n AS ({NETWORK_STATUS_SQL}),
place(item, rank) AS (VALUES {", ".join(f"('{x}', {i})" for i, x in enumerate([*ROLE_ORDER, *[c[0] for c in CANARIES]]))}),
r AS (SELECT vsn, 'host' AS kind, role AS item, serial_no, age_min, from_cache,
        CASE code WHEN 0 THEN 'inactive' WHEN 1 THEN 'down' WHEN 2 THEN 'lagging' ELSE 'fresh' END AS state FROM h
      UNION ALL SELECT node, 'sensor', sensor, NULL, NULL, NULL,
        CASE status WHEN -1 THEN 'not_configured' WHEN 0 THEN 'silent' ELSE 'reporting' END FROM n)
SELECT r.vsn, s.site, CAST(row_number() OVER (PARTITION BY r.vsn ORDER BY r.kind, place.rank NULLS LAST, r.item NULLS LAST,
    r.serial_no, r.state, r.age_min NULLS FIRST, r.from_cache NULLS FIRST) AS INTEGER) AS position,
  r.kind, r.item, r.serial_no, r.state, r.age_min, r.from_cache, r.state IN ('down', 'lagging', 'silent') AS attention
FROM r LEFT JOIN place ON place.item = r.item AND (r.kind = 'sensor') = (place.rank >= {len(ROLE_ORDER)}) LEFT JOIN sites s ON s.node = r.vsn
"""
