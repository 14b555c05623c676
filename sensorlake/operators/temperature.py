"""Temperature across the network: stations that contradict their neighbours, and hourly maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.physics import haversine_km
from sensorlake.functions.timebins import floor_bin
from sensorlake.operators.binning import _PARSED, binned_samples, readings
from sensorlake.session import shared_dir

TEMPERATURE = "wxt.env.temp"
EARTH_KM = 6_371.0
#: Neighbours are searched within these distances, among so many of the nearest sites, one after
#: the other; what is left then meets all stations of its hour.
SEARCHES = ((10.0, 8), (10.0, 32), (80.0, 128), (640.0, 512), (5_120.0, 512))


def _cell(lat: str, lon: str, km: float) -> list[Column]:
    """Cube of edge ``km`` that holds a place, in coordinates from the centre of the earth.

    A straight line is never longer than the way along the surface, so places within ``km``
    lie in adjacent cubes, also at the poles and across the date line."""
    p, q = F.radians(lat), F.radians(lon)
    return [F.floor(x * EARTH_KM / km) for x in (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))]


def site_pairs(sites: DataFrame, km: float, most: int | None = None) -> DataFrame:
    """Pairs of different sites (``node``, ``other``) at most ``km`` apart, with their distance.

    With ``most``, a node in a dense part of the network looks less far, and at few of the sites
    that share a place, but always at so many of its nearest (by distance, then node id)."""
    reaches = [km] if most is None else [km / 2 ** i for i in range(6, -1, -1)]
    cubes = F.explode(F.array(*[F.struct(F.lit(r).alias("reach"), *[c.alias(a) for c, a in zip(_cell("lat", "lon", r), "xyz")],
                                         *[c.alias(a) for c, a in zip(_cell("lat", "lon", r / 2), "uvw")]) for r in reaches]))
    placed = sites.select("node", "lat", "lon", cubes.alias("cube")).select("node", "lat", "lon", "cube.*")
    own, others = placed, placed
    if most is not None:
        # All sites in one's own cube of half the edge are within reach.
        crowd = F.count("*").over(Window.partitionBy("reach", "u", "v", "w"))
        own = (placed.withColumn("crowd", crowd).where((F.col("crowd") > most) | (F.col("reach") == km))
               .withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy("reach"))).where(F.col("rank") == 1))
        same_place = F.row_number().over(Window.partitionBy("reach", "lat", "lon").orderBy("node"))
        others = placed.withColumn("rank", same_place).where(F.col("rank") <= most + 1)
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    own = own.select("node", "lat", "lon", "reach", *"xyz")
    for axis in "xyz":
        own = own.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    others = others.select(F.col("node").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "reach", *"xyz")
    return (own.join(others, ["reach", *"xyz"]).where(F.col("node") != F.col("other"))
            .withColumn("km", haversine_km("lat", "lon", "lat2", "lon2", EARTH_KM)).where(F.col("km") <= F.col("reach"))
            .select("node", "other", "km"))


def nearby_sites(sites: DataFrame, km: float, most: int | None = None) -> DataFrame:
    """Pairs of different sites at most ``km`` apart; with ``most``, only so many of the nearest
    to each node, where equal distances go by node id."""
    pairs = site_pairs(sites, km, most)
    if most is None:
        return pairs
    rank = F.row_number().over(Window.partitionBy("node").orderBy("km", "other"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def neighbour_check(obs: DataFrame, sites: DataFrame, k: int = 5, limit_c: float = 5.0) -> DataFrame:
    """Hourly temperature of each registered node against the median of its ``k`` nearest
    neighbours with a temperature in the same hour; ``suspect`` beyond ``limit_c`` degrees.

    The search widens only for hours that still lack neighbours, and looks at a bounded number
    of the nearest sites, so a dense network never pairs all its stations. Equal distances go by node id. With fewer than ``k`` other
    stations all of them count; without any, the comparison is null."""
    shared_dir(obs.sparkSession)
    temps = (binned_samples(readings(obs, [TEMPERATURE]).join(sites.select("node"), "node", "left_semi"), 3_600)
             .groupBy("node", F.col("bin_ts").alias("hour")).agg(F.avg("x").alias("temp_c")).where(F.col("temp_c").isNotNull())
             .checkpoint())
    stations = temps.groupBy("hour").agg(F.count("*").alias("stations"))
    todo = temps.join(stations, "hour").select("node", "hour", "temp_c", F.least(F.lit(k), F.col("stations") - 1).alias("wanted"))
    others = temps.select(F.col("node").alias("other"), "hour", F.col("temp_c").alias("c"))
    places = sites.join(temps.select("node").distinct(), "node", "left_semi").select("node", "lat", "lon")
    nearest = Window.partitionBy("node", "hour").orderBy("km", "other")

    def compared(near: DataFrame) -> DataFrame:
        found = (near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
                 .groupBy("node", "hour").agg(F.count("*").cast("int").alias("neighbours"), F.max("km").alias("farthest_km"),
                                              F.median("c").alias("neighbour_c")))
        return todo.join(found, ["node", "hour"], "left").fillna(0, ["neighbours"])

    done = None
    for km, most in SEARCHES:
        tried = compared(todo.select("node", "hour").join(nearby_sites(places, km, most), "node").join(others, ["other", "hour"])).checkpoint()
        complete = tried.where(F.col("neighbours") >= F.col("wanted"))
        done = complete if done is None else done.unionByName(complete)
        todo = tried.where(F.col("neighbours") < F.col("wanted")).select("node", "hour", "temp_c", "wanted")
        if todo.isEmpty():
            break
    else:
        there = places.select(F.col("node").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
        pairs = (todo.select("node", "hour").join(places, "node").join(others.join(there, "other"), "hour")
                 .where(F.col("node") != F.col("other")))
        done = done.unionByName(compared(pairs.withColumn("km", haversine_km("lat", "lon", "lat2", "lon2", EARTH_KM))))
    diff = F.col("temp_c") - F.col("neighbour_c")
    return done.select("node", "hour", "temp_c", "neighbours", "farthest_km", "neighbour_c", diff.alias("diff_c"),
                       (F.abs(diff) > limit_c).alias("suspect"))


#: Corner, cell size in degrees and cells a side of the city's map.
SOUTH, WEST, CELL_DEG, CELLS = 41.6, -88.0, 0.05, 10


def temperature_map(checked: DataFrame, sites: DataFrame, least_km: float = 0.1) -> DataFrame:
    """Hourly temperature on a regular grid, from all stations that don't contradict their neighbours.

    ``checked`` is the result of :func:`neighbour_check`. Each cell is the mean of all stations
    of the hour, weighted by the inverse square of their distance, at least ``least_km``. Distances
    are computed once per site, not per hour."""
    def cell(i: Column) -> Column:
        row, col = F.floor(i / CELLS).cast("int"), (i % CELLS).cast("int")
        lat, lon = F.lit(SOUTH) + (row + 0.5) * CELL_DEG, F.lit(WEST) + (col + 0.5) * CELL_DEG
        return F.struct(row.alias("row"), col.alias("col"), lat.alias("lat"), lon.alias("lon"),
                        haversine_km("lat", "lon", lat, lon, EARTH_KM).alias("km"))

    grid = sites.select("node", F.transform(F.sequence(F.lit(0), F.lit(CELLS * CELLS - 1)), cell).alias("cells"))
    weight = 1 / F.pow(F.greatest("km", F.lit(least_km)), 2)
    cells = (checked.where(~F.coalesce("suspect", F.lit(False))).select("node", "hour", "temp_c").join(grid, "node")
             .select("hour", "temp_c", F.inline("cells"))
             .groupBy("hour", "row", "col", "lat", "lon")
             .agg((F.sum(F.col("temp_c") * weight) / F.sum(weight)).alias("mean"), F.min("temp_c").alias("low"), F.max("temp_c").alias("high"),
                  F.count("*").alias("stations"), F.min("km").alias("nearest_km")))
    # Rounding must not carry a mean past the stations it is made of.
    return cells.select("hour", "row", "col", "lat", "lon", F.greatest("low", F.least("high", "mean")).alias("temp_c"), "stations", "nearest_km")


_KM = "2 * 6371.0 * asin(least(1.0, sqrt(sin(radians({2} - {0}) / 2) ** 2 + cos(radians({0})) * cos(radians({2})) * sin(radians({3} - {1}) / 2) ** 2)))"

NEIGHBOUR_CHECK_SQL = f"""
WITH s AS (SELECT node, ts, avg({_PARSED}) AS x FROM network_readings WHERE name = 'wxt.env.temp' GROUP BY ALL),
t AS (SELECT s.node, lat, lon, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, avg(x) AS temp_c
      FROM s JOIN sites ON sites.node = s.node GROUP BY ALL HAVING avg(x) IS NOT NULL),
p AS (SELECT a.node, a.hour, b.temp_c AS c, {_KM.format("a.lat", "a.lon", "b.lat", "b.lon")} AS km,
        row_number() OVER (PARTITION BY a.node, a.hour ORDER BY km, b.node) AS rank
      FROM t a JOIN t b ON a.hour = b.hour AND a.node <> b.node),
n AS (SELECT node, hour, count(*) AS neighbours, max(km) AS farthest_km, median(c) AS neighbour_c FROM p WHERE rank <= 5 GROUP BY ALL)
SELECT t.node, t.hour, temp_c, CAST(coalesce(neighbours, 0) AS INTEGER) AS neighbours, farthest_km, neighbour_c,
  temp_c - neighbour_c AS diff_c, abs(temp_c - neighbour_c) > 5 AS suspect
FROM t LEFT JOIN n ON n.node = t.node AND n.hour = t.hour
"""

TEMPERATURE_MAP_SQL = f"""
WITH c AS ({NEIGHBOUR_CHECK_SQL}),
g AS (SELECT CAST(r.i AS INTEGER) AS row, CAST(k.i AS INTEGER) AS col, 41.6 + (r.i + 0.5) * 0.05 AS lat, -88.0 + (k.i + 0.5) * 0.05 AS lon
      FROM range(10) r(i), range(10) k(i)),
d AS (SELECT hour, row, col, CAST(g.lat AS DOUBLE) AS lat, CAST(g.lon AS DOUBLE) AS lon, temp_c, {_KM.format("s.lat", "s.lon", "g.lat", "g.lon")} AS km
      FROM c JOIN sites s ON s.node = c.node, g WHERE suspect IS DISTINCT FROM true)
SELECT hour, row, col, lat, lon, sum(temp_c / greatest(km, 0.1) ** 2) / sum(1 / greatest(km, 0.1) ** 2) AS temp_c,
  count(*) AS stations, min(km) AS nearest_km
FROM d GROUP BY ALL
"""
