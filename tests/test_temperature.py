"""Neighbour checks and maps of the temperature. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sensorlake.operators.temperature import nearby_sites, neighbour_check, site_pairs, temperature_map

NOON = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
PLACES = {"A": (41.80, -87.70), "B": (41.81, -87.70), "C": (41.79, -87.70), "D": (41.80, -87.60), "E": (41.90, -87.70),
          "F": (41.95, -87.70), "FAR": (-33.9, 151.2)}


def network(spark, temps, places=PLACES):
    """temps: {(node, hours after noon): value text}."""
    rows = [(node, NOON + dt.timedelta(hours=h, minutes=5), "wxt.env.temp", text, "made-up") for (node, h), text in temps.items()]
    return (spark.createDataFrame(rows, "node string, ts timestamp, name string, value string, sensor string"),
            spark.createDataFrame([(n, *p) for n, p in places.items()], "node string, lat double, lon double"))


def test_median_of_the_five_nearest(spark):
    temps = {(n, 0): str(t) for n, t in zip(PLACES, (30, 20, 21, 22, 23, 24, 90))}
    found = {r["node"]: r for r in neighbour_check(*network(spark, temps)).collect()}
    a = found["A"]
    assert (a["neighbours"], a["neighbour_c"], a["diff_c"], a["suspect"]) == (5, 22.0, 8.0, True)
    assert a["farthest_km"] == pytest.approx(6371.0 * 0.15 * 3.141592653589793 / 180)
    # The distant station has neighbours too, on the other side of the globe.
    assert found["FAR"]["neighbours"] == 5 and found["FAR"]["farthest_km"] > 14_000


def test_few_neighbours_missing_readings_and_unknown_nodes(spark):
    temps = {("A", 0): "20", ("B", 0): "-9999.9", ("UNKNOWN", 0): "20", ("A", 1): "20", ("B", 1): "22", ("FAR", 1): "30"}
    found = {(r["node"], (r["hour"].hour - NOON.hour) % 24): r for r in neighbour_check(*network(spark, temps)).collect()}
    hours = sorted({h for _, h in found})
    assert sorted(n for n, h in found if h == hours[0]) == ["A"]
    alone = found["A", hours[0]]
    assert alone["neighbours"] == 0 and alone["farthest_km"] is alone["neighbour_c"] is alone["diff_c"] is alone["suspect"] is None
    assert found["A", hours[1]]["neighbours"] == 2 and found["A", hours[1]]["neighbour_c"] == 26.0


def test_equal_distances_go_by_node(spark):
    places = {f"N{i}": (41.8, -87.7) for i in range(8)}
    temps = {(n, 0): str(i) for i, n in enumerate(places)}
    found = {r["node"]: r["neighbour_c"] for r in neighbour_check(*network(spark, temps, places)).collect()}
    assert found["N7"] == 2.0 and found["N0"] == 3.0


def test_sites_meet_across_date_line_and_pole(spark):
    places = {"W": (0.0, 179.99), "E": (0.0, -179.99), "P": (89.99, 0.0), "Q": (89.99, 180.0)}
    _, sites = network(spark, {("W", 0): "1"}, places)
    assert sorted((r["node"], r["other"]) for r in nearby_sites(sites, 10.0).collect()) == [("E", "W"), ("P", "Q"), ("Q", "P"), ("W", "E")]


def test_map_of_equal_stations_is_flat_and_leaves_out_suspects(spark):
    temps = {(n, 0): "20.1" for n in PLACES} | {("A", 0): "35"}
    readings, sites = network(spark, temps)
    cells = temperature_map(neighbour_check(readings, sites), sites).collect()
    assert len({(r["row"], r["col"]) for r in cells}) == len(cells) == 100
    assert {(r["temp_c"], r["stations"]) for r in cells} == {(20.1, 6)}
    assert temperature_map(neighbour_check(readings.limit(0), sites), sites).count() == 0


def test_search_goes_past_silent_stations_and_looks_at_few_sites(spark):
    # 700 stations at one place, of which hour 1 has the last three only, and a remote one.
    places = {f"N{i:03}": (41.8, -87.7) for i in range(700)} | {"FAR": (-33.9, 151.2)}
    temps = {(n, 0): "20" for n in places} | {(n, 1): t for n, t in (("N697", "1"), ("N698", "2"), ("N699", "4"), ("FAR", "9"))}
    readings, sites = network(spark, temps, places)
    assert nearby_sites(sites, 10.0, 32).groupBy("node").count().select("count").distinct().collect() == [(32,)]
    found = {(r["node"], r["temp_c"]): (r["neighbours"], r["neighbour_c"]) for r in neighbour_check(readings, sites).collect()}
    assert len(found) == 705 and found["N699", 4.0] == (3, 2.0) and found["FAR", 9.0] == (3, 2.0) and found["FAR", 20.0] == (5, 20.0)


def test_dense_sites_look_at_few_others_and_find_the_nearest(spark):
    # 400 stations within a few kilometres, 40 at one place and one far out.
    draw = random.Random(5)
    places = {f"N{i:03}": (41.8 + draw.uniform(0, 0.03), -87.7 + draw.uniform(0, 0.03)) for i in range(400)}
    places |= {f"S{i:02}": (41.81, -87.69) for i in range(40)} | {"OUT": (41.86, -87.7)}
    _, sites = network(spark, {("OUT", 0): "1"}, places)
    near = {(r["node"], r["other"]) for r in nearby_sites(sites, 10.0, 3).collect()}
    pairs = {}
    for r in site_pairs(sites, 10.0).collect():
        pairs.setdefault(r["node"], []).append((r["km"], r["other"]))
    assert near == {(node, other) for node, found in pairs.items() for _, other in sorted(found)[:3]}
    assert site_pairs(sites, 10.0, 3).count() < sum(map(len, pairs.values())) / 5
