"""Exact quantiles against numpy, and their plan. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorlake.operators.stats import exact_quantiles, value_range

PROBS = {"low": 0.0001, "quarter": 0.25, "median": 0.5, "high": 0.98, "top": 1.0}


def test_equals_numpy(spark):
    draw = random.Random(3)
    groups = {
        "wide": [draw.choice([-1, 1]) * 10 ** draw.uniform(-9, 12) for _ in range(800)],
        "narrow": [1013 + draw.gauss(0, 0.01) for _ in range(700)],
        "ties": [draw.choice([-2.0, 0.0, 0.0, 5.0]) for _ in range(301)], "one": [7.5], None: [-3.0, 4.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("no value", None)]
    draw.shuffle(rows)
    found = {r["k"]: r for r in exact_quantiles(
        spark.createDataFrame(rows, "k string, v double"), ["k"], "v", PROBS, with_range=True).collect()}
    assert set(found) == set(groups)
    for k, values in groups.items():
        assert (found[k]["n"], found[k]["min"], found[k]["max"]) == (len(values), min(values), max(values))
        for name, p in PROBS.items():
            assert found[k][name] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-15), (k, name)


def test_ranges_keep_the_order_of_values(spark):
    draw = random.Random(4)
    values = [draw.choice([-1, 1]) * 10 ** draw.uniform(-12, 300) for _ in range(3000)]
    values += [v for k in range(-5, 6) for v in np.nextafter(10.0 ** k, [0, np.inf]).tolist()] + [0.0, float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranges = [r[1] for r in sorted(df.select("v", value_range(df.v)).collect())]
    assert ranges == sorted(ranges)


def test_no_ordered_window_over_the_values_of_a_group(spark):
    df = spark.range(100).selectExpr("id % 3 k", "double(id) v")
    plan = exact_quantiles(df, ["k"], "v", {"median": 0.5})._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "__x" in line.split("windowspec")[-1]]
    assert windows and all("__range" in line for line in windows)
