"""Jobs that write tables: the survey CSV and the published-product archive."""

from __future__ import annotations

import glob
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from sensorlake.operators import published, surveys
from sensorlake.sources.tables import read_table


def test_survey_csv_has_header_and_global_order(spark, sf001):
    table = surveys.survey_table(read_table(spark, sf001, "sheet_rows"))
    out = os.path.join(tempfile.mkdtemp(prefix="survey-"), "csv")
    surveys.export_survey(table, out)
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    frames = [pd.read_csv(p, dtype=str, keep_default_na=False) for p in parts]
    assert all(list(f.columns) == surveys.EXPORT_COLUMNS for f in frames)
    rows = pd.concat(frames, ignore_index=True)
    assert len(rows) == table.count()
    keys = list(zip(rows["site"], rows["subsite"], rows["date"]))
    ordered = table.orderBy("site", "subsite", "date").select("site", "subsite", "date").collect()
    assert keys == [(r[0] or "", r[1] or "", "" if r[2] is None else r[2].isoformat()) for r in ordered]


def test_published_archive_is_written_and_checked(spark, sf001):
    pw = read_table(spark, sf001, "published_weather")
    attrs = read_table(spark, sf001, "variable_attrs")
    out = tempfile.mkdtemp(prefix="published-")
    summary = published.write_published_archive(spark, pw, attrs, out)
    data = spark.read.parquet(f"{out}/data")
    per = {r["dataset"]: r["c"] for r in data.groupBy("dataset").agg(F.count("*").alias("c")).collect()}
    assert per == {r["dataset"]: r["rows"] for r in summary.collect()}
    prov = spark.read.parquet(f"{out}/provenance")
    assert prov.count() == summary.count()
    assert set(spark.read.parquet(f"{out}/attributes").columns) >= {"variable", "units", "dataset"}
