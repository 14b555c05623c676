"""Flattening of the site registry into device, deployment and violation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_sites(sites: DataFrame) -> DataFrame:
    """One row per registered device, per deployment entry and per registry
    violation (a site claiming sap flow or a soil logger without any such
    device)."""
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    dev = sites.select("node", "site", F.explode("devices").alias("d")).select(
        "node", "site", F.lit("device").alias("kind"), F.col("d.instrument").alias("instrument"),
        F.col("d.serial").alias("serial"), F.col("d.label").alias("label"),
        null_d.alias("start_date"), null_d.alias("end_date"))
    dep = sites.select("node", "site", F.explode("deployments").alias("d")).select(
        "node", "site", F.lit("deployment").alias("kind"), F.col("d.instrument").alias("instrument"),
        null_s.alias("serial"), null_s.alias("label"),
        F.col("d.start_date").alias("start_date"), F.col("d.end_date").alias("end_date"))

    def lacks(inst: str):
        return ~F.exists(F.coalesce("devices", F.array()), lambda d: d["instrument"] == inst)

    bad = sites.select("node", "site", F.explode(F.array_compact(F.array(
        F.when(F.col("has_sapflow") & lacks("sapflow"), F.lit("sapflow")),
        F.when(F.col("has_mfr") & lacks("mfr"), F.lit("mfr"))))).alias("instrument")).select(
        "node", "site", F.lit("invalid").alias("kind"), "instrument", null_s.alias("serial"),
        F.lit("no device map").alias("label"), null_d.alias("start_date"), null_d.alias("end_date"))
    return dev.unionByName(dep).unionByName(bad)


# Reference SQL (DuckDB dialect).
REGISTER_SITES_SQL = """
SELECT node, site, 'device' AS kind, d.instrument AS instrument, d.serial AS serial, d.label AS label,
  CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date
FROM (SELECT node, site, unnest(devices) AS d FROM sites)
UNION ALL
SELECT node, site, 'deployment', d.instrument, NULL, NULL, d.start_date, d.end_date
FROM (SELECT node, site, unnest(deployments) AS d FROM sites)
UNION ALL
SELECT node, site, 'invalid', 'sapflow', NULL, 'no device map', NULL, NULL FROM sites
WHERE has_sapflow AND NOT list_contains(list_transform(coalesce(devices, []), lambda d: d.instrument), 'sapflow')
UNION ALL
SELECT node, site, 'invalid', 'mfr', NULL, 'no device map', NULL, NULL FROM sites
WHERE has_mfr AND NOT list_contains(list_transform(coalesce(devices, []), lambda d: d.instrument), 'mfr')
"""
