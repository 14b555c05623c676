"""Hand-held soil-probe surveys: workbook cells to plot readings, sheet
provenance, replicate statistics, land-use comparisons and a pooled cubic
probe calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import to_number

DIRECTIONS = ["n", "s", "e", "w"]


def _cell(j: int) -> Column:
    """Cell j (0-based) as text; missing and null cells are empty."""
    return F.coalesce(F.try_element_at("cells", F.lit(j + 1)), F.lit(""))


def sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    """One row per (workbook, sheet, row_no); repeated copies collapse."""
    return sheet_rows.dropDuplicates(["workbook", "sheet", "row_no"])


def _reading(j: int) -> Column:
    """Cell ``j`` as a number; null where it is none, ``nan`` included."""
    value = to_number(_cell(j))
    return F.when(~F.isnan(value), value)



def extract_survey_blocks(sheet_rows: DataFrame) -> DataFrame:
    """Water-content (block 1) and period (block 2) readings per plot.

    Per sheet, a running count of N/S/E/W header rows numbers the blocks and
    a running maximum of stop rows (blank, 'nan' or 'control' labels) ends
    them; both are ordered windows over one sheet's rows."""
    rows = sheet_cells(sheet_rows)
    hdr = F.lit(True)
    for j, d in enumerate(DIRECTIONS, start=1):
        hdr = hdr & (F.upper(F.trim(_cell(j))) == d.upper())
    label = F.trim(_cell(0))
    stop = ~hdr & ((label == "") | (F.lower(label) == "nan") | F.lower(label).contains("control"))
    w = Window.partitionBy("workbook", "sheet").orderBy("row_no")
    r = rows.select("workbook", "sheet", "row_no", label.alias("subsite"),
                    *[_reading(j).alias(f"r_{d}")
                      for j, d in enumerate(DIRECTIONS, start=1)],
                    hdr.alias("is_header"), stop.alias("is_stop"))
    r = r.withColumn("block", F.sum(F.col("is_header").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    wb = Window.partitionBy("workbook", "sheet", "block").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, 0)
    r = r.withColumn("stopped", F.max(F.col("is_stop").cast("int")).over(wb))
    plots = r.where((F.col("block").isin(1, 2)) & ~F.col("is_header") & (F.col("stopped") == 0))
    first = Window.partitionBy("workbook", "sheet", "block", "subsite").orderBy("row_no")
    plots = plots.withColumn("__k", F.row_number().over(first))
    b1 = plots.where(F.col("block") == 1).select(
        "workbook", "sheet", "subsite", "row_no", *[F.col(f"r_{d}").alias(f"vwc_{d}") for d in DIRECTIONS])
    b2 = plots.where((F.col("block") == 2) & (F.col("__k") == 1)).select(
        "workbook", "sheet", "subsite", *[F.col(f"r_{d}").alias(f"period_{d}") for d in DIRECTIONS])
    return b1.join(b2, ["workbook", "sheet", "subsite"], "left").select(
        "workbook", "sheet", "subsite", *[f"vwc_{d}" for d in DIRECTIONS],
        *[f"period_{d}" for d in DIRECTIONS])


def survey_provenance(sheet_rows: DataFrame) -> DataFrame:
    """Date and site from the sheet name, site name from row 1, and the probe
    serial from the first 'serial' cell in rows 0 to 3."""
    rows = sheet_cells(sheet_rows)
    pos = F.array_position(F.transform(F.coalesce("cells", F.array()),
                                       lambda c: F.coalesce(F.lower(c).contains("serial"), F.lit(False))),
                           F.lit(True))
    right = F.filter(F.transform(F.slice("cells", (pos + 1).cast("int"), F.greatest(F.size("cells"), F.lit(0))),
                                 lambda c: F.trim(c)),
                     lambda c: c.isNotNull() & (c != ""))
    found = F.when(pos > 0, F.try_element_at(right, F.lit(1)))
    per_row = rows.where(F.col("row_no").between(0, 3)).select(
        "workbook", "sheet", "row_no", found.alias("serial_text"))
    serial = (per_row.where(F.col("serial_text").isNotNull()).groupBy("workbook", "sheet")
              .agg(F.min_by("serial_text", "row_no").alias("serial_raw")))
    site_name = (rows.where(F.col("row_no") == 1)
                 .select("workbook", "sheet", F.trim(_cell(0)).alias("site_name")))
    sheets = rows.select("workbook", "sheet").distinct()
    name = F.trim("sheet")
    m = name.rlike(r"^\d{7,8}\s+\S")
    digits = F.regexp_extract(name, r"^(\d{7,8})\s+", 1)
    site = F.trim(F.regexp_replace(name, r"^\d{7,8}\s+", ""))
    date = F.try_to_date(F.lpad(digits, 8, "0"), "MMddyyyy")
    raw = F.coalesce("serial_raw", F.lit(""))
    num = F.regexp_extract(raw, r"(\d{3,})", 1)
    return (sheets.join(site_name, ["workbook", "sheet"], "left")
            .join(serial, ["workbook", "sheet"], "left")
            .select("workbook", "sheet", F.when(m, date).alias("date"), F.when(m, site).alias("site"),
                    "site_name", raw.alias("serial_raw"),
                    F.when(num != "", num.try_cast("long")).alias("serial"),
                    (raw == "").alias("serial_missing"),
                    ((raw != "") & ~raw.rlike(r"^\d{3,}$")).alias("serial_ambiguous")))


def _replicate(cols: list[str]) -> dict[str, Column]:
    arr = F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())
    n = F.size(arr)
    mean = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n
    ss = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return {"mean": F.when(n > 0, mean), "sd": F.when(n >= 2, F.sqrt(ss / (n - 1))), "n": n.cast("int")}


def replicate_stats(blocks: DataFrame) -> DataFrame:
    v = _replicate([f"vwc_{d}" for d in DIRECTIONS])
    p = _replicate([f"period_{d}" for d in DIRECTIONS])
    return blocks.select("workbook", "sheet", "subsite", v["mean"].alias("mean_vwc"),
                         v["sd"].alias("sd_vwc"), v["n"].alias("n_vwc"),
                         p["mean"].alias("mean_period"), p["sd"].alias("sd_period"),
                         p["n"].alias("n_period"))


EXPORT_COLUMNS = [
    "date", "site", "subsite", "vwc_n", "vwc_s", "vwc_e", "vwc_w", "mean_vwc", "sd_vwc", "n_vwc",
    "period_n", "period_s", "period_e", "period_w", "mean_period", "sd_period", "n_period",
    "site_name", "serial_raw", "serial", "serial_missing", "serial_ambiguous", "workbook", "sheet"]


def survey_table(sheet_rows: DataFrame) -> DataFrame:
    blocks = extract_survey_blocks(sheet_rows)
    return (blocks.join(replicate_stats(blocks), ["workbook", "sheet", "subsite"])
            .join(survey_provenance(sheet_rows), ["workbook", "sheet"], "left")
            .select(*EXPORT_COLUMNS))


def export_survey(table: DataFrame, path: str) -> None:
    """Write the survey as CSV with a header, globally ordered by site,
    sub-site and date (ordered part files)."""
    table.orderBy("site", "subsite", "date").write.mode("overwrite").option("header", True).csv(path)


def serial_audit(prov: DataFrame) -> DataFrame:
    v = prov.where(F.col("site").isNotNull() & F.col("date").isNotNull())
    visits = v.groupBy("site", "date").agg(
        F.min_by(F.col("serial"), F.when(F.col("serial").isNotNull(), F.struct("workbook", "sheet")))
        .alias("serial"),
        F.bool_or(F.col("serial_missing") | F.col("serial_ambiguous")).alias("flagged"))
    w = Window.partitionBy("site")
    return visits.select(
        "site", "date", "serial", "flagged",
        F.array_sort(F.collect_set("serial").over(w)).alias("serials"),
        F.sum(F.col("serial").isNull().cast("long")).over(w).alias("missing_visits"))


PLOT_CLASSES = [("turf", "turf"), ("prairie", "prairie"), ("lawn", "lawn_alt")]


def land_use(subsite: str | Column = "subsite") -> Column:
    s = F.lower(F.col(subsite) if isinstance(subsite, str) else subsite)
    expr = F.lit(None).cast("string")
    for token, cls in reversed(PLOT_CLASSES):
        expr = F.when(s.contains(token), F.lit(cls)).otherwise(expr)
    return expr


def plot_heterogeneity(rep: DataFrame) -> DataFrame:
    r = (rep.withColumn("land_use", land_use()).where(F.col("land_use").isNotNull()
                                                     & (F.col("n_vwc") == 4))
         .withColumn("cv", F.when(F.col("mean_vwc") > 0, F.col("sd_vwc") / F.col("mean_vwc"))))
    q = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    g = r.groupBy("land_use").agg(F.count("*").alias("plots"), F.percentile("sd_vwc", q).alias("__s"),
                                  F.percentile("cv", q).alias("__c"))
    return g.select("land_use", "plots", F.col("__s")[1].alias("median_sd"), F.col("__s")[0].alias("q25_sd"),
                    F.col("__s")[2].alias("q75_sd"), F.col("__c")[1].alias("median_cv"),
                    F.col("__c")[0].alias("q25_cv"), F.col("__c")[2].alias("q75_cv"))


def _summary(df: DataFrame, keys: list, value: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                 F.stddev_samp(value).alias("sd"), F.median(value).alias("median"))


def baseline_anomaly(table: DataFrame, baseline: str = "turf") -> DataFrame:
    t = table.where(F.col("site").isNotNull() & F.col("date").isNotNull()).withColumn("land_use", land_use())
    base = (t.where(F.col("land_use") == baseline).groupBy("site", "date")
            .agg(F.avg("mean_vwc").alias("baseline")))
    a = (t.where(F.col("land_use").isin("prairie", "lawn_alt") & F.col("mean_vwc").isNotNull())
         .join(base, ["site", "date"]).where(F.col("baseline").isNotNull())
         .withColumn("anomaly", F.col("mean_vwc") - F.col("baseline")))
    by_class = _summary(a, ["land_use"], "anomaly").withColumn("site", F.lit(None).cast("string"))
    by_site = _summary(a, ["site", "land_use"], "anomaly")
    return by_class.unionByName(by_site).select("site", "land_use", "n", "mean", "sd", "median")


def calibration_pairs(blocks: DataFrame, prov: DataFrame) -> DataFrame:
    b = blocks.join(prov.select("workbook", "sheet", "site"), ["workbook", "sheet"], "left")
    pairs = b.select("workbook", "sheet", "site", "subsite", F.inline(F.array(*[
        F.struct(F.lit(d.upper()).alias("direction"), F.col(f"period_{d}").alias("period"),
                 F.col(f"vwc_{d}").alias("vwc")) for d in DIRECTIONS])))
    return pairs.where(F.col("period").isNotNull() & F.col("vwc").isNotNull())


def fit_cubic(pairs: DataFrame, x: str = "period", y: str = "vwc", degree: int = 3) -> DataFrame:
    """Pooled least-squares polynomial with fitted values, residuals and R².

    x is centred and scaled first (raw cubic normal equations are badly
    conditioned); Spark aggregates the power sums in one pass, the small
    (degree+1)-square system is solved on the driver, and the coefficients
    return as literals, so no data leaves the executors."""
    stats = pairs.agg(F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd"), F.count("*").alias("n")).first()
    if not stats or not stats["n"]:
        return pairs.select("*", *[F.lit(None).cast("double").alias(c) for c in ("fitted", "residual", "r2")])
    mu, sd = float(stats["mu"]), float(stats["sd"] or 1.0) or 1.0
    z = (F.col(x) - F.lit(mu)) / F.lit(sd)
    sums = pairs.select(z.alias("z"), F.col(y).alias("y")).agg(
        *[F.sum(F.pow("z", k)).alias(f"s{k}") for k in range(2 * degree + 1)],
        *[F.sum(F.pow("z", k) * F.col("y")).alias(f"t{k}") for k in range(degree + 1)],
        F.avg("y").alias("ybar")).first()
    a = np.array([[sums[f"s{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
    b = np.array([sums[f"t{i}"] for i in range(degree + 1)], dtype=float)
    coef = np.linalg.lstsq(a, b, rcond=None)[0]
    fitted = F.lit(0.0)
    for k in range(degree, -1, -1):
        fitted = fitted * z + F.lit(float(coef[k]))
    out = pairs.withColumn("fitted", fitted).withColumn("residual", F.col(y) - F.col("fitted"))
    fit = out.agg(F.sum(F.pow("residual", 2)).alias("ssr"),
                  F.sum(F.pow(F.col(y) - F.lit(float(sums["ybar"])), 2)).alias("sst")).first()
    r2 = None if not fit["sst"] else 1.0 - fit["ssr"] / fit["sst"]
    return out.withColumn("r2", F.lit(r2).cast("double"))


def fit_probe_calibration(blocks: DataFrame, prov: DataFrame) -> DataFrame:
    return fit_cubic(calibration_pairs(blocks, prov)).select(
        "workbook", "sheet", "site", "subsite", "direction", "period", "vwc", "fitted", "residual", "r2")


def calibration_residual_summary(fitted: DataFrame) -> DataFrame:
    q = F.percentile("residual", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (fitted.where(F.col("site").isNotNull()).groupBy("site")
            .agg(F.count("residual").alias("n"), F.avg("residual").alias("mean"),
                 F.stddev_samp("residual").alias("sd"), q.alias("__q"))
            .select("site", "n", "mean", "sd", F.col("__q")[1].alias("median"),
                    F.col("__q")[0].alias("q25"), F.col("__q")[2].alias("q75")))


def center_survey_series(table: DataFrame) -> DataFrame:
    t = table.where(F.col("site").isNotNull() & F.col("date").isNotNull() & F.col("mean_vwc").isNotNull())
    w = Window.partitionBy("site", "subsite")
    return t.select("site", "subsite", "date", "workbook", "sheet", "mean_vwc",
                    (F.col("mean_vwc") - F.avg("mean_vwc").over(w)).alias("centered"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _cell_sql(j: int) -> str:
    return f"trim(coalesce(cells[{j + 1}], ''))"


_HDR = " AND ".join(f"upper({_cell_sql(j)}) = '{d.upper()}'" for j, d in enumerate(DIRECTIONS, start=1))
_SHEET_CTE = rf"""
rws AS (SELECT DISTINCT ON (workbook, sheet, row_no) workbook, sheet, row_no, cells FROM sheet_rows),
c AS (SELECT workbook, sheet, row_no, {_cell_sql(0)} AS label,
        {", ".join(f"TRY_CAST({_cell_sql(j)} AS DOUBLE) AS r_{d}" for j, d in enumerate(DIRECTIONS, start=1))},
        {_HDR} AS is_header FROM rws),
c2 AS (SELECT *, NOT is_header AND (label = '' OR lower(label) = 'nan' OR contains(lower(label), 'control'))
         AS is_stop,
         sum(CAST(is_header AS INTEGER)) OVER (PARTITION BY workbook, sheet ORDER BY row_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block FROM c),
c3 AS (SELECT *, max(CAST(is_stop AS INTEGER)) OVER (PARTITION BY workbook, sheet, block ORDER BY row_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stopped FROM c2),
plots AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet, block, label ORDER BY row_no) AS k
          FROM c3 WHERE block IN (1, 2) AND NOT is_header AND stopped = 0),
b1 AS (SELECT workbook, sheet, label AS subsite, {", ".join(f"r_{d} AS vwc_{d}" for d in DIRECTIONS)}
       FROM plots WHERE block = 1),
b2 AS (SELECT workbook, sheet, label AS subsite, {", ".join(f"r_{d} AS period_{d}" for d in DIRECTIONS)}
       FROM plots WHERE block = 2 AND k = 1),
blocks AS (SELECT b1.workbook, b1.sheet, b1.subsite, {", ".join(f"b1.vwc_{d}" for d in DIRECTIONS)},
             {", ".join(f"b2.period_{d}" for d in DIRECTIONS)}
           FROM b1 LEFT JOIN b2 ON b1.workbook = b2.workbook AND b1.sheet = b2.sheet AND b1.subsite = b2.subsite),
ser AS (SELECT workbook, sheet, row_no, cells,
          list_position(list_transform(coalesce(cells, []), lambda x: coalesce(contains(lower(x), 'serial'), false)),
                        true) AS pos
        FROM rws WHERE row_no BETWEEN 0 AND 3),
ser2 AS (SELECT workbook, sheet, row_no, CASE WHEN pos > 0 THEN list_filter(list_transform(cells[pos + 1:],
           lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '')[1] END AS txt FROM ser),
serial AS (SELECT workbook, sheet, arg_min(txt, row_no) AS serial_raw FROM ser2 WHERE txt IS NOT NULL GROUP BY ALL),
sn AS (SELECT workbook, sheet, {_cell_sql(0)} AS site_name FROM rws WHERE row_no = 1),
prov AS (SELECT s.workbook, s.sheet,
  CASE WHEN regexp_matches(trim(s.sheet), '^\d{{7,8}}\s+\S') THEN CAST(try_strptime(lpad(regexp_extract(
    trim(s.sheet), '^(\d{{7,8}})\s+', 1), 8, '0'), '%m%d%Y') AS DATE) END AS date,
  CASE WHEN regexp_matches(trim(s.sheet), '^\d{{7,8}}\s+\S')
    THEN trim(regexp_replace(trim(s.sheet), '^\d{{7,8}}\s+', '')) END AS site,
  sn.site_name, coalesce(serial.serial_raw, '') AS serial_raw,
  TRY_CAST(nullif(regexp_extract(coalesce(serial.serial_raw, ''), '(\d{{3,}})', 1), '') AS BIGINT) AS serial,
  coalesce(serial.serial_raw, '') = '' AS serial_missing,
  coalesce(serial.serial_raw, '') <> '' AND NOT regexp_matches(coalesce(serial.serial_raw, ''), '^\d{{3,}}$')
    AS serial_ambiguous
  FROM (SELECT DISTINCT workbook, sheet FROM rws) s
  LEFT JOIN sn ON s.workbook = sn.workbook AND s.sheet = sn.sheet
  LEFT JOIN serial ON s.workbook = serial.workbook AND s.sheet = serial.sheet),
rep AS (SELECT workbook, sheet, subsite,
  list_avg(list_filter([vwc_n, vwc_s, vwc_e, vwc_w], lambda x: x IS NOT NULL)) AS mean_vwc,
  CASE WHEN len(list_filter([vwc_n, vwc_s, vwc_e, vwc_w], lambda x: x IS NOT NULL)) >= 2 THEN
    list_aggregate(list_filter([vwc_n, vwc_s, vwc_e, vwc_w], lambda x: x IS NOT NULL), 'stddev_samp') END AS sd_vwc,
  CAST(len(list_filter([vwc_n, vwc_s, vwc_e, vwc_w], lambda x: x IS NOT NULL)) AS INTEGER) AS n_vwc,
  list_avg(list_filter([period_n, period_s, period_e, period_w], lambda x: x IS NOT NULL)) AS mean_period,
  CASE WHEN len(list_filter([period_n, period_s, period_e, period_w], lambda x: x IS NOT NULL)) >= 2 THEN
    list_aggregate(list_filter([period_n, period_s, period_e, period_w], lambda x: x IS NOT NULL), 'stddev_samp')
    END AS sd_period,
  CAST(len(list_filter([period_n, period_s, period_e, period_w], lambda x: x IS NOT NULL)) AS INTEGER) AS n_period
  FROM blocks),
export AS (SELECT p.date, p.site, b.subsite, b.vwc_n, b.vwc_s, b.vwc_e, b.vwc_w, r.mean_vwc, r.sd_vwc, r.n_vwc,
    b.period_n, b.period_s, b.period_e, b.period_w, r.mean_period, r.sd_period, r.n_period, p.site_name,
    p.serial_raw, p.serial, p.serial_missing, p.serial_ambiguous, b.workbook, b.sheet
  FROM blocks b JOIN rep r ON b.workbook = r.workbook AND b.sheet = r.sheet AND b.subsite = r.subsite
  LEFT JOIN prov p ON b.workbook = p.workbook AND b.sheet = p.sheet),
lu AS (SELECT *, CASE WHEN contains(lower(subsite), 'turf') THEN 'turf'
         WHEN contains(lower(subsite), 'prairie') THEN 'prairie'
         WHEN contains(lower(subsite), 'lawn') THEN 'lawn_alt' END AS land_use FROM export)"""

SURVEY_SQL = {
    "extract_survey_blocks": "WITH" + _SHEET_CTE + "\nSELECT * FROM blocks\n",
    "survey_provenance": "WITH" + _SHEET_CTE + "\nSELECT * FROM prov\n",
    "replicate_stats": "WITH" + _SHEET_CTE + "\nSELECT * FROM rep\n",
    "soil_survey_export": "WITH" + _SHEET_CTE + "\nSELECT * FROM export\n",
    "serial_audit": "WITH" + _SHEET_CTE + """,
v AS (SELECT site, date, arg_min(serial, (workbook, sheet)) FILTER (WHERE serial IS NOT NULL) AS serial,
        bool_or(serial_missing OR serial_ambiguous) AS flagged
      FROM prov WHERE site IS NOT NULL AND date IS NOT NULL GROUP BY site, date),
ps AS (SELECT site, list_sort(list(DISTINCT serial) FILTER (WHERE serial IS NOT NULL)) AS serials,
         count(*) FILTER (WHERE serial IS NULL) AS missing_visits FROM v GROUP BY site)
SELECT v.site, v.date, v.serial, v.flagged, coalesce(ps.serials, CAST([] AS BIGINT[])) AS serials, ps.missing_visits
FROM v JOIN ps ON v.site = ps.site
""",
    "plot_heterogeneity": "WITH" + _SHEET_CTE + """,
h AS (SELECT r.*, CASE WHEN contains(lower(subsite), 'turf') THEN 'turf'
         WHEN contains(lower(subsite), 'prairie') THEN 'prairie'
         WHEN contains(lower(subsite), 'lawn') THEN 'lawn_alt' END AS land_use,
         CASE WHEN mean_vwc > 0 THEN sd_vwc / mean_vwc END AS cv FROM rep r)
SELECT land_use, count(*) AS plots, quantile_cont(sd_vwc, 0.5) AS median_sd, quantile_cont(sd_vwc, 0.25) AS q25_sd,
  quantile_cont(sd_vwc, 0.75) AS q75_sd, quantile_cont(cv, 0.5) AS median_cv, quantile_cont(cv, 0.25) AS q25_cv,
  quantile_cont(cv, 0.75) AS q75_cv
FROM h WHERE land_use IS NOT NULL AND n_vwc = 4 GROUP BY land_use
""",
    "baseline_anomaly": "WITH" + _SHEET_CTE + """,
t AS (SELECT * FROM lu WHERE site IS NOT NULL AND date IS NOT NULL),
base AS (SELECT site, date, avg(mean_vwc) AS baseline FROM t WHERE land_use = 'turf' GROUP BY ALL),
a AS (SELECT t.site, t.land_use, t.mean_vwc - base.baseline AS anomaly FROM t
      JOIN base ON t.site = base.site AND t.date = base.date
      WHERE t.land_use IN ('prairie', 'lawn_alt') AND t.mean_vwc IS NOT NULL AND base.baseline IS NOT NULL)
SELECT CAST(NULL AS VARCHAR) AS site, land_use, count(anomaly) AS n, avg(anomaly) AS mean,
  stddev_samp(anomaly) AS sd, quantile_cont(anomaly, 0.5) AS median FROM a GROUP BY land_use
UNION ALL
SELECT site, land_use, count(anomaly), avg(anomaly), stddev_samp(anomaly), quantile_cont(anomaly, 0.5)
FROM a GROUP BY site, land_use
""",
    "center_survey_series": "WITH" + _SHEET_CTE + """,
t AS (SELECT * FROM export WHERE site IS NOT NULL AND date IS NOT NULL AND mean_vwc IS NOT NULL)
SELECT site, subsite, date, workbook, sheet, mean_vwc,
  mean_vwc - avg(mean_vwc) OVER (PARTITION BY site, subsite) AS centered FROM t
""",
}
