"""Published 10-second products: catalog flattening, assembly, metadata
audits, and reconciliation of published series against raw readings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin, seconds_between
from sensorlake.functions.wind import angle_difference, from_direction, sector, u_component, v_component
from sensorlake.operators.binning import readings, two_stage_mean, with_previous
from sensorlake.operators.ozone import class_lower_edge
from sensorlake.session import shared_dir

WIND_CLASSES_MS = [0.0, 1.0, 2.0, 3.0, 5.0, 8.0, 12.0]
PUBLISHED_VARIABLES = ["temperature", "dewpoint", "wetbulb", "humidity", "pressure", "rainfall",
                       "wind_mean_10s", "wind_max_10s", "wind_dir_10s"]

# Plausibility rules per CF standard name: allowed units (trimmed, lower
# case) and the value range, compared without unit conversion.
METADATA_RULES = [
    ("air_temperature", ["celsius", "degc", "degree_celsius", "k", "kelvin"], -60.0, 60.0),
    ("dew_point_temperature", ["celsius", "degc", "degree_celsius", "k", "kelvin"], -60.0, 50.0),
    ("relative_humidity", ["percent", "%", "1"], 0.0, 100.0),
    ("air_pressure", ["hpa", "pa", "mbar", "mb"], 800.0, 1100.0),
    ("wind_speed", ["m s-1", "m/s", "meters per second"], 0.0, 120.0),
    ("wind_from_direction", ["degree", "degrees", "degree_true"], 0.0, 360.0),
    ("precipitation_amount", ["kg m-2", "mm"], None, None),
]


def wind_rose(published: DataFrame) -> DataFrame:
    """Percent of qualifying 10-second rows per site, sector and speed class."""
    q = published.where(F.col("wind_dir_10s").isNotNull() & F.col("wind_mean_10s").isNotNull()
                        & (F.col("wind_mean_10s") > 0))
    df = q.select("site", sector("wind_dir_10s").alias("sector"),
                  class_lower_edge(F.col("wind_mean_10s"), WIND_CLASSES_MS).alias("speed_class"))
    counts = df.groupBy("site", "sector", "speed_class").agg(F.count("*").alias("rows"))
    return counts.withColumn(
        "pct", F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy("site")))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def flatten_catalog(catalog: DataFrame, base_url: str) -> DataFrame:
    f = catalog.select("idx", "doi", F.col("name").alias("package"),
                       F.explode("distribution").alias("d"))
    url = (F.when(_nonempty(F.col("d.contentUrl")), F.col("d.contentUrl"))
           .when(_nonempty(F.col("d.identifier")), F.concat(F.lit(base_url), F.col("d.identifier"))))
    return f.select("idx", "doi", "package", F.col("d.name").alias("file"), url.alias("url"),
                    F.col("d.contentSize").alias("size_kb"), F.col("d.encodingFormat").alias("format"),
                    F.coalesce(F.lower("d.name").endswith(".nc"), F.lit(False)).alias("is_nc")
                    ).where(F.col("url").isNotNull())


def catalog_summary(catalog: DataFrame) -> DataFrame:
    f = catalog.select("idx", "doi", F.explode_outer("distribution").alias("d"))
    down = _nonempty(F.col("d.contentUrl")) | _nonempty(F.col("d.identifier"))
    per = f.groupBy("idx", "doi").agg(
        F.count("d").alias("entries"), F.count_if(down).alias("files"),
        F.count_if(down & F.coalesce(F.lower("d.name").endswith(".nc"), F.lit(False))).alias("nc_files"),
        F.sum(F.when(down, F.coalesce("d.contentSize", F.lit(0.0))).otherwise(0.0)).alias("size_kb"))
    per = per.withColumn("datasets", F.lit(1).cast("long"))
    total = per.agg(F.lit(None).cast("bigint").alias("idx"), F.lit(None).cast("string").alias("doi"),
                    F.count("*").alias("datasets"), F.sum("entries").alias("entries"),
                    F.sum("files").alias("files"), F.sum("nc_files").alias("nc_files"),
                    F.sum("size_kb").alias("size_kb"))
    both = per.select("idx", "doi", "datasets", "entries", "files", "nc_files", "size_kb") \
        .unionByName(total)
    return both.select("idx", "doi", "datasets", "entries", "files", "nc_files",
                       F.coalesce("size_kb", F.lit(0.0)).alias("size_kb"),
                       (F.coalesce("size_kb", F.lit(0.0)) / 1e3).alias("size_mb"),
                       (F.coalesce("size_kb", F.lit(0.0)) / 1e6).alias("size_gb"))


def find_dataset(catalog: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """The matching package with the smallest idx; an error when none match."""
    cond = F.lit(True)
    for k in keywords:
        cond = cond & F.lower("name").contains(k.lower())
    hit = catalog.where(cond).orderBy("idx").limit(1).select("idx", "doi", "name", "viewUrl")
    if hit.limit(1).count() == 0:
        raise LookupError(f"no published package matches all of {list(keywords)}")
    return hit


def dataset_files(published: DataFrame, attrs: DataFrame) -> DataFrame:
    """(dataset, file) for files named by the attributes and present in the product."""
    present = published.select("file").distinct()
    return attrs.select("dataset", "file").distinct().join(present, "file")


def assemble_published(published: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per dataset: its files, all their rows (no de-duplication), time span,
    the first file by name and that file's variables lacking units."""
    df = dataset_files(published, attrs)
    rows = published.join(df, "file")
    per = rows.groupBy("dataset").agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("file").alias("attrs_file"))
    a = distinct_attrs(attrs).select("dataset", F.col("file").alias("attrs_file"), "variable", "units")
    no_units = (per.select("dataset", "attrs_file").join(a, ["dataset", "attrs_file"], "left")
                .groupBy("dataset").agg(F.array_sort(F.collect_set(
                    F.when(F.col("units").isNull() | (F.trim("units") == ""), F.col("variable"))))
                    .alias("no_units")))
    return per.join(no_units, "dataset", "left").select(
        "dataset", "files", "rows", "first_ts", "last_ts", "attrs_file",
        F.coalesce("no_units", F.array().cast("array<string>")).alias("no_units"))


def write_published_archive(spark: SparkSession, published: DataFrame, attrs: DataFrame,
                            out: str) -> DataFrame:
    """Write one archive table per dataset (partitioned by dataset) with its
    first file's attributes and a provenance row, re-read it and check the
    row counts. Returns the assembly summary."""
    summary = assemble_published(published, attrs)
    rows = published.join(dataset_files(published, attrs), "file")
    rows.write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/data")
    first_attrs = (summary.select("dataset", F.col("attrs_file").alias("file"))
                   .join(distinct_attrs(attrs), ["dataset", "file"]))
    first_attrs.write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/attributes")
    (summary.select("dataset", "files", "attrs_file", F.current_timestamp().alias("built_at"))
     .write.mode("append").parquet(f"{out}/provenance"))
    back = spark.read.parquet(f"{out}/data").groupBy("dataset").agg(F.count("*").alias("back"))
    bad = summary.join(back, "dataset", "left").where(
        F.coalesce("back", F.lit(0)) != F.col("rows")).limit(1).count()
    if bad:
        raise RuntimeError("re-read published archive does not match the assembled row counts")
    return summary


def distinct_attrs(attrs: DataFrame) -> DataFrame:
    """One attribute row per (file, variable); repeated rows are copies."""
    return attrs.dropDuplicates(["file", "variable"])


def _rules() -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(s, u, lo, hi) for s, u, lo, hi in METADATA_RULES],
        "standard_name string, allowed array<string>, lo double, hi double")


def file_value_ranges(published: DataFrame) -> DataFrame:
    """Min and max of every published variable per file (NaN-free)."""
    aggs = []
    for v in PUBLISHED_VARIABLES:
        x = F.when(~F.isnan(v), F.col(v))
        aggs += [F.min(x).alias(f"{v}__min"), F.max(x).alias(f"{v}__max")]
    per = published.groupBy("file").agg(*aggs)
    return per.select("file", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}__min").alias("vmin"),
                 F.col(f"{v}__max").alias("vmax")) for v in PUBLISHED_VARIABLES])))


def audit_metadata(attrs: DataFrame, published: DataFrame) -> DataFrame:
    a = distinct_attrs(attrs).join(file_value_ranges(published), ["file", "variable"], "left")
    a = a.join(F.broadcast(_rules()), "standard_name", "left")
    units = F.lower(F.trim("units"))
    defects = F.array(
        F.when(F.col("units").isNull(), F.lit("no_units")),
        F.when(F.col("standard_name").isNull() & F.col("long_name").isNull(), F.lit("no_name")),
        F.when(F.col("allowed").isNotNull() & F.col("units").isNotNull()
               & ~F.array_contains("allowed", units), F.lit("bad_units")),
        F.when(F.col("lo").isNotNull() & ((F.col("vmin") < F.col("lo")) | (F.col("vmax") > F.col("hi"))
                                          | (F.col("vmax") < F.col("lo")) | (F.col("vmin") > F.col("hi"))),
               F.lit("out_of_range")),
        F.when((F.col("standard_name") == "precipitation_amount") & F.col("long_name").isNull(),
               F.lit("precip_no_long_name")))
    return (a.select("dataset", "file", "variable", F.explode(F.array_compact(defects)).alias("defect"))
            .distinct())


def repair_metadata(attrs: DataFrame) -> DataFrame:
    """Variable attributes with gaps filled from sibling files: the same variable in other
    files of the dataset.

    A missing name becomes the siblings' most frequent one. Units stay when they are
    plausible, which is to be present and, for quantities in ``METADATA_RULES``, allowed
    there; otherwise the siblings' most frequent units that are plausible for this row
    take their place, or null. Ties go to the text first in code-point order. Nothing is
    converted. ``changed`` compares with the attributes as they were, padding included.
    """
    own = ["units", "standard_name", "long_name"]
    text = lambda c: F.when(F.trim(c) != "", F.trim(c))
    rows = distinct_attrs(attrs).select("dataset", "file", "variable", *own, *[text(c).alias(f"own_{c}") for c in own])
    series = ["dataset", "variable"]

    def winner(votes: DataFrame, keys: list[str], name: str) -> DataFrame:
        return votes.groupBy(*keys).agg(F.min(F.struct(-F.col("votes"), F.col("text"))).alias("best")).select(
            *keys, F.col("best.text").alias(name))

    def votes(name: str) -> DataFrame:
        return rows.where(F.col(name).isNotNull()).groupBy(*series, F.col(name).alias("text")).agg(F.count("*").alias("votes"))

    for name in ("standard_name", "long_name"):
        rows_named = winner(votes(f"own_{name}"), series, f"sibling_{name}")
        rows = rows.join(rows_named, series, "left").withColumn(f"new_{name}", F.coalesce(f"own_{name}", f"sibling_{name}"))
    allowed = F.create_map(*[v for name, units, _, _ in METADATA_RULES for v in (F.lit(name), F.array(*map(F.lit, units)))])
    plausible = lambda units: F.coalesce(F.array_contains(F.try_element_at(allowed, F.col("new_standard_name")), F.lower(units)),
                                         F.lit(True)) & units.isNotNull()
    # Siblings may disagree on the quantity, so units are chosen for each quantity named.
    quantities = rows.select(*series, "new_standard_name").distinct()
    choices = quantities.join(votes("own_units"), series).where(plausible(F.col("text")))
    chosen = winner(choices, [*series, "new_standard_name"], "sibling_units").select(
        *[F.col(c).alias(f"of_{c}") for c in series], F.col("new_standard_name").alias("quantity"), "sibling_units")
    same = F.col("new_standard_name").eqNullSafe(F.col("quantity"))
    for c in series:
        same = same & (F.col(c) == F.col(f"of_{c}"))
    rows = rows.join(chosen, same, "left").withColumn(
        "new_units", F.when(plausible(F.col("own_units")), F.col("own_units")).otherwise(F.col("sibling_units")))
    changed = F.lit(False)
    for c in own:
        changed = changed | ~F.col(f"new_{c}").eqNullSafe(F.col(c))
    return rows.select("dataset", "file", "variable", *[F.col(f"new_{c}").alias(c) for c in own], changed.alias("changed"))


def write_repaired_metadata(spark: SparkSession, attrs: DataFrame, out: str) -> DataFrame:
    """Write the repaired attributes as a new copy below ``out`` that says it is derived, and return it."""
    path = f"{out}/{uuid.uuid4().hex}"
    repaired = repair_metadata(attrs)
    (repaired.withColumn("status", F.lit("derived")).withColumn("derived_at", F.current_timestamp())
     .write.parquet(path))
    return spark.read.parquet(path).select(repaired.columns)


def defect_rollup(audit: DataFrame, attrs: DataFrame) -> DataFrame:
    aff = audit.groupBy("dataset", "variable", "defect").agg(
        F.count_distinct("file").alias("files_affected"))
    having = attrs.groupBy("dataset", "variable").agg(F.count_distinct("file").alias("files_with_variable"))
    return aff.join(having, ["dataset", "variable"], "left").select(
        "dataset", "variable", "defect", "files_affected", "files_with_variable",
        (F.col("files_affected") / F.col("files_with_variable")).alias("share"))


def schema_drift(attrs: DataFrame) -> DataFrame:
    sig = F.struct("units", "standard_name", F.col("long_name").isNotNull().alias("has_long_name"))
    v = (attrs.groupBy("dataset", "variable")
         .agg(F.count_distinct(F.xxhash64(F.to_json(sig))).alias("detail"),
              F.count_distinct("file").alias("files"))
         .where(F.col("detail") > 1)
         .select("dataset", F.lit("variable").alias("kind"), F.col("variable").alias("name"),
                 "detail", "files"))
    dims = attrs.select("dataset", "file", F.explode("dims").alias("dim", "size"))
    d = (dims.groupBy("dataset", "dim")
         .agg(F.count_distinct("size").alias("detail"), F.count_distinct("file").alias("files"))
         .where(F.col("detail") > 1)
         .select("dataset", F.lit("dimension").alias("kind"), F.col("dim").alias("name"),
                 "detail", "files"))
    return v.unionByName(d)


def published_rain_increments(published: DataFrame, max_gap_s: float = 60.0) -> DataFrame:
    """Per site in time order: step since the previous row, gap-aware rain
    increment (resets give 0) and temperature masked after a gap."""
    one = published.groupBy("site", "ts").agg(F.first("rainfall").alias("rainfall"),
                                               F.first("temperature").alias("temperature"))
    prev = with_previous(one.withColumn("__row", F.struct("ts", "rainfall")),
                         ["site"], "ts", "__row", "__prev")
    step = seconds_between("ts", F.col("__prev.ts"))
    gap = step > max_gap_s
    d = F.col("rainfall") - F.col("__prev.rainfall")
    inc = (F.when(F.col("__prev").isNull() | gap | F.col("rainfall").isNull()
                  | F.col("__prev.rainfall").isNull(), F.lit(None).cast("double"))
           .when(d < 0, F.lit(0.0)).otherwise(d))
    return prev.select("site", "ts", step.alias("step_s"), inc.alias("increment"),
                       F.when(gap, F.lit(None).cast("double")).otherwise(F.col("temperature"))
                       .alias("temp_masked"))


# ---------------------------------------------------------------------------
# Reconciliation of published series with raw readings

#: Up to this many nodes of published sites are sent to every executor.
NODES_BROADCAST = 100_000


def site_samples(obs: DataFrame, sites: DataFrame, published: DataFrame, names: Sequence[str]) -> DataFrame:
    """Deduplicated raw samples of the published sites' nodes, by site.

    Rows of other nodes, or far from any published time of the site, are dropped as
    they are read, before anything is shuffled."""
    shared_dir(obs.sparkSession)
    margin = F.expr("INTERVAL 1 MINUTE")
    spans = published.groupBy("site").agg((F.min("ts") - margin).alias("__first"), (F.max("ts") + margin).alias("__last"))
    nodes = sites.select("node", "site").join(spans, "site").checkpoint()
    if nodes.count() <= NODES_BROADCAST:
        nodes = F.broadcast(nodes)
    rd = readings(obs, names).join(nodes, "node").where(F.col("ts").between(F.col("__first"), F.col("__last")))
    return rd.groupBy("site", "name", "ts").agg(F.avg("x").alias("x"))


def published_once(published: DataFrame) -> DataFrame:
    return published.groupBy("site", "ts").agg(
        *[F.first(v).alias(v) for v in ("temperature", "wind_mean_10s", "wind_max_10s", "wind_dir_10s")])


def raw_recipes(smp: DataFrame, pairs: DataFrame, seconds: int = 10) -> DataFrame:
    """Candidate 10-second values per (site, name, bin, recipe)."""
    valid = smp.where(F.col("x").isNotNull())
    block = (valid.groupBy("site", "name", floor_bin("ts", seconds).alias("bin_ts"))
             .agg(F.avg("x").alias("mean"), F.min_by("x", "ts").alias("first"), F.max("x").alias("max")))
    long = block.select("site", "name", "bin_ts", F.inline(F.array(
        F.struct(F.lit("mean").alias("recipe"), F.col("mean").alias("c")),
        F.struct(F.lit("first").alias("recipe"), F.col("first").alias("c")),
        F.struct(F.lit("max").alias("recipe"), F.col("max").alias("c")))))
    two = (two_stage_mean(valid, ["site", "name"], 1, seconds)
           .select("site", "name", "bin_ts", F.lit("two_stage").alias("recipe"), F.col("value").alias("c")))
    vec = (pairs.groupBy("site", floor_bin("ts", seconds).alias("bin_ts"))
           .agg(F.avg("u").alias("u"), F.avg("v").alias("v"))
           .select("site", F.lit("wxt.wind.speed").alias("name"), "bin_ts",
                   F.lit("vector").alias("recipe"), F.hypot("u", "v").alias("c")))
    return long.unionByName(two).unionByName(vec)


def wind_sample_pairs(smp: DataFrame) -> DataFrame:
    w = (smp.where(F.col("name").isin("wxt.wind.speed", "wxt.wind.direction"))
         .groupBy("site", "ts")
         .agg(F.max(F.when(F.col("name") == "wxt.wind.speed", F.col("x"))).alias("s"),
              F.max(F.when(F.col("name") == "wxt.wind.direction", F.col("x"))).alias("d"))
         .where(F.col("s").isNotNull() & F.col("d").isNotNull()))
    return w.select("site", "ts", u_component("s", "d").alias("u"), v_component("s", "d").alias("v"))


COMPARISONS = [
    ("temperature", "wxt.env.temp", ["mean", "first", "two_stage"]),
    ("wind_mean_10s", "wxt.wind.speed", ["mean", "first", "two_stage", "vector"]),
    ("wind_max_10s", "wxt.wind.speed", ["max"]),
]


def reconcile_published(published: DataFrame, obs: DataFrame, sites: DataFrame,
                        atol: float = 0.02, rtol: float = 1e-5) -> DataFrame:
    smp = site_samples(obs, sites, published, ["wxt.env.temp", "wxt.wind.speed", "wxt.wind.direction"])
    cand = raw_recipes(smp, wind_sample_pairs(smp))
    pub = published_once(published)
    plist = pub.select("site", F.col("ts").alias("bin_ts"), F.inline(F.array(*[
        F.struct(F.lit(series).alias("series"), F.lit(name).alias("name"), F.col(series).alias("p"))
        for series, name, _ in COMPARISONS])))
    allowed = F.create_map(*[v for series, _, recipes in COMPARISONS
                             for v in (F.lit(series), F.array(*[F.lit(r) for r in recipes]))])
    j = (plist.where(F.col("p").isNotNull()).join(cand, ["site", "name", "bin_ts"])
         .where(F.col("c").isNotNull() & F.array_contains(F.element_at(allowed, F.col("series")), F.col("recipe"))))
    err = F.abs(F.col("p") - F.col("c"))
    return j.groupBy("site", "series", "recipe").agg(
        F.count("*").alias("n"), F.max(err).alias("max_abs_err"),
        F.bool_and(err <= F.lit(atol) + F.lit(rtol) * F.abs("c")).alias("all_close"))


def alignment_sweep(published: DataFrame, obs: DataFrame, sites: DataFrame, seconds: int = 10) -> DataFrame:
    """Largest temperature error under both closures, both labels and every phase
    shift by whole seconds.

    Samples are first summed per second, once with each closure. A published time
    labels one block per convention, whose seconds and phase follow from the time."""
    smp = site_samples(obs, sites, published, ["wxt.env.temp"]).where(F.col("x").isNotNull())
    us, second = F.unix_micros("ts"), F.lit(1_000_000)
    closed = F.array(F.struct(F.lit("left").alias("closed"), F.floor(us / second).alias("second")),
                     F.struct(F.lit("right").alias("closed"), (F.ceil(us / second) - 1).alias("second")))
    sums = (smp.select("site", "x", F.inline(closed)).groupBy("site", "second", "closed")
            .agg(F.sum("x").alias("sum"), F.count("*").alias("count")))
    start = F.floor(us / second)
    blocks = F.array(F.struct(F.lit("left").alias("label"), start.alias("edge")),
                     F.struct(F.lit("right").alias("label"), (start - seconds).alias("edge")))
    wanted = (published_once(published).where(F.col("temperature").isNotNull() & (us % second == 0))
              .select("site", "ts", "temperature", F.inline(blocks))
              .select("*", F.explode(F.sequence("edge", F.col("edge") + seconds - 1)).alias("second")))
    blocks = (wanted.join(sums, ["site", "second"]).groupBy("site", "ts", "closed", "label", "edge", "temperature")
              .agg((F.sum("sum") / F.sum("count")).alias("mean")))
    return blocks.groupBy("site", "closed", "label", F.pmod("edge", F.lit(seconds)).cast("int").alias("offset_s")).agg(
        F.count("*").alias("n"), F.max(F.abs(F.col("temperature") - F.col("mean"))).alias("max_abs_err"))


def circular_error(published: DataFrame, obs: DataFrame, sites: DataFrame, seconds: int = 10) -> DataFrame:
    smp = site_samples(obs, sites, published, ["wxt.wind.speed", "wxt.wind.direction"])
    vec = (wind_sample_pairs(smp).groupBy("site", floor_bin("ts", seconds).alias("ts"))
           .agg(F.avg("u").alias("u"), F.avg("v").alias("v"))
           .select("site", "ts", from_direction("u", "v").alias("b")))
    pub = published_once(published).select("site", "ts", F.col("wind_dir_10s").alias("a"))
    j = pub.join(vec, ["site", "ts"]).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    diff = angle_difference("a", "b")
    return j.groupBy("site").agg(F.count("*").alias("n"), F.max(F.abs(diff)).alias("max_abs_diff"),
                                 F.avg(F.abs(diff)).alias("mean_abs_diff"))


def global_row_numbers(df: DataFrame, keys: Sequence[str], ts: str, out: str = "i") -> DataFrame:
    """Number rows 1..N per key in ``ts`` order without putting a whole key
    in one task: rows are numbered within (key, UTC day) and shifted by the
    row count of the key's earlier days, taken from a small per-day table."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")
    d = df.withColumn("__d", day)
    counts = d.groupBy(*keys, "__d").agg(F.count("*").alias("__c"))
    before = Window.partitionBy(*keys).orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "__d", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(*keys, "__d").orderBy(ts)
    return (d.withColumn("__rn", F.row_number().over(within)).join(offsets, [*keys, "__d"])
            .withColumn(out, F.col("__off") + F.col("__rn")).drop("__d", "__rn", "__off"))


def lag_scan(published: DataFrame, obs: DataFrame, sites: DataFrame, max_lag: int = 3,
             seconds: int = 10) -> DataFrame:
    """Published temperature against raw block means shifted by whole rows
    of the paired, null-free table. Rows get global numbers per site (see
    :func:`global_row_numbers`) and each lag is an equi-join on
    (site, row number), so no task holds a site's whole series."""
    smp = site_samples(obs, sites, published, ["wxt.env.temp"]).where(F.col("x").isNotNull())
    c = smp.groupBy("site", floor_bin("ts", seconds).alias("ts")).agg(F.avg("x").alias("c"))
    p = published_once(published).select("site", "ts", F.col("temperature").alias("p"))
    pairs = global_row_numbers(p.join(c, ["site", "ts"]).where(F.col("p").isNotNull()), ["site"], "ts")
    left = pairs.select("site", "p", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"),
                        "i").withColumn("j", F.col("i") + F.col("lag"))
    right = pairs.select("site", F.col("i").alias("j"), F.col("c").alias("cs"))
    err = F.abs(F.col("p") - F.col("cs"))
    return (left.join(right, ["site", "j"])
            .groupBy("site", "lag").agg(F.count("*").alias("n"), F.avg(err).alias("mean_abs_err"),
                                        F.max(err).alias("max_abs_err"))
            .select("site", F.col("lag").cast("int"), "n", "mean_abs_err", "max_abs_err"))


# Reference SQL (DuckDB dialect).
WIND_ROSE_SQL = """
WITH q AS (
  SELECT site, CAST(floor(fmod(fmod(wind_dir_10s, 360) + 360, 360) / 22.5) AS INTEGER) AS sector,
    CASE WHEN wind_mean_10s >= 12 THEN 12.0 WHEN wind_mean_10s >= 8 THEN 8.0
         WHEN wind_mean_10s >= 5 THEN 5.0 WHEN wind_mean_10s >= 3 THEN 3.0
         WHEN wind_mean_10s >= 2 THEN 2.0 WHEN wind_mean_10s >= 1 THEN 1.0 ELSE 0.0 END AS speed_class
  FROM published_weather
  WHERE wind_dir_10s IS NOT NULL AND wind_mean_10s IS NOT NULL AND wind_mean_10s > 0),
c AS (SELECT site, sector, speed_class, count(*) AS rows FROM q GROUP BY ALL)
SELECT site, sector, speed_class, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY site) AS pct FROM c
"""

FLATTEN_CATALOG_SQL = """
WITH f AS (SELECT idx, doi, name AS package, unnest(distribution) AS d FROM catalog),
u AS (SELECT idx, doi, package, d.name AS file,
    CASE WHEN d.contentUrl IS NOT NULL AND d.contentUrl <> '' THEN d.contentUrl
         WHEN d.identifier IS NOT NULL AND d.identifier <> ''
           THEN 'https://archive.invalid/files/by-id/' || d.identifier END AS url,
    d.contentSize AS size_kb, d.encodingFormat AS format,
    coalesce(lower(d.name) LIKE '%.nc', false) AS is_nc
  FROM f)
SELECT * FROM u WHERE url IS NOT NULL
"""

CATALOG_SUMMARY_SQL = """
WITH f AS (SELECT idx, doi, unnest(CASE WHEN len(distribution) = 0 THEN [NULL] ELSE distribution END) AS d
           FROM catalog),
e AS (SELECT idx, doi, d,
        d IS NOT NULL AND ((d.contentUrl IS NOT NULL AND d.contentUrl <> '')
          OR (d.identifier IS NOT NULL AND d.identifier <> '')) AS down FROM f),
per AS (SELECT idx, doi, 1 AS datasets, count(d) AS entries, count(*) FILTER (WHERE down) AS files,
          count(*) FILTER (WHERE down AND coalesce(lower(d.name) LIKE '%.nc', false)) AS nc_files,
          coalesce(sum(CASE WHEN down THEN coalesce(d.contentSize, 0.0) ELSE 0.0 END), 0.0) AS size_kb
        FROM e GROUP BY idx, doi),
allr AS (SELECT * FROM per UNION ALL
         SELECT NULL, NULL, count(*), sum(entries), sum(files), sum(nc_files), coalesce(sum(size_kb), 0.0) FROM per)
SELECT idx, doi, datasets, entries, files, nc_files, size_kb, size_kb / 1e3 AS size_mb,
  size_kb / 1e6 AS size_gb FROM allr
"""

FIND_DATASET_SQL = """
SELECT idx, doi, name, viewUrl FROM catalog
WHERE contains(lower(name), 'surface weather') AND contains(lower(name), 'hqcn')
ORDER BY idx LIMIT 1
"""

PUBLISHED_RAIN_INCREMENTS_SQL = """
WITH one AS (SELECT site, ts, any_value(rainfall) AS rainfall, any_value(temperature) AS temperature
             FROM published_weather GROUP BY site, ts),
l AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS step_s, lag(rainfall) OVER w AS prain
      FROM one WINDOW w AS (PARTITION BY site ORDER BY ts))
SELECT site, ts, step_s,
  CASE WHEN step_s IS NULL OR step_s > 60 OR rainfall IS NULL OR prain IS NULL THEN NULL
       WHEN rainfall - prain < 0 THEN 0.0 ELSE rainfall - prain END AS increment,
  CASE WHEN step_s > 60 THEN NULL ELSE temperature END AS temp_masked
FROM l
"""

_RULE_VALUES = ", ".join(
    f"('{s}', {[u for u in units]}, {'NULL' if lo is None else lo}, {'NULL' if hi is None else hi})"
    for s, units, lo, hi in METADATA_RULES)
_VARS = ", ".join(PUBLISHED_VARIABLES)

_AUDIT_CTE = f"""
a AS (SELECT DISTINCT ON (file, variable) * FROM variable_attrs),
u AS (UNPIVOT published_weather ON {_VARS} INTO NAME variable VALUE val),
r AS (SELECT file, variable, min(val) AS vmin, max(val) AS vmax FROM u WHERE NOT isnan(val) GROUP BY ALL),
rules(standard_name, allowed, lo, hi) AS (VALUES {_RULE_VALUES}),
x AS (SELECT a.dataset, a.file, a.variable, a.units, a.standard_name, a.long_name, r.vmin, r.vmax,
        rules.allowed, rules.lo, rules.hi
      FROM a LEFT JOIN r ON a.file = r.file AND a.variable = r.variable
      LEFT JOIN rules ON a.standard_name = rules.standard_name),
audit AS (
  SELECT dataset, file, variable, 'no_units' AS defect FROM x WHERE units IS NULL
  UNION SELECT dataset, file, variable, 'no_name' FROM x WHERE standard_name IS NULL AND long_name IS NULL
  UNION SELECT dataset, file, variable, 'bad_units' FROM x
    WHERE allowed IS NOT NULL AND units IS NOT NULL AND NOT list_contains(allowed, lower(trim(units)))
  UNION SELECT dataset, file, variable, 'out_of_range' FROM x WHERE lo IS NOT NULL AND (vmin < lo OR vmax > hi)
  UNION SELECT dataset, file, variable, 'precip_no_long_name' FROM x
    WHERE standard_name = 'precipitation_amount' AND long_name IS NULL)"""

AUDIT_METADATA_SQL = "WITH" + _AUDIT_CTE + "\nSELECT * FROM audit\n"

DEFECT_ROLLUP_SQL = "WITH" + _AUDIT_CTE + """,
aff AS (SELECT dataset, variable, defect, count(DISTINCT file) AS files_affected FROM audit GROUP BY ALL),
hv AS (SELECT dataset, variable, count(DISTINCT file) AS files_with_variable FROM variable_attrs GROUP BY ALL)
SELECT aff.dataset, aff.variable, aff.defect, aff.files_affected, hv.files_with_variable,
  aff.files_affected / hv.files_with_variable AS share
FROM aff LEFT JOIN hv ON aff.dataset = hv.dataset AND aff.variable = hv.variable
"""

SCHEMA_DRIFT_SQL = """
WITH v AS (SELECT dataset, 'variable' AS kind, variable AS name,
             count(DISTINCT (units, standard_name, long_name IS NOT NULL)) AS detail, count(DISTINCT file) AS files
           FROM variable_attrs GROUP BY dataset, variable),
d AS (SELECT dataset, file, unnest(map_entries(dims)) AS e FROM variable_attrs),
dd AS (SELECT dataset, 'dimension' AS kind, e.key AS name, count(DISTINCT e.value) AS detail,
         count(DISTINCT file) AS files FROM d GROUP BY dataset, e.key)
SELECT * FROM v WHERE detail > 1 UNION ALL SELECT * FROM dd WHERE detail > 1
"""

ASSEMBLE_PUBLISHED_SQL = """
WITH df AS (SELECT DISTINCT dataset, file FROM variable_attrs
            WHERE file IN (SELECT file FROM published_weather)),
per AS (SELECT df.dataset, count(DISTINCT df.file) AS files, count(*) AS rows, min(p.ts) AS first_ts,
          max(p.ts) AS last_ts, min(df.file) AS attrs_file
        FROM df JOIN published_weather p ON p.file = df.file GROUP BY df.dataset),
nu AS (SELECT per.dataset, list_sort(list(DISTINCT a.variable) FILTER (
           WHERE a.units IS NULL OR trim(a.units) = '')) AS no_units
       FROM per LEFT JOIN variable_attrs a ON a.dataset = per.dataset AND a.file = per.attrs_file
       GROUP BY per.dataset)
SELECT per.dataset, per.files, per.rows, per.first_ts, per.last_ts, per.attrs_file,
  coalesce(nu.no_units, CAST([] AS VARCHAR[])) AS no_units
FROM per LEFT JOIN nu ON per.dataset = nu.dataset
"""

_PARSED_SQL = ("CASE WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) OR TRY_CAST(trim(value) AS DOUBLE) = -9999.9 "
               "THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END")
_BIN10 = "to_timestamp((epoch_us(ts) // 10000000) * 10)"

_SITE_SAMPLES_CTE = f"""
s AS (SELECT n.site, o.name, o.ts, avg({_PARSED_SQL}) AS x FROM observations o JOIN sites n ON o.node = n.node
      WHERE o.name IN ('wxt.env.temp', 'wxt.wind.speed', 'wxt.wind.direction') GROUP BY ALL),
v AS (SELECT * FROM s WHERE x IS NOT NULL),
w AS (SELECT site, ts, max(x) FILTER (WHERE name = 'wxt.wind.speed') AS sp,
        max(x) FILTER (WHERE name = 'wxt.wind.direction') AS d FROM s GROUP BY site, ts),
wp AS (SELECT site, ts, -sp * sin(radians(d)) AS u, -sp * cos(radians(d)) AS vv FROM w
       WHERE sp IS NOT NULL AND d IS NOT NULL),
pub AS (SELECT site, ts, any_value(temperature) AS temperature, any_value(wind_mean_10s) AS wm,
          any_value(wind_max_10s) AS wx, any_value(wind_dir_10s) AS wd FROM published_weather GROUP BY site, ts)"""

RECONCILE_PUBLISHED_SQL = "WITH" + _SITE_SAMPLES_CTE + f""",
blk AS (SELECT site, name, {_BIN10} AS bin_ts, avg(x) AS mean, arg_min(x, ts) AS first, max(x) AS mx
        FROM v GROUP BY ALL),
one AS (SELECT site, name, epoch_us(ts) // 1000000 AS sec, avg(x) AS m FROM v GROUP BY ALL),
two AS (SELECT site, name, to_timestamp((sec // 10) * 10) AS bin_ts, avg(m) AS c FROM one GROUP BY ALL),
vec AS (SELECT site, {_BIN10} AS bin_ts, sqrt(avg(u) ** 2 + avg(vv) ** 2) AS c FROM wp GROUP BY ALL),
cand AS (SELECT site, name, bin_ts, 'mean' AS recipe, mean AS c FROM blk
         UNION ALL SELECT site, name, bin_ts, 'first', first FROM blk
         UNION ALL SELECT site, name, bin_ts, 'max', mx FROM blk
         UNION ALL SELECT site, name, bin_ts, 'two_stage', c FROM two
         UNION ALL SELECT site, 'wxt.wind.speed', bin_ts, 'vector', c FROM vec),
pl AS (SELECT site, ts AS bin_ts, 'temperature' AS series, 'wxt.env.temp' AS name, temperature AS p FROM pub
       UNION ALL SELECT site, ts, 'wind_mean_10s', 'wxt.wind.speed', wm FROM pub
       UNION ALL SELECT site, ts, 'wind_max_10s', 'wxt.wind.speed', wx FROM pub),
ok(series, recipe) AS (VALUES ('temperature', 'mean'), ('temperature', 'first'), ('temperature', 'two_stage'),
  ('wind_mean_10s', 'mean'), ('wind_mean_10s', 'first'), ('wind_mean_10s', 'two_stage'),
  ('wind_mean_10s', 'vector'), ('wind_max_10s', 'max')),
j AS (SELECT pl.site, pl.series, cand.recipe, pl.p, cand.c FROM pl
      JOIN cand ON pl.site = cand.site AND pl.name = cand.name AND pl.bin_ts = cand.bin_ts
      JOIN ok ON ok.series = pl.series AND ok.recipe = cand.recipe
      WHERE pl.p IS NOT NULL AND cand.c IS NOT NULL)
SELECT site, series, recipe, count(*) AS n, max(abs(p - c)) AS max_abs_err,
  bool_and(abs(p - c) <= 0.02 + 1e-5 * abs(c)) AS all_close
FROM j GROUP BY ALL
"""

CIRCULAR_ERROR_SQL = "WITH" + _SITE_SAMPLES_CTE + f""",
vec AS (SELECT site, {_BIN10} AS ts, avg(u) AS mu, avg(vv) AS mv FROM wp GROUP BY ALL),
b AS (SELECT site, ts, CASE WHEN mu = 0 AND mv = 0 THEN NULL
        ELSE fmod(fmod(degrees(atan2(-mu, -mv)), 360) + 360, 360) END AS b FROM vec),
j AS (SELECT pub.site, fmod(fmod(pub.wd - b.b + 180, 360) + 360, 360) - 180 AS diff
      FROM pub JOIN b ON pub.site = b.site AND pub.ts = b.ts WHERE pub.wd IS NOT NULL AND b.b IS NOT NULL)
SELECT site, count(*) AS n, max(abs(diff)) AS max_abs_diff, avg(abs(diff)) AS mean_abs_diff FROM j GROUP BY site
"""

ALIGNMENT_SWEEP_SQL = "WITH" + _SITE_SAMPLES_CTE + """,
t AS (SELECT site, ts, x FROM v WHERE name = 'wxt.env.temp'),
conv AS (SELECT c.closed, l.label, o.offset_s FROM (VALUES ('left'), ('right')) c(closed),
           (VALUES ('left'), ('right')) l(label), (SELECT unnest(range(0, 10)) AS offset_s) o),
e AS (SELECT t.site, t.x, conv.*, epoch_us(t.ts) - conv.offset_s * 1000000 AS us FROM t CROSS JOIN conv),
k AS (SELECT *, CASE WHEN closed = 'left' THEN us - ((us % 10000000) + 10000000) % 10000000
                     ELSE us + ((-us % 10000000) + 10000000) % 10000000 - 10000000 END AS edge FROM e),
blk AS (SELECT site, closed, label, offset_s,
          make_timestamp(CASE WHEN label = 'left' THEN edge ELSE edge + 10000000 END + offset_s * 1000000) AS ts,
          avg(x) AS c FROM k GROUP BY ALL),
j AS (SELECT blk.*, pub.temperature AS p FROM blk
      JOIN pub ON blk.site = pub.site AND CAST(blk.ts AS TIMESTAMPTZ) = pub.ts WHERE pub.temperature IS NOT NULL)
SELECT site, closed, label, CAST(offset_s AS INTEGER) AS offset_s, count(*) AS n, max(abs(p - c)) AS max_abs_err
FROM j GROUP BY ALL
"""

LAG_SCAN_SQL = "WITH" + _SITE_SAMPLES_CTE + f""",
c AS (SELECT site, {_BIN10} AS ts, avg(x) AS c FROM v WHERE name = 'wxt.env.temp' GROUP BY ALL),
pr AS (SELECT pub.site, pub.ts, pub.temperature AS p, c.c,
         row_number() OVER (PARTITION BY pub.site ORDER BY pub.ts) AS i
       FROM pub JOIN c ON pub.site = c.site AND pub.ts = c.ts WHERE pub.temperature IS NOT NULL),
lags AS (SELECT unnest(range(-3, 4)) AS k),
j AS (SELECT a.site, lags.k, abs(a.p - b.c) AS e FROM pr a CROSS JOIN lags
      JOIN pr b ON b.site = a.site AND b.i = a.i + lags.k)
SELECT site, CAST(k AS INTEGER) AS lag, count(*) AS n, avg(e) AS mean_abs_err, max(e) AS max_abs_err
FROM j GROUP BY site, k
"""

REPAIR_METADATA_SQL = f"""
WITH a AS (SELECT DISTINCT dataset, file, variable, units, standard_name, long_name, nullif(trim(units), '') AS u,
             nullif(trim(standard_name), '') AS s, nullif(trim(long_name), '') AS l FROM variable_attrs),
b AS (SELECT a.*,
        coalesce(s, (SELECT c.s FROM a c WHERE c.dataset = a.dataset AND c.variable = a.variable AND c.s IS NOT NULL
                     GROUP BY c.s ORDER BY count(*) DESC, c.s LIMIT 1)) AS s2,
        coalesce(l, (SELECT c.l FROM a c WHERE c.dataset = a.dataset AND c.variable = a.variable AND c.l IS NOT NULL
                     GROUP BY c.l ORDER BY count(*) DESC, c.l LIMIT 1)) AS l2 FROM a),
rule(name, allowed) AS (VALUES {", ".join(f"('{name}', {units})" for name, units, _, _ in METADATA_RULES)}),
r AS (SELECT b.*, rule.allowed FROM b LEFT JOIN rule ON rule.name = b.s2),
votes AS (SELECT r.file, r.variable, c.u, count(*) AS n FROM r JOIN a c ON c.dataset = r.dataset AND c.variable = r.variable
          WHERE c.u IS NOT NULL AND (r.allowed IS NULL OR list_contains(r.allowed, lower(c.u))) GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY file, variable ORDER BY n DESC, u) AS rank FROM votes),
e AS (SELECT r.*, CASE WHEN r.u IS NOT NULL AND (r.allowed IS NULL OR list_contains(r.allowed, lower(r.u))) THEN r.u
                       ELSE best.u END AS u2
      FROM r LEFT JOIN best ON best.file = r.file AND best.variable = r.variable AND best.rank = 1)
SELECT dataset, file, variable, u2 AS units, s2 AS standard_name, l2 AS long_name,
  u2 IS DISTINCT FROM units OR s2 IS DISTINCT FROM standard_name OR l2 IS DISTINCT FROM long_name AS changed
FROM e
"""
