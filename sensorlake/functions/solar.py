"""Sun position from the published NOAA solar calculator equations (after
Meeus, Astronomical Algorithms), as column expressions.

Accuracy is a small fraction of a degree for dates near the present, which
is ample for separating day from night and binning by sun position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _rad(x: Column) -> Column:
    return F.radians(x)


def with_solar_position(df: DataFrame, ts: str, lat: str, lon: str,
                        azimuth: str = "azimuth", elevation: str = "elevation") -> DataFrame:
    """Add azimuth (degrees clockwise from north, [0, 360)) and apparent
    elevation (degrees, refraction included) for UTC instants.

    The terms are computed in stages, one column each, so every term is
    evaluated once per row and the generated code stays small; the stage
    columns are dropped at the end."""
    p = "__sun_"

    def c(name: str) -> Column:
        return F.col(p + name)

    secs = F.unix_micros(F.col(ts)) / F.lit(1e6)
    d = df.withColumn(p + "secs", secs)
    d = d.withColumn(p + "jc", (c("secs") / F.lit(86400.0) + F.lit(2440587.5 - 2451545.0)) / F.lit(36525.0))
    jc = c("jc")
    d = d.select("*",
                 F.pmod(F.lit(280.46646) + jc * (F.lit(36000.76983) + jc * F.lit(0.0003032)),
                        F.lit(360.0)).alias(p + "L"),
                 (F.lit(357.52911) + jc * (F.lit(35999.05029) - F.lit(0.0001537) * jc)).alias(p + "M"),
                 (F.lit(0.016708634) - jc * (F.lit(0.000042037) + F.lit(0.0000001267) * jc)).alias(p + "e"),
                 (F.lit(125.04) - F.lit(1934.136) * jc).alias(p + "omega"))
    m = _rad(c("M"))
    d = d.withColumn(p + "C", F.sin(m) * (F.lit(1.914602) - jc * (F.lit(0.004817) + F.lit(0.000014) * jc))
                     + F.sin(F.lit(2.0) * m) * (F.lit(0.019993) - F.lit(0.000101) * jc)
                     + F.sin(F.lit(3.0) * m) * F.lit(0.000289))
    d = d.select("*",
                 (c("L") + c("C") - F.lit(0.00569) - F.lit(0.00478) * F.sin(_rad(c("omega")))).alias(p + "app"),
                 (F.lit(23.0) + (F.lit(26.0) + (F.lit(21.448) - jc * (F.lit(46.815) + jc * (
                     F.lit(0.00059) - jc * F.lit(0.001813)))) / F.lit(60.0)) / F.lit(60.0)
                  + F.lit(0.00256) * F.cos(_rad(c("omega")))).alias(p + "obl"))
    d = d.select("*",
                 F.degrees(F.asin(F.sin(_rad(c("obl"))) * F.sin(_rad(c("app"))))).alias(p + "decl"),
                 F.pow(F.tan(_rad(c("obl") / F.lit(2.0))), 2).alias(p + "y"))
    y, e, lr = c("y"), c("e"), _rad(c("L"))
    d = d.withColumn(p + "eqt", F.lit(4.0) * F.degrees(
        y * F.sin(F.lit(2.0) * lr) - F.lit(2.0) * e * F.sin(m)
        + F.lit(4.0) * e * y * F.sin(m) * F.cos(F.lit(2.0) * lr)
        - F.lit(0.5) * y * y * F.sin(F.lit(4.0) * lr) - F.lit(1.25) * e * e * F.sin(F.lit(2.0) * m)))
    d = d.withColumn(p + "tst", F.pmod(F.pmod(c("secs"), F.lit(86400.0)) / F.lit(60.0) + c("eqt")
                                       + F.lit(4.0) * F.col(lon), F.lit(1440.0)))
    d = d.withColumn(p + "ha", F.when(c("tst") / 4 < 0, c("tst") / 4 + 180).otherwise(c("tst") / 4 - 180))
    la, dr = _rad(F.col(lat)), _rad(c("decl"))
    d = d.withColumn(p + "zen", F.degrees(F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), (
        F.sin(la) * F.sin(dr) + F.cos(la) * F.cos(dr) * F.cos(_rad(c("ha")))))))))
    d = d.withColumn(p + "el", F.lit(90.0) - c("zen"))
    d = d.withColumn(p + "te", F.tan(_rad(c("el"))))
    el, te = c("el"), c("te")
    refr = (F.when(el > 85, F.lit(0.0))
            .when(el > 5, F.lit(58.1) / te - F.lit(0.07) / F.pow(te, 3) + F.lit(0.000086) / F.pow(te, 5))
            .when(el > -0.575, F.lit(1735.0) + el * (F.lit(-518.2) + el * (
                F.lit(103.4) + el * (F.lit(-12.79) + el * F.lit(0.711)))))
            .otherwise(F.lit(-20.772) / te)) / F.lit(3600.0)
    zr = _rad(c("zen"))
    az0 = F.degrees(F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), (
        F.sin(la) * F.cos(zr) - F.sin(dr)) / (F.cos(la) * F.sin(zr))))))
    d = d.withColumn(p + "az0", az0)
    az = F.when(c("ha") > 0, F.pmod(c("az0") + 180, F.lit(360.0))).otherwise(
        F.pmod(F.lit(540.0) - c("az0"), F.lit(360.0)))
    d = d.select("*", az.alias(azimuth), (el + refr).alias(elevation))
    return d.drop(*[col for col in d.columns if col.startswith(p)])


COMPASS_8 = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def compass_label(azimuth: str | Column) -> Column:
    """Eight-point compass label of an azimuth (45-degree sectors centred on north)."""
    idx = F.floor(F.pmod(_c(azimuth) + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
    return F.element_at(F.array(*[F.lit(s) for s in COMPASS_8]), F.least(idx, F.lit(7)) + 1)
