"""Physical formulas used by the derived products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Buck (1981, 1996) saturation vapour pressure coefficients (P, A, B, C):
# over water for T > 0 degC, over ice otherwise.
BUCK_WATER = (6.1121, 18.678, 234.5, 257.14)
BUCK_ICE = (6.1115, 23.036, 333.7, 279.82)

# Placeholder sap-flow wood parameters: wound-correction polynomial b, c, d,
# wood density, water content and sapwood area (cm2).
SAP_DEFAULTS = dict(b=1.7304, c=-0.0013, d=0.0002, rho=0.55, m=1.0, area_cm2=100.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _buck(t: Column, coef: tuple[float, float, float, float]) -> Column:
    p, a, b, c = coef
    return F.lit(p) * F.exp((F.lit(a) - t / F.lit(b)) * t / (F.lit(c) + t))


def saturation_vapour_pressure(temp_c: str | Column) -> Column:
    """Saturation vapour pressure in hPa by the Buck equations."""
    t = _col(temp_c)
    return F.when(t > 0, _buck(t, BUCK_WATER)).otherwise(_buck(t, BUCK_ICE))


def vapour_pressure_deficit(temp_c: str | Column, rh_pct: str | Column) -> Column:
    """VPD in hPa; null when either input is null."""
    t, rh = _col(temp_c), _col(rh_pct)
    vpd = saturation_vapour_pressure(t) * (F.lit(1.0) - rh / F.lit(100.0))
    return F.when(t.isNull() | rh.isNull(), F.lit(None).cast("double")).otherwise(vpd)


def sap_flux_columns(v: str | Column, b: float, c: float, d: float, rho: float,
                     m: float, area_cm2: float) -> dict[str, Column]:
    """Wound-corrected velocity, sap flux density and mass flow (kg/h)."""
    vv = _col(v)
    vc = F.lit(b) * vv + F.lit(c) * vv * vv + F.lit(d) * vv * vv * vv
    vs = vc * F.lit(rho) * F.lit((1200.0 + 4182.0 * m) / 4182.0)
    kg_h = vs * F.lit(area_cm2) / F.lit(1000.0)
    return {"vc": vc, "vs": vs, "kg_h": kg_h}


def net_radiation(sw_in: str | Column, sw_out: str | Column,
                  lw_in: str | Column, lw_out: str | Column) -> Column:
    """(SWin - SWout) + (LWin - LWout); null if any part is null."""
    return (_col(sw_in) - _col(sw_out)) + (_col(lw_in) - _col(lw_out))


def heat_index(temp_f: Column, humidity: Column) -> Column:
    """Apparent temperature in shade in degrees Fahrenheit, by the National Weather Service's
    regression with its two adjustments, or its simple formula below 80 degrees."""
    t, r = temp_f, humidity
    simple = (t + F.lit(0.5) * (t + 61 + F.lit(1.2) * (t - 68) + F.lit(0.094) * r)) / 2
    full = (F.lit(-42.379) + F.lit(2.04901523) * t + F.lit(10.14333127) * r - F.lit(0.22475541) * t * r
            - F.lit(0.00683783) * t * t - F.lit(0.05481717) * r * r + F.lit(0.00122874) * t * t * r
            + F.lit(0.00085282) * t * r * r - F.lit(0.00000199) * t * t * r * r)
    dry = F.when((r < 13) & t.between(80, 112), (13 - r) / 4 * F.sqrt((17 - F.abs(t - 95)) / 17)).otherwise(0.0)
    damp = F.when((r > 85) & t.between(80, 87), (r - 85) / 10 * (87 - t) / 5).otherwise(0.0)
    return F.when(simple < 80, simple).otherwise(full - dry + damp)


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column,
                 lon2: str | Column, radius_km: float = 6371.0) -> Column:
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
