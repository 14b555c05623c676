"""Wind vectors: components of the wind the vane reports it blowing *from*."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KNOTS_PER_MS = 1.943844
MS_PER_KNOT = 0.51444


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def u_component(speed: str | Column, direction_deg: str | Column) -> Column:
    """Eastward component ``-s * sin(d)``."""
    return -_col(speed) * F.sin(F.radians(_col(direction_deg)))


def v_component(speed: str | Column, direction_deg: str | Column) -> Column:
    """Northward component ``-s * cos(d)``."""
    return -_col(speed) * F.cos(F.radians(_col(direction_deg)))


def vector_speed(u: str | Column, v: str | Column) -> Column:
    return F.hypot(_col(u), _col(v))


def from_direction(u: str | Column, v: str | Column) -> Column:
    """Direction the wind blows from, degrees in [0, 360); null for a zero
    or incomplete vector (a calm has no direction)."""
    uu, vv = _col(u), _col(v)
    deg = F.pmod(F.degrees(F.atan2(-uu, -vv)), F.lit(360.0))
    # pmod can return exactly 360.0 for a tiny negative angle; wrap it to 0.
    deg = F.when(deg >= 360.0, deg - 360.0).otherwise(deg)
    return F.when(uu.isNull() | vv.isNull() | ((uu == 0) & (vv == 0)),
                  F.lit(None).cast("double")).otherwise(deg)


def sector(direction_deg: str | Column, sectors: int = 16, centred: bool = False) -> Column:
    """Compass sector index 0..sectors-1; sector 0 starts at north, or is
    centred on north when ``centred``. 360 wraps to sector 0."""
    width = 360.0 / sectors
    d = _col(direction_deg)
    if centred:
        d = d + F.lit(width / 2)
    s = F.floor(F.pmod(d, F.lit(360.0)) / F.lit(width)).cast("int")
    return F.when(s >= sectors, s - sectors).otherwise(s)


def angle_difference(a: str | Column, b: str | Column) -> Column:
    """Signed smallest difference ``a - b`` in degrees, in [-180, 180)."""
    return F.pmod(_col(a) - _col(b) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
