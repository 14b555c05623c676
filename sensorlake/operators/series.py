"""Generic time-series building blocks: bin means, first or last readings
per series, floor masks, calendar selections and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebins import floor_bin, local_wall_time


def resample_mean(df: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str],
                  seconds: int, counts: bool = False) -> DataFrame:
    """Null-skipping mean of each value column in left-closed, left-labelled
    bins of ``seconds`` per key (empty bins are absent), with ``counts`` also
    the number of values as ``n_<column>``."""
    return df.groupBy(*keys, floor_bin(ts, seconds).alias("bin_ts")).agg(
        *[F.avg(v).alias(v) for v in values], *[F.count(v).alias(f"n_{v}") for v in values if counts])


def head_tail(df: DataFrame, keys: Sequence[str], ts: str, n: int, newest: bool = False) -> DataFrame:
    """Rows at the first (or, with ``newest``, last) ``n`` distinct times of
    every series, ties included, with their ``rank``. The rank filter is
    planned as a per-partition group limit before the exchange."""
    order = F.col(ts).desc() if newest else F.col(ts).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)


def mask_floor(value: str | Column, floor: float = 0.001) -> Column:
    """Keep values strictly above a detection floor; others become null (a
    mask, not a clip)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v > floor, v)


def calendar_filter(df: DataFrame, ts: str, year: int | None = None, months: Sequence[int] | None = None,
                    hours: Sequence[int] | None = None, month_days: tuple[str, str] | None = None,
                    tz: str | None = None) -> DataFrame:
    """Select a year, months, hours of day or an inclusive ``MM-dd`` range,
    on UTC time or, with ``tz``, on local wall time."""
    t = local_wall_time(ts, tz) if tz else F.col(ts)
    if year is not None:
        df = df.where(F.year(t) == year)
    if months is not None:
        df = df.where(F.month(t).isin(list(months)))
    if hours is not None:
        df = df.where(F.hour(t).isin(list(hours)))
    if month_days is not None:
        df = df.where(F.date_format(t, "MM-dd").between(*month_days))
    return df


# Display order of compute-host roles in health reports; others follow
# alphabetically.
ROLE_ORDER = ["nxcore", "rpi", "rpi.lorawan", "nxagent"]


def order_report(df: DataFrame, by: Sequence[str | Column], priority: tuple[str, Sequence[str]] | None = None,
                 descending: Sequence[str] = ()) -> DataFrame:
    """Order a (small) report: optionally first by a priority list on one
    column (unlisted values after, alphabetically), then by ``by``;
    columns named in ``descending`` sort largest first."""
    keys: list[Column] = []
    if priority is not None:
        col, values = priority
        pos = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(col))
        keys += [F.when(pos > 0, pos).asc_nulls_last(), F.col(col).asc_nulls_last()]
    for b in by:
        c = F.col(b) if isinstance(b, str) else b
        keys.append(c.desc_nulls_last() if isinstance(b, str) and b in descending else c.asc_nulls_last())
    return df.orderBy(*keys)
