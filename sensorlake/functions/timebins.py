"""Time-bin arithmetic on microsecond timestamps.

Bins are aligned to the Unix epoch and computed with integer arithmetic on
``unix_micros``, which is independent of the session time zone and stays in
generated code (no window struct, no Expand). Operators assume the session
time zone is UTC (``sensorlake.session.build_session`` pins it) wherever a
timestamp is rendered as wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_US = 86_400 * MICROS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_bin(ts: str | Column, seconds: float, offset_s: float = 0) -> Column:
    """Left edge of the left-closed bin ``[e, e + seconds)`` holding ``ts``;
    edges are ``offset_s + k * seconds`` after the epoch."""
    width = int(round(seconds * MICROS))
    off = int(round(offset_s * MICROS))
    us = F.unix_micros(_col(ts)) - F.lit(off)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)) + F.lit(off))


def ceil_bin(ts: str | Column, seconds: float, offset_s: float = 0) -> Column:
    """Right edge of the right-closed bin ``(e - seconds, e]`` holding ``ts``."""
    width = int(round(seconds * MICROS))
    off = int(round(offset_s * MICROS))
    us = F.unix_micros(_col(ts)) - F.lit(off)
    return F.timestamp_micros(us + F.pmod(-us, F.lit(width)) + F.lit(off))


def day_index(ts: str | Column) -> Column:
    """Whole UTC days since the epoch; a cheap, time-zone-free day key."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_US)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(day_index(ts).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds, with microsecond precision, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def bin_grid(first: str | Column, last: str | Column, seconds: int) -> Column:
    """Array of every bin start from ``first`` to ``last`` inclusive."""
    return F.sequence(_col(first), _col(last), F.expr(f"INTERVAL {int(seconds)} SECONDS"))


def local_wall_time(ts: str | Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` as ``timestamp_ntz``: for calendar grouping
    and display, never a join key (the autumn hour repeats)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def micros_to_ts(us: Column) -> Column:
    return F.timestamp_micros(us.cast("long"))
