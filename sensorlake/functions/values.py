"""Reading values: coercion of raw text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value sentinel written by the instruments.
SENTINEL = -9999.9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(text: str | Column) -> Column:
    """Trimmed text read as a double; null when it does not parse.

    Casting alone would also read Java literals: ``5d`` and ``5f`` as 5, ``0x1p3`` as 8.
    Each step names the text once, since optimised plans repeat what is named twice.
    """
    kept = F.replace(F.lower(F.trim(_col(text))), F.lit("inf"), F.lit("INF"))
    return F.translate(kept, "dfx", "???").try_cast("double")


def reading(text: str | Column, sentinel: float = SENTINEL) -> Column:
    """A usable measurement: parsed, with NaN and the sentinel made null."""
    return F.nullif(F.nanvl(to_number(text), F.lit(None).cast("double")), F.lit(sentinel))


def is_valid(text: str | Column, sentinel: float = SENTINEL) -> Column:
    """True when the text is a usable measurement (never null)."""
    return reading(text, sentinel).isNotNull()


def nan_to_null(c: str | Column) -> Column:
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
