"""Exact quantiles by rank selection, for groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's
memory, and an ordered window over a group sorts all of them there. Here values fall
into narrow ranges whose order is known beforehand. Counting the values of each range
tells which range holds a wanted rank, and only those ranges are ordered. Quantiles
interpolate linearly between order statistics at position ``p * (N - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per factor e of a value, so a range is 0.005 % wide.
RANGES = 20_000
#: Smaller values, such as traces of a gas, share ranges of equal width.
SMALLEST = 1e-6


def value_range(x: Column, per_e: int = RANGES) -> Column:
    """Number of the range that holds ``x``; it never falls as ``x`` rises."""
    size = F.floor(F.log1p(F.abs(x) / F.lit(SMALLEST)) * F.lit(float(per_e)))
    return F.when(x < 0, -size - 1).otherwise(size)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: dict[str, float], with_range: bool = False, per_e: int = RANGES) -> DataFrame:
    """One row per key with ``n`` (non-null values) and one column per name
    in ``probs`` (plus ``min`` and ``max`` with ``with_range``); keys without
    values are absent.

    Repeated values are counted before the one exchange that holds all of them, and
    every later step reuses it. What else is shuffled is one row per range, and the
    values of the wanted ranges. Fewer ranges per factor e (``per_e``) suit many small
    groups, whose values would else have a range each.
    """
    x = F.col(value)
    hist = (df.where(x.isNotNull())
            .select(*keys, value_range(x, per_e).alias("__range"), x.alias("__x"))
            .groupBy(*keys, "__range", "__x").agg(F.count("*").alias("__c")))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (hist.groupBy(*keys, "__range")
              .agg(F.sum("__c").alias("__in"), F.min("__x").alias("__min"), F.max("__x").alias("__max"))
              .withColumn("__below", F.coalesce(F.sum("__in").over(before), F.lit(0)))
              .withColumn("__n", F.sum("__in").over(whole))
              .withColumn("__min", F.min("__min").over(whole)).withColumn("__max", F.max("__max").over(whole)))

    position = {name: F.lit(float(p)) * (F.col("__n") - 1) for name, p in probs.items()}
    held = F.lit(False)
    for at in position.values():
        for rank in (F.floor(at), F.ceil(at)):
            held = held | ((F.col("__below") <= rank) & (rank < F.col("__below") + F.col("__in")))
    wanted = ranges.where(held).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("__range").alias("__wanted"),
        "__below", "__n", "__min", "__max")
    # Null-safe, so that no filter is inferred for one use of the shared exchange alone.
    same = F.col("__range").eqNullSafe(F.col("__wanted"))
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    upto = Window.partitionBy(*keys, "__range").orderBy("__x").rowsBetween(Window.unboundedPreceding, 0)
    ordered = hist.join(wanted, same).withColumn("__cum", F.col("__below") + F.sum("__c").over(upto))

    aggs = []
    for name, at in position.items():
        lo, hi = F.floor(at), F.ceil(at)
        aggs += [F.min(F.when(F.col("__cum") > lo, F.col("__x"))).alias(f"__lo_{name}"),
                 F.min(F.when(F.col("__cum") > hi, F.col("__x"))).alias(f"__hi_{name}"),
                 F.max(at - lo).alias(f"__f_{name}")]
    out = ordered.groupBy(*keys).agg(F.max("__n").alias("n"), F.max("__min").alias("min"), F.max("__max").alias("max"), *aggs)
    cols = [F.col(f"__lo_{k}") + F.col(f"__f_{k}") * (F.col(f"__hi_{k}") - F.col(f"__lo_{k}"))
            for k in probs]
    extra = ["min", "max"] if with_range else []
    return out.select(*keys, "n", *[c.alias(k) for c, k in zip(cols, probs)], *extra)
