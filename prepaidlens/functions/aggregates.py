"""Reusable distributed aggregates.

``exact_quantiles`` computes interpolated exact quantiles without gathering a
group's values into one task. Equal values are counted first, so a value that
fills most of a column is one row. The counts are then summed in buckets of
nearby values, and only the buckets that hold a wanted rank are looked into.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of a value, and more than all doublings of a double can fill.
BUCKETS_PER_DOUBLING = 1024
ALL_BUCKETS = 1 << 21


def value_bucket(value: Column) -> Column:
    """A whole number that never falls as ``value`` (a double) rises.

    Values less than about 0.07 % apart can share a bucket. NaN, which sorts
    last, has the highest one.
    """
    size = F.least(F.floor(F.log2(F.abs(value)) * BUCKETS_PER_DOUBLING), F.lit(ALL_BUCKETS)) + ALL_BUCKETS
    return (F.when(F.isnan(value), F.lit(3 * ALL_BUCKETS)).when(value == 0, F.lit(0))
            .when(value > 0, size).otherwise(-size).cast("long"))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group.

    For the n non-null values of a group sorted ascending, x_1..x_n, and a
    fraction p: h = (n - 1) * p and the quantile is
    x_(floor h + 1) + (h - floor h) * (x_(floor h + 2) - x_(floor h + 1)).
    Returns one row per group with at least one non-null value: the group
    columns and one double column per entry of ``probs``.
    """
    g = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*g, F.col(value_col).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_count"))
              .withColumn("_bucket", value_bucket(F.col("_v"))))

    def before(window, order: str) -> Column:
        earlier = window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_count").over(earlier), F.lit(0))

    group = Window.partitionBy(*g)
    buckets = (counts.groupBy(*g, "_bucket").agg(F.sum("_count").alias("_count"))
               .withColumn("_n", F.sum("_count").over(group))
               .withColumn("_before", before(group, "_bucket")))

    place = {name: (F.col("_n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    low = {name: F.floor(h) + 1 for name, h in place.items()}
    high = {name: F.least(rank + 1, F.col("_n")) for name, rank in low.items()}

    def holds(rank: Column) -> Column:
        return (rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_count"))

    wanted = buckets.where(reduce(or_, map(holds, [*low.values(), *high.values()])))
    ranked = (counts.join(wanted.drop("_count"), [*g, "_bucket"])
              .withColumn("_before", F.col("_before") + before(Window.partitionBy(*g, "_bucket"), "_v")))

    ends = [F.max(F.when(holds(rank), F.col("_v"))).alias(f"_{side}_{name}")
            for side, ranks in (("low", low), ("high", high)) for name, rank in ranks.items()]
    found = ranked.groupBy(*g, "_n").agg(*ends)
    return found.select(*g, *[
        (F.col(f"_low_{name}") + (h - F.floor(h)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name, h in place.items()])
