"""Usage before and after a purchase, relative to each buyer's own date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["circle", "msisdn"]


def first_purchases(bonus: DataFrame) -> DataFrame:
    """circle, msisdn, amount and day_0, the date of the first bonus recharge of that amount."""
    return bonus.groupBy(*KEY, "amount").agg(F.min("event_date").alias("day_0"))


def daily_sums(usage: DataFrame, date: str, measures: dict[str, str]) -> DataFrame:
    """One row per subscriber and day: ``measures`` maps output names to columns; nulls count as 0.

    Summing by day first leaves even the busiest line a few rows a month.
    """
    return usage.groupBy(*KEY, F.col(date).alias("day")).agg(
        *[F.sum(F.coalesce(F.col(column), F.lit(0.0))).alias(name) for name, column in measures.items()])


def usage_lift(purchases: DataFrame, daily: list[DataFrame], measures: list[str], days: int = 14) -> DataFrame:
    """Mean usage per buyer in the ``days`` before day 0 and in as many from day 0 on.

    Returns one row per circle and amount: n_buyers and, for each measure,
    ``<measure>_before`` and ``<measure>_after``. Buyers without usage count as 0.
    """
    usage = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), daily)
    offset = F.datediff("day", "day_0")
    near = purchases.join(usage, KEY, "left").withColumn("_offset", offset)
    before, after = F.col("_offset").between(-days, -1), F.col("_offset").between(0, days - 1)
    periods = {f"{m}_{name}": F.sum(F.when(period, F.col(m)))
               for m in measures for name, period in (("before", before), ("after", after))}
    per_buyer = near.groupBy(*KEY, "amount").agg(*[total.alias(name) for name, total in periods.items()])
    return per_buyer.groupBy("circle", "amount").agg(
        F.count(F.lit(1)).alias("n_buyers"), *[F.avg(F.coalesce(F.col(name), F.lit(0.0))).alias(name) for name in periods])
