"""Per-subscriber recharge baskets built from (circle, msisdn, amount, n) rows.

Lists are assembled from the distinct amounts of a subscriber (bounded by the
number of denominations), never from raw recharge rows, so even the bulk line
builds its list from a handful of (amount, count) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["circle", "msisdn"]


def _pairs(member_counts: DataFrame) -> DataFrame:
    """(circle, msisdn, pairs): amounts with their counts, ascending by amount."""
    return (member_counts.groupBy(*KEY)
            .agg(F.sort_array(F.collect_list(F.struct("amount", "n"))).alias("pairs")))


def amount_lists(member_counts: DataFrame) -> DataFrame:
    """Every bonus amount per member, repeats kept, ascending."""
    return _pairs(member_counts).select(
        *KEY,
        F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["amount"], p["n"].cast("int"))))
        .alias("amounts"))


def baskets(member_counts: DataFrame) -> DataFrame:
    """Distinct bonus amounts per member, ascending numerically."""
    return (member_counts.groupBy(*KEY)
            .agg(F.sort_array(F.collect_list("amount")).alias("items")))


def combo_label(items: Column, sep: str = "_") -> Column:
    """Amounts (already ascending) written as integers joined by ``sep``."""
    return F.array_join(F.transform(items, lambda x: x.cast("string")), sep)


def combos(member_counts: DataFrame) -> DataFrame:
    """Each member's combination label, such as ``25_149`` or ``-25_0_49``."""
    return baskets(member_counts).select(*KEY, combo_label(F.col("items")).alias("rchg_p"))


def tagged_baskets(member_counts: DataFrame) -> DataFrame:
    """Baskets with repeat purchases numbered: ``v_1 .. v_c`` for an amount
    bought c times (be it 0), ordered by amount then tag."""
    return _pairs(member_counts).select(
        *KEY,
        F.flatten(F.transform(
            "pairs",
            lambda p: F.transform(F.array_repeat(p["amount"], p["n"].cast("int")),
                                  lambda amount, k: F.concat(amount.cast("string"), F.lit("_"),
                                                             (k + 1).cast("string")))))
        .alias("items"))


def sort_tagged(items: Column) -> Column:
    """Orders tagged items ``v_k`` by amount numerically, then by tag number."""
    keyed = F.transform(items, lambda x: F.struct(
        F.split(x, "_").getItem(0).cast("bigint").alias("v"),
        F.split(x, "_").getItem(1).cast("int").alias("k"),
        x.alias("item")))
    return F.transform(F.array_sort(keyed), lambda s: s["item"])


def basket_size_distribution(basket_df: DataFrame) -> DataFrame:
    """Members per (circle, basket size) and their share of the circle."""
    sized = basket_df.select("circle", F.size("items").alias("basket_size"))
    counts = sized.groupBy("circle", "basket_size").agg(F.count(F.lit(1)).alias("n_subscribers"))
    totals = counts.groupBy("circle").agg(F.sum("n_subscribers").alias("_members"))
    return (counts.join(totals, "circle")
            .select("circle", "basket_size", "n_subscribers",
                    (F.col("n_subscribers") / F.col("_members")).alias("share")))
