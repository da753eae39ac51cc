"""Frequent itemsets of bonus baskets, and the rules and offers that follow from them.

Itemsets are mined with MLlib's parallel FP-Growth. Support is relative to the
baskets supplied (the cohort of one circle): an itemset is frequent when at
least ceil(min_support * n) baskets contain it. All results stay distributed;
nothing is printed or collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepaidlens.operators.baskets import sort_tagged

# Parts into which the members of one basket are split when they get their offers.
MEMBER_PARTS = 16


def frequent_itemsets(baskets: DataFrame, items_col: str = "items", min_support: float = 0.01,
                      partitions: int | None = None) -> DataFrame:
    """items, freq for every itemset contained in enough baskets."""
    fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    return fp.fit(baskets.select(items_col)).freqItemsets


def itemsets_by_circle(baskets: DataFrame, min_support: float = 0.01,
                       order: str = "numeric", partitions: int | None = None) -> DataFrame:
    """Mines each circle's baskets separately (support is per circle):
    circle, items (ordered), freq.

    Reads ``baskets`` once per circle found there, so they should be written
    or checkpointed.
    """
    circles = [r["circle"] for r in baskets.select("circle").distinct().orderBy("circle").collect()]
    empty = baskets.select("circle", "items", F.lit(0).cast("long").alias("freq")).limit(0)
    parts = [empty]
    for circle in circles:
        found = frequent_itemsets(baskets.where(F.col("circle").eqNullSafe(F.lit(circle))), "items",
                                  min_support, partitions)
        ordered = F.sort_array("items") if order == "numeric" else sort_tagged(F.col("items"))
        parts.append(found.select(F.lit(circle).alias("circle"), ordered.alias("items"), "freq"))
    return reduce(DataFrame.unionByName, parts)


def keep_frequent_tags(member_counts: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Purchase counts cut down to what repeat-purchase itemsets can hold.

    Takes (circle, msisdn, amount, n) rows. An amount bought n times stands for
    the items ``amount_1`` to ``amount_n``; those held by too few members are in
    no frequent itemset. ``n`` is lowered to the last frequent one, be it 0, so
    a line that recharges all day long gets no longer a basket than others.
    Every member keeps a row and so counts toward the support.
    """
    members = member_counts.groupBy("circle").agg(F.count_distinct("msisdn").alias("_members"))
    at_least = Window.partitionBy("circle", "amount").orderBy(F.desc("n"))
    holders = (member_counts.groupBy("circle", "amount", "n").agg(F.count(F.lit(1)).alias("_holders"))
               .withColumn("_holders", F.sum("_holders").over(at_least)))
    most = (holders.join(members, "circle").where(F.col("_holders") >= F.ceil(min_support * F.col("_members")))
            .groupBy("circle", "amount").agg(F.max("n").alias("_most")))
    return (member_counts.join(most, ["circle", "amount"], "left")
            .select("circle", "msisdn", "amount", F.least("n", F.coalesce("_most", F.lit(0))).alias("n")))


def association_rules(itemsets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every rule with one consequent whose items together are frequent.

    Takes the itemsets (circle, ascending items, freq) and the number of
    baskets per circle (circle, n). Returns circle, antecedent, consequent,
    freq (baskets with all items), confidence (their share of the baskets with
    the antecedent) and lift (confidence over the consequent's share of all
    baskets). Parts of a frequent itemset are frequent, so both are on the list.
    """
    item = F.explode("items").alias("consequent")
    splits = (itemsets.where(F.size("items") > 1).select("circle", "items", "freq", item)
              .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    antecedents = itemsets.select("circle", F.col("items").alias("antecedent"), F.col("freq").alias("_with_antecedent"))
    singles = itemsets.where(F.size("items") == 1).select(
        "circle", F.col("items")[0].alias("consequent"), F.col("freq").alias("_with_consequent"))
    confidence = F.col("freq") / F.col("_with_antecedent")
    return (splits.join(antecedents, ["circle", "antecedent"]).join(singles, ["circle", "consequent"])
            .join(sizes.select("circle", "n"), "circle")
            .select("circle", "antecedent", "consequent", "freq", confidence.alias("confidence"),
                    (confidence / (F.col("_with_consequent") / F.col("n"))).alias("lift")))


def basket_offers(baskets: DataFrame, rules: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` amounts for every distinct basket (circle, items) that its owners have not bought.

    A rule applies when the basket holds its whole antecedent but not its
    consequent; an amount scores the highest confidence of its rules. Rules meet
    baskets at one item of the antecedent only, so each pair meets once. Amounts
    up to 0 are never offered. Equal scores go to the smaller amount.

    Returns circle, items, amount, score, rank.
    """
    distinct = baskets.select("circle", "items").distinct()
    by_item = distinct.select("circle", "items", F.explode("items").alias("_item"))
    useful = rules.where(F.col("consequent") > 0).select(
        "circle", "antecedent", "consequent", "confidence", F.element_at("antecedent", -1).alias("_item"))
    matches = by_item.join(useful, ["circle", "_item"]).where(
        (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent")))
    scored = (matches.groupBy("circle", "items", F.col("consequent").alias("amount"))
              .agg(F.max("confidence").alias("score")))
    best = Window.partitionBy("circle", "items").orderBy(F.desc("score"), F.asc("amount"))
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n)


def member_offers(baskets: DataFrame, offers: DataFrame, parts: int = MEMBER_PARTS) -> DataFrame:
    """The offers of each member's basket: circle, msisdn, amount, score, rank.

    One basket, such as a single popular amount, may belong to a large share of
    all members. They are split into ``parts``, each with its copy of the offers.
    """
    split = baskets.withColumn("_part", F.pmod(F.xxhash64("msisdn"), F.lit(parts)))
    copies = (offers.groupBy("circle", "items").agg(F.collect_list(F.struct("amount", "score", "rank")).alias("_offers"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    return (split.join(copies, ["circle", "items", "_part"])
            .select("circle", "msisdn", F.inline("_offers").alias("amount", "score", "rank")))


def popular_offers(baskets: DataFrame, offers: DataFrame) -> DataFrame:
    """For each member as many offers as in ``offers``, but simply the amounts that most baskets hold.

    Amounts in the member's own basket and those up to 0 are left out; equal
    numbers of baskets go to the smaller amount. Returns circle, msisdn, amount, rank.
    """
    holders = (baskets.select("circle", F.explode("items").alias("amount")).where("amount > 0")
               .groupBy("circle", "amount").agg(F.count(F.lit(1)).alias("_n")))
    ranking = holders.groupBy("circle").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("n"), "amount"))).alias("_ranking"))
    asked = offers.groupBy("circle", "msisdn").agg(F.count(F.lit(1)).cast("int").alias("_asked"))
    # No basket can hold more of the first amounts than it has items.
    first = F.slice(F.col("_ranking")["amount"], F.lit(1), F.size("items") + F.col("_asked"))
    offered = F.slice(F.array_except(first, F.col("items")), F.lit(1), F.col("_asked"))
    return (baskets.join(asked, ["circle", "msisdn"]).join(ranking, "circle")
            .select("circle", "msisdn", F.posexplode(offered).alias("_at", "amount"))
            .select("circle", "msisdn", "amount", (F.col("_at") + 1).alias("rank")))


def offers_taken(offers: DataFrame, popular: DataFrame, purchases: DataFrame) -> DataFrame:
    """How many offers of each rank were bought, next to the popular ones.

    Returns circle, rank, n_offers, n_taken, taken_share, n_popular_taken, popular_share.
    """
    columns = ["circle", "msisdn", "amount", "rank"]
    both = (offers.select(*columns, F.lit(False).alias("_popular"))
            .unionByName(popular.select(*columns, F.lit(True).alias("_popular"))))
    bought = purchases.select("circle", "msisdn", "amount").distinct().withColumn("_taken", F.lit(True))
    n_offers = F.count_if(~F.col("_popular"))
    n_taken = F.count_if(F.col("_taken") & ~F.col("_popular"))
    n_popular_taken = F.count_if(F.col("_taken") & F.col("_popular"))
    return (both.join(bought, ["circle", "msisdn", "amount"], "left").groupBy("circle", "rank")
            .agg(n_offers.alias("n_offers"), n_taken.alias("n_taken"), (n_taken / n_offers).alias("taken_share"),
                 n_popular_taken.alias("n_popular_taken"), (n_popular_taken / n_offers).alias("popular_share")))


def report_line(items: Column, freq: Column) -> Column:
    """``[a,b], freq``: the printable form of an itemset."""
    return F.format_string("[%s], %d", F.array_join(F.transform(items, lambda x: x.cast("string")), ","),
                           freq)
