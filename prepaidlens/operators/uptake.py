"""How bonus products are taken up: who buys them, in which order, how long they last and whether they pay."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaidlens.functions.dates import month_start

KEY = ["circle", "msisdn"]
PROFILE = ["plan_code", "handset_class", "value_band"]


def recharge_waits(recharges: DataFrame, last_day: dt.date) -> DataFrame:
    """The days from each bonus purchase to the buyer's next recharge of any kind.

    Takes recharges with ``is_bonus``. Returns circle, msisdn, amount, days and
    ``ended``; a wait without a next recharge is cut off at ``last_day``. The
    recharges are first reduced to one row per subscriber and date, so the
    busiest line has no more rows than the period has days.
    """
    daily = recharges.groupBy(*KEY, "event_date").agg(
        F.collect_set(F.when(F.col("is_bonus"), F.col("amount"))).alias("_bought"))
    following = F.lead("event_date").over(Window.partitionBy(*KEY).orderBy("event_date"))
    return (daily.withColumn("_next", following)
            .select(*KEY, F.explode("_bought").alias("amount"),
                    F.datediff(F.coalesce("_next", F.lit(last_day)), "event_date").alias("days"),
                    F.col("_next").isNotNull().alias("ended")))


def share_still_waiting(waits: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the waits per circle and amount, one row per day on which some ended.

    Returns circle, amount, day, n_waiting (waits at least that long), n_ended
    and share_waiting. Cut-off waits count as waiting for as long as they were seen.
    """
    by_length = waits.groupBy("circle", "amount", F.col("days").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("ended").alias("n_ended"))
    longest_first = Window.partitionBy("circle", "amount").orderBy(F.desc("day"))
    shortest_first = Window.partitionBy("circle", "amount").orderBy("day")
    return (by_length.withColumn("n_waiting", F.sum("_n").over(longest_first)).where("n_ended > 0")
            .withColumn("share_waiting", F.product(1 - F.col("n_ended") / F.col("n_waiting")).over(shortest_first))
            .select("circle", "amount", "day", "n_waiting", "n_ended", "share_waiting"))


def spend_effect(recharges: DataFrame, subscribers: DataFrame, before: dt.date, bought: dt.date,
                 after: dt.date) -> DataFrame:
    """What buyers of a bonus product spend more than like subscribers who bought none.

    Compares the months ``before`` and ``after`` (first days) for subscribers
    without a bonus recharge in ``before``. Those with one in ``bought`` are the
    buyers. Each is compared with the mean of all others of the circle with as
    many recharges in ``before``; buyers without such others are left out.

    Returns circle, amount, n_buyers, mean_change, expected_change, effect and
    standard_effect (the same for standard recharges only).
    """
    month = month_start("event_date")
    sign = F.when(month == F.lit(after), 1).when(month == F.lit(before), -1).otherwise(0)
    sums = recharges.groupBy(*KEY).agg(
        F.sum(sign * F.col("amount")).alias("change"),
        F.sum(F.when(~F.col("is_bonus"), sign * F.col("amount"))).alias("standard_change"),
        F.count_if(month == F.lit(before)).alias("n_before"),
        F.count_if((month == F.lit(before)) & F.col("is_bonus")).alias("_bonus_before"),
        F.collect_set(F.when((month == F.lit(bought)) & F.col("is_bonus"), F.col("amount"))).alias("_bought"))
    rows = (subscribers.join(sums, KEY, "left").fillna(0)
            .where("_bonus_before = 0").withColumn("_bought", F.coalesce("_bought", F.array())))
    expected = (rows.where(F.size("_bought") == 0).groupBy("circle", "n_before")
                .agg(F.avg("change").alias("_expected"), F.avg("standard_change").alias("_expected_standard")))
    buyers = (rows.where(F.size("_bought") > 0).join(expected, ["circle", "n_before"])
              .withColumn("amount", F.explode("_bought")))
    mean_change, expected_change = F.avg("change"), F.avg("_expected")
    return buyers.groupBy("circle", "amount").agg(
        F.count(F.lit(1)).alias("n_buyers"), mean_change.alias("mean_change"),
        expected_change.alias("expected_change"), (mean_change - expected_change).alias("effect"),
        (F.avg("standard_change") - F.avg("_expected_standard")).alias("standard_effect"))


def uptake_by_profile(subscribers: DataFrame, buyers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of buyers by tariff plan, handset and value band, with all subtotals.

    One row per circle, subset of the three attributes (named in ``grouped_by``)
    and combination of values; attributes outside the subset are null. A missing
    value forms a group of its own. A subscriber with several profiles counts
    once in every group that it fits.
    """
    marked = (subscribers.join(buyers.select(*KEY).distinct().withColumn("_bought", F.lit(1)), KEY, "left")
              .join(profiles.select("msisdn", *PROFILE), "msisdn"))
    subsets = [list(subset) for size in range(len(PROFILE) + 1) for subset in combinations(PROFILE, size)]
    name = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in PROFILE])
    # One row per group and subscriber first, so that a large group is counted in parts.
    members = (marked.groupingSets([[*KEY, *subset] for subset in subsets], *KEY, *PROFILE)
               .agg(name.alias("grouped_by"), F.max("_bought").alias("_bought")))
    n_subscribers, n_buyers = F.count(F.lit(1)), F.count("_bought")
    return (members.groupBy("circle", "grouped_by", *PROFILE)
            .agg(n_subscribers.alias("n_subscribers"), n_buyers.alias("n_buyers"),
                 (n_buyers / n_subscribers).alias("buyer_share")))


def uptake_sequences(purchases: DataFrame) -> DataFrame:
    """circle, msisdn and sequence: the amounts that a subscriber took up, one set per date, in order.

    Takes the first purchase per subscriber and amount (``day_0``).
    """
    per_day = purchases.groupBy(*KEY, "day_0").agg(F.sort_array(F.collect_list("amount")).alias("_amounts"))
    in_order = F.sort_array(F.collect_list(F.struct("day_0", "_amounts")))
    return per_day.groupBy(*KEY).agg(F.transform(in_order, lambda day: day["_amounts"]).alias("sequence"))


def frequent_sequences(sequences: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Patterns that at least ceil(min_support * n) of a circle's n subscribers follow: circle, pattern, freq.

    Each circle is mined by MLlib's PrefixSpan. ``sequences`` is read once per
    circle, so it should be written or checkpointed.
    """
    miner = PrefixSpan(minSupport=min_support, maxPatternLength=2 ** 31 - 1)
    parts = [sequences.select("circle", F.col("sequence").alias("pattern"), F.lit(0).cast("long").alias("freq")).limit(0)]
    for row in sequences.select("circle").distinct().orderBy("circle").collect():
        found = miner.findFrequentSequentialPatterns(sequences.where(F.col("circle") == row["circle"]).select("sequence"))
        parts.append(found.select(F.lit(row["circle"]).alias("circle"),
                                  F.transform("sequence", lambda amounts: F.sort_array(amounts)).alias("pattern"), "freq"))
    return reduce(DataFrame.unionByName, parts)
