"""Bonus recharges and the study cohort.

A recharge is *bonus* when its amount is not on the standard list of the
preset chosen for its circle (zero and negative amounts are bonus). The
cohort is every tenured master subscriber who made a bonus recharge in the
study month.

Skew: one bulk line can hold a few percent of all recharges and every short
key collapses into one sentinel. Recharges are therefore reduced to one row
per (circle, key, amount) with map-side partial aggregation *before* any join
or list building, so no task ever sees a hot key's raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import MIN_AON
from prepaidlens.functions.dates import in_month

KEY = ["circle", "msisdn"]


def standard_lookup(standard_amounts: DataFrame, presets: dict) -> DataFrame:
    """(circle, amount) pairs that are standard under ``presets`` (circle -> preset)."""
    parts = [standard_amounts.where(F.col("preset") == preset)
             .select(F.lit(circle).alias("circle"), F.col("amount").alias("std_amount"))
             for circle, preset in presets.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def classify_recharges(recharges: DataFrame, standard_amounts: DataFrame, presets: dict) -> DataFrame:
    """Adds ``is_bonus`` to typed recharges.

    The standard list is a small lookup, which Spark broadcasts by its size, so
    the recharge side is not shuffled for this join.
    """
    lookup = standard_lookup(standard_amounts, presets)
    joined = recharges.join(lookup, (recharges["circle"] == lookup["circle"])
                            & (recharges["amount"] == lookup["std_amount"]), "left")
    return joined.select(recharges["*"], lookup["std_amount"].isNull().alias("is_bonus"))


def month_recharges(typed: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """Typed recharges dated in the month (of any year unless ``year`` is given)."""
    return typed.where(in_month("event_date", month, year))


def bonus_recharges(typed: DataFrame, standard_amounts: DataFrame, presets: dict,
                    month: int, year: int | None = None) -> DataFrame:
    """The month's bonus recharges: txn_id, circle, msisdn, event_date, amount."""
    classified = classify_recharges(month_recharges(typed, month, year), standard_amounts, presets)
    return (classified.where("is_bonus")
            .select("txn_id", "circle", "msisdn", "event_date", "amount"))


def amount_counts(bonus: DataFrame) -> DataFrame:
    """Bonus recharges per (circle, msisdn, amount): the grain every basket
    operator starts from. Partial aggregation absorbs hot keys."""
    return bonus.groupBy(*KEY, "amount").agg(F.count(F.lit(1)).alias("n"))


def bonus_subscribers(counts: DataFrame) -> DataFrame:
    """Distinct (circle, msisdn) with at least one bonus recharge."""
    return counts.select(*KEY).distinct()


def tenured_master(master: DataFrame, min_aon: int = MIN_AON) -> DataFrame:
    """Distinct (circle, msisdn) master keys, as stored, with aon >= min_aon."""
    return master.where(F.col("aon") >= min_aon).select(*KEY).distinct()


def eligible_cohort(counts: DataFrame, master: DataFrame, min_aon: int = MIN_AON) -> DataFrame:
    """Tenured master keys that made a bonus recharge in their circle.

    Event keys are normalised, master keys are not: a prefixed master key
    never matches, nor does the sentinel.
    """
    return bonus_subscribers(counts).join(tenured_master(master, min_aon), KEY, "left_semi")


def restrict_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of a per-key table whose (circle, msisdn) is a cohort member."""
    return df.join(cohort, KEY, "left_semi")


def cohort_arpu(master: DataFrame, cohort: DataFrame, min_aon: int = MIN_AON) -> DataFrame:
    """Master rows (repeats kept) of cohort members: circle, msisdn, net_arpu, aon."""
    return (master.where(F.col("aon") >= min_aon)
            .join(cohort, KEY, "left_semi")
            .select("circle", "msisdn", "net_arpu", "aon"))


def zero_recharge_subscribers(typed: DataFrame) -> DataFrame:
    """Per circle, distinct normalised keys with a recharge truncated to 0."""
    return (typed.where(F.col("amount") == 0)
            .groupBy("circle").agg(F.count_distinct("msisdn").alias("n_subscribers")))


class Cohort:
    """The study's shared intermediate results for one set of parameters.

    Building it only declares plans; nothing runs until an action.
    """

    def __init__(self, typed_recharges: DataFrame, master: DataFrame,
                 standard_amounts: DataFrame, presets: dict, month: int,
                 year: int | None = None, min_aon: int = MIN_AON):
        self.presets = presets
        self.month = month
        self.year = year
        self.min_aon = min_aon
        self.master = master
        self.month_recharges = classify_recharges(
            month_recharges(typed_recharges, month, year), standard_amounts, presets)
        self.bonus = (self.month_recharges.where("is_bonus")
                      .select("txn_id", "circle", "msisdn", "event_date", "amount"))
        self.counts = amount_counts(self.bonus)
        self.members = eligible_cohort(self.counts, master, min_aon)
        self.member_counts = restrict_to_cohort(self.counts, self.members)

    def arpu(self) -> DataFrame:
        return cohort_arpu(self.master, self.members, self.min_aon)
