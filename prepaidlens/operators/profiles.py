"""Combination sizes, rankings and revenue profiles over the KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaidlens.config import DATA_DIVISOR, TOP_COMBOS, VOICE_MEASURES

COMBO = ["circle", "rchg_p"]


def combo_sizes(kpis: DataFrame) -> DataFrame:
    """KPI rows per (circle, rchg_p)."""
    return kpis.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("size"))


def ranked_combos(sizes: DataFrame, n: int = TOP_COMBOS, by: list[str] | None = None) -> DataFrame:
    """The ``n`` largest combinations per group, ranked 1..n without gaps;
    equal sizes go to the smaller label in binary order.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so the final task of a group sees at most n rows per input
    partition rather than every combination.
    """
    by = list(by or [])
    w = Window.partitionBy(*by).orderBy(F.desc("size"), F.asc("rchg_p"))
    return (sizes.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def top_combos(kpis: DataFrame, n: int = TOP_COMBOS) -> DataFrame:
    """circle, rchg_p, size, rank of the ``n`` largest combinations per circle."""
    return ranked_combos(combo_sizes(kpis), n, ["circle"]).select("circle", "rchg_p", "size", "rank")


def keep_top_combos(kpis: DataFrame, top: DataFrame) -> DataFrame:
    """KPI rows whose (circle, rchg_p) is among the top combinations.

    The top list holds at most n rows per circle, so its broadcast is bounded
    by the parameter, not by the data.
    """
    return (kpis.join(F.broadcast(top.select(*COMBO)), COMBO, "left_semi")
            .select(*kpis.columns))


def signed_arpu_columns(col: str = "net_arpu") -> list:
    """Mean of positive values, mean of non-positive values (zero included),
    and the share of positive values among all rows; empty means are NULL."""
    x = F.col(col)
    return [F.avg(F.when(x > 0, x)).alias("net_arpu_pos_subs"),
            F.avg(F.when(x <= 0, x)).alias("net_arpu_neg_subs"),
            (F.count_if(x > 0) / F.count(F.lit(1))).alias("ratio_pos_net_arpu_subs")]


def signed_arpu(kpis: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or COMBO)
    return kpis.groupBy(*by).agg(*signed_arpu_columns())


PROFILE_COLUMNS = ["rchg_p", "size", *VOICE_MEASURES, "data_in_MB", "non_bonus_rchg_amt",
                   "bonus_rchg_amt", "bonus_rchg_cnt", "net_arpu_pos_subs", "net_arpu_neg_subs",
                   "ratio_pos_net_arpu_subs", "net_arpu", "aon"]


def combo_profile(kpis: DataFrame, circle: str, n: int = TOP_COMBOS,
                  divisors: dict = DATA_DIVISOR) -> DataFrame:
    """Usage and revenue profile of a circle's top ``n`` combinations: size,
    KPI means, data in MB, and the signed ARPU statistics (17 columns).

    One aggregation computes every combination's profile together with its
    size; the top-n cut is then taken on that small per-combination table, so
    the KPI rows are read once and never joined back.
    """
    rows = kpis.where(F.col("circle") == circle)
    divisor = float(divisors.get(circle, 1.0))
    agg = rows.groupBy("rchg_p").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(m).alias(m) for m in VOICE_MEASURES],
        (F.avg("data") / F.lit(divisor)).alias("data_in_MB"),
        *[F.avg(c).cast("double").alias(c)
          for c in ("non_bonus_rchg_amt", "bonus_rchg_amt", "bonus_rchg_cnt")],
        *signed_arpu_columns(),
        F.avg("net_arpu").alias("net_arpu"),
        F.avg("aon").cast("double").alias("aon"))
    return ranked_combos(agg, n).select(*PROFILE_COLUMNS)
