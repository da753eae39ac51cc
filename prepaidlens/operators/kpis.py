"""Monthly usage and recharge totals, and the subscriber KPI table.

Every feed is aggregated to one row per (circle, msisdn) *before* it meets
the cohort: the aggregation is partial on the map side, so a key holding a
tenth of the voice feed costs one row per input partition in the shuffle.
All the per-key tables then share the (circle, msisdn) hash partitioning and
the KPI joins run without further exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import VOICE_MEASURES
from prepaidlens.functions.dates import in_month

KEY = ["circle", "msisdn"]

KPI_COLUMNS = ["circle", "msisdn", "rchg_p", *VOICE_MEASURES, "data", "non_bonus_rchg_amt",
               "bonus_rchg_amt", "n_bonus_rchg_cnt", "bonus_rchg_cnt", "net_arpu", "aon"]

# The 15 columns of a KPI file, in order (no circle).
KPI_FILE_COLUMNS = KPI_COLUMNS[1:]


def voice_totals(voice: DataFrame, month: int, year: int | None = None,
                 measures=VOICE_MEASURES) -> DataFrame:
    """Month sums of the voice measures per key; a NULL measure counts as 0 and
    ``total_og`` is the switch's own figure, not the sum of the parts."""
    return (voice.where(in_month("call_date", month, year))
            .groupBy(*KEY)
            .agg(*[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in measures]))


def data_totals(data: DataFrame, month: int, year: int | None = None,
                column: str = "volume") -> DataFrame:
    """Month total of data volume per key, in the circle's own unit."""
    return (data.where(in_month("usage_date", month, year))
            .groupBy(*KEY).agg(F.sum(F.coalesce(F.col(column), F.lit(0.0))).alias("data")))


def decrement_totals(decrements: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """Month total of balance deductions per key, reversals included."""
    return (decrements.where(in_month("decrement_date", month, year))
            .groupBy(*KEY).agg(F.sum(F.coalesce(F.col("decrement"), F.lit(0.0))).alias("decrement")))


def recharge_split(month_recharges: DataFrame) -> DataFrame:
    """Standard and bonus amount sums and counts per key over the month's
    classified recharges."""
    bonus = F.col("is_bonus")
    return (month_recharges.groupBy(*KEY)
            .agg(F.sum(F.when(~bonus, F.col("amount")).otherwise(F.lit(0))).cast("bigint")
                 .alias("non_bonus_rchg_amt"),
                 F.sum(F.when(bonus, F.col("amount")).otherwise(F.lit(0))).cast("bigint")
                 .alias("bonus_rchg_amt"),
                 F.count_if(~bonus).alias("n_bonus_rchg_cnt"),
                 F.count_if(bonus).alias("bonus_rchg_cnt")))


def build_kpis(arpu: DataFrame, combos: DataFrame, voice: DataFrame, data: DataFrame,
               split: DataFrame, keep_members_without_data: bool = False) -> DataFrame:
    """The subscriber KPI table: one row per cohort master row.

    Members without a data row in the month are dropped unless
    ``keep_members_without_data``, in which case their data is 0. Missing
    voice totals are 0.
    """
    how = "left" if keep_members_without_data else "inner"
    joined = (arpu.join(combos, KEY)
              .join(data, KEY, how)
              .join(voice, KEY, "left")
              .join(split, KEY))
    return joined.select(
        "circle", "msisdn", "rchg_p",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in VOICE_MEASURES],
        (F.coalesce(F.col("data"), F.lit(0.0)) if keep_members_without_data else F.col("data"))
        .alias("data"),
        "non_bonus_rchg_amt", "bonus_rchg_amt", "n_bonus_rchg_cnt", "bonus_rchg_cnt",
        "net_arpu", "aon")


def build_decrement_kpis(combos: DataFrame, voice: DataFrame, data: DataFrame,
                         decrements: DataFrame) -> DataFrame:
    """The 10-column variant: combo, voice, data and decrement per member with
    both a data and a decrement row."""
    joined = (combos.join(data, KEY).join(decrements, KEY).join(voice, KEY, "left"))
    return joined.select("circle", "msisdn", "rchg_p",
                         *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in VOICE_MEASURES],
                         "data", "decrement")
