"""Jobs building the monthly subscriber KPI table and its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import KPI_PRESETS, STUDY_MONTH, VOICE_MEASURES
from prepaidlens.operators import baskets as B
from prepaidlens.operators import kpis as K
from prepaidlens.operators.cohort import Cohort, restrict_to_cohort
from prepaidlens.plans import sqlparts as Q
from prepaidlens.plans.common import feeds, study
from prepaidlens.session import run_dir
from prepaidlens.sources import ingest, sinks


class KpiInputs:
    """Per-key monthly tables feeding the KPI table, declared once.

    ``recharges``, ``voice`` and ``data`` are typed rows, such as those of a
    lasting recharge table; without them the raw feeds are parsed.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, presets: dict | None = None,
                 month: int = STUDY_MONTH, year: int | None = None, recharges: DataFrame | None = None,
                 voice: DataFrame | None = None, data: DataFrame | None = None):
        f = feeds(spark, tables_dir)
        self.cohort: Cohort = study(spark, tables_dir, presets or KPI_PRESETS, month, year, recharges=recharges)
        self.voice = K.voice_totals(ingest.typed_voice(f.voice_usage) if voice is None else voice, month, year)
        self.data = K.data_totals(ingest.typed_data(f.data_usage) if data is None else data, month, year)
        self.split = K.recharge_split(self.cohort.month_recharges)
        self.combos = B.combos(self.cohort.member_counts)
        self._feeds = f
        self.month, self.year = month, year

    def decrements(self) -> DataFrame:
        return K.decrement_totals(ingest.typed_decrements(self._feeds.balance_decrements),
                                  self.month, self.year)

    def kpis(self, keep_members_without_data: bool = False) -> DataFrame:
        return K.build_kpis(self.cohort.arpu(), self.combos, self.voice, self.data, self.split,
                            keep_members_without_data)


def kpi_table(spark: SparkSession, tables_dir: str, keep_members_without_data: bool = False,
              month: int = STUDY_MONTH, year: int | None = None) -> DataFrame:
    """The 16-column KPI table (circle plus the 15 columns of a KPI file)."""
    return KpiInputs(spark, tables_dir, KPI_PRESETS, month, year).kpis(keep_members_without_data)


def monthly_voice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month sums of outgoing voice minutes and SMS per cohort member."""
    k = KpiInputs(spark, tables_dir)
    return restrict_to_cohort(k.voice, k.cohort.members)


MONTHLY_VOICE_TOTALS_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.kpi_parts()}
SELECT * FROM voice_totals"""


def monthly_data_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month data volume per cohort member, in the circle's own unit."""
    k = KpiInputs(spark, tables_dir)
    return restrict_to_cohort(k.data, k.cohort.members)


MONTHLY_DATA_TOTALS_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.kpi_parts()}
SELECT * FROM data_totals"""


def monthly_decrement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month total of balance deductions per cohort member."""
    k = KpiInputs(spark, tables_dir)
    return restrict_to_cohort(k.decrements(), k.cohort.members)


MONTHLY_DECREMENT_TOTALS_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.DECREMENTS}
SELECT circle, msisdn, sum(coalesce(decrement, 0)) AS decrement FROM typed_decrements
WHERE decrement_date IS NOT NULL AND month(decrement_date) = 11
  AND (circle, msisdn) IN (SELECT (circle, msisdn) FROM cohort)
GROUP BY circle, msisdn"""


def recharge_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard versus bonus amounts and counts per cohort member."""
    k = KpiInputs(spark, tables_dir)
    return restrict_to_cohort(k.split, k.cohort.members)


RECHARGE_SPLIT_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.kpi_parts()}
SELECT * FROM split"""


def cohort_arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net ARPU and tenure of cohort members, one row per master row."""
    return study(spark, tables_dir).arpu()


COHORT_ARPU_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.kpi_parts()}
SELECT * FROM arpu"""


def _publish_kpis(spark: SparkSession, kpis: DataFrame, job: str, month: int) -> DataFrame:
    """Writes the KPI table per circle and month (Parquet) and the headerless
    comma-separated copy in the column order of KPI files; returns the table."""
    out = run_dir(spark, job)
    labelled = kpis.withColumn("month", F.lit(month))
    sinks.write_table(labelled, f"{out}/table", ["circle", "month"])
    written = sinks.read_table(f"{out}/table", labelled)
    sinks.write_delimited(written, f"{out}/csv", [c for c in kpis.columns if c != "circle"],
                          ["circle", "month"])
    return written.select(*kpis.columns)


def subscriber_kpi_build(spark: SparkSession, tables_dir: str, month: int = STUDY_MONTH) -> DataFrame:
    """The 15-column subscriber KPI table per circle for the month, from raw
    recharge, voice, data and master feeds; members without a data row are
    left out."""
    kpis = KpiInputs(spark, tables_dir, month=month).kpis()
    return _publish_kpis(spark, kpis, "subscriber_kpis", month)


SUBSCRIBER_KPI_BUILD_SQL = f"""WITH {Q.kpis_cte(KPI_PRESETS)}
SELECT * FROM kpis"""


def subscriber_kpi_all_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI table keeping members without a data row (data = 0)."""
    return kpi_table(spark, tables_dir, keep_members_without_data=True)


SUBSCRIBER_KPI_ALL_COHORT_SQL = f"""WITH {Q.kpis_cte(KPI_PRESETS, True)}
SELECT * FROM kpis"""


def subscriber_kpi_decrement_build(spark: SparkSession, tables_dir: str,
                                   month: int = STUDY_MONTH) -> DataFrame:
    """Combo, voice, data and decrement per member with data and decrement rows."""
    k = KpiInputs(spark, tables_dir, month=month)
    table = K.build_decrement_kpis(k.combos, k.voice, k.data, k.decrements())
    out = run_dir(spark, "decrement_kpis")
    sinks.write_table(table.withColumn("month", F.lit(month)), f"{out}/table", ["circle", "month"])
    return sinks.read_table(f"{out}/table", table)


SUBSCRIBER_KPI_DECREMENT_BUILD_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.kpi_parts()}, {Q.DECREMENTS},
dec AS (
  SELECT circle, msisdn, sum(coalesce(decrement, 0)) AS decrement FROM typed_decrements
  WHERE decrement_date IS NOT NULL AND month(decrement_date) = 11 GROUP BY circle, msisdn
)
SELECT c.circle, c.msisdn, c.rchg_p,
  {", ".join(f"coalesce(v.{m}, 0) AS {m}" for m in VOICE_MEASURES)}, d.data, x.decrement
FROM combos c
JOIN data_totals d ON c.circle = d.circle AND c.msisdn = d.msisdn
JOIN dec x ON c.circle = x.circle AND c.msisdn = x.msisdn
LEFT JOIN voice_totals v ON c.circle = v.circle AND c.msisdn = v.msisdn"""


def subscriber_kpi_arpu_feed(spark: SparkSession, tables_dir: str, circle: str = "KL",
                             bill_month: dt.date = dt.date(2014, 11, 1)) -> DataFrame:
    """KL KPI table with gross ARPU, net ARPU and tenure from the monthly ARPU
    feed (one row per member; NULLs when the member has no row that month)."""
    k = KpiInputs(spark, tables_dir)
    members = k.cohort.members.where(F.col("circle") == circle)
    arpu = (ingest.typed_arpu(feeds(spark, tables_dir).arpu_monthly)
            .where(F.col("bill_month") == F.lit(bill_month))
            .select("msisdn", "gross_arpu", "net_arpu", "aon"))
    base = (members.join(k.combos, K.KEY).join(k.data, K.KEY)
            .join(k.voice, K.KEY, "left").join(k.split, K.KEY)
            .join(arpu, "msisdn", "left"))
    table = base.select(
        "msisdn", "rchg_p", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in VOICE_MEASURES],
        "data", "non_bonus_rchg_amt", "bonus_rchg_amt", "n_bonus_rchg_cnt", "bonus_rchg_cnt",
        "gross_arpu", "net_arpu", "aon")
    out = run_dir(spark, "arpu_feed_kpis")
    sinks.write_table(table, f"{out}/table")
    return sinks.read_table(f"{out}/table", table)


SUBSCRIBER_KPI_ARPU_FEED_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.kpi_parts()},
feed AS (SELECT DISTINCT msisdn, bill_month, gross_arpu, net_arpu, aon FROM arpu_monthly
         WHERE bill_month = DATE '2014-11-01')
SELECT c.msisdn, c.rchg_p,
  {", ".join(f"coalesce(v.{m}, 0) AS {m}" for m in VOICE_MEASURES)}, d.data,
  s.non_bonus_rchg_amt, s.bonus_rchg_amt, s.n_bonus_rchg_cnt, s.bonus_rchg_cnt,
  f.gross_arpu, f.net_arpu, f.aon
FROM combos c
JOIN data_totals d ON c.circle = d.circle AND c.msisdn = d.msisdn
JOIN split s ON c.circle = s.circle AND c.msisdn = s.msisdn
LEFT JOIN voice_totals v ON c.circle = v.circle AND c.msisdn = v.msisdn
LEFT JOIN feed f ON f.msisdn = c.msisdn
WHERE c.circle = 'KL'"""
