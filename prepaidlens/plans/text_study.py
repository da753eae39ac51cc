"""Studies that start from delimited text feeds and pass on written files only."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import KPI_PRESETS, SNAPSHOT_DATES, STUDY_MONTH, TOP_COMBOS
from prepaidlens.functions.dates import in_month
from prepaidlens.operators import baskets as B
from prepaidlens.operators import kpis as K
from prepaidlens.operators import profiles as P
from prepaidlens.operators.cohort import Cohort
from prepaidlens.session import run_dir
from prepaidlens.sources import ingest, sinks
from prepaidlens.sources.text_feeds import read_circles, read_periods, scan_kpi_csv


def write_typed_recharges(spark: SparkSession, feeds_dir: str, path: str, month: int) -> DataFrame:
    """Parses the recharge lines once and returns the month's valid ones.

    Unreadable lines stay visible in the folder ``is_valid=false`` with their
    reason. Text has no recharge ids, so every line is a recharge of its own.
    """
    parsed = (ingest.parse_recharges(read_circles(spark, feeds_dir, "recharge_events"))
              .withColumn("is_valid", F.col("reason").isNull())
              .where(~F.col("is_valid") | in_month("event_date", month)))
    sinks.write_table(parsed, path, ["is_valid", "circle"])
    return sinks.read_table(path, parsed).where("is_valid")


def write_kpi_files(spark: SparkSession, feeds_dir: str, standard_amounts: DataFrame, out: str,
                    presets: dict, month: int) -> str:
    """From text feeds to headerless files of the 15 KPI columns, one folder per circle."""
    recharges = write_typed_recharges(spark, feeds_dir, f"{out}/recharges", month)
    cohort = Cohort(recharges, read_circles(spark, feeds_dir, "subscriber_master"), standard_amounts, presets, month)
    kpis = K.build_kpis(
        cohort.arpu(), B.combos(cohort.member_counts),
        K.voice_totals(ingest.typed_voice(read_circles(spark, feeds_dir, "voice_usage")), month),
        K.data_totals(ingest.typed_data(read_circles(spark, feeds_dir, "data_usage")), month),
        K.recharge_split(cohort.month_recharges))
    return sinks.write_delimited(kpis, f"{out}/kpis", K.KPI_FILE_COLUMNS, ["circle"])


def profile_kpi_files(spark: SparkSession, kpi_files: str, out: str, circles, n: int = TOP_COMBOS) -> DataFrame:
    """The profile of each circle's ``n`` largest combinations, from written KPI files.

    Writes one ordered report with a header per circle and returns all reports' rows.
    """
    kpis = scan_kpi_csv(spark, kpi_files)
    reports = []
    for circle in circles:
        profile = P.combo_profile(kpis, circle, n)
        path = sinks.write_report(profile, f"{out}/{circle}", [F.desc("size"), F.asc("rchg_p")])
        report = spark.read.schema(profile.schema).option("header", "true").csv(path)
        reports.append(report.select(F.lit(circle).alias("circle"), "*"))
    return reduce(DataFrame.unionByName, reports)


def profile_from_text(spark: SparkSession, feeds_dir: str, standard_amounts: DataFrame, target: str | None = None,
                      presets: dict | None = None, month: int = STUDY_MONTH, n: int = TOP_COMBOS) -> DataFrame:
    """The whole study from text feeds to each circle's combination profile.

    ``feeds_dir`` holds the headerless comma-separated lines of
    recharge_events, subscriber_master, voice_usage and data_usage, each with
    one folder per circle. The stages pass on files only: typed recharges,
    KPI files, then the reports, all under ``target`` (by default a new folder
    of the shared job folder).
    """
    presets = presets or KPI_PRESETS
    out = target or run_dir(spark, "text_study")
    files = write_kpi_files(spark, feeds_dir, standard_amounts, out, presets, month)
    return profile_kpi_files(spark, files, f"{out}/report", presets, n)


def plan_revenue_from_text(spark: SparkSession, feeds_dir: str, snapshot: dt.date = SNAPSHOT_DATES["pre"],
                           revenue_circle: str = "KL", profile_circle: str = "MP") -> DataFrame:
    """Monthly revenue per tariff plan, from pipe-delimited revenue and profile lines.

    ``feeds_dir`` holds arpu_monthly with one folder ``bill_month=<date>`` per
    month and profile_snapshots with one folder ``snapshot_date=<date>`` per
    extract, of which only ``snapshot`` is read. The two circles name the field
    layouts. A subscriber counts once under each plan it has in the extract;
    repeated lines change nothing. Subscribers without a plan code form a group.

    Returns plan_code, bill_month, n_subscribers, mean_gross_arpu, mean_net_arpu.
    """
    revenue = ingest.typed_arpu(read_periods(spark, feeds_dir, "arpu_monthly", revenue_circle, "bill_month"))
    profiles = read_periods(spark, feeds_dir, "profile_snapshots", profile_circle, "snapshot_date")
    plans = (ingest.typed_profiles(profiles.where(F.col("snapshot_date") == F.lit(snapshot)))
             .select("msisdn", "plan_code").distinct())
    return (revenue.join(plans, "msisdn").groupBy("plan_code", "bill_month")
            .agg(F.count(F.lit(1)).alias("n_subscribers"), F.avg("gross_arpu").alias("mean_gross_arpu"),
                 F.avg("net_arpu").alias("mean_net_arpu")))
