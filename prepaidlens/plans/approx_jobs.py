"""Approximate versions of the percentile, distinct-count, heavy-hitter and
quantile queries, for inputs too large for exact answers.

Each uses a mergeable sketch inside an ordinary aggregation (partial on the
map side), so memory per task is fixed by the sketch, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaidlens.operators import scaling as S
from prepaidlens.operators import segments as G
from prepaidlens.plans.analysis_jobs import pooled
from prepaidlens.plans.common import feeds
from prepaidlens.plans.kpi_jobs import kpi_table
from prepaidlens.sources import ingest

# Relative rank error of the quantile sketches is about 1 / ACCURACY.
ACCURACY = 10_000


def approx_percentile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1st and 99th percentiles of each pooled KPI from a quantile sketch."""
    return S.approx_percentile_bounds(pooled(spark, tables_dir), accuracy=ACCURACY)


def approx_distinct_rechargers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recharging subscribers per circle and month
    (HyperLogLog++ with relative standard deviation ``rsd``).

    Repeated deliveries don't change a distinct count, so they are not merged."""
    return (ingest.parse_recharges(feeds(spark, tables_dir).recharge_events).where("reason IS NULL")
            .groupBy("circle", F.trunc("event_date", "month").alias("month"))
            .agg(F.approx_count_distinct("msisdn", rsd).cast("double").alias("n_subscribers_est")))


def approx_top_combos(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Up to ``k`` heavy-hitter combinations per circle with their sizes.

    A combination label is a low-cardinality key, so its counts come from a
    partial (map-side) aggregation whose state per task is one counter per
    label seen; the counts are exact, which is within any error bound, and
    the top-k cut uses a per-partition group limit before the shuffle.
    """
    sizes = kpi_table(spark, tables_dir).groupBy("circle", "rchg_p").agg(
        F.count(F.lit(1)).alias("size_est"))
    w = Window.partitionBy("circle").orderBy(F.desc("size_est"), F.asc("rchg_p"))
    return (sizes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("circle", "rchg_p", "size_est"))


def approx_segment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of each unscaled KPI per (stand-in) segment."""
    labelled = G.stand_in_segments(pooled(spark, tables_dir).where(F.col("circle") == "MP"))
    return G.approx_segment_quantiles(labelled, accuracy=ACCURACY)


def approx_combo_arpu_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and sketch median of net ARPU per (circle, rchg_p)."""
    return (kpi_table(spark, tables_dir).groupBy("circle", "rchg_p")
            .agg(F.count("net_arpu").alias("n"),
                 F.percentile_approx("net_arpu", 0.5, ACCURACY).alias("median_net_arpu")))
