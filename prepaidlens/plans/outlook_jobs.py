"""Jobs that carry a fitted model from one month to others: churn risk and segment moves."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import USAGE_FEATURES
from prepaidlens.operators import churn as C
from prepaidlens.operators import scaling as S
from prepaidlens.operators import segments as G
from prepaidlens.plans.analysis_jobs import load_segmentation, save_segmentation
from prepaidlens.plans.ingest_jobs import ingest_recharge_feed
from prepaidlens.plans.load_jobs import kpi_history_upsert, month_kpis
from prepaidlens.session import run_dir
from prepaidlens.sources.recharge_table import RechargeTable

SEPTEMBER, OCTOBER, NOVEMBER = (dt.date(2014, month, 1) for month in (9, 10, 11))


def churn_risk_scores(spark: SparkSession, tables_dir: str, learned: dt.date = OCTOBER, scored: dt.date = NOVEMBER,
                      fitted: str | None = None, recharges: str | None = None) -> DataFrame:
    """How likely each bonus buyer of the month ``scored`` is to stop recharging in the next.

    The model learns from the rows of the month ``learned`` and who of them
    recharged no more a month later. It is saved for later months, which can
    name its folder as ``fitted`` instead of learning again. ``recharges`` is the folder of a lasting
    recharge table to read; by default the raw feed is ingested once.

    Returns circle, msisdn, churn_risk and churned, the actual outcome.
    """
    table = RechargeTable(spark, recharges).read() if recharges else ingest_recharge_feed(spark, tables_dir)

    def rows(month: dt.date) -> DataFrame:
        features = C.churn_features(month_kpis(spark, tables_dir, month, table), table, month)
        return C.mark_churned(features, table, month)

    if fitted is None:
        fitted = f"{run_dir(spark, 'churn')}/model"
        C.fit_churn(rows(learned)).save(fitted)
    model = PipelineModel.load(fitted)
    return C.score_churn(rows(scored), model).select("circle", "msisdn", "churn_risk", "churned")


def segment_migration(spark: SparkSession, tables_dir: str, months=(SEPTEMBER, OCTOBER, NOVEMBER),
                      fit_month: dt.date = NOVEMBER, circle: str = "MP", k: int = 8,
                      fitted: str | None = None) -> DataFrame:
    """How a circle's subscribers move between usage segments from month to month.

    Scaling bounds (both circles) and centres (this circle) are fitted on
    ``fit_month`` and saved; ``fitted`` names a folder with earlier ones to use
    instead. Every month is then labelled from what was saved.

    Returns month, from_segment and to_segment (0 where absent), n_subscribers
    and both segments' scaled centres.
    """
    history = kpi_history_upsert(spark, tables_dir, months)
    usage = S.align_data(history).select("circle", "month", "msisdn", *USAGE_FEATURES)
    if fitted is None:
        fitted = run_dir(spark, "segment_migration")
        fit_rows = usage.where(F.col("month") == F.lit(fit_month))
        bounds = S.ScalingBounds.fit(fit_rows, USAGE_FEATURES)
        points = G.usage_features(S.normalize(fit_rows, bounds, USAGE_FEATURES), circle)
        save_segmentation(spark, fitted, G.fit_segments(points, USAGE_FEATURES, k)[0], bounds)
    model, bounds = load_segmentation(spark, fitted)
    scaled = S.normalize(usage.where(F.col("circle") == circle), bounds, USAGE_FEATURES)
    moves = G.segment_moves(model.assign(scaled), list(months))
    centres = F.array(*[F.array(*map(F.lit, centre)) for centre in model.centres])
    return moves.select("*", *[F.get(centres, F.col(f"{side}_segment") - 1).alias(f"{side}_centre")
                               for side in ("from", "to")])
