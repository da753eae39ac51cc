"""Building blocks shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaidlens.config import KPI_PRESETS, MIN_AON, STUDY_MONTH
from prepaidlens.operators.cohort import Cohort
from prepaidlens.sources import ingest
from prepaidlens.sources.tables import Feeds


def feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(spark, tables_dir)


def typed_recharges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.typed_recharges(feeds(spark, tables_dir).recharge_events)


def study(spark: SparkSession, tables_dir: str, presets: dict | None = None,
          month: int = STUDY_MONTH, year: int | None = None, min_aon: int = MIN_AON,
          recharges: DataFrame | None = None) -> Cohort:
    """The cohort and its intermediate tables for one month and preset choice,
    from the raw feed or from typed ``recharges``."""
    f = feeds(spark, tables_dir)
    if recharges is None:
        recharges = ingest.typed_recharges(f.recharge_events, month, year)
    return Cohort(recharges, f.subscriber_master,
                  f.standard_amounts, dict(presets or KPI_PRESETS), month, year, min_aon)
