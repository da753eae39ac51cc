"""Weekly series around an anchor date: seven 7-day buckets, weeks -3 to 3.

Weeks are floored (day -1 is week -1), so the window runs from 21 days
before the anchor to 27 days after it. Measures are summed per subscriber and
week before they are unpivoted; one conditional sum per slot then makes the
series, so each feed is scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import WEEK_ANCHOR, WEEK_RADIUS
from prepaidlens.functions.dates import relative_week


def slot_name(week: int) -> str:
    return "w_0" if week == 0 else (f"w_m{-week}" if week < 0 else f"w_p{week}")


def slot_names(radius: int = WEEK_RADIUS) -> list[str]:
    return [slot_name(w) for w in range(-radius, radius + 1)]


def with_week(df: DataFrame, date_col: str, anchor: dt.date = WEEK_ANCHOR,
              radius: int = WEEK_RADIUS) -> DataFrame:
    """Rows inside the window with their ``week`` number."""
    start = anchor - dt.timedelta(days=7 * radius)
    end = anchor + dt.timedelta(days=7 * (radius + 1))
    inside = (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))
    return df.where(inside).withColumn("week", relative_week(date_col, anchor))


def weekly_buckets(long_rows: DataFrame, keys: list[str], radius: int = WEEK_RADIUS) -> DataFrame:
    """Seven zero-filled weekly sums of ``value`` per key (rows already
    carry ``week``)."""
    v = F.coalesce(F.col("value"), F.lit(0.0))
    return long_rows.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("week") == w, v).otherwise(F.lit(0.0))).alias(slot_name(w))
          for w in range(-radius, radius + 1)])


def measures_long(df: DataFrame, measures, keep: list[str]) -> DataFrame:
    """(keep..., kpi, value) rows: each measure summed over equal ``keep`` columns, nulls as 0.

    Summing first leaves one row per subscriber and week to unpivot, not every feed row.
    """
    sums = df.groupBy(*keep).agg(*[F.sum(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in measures])
    return sums.unpivot(keep, list(measures), "kpi", "value")
