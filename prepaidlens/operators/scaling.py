"""Pooling both circles, percentile clipping and [0, 1] scaling.

Bounds are fitted once over both circles pooled (data aligned to MB first)
and then applied to every row; scaling per circle would give different values.
The fitted bounds are a 13-row aggregate kept as plain numbers, so applying
them is a projection with literals and needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import DATA_DIVISOR, KPI_NUMERIC
from prepaidlens.functions.aggregates import exact_quantiles

ID_COLUMNS = ["circle", "msisdn", "rchg_p"]


def data_divisor(divisors: dict = DATA_DIVISOR):
    expr = None
    for circle, d in divisors.items():
        cond = F.col("circle") == circle
        expr = F.when(cond, F.lit(float(d))) if expr is None else expr.when(cond, F.lit(float(d)))
    return expr.otherwise(F.lit(1.0))


def align_data(kpis: DataFrame, divisors: dict = DATA_DIVISOR) -> DataFrame:
    """Rows of any circle with ``data`` in MB."""
    return kpis.withColumn("data", F.col("data") / data_divisor(divisors))


def pooled_kpis(kpis: DataFrame, divisors: dict = DATA_DIVISOR) -> DataFrame:
    """Both circles' KPI rows with numeric columns as doubles and data in MB."""
    return kpis.select(
        *ID_COLUMNS,
        *[(F.col(c).cast("double") / data_divisor(divisors)).alias(c) if c == "data"
          else F.col(c).cast("double").alias(c) for c in KPI_NUMERIC])


def long_values(df: DataFrame, id_cols: list[str], cols) -> DataFrame:
    """(id..., kpi, value) rows, one per input row and column, NULLs kept."""
    typed = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(id_cols, list(cols), "kpi", "value")


def percentile_bounds(pooled: DataFrame, cols=KPI_NUMERIC, lo: float = 0.01,
                      hi: float = 0.99) -> DataFrame:
    """Exact interpolated ``lo`` and ``hi`` percentiles per column: kpi, p01, p99."""
    spark = pooled.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "kpi string")
    q = exact_quantiles(long_values(pooled, [], cols), ["kpi"], "value", {"p01": lo, "p99": hi})
    return names.join(q, "kpi", "left").select("kpi", "p01", "p99")


def approx_percentile_bounds(pooled: DataFrame, cols=KPI_NUMERIC, lo: float = 0.01,
                             hi: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based bounds (rank error about n / accuracy), one pass, bounded memory."""
    agg = pooled.agg(*[F.percentile_approx(F.col(c), [lo, hi], accuracy).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("kpi"), F.col(c)[0].alias("p01"), F.col(c)[1].alias("p99"))
            for c in cols]
    return agg.select(F.explode(F.array(*rows)).alias("b")).select("b.*")


@dataclass(frozen=True)
class ScalingBounds:
    """Fitted clipping bounds per column."""

    bounds: dict  # column -> (p01, p99)

    @classmethod
    def fit(cls, pooled: DataFrame, cols=KPI_NUMERIC, lo: float = 0.01, hi: float = 0.99) -> "ScalingBounds":
        rows = percentile_bounds(pooled, cols, lo, hi).collect()
        return cls({r["kpi"]: (r["p01"], r["p99"]) for r in rows})

    @classmethod
    def from_table(cls, bounds_df: DataFrame) -> "ScalingBounds":
        return cls({r["kpi"]: (r["p01"], r["p99"]) for r in bounds_df.collect()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(k, v[0], v[1]) for k, v in self.bounds.items()],
                                     "kpi string, p01 double, p99 double")

    def clip(self, c: str):
        lo, hi = self.bounds[c]
        x = F.col(c)
        if lo is None:
            return x
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
            F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))

    def scale(self, c: str):
        lo, hi = self.bounds[c]
        if lo is None:
            return F.col(c)
        if hi == lo:
            return F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        return (self.clip(c) - F.lit(lo)) / F.lit(hi - lo)


def winsorize(df: DataFrame, bounds: ScalingBounds, cols=KPI_NUMERIC) -> DataFrame:
    """Each column clipped to [p01, p99]; NULL stays NULL."""
    cols = set(cols)
    return df.select(*[bounds.clip(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def normalize(df: DataFrame, bounds: ScalingBounds, cols=KPI_NUMERIC) -> DataFrame:
    """Each column clipped then scaled to [0, 1]; a constant column is 0."""
    cols = set(cols)
    return df.select(*[bounds.scale(c).alias(c) if c in cols else F.col(c) for c in df.columns])
