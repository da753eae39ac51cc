"""Predicting from one month's figures who stops recharging in the next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import USAGE_FEATURES
from prepaidlens.functions.dates import month_start

KEY = ["circle", "msisdn"]
SIZES = (*USAGE_FEATURES, "non_bonus_rchg_amt", "bonus_rchg_amt", "n_bonus_rchg_cnt", "bonus_rchg_cnt")
FEATURES = [f"log_{c}" for c in SIZES] + ["days_quiet"]


def next_month(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1)


def churn_features(month_kpis: DataFrame, recharges: DataFrame, month: dt.date) -> DataFrame:
    """The month's KPI rows with what a churn model looks at.

    Sums and counts enter as logarithms, since a few lines are far busier than
    the rest. ``days_quiet`` counts the days from the last recharge of the
    month to its end. Nothing dated later is read. Data volume is in the
    circle's own unit, which shifts its logarithm by a constant; the circle's
    effect is left to the model of each circle.
    """
    last = (recharges.where(month_start("event_date") == F.lit(month))
            .groupBy(*KEY).agg(F.max("event_date").alias("_last")))
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in SIZES]
    quiet = F.datediff(F.lit(next_month(month)), F.col("_last")).cast("double")
    return month_kpis.join(last, KEY).select(*KEY, *logs, quiet.alias("days_quiet"))


def mark_churned(subscribers: DataFrame, recharges: DataFrame, month: dt.date) -> DataFrame:
    """Adds ``churned``: 1 for subscribers without any recharge in the month after ``month``."""
    active = (recharges.where(month_start("event_date") == F.lit(next_month(month)))
              .select(*KEY).distinct().withColumn("_active", F.lit(1)))
    return (subscribers.join(active, KEY, "left")
            .withColumn("churned", F.when(F.col("_active").isNull(), 1).otherwise(0)).drop("_active"))


def fit_churn(marked: DataFrame) -> PipelineModel:
    """Logistic regression of ``churned`` on the features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LogisticRegression(labelCol="churned", regParam=0.001, maxIter=25, family="binomial")
    return PipelineModel([assembler, regression.fit(assembler.transform(marked))])


def score_churn(subscribers: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``churn_risk``, from 0 to 1."""
    risk = vector_to_array("probability")[1]
    return model.transform(subscribers).withColumn("churn_risk", risk).drop(
        "features", "rawPrediction", "probability", "prediction")
