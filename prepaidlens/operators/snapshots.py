"""Profile extracts of cohort members and what changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import SNAPSHOT_DATES
from prepaidlens.functions.keys import normalize_key

ATTRIBUTES = ("plan_code", "handset_class", "value_band")


def cohort_snapshots(raw_profiles: DataFrame, members: DataFrame,
                     dates: dict = SNAPSHOT_DATES) -> DataFrame:
    """Profile rows of members labelled by extract ('pre', 'post'); exact
    repeats kept, other dates left out."""
    label = None
    for name, d in dates.items():
        cond = F.col("snapshot_date") == F.lit(d)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    rows = (raw_profiles.select(label.alias("snapshot"), normalize_key("msisdn").alias("msisdn"),
                                *ATTRIBUTES)
            .where(F.col("snapshot").isNotNull()))
    return rows.join(members.select("msisdn").distinct(), "msisdn", "left_semi") \
        .select("snapshot", "msisdn", *ATTRIBUTES)


def snapshot_changes(snapshots: DataFrame, before: str = "pre", after: str = "post") -> DataFrame:
    """msisdn, attribute, before, after for each attribute whose value
    differs between the two extracts (NULL against a value is a change).
    Keys with more than one distinct row in an extract, or missing from one,
    are left out."""
    distinct = snapshots.distinct()
    attrs = F.struct(*ATTRIBUTES)
    per_key = (distinct.groupBy("msisdn")
               .agg(F.count_if(F.col("snapshot") == before).alias("_nb"),
                    F.count_if(F.col("snapshot") == after).alias("_na"),
                    F.max(F.when(F.col("snapshot") == before, attrs)).alias("_b"),
                    F.max(F.when(F.col("snapshot") == after, attrs)).alias("_a"))
               .where((F.col("_nb") == 1) & (F.col("_na") == 1)))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col("_b")[a].alias("before"),
                               F.col("_a")[a].alias("after")) for a in ATTRIBUTES])
    return (per_key.select("msisdn", F.explode(pairs).alias("p"))
            .select("msisdn", "p.attribute", "p.before", "p.after")
            .where(~F.col("before").eqNullSafe(F.col("after"))))
