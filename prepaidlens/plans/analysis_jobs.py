"""Jobs over the KPI table: combination profiles, scaling and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import KPI_NUMERIC, KPI_PRESETS, TOP_COMBOS, USAGE_FEATURES
from prepaidlens.operators import profiles as P
from prepaidlens.operators import scaling as S
from prepaidlens.operators import segments as G
from prepaidlens.plans import sqlparts as Q
from prepaidlens.plans.kpi_jobs import kpi_table
from prepaidlens.session import run_dir, shared_dir
from prepaidlens.sources import sinks

KPIS = f"WITH {Q.kpis_cte(KPI_PRESETS)}"
POOLED = f"{KPIS}, {Q.POOLED}"


def combo_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows holding each bonus combination, per circle."""
    return P.combo_sizes(kpi_table(spark, tables_dir))


COMBO_SIZES_SQL = f"""{KPIS}
SELECT circle, rchg_p, count(*) AS size FROM kpis GROUP BY circle, rchg_p"""


def top_combos(spark: SparkSession, tables_dir: str, n: int = TOP_COMBOS) -> DataFrame:
    """The ``n`` largest combinations per circle with their rank."""
    return P.top_combos(kpi_table(spark, tables_dir), n)


TOP_COMBOS_SQL = f"""{KPIS},
sizes AS (SELECT circle, rchg_p, count(*) AS size FROM kpis GROUP BY circle, rchg_p)
SELECT circle, rchg_p, size, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY circle ORDER BY size DESC, rchg_p) AS rank FROM sizes
) WHERE rank <= 200"""


def signed_arpu_by_combo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ARPU of positive and non-positive subscribers and the positive
    share, per (circle, rchg_p)."""
    return P.signed_arpu(kpi_table(spark, tables_dir))


SIGNED_ARPU_BY_COMBO_SQL = f"""{KPIS}
SELECT circle, rchg_p,
  avg(net_arpu) FILTER (WHERE net_arpu > 0) AS net_arpu_pos_subs,
  avg(net_arpu) FILTER (WHERE net_arpu <= 0) AS net_arpu_neg_subs,
  count(*) FILTER (WHERE net_arpu > 0) / count(*) AS ratio_pos_net_arpu_subs
FROM kpis GROUP BY circle, rchg_p"""


def combo_profile_report(spark: SparkSession, tables_dir: str, circle: str = "KL",
                         n: int = TOP_COMBOS) -> DataFrame:
    """Profile of a circle's top combinations, written as one CSV with a
    header ordered by size descending then label; returns the report rows."""
    report = P.combo_profile(kpi_table(spark, tables_dir), circle, n)
    out = run_dir(spark, "combo_profile")
    sinks.write_report(report, f"{out}/report", [F.desc("size"), F.asc("rchg_p")])
    return (spark.read.schema(report.schema).option("header", "true").csv(f"{out}/report")
            .orderBy(F.desc("size"), F.asc("rchg_p")))


COMBO_PROFILE_REPORT_SQL = f"""{KPIS},
sizes AS (SELECT rchg_p, count(*) AS size FROM kpis WHERE circle = 'KL' GROUP BY rchg_p),
top AS (SELECT rchg_p FROM (SELECT rchg_p, row_number() OVER (ORDER BY size DESC, rchg_p) AS r
        FROM sizes) WHERE r <= 200)
SELECT rchg_p, count(*) AS size, avg(local_og) AS local_og, avg(std_og) AS std_og,
  avg(onnet_og) AS onnet_og, avg(isd_og) AS isd_og, avg(total_og) AS total_og, avg(sms) AS sms,
  avg(data) / 1.0 AS data_in_MB, avg(non_bonus_rchg_amt) AS non_bonus_rchg_amt,
  avg(bonus_rchg_amt) AS bonus_rchg_amt, avg(bonus_rchg_cnt) AS bonus_rchg_cnt,
  avg(net_arpu) FILTER (WHERE net_arpu > 0) AS net_arpu_pos_subs,
  avg(net_arpu) FILTER (WHERE net_arpu <= 0) AS net_arpu_neg_subs,
  count(*) FILTER (WHERE net_arpu > 0) / count(*) AS ratio_pos_net_arpu_subs,
  avg(net_arpu) AS net_arpu, avg(aon) AS aon
FROM kpis WHERE circle = 'KL' AND rchg_p IN (SELECT rchg_p FROM top)
GROUP BY rchg_p"""


def top_combo_kpi_rows(spark: SparkSession, tables_dir: str, n: int = TOP_COMBOS) -> DataFrame:
    """KPI rows whose combination is among its circle's ``n`` largest."""
    kpis = kpi_table(spark, tables_dir)
    return P.keep_top_combos(kpis, P.top_combos(kpis, n))


TOP_COMBO_KPI_ROWS_SQL = f"""{KPIS},
sizes AS (SELECT circle, rchg_p, count(*) AS size FROM kpis GROUP BY circle, rchg_p),
top AS (SELECT circle, rchg_p FROM (SELECT *, row_number() OVER (PARTITION BY circle
        ORDER BY size DESC, rchg_p) AS r FROM sizes) WHERE r <= 200)
SELECT k.* FROM kpis k SEMI JOIN top t ON k.circle = t.circle AND k.rchg_p = t.rchg_p"""


def pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pooled_kpis(kpi_table(spark, tables_dir))


def pooled_circle_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both circles' full KPI tables stacked, numeric columns as doubles, data in MB."""
    return pooled(spark, tables_dir)


POOLED_CIRCLE_KPIS_SQL = f"""{POOLED}
SELECT * FROM pooled"""


def percentile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated 1st and 99th percentiles of each pooled KPI."""
    return S.percentile_bounds(pooled(spark, tables_dir))


_BOUNDS = " UNION ALL ".join(
    f"SELECT '{c}' AS kpi, quantile_cont({c}, 0.01) AS p01, quantile_cont({c}, 0.99) AS p99 FROM pooled"
    for c in KPI_NUMERIC)
PERCENTILE_BOUNDS_SQL = f"""{POOLED}
{_BOUNDS}"""

_B = f"{POOLED}, bounds AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.01) AS {c}_lo, quantile_cont({c}, 0.99) AS {c}_hi" for c in KPI_NUMERIC
) + " FROM pooled)"


def _clip_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, {c}_lo), {c}_hi) END"


def winsorized_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pooled KPI clipped to its pooled 1st and 99th percentiles."""
    shared_dir(spark)
    p = pooled(spark, tables_dir).checkpoint(eager=True)
    return S.winsorize(p, S.ScalingBounds.fit(p))


WINSORIZED_KPIS_SQL = f"""{_B}
SELECT circle, msisdn, rchg_p, {", ".join(f"{_clip_sql(c)} AS {c}" for c in KPI_NUMERIC)}
FROM pooled, bounds"""


def normalized(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, S.ScalingBounds, DataFrame]:
    """Pooled rows, their fitted bounds and the scaled rows.

    The pooled table is read twice (fit, then transform), so it is
    checkpointed once into the shared folder: the KPI build runs a single
    time and the lineage of both passes starts from the written copy.
    """
    shared_dir(spark)
    p = pooled(spark, tables_dir).checkpoint(eager=True)
    bounds = S.ScalingBounds.fit(p)
    return S.normalize(p, bounds), bounds, p


def normalized_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clipped KPI scaled to [0, 1] with bounds fitted on both circles pooled."""
    return normalized(spark, tables_dir)[0]


def _scale_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_hi = {c}_lo THEN 0.0 "
            f"ELSE ({_clip_sql(c)} - {c}_lo) / ({c}_hi - {c}_lo) END")


NORMALIZED_KPIS_SQL = f"""{_B}
SELECT circle, msisdn, rchg_p, {", ".join(f"{_scale_sql(c)} AS {c}" for c in KPI_NUMERIC)}
FROM pooled, bounds"""


def usage_features(spark: SparkSession, tables_dir: str, circle: str = "MP") -> DataFrame:
    """One circle's seven scaled usage features, scaled over both circles."""
    return G.usage_features(normalized_kpis(spark, tables_dir), circle)


USAGE_FEATURES_SQL = f"""{_B}
SELECT msisdn, {", ".join(f"{_scale_sql(c)} AS {c}" for c in USAGE_FEATURES)}
FROM pooled, bounds WHERE circle = 'MP'"""


def kmeans_elbow_curve(spark: SparkSession, tables_dir: str, circle: str = "MP",
                       ks=range(1, 16)) -> DataFrame:
    """k-means cost (within-cluster sum of squares) for each k on the circle's
    scaled usage features."""
    points = G.usage_features(normalized_kpis(spark, tables_dir), circle)
    return G.kmeans_elbow(points, USAGE_FEATURES, ks)


def save_segmentation(spark: SparkSession, folder: str, model: G.SegmentModel, bounds: S.ScalingBounds) -> None:
    """Writes what labelling later rows needs: the centres and the scaling bounds."""
    model.to_frame(spark).write.parquet(f"{folder}/centres")
    bounds.to_frame(spark).write.parquet(f"{folder}/bounds")


def load_segmentation(spark: SparkSession, folder: str) -> tuple[G.SegmentModel, S.ScalingBounds]:
    """The centres and scaling bounds that a segmentation job wrote to ``folder``."""
    return (G.SegmentModel.from_frame(spark.read.parquet(f"{folder}/centres"), USAGE_FEATURES),
            S.ScalingBounds.from_table(spark.read.parquet(f"{folder}/bounds")))


def usage_segmentation(spark: SparkSession, tables_dir: str, circle: str = "MP",
                       k: int = 8, target: str | None = None) -> DataFrame:
    """Segments a circle's subscribers into ``k`` usage clusters fitted on the
    scaled features and labels their unscaled KPI rows.

    Writes the fitted centres, the scaling bounds, the labelled rows and one
    summary per segment (six-number summaries and category counts) to the new
    folder ``target``, by default one under the shared job folder.
    """
    scaled, bounds, raw = normalized(spark, tables_dir)
    points = G.usage_features(scaled, circle)
    model, mllib_model = G.fit_segments(points, USAGE_FEATURES, k)
    # Scaled features ride along with the unscaled row, so the label lands on
    # the right row without relying on row order.
    rows = raw.where(F.col("circle") == circle)
    with_features = rows.select("*", *[bounds.scale(c).alias(f"_f_{c}") for c in USAGE_FEATURES])
    feature_cols = [f"_f_{c}" for c in USAGE_FEATURES]
    labelled = G.label_with_model(with_features, model, mllib_model, feature_cols).drop(*feature_cols)

    out = target or run_dir(spark, "usage_segments")
    save_segmentation(spark, out, model, bounds)
    sinks.write_table(labelled, f"{out}/labelled")
    written = sinks.read_table(f"{out}/labelled", labelled)
    sinks.write_by_group(G.segment_summary(written), f"{out}/summary", "segment")
    sinks.write_by_group(G.segment_categories(written), f"{out}/categories", "segment")
    return written.select("msisdn", "rchg_p", "segment")


def _stand_in(spark: SparkSession, tables_dir: str, circle: str = "MP") -> DataFrame:
    """The circle's pooled rows with stand-in labels, checkpointed because the
    summaries read them several times (moments, then rank selection)."""
    shared_dir(spark)
    return G.stand_in_segments(pooled(spark, tables_dir).where(F.col("circle") == circle)) \
        .checkpoint(eager=True)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-number summary of each unscaled KPI per segment (stand-in labels
    1 + last digit of msisdn mod 8, so the result is checkable exactly)."""
    return G.segment_summary(_stand_in(spark, tables_dir))


_SEG = f"""{POOLED},
seg AS (SELECT *, CAST(1 + (CAST(right(msisdn, 1) AS INTEGER) % 8) AS INTEGER) AS segment
        FROM pooled WHERE circle = 'MP')"""

SEGMENT_SUMMARY_SQL = f"""{_SEG}
""" + " UNION ALL ".join(
    f"SELECT segment, '{c}' AS kpi, min({c}) AS min_v, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"max({c}) AS max_v FROM seg GROUP BY segment" for c in KPI_NUMERIC)


def segment_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent combinations per segment (stand-in labels), the rest as '(Other)'."""
    return G.segment_categories(_stand_in(spark, tables_dir))


SEGMENT_CATEGORIES_SQL = f"""{_SEG},
counts AS (SELECT segment, rchg_p AS level, count(*) AS n FROM seg GROUP BY segment, rchg_p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY n DESC, level) AS r,
                  count(*) OVER (PARTITION BY segment) AS levels FROM counts)
SELECT segment, level, n FROM ranked WHERE levels <= 7 OR r <= 6
UNION ALL
SELECT segment, '(Other)', sum(n) FROM ranked WHERE levels > 7 AND r > 6 GROUP BY segment"""


def segment_assignment_next_month(spark: SparkSession, tables_dir: str, circle: str = "MP",
                                  k: int = 8, next_month: int = 12, fitted: str | None = None) -> DataFrame:
    """Assigns the next month's subscribers of a circle to the segments fitted
    on the study month, reusing that month's scaling bounds and centres.

    ``fitted`` is the folder that ``usage_segmentation`` wrote them to. Without
    one, the study month is fitted and saved first. Returns msisdn, rchg_p,
    segment and the squared distance to the centre.
    """
    if fitted is None:
        scaled, study_bounds, _ = normalized(spark, tables_dir)
        study_model, _ = G.fit_segments(G.usage_features(scaled, circle), USAGE_FEATURES, k)
        fitted = run_dir(spark, "usage_segments")
        save_segmentation(spark, fitted, study_model, study_bounds)
    model, bounds = load_segmentation(spark, fitted)
    later = S.pooled_kpis(kpi_table(spark, tables_dir, month=next_month))
    later = later.where(F.col("circle") == circle)
    features = later.select("msisdn", "rchg_p",
                            *[bounds.scale(c).alias(c) for c in USAGE_FEATURES])
    assigned = model.assign(features)
    dist = None
    for i, c in enumerate(model.centres):
        d = sum((F.col(col) - F.lit(float(v))) ** 2 for col, v in zip(USAGE_FEATURES, c))
        dist = F.when(F.col("segment") == i + 1, d) if dist is None else dist.when(F.col("segment") == i + 1, d)
    return assigned.select("msisdn", "rchg_p", "segment", dist.alias("distance"))
