"""Usage segmentation with k-means, and per-segment summaries.

Fitting uses MLlib's distributed k-means with a fixed seed and runs until the
centres stop moving (or the iteration cap), so every point ends nearest its
own centre and every centre is its cluster's mean. Segments are numbered from
1 by their centres in ascending order, feature by feature, which makes the
labels independent of MLlib's internal cluster order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaidlens.config import KPI_NUMERIC, USAGE_FEATURES
from prepaidlens.functions.aggregates import exact_quantiles
from prepaidlens.operators.scaling import long_values
from prepaidlens.session import shared_dir

SEED = 20141101


def usage_features(normalized: DataFrame, circle: str, cols=USAGE_FEATURES) -> DataFrame:
    """One circle's scaled usage features (scaling already done over both circles)."""
    return normalized.where(F.col("circle") == circle).select("msisdn", *cols)


def _vectors(df: DataFrame, cols) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def _training_vectors(points: DataFrame, cols) -> DataFrame:
    """The points as feature vectors, written once to the shared folder.

    They are not cached here: MLlib keeps vectors in memory itself, but leaves
    a cached frame as it is and then decodes its rows in every iteration.
    """
    shared_dir(points.sparkSession)
    return _vectors(points.select(*cols), cols).select("features").checkpoint()


def total_sum_of_squares(df: DataFrame, cols) -> DataFrame:
    """Within-cluster sum of squares of a single cluster: squared deviations
    from the column means, summed over the columns."""
    expr = sum(F.var_pop(c) * F.count(c) for c in cols)
    return df.agg(expr.alias("wss"))


def _kmeans(k: int, seed: int, max_iter: int) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                  predictionCol="cluster")


def kmeans_elbow(points: DataFrame, cols=USAGE_FEATURES, ks=range(1, 16), seed: int = SEED,
                 max_iter: int = 1000, parallel_fits: int = 4) -> DataFrame:
    """k, wss for each k: the k-means cost curve used to choose k.

    k = 1 is computed exactly from column variances; the other fits share one
    written copy of the feature vectors and run as concurrent Spark jobs.
    """
    spark = points.sparkSession
    vectors = _training_vectors(points, cols)

    def cost(k: int) -> tuple[int, float]:
        if k == 1:
            return k, float(total_sum_of_squares(points, cols).first()["wss"] or 0.0)
        model = _kmeans(k, seed, max_iter).fit(vectors)
        return k, float(model.summary.trainingCost)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(cost, list(ks)))
    return spark.createDataFrame(results, "k int, wss double")


@dataclass(frozen=True)
class SegmentModel:
    """Fitted centres, already in label order (segment i is centres[i - 1])."""

    columns: tuple
    centres: tuple

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(i + 1, list(map(float, c))) for i, c in enumerate(self.centres)],
            "segment int, centre array<double>")

    @classmethod
    def from_frame(cls, df: DataFrame, columns) -> "SegmentModel":
        rows = sorted(df.collect(), key=lambda r: r["segment"])
        return cls(tuple(columns), tuple(tuple(r["centre"]) for r in rows))

    def assign(self, df: DataFrame, out_col: str = "segment") -> DataFrame:
        """Nearest centre by squared Euclidean distance, as a plain expression
        (k small), ties to the lower segment number."""
        distances = [F.struct(sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(self.columns, centre)).alias("d"),
                              F.lit(i + 1).alias("segment")) for i, centre in enumerate(self.centres)]
        return df.withColumn(out_col, F.array_min(F.array(*distances))["segment"])


def fit_segments(points: DataFrame, cols=USAGE_FEATURES, k: int = 8, seed: int = SEED,
                 max_iter: int = 1000) -> tuple[SegmentModel, object]:
    """Fits k-means and returns the relabelled centres and the MLlib model."""
    model = _kmeans(k, seed, max_iter).fit(_training_vectors(points, cols))
    centres = sorted(tuple(float(x) for x in c) for c in model.clusterCenters())
    return SegmentModel(tuple(cols), tuple(centres)), model


def label_with_model(df: DataFrame, segment_model: SegmentModel, mllib_model,
                     cols=USAGE_FEATURES) -> DataFrame:
    """Segment labels from the MLlib model's own assignment, renumbered."""
    raw = [tuple(float(x) for x in c) for c in mllib_model.clusterCenters()]
    order = {raw.index(c): i + 1 for i, c in enumerate(segment_model.centres)}
    mapping = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    out = mllib_model.transform(_vectors(df, cols))
    return out.withColumn("segment", mapping[F.col("cluster")].cast("int")).drop("features", "cluster")


def stand_in_segments(df: DataFrame, k: int = 8) -> DataFrame:
    """Deterministic labels 1 + (last digit of msisdn mod k), for checking
    summaries independently of a fit."""
    digit = F.substring(F.col("msisdn"), -1, 1).try_cast("int")
    return df.withColumn("segment", (F.pmod(digit, F.lit(k)) + 1).cast("int"))


def segment_summary(labelled: DataFrame, cols=KPI_NUMERIC) -> DataFrame:
    """Min, exact interpolated quartiles, mean and max of each column per segment."""
    long = long_values(labelled, ["segment"], cols)
    basic = long.groupBy("segment", "kpi").agg(F.min("value").alias("min_v"),
                                               F.avg("value").alias("mean"),
                                               F.max("value").alias("max_v"))
    q = exact_quantiles(long, ["segment", "kpi"], "value",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return (basic.join(q, ["segment", "kpi"], "left")
            .select("segment", "kpi", "min_v", "q1", "median", "mean", "q3", "max_v"))


def approx_segment_quantiles(labelled: DataFrame, cols=KPI_NUMERIC,
                             accuracy: int = 10_000) -> DataFrame:
    long = long_values(labelled, ["segment"], cols)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy("segment", "kpi").agg(q.alias("_q"))
            .select("segment", "kpi", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def segment_categories(labelled: DataFrame, col: str = "rchg_p", max_levels: int = 7) -> DataFrame:
    """Level counts per segment: every level when there are at most
    ``max_levels``, otherwise the ``max_levels - 1`` most frequent plus
    '(Other)' holding the rest."""
    counts = labelled.groupBy("segment", F.col(col).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("segment").agg(F.count(F.lit(1)).alias("_levels"),
                                          F.sum("n").alias("_rows"))
    w = Window.partitionBy("segment").orderBy(F.desc("n"), F.asc("level"))
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max_levels)
    top = top.join(stats, "segment")
    kept = top.where((F.col("_levels") <= max_levels) | (F.col("_rank") < max_levels))
    other = (kept.where(F.col("_levels") > max_levels)
             .groupBy("segment").agg(F.lit("(Other)").alias("level"),
                                     (F.max("_rows") - F.sum("n")).alias("n")))
    return kept.select("segment", "level", "n").unionByName(other)


def segment_moves(labelled: DataFrame, months: list) -> DataFrame:
    """Subscribers per (month, from_segment, to_segment) for every month after the first.

    ``labelled`` has one row per subscriber and month. Segment 0 stands for a
    month without a row; absence in both months counts nothing.
    """
    segments = [F.coalesce(F.max(F.when(F.col("month") == F.lit(m), F.col("segment"))), F.lit(0)).alias(f"_{i}")
                for i, m in enumerate(months)]
    per_key = labelled.groupBy("msisdn").agg(*segments)
    steps = F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"_{i}").alias("from_segment"),
                               F.col(f"_{i + 1}").alias("to_segment")) for i, m in enumerate(months[1:])])
    return (per_key.select(F.inline(steps)).where("from_segment > 0 OR to_segment > 0")
            .groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n_subscribers")))
