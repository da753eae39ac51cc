"""Nearest neighbours with an adaptive scan over dimensions.

Vectors are grouped into lists around centres fitted on a bounded sample. A
query probes its nearest lists; how many is measured on the sample, so that
well separated data needs few and evenly spread data many. All vectors are
rotated at random, so the first dimensions of a difference estimate its whole
length. Columns are read in blocks, and after each block a hypothesis test
abandons candidates that are almost surely farther than the k-th best so far.
A query searches its nearest list first and takes the bound found there along
to the others. What is left is measured exactly on the original vectors.

Lists and the queries of a list are split into shards of bounded size, so a
vector that occurs very often does not fill one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import read_corpus_table
from prepaidlens.llm.workers import ship_package
from prepaidlens.session import shared_dir

# Most vectors collected to fit centres and to choose the number of probes.
SAMPLE = 20_000
LIST_SIZE = 100
MOST_LISTS = 64
# Share of the sample's true neighbours that the probed lists must hold.
PROBED_RECALL = 0.95
SHARD_ROWS = 20_000
COLUMN_BLOCK = 16
# Standard deviations a partial distance must exceed its bound by.
CONFIDENCE = 2.1
# Candidate pairs are held as a matrix until fewer than this share is left.
SPARSE_SHARE = 0.1
PAIR_COLUMNS = ["query_row", "query_id", "id", "score"]


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """k-means centres of a sample; an emptied centre keeps its place."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), lists, replace=False)].copy()
    for _ in range(rounds):
        nearest = nearest_centres(sample, centres, 1)[:, 0]
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first, axis=0)
        centres[found] = sums / np.diff([*first, len(sample)])[:, None]
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the ``n`` nearest centres of each vector, nearest first."""
    distance = (centres ** 2).sum(1) - 2 * vectors @ centres.T
    if n == 1:
        return distance.argmin(1)[:, None]
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``, up to rounding."""
    return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, asked: int = 500) -> int:
    """How many nearest lists hold ``PROBED_RECALL`` of the sample's true neighbours."""
    queries = sample[:asked]
    distance = squared_distances(queries, sample)
    np.fill_diagonal(distance, np.inf)
    k = min(k, len(sample) - 1)
    neighbours = np.argpartition(distance, k - 1, axis=1)[:, :k]
    turn_of_list = np.argsort(nearest_centres(queries, centres, len(centres)), axis=1)
    turns = np.take_along_axis(turn_of_list, nearest_centres(sample, centres, 1)[:, 0][neighbours], axis=1)
    return int(np.quantile(turns, PROBED_RECALL, method="higher")) + 1


def scan(queries: np.ndarray, rows: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of rotated vectors that may lie within the query's squared ``bound``.

    After a random rotation, d of D dimensions hold d / D of a squared length
    on average, with variance 2 d (D - d) / (D^2 (D + 2)). A pair is abandoned
    when its partial squared distance exceeds the bound's share by more than
    ``CONFIDENCE`` standard deviations.
    """
    dims = rows.shape[1]
    slack = 1e-12 * ((queries ** 2).sum(1) + (rows ** 2).sum(1).max())
    partial = np.zeros((len(queries), len(rows)))
    pairs = None
    for d in range(0, dims, COLUMN_BLOCK):
        to = min(d + COLUMN_BLOCK, dims)
        spread = (2 * to * (dims - to) / (dims + 2)) ** 0.5 / dims
        limit = bound * (to / dims + CONFIDENCE * spread) + slack
        if pairs is None:
            partial += squared_distances(queries[:, d:to], rows[:, d:to])
            far = partial > limit[:, None]
            partial[far] = np.inf
            if to == dims or 1 - far.mean() < SPARSE_SHARE:
                pairs, partial = np.nonzero(~far), partial[~far]
        else:
            partial += ((queries[pairs[0], d:to] - rows[pairs[1], d:to]) ** 2).sum(1)
            near = ~(partial > limit[pairs[0]])
            pairs, partial = (pairs[0][near], pairs[1][near]), partial[near]
    return pairs


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, turn: np.ndarray, k: int,
                 batch: int = 256, largest_chunk: int = 1024) -> pd.DataFrame:
    """The ``k`` best rows of one shard for each query, as far as they can beat its bound.

    The first rows are few, as without a bound they are measured in full.
    """
    results = []
    for first in range(0, len(queries), batch):
        asking = queries.iloc[first:first + batch]
        wanted, query_row = np.stack(asking["v"]), asking["row"].to_numpy()
        turned, bound = wanted @ turn, asking["bound"].to_numpy().copy()
        best = pd.DataFrame({"query": np.empty(0, int), "id": np.empty(0, int), "score": np.empty(0)})
        start, chunk = 0, k + 1
        while start < len(rows):
            held = rows.iloc[start:start + chunk]
            start, chunk = start + chunk, min(2 * chunk, largest_chunk)
            vectors = np.stack(held["v"])
            at, near = scan(turned, vectors @ turn, bound)
            other = held["row"].to_numpy()[near] != query_row[at]
            at, near = at[other], near[other]
            if not len(at):
                continue
            score = np.sqrt(((vectors[near] - wanted[at]) ** 2).sum(1))
            found = pd.DataFrame({"query": at, "id": held["id"].to_numpy()[near], "score": score})
            best = pd.concat([best, found]).sort_values(["query", "score", "id"])
            place = best.groupby("query").cumcount()
            last = best[place == k - 1]
            bound[last["query"]] = np.minimum(bound[last["query"]], last["score"] ** 2)
            best = best[place < k]
        results.append(best.assign(query_row=query_row[best["query"]],
                                   query_id=asking["id"].to_numpy()[best["query"]])[PAIR_COLUMNS])
    return pd.concat(results) if results else pd.DataFrame(columns=PAIR_COLUMNS)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds.

    Returns query_id, rank, vec_id and score (Euclidean distance in double
    precision), nearest first, ties to the smaller id. Unusable vectors take
    no part. Repeated rows are different candidates at distance 0. A query
    always gets ``k`` rows if there are that many candidates. All vectors must
    have one length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_dir(spark)
    # Written once: row numbers must be the same wherever the rows are read again.
    rows = (vectors.where(usable(F.col(vector_column)))
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    n = rows.count()
    result = "query_row bigint, query_id bigint, id bigint, score double"
    if n < 2:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    # Seven standard deviations below SAMPLE, so that the draw stays under it.
    share = min(1.0, (SAMPLE - 7 * SAMPLE ** 0.5) / n)
    drawn = rows.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000_007)) < share * 1_000_000_007)
    sample = np.array([r["v"] for r in drawn.select("v").collect()])
    sample = np.random.default_rng(5).permutation(sample)
    lists = int(max(1, min(MOST_LISTS, len(sample) // LIST_SIZE)))
    centres = fit_centres(sample, lists)
    turn = rotation(sample.shape[1])

    @F.pandas_udf("array<int>")
    def order_of_lists(v: pd.Series, wanted: pd.Series) -> pd.Series:
        out = np.empty(len(v), object)
        for n_lists in np.unique(wanted):
            at = np.flatnonzero(wanted == n_lists)
            for part in np.array_split(at, len(at) // 4096 + 1):
                out[part] = list(nearest_centres(np.stack(v.iloc[part]), centres, n_lists).astype(np.int32))
        return pd.Series(out)

    placed = rows.withColumn("list", F.get(order_of_lists("v", F.lit(1)), F.lit(0)))
    probes = probes_needed(sample, centres, k)
    sizes = {r["list"]: r["n"] for r in placed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Lists so small that the probed ones could hold fewer than k + 1 rows are followed by more lists.
    smallest = np.cumsum(sorted(sizes.get(i, 0) for i in range(lists)))
    probes = max(probes, int(np.searchsorted(smallest, min(n, k + 1))) + 1)
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "id"))
    keys = ["list", "part", "query_part"]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return search_shard(asked, held, turn, k)

    def search_lists(queries: DataFrame) -> DataFrame:
        """The k best rows per query in the lists that it names, one row per query and list."""
        asked = {r["list"]: r["n"] for r in queries.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
        shards = spark.createDataFrame(
            [(i, sizes[i] // SHARD_ROWS + 1, asked.get(i, 0) // SHARD_ROWS + 1) for i in sizes],
            "list int, parts int, query_parts int")
        held = (placed.join(F.broadcast(shards), "list").withColumn("part", own("parts"))
                .withColumn("query_part", every("query_parts")).select(*keys, "row", "id", "v"))
        asking = (queries.join(F.broadcast(shards), "list").withColumn("query_part", own("query_parts"))
                  .withColumn("part", every("parts"))
                  # New names for the same columns, as both sides come from one table.
                  .select(*[F.col(c).alias(c) for c in (*keys, "row", "id", "v", "bound")]))
        found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, result)
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    queries = rows.where("is_query").withColumn("lists", order_of_lists("v", F.lit(min(probes, lists))))
    no_bound = F.lit(float("inf"))
    at_home = search_lists(queries.select("row", "id", "v", F.get("lists", F.lit(0)).alias("list"),
                                          no_bound.alias("bound"))).checkpoint()
    bounds = at_home.where(F.col("rank") == k).select(F.col("query_row").alias("row"),
                                                      (F.col("score") * F.col("score")).alias("found"))
    elsewhere = search_lists(queries.join(bounds, "row", "left")
                             .select("row", "id", "v", F.explode(F.slice("lists", 2, lists)).alias("list"),
                                     F.coalesce("found", no_bound).alias("bound")))
    return (at_home.unionByName(elsewhere).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
