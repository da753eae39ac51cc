"""Rule-based text quality with a hashed n-gram likelihood ratio.

Two multinomials over hashed word 1-grams and 2-grams are counted: one over
texts that people marked as good (the trusted target) and one over the whole
corpus. A document's verdict is the mean log ratio of the two over its
n-grams, compared with a fixed threshold, so the same text always gets the
same verdict from the same statistics. Plain counting rules come first.

The work is one pass that counts n-grams into a fixed number of buckets with
partial aggregation, and one pass that scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import WORD, let, read_corpus_table, read_documents, words_of

BUCKETS = 1 << 14
# Documents whose mean log ratio is below this are rejected.
MIN_MEAN_RATIO = -0.05
MIN_WORDS = 50
SYMBOLS = r"[#*$%&|<>]"


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of all 1-grams and 2-grams of a word array."""
    def both(w: Column) -> Column:
        single = F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(buckets)).cast("int"))
        n = F.size(w)
        pairs = F.when(n > 1, F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.pmod(F.xxhash64(F.get(w, i), F.get(w, i + 1)), F.lit(buckets)).cast("int")))
        return F.concat(single, F.coalesce(pairs, F.array().cast("array<int>")))
    return let(words, both)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a ``width``-word window that occurs at least twice.

    Windows are compared by their 64-bit hash, sorted together with their
    position, so a text of n words costs n log n.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, j: (
            F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            places, start,
            lambda acc, p: F.struct(p.alias("last"),
                                    (acc["n"] + F.least(F.lit(width), p - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width),
                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                   .otherwise(covered(h)))
        return F.when(F.size(w) > width, some).otherwise(F.lit(0).cast("long"))
    return let(words, count)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return let(lines, lambda s: (F.size(s) - F.size(F.array_distinct(s))).cast("long"))


def fit_ratio(corpus: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``weights``: the log ratio of trusted to corpus frequency per bucket.

    ``trusted_ids`` has the column ``doc_id``. Both distributions are smoothed
    by one count per bucket. Without trusted documents, or on an empty corpus,
    every weight is 0.
    """
    # The same join at every size: the ids grow with the corpus and are never broadcast.
    trusted = trusted_ids.select("doc_id").distinct().withColumn("_good", F.lit(1)).hint("shuffle_hash")
    marked = corpus.select("doc_id", "text").join(trusted, "doc_id", "left")
    counts = (marked.select("_good", F.explode(ngram_buckets(words_of(F.col("text")), buckets)).alias("b"))
              .groupBy("b").agg(F.count(F.lit(1)).alias("r"), F.count("_good").alias("t")))
    every = F.broadcast(corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("b")))
    full = every.join(counts, "b", "left").na.fill(0, ["r", "t"])
    totals = full.agg(F.sum("r").alias("R"), F.sum("t").alias("T"),
                      F.sort_array(F.collect_list(F.struct("b", "t", "r"))).alias("c"))
    ratio = F.transform("c", lambda x: F.log((x["t"] + 1) / (F.col("T") + buckets))
                        - F.log((x["r"] + 1) / (F.col("R") + buckets)))
    return totals.select(F.when(F.col("T") > 0, ratio)
                         .otherwise(F.array_repeat(F.lit(0.0), buckets)).alias("weights"))


def judge(docs: DataFrame, model: DataFrame, buckets: int = BUCKETS,
          threshold: float = MIN_MEAN_RATIO) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (columns doc_id, text).

    The model's one row, a weight per bucket, becomes a constant of the plan.

    Null and empty texts have no words and fail the base rules. Repeated rows
    are judged separately and alike; other input columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = ",".join(map(repr, model.first()["weights"]))
    weights = F.split(F.lit(listed), ",").cast("array<double>")
    base = docs.select(
        F.col("doc_id"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        let(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"),
            let(ngram_buckets(w, buckets), lambda g: F.when(F.size(g) > 0, F.aggregate(
                g, F.lit(0.0), lambda acc, b: acc + F.get(weights, b)) / F.size(g))
                .otherwise(F.lit(0.0))).alias("mean_ratio"))).alias("w"))
    failed = (F.col("w.n_words") < MIN_WORDS) | (100 * F.col("w.n_repeat_words") > 50 * F.col("w.n_words"))
    return base.select(
        "doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("w.mean_ratio") >= threshold)).alias("kept"), "w.mean_ratio")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """All documents marked as good."""
    return (labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull())
            .select("doc_id").distinct())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against texts marked as good."""
    docs = read_documents(spark, tables_dir)
    labels = read_corpus_table(spark, tables_dir, "labels")
    return judge(docs, fit_ratio(docs, trusted_documents(labels)))
