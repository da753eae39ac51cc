"""Text quality from supervised subword embeddings.

A word is described by hashed features: itself and its character n-grams. Each
feature has a learned vector; a document is the average over its words, and a
softmax layer turns that into the probability of good quality. Vectors and
layer are trained together by stochastic gradient descent in numpy.

The training sample is bounded (``sample`` documents). Its features are computed
where the texts are read; one task holds them and runs the descent.
Because the average and the layer are linear, a trained model reduces to one
number per feature, small enough to send to every task, and a word's number
is computed once and cached.

An average cannot tell a text from the same words said over and over, so each
document also gets one feature for its share of different words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import WORD, held_out, read_corpus_table, read_documents
from prepaidlens.llm.workers import ship_package

BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAMS = (2, 3, 4)
SAMPLE = 4_000
EPOCHS = 4
LEARNING_RATE = 0.5
FOLDS, HELD_OUT_FOLD = 3, 1
CACHED_WORDS = 500_000
_WORDS = re.compile(WORD)


@dataclass(frozen=True)
class SubwordModel:
    """Evidence for good quality per hashed feature, and the bias."""

    evidence: np.ndarray
    bias: float

    def word_scores(self) -> WordScores:
        return WordScores(self.evidence)


class WordScores(dict):
    """Word to evidence, computed at first use; emptied when full."""

    def __init__(self, evidence: np.ndarray):
        super().__init__()
        self.evidence = evidence.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = features(word)
        self[word] = value = sum(map(self.evidence.__getitem__, found)) / len(found)
        return value


def shape(words: list[str]) -> int:
    """Feature of a text's share of different words, by rough length."""
    tenths = 10 * len(set(words)) // len(words)
    return zlib.crc32(b"\0%d/%d" % (tenths, len(words).bit_length() // 2)) % BUCKETS


def features(word: str, buckets: int = BUCKETS) -> list[int]:
    """Hash buckets of a word and of its character n-grams with end marks."""
    marked = f"<{word}>"
    whole = marked.encode("utf-8", "surrogatepass")
    if len(whole) == len(marked):
        grams = [whole[i:i + n] for n in NGRAMS for i in range(len(whole) - n + 1)]
    else:
        grams = [marked[i:i + n].encode("utf-8", "surrogatepass") for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g) % buckets for g in dict.fromkeys([*grams, whole])]


class Featurizer:
    """Turns whole texts into their features' shares of the average."""

    def __init__(self) -> None:
        self.vocabulary: dict[str, np.ndarray] = {}

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, int] | None:
        """(feature ids, shares, shape); None for a text without words."""
        words = _WORDS.findall(text)
        if not words:
            return None
        counts = Counter(words)
        if len(self.vocabulary) > CACHED_WORDS:
            self.vocabulary.clear()
        for w in counts:
            if w not in self.vocabulary:
                self.vocabulary[w] = np.array(features(w), np.int64)
        parts = [self.vocabulary[w] for w in counts]
        sizes = np.array([len(p) for p in parts])
        share = np.repeat(np.array(list(counts.values())) / len(words) / sizes, sizes)
        # One entry per feature of the document.
        total = np.bincount(np.concatenate(parts), share, BUCKETS)
        ids = np.flatnonzero(total)
        return ids.astype(np.int32), total[ids].astype(np.float32), shape(words)


def train(docs: list[tuple[np.ndarray, np.ndarray, int, int]], epochs: int = EPOCHS, seed: int = 7) -> SubwordModel:
    """Fit the embeddings on documents given as (feature ids, shares, shape, label)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = rng.permutation(len(docs))
        ids, share, form, label = docs[order[step % len(docs)]]
        rate = LEARNING_RATE * (1 - step / steps)
        hidden = share @ vectors[ids] + vectors[form]
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = output @ error
        output -= rate * np.outer(hidden, error)
        bias -= rate * error
        # Shares are small; features learn at a rate in proportion to the largest one.
        vectors[ids] -= np.outer((rate / share.max()) * 0.1 * share, back)
        vectors[form] -= rate * 0.1 * back
    return SubwordModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SubwordModel:
    """Train on at most ``sample`` labelled ids, chosen by hash.

    ``labels`` has doc_id and label (0 or 1); null labels are left out. Without
    any labelled text the model scores everything 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for b in batches:
            for k in range(b.num_rows):
                found = featurize(b.column(1)[k].as_py())
                if found:
                    ids, shares, form = found
                    yield pa.RecordBatch.from_arrays(
                        [b.column(0)[k:k + 1], b.column(2)[k:k + 1], pa.array([form], pa.int32()),
                         pa.array([ids.tobytes()]), pa.array([shares.tobytes()])],
                        ["doc_id", "label", "form", "ids", "shares"])

    def fit_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple] = {}
        for b in batches:
            for doc_id, *rest in zip(*(c.to_pylist() for c in b.columns)):
                seen[doc_id] = max(seen.get(doc_id, ()), tuple(rest))
        if seen:
            m = train([(np.frombuffer(ids, np.int32), np.frombuffer(shares, np.float32), form, label)
                       for label, form, ids, shares in (seen[i] for i in sorted(seen))])
            yield pa.RecordBatch.from_arrays([pa.array([m.evidence.tobytes()]), pa.array([m.bias])], ["e", "b"])

    found = (rows.select("doc_id", "text", F.col("label").cast("int"))
             .mapInArrow(prepare, "doc_id bigint, label int, form int, ids binary, shares binary").repartition(1)
             .mapInArrow(fit_one, "e binary, b double").first())
    if found is None:
        return SubwordModel(np.zeros(BUCKETS), 0.0)
    return SubwordModel(np.frombuffer(found["e"], np.float64), found["b"])


def score(docs: DataFrame, model: SubwordModel, column: str = "_score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text.

    Other columns pass through. A null text, or one without words, gets the
    score of the bias alone.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def probability(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = model.word_scores()
        value = scores.__getitem__
        for texts in series:
            out = np.full(len(texts), model.bias)
            for k, text in enumerate(texts):
                words = _WORDS.findall(text) if text else ()
                if words:
                    out[k] += sum(map(value, words)) / len(words) + scores.evidence[shape(words)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return docs.withColumn(column, probability(F.col("text")))


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels outside the held-out fold."""
    return labels.where(~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = fit(docs, training_labels(read_corpus_table(spark, tables_dir, "labels")))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted"))
