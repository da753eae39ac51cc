"""Log-likelihood of whole documents under a gated recurrent language model.

Words and an end mark are the tokens. The most frequent words have an output of
their own. All others share an output with the words of like ending, and then
take their smoothed share of that group's corpus counts, so every text has a
proper probability. The output softmax is factored: first the class of the next
output, then the output within its class.

Corpus counts cover every training token. Those of a bounded number of frequent
words go to every task; those of all other words are joined on the cluster.

The network is trained on every token too, in rounds that share out the
documents. In each round, every partition runs truncated backpropagation over
its own documents, starting from the shared weights, and the results are
averaged. In training as in scoring, the state is carried from window to window
to the end of the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import held_out, read_documents
from prepaidlens.llm.workers import ship_package
from prepaidlens.session import shared_dir

CLASSES, CLASS_WORDS = 32, 32
HIDDEN = 16
WINDOW = 32
ROUNDS = 3
LEARNING_RATE = 0.02
SMOOTHING = 0.1
TRAINED_DOCS = 32
BLOCK = 16
BATCH_DOCS = 512
SCORED_TOKENS = 1 << 12  # at a time, to stay in the processor's cache
FREQUENT_WORDS = 1 << 16
GROUPS = 256
OWN_OUTPUTS = CLASSES * CLASS_WORDS - GROUPS
FOLDS, HELD_OUT_FOLD = 10, 0
END = b"\n"  # no word holds white space
_NAMES = ("embed", "recur", "bias", "to_class", "class_bias", "to_word", "word_bias")


@dataclass(frozen=True)
class CorpusCounts:
    """Sums over all training tokens, and the counts of the most frequent words."""

    tokens: int
    distinct: int
    codes: np.ndarray  # of the frequent words, most frequent first
    counts: np.ndarray
    group_tokens: np.ndarray  # of the words without an output of their own
    group_distinct: np.ndarray

    @property
    def log_total(self) -> float:
        return float(np.log10(self.tokens + SMOOTHING * (self.distinct + 1)))

    @property
    def log_group_totals(self) -> np.ndarray:
        return np.log10(self.group_tokens + SMOOTHING * (self.group_distinct + 1))

    def ranked(self, codes: np.ndarray) -> np.ndarray:
        """``codes`` with the rank in place of the code of each frequent word."""
        if not len(self.codes):
            return codes
        order = np.argsort(self.codes)
        at = order[np.searchsorted(self.codes, codes, sorter=order).clip(max=len(order) - 1)]
        return np.where(self.codes[at] == codes, at, codes)

    def outputs(self) -> np.ndarray:
        """Model output of each frequent word."""
        out = (self.codes & 0xFF).astype(np.int32)
        own = min(len(out), OWN_OUTPUTS)
        out[:own] = GROUPS + np.arange(own)
        return out


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of binary ``texts``, with A-Z lower-cased, each text closed by the end mark.

    Returns a code for each distinct word, the place there of each token, and
    where each text starts among the tokens. A code is a negative 64-bit hash
    whose lowest byte is the word's group.
    """
    lower = pc.ascii_lower(texts.cast(pa.binary()).fill_null(b"").view(pa.string()))
    ended = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(lower, END.decode(), ""))
    split = pc.ascii_split_whitespace(ended)  # the last piece, after the line break, is empty
    tokens = split.values.dictionary_encode()
    words = [word or END for word in tokens.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)
    groups = np.fromiter(map(zlib.crc32, [word[-2:] for word in words]), np.int64, len(words)) % GROUPS
    codes = (hashes.view(np.int64) & ~0xFF | groups) + np.iinfo(np.int64).min
    return codes, tokens.indices.to_numpy(), split.offsets.to_numpy()


def start_weights(counts: CorpusCounts, seed: int = 5) -> dict[str, np.ndarray]:
    """Small random weights whose output biases already give the corpus shares."""
    rng = np.random.default_rng(seed)
    size = CLASSES * CLASS_WORDS
    seen = np.full(size, 1e-6)
    seen[:GROUPS] = counts.group_tokens + SMOOTHING
    own = counts.counts[:OWN_OUTPUTS]
    seen[GROUPS:GROUPS + len(own)] = own
    word = np.log(seen / seen.sum()).reshape(CLASSES, CLASS_WORDS)
    by_class = np.logaddexp.reduce(word, axis=1)
    small = lambda *shape: rng.normal(0, 0.1, shape)
    weights = {"embed": small(size, 3 * HIDDEN), "recur": small(HIDDEN, 3 * HIDDEN) * 2,
               "bias": np.zeros(3 * HIDDEN), "to_class": small(HIDDEN, CLASSES) * 0.1, "class_bias": by_class,
               "to_word": small(CLASSES, HIDDEN, CLASS_WORDS) * 0.1, "word_bias": word - by_class[:, None]}
    return {k: w.astype(np.float32) for k, w in weights.items()}


@lru_cache(4)
def _forward_memory(steps: int, docs: int, dtype: np.dtype, traced: bool) -> tuple[tuple, list]:
    """Arrays for one window, and the parts of them that each step uses."""
    kept = steps if traced else 1
    given, states = np.empty((steps, 3 * HIDDEN, docs), dtype), np.empty((steps + 1, HIDDEN, docs), dtype)
    past, gates, news = (np.empty((kept, n * HIDDEN, docs), dtype) for n in (3, 2, 1))
    by_step = zip(states, states[1:], given[:, :2 * HIDDEN], given[:, 2 * HIDDEN:], *map(cycle, (
        gates, gates[:, :HIDDEN], gates[:, HIDDEN:], past[:, :2 * HIDDEN], past[:, 2 * HIDDEN:], past, news)))
    return (given, states, past, gates, news), list(by_step)


@lru_cache(4)
def _backward_memory(steps: int, docs: int, dtype: np.dtype) -> tuple[tuple, list]:
    """Arrays for the errors of one window, and the parts of them that each step uses, the last step first."""
    errors = np.empty((steps, 6, HIDDEN, docs), dtype)
    by_state, by_new = np.empty((steps, 3, HIDDEN, docs), dtype), np.empty((steps, 2, HIDDEN, docs), dtype)
    by_step = zip(errors[:, 1:4], errors[:, 2], errors[:, 4:], errors.reshape(steps, 6 * HIDDEN, docs), by_state, by_new)
    return (errors, by_state, by_new), list(by_step)[::-1]


def run_window(w: dict, ids: np.ndarray, state: np.ndarray, traced: bool = True) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Hidden states before each token of (docs, steps) ids, the state after them, and what made them.

    Inside, documents are the last axis, so that each step works on whole blocks of memory. The next window
    of this size overwrites all but the state after. What made the states is complete only if ``traced``.
    """
    docs, steps = ids.shape
    dtype = w["embed"].dtype
    (given, states, past, gates, news), by_step = _forward_memory(steps, docs, dtype, traced)
    # The logistic function is 0.5 + 0.5 * tanh(x / 2).
    half = np.array(0.5, dtype)
    embed, recur = w["embed"] + w["bias"], np.ascontiguousarray(w["recur"].T)
    embed[:, :2 * HIDDEN] *= half
    recur[:2 * HIDDEN] *= half
    given[:] = embed.take(ids.T, 0).swapaxes(1, 2)
    states[0] = state.T
    for old, after, at_gates, at_new, gate, reset, update, by_past, past_new, all_past, new in by_step:
        np.dot(recur, old, all_past)
        np.add(at_gates, by_past, gate)
        np.tanh(gate, gate)
        np.multiply(gate, half, gate)
        np.add(gate, half, gate)
        np.multiply(reset, past_new, new)
        np.add(new, at_new, new)
        np.tanh(new, new)
        np.subtract(old, new, after)
        np.multiply(after, update, after)
        np.add(after, new, after)
    return states[:-1].transpose(2, 0, 1), states[-1].T.copy(), (states[:-1], past[:, 2 * HIDDEN:], gates, news)


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the last axis and their sums. Takes a number off each row of ``x`` where they could
    overflow or all vanish."""
    if x.size and max(x.max(), -x.min()) > 60:
        x -= x.max(axis=-1, keepdims=True)
    e = np.exp(x)
    return e, e @ np.ones((x.shape[-1], 1), x.dtype)


def _log_softmax_at(x: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Log softmax of ``x`` over its last axis, at one place for each of ``rows``."""
    total = _exponentials(x)[1]
    return x.reshape(-1).take(rows * x.shape[-1] + columns) - np.log(total).reshape(-1).take(rows)


def _softmax_errors(x: np.ndarray, rows: np.ndarray, columns: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gradient with respect to ``x`` of the weighted loss where ``columns`` are right in ``rows``; others weigh
    nothing."""
    error, total = _exponentials(x)
    by_row = np.zeros(total.size, x.dtype)
    by_row[rows] = weight
    error *= by_row.reshape(total.shape) / total
    error.reshape(-1)[rows * x.shape[-1] + columns] -= weight
    return error


def class_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deals ids out to blocks of BLOCK places that each hold one class.

    Returns the place of each id and the class of each block. The last block
    of a class can have free places.
    """
    classes = ids // CLASS_WORDS
    sizes = np.bincount(classes, minlength=CLASSES)
    blocks = -(-sizes // BLOCK)
    shift = (np.cumsum(blocks) - blocks) * BLOCK - (np.cumsum(sizes) - sizes)
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    places = np.empty(len(ids), np.int64)
    places[order] = np.arange(len(ids)) + shift[classes[order]]
    return places, np.repeat(np.arange(CLASSES), blocks)


def _in_blocks(values: np.ndarray, places: np.ndarray, blocks: int) -> np.ndarray:
    out = np.zeros((blocks * BLOCK, values.shape[1]), values.dtype)
    out[places] = values
    return out.reshape(blocks, BLOCK, -1)


def token_log_probabilities(w: dict, hidden: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Natural log probability of each id given the hidden state before it."""
    places, classes = class_blocks(ids)
    inner = _in_blocks(hidden, places, len(classes)) @ w["to_word"][classes]
    inner += w["word_bias"][classes][:, None]
    outer = hidden @ w["to_class"]
    outer += w["class_bias"]
    return (_log_softmax_at(outer, np.arange(len(ids)), ids // CLASS_WORDS)
            + _log_softmax_at(inner, places, ids % CLASS_WORDS))


def gradients(w: dict, ids: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
    """Mean gradient of the loss over one window, and the state after it.

    Backpropagation stops at the start of the window. ``real`` marks tokens
    that are not padding.
    """
    _, after, (old, past, gates, new) = run_window(w, ids, state)
    steps, _, docs = old.shape
    g, dtype = {}, old.dtype
    # Tokens lie by step, then document.
    hidden, flat = old.swapaxes(1, 2).reshape(-1, HIDDEN), ids.T.ravel()
    weight = (real.T.ravel() / max(np.count_nonzero(real), 1)).astype(dtype)
    given = hidden @ w["to_class"]
    given += w["class_bias"]
    error = _softmax_errors(given, np.arange(len(flat)), flat // CLASS_WORDS, weight)
    g["to_class"], g["class_bias"] = hidden.T @ error, np.ones(len(flat), dtype) @ error
    back = error @ w["to_class"].T

    places, classes = class_blocks(flat)
    blocks, to_word = _in_blocks(hidden, places, len(classes)), w["to_word"][classes]
    given = blocks @ to_word
    given += w["word_bias"][classes][:, None]
    error = _softmax_errors(given, places, flat % CLASS_WORDS, weight)
    of_class = (np.arange(CLASSES)[:, None] == classes).astype(dtype)  # adds up the blocks of each class
    g["to_word"] = (of_class @ (blocks.swapaxes(1, 2) @ error).reshape(len(classes), -1)).reshape(w["to_word"].shape)
    g["word_bias"] = of_class @ (np.ones((1, BLOCK), dtype) @ error)[:, 0]
    back += (error @ to_word.swapaxes(1, 2)).reshape(-1, HIDDEN).take(places, 0)

    reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
    # Errors of a step: by its own token, carried on, of the new state, of the update gate, of the reset gate, of the past's share.
    (errors, by_state, by_new), by_step = _backward_memory(steps, docs, dtype)
    rest = 1 - update
    by_state[:, 0] = update
    np.multiply(rest, 1 - new * new, out=by_state[:, 1])
    rest *= update
    np.multiply(rest, old - new, out=by_state[:, 2])
    np.multiply(past, reset - reset * reset, out=by_new[:, 0])
    by_new[:, 1] = reset
    errors[:, 0] = back.reshape(steps, docs, HIDDEN).swapaxes(1, 2)
    # What reaches the state before a step: the first two whole, those of the gates and the past by their weights.
    parts, whole = w["recur"].reshape(HIDDEN, 3, HIDDEN), np.eye(HIDDEN, dtype=dtype)
    recur = np.concatenate([whole, whole, 0 * whole, parts[:, 1], parts[:, 0], parts[:, 2]], 1)
    carried = np.zeros((HIDDEN, docs), dtype)
    for first, of_new, second, all_errors, from_state, from_new in by_step:
        np.multiply(from_state, carried, first)
        np.multiply(from_new, of_new, second)
        np.dot(recur, all_errors, carried)
    errors = errors[:, 2:].transpose(1, 2, 0, 3).reshape(4, HIDDEN, -1)
    to_given, to_past = errors[2::-1].reshape(3 * HIDDEN, -1), errors[1:].reshape(3 * HIDDEN, -1)
    g["bias"] = to_given @ np.ones(len(flat), dtype)
    g["recur"] = (to_past @ hidden).reshape(3, HIDDEN, HIDDEN)[[1, 0, 2]].reshape(-1, HIDDEN).T
    cells = flat.astype(np.int64) * (3 * HIDDEN) + np.arange(3 * HIDDEN)[:, None]
    g["embed"] = np.zeros_like(w["embed"])
    np.add.at(g["embed"].reshape(-1), cells.ravel(), to_given.ravel())
    return g, after


def pad(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents side by side, with a mask of the real tokens."""
    lengths = np.array([len(d) for d in documents])
    ids = np.zeros((len(documents), lengths.max()), np.int32)
    real = np.arange(ids.shape[1]) < lengths[:, None]
    ids[real] = np.concatenate(documents)
    return ids, real


class Trainer:
    """Adam over truncated windows, with the state carried from window to window of a document."""

    def __init__(self, weights: dict):
        self.flat = np.frombuffer(_pack(weights), np.float32).copy()
        self.w = _unpack(self.flat, weights)
        self.first, self.second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.steps = 0

    def learn(self, documents: Iterable[np.ndarray]) -> int:
        """Train on every window of every document and return the number of tokens.

        A document that ends gives its place to the next one, so none waits for
        a long one. Where few are left, their windows count for less.
        """
        documents, running, tokens, most = iter(documents), [], 0, 0
        state = np.zeros((0, HIDDEN), np.float32)
        while True:
            new = list(islice(documents, TRAINED_DOCS - len(running)))
            running += new
            if not running:
                return tokens
            state = np.concatenate([state, np.zeros((len(new), HIDDEN), np.float32)])
            ids, real = pad([d[:WINDOW] for d in running])
            g, state = gradients(self.w, ids, real, state)
            most, tokens = max(most, len(running)), tokens + int(real.sum())
            self.step(g, len(running) / most)
            state = state[[len(d) > WINDOW for d in running]]
            running = [d[WINDOW:] for d in running if len(d) > WINDOW]

    def step(self, g: dict, share: float) -> None:
        self.steps += 1
        scale = share * LEARNING_RATE * (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        g = np.concatenate([g[k].ravel() for k in _NAMES])
        # Both moments are kept as plain sums, 10 and 100 times the means.
        self.first *= 0.9
        self.first += g
        self.second *= 0.99
        g *= g
        self.second += g
        change = np.sqrt(self.second, g)
        change += 1e-5
        np.divide(self.first, change, change)
        change *= scale
        self.flat -= change
        if self.steps % 128 == 0:  # what has faded away would become subnormal numbers, which are slow
            self.first[np.abs(self.first) < 1e-20] = 0
            self.second[self.second < 1e-30] = 0


def score_documents(w: dict, documents: list[np.ndarray]) -> np.ndarray:
    """log10 likelihood of whole documents, the state carried across windows.

    The longest start first, and one that ends gives its place to the next.
    """
    out = np.zeros(len(documents))
    waiting = iter(np.argsort([-len(d) for d in documents], kind="stable"))
    running, state = [], np.zeros((0, HIDDEN), np.float32)  # (document, tokens done)
    while True:
        new = [(i, 0) for i in islice(waiting, BATCH_DOCS - len(running))]
        running += new
        if not running:
            return out / np.log(10)
        state = np.concatenate([state, np.zeros((len(new), HIDDEN), np.float32)])
        ids, real = pad([documents[i][at:at + WINDOW] for i, at in running])
        before, state, _ = run_window(w, ids, state, False)
        hidden, flat = before.swapaxes(0, 1).reshape(-1, HIDDEN), ids.T.ravel()
        found = np.concatenate([token_log_probabilities(w, hidden[at:at + SCORED_TOKENS], flat[at:at + SCORED_TOKENS])
                                for at in range(0, len(flat), SCORED_TOKENS)])
        out[[i for i, _ in running]] += np.where(real.T, found.reshape(real.T.shape), 0).sum(0, dtype=np.float64)
        more = [len(documents[i]) > at + WINDOW for i, at in running]
        state = state[more]
        running = [(i, at + WINDOW) for (i, at), on in zip(running, more) if on]


def output_ids(codes: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Model outputs of word codes."""
    ids = (codes & 0xFF).astype(np.int32)
    frequent = codes >= 0
    ids[frequent] = outputs[codes[frequent]]
    return ids


def _pack(w: dict) -> bytes:
    return b"".join(w[k].astype(np.float32).tobytes() for k in _NAMES)


def _unpack(flat: np.ndarray, like: dict) -> dict:
    at, out = 0, {}
    for k in _NAMES:
        out[k] = flat[at:at + like[k].size].reshape(like[k].shape)
        at += like[k].size
    return out


def average(models: DataFrame) -> tuple[bytes, int] | None:
    """Mean of (part, weights, n), weighted by n, in levels of 32 so no task holds them all."""
    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        n = np.array(table["n"].to_pylist(), np.float64)
        total = sum(k * np.frombuffer(w.as_py(), np.float32).astype(np.float64) for k, w in zip(n, table["weights"]))
        return pa.table({"part": [key[0].as_py()], "weights": [(total / n.sum()).astype(np.float32).tobytes()],
                         "n": [int(n.sum())]}, pa.schema([("part", pa.int64()), ("weights", pa.binary()), ("n", pa.int64())]))

    schema, models = "part bigint, weights binary, n bigint", models.checkpoint()
    parts = (models.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        parts = (parts + 31) // 32
        models = models.withColumn("part", F.floor(F.col("part") / 32)).groupBy("part").applyInArrow(merge, schema)
    found = models.first()
    return (found["weights"], found["n"]) if found else None


def train(docs: DataFrame, counts: CorpusCounts, rounds: int = ROUNDS) -> dict:
    """Weights after ``rounds`` of training on every partition and averaging."""
    weights, outputs = start_weights(counts), counts.outputs()

    def one_round(start: dict, number: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def documents() -> Iterator[np.ndarray]:
                for b in batches:
                    own = [zlib.crc32(text.as_py() or b"", 1) % rounds == number for text in b.column(0)]
                    codes, tokens, starts = split_words(b.column(0).filter(pa.array(own, pa.bool_())))
                    ids = output_ids(counts.ranked(codes), outputs)[tokens]
                    yield from (ids[start:end] for start, end in zip(starts, starts[1:]))

            trainer = Trainer(start)
            n = trainer.learn(documents())
            if n:
                part = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int64()), pa.array([_pack(trainer.w)]), pa.array([n], pa.int64())],
                    ["part", "weights", "n"])
        return (docs.select(F.col("text").cast("binary").alias("text"))
                .mapInArrow(run, "part bigint, weights binary, n bigint"))

    for number in range(rounds):
        found = average(one_round(weights, number))
        if found:
            weights = _unpack(np.frombuffer(found[0], np.float32), weights)
    return weights


def count_words(docs: DataFrame) -> DataFrame:
    """(code, n): how often each word occurs in the texts; tasks add up before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, tokens, _ = split_words(b.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes), pa.array(np.bincount(tokens, minlength=len(codes)))], ["code", "n"])

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "code bigint, n bigint")
    return rows.groupBy("code").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> list[tuple[int, int]]:
    """The most frequent of ``words`` (code, n), by falling n: ``most`` at the most.

    Words of about equal frequency, within 0.3 %, are taken or left together.
    How many there are of each frequency decides where to stop, so no other
    words leave the cluster.
    """
    words = words.withColumn("level", F.floor(F.log2("n") * 256).cast("int"))
    sizes = sorted(words.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True)
    reached = np.cumsum([r["n"] for r in sizes])
    taken = int(np.searchsorted(reached, most, side="right"))
    if not taken:
        return []
    found = words.where(F.col("level") >= sizes[taken - 1]["level"]).select("code", "n").collect()
    return sorted(map(tuple, found), key=lambda word: (-word[1], word[0]))


def summarise(words: DataFrame) -> CorpusCounts:
    """The bounded part of the corpus counts ``words`` (code, n)."""
    top = frequent_words(words)
    groups = (words.groupBy(F.expr("code & 255").cast("int").alias("g"))
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d")).collect())
    tokens, distinct = np.zeros(GROUPS), np.zeros(GROUPS)
    for g, n, d in groups:
        tokens[g], distinct[g] = n, d
    total, different = int(tokens.sum()), int(distinct.sum())
    codes = np.array([code for code, _ in top], np.int64)
    counts = np.array([n for _, n in top], np.float64)
    own = codes[:OWN_OUTPUTS] & 0xFF
    tokens -= np.bincount(own, counts[:OWN_OUTPUTS], GROUPS)
    distinct -= np.bincount(own, minlength=GROUPS)
    return CorpusCounts(total, different, codes, counts, tokens, distinct)


def score(docs: DataFrame, words: DataFrame, counts: CorpusCounts, weights: dict) -> DataFrame:
    """Every row of ``docs`` (columns doc_id, text) with its scores under both models.

    Returns doc_id, n_tokens, n_known, base_score and score, both in log10. A
    null or empty text is the end mark alone. Repeated rows are scored each.
    """
    outputs, frequent, group_totals = counts.outputs(), np.log10(counts.counts + SMOOTHING), counts.log_group_totals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, BATCH_DOCS * 16):
                part = b.slice(at, BATCH_DOCS * 16)
                codes, tokens, starts = split_words(part.column(1))
                codes = counts.ranked(codes)
                ids, often = output_ids(codes, outputs), codes >= 0
                log = np.zeros(len(codes))
                log[often] = frequent[codes[often]]
                # Words that share an output also take their share of its group.
                share = np.zeros(len(codes))
                share[ids < GROUPS] = log[ids < GROUPS] - group_totals[ids[ids < GROUPS]]
                total = lambda of_word: np.add.reduceat(of_word[tokens], starts[:-1])
                sizes, known = np.diff(starts), total(often.astype(np.int64))
                base = total(log) - sizes * counts.log_total
                model = score_documents(weights, np.split(ids[tokens], starts[1:-1])) + total(share)
                spelt = codes[tokens]
                rare = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes - known)), pa.int32()), pa.array(spelt[spelt < 0]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(model, pa.float64()), rare],
                    ["doc_id", "n_tokens", "known", "base", "model", "rare"])

    scored = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
              .mapInArrow(run, "doc_id bigint, n_tokens bigint, known bigint, base double, model double, rare array<bigint>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rest = (scored.select(F.col("row").alias("_row"), F.explode("rare").alias("code")).join(words, "code", "left")
            .groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("log"),
                                 F.count("n").alias("seen")))
    log = F.coalesce("log", F.lit(0.0))
    return (scored.drop("rare").join(rest, F.col("row") == F.col("_row"), "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
                    (F.col("base") + log).alias("base_score"), (F.col("model") + log).alias("score")))


def score_by_language_model(docs: DataFrame, training: DataFrame) -> tuple[DataFrame, CorpusCounts]:
    """Count words and train on ``training``, then score ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    words = count_words(training).checkpoint()
    counts = summarise(words)
    return score(docs, words, counts, train(training, counts)), counts


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with what was learnt outside the held-out fold."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    out = held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    scored, counts = score_by_language_model(docs, docs.where(~out))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")
