"""Linking near-duplicate texts by the Jaccard similarity of word shingles.

The join is exact and uses PartEnum signatures. Two sets a and b of hashes
with similarity 0.8 or more differ in at most (|a| + |b|) / 9 elements. The
domain of hashes is partitioned into p ranges of three parts, with p fixed for
a band of set sizes, and every subset of two parts of a range gives a
signature: a range with one difference still has one subset without any. There
are more than half as many ranges as possible differences, so similar sets
share a signature, and the fewer differences they can have for their size, the
more. That gives two filters without loss: with k the least number that a set
shares with any partner, a set with fewer shared signatures has no partner,
and of the shared ones the k - 1 most frequent can be left out. Passages that
many texts quote thus make no candidates.

Texts with the same shingles count as one class. Within a signature every
class is first compared with the most connected one only; what that links
needs no further comparison, so a large group of near copies costs as many
comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import read_documents
from prepaidlens.llm.workers import ship_package
from prepaidlens.session import shared_dir

SHINGLE = 5
PARTS = 3  # of each range; signatures enumerate the pairs of parts
RANGES_PER_DIFFERENCE = 0.55  # above a half, so that some range has one difference at most
SMALLEST = 4  # smaller sets are similar to equal sets only
OUTLINE_WORDS = 16
RANGED = 32  # a power of two; smaller sets are compared by single elements
CACHED_WORDS = 1_000_000
ID_BITS = 1 << 24
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, cached; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[4]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles of a UTF-8 text.

    A-Z are lower-cased. A shorter text is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.array(list(map(hashes.__getitem__, words)), np.uint64)
    if len(h) < SHINGLE:
        return _mix((h * _ODD[:len(h)]).sum(keepdims=True) + np.uint64(len(h)))
    n = len(h) - SHINGLE + 1
    return np.unique(_mix(sum(h[i:i + n] * _ODD[i] for i in range(SHINGLE))))


def class_key(elements: np.ndarray) -> int:
    """A signed 64-bit key of a set of shingles."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).view(np.int64)))


def _salt(kind: int) -> np.uint64:
    return np.uint64(kind * int(_ODD[3]) % (1 << 64))


def signatures(elements: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(scheme, least number shared with a partner, signatures) of a set.

    Scheme 0 finds pairs of sets below ``RANGED`` elements by their elements.
    Scheme 2j finds pairs whose larger set has 2**j to 2**(j+1) - 1 elements.
    Subsets of parts without elements are left out. If so many are empty that
    all others could differ, a set could miss another such set: scheme 2j + 1
    compares those by elements.
    """
    n = len(elements)
    if n < SMALLEST:
        return
    if n < RANGED:
        yield 0, (4 * n + 4) // 5, elements
    band = n.bit_length() - 1
    for scheme in (band, band + 1):
        largest = min((2 << scheme) - 1, n * 5 // 4)
        if largest < max(RANGED, 1 << scheme):
            continue
        ranges = int(RANGES_PER_DIFFERENCE * ((4 << scheme) // 9)) + 2
        found = _part_pairs(elements, ranges, _salt(2 * scheme))
        differences = (n + largest) // 9
        # A difference spoils two pairs of a range, a second one there the third.
        unspoilt = PARTS * ranges - differences - min(differences, ranges)
        spare = unspoilt - (PARTS * ranges - len(found))
        yield 2 * scheme, max(1, spare), found
        if spare < 1:
            yield 2 * scheme + 1, (4 * n + 4) // 5, _mix(elements + _salt(2 * scheme + 1))


def _part_pairs(elements: np.ndarray, ranges: int, salt: np.uint64) -> np.ndarray:
    """A signature for every pair of parts of a range that holds elements."""
    parts = PARTS * ranges
    place = (((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    # Elements are sorted, so those of a part are next to each other.
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sums = np.zeros(parts, np.uint64)
    sums[place[first]] = np.add.reduceat(_mix(elements), first)
    filled = np.zeros(parts, bool)
    filled[place[first]] = True
    sums, filled = sums.reshape(ranges, PARTS), filled.reshape(ranges, PARTS)
    # Each pair is named by the part that it leaves out.
    pairs = sums.sum(axis=1, keepdims=True) - sums
    some = (filled.sum(axis=1, keepdims=True) - filled) > 0
    names = np.arange(parts, dtype=np.uint64).reshape(ranges, PARTS) * _ODD[2]
    return _mix(pairs + names + salt)[some]


def _text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def outline(elements: np.ndarray) -> np.ndarray:
    """Parity of the number of elements in each of 1024 ranges of hashes, as 16 words.

    Every range whose parity differs holds at least one difference of two sets.
    """
    odd = np.bincount((elements >> np.uint64(54)).astype(np.int64), minlength=64 * OUTLINE_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class, outline) of every row; class is null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            sets = [shingles(t.as_py(), hashes) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([class_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([outline(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "class", "outline"])
    return _text_bytes(docs).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, class bigint, outline array<bigint>")


def signature_rows(docs: DataFrame) -> DataFrame:
    """(signature, class, scheme, need), once per class and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for b in batches:
            out: list[tuple] = []
            held = 0
            for text in b.column(1):
                elements = shingles(text.as_py(), hashes)
                key = class_key(elements)
                if key in seen:
                    continue
                seen.add(key)
                for scheme, need, found in signatures(elements):
                    out.append((key, scheme, need, found))
                    held += len(found)
                if held > 1 << 18:
                    yield table(out)
                    out, held = [], 0
            if out:
                yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        lengths = [len(x[3]) for x in out]
        columns = [np.concatenate([x[3] for x in out]).view(np.int64)]
        columns += [np.repeat(np.array([x[k] for x in out], t), lengths)
                    for k, t in enumerate((np.int64, np.int32, np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "class", "scheme", "need"])

    return _text_bytes(docs).mapInArrow(run, "signature bigint, class bigint, scheme int, need int")


def telling_signatures(rows: DataFrame) -> DataFrame:
    """(signature, class, weight) that every similar pair still shares at least one of."""
    shared = (rows.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("signature")))
              .where("size > 1"))
    own = Window.partitionBy("class", "scheme")
    return (shared.withColumn("n", F.count(F.lit(1)).over(own))
            .withColumn("weight", F.sum("size").over(own))
            .where("n >= need")
            .withColumn("rank", F.row_number().over(own.orderBy("size", "signature")))
            .where("rank <= n - need + 1").select("signature", "class", "weight"))


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and some others.

    Ids set bits of a bitmap of fixed size, 2 MB in all, which is small enough to
    broadcast whatever the number of ids. Most texts that a join on doc_id would
    drop are so dropped before they are shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    bitmaps = (ids.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
               .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns))


def verified(pairs: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes with similarity 0.8 or more, from whole texts.

    Only one text per class that occurs in a pair is read again.
    """
    asked = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    speakers = (members.where("doc_id is not null").join(asked, "class", "left_semi")
                .groupBy("class").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            found = [shingles(t.as_py(), hashes) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([class_key(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found])],
                ["class", "elements"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b.column(2), b.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= 80 * (len(x) + len(y) - common))
            yield b.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Texts that no pair asks for find no partner in the joins below.
    elements = (likely_among(_text_bytes(docs), speakers).select("doc_id", "text")
                .mapInArrow(sets, "class bigint, elements binary").dropDuplicates(["class"]))
    left = elements.select(F.col("class").alias("a"), F.col("elements").alias("x"))
    right = elements.select(F.col("class").alias("b"), F.col("elements").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a bigint, b bigint"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable over ``edges`` (a, b), for all but the roots.

    Edges are rewired towards smaller nodes until every node hangs on its
    root; each round is a checkpoint, so a lost executor costs one round.
    """
    least = lambda: F.least("lowest", "u")
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (both.withColumn("lowest", F.min("v").over(Window.partitionBy("u")))
                 .where("v > u").select(F.col("v").alias("u"), least().alias("v")).distinct())
        small = large.withColumn("lowest", F.min("v").over(Window.partitionBy("u")))
        edges = (small.select("u", F.col("lowest").alias("v"))
                 .union(small.where("v <> lowest").select(F.col("v"), F.col("lowest")))
                 .where("u <> v").distinct().checkpoint())
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (columns doc_id, text) with its group of near copies.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links. A null text, or one without words, has no shingles and is a
    group of its own. Repeated rows link like any other equal texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    members = digests(docs).checkpoint()
    telling = telling_signatures(signature_rows(docs)).checkpoint()

    hub = F.max(F.struct("weight", "class")).over(Window.partitionBy("signature"))["class"]
    star = (telling.withColumn("b", hub).where("class <> b")
            .select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct().checkpoint())
    links = verified(star, docs, members).checkpoint()
    roots = components(links)

    # What the hubs did not link is compared directly, unless it is in one group by now.
    placed = (telling.join(roots, F.col("class") == F.col("node"), "left")
              .select("signature", "class", F.coalesce("root", "class").alias("root")))
    mixed = (placed.withColumn("_lo", F.min("root").over(Window.partitionBy("signature")))
             .withColumn("_hi", F.max("root").over(Window.partitionBy("signature"))).where("_lo <> _hi"))
    outlines = members.where("class is not null").dropDuplicates(["class"]).select("class", "n_shingles", "outline")
    mixed = mixed.join(outlines, "class")
    left, right = (mixed.select("signature", *[F.col(x).alias(f"{x}_{c}") for x in (
        "class", "root", "n_shingles", "outline")]) for c in "ab")
    differences = sum(F.bit_count(F.get("outline_a", F.lit(i)).bitwiseXOR(F.get("outline_b", F.lit(i))))
                      for i in range(OUTLINE_WORDS))
    possible = ((left["signature"] == right["signature"]) & (F.col("class_a") < F.col("class_b"))
                & (F.col("root_a") != F.col("root_b"))
                & (9 * differences <= F.col("n_shingles_a") + F.col("n_shingles_b")))
    rest = (left.join(right, possible).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
            .join(star, ["a", "b"], "left_anti").checkpoint())
    if not rest.isEmpty():
        roots = components(links.union(verified(rest, docs, members)))

    grouped = (members.join(roots, F.col("class") == F.col("node"), "left")
               .withColumn("root", F.coalesce("root", "class")).select("doc_id", "n_shingles", "root"))
    firsts = (grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
              .withColumnRenamed("root", "_root"))
    return (grouped.join(firsts, F.col("root") == F.col("_root"), "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_near_duplicates(read_documents(spark, tables_dir))
