"""Dropping lines that many documents share, such as menus, licences and footers.

Lines are compared by a key: the line without white space at its ends, A to Z
in lower case. Every document sends the 128-bit hashes of its distinct long
keys; partial aggregation counts them before they are shuffled. The lines of
frequent keys are then found by position, and each text is put together again
from the lines at the other positions.

A key may occur in a third of all documents. Keys that hold more than a fixed
share of all occurrences are few, whatever the size of the corpus; they are
broadcast, so no task of the shuffled join has to take all lines of one key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import WHITE_SPACE, let, read_documents
from prepaidlens.session import shared_dir

MIN_DOCUMENTS = 3
MIN_CHARS = 20
# At most this many keys can each hold at least this fraction of all occurrences.
MOST_COMMON_KEYS = 100_000


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one is a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """The key of every line in order."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(lines_of(lowered), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("key_1"), F.xxhash64(F.lit(1), key).alias("key_2")]


def frequent_keys(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keys of at least ``min_chars`` characters found in at least ``min_documents`` rows of ``docs``.

    Returns key_1 and key_2 (the hashes), n_documents and keeper, the largest doc_id holding the key.
    """
    long_keys = F.filter(line_keys(F.col("text")), lambda key: F.length(key) >= min_chars)
    keys = docs.select("doc_id", F.explode(F.array_distinct(long_keys)).alias("key"))
    return (keys.groupBy(*_hashes(F.col("key")))
            .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_documents") >= min_documents))


def dropped_positions(docs: DataFrame, frequent: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per doc_id and text hash, the ascending positions (from 0) of the lines to drop."""
    total = frequent.agg(F.sum("n_documents")).first()[0] or 0
    common = frequent.where(F.col("n_documents") * MOST_COMMON_KEYS >= total).select(
        "key_1", "key_2", F.struct("keeper").alias("common"))
    others = frequent.where(F.col("n_documents") * MOST_COMMON_KEYS < total).select(
        "key_1", "key_2", F.struct("keeper").alias("other"))
    # Hashed before the lines are spread, or every line would hash its whole text.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), line_keys(F.col("text")).alias("keys"))
    lines = (hashed.select("doc_id", "text_hash", F.posexplode("keys").alias("position", "key"))
             .where(F.length("key") >= min_chars)
             .select("doc_id", "text_hash", "position", *_hashes(F.col("key"))))
    marked = lines.join(F.broadcast(common), ["key_1", "key_2"], "left")
    # Lines already found spread evenly over the second join instead of meeting at their key.
    spread = F.when(F.col("common").isNull(), F.col("key_1")).otherwise(F.xxhash64("text_hash", "position"))
    keeper = F.coalesce(F.col("common"), F.col("other"))
    return (marked.withColumn("key_1", spread).join(others, ["key_1", "key_2"], "left")
            .where(keeper.isNotNull() & ~F.col("doc_id").eqNullSafe(keeper["keeper"]))
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set("position")).alias("positions")))


def _without(lines: Column, positions: Column) -> Column:
    """The lines at all other positions, in time that grows with the number of lines."""
    starts = F.concat(F.array(F.lit(0)), F.transform(positions, lambda p: p + 1))
    ends = F.concat(positions, F.array(F.size(lines)))
    stays = F.flatten(F.zip_with(starts, ends, lambda a, b: F.concat(
        F.array_repeat(F.lit(True), b - a), F.array(F.lit(False)))))
    return let(stays, lambda flags: F.filter(lines, lambda _, i: F.get(flags, i)))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (columns doc_id, text and any others) without the lines that many documents share.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` rows goes, except from the largest doc_id that
    holds it, where all its copies stay. The other lines stay as they are,
    joined by a line break. ``n_lines`` (before dropping) and ``n_dropped`` are
    added and replace columns of these names; other columns pass through.

    A null text becomes an empty one with one line. Every row counts as a
    document, so repeated rows count repeatedly and are treated alike. A row
    without doc_id loses shared lines unless no holder has an id. An empty
    table gives an empty result. The rows are read three times.
    """
    shared_dir(docs.sparkSession)
    frequent = frequent_keys(docs, min_documents, min_chars).checkpoint()
    found = dropped_positions(docs, frequent, min_chars)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_hash"))
    # A plain sort-merge join at every size: the found positions grow with the input.
    joined = rows.join(found.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                       & (F.col("_hash") == F.col("text_hash")), "left")
    text = F.col("row.text")
    kept = F.when(F.col("positions").isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(let(lines_of(text), lambda lines: _without(lines, F.col("positions"))), "\n"))
    added = {"text": kept, "n_lines": F.size(lines_of(text)).cast("long"),
             "n_dropped": F.coalesce(F.size("positions"), F.lit(0)).cast("long")}
    names = dict.fromkeys([*docs.columns, *added])
    return joined.select(*[(added[n] if n in added else F.col("row")[n]).alias(n) for n in names])


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to other documents, and a digest of the text that stays."""
    kept = drop_shared_lines(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
