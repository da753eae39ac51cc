"""Fill-in-the-middle transformation with a piece table.

A document is a list of pieces: ranges of two buffers that never change, its
text and the string of markers. Cutting splits a piece, an arrangement puts
pieces in another order with markers between them, and the inverse order
restores the text. Digests read the pieces one after the other, so nothing is
copied until the output is written.

Every document is handled where it is read: there is no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import read_documents
from prepaidlens.llm.workers import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = PREFIX + SUFFIX + MIDDLE
_ANY_MARKER = re.compile("|".join((PREFIX, SUFFIX, MIDDLE)))
# The order of prefix (0), middle (1) and suffix (2) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
# The marker in front of each part, by its place in MARKERS.
_MARKER_OF = {0: 0, 1: 6, 2: 3}
PLAIN_PERCENT = 10
SPM_PERCENT = 20
BATCH_CHARS = 1 << 22


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of a buffer."""

    buffer: str
    start: int
    end: int

    def split(self, *cuts: int) -> list[Piece]:
        """This piece cut at ascending places, counted from its start."""
        edges = [self.start, *(self.start + c for c in cuts), self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]


def text_of(pieces: list[Piece]) -> str:
    return "".join(p.buffer[p.start:p.end] for p in pieces)


def digest_of(pieces: list[Piece], block: int = 1 << 20) -> str:
    """Lower-case hex SHA-256 of the pieces' text in UTF-8, read block by block."""
    found = hashlib.sha256()
    for buffer, start, end in pieces:
        for at in range(start, end, block):
            found.update(buffer[at:min(at + block, end)].encode())
    return found.hexdigest()


def unit_starts(text: str) -> np.ndarray:
    """Where the units of a text start: runs of ASCII letters, and every other character by itself."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lower = codes | 32
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    letter[1:] &= letter[:-1] & letter[1:]  # letters right behind another letter
    if len(letter):
        letter[0] = False
    return np.flatnonzero(~letter)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(found[i:i + 8], 16) for i in range(0, 32, 8)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its marker."""
    return [piece for i in ORDERS[form] for piece in (Piece(MARKERS, _MARKER_OF[i], _MARKER_OF[i] + 3), parts[i])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of ``output`` that are the original text, in its order."""
    whole = Piece(output, 0, len(output))
    if form not in ORDERS:
        return [whole]
    edges = [edge for found in _ANY_MARKER.finditer(output) for edge in found.span()]
    behind_markers = whole.split(*edges)[2::2]
    return [behind_markers[ORDERS[form].index(i)] for i in range(3)]


def transform(doc_id: int | None, text: str, seed: int) -> tuple[int, str, list[Piece], list[Piece]]:
    """Number of units, form, the parts (none if plain) and the pieces of the output."""
    starts = unit_starts(text)
    n = len(starts)
    h1, h2, h3, h4 = draws(doc_id, seed)
    whole = Piece(text, 0, len(text))
    if not text or _ANY_MARKER.search(text) or h3 % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", [], [whole]
    cuts = [int(starts[c]) if c < n else len(text) for c in sorted((h1 % (n + 1), h2 % (n + 1)))]
    form = "spm" if h4 % 100 < SPM_PERCENT else "psm"
    parts = whole.split(*cuts)
    return n, form, parts, arrange(parts, form)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in lists of about BATCH_CHARS characters, so long texts don't pile up."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(iter(column) for column in batch.columns)):
            rows.append(tuple(value.as_py() for value in row))
            held += len(rows[-1][1] or "")
            if held >= BATCH_CHARS:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def fill_in_middle(docs: DataFrame, seed: int = 1, with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` (columns doc_id, text) rearranged for fill-in-the-middle training.

    Two places between units, drawn from ``seed`` and doc_id, cut a text into
    prefix, middle and suffix. One in ten texts, empty texts and texts that
    hold a marker themselves stay plain. Returns doc_id, n (units), form,
    prefix_chars, middle_chars (null if plain), output_sha256,
    restored_sha256 (of the text rebuilt from output and form) and, if asked
    for, output. A null text counts as empty, a null doc_id draws like an
    empty one, repeated rows give equal rows, and an empty table gives none.
    Other columns are left out.
    """
    schema = ("doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
              "output_sha256 string, restored_sha256 string" + (", output string" if with_text else ""))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = [field.split()[0] for field in schema.split(", ")]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _small_batches(batches):
            out = []
            for doc_id, text in rows:
                n, form, parts, pieces = transform(doc_id, text or "", seed)
                prefix, middle = (p.end - p.start for p in parts[:2]) if parts else (None, None)
                output = text_of(pieces)
                row = (doc_id, n, form, prefix, middle, digest_of(pieces), digest_of(restore(output, form)), output)
                out.append(row[:len(names)])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rearrange, schema)


def restore_documents(outputs: DataFrame) -> DataFrame:
    """doc_id and the original text of every row of ``outputs`` (columns doc_id, form, output)."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _small_batches(batches):
            texts = [text_of(restore(output, form)) for _, output, form in rows]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    ship_package(outputs.sparkSession)
    return outputs.select("doc_id", "output", "form").mapInArrow(rebuild, "doc_id bigint, text string")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and the restored text."""
    return fill_in_middle(read_documents(spark, tables_dir), with_text=False)
