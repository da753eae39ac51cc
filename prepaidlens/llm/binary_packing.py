"""Packing documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are powers of two: as
many of the longest allowed length as fit, then one piece per set bit of what
is left. Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding; sequences of equal length form a bucket from
which batches of one shape are drawn.

Each document is cut where it is read: there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import read_documents
from prepaidlens.llm.token_ids import ids_checksum, piece_encoder, tokenizer_path
from prepaidlens.llm.workers import ship_package

MAX_LENGTH = 4096
TOKENIZER = "word_bpe_49k.json"


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, longest first, that add up to ``n``; ``longest`` is one too."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = MAX_LENGTH, with_ids: bool = True) -> DataFrame:
    """One row per piece of every row of ``docs`` (columns doc_id, text).

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    bucket (the exponent of the length) and, if asked for, the ids. A null or
    empty text is one piece that holds the end id alone. Repeated rows are
    packed once each under their own sequence ids.
    """
    id_type = pa.list_(pa.int32())
    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, bucket int"
              + (", ids array<int>" if with_ids else ""))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            ids_out: list[np.ndarray] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.document(text.as_py())
                start = 0
                for length in piece_lengths(len(ids), longest):
                    piece = ids[start:start + length]
                    rows.append((doc_id, start, length, ids_checksum(piece), len(ids), length.bit_length() - 1))
                    ids_out.append(piece)
                    start += length
                held += len(ids)
                if held > 1 << 20:
                    yield table(rows, ids_out)
                    rows, ids_out, held = [], [], 0
            if rows:
                yield table(rows, ids_out)

    def table(rows: list[tuple], ids_out: list[np.ndarray]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 5 + [pa.int32()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "bucket"]
        if with_ids:
            edges = np.cumsum([0, *map(len, ids_out)], dtype=np.int32)
            flat = pa.array(np.concatenate(ids_out).astype(np.int32))
            columns.append(pa.ListArray.from_arrays(pa.array(edges), flat).cast(id_type))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    ship_package(docs.sparkSession)
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    docs = read_documents(spark, tables_dir)
    return pack(docs, tokenizer_path(TOKENIZER), with_ids=False)
