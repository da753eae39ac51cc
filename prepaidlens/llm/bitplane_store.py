"""Token ids on disk as compressed planes, with a chunk index.

Documents are ordered by id and encoded. A chunk holds whole documents; its
ids are cut into blocks of fixed size, each block is transposed into planes
(all lowest bytes or bits first, then the next, ...) and every plane is
compressed with zstandard. High planes of token ids hold little information
and shrink well.

File format, as a Parquet folder that any store Spark can write to holds:
one row per chunk with ``part`` and ``chunk`` (its place in the order),
``doc_ids`` and ``doc_lengths``, ``blocks`` (number of ids and compressed size
of each plane, for seeking) and ``planes`` (the compressed planes end to end).
``first_id`` of a chunk, the number of ids before it, comes from the index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import read_documents
from prepaidlens.llm.token_ids import piece_encoder, tokenizer_path
from prepaidlens.llm.workers import ship_package
from prepaidlens.session import run_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
TOKENIZER = "byte_bpe_50k.json"
STORE_SCHEMA = ("part int, chunk int, width int, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
                "blocks array<struct<n_ids:int,sizes:array<int>>>, planes binary")
_ARROW = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("width", pa.int32()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("sizes", pa.list_(pa.int32()))]))),
    ("planes", pa.binary())])


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Byte planes, or bit planes, of an array of unsigned ids, lowest first."""
    columns = np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), ids.dtype.itemsize).T)
    if not bits:
        return [c.tobytes() for c in columns]
    return [np.packbits(c >> b & 1).tobytes() for c in columns for b in range(8)]


def from_planes(planes: list[bytes], n: int, dtype: np.dtype) -> np.ndarray:
    """The inverse of ``to_planes``; the number of planes tells bits from bytes."""
    width = np.dtype(dtype).itemsize
    if len(planes) == width:
        columns = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    else:
        flat = [np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p in planes]
        columns = np.stack([sum(flat[8 * k + b] << b for b in range(8)) for k in range(width)]).astype(np.uint8)
    return np.ascontiguousarray(columns.T).view(dtype).reshape(n)


def write_store(docs: DataFrame, path: str, tokenizer: str, bits: bool = False) -> None:
    """Encode ``docs`` (columns doc_id, text) in ascending order of doc_id into ``path``.

    Null ids come first; rows with the same id stay next to each other in the
    order of their texts' hashes. A null or empty text is stored as the end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = piece_encoder(tokenizer), zstandard.ZstdCompressor(level=1)
        part, chunk = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held = 0

        def close() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            blocks, planes = [], []
            for k in range(0, len(flat), BLOCK_IDS):
                block = flat[k:k + BLOCK_IDS]
                packed = [packer.compress(p) for p in to_planes(block, bits)]
                blocks.append({"n_ids": len(block), "sizes": [len(p) for p in packed]})
                planes += packed
            row = {"part": part, "chunk": chunk, "width": flat.dtype.itemsize, "n_ids": len(flat),
                   "doc_ids": doc_ids, "doc_lengths": [len(x) for x in ids], "blocks": blocks,
                   "planes": b"".join(planes)}
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(encoder.document(text.as_py()))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= CHUNK_IDS:
                    yield close()
                    chunk, ids, doc_ids, held = chunk + 1, [], [], 0
        if ids:
            yield close()

    ship_package(docs.sparkSession)
    (docs.select("doc_id", "text").withColumn("_h", F.xxhash64("text"))
     .repartitionByRange("doc_id", "_h").sortWithinPartitions("doc_id", "_h")
     .select("doc_id", "text").mapInArrow(encode, STORE_SCHEMA)
     .write.option("compression", "none").parquet(path))


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """(part, chunk, n_ids, first_id): the ids before each chunk, from sums per part."""
    chunks = spark.read.schema(STORE_SCHEMA).parquet(path).select("part", "chunk", "n_ids")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
             .withColumn("_part_first", F.coalesce(F.sum("_n").over(before(Window.orderBy("part"))), F.lit(0))))
    inside = F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("chunk"))), F.lit(0))
    return (chunks.withColumn("_inside", inside).join(parts, "part")
            .select("part", "chunk", "n_ids", (F.col("_part_first") + F.col("_inside")).alias("first_id")))


def decode_chunk(row: dict) -> np.ndarray:
    """All ids of one stored chunk."""
    opener, dtype, at, out = zstandard.ZstdDecompressor(), np.dtype(f"<u{row['width']}"), 0, []
    for block in row["blocks"]:
        planes = []
        for size in block["sizes"]:
            planes.append(opener.decompress(row["planes"][at:at + size]))
            at += size
        out.append(from_planes(planes, block["n_ids"], dtype))
    return np.concatenate(out)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document doc_id, start, n_tokens and the checksum of its ids, from the files."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = decode_chunk(row).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["chunk"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts),
                     pa.array(crc, pa.int64())],
                    ["part", "chunk", "doc_id", "inside", "n_tokens", "ids_crc32"])

    ship_package(spark)
    found = spark.read.schema(STORE_SCHEMA).parquet(path).mapInArrow(
        digest, "part int, chunk int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return (found.join(chunk_index(spark, path), ["part", "chunk"])
            .select("doc_id", (F.col("first_id") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to a fresh store and describe them as read back."""
    path = run_dir(spark, "token-ids")
    write_store(read_documents(spark, tables_dir), path, tokenizer_path(TOKENIZER))
    return read_digests(spark, path)
