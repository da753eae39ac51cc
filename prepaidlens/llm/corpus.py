"""Reading corpus tables and column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str,
                      schema: str | None = None) -> DataFrame:
    """One corpus table; a given schema keeps the scan from inferring one."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents", DOCUMENT_SCHEMA)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Higher-order functions evaluate an outer expression for every element;
    binding it as a lambda variable first avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; null gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents whose checksum falls in ``fold``; a null id is training data."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
