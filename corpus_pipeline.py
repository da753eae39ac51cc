"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) and works on what the one
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.llm import binary_packing, secret_scan, similarity_join, source_mix, subword_classifier
from prepaidlens.llm.corpus import read_corpus_table, read_documents
from prepaidlens.llm.token_ids import tokenizer_path
from prepaidlens.session import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    model = subword_classifier.fit(read_documents(spark, tables_dir), subword_classifier.training_labels(labels))
    return subword_classifier.score(docs, model).where("_score >= 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near copies, keep one document.

    Rows are told apart by a hash of id and text, as ids may be missing or
    shared by different texts. Rows that repeat both count once.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similarity_join.link_near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(dropped, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blank out passwords, keys and tokens in the texts."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences of token ids."""
    return binary_packing.pack(docs, tokenizer_path(binary_packing.TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result before the next stage reads it."""
    docs = read_documents(spark, tables_dir)
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        path = f"{folder}/{number}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
