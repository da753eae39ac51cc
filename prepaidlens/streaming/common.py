"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from prepaidlens.sources.tables import SCHEMAS

BATCH_BYTES = 1 << 30


def landing_stream(spark: SparkSession, landing_dir: str, feed: str,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A feed's landing folder as a stream, oldest files first.

    A micro-batch takes files up to ``batch_bytes`` together, so a feed that
    lands in many files is read by many tasks and not in as many batches.
    """
    return (spark.readStream.schema(SCHEMAS[feed])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing_dir))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows as partition ``batch_id=<id>``; a replay
    of the same batch overwrites only that partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The rows written so far, or None before the first write; no rows need no files."""
    try:
        return spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(path)
    except AnalysisException:
        return None


def latest_rows(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The most recent version of each key from an update-mode upsert log."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def run_until_caught_up(query_builder, checkpoint: str) -> StreamingQuery:
    """Starts the query on everything landed so far and waits for it to stop.

    ``query_builder`` returns a configured ``DataStreamWriter``; the same
    checkpoint makes a later call resume after the last committed batch.
    """
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return q
