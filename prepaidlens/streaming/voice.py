"""Streaming voice feed: running month-to-date totals and the late-row quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import LATE_AFTER_DAYS, VOICE_MEASURES
from prepaidlens.functions.dates import month_start
from prepaidlens.sources import ingest
from prepaidlens.streaming.common import (
    BATCH_BYTES,
    landing_stream,
    latest_rows,
    run_until_caught_up,
    write_batch,
)

MONTHLY_COLUMNS = ["circle", "month", "msisdn", *VOICE_MEASURES]


def monthly_voice_totals_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running month-to-date voice and SMS totals per (circle, month, msisdn);
    rows with unreadable dates are quarantined by a second query on the same
    landing folder."""
    parsed = ingest.parse_voice(landing_stream(spark, landing_dir, "voice_usage", batch_bytes))
    totals = (parsed.where(F.col("reason").isNull())
              .groupBy("circle", month_start("call_date").alias("month"), "msisdn")
              .agg(*[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in VOICE_MEASURES]))
    path = f"{out_dir}/updates"
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, path, i)), f"{out_dir}/_checkpoint")

    bad = (ingest.parse_voice(landing_stream(spark, landing_dir, "voice_usage", batch_bytes))
           .where(F.col("reason").isNotNull())
           .select("msisdn_raw", "circle", F.col("call_date_raw").alias("call_date"), "received_at",
                   "reason"))
    quarantine = f"{out_dir}/quarantine"
    run_until_caught_up(bad.writeStream.foreachBatch(lambda b, i: write_batch(b, quarantine, i)),
                        f"{out_dir}/_checkpoint_quarantine")
    return latest_rows(spark, path, ["circle", "month", "msisdn"], MONTHLY_COLUMNS)


QUARANTINE_COLUMNS = ["msisdn", "circle", "call_date", "received_at", "reason"]
QUARANTINE_SCHEMA = "msisdn string, circle string, call_date string, received_at timestamp, reason string"


def late_row_split_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                          late_after_days: int = LATE_AFTER_DAYS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Passes on-time voice rows to the typed table and quarantines late or
    undated ones. A row is late when it lands at or after midnight starting
    the day ``late_after_days`` after its call date. Returns the quarantine."""
    typed, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def split(batch: DataFrame, batch_id: int) -> None:
        # Not cached: a cached part is several times its files, and the second write needs few columns.
        late = F.col("received_at") >= F.date_add("call_date", late_after_days).cast("timestamp")
        flagged = ingest.parse_voice(batch).withColumn(
            "reason", F.coalesce(F.col("reason"), F.when(late, F.lit("late"))))
        write_batch(flagged.where(F.col("reason").isNull()).select(*ingest.VOICE_COLUMNS), typed, batch_id)
        write_batch(flagged.where(F.col("reason").isNotNull())
                    .select(F.col("msisdn_raw").alias("msisdn"), "circle",
                            F.col("call_date_raw").alias("call_date"), "received_at", "reason"),
                    quarantine, batch_id)

    stream = landing_stream(spark, landing_dir, "voice_usage", batch_bytes)
    run_until_caught_up(stream.writeStream.foreachBatch(split), f"{out_dir}/_checkpoint")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).select(*QUARANTINE_COLUMNS)
