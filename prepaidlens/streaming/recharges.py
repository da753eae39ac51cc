"""Streaming recharge ingest, running daily totals and monthly bonus baskets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import KPI_PRESETS
from prepaidlens.functions.dates import month_start
from prepaidlens.operators.cohort import classify_recharges
from prepaidlens.sources import ingest
from prepaidlens.streaming.common import (
    BATCH_BYTES,
    landing_stream,
    latest_rows,
    read_optional,
    run_until_caught_up,
    write_batch,
)


def ingest_recharge_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                           batch_bytes: int = BATCH_BYTES,
                           on_new_rows: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Validates landed recharge files micro-batch by micro-batch and merges
    them into the typed recharge table by txn_id.

    Within a micro-batch each txn_id keeps its earliest valid delivery; a
    txn_id already in the table (from an earlier micro-batch) is left as it
    is, so re-deliveries landing days later never add a row. Invalid rows go
    to the quarantine with their reason. ``on_new_rows`` is called with the
    rows that each micro-batch added and its id; a replay calls it again with
    the same rows. Returns the typed table.
    """
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Not cached: a cached part is several times its files, and grows with them.
        parsed = ingest.parse_recharges(batch)
        bad = (parsed.where(F.col("reason").isNotNull())
               .select("txn_id", "msisdn_raw", "circle", F.col("event_time_raw").alias("event_time"),
                       F.col("amount_raw").alias("amount"), "channel", "received_at", "reason"))
        write_batch(bad, quarantine, batch_id)
        fresh = ingest.first_delivery(parsed.where(F.col("reason").isNull()))
        existing = read_optional(spark, table, fresh.schema)
        if existing is not None:
            # Rows of this batch id are excluded so that a replayed
            # micro-batch rewrites its own rows instead of losing them.
            seen = existing.where(F.col("batch_id") != batch_id).select("txn_id")
            fresh = fresh.join(seen, "txn_id", "left_anti")
        schema = fresh.schema
        write_batch(fresh, table, batch_id)
        if on_new_rows:
            on_new_rows(read_optional(spark, table, schema).where(F.col("batch_id") == batch_id), batch_id)

    stream = landing_stream(spark, landing_dir, "recharge_events", batch_bytes)
    run_until_caught_up(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint")
    return spark.read.parquet(table).select(*ingest.RECHARGE_COLUMNS)


DAILY_TOTAL_COLUMNS = ["circle", "event_date", "recharge_class", "n_recharges", "amount"]


def daily_recharge_totals_stream(spark: SparkSession, landing_dir: str, standard_amounts: DataFrame,
                                 out_dir: str, presets: dict | None = None,
                                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running recharge counts and amounts per (circle, event_date, class).

    Totals are taken from the rows that each micro-batch adds to the typed
    table, and summed when read. A recharge therefore counts once however late
    it is delivered again, and a late row adds to its own date.
    """
    path = f"{out_dir}/daily"
    keys = ["circle", "event_date", "recharge_class"]

    def add_totals(rows: DataFrame, batch_id: int) -> None:
        classified = classify_recharges(rows, standard_amounts, presets or KPI_PRESETS)
        cls = F.when(F.col("is_bonus"), F.lit("bonus")).otherwise(F.lit("standard")).alias("recharge_class")
        write_batch(classified.groupBy("circle", "event_date", cls)
                    .agg(F.count(F.lit(1)).alias("n_recharges"), F.sum("amount").alias("amount")), path, batch_id)

    ingest_recharge_stream(spark, landing_dir, out_dir, batch_bytes, add_totals)
    schema = "circle string, event_date date, recharge_class string, n_recharges bigint, amount bigint"
    return (spark.read.schema(schema).parquet(path).groupBy(*keys)
            .agg(F.sum("n_recharges").alias("n_recharges"), F.sum("amount").alias("amount"))
            .select(*DAILY_TOTAL_COLUMNS))


BASKET_COLUMNS = ["circle", "month", "msisdn", "items"]


def bonus_baskets_stream(spark: SparkSession, landing_dir: str, standard_amounts: DataFrame,
                         out_dir: str, presets: dict | None = None,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Each subscriber's distinct bonus amounts per month, maintained as
    recharges land. A set ignores re-deliveries, so no de-duplication state
    is needed."""
    stream = landing_stream(spark, landing_dir, "recharge_events", batch_bytes)
    valid = ingest.parse_recharges(stream).where(F.col("reason").isNull())
    bonus = classify_recharges(valid, standard_amounts, presets or KPI_PRESETS).where("is_bonus")
    baskets = (bonus.groupBy("circle", month_start("event_date").alias("month"), "msisdn")
               .agg(F.array_sort(F.collect_set("amount")).alias("items")))
    path = f"{out_dir}/updates"
    writer = baskets.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, path, i))
    run_until_caught_up(writer, f"{out_dir}/_checkpoint")
    return latest_rows(spark, path, ["circle", "month", "msisdn"], BASKET_COLUMNS)
