"""Data-quality audits of the raw feeds.

All audits are single-pass aggregations with map-side partial aggregation;
hot keys (the bulk line, the sentinel) cost one partial row per input
partition rather than a skewed task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import KEY_WIDTH, LATE_AFTER_DAYS, VOICE_MEASURES
from prepaidlens.functions.dates import month_start
from prepaidlens.functions.keys import key_kind, normalize_key
from prepaidlens.sources import ingest


def is_late(event_date: str, received_at: str, days: int = LATE_AFTER_DAYS):
    """Landed at or after midnight starting the day ``days`` after the event."""
    return F.col(received_at) >= F.date_add(F.col(event_date), days).cast("timestamp")


def key_audit(feeds: dict) -> DataFrame:
    """Every distinct raw key across event feeds: msisdn_raw, normalised
    msisdn, key_kind, n_rows. ``feeds`` maps a name to a DataFrame with msisdn."""
    keys = reduce(DataFrame.unionByName,
                  [df.select(F.col("msisdn").alias("msisdn_raw")) for df in feeds.values()])
    counted = keys.groupBy("msisdn_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("msisdn_raw", normalize_key("msisdn_raw").alias("msisdn"),
                          key_kind("msisdn_raw").alias("key_kind"), "n_rows")


def _dated(name: str, raw: DataFrame) -> DataFrame:
    """(feed, circle, event_date, received_at) with each feed's date parser."""
    if name == "recharge_events":
        d = ingest.parse_recharges(raw).select("circle", "event_date", "received_at")
    elif name == "voice_usage":
        d = ingest.parse_voice(raw).select("circle", F.col("call_date").alias("event_date"), "received_at")
    elif name == "data_usage":
        d = ingest.parse_data(raw).select("circle", F.col("usage_date").alias("event_date"), "received_at")
    else:
        d = ingest.parse_decrements(raw).select("circle", F.col("decrement_date").alias("event_date"),
                                                "received_at")
    return d.withColumn("feed", F.lit(name))


def late_arrivals(feeds: dict) -> DataFrame:
    """Rows, late rows and the largest delay per (feed, circle, event month)."""
    rows = reduce(DataFrame.unionByName, [_dated(n, df) for n, df in feeds.items()])
    delay = F.datediff(F.to_date("received_at"), F.col("event_date"))
    return (rows.groupBy("feed", "circle", month_start("event_date").alias("event_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.coalesce(is_late("event_date", "received_at"), F.lit(False))).alias("n_late"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def _scorecard(name: str, raw: DataFrame) -> DataFrame:
    """One aggregation pass: repeats are rows minus distinct groups (distinct
    txn_ids for recharges, distinct whole rows elsewhere)."""
    if name == "recharge_events":
        parsed = ingest.parse_recharges(raw)
        bad_date = F.col("event_date").isNull()
        bad_value = F.col("amount").isNull()
        group = F.col("txn_id")
    else:
        if name == "voice_usage":
            parsed, date, measures = ingest.parse_voice(raw), "call_date", list(VOICE_MEASURES)
        elif name == "data_usage":
            parsed, date, measures = ingest.parse_data(raw), "usage_date", ["volume"]
        else:
            parsed, date, measures = ingest.parse_decrements(raw), "decrement_date", ["decrement"]
        bad_date = F.col(date).isNull()
        bad_value = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in measures])
        # The raw row, rebuilt from the columns the parser carries through.
        group = F.struct("msisdn_raw", "circle", f"{date}_raw", *measures, "received_at")
    return parsed.agg(
        F.lit(name).alias("feed"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct(group)).alias("n_repeated"),
        F.count_if(bad_date).alias("n_bad_date"),
        F.count_if(bad_value).alias("n_bad_value"),
        F.count_if(F.length("msisdn_raw") < KEY_WIDTH).alias("n_short_key"),
        F.count_if(F.length("msisdn_raw") > KEY_WIDTH).alias("n_prefixed_key"))


def feed_scorecard(feeds: dict) -> DataFrame:
    """One quality row per feed: rows, repeats, unreadable dates and values,
    short and prefixed keys."""
    return reduce(DataFrame.unionByName, [_scorecard(n, df) for n, df in feeds.items()])


def master_key_conflicts(master: DataFrame) -> DataFrame:
    """Master keys stored more than once, with how their rows disagree."""
    per_row = master.groupBy("msisdn", "circle", "net_arpu", "aon").agg(F.count(F.lit(1)).alias("c"))
    return (per_row.groupBy("msisdn")
            .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                 F.min("net_arpu").alias("min_net_arpu"), F.max("net_arpu").alias("max_net_arpu"),
                 F.count_distinct("circle").alias("circles"))
            .where(F.col("n_rows") > 1))


def hot_keys(voice: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of a circle-month's voice rows."""
    month = month_start("call_date").alias("month")
    per_key = (voice.groupBy("circle", month, "msisdn")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.sum(F.coalesce(F.col("total_og"), F.lit(0.0))).alias("total_og")))
    totals = per_key.groupBy("circle", "month").agg(F.sum("n_rows").alias("_all"))
    return (per_key.join(totals, ["circle", "month"])
            .withColumn("row_share", F.col("n_rows") / F.col("_all"))
            .where(F.col("row_share") >= min_share)
            .select("circle", "month", "msisdn", "n_rows", "row_share", "total_og"))
