"""Typed ingestion of the raw feeds, with quarantine of unreadable rows.

Each ``parse_*`` function keeps every input row and adds the typed columns
plus a ``reason`` (NULL for a good row). ``typed_*`` keeps the good rows in
the typed table's shape and ``quarantine_*`` the bad ones with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaidlens.config import DATA_DATE_LAYOUT, DATA_DIVISOR, VOICE_MEASURES
from prepaidlens.functions.amounts import truncated_amount
from prepaidlens.functions.dates import (
    event_day_text,
    in_month,
    parse_data_date,
    parse_iso_date,
    parse_mdy_date,
)
from prepaidlens.functions.keys import key_is_canonical, normalize_key

RECHARGE_COLUMNS = ["txn_id", "msisdn_raw", "msisdn", "circle", "event_date", "amount",
                    "channel", "received_at"]
VOICE_COLUMNS = ["msisdn_raw", "msisdn", "circle", "call_date", *VOICE_MEASURES, "received_at"]
DATA_COLUMNS = ["msisdn_raw", "msisdn", "circle", "usage_date", "volume", "volume_mb", "received_at"]
DECREMENT_COLUMNS = ["msisdn_raw", "msisdn", "circle", "decrement_date", "decrement", "received_at"]


# ----------------------------------------------------------------- recharges

def parse_recharges(raw: DataFrame) -> DataFrame:
    """Every recharge row with its typed fields and validity.

    Valid rows have a real ``yyyy-MM-dd`` date before the first space of
    ``event_time`` and a decimal ``amount``. ``reason`` is 'bad_date' (checked
    first) or 'bad_amount'; the key's shape never makes a row invalid.
    """
    event_date = parse_iso_date(event_day_text("event_time"))
    amount = truncated_amount("amount")
    reason = (F.when(F.col("txn_id").isNull(), F.lit("no_txn_id"))
               .when(event_date.isNull(), F.lit("bad_date"))
               .when(amount.isNull(), F.lit("bad_amount")))
    return raw.select(
        "txn_id",
        F.col("msisdn").alias("msisdn_raw"),
        normalize_key("msisdn").alias("msisdn"),
        "circle",
        event_date.alias("event_date"),
        amount.alias("amount"),
        "channel",
        "received_at",
        F.col("event_time").alias("event_time_raw"),
        F.col("amount").alias("amount_raw"),
        reason.alias("reason"),
    )


def first_delivery(parsed_valid: DataFrame) -> DataFrame:
    """One row per txn_id: its earliest valid delivery.

    Re-deliveries of a txn_id carry the same recharge, so the earliest
    ``received_at`` is kept; ties fall back to the remaining columns to keep
    the choice deterministic. The aggregation is partial on the map side, so
    each txn_id crosses the shuffle at most once per input partition.
    """
    first = (parsed_valid.groupBy("txn_id")
             .agg(F.min(F.struct("received_at", "msisdn_raw", "circle", "event_date", "amount",
                                 "channel")).alias("r")))
    return first.select(
        "txn_id",
        F.col("r.msisdn_raw").alias("msisdn_raw"),
        normalize_key("r.msisdn_raw").alias("msisdn"),
        F.col("r.circle").alias("circle"),
        F.col("r.event_date").alias("event_date"),
        F.col("r.amount").alias("amount"),
        F.col("r.channel").alias("channel"),
        F.col("r.received_at").alias("received_at"),
    )


def typed_recharges(raw: DataFrame, month: int | None = None, year: int | None = None) -> DataFrame:
    """The typed recharge table: one row per txn_id with a valid delivery.

    A re-delivery repeats the recharge's date, so a wanted month is picked
    before the de-duplication and only its rows are shuffled.
    """
    valid = parse_recharges(raw).where(F.col("reason").isNull())
    return first_delivery(valid if month is None else valid.where(in_month("event_date", month, year)))


def quarantine_recharges(raw: DataFrame) -> DataFrame:
    """Invalid recharge rows as received, with their reason."""
    return (parse_recharges(raw).where(F.col("reason").isNotNull())
            .select("txn_id", "msisdn_raw", "circle", F.col("event_time_raw").alias("event_time"),
                    F.col("amount_raw").alias("amount"), "channel", "received_at", "reason"))


def recharge_validity(raw: DataFrame) -> DataFrame:
    """Every raw recharge row flagged valid or invalid with the reason."""
    return (parse_recharges(raw)
            .select("txn_id", "received_at", F.col("reason").isNull().alias("is_valid"), "reason"))


# --------------------------------------------------------------------- voice

def parse_voice(raw: DataFrame) -> DataFrame:
    call_date = parse_mdy_date("call_date")
    return raw.select(
        F.col("msisdn").alias("msisdn_raw"),
        normalize_key("msisdn").alias("msisdn"),
        "circle",
        call_date.alias("call_date"),
        *VOICE_MEASURES,
        "received_at",
        F.col("call_date").alias("call_date_raw"),
        F.when(call_date.isNull(), F.lit("bad_date")).alias("reason"),
    )


def typed_voice(raw: DataFrame) -> DataFrame:
    """Voice rows with a readable date; repeated rows are kept."""
    return parse_voice(raw).where(F.col("reason").isNull()).select(*VOICE_COLUMNS)


def quarantine_voice(raw: DataFrame) -> DataFrame:
    return (parse_voice(raw).where(F.col("reason").isNotNull())
            .select("msisdn_raw", "circle", F.col("call_date_raw").alias("call_date"),
                    "received_at", "reason"))


# ---------------------------------------------------------------------- data

def parse_data(raw: DataFrame, layouts: dict = DATA_DATE_LAYOUT,
               divisors: dict = DATA_DIVISOR) -> DataFrame:
    usage_date = parse_data_date("usage_date", "circle", layouts)
    divisor = None
    for circle, d in divisors.items():
        divisor = (F.when(F.col("circle") == circle, F.lit(float(d))) if divisor is None
                   else divisor.when(F.col("circle") == circle, F.lit(float(d))))
    return raw.select(
        F.col("msisdn").alias("msisdn_raw"),
        normalize_key("msisdn").alias("msisdn"),
        "circle",
        usage_date.alias("usage_date"),
        "volume",
        (F.col("volume") / divisor).alias("volume_mb"),
        "received_at",
        F.col("usage_date").alias("usage_date_raw"),
        F.when(usage_date.isNull(), F.lit("bad_date")).alias("reason"),
    )


def typed_data(raw: DataFrame) -> DataFrame:
    """Data rows read with their circle's date layout; ``volume_mb`` aligns units."""
    return parse_data(raw).where(F.col("reason").isNull()).select(*DATA_COLUMNS)


def quarantine_data(raw: DataFrame) -> DataFrame:
    return (parse_data(raw).where(F.col("reason").isNotNull())
            .select("msisdn_raw", "circle", F.col("usage_date_raw").alias("usage_date"),
                    "volume", "received_at", "reason"))


# ---------------------------------------------------------------- decrements

def parse_decrements(raw: DataFrame) -> DataFrame:
    d = parse_iso_date("decrement_date")
    return raw.select(
        F.col("msisdn").alias("msisdn_raw"),
        normalize_key("msisdn").alias("msisdn"),
        "circle",
        d.alias("decrement_date"),
        "decrement",
        "received_at",
        F.col("decrement_date").alias("decrement_date_raw"),
        F.when(d.isNull(), F.lit("bad_date")).alias("reason"),
    )


def typed_decrements(raw: DataFrame) -> DataFrame:
    return parse_decrements(raw).where(F.col("reason").isNull()).select(*DECREMENT_COLUMNS)


def quarantine_decrements(raw: DataFrame) -> DataFrame:
    return (parse_decrements(raw).where(F.col("reason").isNotNull())
            .select("msisdn_raw", "circle", F.col("decrement_date_raw").alias("decrement_date"),
                    "decrement", "received_at", "reason"))


# -------------------------------------------------------------------- master

def typed_master(raw: DataFrame) -> DataFrame:
    """Distinct master rows with a tenure, keys kept exactly as stored.

    ``key_ok`` marks keys of exactly 10 ASCII digits; ``conflicting`` marks a
    key that another returned row also carries.
    """
    rows = raw.where(F.col("aon").isNotNull()).select("msisdn", "circle", "net_arpu", "aon").distinct()
    per_key = rows.groupBy("msisdn").agg(F.count(F.lit(1)).alias("_rows_for_key"))
    return (rows.join(per_key, "msisdn")
            .select("msisdn", "circle", "net_arpu", "aon",
                    key_is_canonical("msisdn").alias("key_ok"),
                    (F.col("_rows_for_key") > 1).alias("conflicting")))


def quarantine_master(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("aon").isNull()).withColumn("reason", F.lit("bad_aon"))


# ------------------------------------------------------------------ profiles

def typed_profiles(raw: DataFrame) -> DataFrame:
    """Distinct profile rows by normalised key; sentinel keys are dropped."""
    return (raw.select("snapshot_date", normalize_key("msisdn").alias("msisdn"),
                       "plan_code", "handset_class", "value_band")
            .where(F.col("msisdn") != F.lit("0000000000"))
            .distinct())


# ---------------------------------------------------------------------- arpu

def typed_arpu(raw: DataFrame) -> DataFrame:
    """One row per (msisdn, bill_month); exact repeats collapse."""
    return raw.select("msisdn", "bill_month", "gross_arpu", "net_arpu", "aon").distinct()
