"""Data-quality audits of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaidlens.operators import quality as QA
from prepaidlens.plans import sqlparts as Q
from prepaidlens.plans.common import feeds
from prepaidlens.sources import ingest

EVENT_FEEDS = ("recharge_events", "voice_usage", "data_usage", "balance_decrements")


def _event_feeds(spark: SparkSession, tables_dir: str) -> dict:
    f = feeds(spark, tables_dir)
    return {name: getattr(f, name) for name in EVENT_FEEDS}


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row per raw event feed: rows, repeats, unreadable dates
    and values, short and prefixed keys."""
    return QA.feed_scorecard(_event_feeds(spark, tables_dir))


FEED_QUALITY_REPORT_SQL = f"""WITH {Q.VALID_RECHARGES.split("valid_recharges AS")[0].rstrip().rstrip(",")},
{Q.VOICE}, {Q.DATA}, {Q.DECREMENTS}
SELECT 'recharge_events' AS feed, count(*) AS n_rows, count(*) - count(DISTINCT txn_id) AS n_repeated,
  count(*) FILTER (WHERE event_date IS NULL) AS n_bad_date,
  count(*) FILTER (WHERE amount IS NULL) AS n_bad_value,
  count(*) FILTER (WHERE length(msisdn_raw) < 10) AS n_short_key,
  count(*) FILTER (WHERE length(msisdn_raw) > 10) AS n_prefixed_key
FROM parsed_recharges
UNION ALL
SELECT 'voice_usage', (SELECT count(*) FROM voice_usage),
  (SELECT count(*) FROM voice_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM voice_usage)),
  count(*) FILTER (WHERE call_date IS NULL),
  count(*) FILTER (WHERE local_og IS NULL OR std_og IS NULL OR onnet_og IS NULL OR isd_og IS NULL
                   OR total_og IS NULL OR sms IS NULL),
  count(*) FILTER (WHERE length(msisdn_raw) < 10), count(*) FILTER (WHERE length(msisdn_raw) > 10)
FROM typed_voice
UNION ALL
SELECT 'data_usage', (SELECT count(*) FROM data_usage),
  (SELECT count(*) FROM data_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM data_usage)),
  count(*) FILTER (WHERE usage_date IS NULL), count(*) FILTER (WHERE volume IS NULL),
  count(*) FILTER (WHERE length(msisdn_raw) < 10), count(*) FILTER (WHERE length(msisdn_raw) > 10)
FROM typed_data
UNION ALL
SELECT 'balance_decrements', (SELECT count(*) FROM balance_decrements),
  (SELECT count(*) FROM balance_decrements)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM balance_decrements)),
  count(*) FILTER (WHERE decrement_date IS NULL), count(*) FILTER (WHERE decrement IS NULL),
  count(*) FILTER (WHERE length(msisdn_raw) < 10), count(*) FILTER (WHERE length(msisdn_raw) > 10)
FROM typed_decrements"""


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows and the largest delay per feed, circle and event month."""
    return QA.late_arrivals(_event_feeds(spark, tables_dir))


LATE_ARRIVAL_SUMMARY_SQL = f"""WITH {Q.VALID_RECHARGES.split("valid_recharges AS")[0].rstrip().rstrip(",")},
{Q.VOICE}, {Q.DATA}, {Q.DECREMENTS},
rows AS (
  SELECT 'recharge_events' AS feed, circle, event_date AS d, received_at FROM parsed_recharges
  UNION ALL SELECT 'voice_usage', circle, call_date, received_at FROM typed_voice
  UNION ALL SELECT 'data_usage', circle, usage_date, received_at FROM typed_data
  UNION ALL SELECT 'balance_decrements', circle, decrement_date, received_at FROM typed_decrements
)
SELECT feed, circle, CAST(date_trunc('month', d) AS DATE) AS event_month, count(*) AS n_rows,
  count(*) FILTER (WHERE received_at >= CAST(d + INTERVAL 2 DAY AS TIMESTAMP)) AS n_late,
  CAST(max(date_diff('day', d, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM rows GROUP BY ALL"""


def master_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master keys stored more than once and how their rows disagree."""
    return QA.master_key_conflicts(feeds(spark, tables_dir).subscriber_master)


MASTER_KEY_CONFLICTS_SQL = """WITH d AS (
  SELECT msisdn, circle, net_arpu, aon, count(*) AS c FROM subscriber_master GROUP BY ALL
)
SELECT msisdn, sum(c) AS n_rows, count(*) AS n_distinct, min(net_arpu) AS min_net_arpu,
  max(net_arpu) AS max_net_arpu, count(DISTINCT circle) AS circles
FROM d GROUP BY msisdn HAVING sum(c) > 1"""


def hot_key_usage_share(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least 1% of a circle-month's voice rows, with their
    share and minutes."""
    return QA.hot_keys(ingest.typed_voice(feeds(spark, tables_dir).voice_usage), min_share)


HOT_KEY_USAGE_SHARE_SQL = f"""WITH {Q.VOICE},
per_key AS (
  SELECT circle, CAST(date_trunc('month', call_date) AS DATE) AS month, msisdn, count(*) AS n_rows,
    sum(coalesce(total_og, 0)) AS total_og
  FROM typed_voice WHERE call_date IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY circle, month) AS row_share FROM per_key)
SELECT circle, month, msisdn, n_rows, row_share, total_og FROM shares WHERE row_share >= 0.01"""
