"""Jobs on trends over time, profile extracts and weekly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import KPI_PRESETS, VOICE_MEASURES, WEEK_ANCHOR
from prepaidlens.functions.dates import month_start
from prepaidlens.operators import baskets as B
from prepaidlens.operators import snapshots as SN
from prepaidlens.operators import trends as T
from prepaidlens.operators import weekly as W
from prepaidlens.operators.cohort import classify_recharges, restrict_to_cohort, tenured_master
from prepaidlens.operators.lift import daily_sums, first_purchases, usage_lift
from prepaidlens.plans import sqlparts as Q
from prepaidlens.plans.common import feeds, study, typed_recharges
from prepaidlens.plans.kpi_jobs import KpiInputs
from prepaidlens.session import run_dir
from prepaidlens.sources import ingest, sinks


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = feeds(spark, tables_dir)
    return classify_recharges(ingest.typed_recharges(f.recharge_events), f.standard_amounts, KPI_PRESETS)


_ALL_CLASSIFIED = f"""{Q.VALID_RECHARGES}, {Q.standard(KPI_PRESETS)},
classified AS (
  SELECT r.*, s.amount IS NULL AS is_bonus
  FROM valid_recharges r LEFT JOIN std s ON r.circle = s.circle AND r.amount = s.amount
)"""


def monthly_recharge_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recharges per circle and calendar month split into standard and bonus."""
    return T.monthly_recharge_mix(_classified(spark, tables_dir))


MONTHLY_RECHARGE_MIX_SQL = f"""WITH {_ALL_CLASSIFIED}
SELECT circle, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n_recharges,
  count(*) FILTER (WHERE is_bonus) AS n_bonus,
  CAST(sum(CASE WHEN NOT is_bonus THEN amount ELSE 0 END) AS BIGINT) AS standard_amt,
  CAST(sum(CASE WHEN is_bonus THEN amount ELSE 0 END) AS BIGINT) AS bonus_amt,
  count(DISTINCT msisdn) AS n_subscribers,
  count(*) FILTER (WHERE is_bonus) / count(*) AS bonus_share
FROM classified GROUP BY ALL"""


def daily_bonus_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bonus recharge counts, amounts and buyers per circle."""
    return T.daily_bonus_activity(_classified(spark, tables_dir))


DAILY_BONUS_ACTIVITY_SQL = f"""WITH {_ALL_CLASSIFIED}
SELECT circle, event_date, count(*) AS n_bonus, CAST(sum(amount) AS BIGINT) AS bonus_amt,
  count(DISTINCT msisdn) AS n_buyers
FROM classified WHERE is_bonus GROUP BY ALL"""


def combo_transitions(spark: SparkSession, tables_dir: str,
                      from_month: dt.date = dt.date(2014, 10, 1),
                      to_month: dt.date = dt.date(2014, 11, 1)) -> DataFrame:
    """How tenured subscribers' bonus combinations change between two months."""
    f = feeds(spark, tables_dir)
    # Deliveries of a recharge share its date, so the months are picked before they are merged.
    valid = ingest.parse_recharges(f.recharge_events).where(
        F.col("reason").isNull() & month_start("event_date").isin(from_month, to_month))
    bonus = classify_recharges(ingest.first_delivery(valid), f.standard_amounts, KPI_PRESETS).where("is_bonus")
    return T.combo_transitions(bonus, f.subscriber_master, from_month, to_month)


COMBO_TRANSITIONS_SQL = f"""WITH {_ALL_CLASSIFIED},
tenured AS (SELECT DISTINCT circle, msisdn FROM subscriber_master WHERE aon >= 120),
combos AS (
  SELECT circle, msisdn, CAST(date_trunc('month', event_date) AS DATE) AS month,
    array_to_string(list_sort(list(DISTINCT amount)), '_') AS rchg_p
  FROM classified
  WHERE is_bonus AND event_date >= DATE '2014-10-01' AND event_date < DATE '2014-12-01'
    AND (circle, msisdn) IN (SELECT (circle, msisdn) FROM tenured)
  GROUP BY ALL
),
per_key AS (
  SELECT circle, msisdn, coalesce(max(rchg_p) FILTER (WHERE month = DATE '2014-10-01'), 'none') AS f,
    coalesce(max(rchg_p) FILTER (WHERE month = DATE '2014-11-01'), 'none') AS t
  FROM combos GROUP BY circle, msisdn
)
SELECT circle, f AS from_combo, t AS to_combo, count(*) AS n_subscribers FROM per_key GROUP BY ALL"""


def churn_after_bonus(spark: SparkSession, tables_dir: str, month: int = 11, next_month: int = 12,
                      year: int = 2014) -> DataFrame:
    """Which bonus combinations keep their buyers: the share of each one's
    buyers who make no recharge of any kind in the next month."""
    buyers = B.combos(study(spark, tables_dir, month=month, year=year).member_counts)
    later = ingest.typed_recharges(feeds(spark, tables_dir).recharge_events, next_month, year)
    return T.churn_by_combo(buyers, later.select("circle", "msisdn").distinct())


CHURN_AFTER_BONUS_SQL = f"""WITH {Q.cohort(KPI_PRESETS, "month(event_date) = 11 AND year(event_date) = 2014")},
active AS (SELECT DISTINCT circle, msisdn FROM valid_recharges
           WHERE event_date >= DATE '2014-12-01' AND event_date < DATE '2015-01-01'),
flagged AS (SELECT c.*, (circle, msisdn) NOT IN (SELECT (circle, msisdn) FROM active) AS churned FROM combos c)
SELECT circle, rchg_p, count(*) AS n_buyers, count(*) FILTER (WHERE churned) AS n_churned,
  count(*) FILTER (WHERE churned) / count(*) AS churn_share
FROM flagged GROUP BY circle, rchg_p"""


def combo_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Through which channels the buyers of each combination recharge.

    Channels compare exactly as received; a missing one is a group of its own.
    """
    c = study(spark, tables_dir)
    return T.combo_channel_mix(B.combos(c.member_counts), c.month_recharges.where("is_bonus"))


COMBO_CHANNEL_MIX_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}
SELECT c.circle, c.rchg_p, r.channel, count(*) AS n_recharges,
  count(*) / sum(count(*)) OVER (PARTITION BY c.circle, c.rchg_p) AS share
FROM month_recharges r JOIN combos c ON r.circle = c.circle AND r.msisdn = c.msisdn
WHERE r.is_bonus GROUP BY c.circle, c.rchg_p, r.channel"""


def combo_arpu_trend(spark: SparkSession, tables_dir: str, circle: str = "KL") -> DataFrame:
    """Monthly ARPU of each study-month combination's buyers, from the ARPU feed."""
    c = study(spark, tables_dir)
    combos = B.combos(c.member_counts.where(F.col("circle") == circle))
    arpu = ingest.typed_arpu(feeds(spark, tables_dir).arpu_monthly)
    return T.combo_arpu_trend(combos, arpu)


COMBO_ARPU_TREND_SQL = f"""WITH {Q.cohort(KPI_PRESETS)},
feed AS (SELECT DISTINCT msisdn, bill_month, gross_arpu, net_arpu, aon FROM arpu_monthly)
SELECT c.rchg_p, f.bill_month, count(*) AS n_subscribers, avg(f.gross_arpu) AS mean_gross_arpu,
  avg(f.net_arpu) AS mean_net_arpu, count(*) FILTER (WHERE f.net_arpu > 0) / count(*) AS share_net_positive
FROM combos c JOIN feed f ON f.msisdn = c.msisdn WHERE c.circle = 'KL'
GROUP BY c.rchg_p, f.bill_month"""


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and subscriber counts at each stage from raw recharges to the KPI
    table, per circle. Every stage is a per-circle aggregate; the stages are
    joined on circle (a handful of rows)."""
    k = KpiInputs(spark, tables_dir)
    c = k.cohort
    raw = feeds(spark, tables_dir).recharge_events.groupBy("circle").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    valid = typed_recharges(spark, tables_dir).groupBy("circle").agg(
        F.count(F.lit(1)).alias("valid_txns"))
    month = c.month_recharges.groupBy("circle").agg(
        F.count(F.lit(1)).alias("month_txns"), F.count_if("is_bonus").alias("bonus_txns"))
    keys = c.counts.groupBy("circle").agg(F.count_distinct("msisdn").alias("bonus_keys"))
    members = c.members.groupBy("circle").agg(F.count(F.lit(1)).alias("cohort"))
    kpi_rows = k.kpis().groupBy("circle").agg(F.count(F.lit(1)).alias("kpi_rows"))
    out = raw
    for part in (valid, month, keys, members, kpi_rows):
        out = out.join(part, "circle", "left")
    return out.select("circle", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in
                                  ("raw_rows", "valid_txns", "month_txns", "bonus_txns", "bonus_keys",
                                   "cohort", "kpi_rows")])


COHORT_FUNNEL_SQL = f"""WITH {Q.kpis_cte(KPI_PRESETS)},
r AS (SELECT circle, count(*) AS raw_rows FROM recharge_events GROUP BY circle),
v AS (SELECT circle, count(*) AS valid_txns FROM valid_recharges GROUP BY circle),
m AS (SELECT circle, count(*) AS month_txns, count(*) FILTER (WHERE is_bonus) AS bonus_txns
      FROM month_recharges GROUP BY circle),
b AS (SELECT circle, count(DISTINCT msisdn) AS bonus_keys FROM bonus GROUP BY circle),
c AS (SELECT circle, count(*) AS cohort FROM cohort GROUP BY circle),
k AS (SELECT circle, count(*) AS kpi_rows FROM kpis GROUP BY circle)
SELECT r.circle, r.raw_rows, coalesce(valid_txns, 0) AS valid_txns, coalesce(month_txns, 0) AS month_txns,
  coalesce(bonus_txns, 0) AS bonus_txns, coalesce(bonus_keys, 0) AS bonus_keys,
  coalesce(cohort, 0) AS cohort, coalesce(kpi_rows, 0) AS kpi_rows
FROM r LEFT JOIN v USING (circle) LEFT JOIN m USING (circle) LEFT JOIN b USING (circle)
  LEFT JOIN c USING (circle) LEFT JOIN k USING (circle)"""


def _cohort_snapshot_rows(spark: SparkSession, tables_dir: str, circle: str) -> DataFrame:
    members = study(spark, tables_dir).members.where(F.col("circle") == circle)
    return SN.cohort_snapshots(feeds(spark, tables_dir).profile_snapshots, members)


def cohort_profile_snapshots(spark: SparkSession, tables_dir: str, circle: str = "MP") -> DataFrame:
    """Before and after profile rows of a circle's cohort, stacked and
    labelled; the two extracts are written side by side."""
    rows = _cohort_snapshot_rows(spark, tables_dir, circle)
    out = run_dir(spark, "cohort_profiles")
    sinks.write_table(rows, f"{out}/snapshots", ["snapshot"])
    return sinks.read_table(f"{out}/snapshots", rows)


_SNAP = f"""{Q.cohort(KPI_PRESETS)},
snaps AS (
  SELECT CASE WHEN snapshot_date = DATE '2014-11-06' THEN 'pre' ELSE 'post' END AS snapshot,
    {Q.norm("msisdn")} AS msisdn, plan_code, handset_class, value_band
  FROM profile_snapshots
  WHERE snapshot_date IN (DATE '2014-11-06', DATE '2014-12-06')
    AND {Q.norm("msisdn")} IN (SELECT msisdn FROM cohort WHERE circle = 'MP')
)"""

COHORT_PROFILE_SNAPSHOTS_SQL = f"""WITH {_SNAP}
SELECT * FROM snaps"""


def profile_snapshot_changes(spark: SparkSession, tables_dir: str, circle: str = "MP") -> DataFrame:
    """Attributes of cohort members that changed between the two extracts."""
    return SN.snapshot_changes(_cohort_snapshot_rows(spark, tables_dir, circle))


PROFILE_SNAPSHOT_CHANGES_SQL = f"""WITH {_SNAP},
d AS (SELECT DISTINCT * FROM snaps),
ok AS (SELECT msisdn FROM d GROUP BY msisdn
       HAVING count(*) FILTER (WHERE snapshot = 'pre') = 1 AND count(*) FILTER (WHERE snapshot = 'post') = 1),
pairs AS (
  SELECT a.msisdn, a.plan_code AS b1, p.plan_code AS a1, a.handset_class AS b2, p.handset_class AS a2,
    a.value_band AS b3, p.value_band AS a3
  FROM d a JOIN d p ON a.msisdn = p.msisdn AND a.snapshot = 'pre' AND p.snapshot = 'post'
  WHERE a.msisdn IN (SELECT msisdn FROM ok)
)
SELECT msisdn, 'plan_code' AS attribute, b1 AS before, a1 AS after FROM pairs WHERE b1 IS DISTINCT FROM a1
UNION ALL SELECT msisdn, 'handset_class', b2, a2 FROM pairs WHERE b2 IS DISTINCT FROM a2
UNION ALL SELECT msisdn, 'value_band', b3, a3 FROM pairs WHERE b3 IS DISTINCT FROM a3"""


def relative_week_assignment(spark: SparkSession, tables_dir: str,
                             anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Every valid recharge within three weeks either side of the anchor,
    with its relative week."""
    rows = W.with_week(typed_recharges(spark, tables_dir), "event_date", anchor)
    return rows.select("txn_id", "circle", "msisdn", "event_date", "week")


RELATIVE_WEEK_ASSIGNMENT_SQL = f"""WITH {Q.VALID_RECHARGES}
SELECT txn_id, circle, msisdn, event_date,
  CAST(floor(date_diff('day', DATE '2014-11-01', event_date) / 7.0) AS INTEGER) AS week
FROM valid_recharges WHERE event_date BETWEEN DATE '2014-10-11' AND DATE '2014-11-28'"""


def _voice_long(spark: SparkSession, tables_dir: str, measures, anchor: dt.date) -> DataFrame:
    voice = W.with_week(ingest.typed_voice(feeds(spark, tables_dir).voice_usage), "call_date", anchor)
    return W.measures_long(voice, measures, ["circle", "msisdn", "week"])


def weekly_usage_buckets(spark: SparkSession, tables_dir: str, measure: str = "total_og",
                         anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Seven weekly sums of one voice measure per cohort member."""
    members = study(spark, tables_dir).members
    sums = W.weekly_buckets(_voice_long(spark, tables_dir, [measure], anchor),
                            ["circle", "msisdn", "kpi"])
    return restrict_to_cohort(sums, members).select("circle", "msisdn", "kpi", *W.slot_names())


def _weekly_sql(source: str, date: str, value: str, kpi: str) -> str:
    slots = ", ".join(
        f"sum(CASE WHEN w = {w} THEN coalesce({value}, 0) ELSE 0 END) AS {W.slot_name(w)}"
        for w in range(-3, 4))
    return f"""SELECT circle, msisdn, '{kpi}' AS kpi, {slots}
FROM (SELECT *, CAST(floor(date_diff('day', DATE '2014-11-01', {date}) / 7.0) AS INTEGER) AS w
      FROM {source} WHERE {date} BETWEEN DATE '2014-10-11' AND DATE '2014-11-28')
WHERE (circle, msisdn) IN (SELECT (circle, msisdn) FROM cohort)
GROUP BY circle, msisdn"""


WEEKLY_USAGE_BUCKETS_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.VOICE}
{_weekly_sql("typed_voice", "call_date", "total_og", "total_og")}"""


def weekly_kpi_series_build(spark: SparkSession, tables_dir: str,
                            anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Weekly series of every usage KPI for the cohort (voice measures, data
    volume, balance decrements), one scan per feed, written one folder per KPI."""
    f = feeds(spark, tables_dir)
    members = study(spark, tables_dir).members
    voice = _voice_long(spark, tables_dir, VOICE_MEASURES, anchor)
    data = W.measures_long(W.with_week(ingest.typed_data(f.data_usage), "usage_date", anchor)
                           .withColumnRenamed("volume", "data"), ["data"], ["circle", "msisdn", "week"])
    dec = W.measures_long(W.with_week(ingest.typed_decrements(f.balance_decrements), "decrement_date", anchor),
                          ["decrement"], ["circle", "msisdn", "week"])
    keys = ["circle", "msisdn", "kpi"]
    series = (W.weekly_buckets(voice, keys)
              .unionByName(W.weekly_buckets(data, keys))
              .unionByName(W.weekly_buckets(dec, keys)))
    series = restrict_to_cohort(series, members).select(*keys, *W.slot_names())
    out = run_dir(spark, "weekly_series")
    sinks.write_table(series, f"{out}/series", ["kpi"])
    return sinks.read_table(f"{out}/series", series)


WEEKLY_KPI_SERIES_BUILD_SQL = f"""WITH {Q.cohort(KPI_PRESETS)}, {Q.VOICE}, {Q.DATA}, {Q.DECREMENTS}
""" + "\nUNION ALL\n".join(
    [_weekly_sql("typed_voice", "call_date", m, m) for m in VOICE_MEASURES]
    + [_weekly_sql("typed_data", "usage_date", "volume", "data"),
       _weekly_sql("typed_decrements", "decrement_date", "decrement", "decrement")])


def usage_lift_after_bonus(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2014, 11, 1),
                           days: int = 14) -> DataFrame:
    """Whether subscribers talk, text and surf more after buying a bonus
    product: mean usage ``days`` before and after, per circle and amount."""
    f = feeds(spark, tables_dir)
    bonus = study(spark, tables_dir, KPI_PRESETS, month.month, month.year).bonus
    buyers = restrict_to_cohort(first_purchases(bonus), tenured_master(f.subscriber_master))
    # No purchase of the month looks at usage outside this period.
    first = month - dt.timedelta(days=days)
    last = month + dt.timedelta(days=31 + days)
    voice = ingest.typed_voice(f.voice_usage).where(F.col("call_date").between(F.lit(first), F.lit(last)))
    data = ingest.typed_data(f.data_usage).where(F.col("usage_date").between(F.lit(first), F.lit(last)))
    daily = [daily_sums(voice, "call_date", {"total_og": "total_og", "sms": "sms"}),
             daily_sums(data, "usage_date", {"data": "volume_mb"})]
    return usage_lift(buyers, daily, ["total_og", "sms", "data"], days)


USAGE_LIFT_AFTER_BONUS_SQL = f"""WITH {Q.cohort(KPI_PRESETS, "event_date >= DATE '2014-11-01' AND event_date < DATE '2014-12-01'")},
{Q.VOICE},
{Q.DATA},
purchases AS (
  SELECT b.circle, b.msisdn, b.amount, min(b.event_date) AS day_0
  FROM bonus b SEMI JOIN cohort c ON b.circle = c.circle AND b.msisdn = c.msisdn GROUP BY ALL
),
voice AS (
  SELECT p.circle, p.msisdn, p.amount,
    sum(total_og) FILTER (WHERE call_date < day_0) AS total_og_before,
    sum(total_og) FILTER (WHERE call_date >= day_0) AS total_og_after,
    sum(sms) FILTER (WHERE call_date < day_0) AS sms_before, sum(sms) FILTER (WHERE call_date >= day_0) AS sms_after
  FROM purchases p JOIN typed_voice v ON v.circle = p.circle AND v.msisdn = p.msisdn
    AND v.call_date BETWEEN day_0 - 14 AND day_0 + 13
  GROUP BY ALL
),
data AS (
  SELECT p.circle, p.msisdn, p.amount, sum(volume_mb) FILTER (WHERE usage_date < day_0) AS data_before,
    sum(volume_mb) FILTER (WHERE usage_date >= day_0) AS data_after
  FROM purchases p JOIN typed_data d ON d.circle = p.circle AND d.msisdn = p.msisdn
    AND d.usage_date BETWEEN day_0 - 14 AND day_0 + 13
  GROUP BY ALL
)
SELECT p.circle, p.amount, count(*) AS n_buyers,
  avg(coalesce(total_og_before, 0)) AS total_og_before, avg(coalesce(total_og_after, 0)) AS total_og_after,
  avg(coalesce(sms_before, 0)) AS sms_before, avg(coalesce(sms_after, 0)) AS sms_after,
  avg(coalesce(data_before, 0)) AS data_before, avg(coalesce(data_after, 0)) AS data_after
FROM purchases p LEFT JOIN voice v USING (circle, msisdn, amount) LEFT JOIN data d USING (circle, msisdn, amount)
GROUP BY p.circle, p.amount"""
