"""Jobs on how bonus products are taken up: effect on spending, buyers' profiles, order, duration, and offers kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import KPI_PRESETS, SNAPSHOT_DATES
from prepaidlens.operators import uptake as U
from prepaidlens.operators.cohort import classify_recharges, restrict_to_cohort, tenured_master
from prepaidlens.operators.itemsets import offers_taken, popular_offers
from prepaidlens.operators.lift import first_purchases
from prepaidlens.plans import sqlparts as Q
from prepaidlens.plans.common import feeds
from prepaidlens.plans.itemset_jobs import OFFERS_CTE, cohort_baskets, write_offers
from prepaidlens.session import shared_dir
from prepaidlens.sources import ingest

FIRST_DAY, LAST_DAY = dt.date(2014, 9, 1), dt.date(2014, 11, 30)


def _recharges(spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Typed recharges dated from ``first`` to ``last``, with ``is_bonus``."""
    f = feeds(spark, tables_dir)
    # Deliveries of a recharge share its date, so the period is picked before they are merged.
    valid = ingest.parse_recharges(f.recharge_events).where(
        F.col("reason").isNull() & F.col("event_date").between(F.lit(first), F.lit(last)))
    return classify_recharges(ingest.first_delivery(valid), f.standard_amounts, KPI_PRESETS)


def _tenured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenured_master(feeds(spark, tables_dir).subscriber_master)


_TENURED = "tenured AS (SELECT DISTINCT circle, msisdn FROM subscriber_master WHERE aon >= 120)"
_AUTUMN = Q.classified(KPI_PRESETS, "event_date BETWEEN DATE '2014-09-01' AND DATE '2014-11-30'", "recharges")


def days_to_next_recharge(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_DAY,
                          last: dt.date = LAST_DAY) -> DataFrame:
    """How long each bonus product lasts: share of buyers yet to recharge again after so many days."""
    recharges = restrict_to_cohort(_recharges(spark, tables_dir, first, last), _tenured(spark, tables_dir))
    return U.share_still_waiting(U.recharge_waits(recharges, last))


DAYS_TO_NEXT_RECHARGE_SQL = f"""WITH {_AUTUMN}, {_TENURED},
days AS (SELECT DISTINCT circle, msisdn, event_date FROM recharges SEMI JOIN tenured USING (circle, msisdn)),
nexts AS (SELECT *, lead(event_date) OVER (PARTITION BY circle, msisdn ORDER BY event_date) AS next_date FROM days),
bought AS (SELECT DISTINCT circle, msisdn, event_date, amount FROM recharges WHERE is_bonus),
waits AS (
  SELECT circle, amount, coalesce(next_date, DATE '2014-11-30') - event_date AS day, next_date IS NOT NULL AS ended
  FROM nexts JOIN bought USING (circle, msisdn, event_date)
),
ends AS (SELECT circle, amount, day, count(*) AS n_ended FROM waits WHERE ended GROUP BY ALL),
counted AS (
  SELECT e.circle, e.amount, e.day, count(*) AS n_waiting, e.n_ended
  FROM ends e JOIN waits w ON w.circle = e.circle AND w.amount = e.amount AND w.day >= e.day GROUP BY ALL
)
SELECT *, product(1 - n_ended / n_waiting) OVER (PARTITION BY circle, amount ORDER BY day) AS share_waiting FROM counted"""


def bonus_spend_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether October's bonus products raised spending from September to November or only replaced standard recharges."""
    return U.spend_effect(_recharges(spark, tables_dir, FIRST_DAY, LAST_DAY), _tenured(spark, tables_dir),
                          *[dt.date(2014, month, 1) for month in (9, 10, 11)])


BONUS_SPEND_EFFECT_SQL = f"""WITH {_AUTUMN}, {_TENURED},
sums AS (
  SELECT t.circle, t.msisdn,
    coalesce(sum(amount) FILTER (WHERE month(event_date) = 11), 0)
      - coalesce(sum(amount) FILTER (WHERE month(event_date) = 9), 0) AS change,
    coalesce(sum(amount) FILTER (WHERE month(event_date) = 11 AND NOT is_bonus), 0)
      - coalesce(sum(amount) FILTER (WHERE month(event_date) = 9 AND NOT is_bonus), 0) AS standard_change,
    count(*) FILTER (WHERE month(event_date) = 9) AS n_before,
    count(*) FILTER (WHERE month(event_date) = 9 AND is_bonus) AS bonus_before,
    count(*) FILTER (WHERE month(event_date) = 10 AND is_bonus) AS bonus_bought
  FROM tenured t LEFT JOIN recharges r ON r.circle = t.circle AND r.msisdn = t.msisdn GROUP BY ALL
),
others AS (
  SELECT circle, n_before, avg(change) AS expected, avg(standard_change) AS expected_standard
  FROM sums WHERE bonus_before = 0 AND bonus_bought = 0 GROUP BY ALL
),
bought AS (SELECT DISTINCT circle, msisdn, amount FROM recharges WHERE is_bonus AND month(event_date) = 10)
SELECT circle, amount, count(*) AS n_buyers, avg(change) AS mean_change, avg(expected) AS expected_change,
  avg(change) - avg(expected) AS effect, avg(standard_change) - avg(expected_standard) AS standard_effect
FROM sums JOIN bought USING (circle, msisdn) JOIN others USING (circle, n_before)
WHERE bonus_before = 0 GROUP BY circle, amount"""


def bonus_uptake_by_profile(spark: SparkSession, tables_dir: str, snapshot: dt.date = SNAPSHOT_DATES["pre"]) -> DataFrame:
    """Which kinds of subscribers took up bonus products in November: share by plan, handset and value band."""
    november = _recharges(spark, tables_dir, dt.date(2014, 11, 1), LAST_DAY).where("is_bonus")
    profiles = ingest.typed_profiles(feeds(spark, tables_dir).profile_snapshots).where(F.col("snapshot_date") == F.lit(snapshot))
    return U.uptake_by_profile(_tenured(spark, tables_dir), november, profiles)


BONUS_UPTAKE_BY_PROFILE_SQL = f"""WITH {_AUTUMN}, {_TENURED},
profiles AS (
  SELECT DISTINCT {Q.norm("msisdn")} AS msisdn, plan_code, handset_class, value_band
  FROM profile_snapshots WHERE snapshot_date = DATE '2014-11-06'
),
buyers AS (SELECT DISTINCT circle, msisdn, 1 AS bought FROM recharges WHERE is_bonus AND month(event_date) = 11),
marked AS (
  SELECT t.circle, t.msisdn, plan_code, handset_class, value_band, bought
  FROM tenured t JOIN profiles p ON p.msisdn = t.msisdn AND p.msisdn <> '0000000000'
  LEFT JOIN buyers b ON b.circle = t.circle AND b.msisdn = t.msisdn
)
SELECT circle, concat_ws(',', CASE WHEN grouping(plan_code) = 0 THEN 'plan_code' END,
    CASE WHEN grouping(handset_class) = 0 THEN 'handset_class' END,
    CASE WHEN grouping(value_band) = 0 THEN 'value_band' END) AS grouped_by,
  plan_code, handset_class, value_band, count(DISTINCT msisdn) AS n_subscribers,
  count(DISTINCT msisdn) FILTER (WHERE bought = 1) AS n_buyers,
  count(DISTINCT msisdn) FILTER (WHERE bought = 1) / count(DISTINCT msisdn) AS buyer_share
FROM marked GROUP BY circle, CUBE (plan_code, handset_class, value_band)"""


def bonus_uptake_order(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """In which order subscribers take up bonus products, such as first 25 and later 149."""
    shared_dir(spark)
    bonus = _recharges(spark, tables_dir, FIRST_DAY, LAST_DAY).where("is_bonus")
    purchases = restrict_to_cohort(first_purchases(bonus), _tenured(spark, tables_dir))
    return U.frequent_sequences(U.uptake_sequences(purchases).checkpoint(), min_support)


def offer_backtest(spark: SparkSession, tables_dir: str, month: int = 12, year: int = 2014) -> DataFrame:
    """How often members buy the recommended bonus amounts in the month after,
    compared with simply offering the most bought amounts."""
    baskets = cohort_baskets(spark, tables_dir)
    offers = write_offers(spark, baskets)
    purchases = ingest.typed_recharges(feeds(spark, tables_dir).recharge_events, month, year)
    return offers_taken(offers, popular_offers(baskets, offers), purchases)


OFFER_BACKTEST_SQL = f"""WITH {OFFERS_CTE},
held AS (SELECT circle, unnest(items) AS amount FROM baskets),
popular AS (SELECT circle, amount, count(*) AS n FROM held WHERE amount > 0 GROUP BY ALL),
rivals AS (
  SELECT b.circle, b.msisdn, p.amount,
    row_number() OVER (PARTITION BY b.circle, b.msisdn ORDER BY p.n DESC, p.amount) AS rank
  FROM baskets b JOIN popular p ON p.circle = b.circle AND NOT list_contains(b.items, p.amount)
),
december AS (
  SELECT DISTINCT circle, msisdn, amount, 1 AS taken FROM valid_recharges
  WHERE event_date BETWEEN DATE '2014-12-01' AND DATE '2014-12-31'
)
SELECT o.circle, o.rank, count(*) AS n_offers, count(d.taken) AS n_taken, count(d.taken) / count(*) AS taken_share,
  count(e.taken) AS n_popular_taken, count(e.taken) / count(*) AS popular_share
FROM offers o LEFT JOIN rivals r ON r.circle = o.circle AND r.msisdn = o.msisdn AND r.rank = o.rank
LEFT JOIN december d ON d.circle = o.circle AND d.msisdn = o.msisdn AND d.amount = o.amount
LEFT JOIN december e ON e.circle = r.circle AND e.msisdn = r.msisdn AND e.amount = r.amount
GROUP BY o.circle, o.rank"""
