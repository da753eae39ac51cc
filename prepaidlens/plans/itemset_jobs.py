"""Jobs from raw recharges to frequent bonus-amount itemsets, rules and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaidlens.config import BASKET_PRESETS, STUDY_MONTH
from prepaidlens.operators import baskets as B
from prepaidlens.operators import itemsets as I
from prepaidlens.plans import sqlparts as Q
from prepaidlens.plans.common import study
from prepaidlens.session import run_dir, shared_dir
from prepaidlens.sources import sinks
from prepaidlens.sources.text_feeds import scan_baskets

MIN_SUPPORT = 0.01


def _baskets(spark: SparkSession, tables_dir: str, month: int = STUDY_MONTH) -> DataFrame:
    return B.baskets(study(spark, tables_dir, BASKET_PRESETS, month).member_counts)


def write_basket_lines(baskets: DataFrame, path: str, month: int) -> str:
    """One comma-separated line per basket, without the subscriber key, in one
    folder per circle and month."""
    lines = baskets.select("circle", F.lit(month).alias("month"),
                           B.combo_label(F.col("items"), ",").alias("basket"))
    return sinks.write_lines(lines, path, "basket", ["circle", "month"])


def bonus_basket_extract(spark: SparkSession, tables_dir: str, month: int = STUDY_MONTH) -> DataFrame:
    """Builds and writes the cohort's bonus baskets (basket presets) as
    keyless lines for itemset mining; returns circle, basket."""
    out = run_dir(spark, "bonus_baskets")
    write_basket_lines(_baskets(spark, tables_dir, month), f"{out}/baskets", month)
    return spark.read.text(f"{out}/baskets").select("circle", F.col("value").alias("basket"))


BONUS_BASKET_EXTRACT_SQL = f"""WITH {Q.cohort(BASKET_PRESETS)}
SELECT circle, array_to_string(list_sort(list(amount)), ',') AS basket
FROM member_counts GROUP BY circle, msisdn"""


def bonus_itemset_mining(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                         month: int = STUDY_MONTH) -> DataFrame:
    """Frequent bonus-amount itemsets per circle with printable report lines;
    the report lines are written per circle."""
    # Each circle is mined by its own fit; the baskets are built once.
    shared_dir(spark)
    baskets = _baskets(spark, tables_dir, month).checkpoint(eager=True)
    found = I.itemsets_by_circle(baskets, min_support)
    result = found.withColumn("report_line", I.report_line(F.col("items"), F.col("freq")))
    out = run_dir(spark, "bonus_itemsets")
    sinks.write_table(result, f"{out}/itemsets", ["circle"])
    written = sinks.read_table(f"{out}/itemsets", result)
    sinks.write_lines(written, f"{out}/report", "report_line", ["circle"])
    return written.select("circle", "items", "freq", "report_line")


_BASKETS_CTE = f"""{Q.cohort(BASKET_PRESETS)},
baskets AS (SELECT circle, msisdn, list_sort(list(amount)) AS items FROM member_counts GROUP BY ALL)"""


def _subsets_sql(baskets: str, levels: int = 16) -> str:
    """Level-wise (Apriori) enumeration: a (k+1)-set is counted only when it
    extends a frequent k-set by a frequent item later in the item order, which
    is exact because every subset of a frequent set is frequent."""
    parts = [f"""n AS (SELECT circle, count(*) AS n FROM {baskets} GROUP BY circle),
singles AS (
  SELECT b.circle, b.item FROM (SELECT circle, unnest(items) AS item FROM {baskets}) b
  JOIN n ON b.circle = n.circle GROUP BY b.circle, b.item, n.n HAVING count(*) >= ceil(0.01 * n.n)
),
ordered AS (
  SELECT circle, item, row_number() OVER (PARTITION BY circle ORDER BY
    TRY_CAST(split_part(CAST(item AS VARCHAR), '_', 1) AS BIGINT),
    TRY_CAST(split_part(CAST(item AS VARCHAR), '_', 2) AS BIGINT)) AS ord
  FROM singles
),
l1 AS (SELECT s.circle, [s.item] AS items, s.ord AS last_ord FROM ordered s)"""]
    for k in range(2, levels + 1):
        parts.append(f"""l{k} AS (
  SELECT c.circle, list_append(c.items, s.item) AS items, s.ord AS last_ord
  FROM l{k - 1} c JOIN ordered s ON s.circle = c.circle AND s.ord > c.last_ord
  JOIN {baskets} b ON b.circle = c.circle AND list_has_all(b.items, list_append(c.items, s.item))
  JOIN n ON n.circle = c.circle
  GROUP BY c.circle, c.items, s.item, s.ord, n.n HAVING count(*) >= ceil(0.01 * n.n)
)""")
    union = " UNION ALL ".join(f"SELECT circle, items FROM l{k}" for k in range(1, levels + 1))
    parts.append(f"""frequent AS (
  SELECT f.circle, f.items, count(*) AS freq FROM ({union}) f
  JOIN {baskets} b ON b.circle = f.circle AND list_has_all(b.items, f.items)
  GROUP BY f.circle, f.items
)""")
    return ",\n".join(parts)


BONUS_ITEMSET_MINING_SQL = f"""WITH {_BASKETS_CTE}, {_subsets_sql("baskets")}
SELECT circle, items, freq, '[' || array_to_string(items, ',') || '], ' || freq AS report_line
FROM frequent"""


def repeat_purchase_itemsets(spark: SparkSession, tables_dir: str,
                             min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets over tagged baskets (``25_2`` = bought 25 at least twice)."""
    shared_dir(spark)
    counts = study(spark, tables_dir, BASKET_PRESETS).member_counts.checkpoint()
    tagged = B.tagged_baskets(I.keep_frequent_tags(counts, min_support)).checkpoint()
    return I.itemsets_by_circle(tagged, min_support, order="tagged")


REPEAT_PURCHASE_ITEMSETS_SQL = f"""WITH {Q.cohort(BASKET_PRESETS)},
tags AS (SELECT circle, msisdn, amount, unnest(range(1, n + 1)) AS k FROM member_counts),
tagged AS (SELECT circle, msisdn,
           list(CAST(amount AS VARCHAR) || '_' || CAST(k AS VARCHAR) ORDER BY amount, k) AS items
           FROM tags GROUP BY circle, msisdn),
{_subsets_sql("tagged")}
SELECT circle, items, freq FROM frequent"""


def rules_from_basket_files(spark: SparkSession, files: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Association rules of every circle with basket files under ``files``.

    The files hold one basket per line, its amounts separated by commas, in
    folders ``circle=<name>``. Neither the order of lines nor that of amounts
    matters. Returns circle, antecedent, consequent, freq, confidence, lift.
    """
    shared_dir(spark)
    baskets = scan_baskets(spark, files).select("circle", F.col("items").cast("array<bigint>").alias("items")).checkpoint()
    itemsets = I.itemsets_by_circle(baskets, min_support).checkpoint()
    return I.association_rules(itemsets, baskets.groupBy("circle").agg(F.count(F.lit(1)).alias("n")))


def basket_file_rules(spark: SparkSession, tables_dir: str, month: int = STUDY_MONTH) -> DataFrame:
    """Writes the month's basket files and mines those: which bonus purchases imply which others."""
    files = write_basket_lines(_baskets(spark, tables_dir, month), f"{run_dir(spark, 'basket_rules')}/baskets", month)
    return rules_from_basket_files(spark, files)


BASKET_FILE_RULES_SQL = f"""WITH {_BASKETS_CTE}, {_subsets_sql("baskets")},
splits AS (
  SELECT circle, items, freq, unnest(items) AS consequent FROM frequent WHERE len(items) > 1
)
SELECT s.circle, list_filter(s.items, lambda i: i <> s.consequent) AS antecedent, s.consequent, s.freq,
  s.freq / a.freq AS confidence, s.freq / a.freq / (c.freq / n.n) AS lift
FROM splits s JOIN n ON n.circle = s.circle
JOIN frequent a ON a.circle = s.circle AND a.items = list_filter(s.items, lambda i: i <> s.consequent)
JOIN frequent c ON c.circle = s.circle AND c.items = [s.consequent]"""


def cohort_baskets(spark: SparkSession, tables_dir: str, month: int = STUDY_MONTH) -> DataFrame:
    """The month's bonus basket of each cohort member, checkpointed: circle, msisdn, items."""
    shared_dir(spark)
    return _baskets(spark, tables_dir, month).checkpoint()


def write_offers(spark: SparkSession, baskets: DataFrame, min_support: float = MIN_SUPPORT, n: int = 3) -> DataFrame:
    """Mines the baskets and writes up to ``n`` offers for each basket's owner, per circle."""
    itemsets = I.itemsets_by_circle(baskets, min_support).checkpoint()
    rules = I.association_rules(itemsets, baskets.groupBy("circle").agg(F.count(F.lit(1)).alias("n")))
    offers = I.member_offers(baskets, I.basket_offers(baskets, rules, n))
    path = sinks.write_table(offers, f"{run_dir(spark, 'bonus_offers')}/offers", ["circle"])
    return sinks.read_table(path, offers)


def next_bonus_offers(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                      month: int = STUDY_MONTH, n: int = 3) -> DataFrame:
    """Up to ``n`` bonus amounts to offer each cohort member, from what buyers
    of the same amounts also buy; written per circle."""
    return write_offers(spark, cohort_baskets(spark, tables_dir, month), min_support, n)


OFFERS_CTE = f"""{_BASKETS_CTE}, {_subsets_sql("baskets")},
scored AS (
  SELECT b.circle, b.msisdn, u.amount, max(f.freq / x.freq) AS score
  FROM baskets b
  JOIN (SELECT circle, items, freq, unnest(items) AS amount FROM frequent WHERE len(items) > 1) u
    ON u.circle = b.circle AND u.amount > 0 AND NOT list_contains(b.items, u.amount)
      AND list_has_all(b.items, list_filter(u.items, lambda i: i <> u.amount))
  JOIN frequent f ON f.circle = u.circle AND f.items = u.items
  JOIN frequent x ON x.circle = u.circle AND x.items = list_filter(u.items, lambda i: i <> u.amount)
  GROUP BY b.circle, b.msisdn, u.amount
),
offers AS (
  SELECT circle, msisdn, amount, score,
    CAST(row_number() OVER (PARTITION BY circle, msisdn ORDER BY score DESC, amount) AS INTEGER) AS rank
  FROM scored QUALIFY rank <= 3
)"""
NEXT_BONUS_OFFERS_SQL = f"WITH {OFFERS_CTE} SELECT * FROM offers"
