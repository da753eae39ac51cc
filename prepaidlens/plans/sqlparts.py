"""Shared fragments of the reference SQL (DuckDB dialect) used to test the jobs.

Each job module composes its own top-level ``*_SQL`` constant from these
fragments; the test-suite runs that SQL with DuckDB over the same Parquet
tables and compares the results with the Spark job.
"""

from __future__ import annotations


def norm(col: str) -> str:
    """Normalised subscriber key."""
    return f"CASE WHEN length({col}) < 10 THEN '0000000000' ELSE right({col}, 10) END"


def iso_date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END")


def mdy_date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime('20' || substr({text}, 7, 2) || '-' || substr({text}, 1, 2) "
            f"|| '-' || substr({text}, 4, 2), '%Y-%m-%d') AS DATE) END")


def compact_date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime(substr({text}, 1, 4) || '-' || substr({text}, 5, 2) || '-' "
            f"|| substr({text}, 7, 2), '%Y-%m-%d') AS DATE) END")


def data_date(text: str, circle: str) -> str:
    return (f"CASE WHEN {circle} = 'KL' THEN {compact_date(text)} "
            f"WHEN {circle} = 'MP' THEN {iso_date(text)} END")


TRUNC_AMOUNT = ("CASE WHEN regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?') "
                "THEN TRY_CAST(regexp_extract(amount, '^-?[0-9]+') AS BIGINT) END")

# Typed recharge table: earliest valid delivery per txn_id.
VALID_RECHARGES = f"""
parsed_recharges AS (
  SELECT txn_id, msisdn AS msisdn_raw, circle, channel, received_at,
         {iso_date("split_part(event_time, ' ', 1)")} AS event_date,
         {TRUNC_AMOUNT} AS amount
  FROM recharge_events
),
valid_recharges AS (
  SELECT txn_id, msisdn_raw, {norm("msisdn_raw")} AS msisdn, circle, event_date, amount,
         channel, received_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at, msisdn_raw, circle,
           event_date, amount, channel NULLS FIRST) AS rn
    FROM parsed_recharges
    WHERE txn_id IS NOT NULL AND event_date IS NOT NULL AND amount IS NOT NULL
  ) WHERE rn = 1
)"""


def standard(presets: dict, name: str = "std") -> str:
    parts = " UNION ".join(
        f"SELECT '{c}' AS circle, amount FROM standard_amounts WHERE preset = '{p}'"
        for c, p in presets.items())
    return f"{name} AS ({parts})"


def classified(presets: dict, month_filter: str = "month(event_date) = 11",
               name: str = "month_recharges") -> str:
    """CTEs up to ``name``: valid recharges in the month with ``is_bonus``."""
    return f"""{VALID_RECHARGES},
{standard(presets)},
{name} AS (
  SELECT r.*, s.amount IS NULL AS is_bonus
  FROM valid_recharges r LEFT JOIN std s ON r.circle = s.circle AND r.amount = s.amount
  WHERE {month_filter}
)"""


def cohort(presets: dict, month_filter: str = "month(event_date) = 11") -> str:
    """CTEs ``month_recharges``, ``bonus``, ``amount_counts``, ``cohort``, ``member_counts``."""
    return f"""{classified(presets, month_filter)},
bonus AS (SELECT txn_id, circle, msisdn, event_date, amount FROM month_recharges WHERE is_bonus),
amount_counts AS (SELECT circle, msisdn, amount, count(*) AS n FROM bonus GROUP BY ALL),
cohort AS (
  SELECT DISTINCT b.circle, b.msisdn
  FROM (SELECT DISTINCT circle, msisdn FROM bonus) b
  JOIN subscriber_master m ON m.msisdn = b.msisdn AND m.circle = b.circle AND m.aon >= 120
),
member_counts AS (
  SELECT a.* FROM amount_counts a SEMI JOIN cohort c ON a.circle = c.circle AND a.msisdn = c.msisdn
),
combos AS (
  SELECT circle, msisdn, array_to_string(list_sort(list(amount)), '_') AS rchg_p
  FROM member_counts GROUP BY circle, msisdn
)"""


VOICE = f"""typed_voice AS (
  SELECT msisdn AS msisdn_raw, {norm("msisdn")} AS msisdn, circle, {mdy_date("call_date")} AS call_date,
         local_og, std_og, onnet_og, isd_og, total_og, sms, received_at
  FROM voice_usage
)"""

DATA = f"""typed_data AS (
  SELECT msisdn AS msisdn_raw, {norm("msisdn")} AS msisdn, circle,
         {data_date("usage_date", "circle")} AS usage_date, volume,
         CASE WHEN circle = 'MP' THEN volume / 1000.0 ELSE volume END AS volume_mb, received_at
  FROM data_usage
)"""

DECREMENTS = f"""typed_decrements AS (
  SELECT msisdn AS msisdn_raw, {norm("msisdn")} AS msisdn, circle,
         {iso_date("decrement_date")} AS decrement_date, decrement, received_at
  FROM balance_decrements
)"""


def kpi_parts(month_filter_voice: str = "month(call_date) = 11",
              month_filter_data: str = "month(usage_date) = 11") -> str:
    """CTEs ``voice_totals``, ``data_totals``, ``split`` (needs ``cohort`` CTEs before)."""
    return f"""{VOICE},
{DATA},
voice_totals AS (
  SELECT circle, msisdn, sum(coalesce(local_og, 0)) AS local_og, sum(coalesce(std_og, 0)) AS std_og,
         sum(coalesce(onnet_og, 0)) AS onnet_og, sum(coalesce(isd_og, 0)) AS isd_og,
         sum(coalesce(total_og, 0)) AS total_og, sum(coalesce(sms, 0)) AS sms
  FROM typed_voice WHERE call_date IS NOT NULL AND {month_filter_voice}
    AND (circle, msisdn) IN (SELECT (circle, msisdn) FROM cohort)
  GROUP BY circle, msisdn
),
data_totals AS (
  SELECT circle, msisdn, sum(coalesce(volume, 0)) AS data
  FROM typed_data WHERE usage_date IS NOT NULL AND {month_filter_data}
    AND (circle, msisdn) IN (SELECT (circle, msisdn) FROM cohort)
  GROUP BY circle, msisdn
),
split AS (
  SELECT circle, msisdn,
         CAST(sum(CASE WHEN NOT is_bonus THEN amount ELSE 0 END) AS BIGINT) AS non_bonus_rchg_amt,
         CAST(sum(CASE WHEN is_bonus THEN amount ELSE 0 END) AS BIGINT) AS bonus_rchg_amt,
         CAST(count(*) FILTER (WHERE NOT is_bonus) AS BIGINT) AS n_bonus_rchg_cnt,
         CAST(count(*) FILTER (WHERE is_bonus) AS BIGINT) AS bonus_rchg_cnt
  FROM month_recharges
  WHERE (circle, msisdn) IN (SELECT (circle, msisdn) FROM cohort)
  GROUP BY circle, msisdn
),
arpu AS (
  SELECT m.circle, m.msisdn, m.net_arpu, m.aon FROM subscriber_master m
  WHERE m.aon >= 120 AND (m.circle, m.msisdn) IN (SELECT (circle, msisdn) FROM cohort)
)"""


KPI_SELECT = """a.circle, a.msisdn, c.rchg_p,
  coalesce(v.local_og, 0) AS local_og, coalesce(v.std_og, 0) AS std_og,
  coalesce(v.onnet_og, 0) AS onnet_og, coalesce(v.isd_og, 0) AS isd_og,
  coalesce(v.total_og, 0) AS total_og, coalesce(v.sms, 0) AS sms, {data} AS data,
  s.non_bonus_rchg_amt, s.bonus_rchg_amt, s.n_bonus_rchg_cnt, s.bonus_rchg_cnt,
  a.net_arpu, a.aon"""


def kpi_table(keep_members_without_data: bool = False, name: str = "kpis") -> str:
    """CTE ``name``: the 15-column KPI table (plus circle); needs cohort + kpi_parts."""
    data_join = "LEFT JOIN" if keep_members_without_data else "JOIN"
    data = "coalesce(d.data, 0)" if keep_members_without_data else "d.data"
    return f"""{name} AS (
  SELECT {KPI_SELECT.format(data=data)}
  FROM arpu a
  JOIN combos c ON a.circle = c.circle AND a.msisdn = c.msisdn
  {data_join} data_totals d ON a.circle = d.circle AND a.msisdn = d.msisdn
  LEFT JOIN voice_totals v ON a.circle = v.circle AND a.msisdn = v.msisdn
  JOIN split s ON a.circle = s.circle AND a.msisdn = s.msisdn
)"""


def kpis_cte(presets: dict, keep_members_without_data: bool = False) -> str:
    """Full CTE chain ending with ``kpis``."""
    return f"{cohort(presets)},\n{kpi_parts()},\n{kpi_table(keep_members_without_data)}"


KPI_NUMERIC = ["local_og", "std_og", "onnet_og", "isd_og", "total_og", "sms", "data",
               "non_bonus_rchg_amt", "bonus_rchg_amt", "n_bonus_rchg_cnt", "bonus_rchg_cnt",
               "net_arpu", "aon"]

# Pooled KPI table: both circles, numeric columns as doubles, data in MB.
POOLED = "pooled AS (SELECT circle, msisdn, rchg_p, " + ", ".join(
    ("CAST(CASE WHEN circle = 'MP' THEN data / 1000.0 ELSE data END AS DOUBLE) AS data"
     if c == "data" else f"CAST({c} AS DOUBLE) AS {c}") for c in KPI_NUMERIC) + " FROM kpis)"
