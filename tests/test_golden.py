"""A hand-worked example: tiny feeds whose results were worked out by hand.

All rows are made up for the test. Subscribers are named by their last
digit: 1 has prefixed keys, truncated amounts, a repeat purchase and an
unreadable row; 2 has tenure exactly 120 and a recharge from another year;
3 has tenure 119; 4 has no data row in the month; 5 buys only standard
amounts; 6 buys 60, which is standard for KPIs but bonus for baskets; 7 has a
prefixed master key; 8 recharges 0 and has no master row.
"""

import datetime as dt
import os

import pytest

from prepaidlens.plans import analysis_jobs, itemset_jobs, kpi_jobs, trend_jobs
from prepaidlens.sources.tables import SCHEMAS

KL_BASKETS = [10, 20, 30, 50, 65, 100, 125, 220, 250, 270, 330, 350, 351, 400, 500, 501, 551, 600,
              700, 750, 786, 800, 900, 1000, 1001, 2000, 3000, 3500, 4000, 5000]
KL_EXTRA = [60, 90, 110, 120, 130, 160]
MP = [5, 6, 7, 10, 20, 21, 30, 42, 47, 50, 60, 67, 70, 80, 81, 87, 100, 111, 200, 222, 225, 250,
      270, 333, 400, 500, 750, 1000, 2000, 3000]

T0 = dt.datetime(2014, 11, 20, 12, 0, 0)

RECHARGES = [
    (1, "919000000001", "KL", "2014-11-02 09:00:00", "25.0"),
    (2, "9000000001", "KL", "2014-11-09 10:00:00", "25.9"),
    (3, "09000000001", "KL", "2014-11-10 11:00:00", "149"),
    (4, "9000000001", "KL", "2014-11-11 12:00:00", "10"),
    (5, "9000000001", "KL", "2014-11-12", ""),
    (6, "9000000002", "KL", "2014-11-03 08:00:00", "149"),
    (7, "9000000002", "KL", "2013-11-04 08:00:00", "25"),
    (8, "9000000002", "KL", "2014-10-31 23:59:59", "49"),
    (9, "9000000003", "KL", "2014-11-05 08:00:00", "25"),
    (10, "9000000004", "KL", "2014-11-05 08:00:00", "49"),
    (11, "9000000005", "KL", "2014-11-06 08:00:00", "50"),
    (12, "9000000006", "KL", "2014-11-07 08:00:00", "49"),
    (13, "9000000006", "KL", "2014-11-08 08:00:00", "60"),
    (14, "9000000007", "KL", "2014-11-07 08:00:00", "25"),
    (15, "9000000008", "KL", "2014-11-07 08:00:00", "0"),
    (16, "12345", "KL", "2014-11-07 08:00:00", "25"),
]

MASTER = [("9000000001", "KL", 200.0, 400), ("9000000002", "KL", -20.0, 120),
          ("9000000003", "KL", 80.0, 119), ("9000000004", "KL", 30.0, 900),
          ("9000000005", "KL", 60.0, 500), ("9000000006", "KL", 0.0, 365),
          ("919000000007", "KL", 45.0, 700)]

VOICE = [  # local, std, onnet, isd, total, sms
    ("919000000001", "KL", "11-02-14", 10.0, 2.0, 4.0, 0.0, 12.0, 3.0),
    ("9000000001", "KL", "11-29-14", 5.0, 1.0, 1.0, 1.0, 7.0, None),
    ("9000000001", "KL", "10-31-14", 9.0, 9.0, 9.0, 9.0, 27.0, 9.0),
    ("9000000006", "KL", "11-15-14", 4.0, 0.0, 2.0, 0.0, 4.0, 1.0),
]

DATA = [("9000000001", "KL", "20141102", 100.5), ("9000000001", "KL", "20141120", 50.0),
        ("9000000002", "KL", "20141103", 0.0), ("9000000004", "KL", "20141031", 70.0),
        ("9000000006", "KL", "20141115", 20.0)]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))

    recharges = [(t, k, c, e, a, "APP", T0) for t, k, c, e, a in RECHARGES]
    recharges.append((3, "09000000001", "KL", "2014-11-10 11:00:00", "149", None,
                      T0 + dt.timedelta(days=3)))  # a later re-delivery of txn 3
    write("recharge_events", recharges)
    write("subscriber_master", MASTER)
    write("voice_usage", [v + (T0,) for v in VOICE])
    write("data_usage", [d + (T0,) for d in DATA])
    write("balance_decrements", [("9000000006", "MP", "2014-11-03", 1.5, T0)])
    write("profile_snapshots", [(dt.date(2014, 11, 6), "9000000001", "P1", "H", "LOW", "plan")])
    write("arpu_monthly", [("9000000001", dt.date(2014, 11, 1), 250.0, 200.0, 400)])
    write("standard_amounts", [("KL_BASKETS", "KL", a) for a in KL_BASKETS]
          + [("KL", "KL", a) for a in KL_BASKETS + KL_EXTRA] + [("MP", "MP", a) for a in MP])
    return root


def test_kpi_table(spark, golden_dir):
    rows = kpi_jobs.subscriber_kpi_build(spark, golden_dir).orderBy("msisdn").collect()
    got = [tuple(r)[1:] for r in rows]
    assert got == [
        ("9000000001", "25_149", 15.0, 3.0, 5.0, 1.0, 19.0, 3.0, 150.5, 10, 199, 1, 3, 200.0, 400),
        ("9000000002", "25_149", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 174, 0, 2, -20.0, 120),
        ("9000000006", "49", 4.0, 0.0, 2.0, 0.0, 4.0, 1.0, 20.0, 60, 49, 1, 1, 0.0, 365),
    ]


def test_kpi_table_keeping_members_without_data(spark, golden_dir):
    rows = kpi_jobs.subscriber_kpi_all_cohort(spark, golden_dir).collect()
    by_key = {r["msisdn"]: r for r in rows}
    assert set(by_key) == {"9000000001", "9000000002", "9000000004", "9000000006"}
    assert by_key["9000000004"]["data"] == 0.0 and by_key["9000000004"]["rchg_p"] == "49"


def test_itemsets_at_half_support(spark, golden_dir):
    rows = itemset_jobs.bonus_itemset_mining(spark, golden_dir, min_support=0.5).collect()
    got = sorted((tuple(r["items"]), r["freq"], r["report_line"]) for r in rows)
    assert got == [((25,), 2, "[25], 2"), ((25, 149), 2, "[25,149], 2"), ((49,), 2, "[49], 2"),
                   ((149,), 2, "[149], 2")]


def test_combo_profile(spark, golden_dir):
    rows = {r["rchg_p"]: r for r in analysis_jobs.combo_profile_report(spark, golden_dir).collect()}
    a = rows["25_149"]
    assert (a["size"], a["net_arpu_pos_subs"], a["net_arpu_neg_subs"], a["ratio_pos_net_arpu_subs"],
            a["net_arpu"], a["aon"]) == (2, 200.0, -20.0, 0.5, 90.0, 260.0)
    b = rows["49"]
    assert (b["size"], b["net_arpu_pos_subs"], b["net_arpu_neg_subs"], b["ratio_pos_net_arpu_subs"]) == \
        (1, None, 0.0, 0.0)


def test_weekly_buckets(spark, golden_dir):
    rows = {r["msisdn"]: tuple(r)[3:] for r in trend_jobs.weekly_usage_buckets(spark, golden_dir).collect()}
    assert rows["9000000001"] == (0.0, 0.0, 27.0, 12.0, 0.0, 0.0, 0.0)
    assert rows["9000000006"] == (0.0, 0.0, 0.0, 0.0, 0.0, 4.0, 0.0)
