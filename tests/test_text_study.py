"""Studies from text feeds, worked out by hand. All lines are made up for the test."""

import datetime as dt
import os

import pytest

from prepaidlens.plans.text_study import plan_revenue_from_text, profile_from_text

FEEDS = {
    "recharge_events/KL": [
        "919000000001,2014-11-02 09:00:00,25.9", "9000000001,2014-11-03,149", "9000000001,2014-11-03,149",
        "9000000001,2014-11-04 10:00:00,10", "9000000002,2014-11-05 10:00:00,149,extra", "09000000002,2014-11-06,25",
        "9000000003,2014-11-07,25", "9000000004,2014-11-07,25", "9000000001,2014-10-31,999", "9000000002,2014-11-31,77",
        "9000000002,2014-11-30,N/A", "9000000002,2014-11-30"],
    "recharge_events/MP": ["9000000011,,2014-11-09 08:00:00,25.0", "9000000011,x,2014-11-10,10"],
    "subscriber_master/KL": ["9000000001,200.5,400", "9000000002,,120", "9000000003,10,", "9000000004,-5.5,300", "short"],
    "subscriber_master/MP": ["9000000011,-1.5,500"],
    # KL fields: key, date, sms, std, -, onnet, total, -, -, isd, -, -, -, local
    "voice_usage/KL": ["9000000001,11-02-14,3,2.5,,4,12,,,0,,,,10", "9000000001,11-03-14,,1,,,7,,,,,,,5",
                       "9000000001,10-03-14,9,9,9,9,9,9,9,9,9,9,9,9"],
    "voice_usage/MP": [],
    "data_usage/KL": ["9000000001,20141102,100.5", "9000000002,20141103,", "9000000003,20141103,7"],
    "data_usage/MP": ["9000000011,,2014-11-09,2500"],
}


def write(root, folder, rows):
    os.makedirs(os.path.join(root, folder))
    with open(os.path.join(root, folder, "part-0.txt"), "w") as file:
        file.write("".join(f"{row}\n" for row in rows))


@pytest.fixture()
def standard_amounts(spark):
    return spark.createDataFrame([("KL", "KL", 10), ("MP", "MP", 10)], "preset string, circle string, amount long")


def test_profiles_from_text_alone(spark, scratch, standard_amounts):
    for folder, rows in FEEDS.items():
        write(scratch, folder, rows)
    found = {(r.circle, r.rchg_p): r for r in
             profile_from_text(spark, scratch, standard_amounts, f"{scratch}/out").collect()}
    # 9000000003 has no tenure, 9000000004 no data row; 25_149 is held by 1 and 2.
    assert set(found) == {("KL", "25_149"), ("MP", "25")}
    a = found["KL", "25_149"]
    assert (a.size, a.local_og, a.std_og, a.onnet_og, a.isd_og, a.total_og, a.sms) == (2, 7.5, 1.75, 2.0, 0.0, 9.5, 1.5)
    assert (a.data_in_MB, a.non_bonus_rchg_amt, a.bonus_rchg_amt, a.bonus_rchg_cnt) == (50.25, 5.0, 248.5, 2.5)
    assert (a.net_arpu_pos_subs, a.net_arpu_neg_subs, a.ratio_pos_net_arpu_subs, a.net_arpu, a.aon) == \
        (200.5, None, 0.5, 200.5, 260.0)
    b = found["MP", "25"]
    assert (b.data_in_MB, b.non_bonus_rchg_amt, b.net_arpu_neg_subs, b.aon) == (2.5, 10.0, -1.5, 500.0)


def test_stages_leave_files_for_people_and_jobs(spark, scratch, standard_amounts):
    for folder, rows in FEEDS.items():
        write(scratch, folder, rows)
    profile_from_text(spark, scratch, standard_amounts, f"{scratch}/out")
    kpis = sorted(r.value for r in spark.read.text(f"{scratch}/out/kpis/circle=KL").collect())
    assert kpis[0] == "9000000001,25_149,15.0,3.5,4.0,0.0,19.0,3.0,100.5,10,323,1,3,200.5,400"
    report = [r.value for r in spark.read.text(f"{scratch}/out/report/KL").collect()]
    assert report[0].startswith("rchg_p,size,local_og") and len(report) == 2
    bad = spark.read.parquet(f"{scratch}/out/recharges/is_valid=false")
    assert sorted(r.reason for r in bad.collect()) == ["bad_amount", "bad_date"]


def test_revenue_per_plan(spark, scratch):
    profile = "a|b|{}|{}|phone|x|y|z|HIGH".format
    write(scratch, "arpu_monthly/bill_month=2014-10-01", ["9000000001|10|4|300"])
    write(scratch, "arpu_monthly/bill_month=2014-11-01",
          ["9000000001|250.5|200|400", "9000000001|250.5|200|400", "9000000002||100|400", "9000000003|5|5|1", "bad|1"])
    write(scratch, "profile_snapshots/snapshot_date=2014-11-06",
          [profile("919000000001", "P1"), profile("9000000001", "P1"), profile("9000000001", "p1 "),
           profile("9000000002", "P1"), profile("9000000003", ""), profile("12345", "P9")])
    write(scratch, "profile_snapshots/snapshot_date=2014-12-06", [profile("9000000001", "LATER")])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in plan_revenue_from_text(spark, scratch).collect()}
    october, november = dt.date(2014, 10, 1), dt.date(2014, 11, 1)
    assert found == {("P1", october): (1, 10.0, 4.0), ("p1 ", october): (1, 10.0, 4.0), ("P1", november): (2, 250.5, 150.0),
                     ("p1 ", november): (1, 250.5, 200.0), (None, november): (1, 5.0, 5.0)}
