"""Text feed readers and writers, by round trip through a fresh folder.
All rows are made up for the test."""

import os

from prepaidlens.sources import sinks
from prepaidlens.sources.text_feeds import cast_fields, read_feed, scan_baskets, scan_kpi_csv


def _lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_circle_layouts(spark, scratch):
    kl, mp = os.path.join(scratch, "kl"), os.path.join(scratch, "mp")
    _lines(kl, ["919000000001,2014-11-02 09:00:00,25.0", "9000000001,2014-11-12"])
    _lines(mp, ["9000000002,x,2014-11-03,149,extra", "short"])
    a = read_feed(spark, kl, "recharges", "KL", keep_invalid=True).collect()
    assert [r["is_valid"] for r in a] == [True, False]
    assert a[0]["amount"] == "25.0"
    b = read_feed(spark, mp, "recharges", "MP").collect()
    assert [(r["msisdn"], r["event_time"], r["amount"]) for r in b] == [("9000000002", "2014-11-03", "149")]


def test_pipe_feed_and_casts(spark, scratch):
    path = os.path.join(scratch, "arpu")
    _lines(path, ["9000000001|250.5|200|400", "9000000002|x|1|2"])
    df = cast_fields(read_feed(spark, path, "arpu_feed", "KL", delimiter="|"),
                     {"gross_arpu": "double", "net_arpu": "double", "aon": "int"})
    assert [(r["gross_arpu"], r["aon"]) for r in df.collect()] == [(250.5, 400), (None, 2)]


def test_kpi_csv_round_trip(spark, scratch):
    row = ("9000000001", "25_149", 15.0, 3.0, 5.0, 1.0, 19.0, 3.0, 150.5, 10, 199, 1, 3, 200.0, 400)
    df = spark.createDataFrame([row], "msisdn string, rchg_p string, local_og double, std_og double, "
                               "onnet_og double, isd_og double, total_og double, sms double, data double, "
                               "non_bonus_rchg_amt long, bonus_rchg_amt long, n_bonus_rchg_cnt long, "
                               "bonus_rchg_cnt long, net_arpu double, aon int")
    path = os.path.join(scratch, "kpis")
    sinks.write_delimited(df, path)
    assert tuple(scan_kpi_csv(spark, path).first()) == row


def test_basket_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([("25,149",), ("49",)], "basket string")
    path = os.path.join(scratch, "baskets")
    sinks.write_lines(df, path, "basket")
    got = sorted(tuple(r["items"]) for r in scan_baskets(spark, path).collect())
    assert got == [("25", "149"), ("49",)]
