"""Streaming jobs over landing files written by the test, with a restart
between waves. All rows are made up for the test."""

import contextlib
import datetime as dt
import io
import os

import pytest

from prepaidlens.sources import ingest
from prepaidlens.sources.tables import SCHEMAS
from prepaidlens.streaming import recharges as SR
from prepaidlens.streaming import voice as SV

T = dt.datetime(2014, 11, 3, 10, 0, 0)

WAVES = [
    [(1, "9000000001", "KL", "2014-11-02 09:00:00", "25.0", "APP", T),
     (2, "919000000002", "KL", "2014-11-02 10:00:00", "60", "APP", T),
     (3, "12345", "MP", "2014-11-31 10:00:00", "25", "APP", T)],          # impossible day
    [(1, "9000000001", "KL", "2014-11-02 09:00:00", "25.0", None, T + dt.timedelta(days=2)),
     (4, "9000000001", "KL", "2014-10-20 09:00:00", "49.9", "WEB", T + dt.timedelta(days=3)),
     (5, "9000000005", "MP", "2014-11-04", "N/A", "WEB", T + dt.timedelta(days=3))],
    [(6, "9000000006", "MP", "2014-11-05 08:00:00", "0", "USSD", T + dt.timedelta(days=5)),
     (2, "919000000002", "KL", "2014-11-02 10:00:00", "60", "APP", T + dt.timedelta(days=6))],
]

STANDARD = [("KL", "KL", 60), ("MP", "MP", 5)]


def _land(spark, landing, i, rows):
    spark.createDataFrame(rows, SCHEMAS["recharge_events"]).coalesce(1).write.parquet(
        os.path.join(landing, f"a{i:03d}"))


def _run_in_two_waves(spark, scratch, job):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, 0, WAVES[0])
    job(f"{landing}/*")
    for i, rows in enumerate(WAVES[1:], start=1):
        _land(spark, landing, i, rows)
    return job(f"{landing}/*")


def _all_rows(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], SCHEMAS["recharge_events"])


def test_stream_ingest_equals_batch_ingest(spark, scratch):
    out = os.path.join(scratch, "out")
    got = _run_in_two_waves(spark, scratch, lambda land: SR.ingest_recharge_stream(spark, land, out))
    want = ingest.typed_recharges(_all_rows(spark))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    first = {r["txn_id"]: r for r in got.collect()}
    assert first[1]["received_at"] == T and first[1]["channel"] == "APP"
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["bad_amount", "bad_date"]


def test_stream_daily_totals_count_each_recharge_once(spark, scratch):
    std = spark.createDataFrame(STANDARD, SCHEMAS["standard_amounts"])
    out = os.path.join(scratch, "out")
    got = _run_in_two_waves(spark, scratch,
                            lambda land: SR.daily_recharge_totals_stream(spark, land, std, out))
    rows = {(r["circle"], str(r["event_date"]), r["recharge_class"]): (r["n_recharges"], r["amount"])
            for r in got.collect()}
    assert rows == {("KL", "2014-11-02", "bonus"): (1, 25), ("KL", "2014-11-02", "standard"): (1, 60),
                    ("KL", "2014-10-20", "bonus"): (1, 49), ("MP", "2014-11-05", "bonus"): (1, 0)}


def test_stream_bonus_baskets(spark, scratch):
    std = spark.createDataFrame(STANDARD, SCHEMAS["standard_amounts"])
    out = os.path.join(scratch, "out")
    got = _run_in_two_waves(spark, scratch, lambda land: SR.bonus_baskets_stream(spark, land, std, out))
    rows = {(r["circle"], str(r["month"]), r["msisdn"]): r["items"] for r in got.collect()}
    assert rows == {("KL", "2014-11-01", "9000000001"): [25], ("KL", "2014-10-01", "9000000001"): [49],
                    ("MP", "2014-11-01", "9000000006"): [0]}


def test_stream_voice_late_rows(spark, scratch):
    landing = os.path.join(scratch, "voice")
    rows = [("9000000001", "KL", "11-02-14", 1.0, None, 1.0, None, 2.0, 1.0, dt.datetime(2014, 11, 3, 23)),
            ("9000000001", "KL", "11-02-14", 1.0, 1.0, 1.0, None, 2.0, 1.0, dt.datetime(2014, 11, 4, 0)),
            ("9000000002", "KL", "", 1.0, 1.0, 1.0, None, 2.0, 1.0, dt.datetime(2014, 11, 4, 0))]
    spark.createDataFrame(rows, SCHEMAS["voice_usage"]).write.parquet(os.path.join(landing, "a000"))
    q = SV.late_row_split_stream(spark, f"{landing}/*", os.path.join(scratch, "late"))
    assert sorted(r["reason"] for r in q.collect()) == ["bad_date", "late"]
    totals = SV.monthly_voice_totals_stream(spark, f"{landing}/*", os.path.join(scratch, "totals"))
    (r,) = totals.collect()
    assert (r["local_og"], r["std_og"], r["isd_og"], r["total_og"]) == (2.0, 1.0, 0.0, 4.0)


def test_daily_totals_outlast_late_redeliveries(spark, scratch):
    """A re-delivery after 80 days counts once; a row landing long after newer ones still counts."""
    std = spark.createDataFrame(STANDARD, SCHEMAS["standard_amounts"])
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    first = (1, "9000000001", "KL", "2014-11-02 09:00:00", "25", "APP", T)
    waves = [[first], [(2, "9000000002", "KL", "2015-01-20", "25", "APP", T + dt.timedelta(days=79)),
                       (*first[:6], T + dt.timedelta(days=80))],
             [(3, "9000000003", "KL", "2014-11-02", "25", "APP", T + dt.timedelta(days=1))]]
    for i, rows in enumerate(waves):
        _land(spark, landing, i, rows)
        got = SR.daily_recharge_totals_stream(spark, f"{landing}/*", std, out)
    assert {(str(r["event_date"]), r["n_recharges"], r["amount"]) for r in got.collect()} == {
        ("2014-11-02", 2, 50), ("2015-01-20", 1, 25)}


def test_files_that_landed_together_are_one_batch(spark, scratch):
    """Many small files are merged in one micro-batch, with the same table as a result."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, rows in enumerate(WAVES):
        _land(spark, landing, i, rows)
    got = SR.ingest_recharge_stream(spark, f"{landing}/*", out)
    assert sorted(r["txn_id"] for r in got.collect()) == [1, 2, 4, 6]
    assert {r["batch_id"] for r in spark.read.parquet(f"{out}/table").collect()} == {0}


def _plans_written(monkeypatch, module):
    """Collects the plan of every frame that the module's jobs write."""
    plans, write = [], module.write_batch

    def noted(df, path, batch_id):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            df.explain()
        plans.append(text.getvalue())
        write(df, path, batch_id)
    monkeypatch.setattr(module, "write_batch", noted)
    return plans


def test_voice_batches_are_split_without_a_cached_copy(spark, scratch, monkeypatch):
    """One task reads a part of the landed files, not a cached copy several times as large."""
    plans, landing = _plans_written(monkeypatch, SV), os.path.join(scratch, "voice")
    rows = [("9000000001", "KL", "11-02-14", *[1.0] * 6, dt.datetime(2014, 11, day)) for day in (3, 4)]
    spark.createDataFrame(rows, SCHEMAS["voice_usage"]).write.parquet(os.path.join(landing, "a000"))
    out = os.path.join(scratch, "late")
    late = SV.late_row_split_stream(spark, f"{landing}/*", out)
    assert [r["received_at"].day for r in late.collect()] == [4]
    assert [r["received_at"].day for r in spark.read.parquet(f"{out}/table").collect()] == [3]
    assert len(plans) == 2 and not any("InMemoryTableScan" in p for p in plans)


def test_recharge_batches_are_merged_without_a_cached_copy(spark, scratch, monkeypatch):
    std = spark.createDataFrame(STANDARD, SCHEMAS["standard_amounts"])
    plans, out = _plans_written(monkeypatch, SR), os.path.join(scratch, "out")
    got = _run_in_two_waves(spark, scratch, lambda land: SR.daily_recharge_totals_stream(spark, land, std, out))
    assert sum(r["n_recharges"] for r in got.collect()) == 4
    assert len(plans) == 6 and not any("InMemoryTableScan" in p for p in plans)
