import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepaidlens.functions.aggregates import exact_quantiles, value_bucket
from prepaidlens.functions.amounts import truncated_amount
from prepaidlens.functions.dates import (
    event_day_text,
    parse_compact_date,
    parse_iso_date,
    parse_mdy_date,
    relative_week,
)
from prepaidlens.functions.keys import key_is_canonical, key_kind, normalize_key


def test_key_normalisation_and_kind(spark):
    rows = [("919000000001",), ("09000000001",), ("+919000000001",), ("9000000001",),
            ("12345",), ("9000000001 ",), ("",)]
    df = spark.createDataFrame(rows, "k string").select(
        "k", normalize_key("k").alias("n"), key_kind("k").alias("kind"),
        key_is_canonical("k").alias("ok"))
    got = {r["k"]: (r["n"], r["kind"], r["ok"]) for r in df.collect()}
    assert got["919000000001"] == ("9000000001", "prefixed", False)
    assert got["09000000001"] == ("9000000001", "prefixed", False)
    assert got["+919000000001"] == ("9000000001", "prefixed", False)
    assert got["9000000001"] == ("9000000001", "bare", True)
    assert got["12345"] == ("0000000000", "short", False)
    # a trailing space is kept: the last 10 characters include it
    assert got["9000000001 "] == ("000000001 ", "prefixed", False)
    assert got[""] == ("0000000000", "short", False)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+ a", max_size=14), min_size=1, max_size=20))
def test_normalisation_is_idempotent(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    once = df.select(normalize_key("k").alias("n"))
    twice = once.select("n", normalize_key("n").alias("nn"))
    for r in twice.collect():
        assert r["n"] == r["nn"] and len(r["n"]) == 10


def test_strict_date_parsers(spark):
    df = spark.createDataFrame(
        [("2014-11-02 09:00:00", "20141102", "11-02-14"),
         ("2014-11-31 07:32:44", "20141131", "11-31-14"),
         ("2014-11-02T09:00:00", "2014110", "1-02-14"),
         ("", "", ""),
         ("2014-11-12", "20140229", "02-29-16")],
        "ts string, compact string, mdy string")
    out = df.select(parse_iso_date(event_day_text("ts")).alias("a"),
                    parse_compact_date("compact").alias("b"),
                    parse_mdy_date("mdy").alias("c")).collect()
    assert out[0] == (dt.date(2014, 11, 2), dt.date(2014, 11, 2), dt.date(2014, 11, 2))
    assert out[1] == (None, None, None)          # 31 November does not exist
    assert out[2] == (None, None, None)          # wrong shapes
    assert out[3] == (None, None, None)
    assert out[4] == (dt.date(2014, 11, 12), None, dt.date(2016, 2, 29))


def test_amount_truncation(spark):
    vals = ["25.0", "49.9", "0", "-0.5", "-25.9", "149", "", "N/A", "1e3", "25.", ".5",
            "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = [r[0] for r in df.select(truncated_amount("a")).collect()]
    assert got == [25, 49, 0, 0, -25, 149, None, None, None, None, None, None]


def test_relative_weeks_floor(spark):
    anchor = dt.date(2014, 11, 1)
    offsets = [-22, -21, -1, 0, 6, 7, 27, 28]
    df = spark.createDataFrame([(anchor + dt.timedelta(days=o),) for o in offsets], "d date")
    weeks = [r[0] for r in df.select(relative_week("d", anchor)).collect()]
    assert weeks == [-4, -3, -1, 0, 0, 1, 3, 4]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_quantiles_interpolate(spark, partitions):
    df = spark.createDataFrame([("a", float(v)) for v in (0, 10, 20, 30, 1000)]
                               + [("b", float(v)) for v in (0, 10, 20, 35)]
                               + [("c", None)], "g string, v double").repartition(partitions)
    q = exact_quantiles(df, ["g"], "v", {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})
    got = {r["g"]: r for r in q.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["p01"] == pytest.approx(0.4)
    assert got["a"]["p99"] == pytest.approx(961.2)
    assert (got["b"]["p25"], got["b"]["p50"], got["b"]["p75"]) == pytest.approx((7.5, 15.0, 23.75))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60),
       st.sampled_from([0.01, 0.25, 0.5, 0.99]))
def test_exact_quantiles_match_numpy(spark, values, p):
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double").repartition(4)
    got = exact_quantiles(df, ["g"], "v", {"q": p}).first()["q"]
    assert got == pytest.approx(float(np.quantile(values, p)), rel=1e-9, abs=1e-6)


def test_exact_quantiles_with_mostly_equal_values(spark):
    values = [0.0] * 900 + [float(v) ** 3 / 7 for v in range(-50, 50)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double").repartition(5)
    probs = {f"p{i}": i / 100 for i in (0, 1, 3, 50, 96, 99, 100)}
    got = exact_quantiles(df, ["g"], "v", probs).first()
    assert [got[name] for name in probs] == pytest.approx(list(np.quantile(values, list(probs.values()))))


def test_value_buckets_never_fall(spark):
    values = [float("-inf"), -1e300, -2.0, -1.0, -1e-300, 0.0, 5e-324, 1.0, 1.5, 1e300, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(value_bucket(F.col("v")))
    buckets = [r[0] for r in df.collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) == len(buckets)


def test_no_python_evaluation_in_parsers(spark):
    df = spark.createDataFrame([("2014-11-02", "25.0", "919000000001")], "d string, a string, k string")
    plan = df.select(parse_iso_date("d"), truncated_amount("a"), normalize_key("k"),
                     F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
