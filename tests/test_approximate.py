"""Sketch answers stay within their stated rank and relative errors of exact ones."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prepaidlens.operators import scaling, segments
from prepaidlens.plans import approx_jobs
from prepaidlens.plans.common import typed_recharges
from prepaidlens.plans.kpi_jobs import kpi_table


def assert_rank(values, found, share, accuracy):
    """``found`` is one of the values and its rank is within n / accuracy, plus one, of the wanted one."""
    ordered = sorted(values)
    slack = len(ordered) / accuracy + 1
    assert found in ordered
    assert bisect_left(ordered, found) - slack <= share * len(ordered) <= bisect_right(ordered, found) + slack


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_bounds_keep_their_rank_error_with_many_ties(spark, accuracy):
    values = [0.0] * 700 + [float(v * v % 997) for v in range(2_300)]
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double").repartition(5)
    found = {r["kpi"]: r for r in scaling.approx_percentile_bounds(df, ["x", "y"], accuracy=accuracy).collect()}
    assert_rank(values, found["x"]["p01"], 0.01, accuracy)
    assert_rank(values, found["x"]["p99"], 0.99, accuracy)
    assert found["y"]["p01"] is None and found["y"]["p99"] is None


def test_segment_quartiles_keep_their_rank_error(spark):
    rows = [(1 + v % 3, float(v * 7 % 501)) for v in range(1_500)]
    df = spark.createDataFrame(rows, "segment int, v double")
    for r in segments.approx_segment_quantiles(df, ["v"], accuracy=50).collect():
        own = [v for s, v in rows if s == r["segment"]]
        for share, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert_rank(own, r[name], share, 50)


def test_distinct_rechargers_are_near_the_exact_count(spark, small_tables_dir):
    exact = {(r["circle"], r["month"]): r["n"] for r in typed_recharges(spark, small_tables_dir).groupBy(
        "circle", F.trunc("event_date", "month").alias("month")).agg(F.countDistinct("msisdn").alias("n")).collect()}
    found = {(r["circle"], r["month"]): r["n_subscribers_est"]
             for r in approx_jobs.approx_distinct_rechargers(spark, small_tables_dir).collect()}
    assert found.keys() == exact.keys()
    for key, n in exact.items():
        assert found[key] == pytest.approx(n, rel=0.05, abs=1)  # five standard errors


def test_combination_medians_and_top_sizes(spark, small_tables_dir):
    rows = kpi_table(spark, small_tables_dir).select("circle", "rchg_p", "net_arpu").collect()
    arpu = defaultdict(list)
    for circle, combo, value in rows:
        arpu[circle, combo] += [] if value is None else [value]
    medians = approx_jobs.approx_combo_arpu_median(spark, small_tables_dir).collect()
    assert {(r["circle"], r["rchg_p"]): r["n"] for r in medians} == {k: len(v) for k, v in arpu.items()}
    for r in medians:
        if r["n"]:
            assert_rank(arpu[r["circle"], r["rchg_p"]], r["median_net_arpu"], 0.5, approx_jobs.ACCURACY)

    sizes = Counter((r["circle"], r["rchg_p"]) for r in rows)
    want = {(c, p, n) for circle in {c for c, _ in sizes}
            for (c, p), n in sorted(((k, n) for k, n in sizes.items() if k[0] == circle),
                                    key=lambda x: (-x[1], x[0][1]))[:3]}
    assert {tuple(r) for r in approx_jobs.approx_top_combos(spark, small_tables_dir, k=3).collect()} == want
