import numpy as np
import pytest

from prepaidlens.operators import scaling as S
from prepaidlens.operators import segments as G


def _blobs(spark, n=40, seed=7):
    rng = np.random.default_rng(seed)
    centres = [(0.1, 0.1), (0.9, 0.1), (0.5, 0.9)]
    rows = [(f"k{i}", float(cx + rng.normal(0, 0.02)), float(cy + rng.normal(0, 0.02)))
            for i, (cx, cy) in enumerate(centres * n)]
    return spark.createDataFrame(rows, "msisdn string, a double, b double"), centres


def test_elbow_k1_is_total_sum_of_squares(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "a double, b double")
    curve = {r["k"]: r["wss"] for r in G.kmeans_elbow(df, ["a", "b"], ks=[1, 2]).collect()}
    assert curve[1] == pytest.approx(104.0)
    assert curve[2] == pytest.approx(4.0)


def test_fits_leave_caching_to_mllib(spark, monkeypatch):
    """MLlib decodes a frame that is cached already in every iteration."""
    fit, cached = G.KMeans.fit, []
    monkeypatch.setattr(G.KMeans, "fit", lambda self, df: cached.append(df.storageLevel.useMemory) or fit(self, df))
    df, _ = _blobs(spark, n=5)
    G.kmeans_elbow(df, ["a", "b"], ks=[2, 3])
    G.fit_segments(df, ["a", "b"], k=3)
    assert cached == [False] * 3


def test_segments_recover_blobs_and_hold_invariants(spark):
    df, centres = _blobs(spark)
    model, mllib_model = G.fit_segments(df, ["a", "b"], k=3)
    # labels follow ascending centre order, feature by feature
    assert list(model.centres) == sorted(model.centres)
    for got, want in zip(model.centres, sorted(centres)):
        assert got == pytest.approx(want, abs=0.02)
    labelled = G.label_with_model(df, model, mllib_model, ["a", "b"]).toPandas()
    pts = labelled[["a", "b"]].to_numpy()
    cs = np.array(model.centres)
    nearest = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(-1).argmin(1) + 1
    assert (nearest == labelled["segment"].to_numpy()).all()
    for s in range(1, 4):
        members = pts[labelled["segment"].to_numpy() == s]
        assert members.mean(0) == pytest.approx(cs[s - 1], abs=1e-9)
    # assigning with the saved centres gives the same labels
    again = model.assign(df).toPandas().sort_values("msisdn")
    assert (again["segment"].to_numpy() == labelled.sort_values("msisdn")["segment"].to_numpy()).all()


def test_scaling_examples(spark):
    df = spark.createDataFrame([(float(v), 3.0 if i < 2 else None) for i, v in enumerate([0, 10, 20, 30, 1000])],
                               "x double, y double")
    bounds = S.ScalingBounds.fit(df, ["x", "y"])
    assert bounds.bounds["x"] == pytest.approx((0.4, 961.2))
    scaled = S.normalize(df, bounds, ["x", "y"]).collect()
    assert [r["x"] for r in scaled] == pytest.approx([0.0, 0.009992, 0.020400, 0.030808, 1.0], abs=1e-6)
    assert [r["y"] for r in scaled] == [0.0, 0.0, None, None, None]


def test_segment_categories_other_bucket(spark):
    rows = [(1, f"c{i}") for i in range(9) for _ in range(9 - i)] + [(2, "x"), (2, "y")]
    df = spark.createDataFrame(rows, "segment int, rchg_p string")
    got = {(r["segment"], r["level"]): r["n"] for r in G.segment_categories(df).collect()}
    assert got[(1, "(Other)")] == 3 + 2 + 1
    assert sum(n for (s, _), n in got.items() if s == 1) == len([r for r in rows if r[0] == 1])
    assert got[(2, "x")] == 1 and (2, "(Other)") not in got


def test_summary_quartiles(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (0, 10, 20, 35)] + [(2, None)],
                               "segment int, v double")
    rows = {(r["segment"], r["kpi"]): r for r in G.segment_summary(df, ["v"]).collect()}
    r = rows[(1, "v")]
    assert (r["min_v"], r["q1"], r["median"], r["mean"], r["q3"], r["max_v"]) == \
        pytest.approx((0, 7.5, 15, 16.25, 23.75, 35))
    assert rows[(2, "v")]["q1"] is None and rows[(2, "v")]["min_v"] is None


def test_stand_in_segments(spark):
    df = spark.createDataFrame([("9000000007",), ("9000000008",)], "msisdn string")
    got = [r["segment"] for r in G.stand_in_segments(df).orderBy("msisdn").collect()]
    assert got == [8, 1]
