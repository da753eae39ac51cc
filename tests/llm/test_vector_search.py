"""Nearest neighbours against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from prepaidlens.llm.vector_search import nearest, rotation, scan


def test_neighbours_equal_full_comparison(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=12).tolist()) for i in range(300)]
    rows += [(300, None), (310, [0.0] * 12), (320, [float("nan")] * 12), (330, [None] * 12), (5, rows[10][1]), (10, rows[10][1])]
    got = {}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in nearest(frame, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    usable = [(i, np.array(v)) for i, v in rows if i not in (300, 310, 320, 330)]
    assert set(got) == {i for i, _ in usable if i % 10 == 0}
    for q in (0, 20, 290):
        vector = rows[q][1]
        want = sorted((float(np.sqrt(((v - vector) ** 2).sum())), i) for i, v in usable if i != q)[:10]
        assert [(i, round(s, 9)) for _, i, s in sorted(got[q])] == [(i, round(s, 9)) for s, i in want]
    assert len(got[10]) == 20  # the repeated row asks as well


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]
    assert nearest(few.where("false"), F.lit(True)).count() == 0


def test_many_lists_find_nearly_all_neighbours(spark):
    """Evenly spread vectors, a third of which are copies of one, over some thirty lists."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    vectors[::3] = vectors[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((round(r["score"], 9), r["vec_id"]))
    hits = 0
    for q in range(0, 3000, 50):
        exact = np.sqrt(((vectors - vectors[q]) ** 2).sum(1)).round(9)
        want = sorted((d, i) for i, d in enumerate(exact.tolist()) if i != q)[:10]
        assert len(got[q]) == 10 and got[q] == sorted(got[q])
        assert all(exact[i] == d for d, i in got[q])
        if q % 3 == 0:
            assert got[q] == want
        hits += len({i for _, i in want} & {i for _, i in got[q]})
    assert hits >= 0.9 * 600


def test_scan_abandons_most_far_rows_and_keeps_near_ones():
    rng = np.random.default_rng(3)
    turn = rotation(64)
    query = rng.normal(size=(1, 64))
    near, far = query + 0.5 * rng.normal(size=(200, 64)), rng.normal(size=(5000, 64))
    bound = np.sort(((near - query) ** 2).sum(1))[[-1]]
    kept = scan(query @ turn, np.concatenate([near, far]) @ turn, bound)[1]
    assert (kept < 200).sum() >= 196
    assert (kept >= 200).sum() == 0
