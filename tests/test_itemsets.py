"""Itemsets, rules and offers on made-up baskets, worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from prepaidlens.operators import itemsets as I
from prepaidlens.operators.baskets import tagged_baskets
from prepaidlens.plans.itemset_jobs import rules_from_basket_files

BASKETS = "circle string, msisdn string, items array<bigint>"


def test_rules_from_files_of_any_circle(spark, scratch):
    files = {"circle=KL": ["25", "149,25", "25,149", "14"], "circle=NORTH": ["7,9", "9,7,7", ""]}
    for folder, lines in files.items():
        os.makedirs(f"{scratch}/{folder}/month=11")
        with open(f"{scratch}/{folder}/month=11/part-0.txt", "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
    found = {(r.circle, tuple(r.antecedent), r.consequent): (r.freq, r.confidence, r.lift)
             for r in rules_from_basket_files(spark, scratch).collect()}
    assert found == {
        ("KL", (25,), 149): (2, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        ("KL", (149,), 25): (2, 1.0, pytest.approx(4 / 3)),
        ("NORTH", (7,), 9): (2, 1.0, 1.5), ("NORTH", (9,), 7): (2, 1.0, 1.5)}


@pytest.fixture(scope="module")
def baskets(spark):
    rows = [("KL", f"k{i}", b) for i, b in enumerate([[25]] * 5 + [[25, 149]] * 3 + [[25, 49]] + [[49, 149]] * 2 + [[0, 25]])]
    rows += [("MP", "m0", [149]), ("MP", "m1", [25, 149])]
    return spark.createDataFrame(rows, BASKETS).checkpoint()


def test_offers_come_from_the_best_rule(baskets):
    sizes = baskets.groupBy("circle").agg(F.count(F.lit(1)).alias("n"))
    rules = I.association_rules(I.itemsets_by_circle(baskets, 0.01), sizes)
    offers = I.member_offers(baskets, I.basket_offers(baskets, rules))
    found = {}
    for r in offers.orderBy("circle", "msisdn", "rank").collect():
        found.setdefault((r.circle, r.msisdn), []).append((r.rank, r.amount, round(r.score, 4)))
    # Of ten KL baskets with 25, three hold 149, one 49 and one 0, which is never offered.
    assert found["KL", "k0"] == found["KL", "k4"] == [(1, 149, 0.3), (2, 49, 0.1)]
    # 149 is in two of three baskets with 49, 49 in two of five with 149.
    assert found["KL", "k8"] == [(1, 149, round(2 / 3, 4))] and found["KL", "k5"] == [(1, 49, 0.4)]
    assert found["KL", "k9"] == [(1, 25, 0.6)] and found["KL", "k11"] == found["KL", "k0"]
    assert found["MP", "m0"] == [(1, 25, 0.5)] and ("MP", "m1") not in found


def test_rare_repeat_purchases_do_not_lengthen_baskets(spark):
    rows = [("KL", f"k{i}", 25, 2) for i in range(30)] + [("KL", "bulk", 25, 50_000), ("KL", "bulk", 9, 3), ("KL", "x", 8, 1)]
    counts = spark.createDataFrame(rows, "circle string, msisdn string, amount long, n long")
    kept = {(r.msisdn, r.amount): r.n for r in I.keep_frequent_tags(counts, 0.1).collect()}
    assert len(kept) == len(rows) and kept["bulk", 25] == 2 and kept["bulk", 9] == kept["x", 8] == 0
    found = {r.msisdn: r["items"] for r in tagged_baskets(I.keep_frequent_tags(counts, 0.1)).collect()}
    assert len(found) == 32 and found["bulk"] == ["25_1", "25_2"] and found["x"] == []


def test_no_baskets_give_no_itemsets(spark):
    empty = spark.createDataFrame([], BASKETS)
    assert I.itemsets_by_circle(empty).collect() == []
