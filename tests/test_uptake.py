"""Take-up of bonus products on small made-up purchases, with results worked out by hand."""

import datetime as dt
from itertools import combinations

from prepaidlens.operators import itemsets as I
from prepaidlens.operators import uptake as U
from prepaidlens.operators.lift import first_purchases

RECHARGE = "circle string, msisdn string, event_date date, amount bigint, is_bonus boolean"


def test_waits_and_the_share_still_waiting(spark):
    day = lambda d: dt.date(2014, 11, d)
    rows = [("KL", "a", day(1), 25, True), ("KL", "a", day(1), 25, True), ("KL", "a", day(3), 10, False),
            ("KL", "b", day(27), 25, True), ("KL", "c", day(5), 25, True), ("KL", "c", day(10), 30, True)]
    waits = U.recharge_waits(spark.createDataFrame(rows, RECHARGE), day(30))
    assert sorted(tuple(r)[1:] for r in waits.collect()) == [
        ("a", 25, 2, True), ("b", 25, 3, False), ("c", 25, 5, True), ("c", 30, 20, False)]
    curve = {r.day: (r.n_waiting, r.n_ended, round(r.share_waiting, 6)) for r in U.share_still_waiting(waits).collect()}
    assert curve == {2: (3, 1, 0.666667), 5: (1, 1, 0.0)}


def test_spending_is_compared_with_like_subscribers(spark):
    """Buyer a and others b, c had one recharge in September; buyer d had two, like nobody else; e bought before."""
    on = lambda month: dt.date(2014, month, 5)
    rows = [("KL", k, on(9), 10, False) for k in "abcdd"] + [("KL", "e", on(9), 25, True)]
    rows += [("KL", k, on(10), 25, True) for k in "ade"]
    rows += [("KL", "a", on(11), 25, True), ("KL", "a", on(11), 10, False), ("KL", "b", on(11), 20, False)]
    subscribers = spark.createDataFrame([("KL", k) for k in "abcdef"], "circle string, msisdn string")
    got = U.spend_effect(spark.createDataFrame(rows, RECHARGE), subscribers, *[dt.date(2014, m, 1) for m in (9, 10, 11)])
    # a: 35 - 10 = 25, standard 0; b and c: 10 and -10, so 0 is expected.
    assert [tuple(r) for r in got.collect()] == [("KL", 25, 1, 25.0, 0.0, 25.0, 0.0)]


def test_profile_groups_count_each_subscriber_once(spark):
    subscribers = spark.createDataFrame([("KL", "a"), ("KL", "b")], "circle string, msisdn string")
    profiles = spark.createDataFrame([("a", "P1", "smart", None), ("a", "P2", "smart", None), ("b", "P1", None, "high")],
                                     "msisdn string, plan_code string, handset_class string, value_band string")
    got = {tuple(r)[1:5]: tuple(r)[5:] for r in
           U.uptake_by_profile(subscribers, subscribers.where("msisdn = 'a'"), profiles).collect()}
    assert got["", None, None, None] == (2, 1, 0.5)
    assert got["plan_code", "P1", None, None] == (2, 1, 0.5) and got["plan_code", "P2", None, None] == (1, 1, 1.0)
    assert got["handset_class", None, None, None] == (1, 0, 0.0)
    assert got["value_band", None, None, None] == (1, 1, 1.0)
    assert len(got) == 1 + 2 + 2 + 2 + 3 + 3 + 2 + 3


def _patterns(sequence):
    """Every non-empty pattern that a sequence of sets follows."""
    found = {()}
    for items in sequence:
        parts = [p for n in range(1, len(items) + 1) for p in combinations(sorted(items), n)]
        found |= {pattern + (part,) for pattern in found for part in parts}
    return found - {()}


def test_frequent_sequences_equal_enumeration(spark):
    bought = {"a": [(3, 25), (9, 149), (9, 14), (12, 25)], "b": [(1, 25), (2, 149)], "c": [(5, 149), (6, 25)],
              "d": [(7, 14), (7, 25), (7, 149)], "e": [(1, 9)]}
    rows = [("KL", k, dt.date(2014, 11, d), amount) for k, events in bought.items() for d, amount in events]
    rows.append(("MP", "x", dt.date(2014, 11, 1), 5))
    purchases = first_purchases(spark.createDataFrame(rows, "circle string, msisdn string, event_date date, amount bigint"))
    sequences = U.uptake_sequences(purchases).checkpoint()
    own = {r.msisdn: r.sequence for r in sequences.collect()}
    assert own["a"] == [[25], [14, 149]] and own["d"] == [[14, 25, 149]]
    freq = {}
    for key in bought:
        for pattern in _patterns(own[key]):
            freq[pattern] = freq.get(pattern, 0) + 1
    got = {(r.circle, tuple(map(tuple, r.pattern))): r.freq for r in U.frequent_sequences(sequences, 0.4).collect()}
    assert got == {("KL", p): n for p, n in freq.items() if n >= 2} | {("MP", ((5,),)): 1}


def test_offers_against_the_most_bought_amounts(spark):
    baskets = spark.createDataFrame([("KL", "a", [25]), ("KL", "b", [25, 49]), ("KL", "c", [0, 49, 99]), ("KL", "d", [0, 25])],
                                    "circle string, msisdn string, items array<bigint>")
    offers = spark.createDataFrame([("KL", "a", 99, 1), ("KL", "a", 49, 2), ("KL", "c", 25, 1)],
                                   "circle string, msisdn string, amount bigint, rank int")
    popular = I.popular_offers(baskets, offers)
    assert sorted(tuple(r) for r in popular.collect()) == [("KL", "a", 49, 1), ("KL", "a", 99, 2), ("KL", "c", 25, 1)]
    purchases = spark.createDataFrame([("KL", "a", 49), ("KL", "a", 49), ("MP", "c", 25)],
                                      "circle string, msisdn string, amount bigint")
    assert sorted(tuple(r) for r in I.offers_taken(offers, popular, purchases).collect()) == [
        ("KL", 1, 2, 0, 0.0, 1, 0.5), ("KL", 2, 1, 1, 1.0, 0, 0.0)]
