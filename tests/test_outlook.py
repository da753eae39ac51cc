"""Models carried from month to month: what must hold for any data, and a small hand-worked lift."""

import datetime as dt


from prepaidlens.config import USAGE_FEATURES
from prepaidlens.operators.churn import churn_features, fit_churn, mark_churned, score_churn
from prepaidlens.operators.lift import daily_sums, first_purchases, usage_lift
from prepaidlens.operators.segments import SegmentModel, segment_moves
from prepaidlens.plans import outlook_jobs

OCTOBER = dt.date(2014, 10, 1)


def test_lost_subscribers_have_the_higher_risk(spark, tables_dir):
    rows = outlook_jobs.churn_risk_scores(spark, tables_dir).toPandas()
    lost, kept = (rows.churn_risk[rows.churned == c].to_numpy() for c in (1, 0))
    higher = (lost[:, None] > kept).mean() + (lost[:, None] == kept).mean() / 2
    assert len(lost) >= 150 and len(kept) >= 150 and higher >= 0.65
    assert rows.churn_risk.between(0, 1).all() and not rows.duplicated(["circle", "msisdn"]).any()


def test_later_recharges_change_outcomes_only(spark):
    """Made-up subscribers a to d; only the outcome may read the month after."""
    kpis = spark.createDataFrame([("KL", k, *[v] * 11) for k, v in (("a", 1.0), ("b", 2.0), ("c", 9.0), ("d", 8.0))],
                                 f"circle string, msisdn string, {', '.join(f'{c} double' for c in USAGE_FEATURES)}, "
                                 "non_bonus_rchg_amt double, bonus_rchg_amt double, n_bonus_rchg_cnt double, bonus_rchg_cnt double")
    october = [("KL", k, dt.date(2014, 10, d)) for k, d in (("a", 1), ("b", 2), ("c", 30), ("d", 31), ("d", 3))]
    november = [("KL", "c", dt.date(2014, 11, 30)), ("KL", "d", dt.date(2014, 11, 1)), ("MP", "a", dt.date(2014, 11, 1))]

    def marked(events):
        recharges = spark.createDataFrame(events, "circle string, msisdn string, event_date date")
        return mark_churned(churn_features(kpis, recharges, OCTOBER), recharges, OCTOBER)

    learned = marked(october + november)
    assert {r.msisdn: (r.churned, r.days_quiet) for r in learned.collect()} == \
        {"a": (1, 31.0), "b": (1, 30.0), "c": (0, 2.0), "d": (0, 1.0)}
    model = fit_churn(learned)
    with_later, without = ({r.msisdn: r.churn_risk for r in score_churn(marked(e), model).collect()}
                           for e in (october + november, october))
    assert with_later == without and min(without["a"], without["b"]) > max(without["c"], without["d"])
    everyone_lost = fit_churn(marked(october))
    assert score_churn(learned, everyone_lost).count() == 4


def test_segment_moves(spark):
    model = SegmentModel(("x",), ((0.0,), (1.0,)))
    rows = [("a", 1, 0.1), ("a", 2, 0.9), ("b", 1, 0.5), ("b", 2, 0.2), ("c", 3, 1.0), ("d", 1, 0.0)]
    labelled = model.assign(spark.createDataFrame(rows, "msisdn string, month int, x double"))
    found = {tuple(r) for r in segment_moves(labelled, [1, 2, 3]).collect()}
    assert found == {(2, 1, 2, 1), (2, 1, 1, 1), (2, 1, 0, 1), (3, 2, 0, 1), (3, 1, 0, 1), (3, 0, 2, 1)}


def test_usage_lift(spark):
    day = lambda d, m=11: dt.date(2014, m, d)
    bonus = spark.createDataFrame(
        [("KL", "a", 25, day(10)), ("KL", "a", 25, day(20)), ("KL", "a", 49, day(20)), ("KL", "b", 25, day(3))],
        "circle string, msisdn string, amount long, event_date date")
    voice = spark.createDataFrame(
        [("KL", "a", day(9), 1.0), ("KL", "a", day(9), 1.0), ("KL", "a", day(10), 4.0), ("KL", "a", day(23), 8.0),
         ("KL", "a", day(24), 16.0), ("KL", "a", day(26, 10), 32.0), ("KL", "a", day(27, 10), None), ("MP", "b", day(3), 64.0)],
        "circle string, msisdn string, call_date date, total_og double")
    daily = daily_sums(voice, "call_date", {"minutes": "total_og"})
    found = {r.amount: (r.n_buyers, r.minutes_before, r.minutes_after)
             for r in usage_lift(first_purchases(bonus), [daily], ["minutes"]).collect()}
    assert found == {25: (2, 1.0, 6.0), 49: (1, 6.0, 24.0)}
