"""Hand-sized inputs with known answers: boundaries and degenerate cases."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import round_half_even
from feedlens.functions.stats import student_t_two_sided_p
from feedlens.operators import cleaning, describe, distributions, metrics, ttest
from feedlens.sources import FEED_ACTIONS_SCHEMA


def T(s):
    return dt.datetime.fromisoformat(s)


# A made-up action log: every value below is invented for the test.
EVENTS = [
    ("2023-12-31 23:59:59", 1, 10, "view", 2),
    ("2024-01-01 00:00:00", 1, 10, "view", 2),
    ("2024-01-01 00:01:00", 1, 10, "like", 2),
    ("2024-01-01 09:00:00", 1, 11, "view", 2),
    ("2024-01-01 10:00:00", 2, 11, "view", 3),
    ("2024-01-01 11:00:00", 3, 11, "view", 1),
    ("2024-01-02 08:00:00", 4, 11, "like", 3),
    ("2024-01-03 12:00:00", 2, 12, "view", 3),
    ("2024-01-03 23:59:59", 2, 12, "like", 3),
    ("2024-01-04 00:00:00", 2, 13, "view", 3),
]


@pytest.fixture
def log(spark):
    rows = []
    for t, u, p, a, g in EVENTS:
        rows.append((u, p, a, T(t), 0, 30, "C", "City", "iOS", "organic", g, T(t) + dt.timedelta(seconds=5)))
    # Odd rows: a redelivery, an exact copy, a non-standard spelling and a NULL action.
    rows.append((1, 11, "view", T("2024-01-01 09:00:00"), 0, 30, "C", "City", "iOS", "organic", 2, T("2024-01-03 09:00:00")))
    rows.append(rows[4])
    rows.append((2, 12, " Like\t", T("2024-01-03 23:59:59"), 0, 30, "C", "City", "iOS", "organic", 3, T("2024-01-04 00:00:09")))
    rows.append((2, 12, None, T("2024-01-03 10:00:00"), 0, 30, "C", "City", "iOS", "organic", 3, T("2024-01-03 10:00:09")))
    return spark.createDataFrame(rows, FEED_ACTIONS_SCHEMA)


def test_user_ctr_window_arms_and_zero_views(log):
    clean = cleaning.clean_actions(log)
    got = {tuple(r) for r in metrics.user_ctr(clean, "2024-01-01", "2024-01-03", [2, 3]).collect()}
    assert got == {(1, 2, 1, 2, 0.5), (2, 3, 1, 2, 0.5), (4, 3, 1, 0, None)}


def test_arm_shares_sum_to_100(log):
    units = metrics.user_ctr(cleaning.clean_actions(log), "2024-01-01", "2024-01-03", [2, 3])
    rows = {r["exp_group"]: r["share_pct"] for r in describe.arm_balance(units).collect()}
    assert rows[2] == pytest.approx(100 / 3) and rows[3] == pytest.approx(200 / 3)


def test_daily_metrics_inner_join_and_whole_history(log):
    clean = cleaning.clean_actions(log)
    valid = cleaning.valid_actions(log)
    act = metrics.daily_activity(clean, "2024-01-01", "2024-01-03")
    posts = metrics.daily_new_posts(metrics.post_first_seen(valid))
    got = sorted(tuple(r) for r in metrics.daily_metrics(act, posts, "2024-01-01", "2024-01-03").collect())
    assert got == [
        (dt.date(2024, 1, 1), 3, 1, 4, 0.25, 0.333, 1.333, 1),
        (dt.date(2024, 1, 3), 1, 1, 1, 1.0, 1.0, 1.0, 1),
    ]
    all_days = metrics.daily_metrics(act, posts, "2024-01-01", "2024-01-03", how="all_days")
    jan2 = [tuple(r) for r in all_days.collect() if r["day"] == dt.date(2024, 1, 2)]
    assert jan2 == [(dt.date(2024, 1, 2), 1, 1, 0, None, 1.0, 0.0, 0)]


def test_copies_collapse_to_earliest_delivery(log):
    clean = cleaning.clean_actions(log).where((F.col("user_id") == 1) & (F.col("post_id") == 11))
    rows = clean.collect()
    assert len(rows) == 1 and rows[0]["ingest_time"] == T("2024-01-01 09:00:05")


def test_quarantine_keeps_raw_record(log):
    rows = cleaning.quarantined_records(log).collect()
    assert len(rows) == 1 and rows[0]["action"] is None and rows[0]["reason"] == "null_action"


def test_round_half_even(spark):
    got = spark.range(1).select(
        round_half_even(F.lit(1.0) / 16).alias("a"), round_half_even(F.lit(3.0) / 16).alias("b")
    ).first()
    assert got["a"] == 0.062 and got["b"] == 0.188


def test_welch_against_closed_forms(spark):
    rows = [("a", float(x)) for x in [1, 2, 3, 4, 5]] + [("b", float(x)) for x in [2, 4, 6, 8, 10]]
    df = spark.createDataFrame(rows, "arm string, v double")
    r = ttest.welch_ttest(df, "v", "arm", "a", "b").first()
    assert r["t"] == pytest.approx(-1.897367, abs=1e-6)
    assert r["dof"] == pytest.approx(5.882353, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.107531, abs=1e-6)
    swapped = ttest.welch_ttest(df, "v", "arm", "b", "a").first()
    assert swapped["t"] == pytest.approx(-r["t"]) and swapped["p_value"] == pytest.approx(r["p_value"])
    tails = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (0.0, 7.0)], "t double, dof double").select(
        student_t_two_sided_p(F.col("t"), F.col("dof")).alias("p")
    )
    ps = [r["p"] for r in tails.collect()]
    assert ps == pytest.approx([0.5, 1 - 2 / math.sqrt(6), 1.0], abs=1e-12)


def test_welch_undefined_cases(spark):
    rows = [("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", 3.0)]
    df = spark.createDataFrame(rows, "arm string, v double")
    assert ttest.welch_ttest(df, "v", "arm", "a", "b").first()["p_value"] is None
    assert ttest.welch_ttest(df, "v", "arm", "a", "c").first()["p_value"] is None


def test_rejection_rate_counts_undefined(spark):
    df = spark.createDataFrame([(0.01,), (0.05,), (0.051,), (None,)], "p_value double")
    r = ttest.rejection_rate(df, 0.05).first()
    assert (r["tests"], r["n_rejected"], r["n_undefined"], r["rejection_pct"]) == (4, 2, 1, 50.0)


def test_histogram_auto_bins_match_numpy(spark):
    vals = [0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = describe.histogram(df, "x").orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins="auto")
    assert [r["n"] for r in rows] == list(counts) == [2, 1, 2, 3]
    assert [r["lower"] for r in rows] + [rows[-1]["upper"]] == pytest.approx(list(edges))


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = describe.histogram(df, "x").collect()
    assert [(r["lower"], r["upper"], r["n"]) for r in rows] == [(1.5, 2.5, 2)]


def test_correlation_pairs(spark):
    rows = [(1.0, 2.0, 4.0, 5.0, 1.0), (2.0, 4.0, 3.0, 5.0, None), (3.0, 6.0, 2.0, 5.0, 2.0), (4.0, 8.0, 1.0, 5.0, 4.0)]
    df = spark.createDataFrame(rows, "x double, doubled double, reversed double, constant double, gappy double")
    cols = ["x", "doubled", "reversed", "constant", "gappy"]
    got = {(r["metric_a"], r["metric_b"]): r["corr"] for r in describe.correlation_matrix(df, cols).collect()}
    assert len(got) == 25
    assert got[("x", "doubled")] == pytest.approx(1.0)
    assert got[("x", "reversed")] == pytest.approx(-1.0)
    assert got[("x", "constant")] is None and got[("constant", "constant")] is None
    assert got[("x", "gappy")] == pytest.approx(0.928571, abs=1e-6)
    assert got[("gappy", "x")] == got[("x", "gappy")] and got[("x", "x")] == 1.0


PRE = [100, 102, 98, 101, 99, 103, 97, 100, 102, 98, 101, 99, 100, 100]
D0 = dt.date(2024, 1, 1)
PRE_P = (D0, D0 + dt.timedelta(13))
POST_P = (D0 + dt.timedelta(14), D0 + dt.timedelta(20))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    data = np.round(rng.beta(2, 5, size=3000), 3)
    df = spark.createDataFrame([(float(v), int(i % 2)) for i, v in enumerate(data)], "x double, g int")
    probs = (0.1, 0.25, 0.5, 0.75, 0.9)
    got = {r["p"]: r["q"] for r in distributions.exact_quantiles(df, "x", probs).collect()}
    assert [got[p] for p in probs] == list(np.quantile(data, probs))
    groups = {None: data[:7], "one": data[7:8], "rest": data[8:]}
    rows = [(g, float(v)) for g, own in groups.items() for v in own]
    grouped = distributions.exact_quantiles(spark.createDataFrame(rows, "g string, x double").repartition(5), "x", probs, ["g"]).collect()
    assert {(r["g"], r["p"]): r["q"] for r in grouped} == {(g, p): np.quantile(own, p) for g, own in groups.items() for p in probs}
