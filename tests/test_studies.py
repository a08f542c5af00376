"""Whole studies against NumPy computations, their laws and their plans."""

import datetime as dt
import math

import numpy as np
import pytest

from feedlens.operators import distributions
from feedlens.plans import aa, campaign, daily, studies
from feedlens.session import job_folder

Z = 1.959963984540054


def long_series(spark, values, first=dt.date(2023, 12, 29)):
    """A made-up series of daily values."""
    rows = [("m", first + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, day date, value double")


def stored_daily(spark, columns):
    """A made-up daily table, every metric with its own 35 values."""
    rows = [(dt.date(2023, 12, 29) + dt.timedelta(days=k), *[float(columns[m][k]) for m in columns]) for k in range(35)]
    return spark.createDataFrame(rows, "day date, " + ", ".join(f"{m} double" for m in columns))


def test_verdicts(spark, scratch):
    noise = [100 + (-1) ** k * (1 + k % 3) for k in range(35)]
    change = lambda during, after: [v + (during if 14 <= k < 21 else after if k >= 21 else 0) for k, v in enumerate(noise)]
    columns = {
        "dau": noise, "likes": noise, "views": change(50, 0), "ctr": change(50, 50), "avg_likes": change(50, -50),
        "avg_views": [7.0] * 35, "new_posts": change(0, -50),
    }
    rows = studies.campaign_study(stored_daily(spark, columns), scratch).collect()
    verdicts = {r["metric"]: r["verdict"] for r in rows}
    assert len(rows) == 12 and verdicts == {"dau": "none", "views": "short_lived", "ctr": "lasting", "avg_likes": "other", "avg_views": None, "new_posts": "other"}
    assert all(r["effect"] is None and r["significant"] is None and r["actual"] == 7 for r in rows if r["status"] == "constant")


def test_campaign_study_agrees_with_the_campaign_impact(spark, data_root):
    path = f"{data_root}/sf0.01"
    study = studies.campaign_study_job(spark, path)
    assert "feed_actions" not in study._jdf.queryExecution().toString()
    whole = {r["metric"]: r for r in campaign.campaign_impact_job(spark, path).collect() if r["scope"] == "average"}
    found = {}
    for r in study.collect():
        found.setdefault(r["metric"], []).append(r)
    assert set(found) == set(whole)
    for metric, (a, b) in found.items():
        assert a["predicted"] == b["predicted"] and a["verdict"] == b["verdict"]
        assert a["predicted"] == (whole[metric]["predicted"] and pytest.approx(whole[metric]["predicted"]))
        assert (a["actual"] * a["days"] + b["actual"] * b["days"]) / (a["days"] + b["days"]) == pytest.approx(whole[metric]["actual"])


def test_distances(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 40, 300) / 40, rng.integers(5, 50, 200) / 40
    rows = [(2, float(x)) for x in a] + [(3, float(x)) for x in b] + [(2, None), (3, float("nan")), (4, 0.5)]
    df = spark.createDataFrame(rows, "arm int, v double").repartition(6)
    grid = np.union1d(a, b)
    want = max(abs((a <= x).mean() - (b <= x).mean()) for x in grid)
    assert distributions.sample_distance(df, "v", "arm", 2, 3).first()[0] == pytest.approx(want)
    assert distributions.sample_distance(df, "v", "arm", 2, 9).first()[0] is None
    shares = [(abs((a <= x).mean() - x), abs((a < x).mean() - x)) for x in a]
    assert distributions.uniform_distance(df.where("arm = 2"), "v").first()[0] == pytest.approx(np.max(shares))
    assert distributions.uniform_distance(df.where("arm = 9"), "v").first()[0] is None


def test_splitter_study(spark, data_root):
    path = f"{data_root}/sf0.01"
    folder = job_folder(spark, "test")
    users = aa.user_ctr_job(spark, path)
    study = studies.splitter_study(users, folder, replicates=400)
    assert "feed_actions" not in study._jdf.queryExecution().toString()
    (row,) = study.collect()
    rows = users.collect()
    a, b = (np.array([r["ctr"] for r in rows if r["exp_group"] == arm and r["ctr"] is not None]) for arm in (2, 3))
    assert (row["users_a"], row["users_b"]) == tuple(sum(r["exp_group"] == arm for r in rows) for arm in (2, 3))
    assert row["share_a_pct"] == pytest.approx(100 * row["users_a"] / len(rows))
    assert row["ctr_distance"] == pytest.approx(max(abs((a <= x).mean() - (b <= x).mean()) for x in np.union1d(a, b)))
    p = np.array([r["p_value"] for r in spark.read.parquet(f"{folder}/pvalues").collect()])
    assert len(p) == 400 and row["rejection_pct"] == pytest.approx(100 * (p <= 0.05).mean())
    assert row["pvalue_distance"] == pytest.approx(max(max(abs((p <= x).mean() - x), abs((p < x).mean() - x)) for x in p))
    for name, total in (("ctr_histogram", len(a) + len(b)), ("pvalue_histogram", 400)):
        assert spark.read.parquet(f"{folder}/{name}").agg({"n": "sum"}).first()[0] == total


def test_splitter_study_needs_users_in_both_arms(spark, scratch):
    users = spark.createDataFrame([(1, 2, 1, 2, 0.5), (2, 3, 1, 0, None)], "user_id long, exp_group int, likes long, views long, ctr double")
    with pytest.raises(ValueError, match="arm 3"):
        studies.splitter_study(users, scratch)
