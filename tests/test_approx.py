"""Sketch-based jobs against exact answers, within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day
from feedlens.operators import cleaning, quality
from feedlens.plans import aa, approx
from feedlens.sources import read_feed_actions


def _bounds_ok(pairs, exact_upto, tol95, tol_max):
    rel = []
    for est, exact in pairs:
        if exact <= exact_upto:
            assert est == exact, (est, exact)
        else:
            rel.append(abs(est - exact) / exact)
    if rel:
        rel = np.array(rel)
        assert (rel <= tol95).mean() >= 0.95 and rel.max() <= tol_max


def test_dau_approx_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.1"
    valid = cleaning.valid_actions(read_feed_actions(spark, path))
    exact = valid.groupBy(event_day("time").alias("day"), "exp_group").agg(F.count_distinct("user_id").alias("x"))
    got = approx.dau_approx_job(spark, path).join(exact, ["day", "exp_group"], "full")
    rows = got.collect()
    assert all(r["dau_est"] is not None and r["x"] is not None for r in rows)
    _bounds_ok([(r["dau_est"], r["x"]) for r in rows], 100, 0.02, 0.05)


def test_post_reach_approx_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.1"
    valid = cleaning.valid_actions(read_feed_actions(spark, path))
    views = valid.where((F.col("action") == "view") & F.col("post_id").isNotNull())
    exact = views.groupBy("post_id").agg(F.count_distinct("user_id").alias("x"))
    rows = approx.post_reach_approx_job(spark, path).join(exact, "post_id", "full").collect()
    assert all(r["reach_est"] is not None and r["x"] is not None for r in rows)
    _bounds_ok([(r["reach_est"], r["x"]) for r in rows], 100, 0.03, 0.06)


def test_ctr_quantiles_rank_error(spark, data_root):
    path = f"{data_root}/sf0.1"
    vals = {}
    for r in aa.user_ctr_job(spark, path, write=False).where(F.col("ctr").isNotNull()).collect():
        vals.setdefault(r["exp_group"], []).append(r["ctr"])
    got = aa.ctr_quantiles_approx_job(spark, path).collect()
    for r in got:
        v = np.sort(vals[r["exp_group"]])
        n = len(v)
        lo, hi = np.searchsorted(v, r["ctr"], "left"), np.searchsorted(v, r["ctr"], "right")
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    by_arm = {}
    for r in sorted(got, key=lambda r: r["p"]):
        by_arm.setdefault(r["exp_group"], []).append(r["ctr"])
    assert all(a == sorted(a) for a in by_arm.values())


def test_delay_quantiles_rank_error(spark, data_root):
    path = f"{data_root}/sf0.01"
    groups = quality.copy_groups(read_feed_actions(spark, path), normalise=False)
    delays = {}
    for r in groups.select(event_day("time").alias("day"), quality.delay_seconds("first_ingest", "time").alias("d")).collect():
        delays.setdefault(r["day"], []).append(r["d"])
    for r in approx.delay_quantiles_approx_job(spark, path).collect():
        v = np.sort(delays[r["day"]])
        n = len(v)
        lo, hi = np.searchsorted(v, r["delay_seconds"], "left"), np.searchsorted(v, r["delay_seconds"], "right")
        assert lo - 0.01 * n - 1 <= r["p"] * n <= hi + 0.01 * n + 1
