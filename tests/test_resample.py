"""Sampling without replacement and the resampled A/A test."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import resample
from feedlens.plans import aa


def _units(spark, sizes, seed=7):
    # Made-up units: CTR-like values drawn from one distribution in every arm.
    rng = np.random.default_rng(seed)
    rows = []
    uid = 0
    for arm, n in sizes.items():
        for _ in range(n):
            rows.append((uid, arm, float(rng.beta(2, 6))))
            uid += 1
    return spark.createDataFrame(rows, "user_id long, exp_group int, ctr double")


def test_every_sample_has_n_distinct_units_of_its_arm(spark):
    units = _units(spark, {2: 40, 3: 25})
    drawn = resample.sample_units(units, (2, 3), n=10, replicates=30, seed=1)
    per = drawn.groupBy("replicate", "exp_group").agg(F.count("*").alias("c"), F.count_distinct("user_id").alias("d"))
    rows = per.collect()
    assert len(rows) == 60 and all(r["c"] == 10 and r["d"] == 10 for r in rows)
    arms = {r["user_id"]: r["exp_group"] for r in units.collect()}
    assert all(arms[r["user_id"]] == r["exp_group"] for r in drawn.collect())


def test_sample_size_capped_at_smaller_arm(spark):
    units = _units(spark, {2: 8, 3: 5})
    drawn = resample.sample_units(units, (2, 3), n=500, replicates=3, seed=1)
    counts = Counter((r["replicate"], r["exp_group"]) for r in drawn.collect())
    assert set(counts.values()) == {5}


def test_draws_do_not_depend_on_partitioning(spark):
    units = _units(spark, {2: 50, 3: 50})
    a = resample.sample_units(units.repartition(1), (2, 3), n=7, replicates=20, seed=3)
    b = resample.sample_units(units.repartition(13, "ctr"), (2, 3), n=7, replicates=20, seed=3)
    key = ["replicate", "exp_group", "user_id"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_every_subset_equally_likely(spark):
    units = _units(spark, {2: 5, 3: 5})
    drawn = resample.sample_units(units, (2, 3), n=2, replicates=3000, seed=11).where("exp_group = 2")
    pairs = Counter(
        tuple(sorted(r["ids"])) for r in drawn.groupBy("replicate").agg(F.collect_list("user_id").alias("ids")).collect()
    )
    assert set(pairs) == set(itertools.combinations(range(5), 2))
    expected = 3000 / 10
    chi2 = sum((c - expected) ** 2 / expected for c in pairs.values())
    assert chi2 < 27.9  # 99.9% point of chi-square with 9 degrees of freedom


def test_rejection_rate_near_alpha_on_large_arms(spark):
    units = _units(spark, {2: 3000, 3: 3000}, seed=5)
    pv = resample.resampled_pvalues(units, "ctr", (2, 3), n=100, replicates=2000, seed=42)
    rate = pv.agg(F.avg((F.col("p_value") <= 0.05).cast("double")).alias("r")).first()["r"]
    assert 0.03 <= rate <= 0.08


def test_planted_difference_is_detected(spark):
    units = _units(spark, {2: 2000, 3: 2000}).withColumn(
        "ctr", F.when(F.col("exp_group") == 3, F.col("ctr") + 0.05).otherwise(F.col("ctr"))
    )
    pv = resample.resampled_pvalues(units, "ctr", (2, 3), n=300, replicates=200, seed=42)
    rate = pv.agg(F.avg((F.col("p_value") <= 0.05).cast("double")).alias("r")).first()["r"]
    assert rate > 0.9


def test_aa_test_job_on_data(spark, data_root):
    r = aa.aa_test_job(spark, f"{data_root}/sf0.001", n=500, replicates=50).first()
    assert r["replicates"] == 50 and 0 <= r["n_rejected"] <= 50
    assert r["sample_size"] >= 1


def test_empty_arm_fails(spark):
    units = _units(spark, {2: 10})
    with pytest.raises(ValueError):
        aa.checked_sizes(units, (2, 3))


def test_power_grows_with_the_lift(spark, data_root):
    path = f"{data_root}/sf0.01"
    rates = [aa.aa_power_job(spark, path, lift=x, replicates=300).first()["power_pct"] for x in (0.0, 0.05, 0.2)]
    assert rates[0] <= rates[1] <= rates[2] and rates[2] > 90


def test_splitter_check_uses_every_unit_once(spark, data_root):
    path = f"{data_root}/sf0.01"
    units = aa.user_ctr_job(spark, path, write=False).where("exp_group = 2 AND ctr IS NOT NULL").count()
    r = aa.splitter_aa_check_job(spark, path, replicates=200).first()
    assert r["units_x"] + r["units_y"] == units
    assert r["sample_size"] == min(500, r["units_x"], r["units_y"])
    assert r["replicates"] == 200 and 0 <= r["rejection_pct"] <= 100
