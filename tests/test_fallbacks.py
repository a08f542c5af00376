"""The paths taken beyond the broadcast bounds give the same answers."""

from feedlens.operators import resample


def test_large_arms_use_the_shuffle_join(spark, monkeypatch):
    # Made-up units: two arms of CTR-like values.
    rows = [(i, 2 + i % 2, (i * 37 % 101) / 101) for i in range(400)]
    units = spark.createDataFrame(rows, "user_id long, exp_group int, ctr double")
    key = ["replicate", "exp_group", "user_id"]
    broadcast = sorted(map(tuple, resample.sample_units(units, (2, 3), 20, 15, seed=9).select(key).collect()))
    monkeypatch.setattr(resample, "MAX_BROADCAST_UNITS", 0)
    shuffled = sorted(map(tuple, resample.sample_units(units, (2, 3), 20, 15, seed=9).select(key).collect()))
    assert shuffled == broadcast
