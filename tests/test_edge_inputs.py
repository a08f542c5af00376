"""Definitions, segments and logs that are unusual but valid. All rows are made up."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import describe, metrics
from feedlens.plans import campaign, quality
from feedlens.sources.tables import EXPERIMENTS_SCHEMA


def definition(id, arms, start, end, kind="aa"):
    return (id, "made up", kind, arms, None, dt.date(2024, 1, start), dt.date(2024, 1, end), 5, 20, None, "")


@pytest.fixture
def folder(spark, data_root, scratch):
    """A copy of the smallest tables with other experiments."""

    def make(defs=(), actions=None):
        source = f"{data_root}/sf0.001"
        log = spark.read.parquet(f"{source}/feed_actions.parquet")
        (log if actions is None else actions).write.parquet(f"{scratch}/feed_actions.parquet")
        spark.createDataFrame(list(defs), EXPERIMENTS_SCHEMA).write.parquet(f"{scratch}/experiments.parquet")
        return scratch

    return make


def test_a_large_day_is_written_by_several_tasks(spark, data_root, scratch):
    day = spark.read.parquet(f"{data_root}/sf0.01/feed_actions.parquet").withColumn("day", F.lit("2024-01-01").cast("date"))
    # Several tasks deliver the day, as they do for any large log.
    day = reduce(DataFrame.union, [day.where(F.pmod("user_id", F.lit(6)) == k) for k in range(6)])
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        for _ in range(2):
            quality.write_clean_actions(day, f"{scratch}/clean")
    finally:
        spark.conf.set(key, before)
    stored = spark.read.parquet(f"{scratch}/clean")
    assert len(stored.inputFiles()) > 1 and stored.count() == day.count()


def test_null_segments_are_segments(spark):
    day = dt.date(2024, 1, 1)
    activity = spark.createDataFrame([(day, None, 2, 1, 4), (day, "A", 1, 1, 1)], "day date, country string, dau long, likes long, views long")
    posts = spark.createDataFrame([(day, None, 7), (day, "A", 3)], "day date, country string, new_posts long")
    for how in ("inner", "left", "all_days"):
        joined = metrics.daily_metrics(activity, posts, day, day, by=("country",), how=how)
        assert {(r.country, r.new_posts, r.dau) for r in joined.collect()} == {(None, 7, 2), ("A", 3, 1)}


def test_no_valid_campaign_keeps_the_types(spark, data_root, monkeypatch):
    monkeypatch.setattr(campaign, "valid_campaigns", lambda campaigns: campaigns.limit(0))
    result = campaign.campaigns_impact_all_job(spark, f"{data_root}/sf0.001")
    assert result.count() == 0 and "void" not in dict(result.dtypes).values()


def test_a_null_histogram_group_is_counted(spark):
    rows = spark.createDataFrame([(None, 0.1), (None, 0.9), ("A", 0.2)], "country string, ctr double")
    bins = describe.histogram(rows, "ctr", by=("country",), bins=2).collect()
    assert {(r.country, r.bin): r.n for r in bins} == {(None, 0): 1, (None, 1): 1, ("A", 0): 1, ("A", 1): 0}


def test_a_null_group_keeps_its_own_bins(spark):
    rows = spark.createDataFrame([(None, 0.0), (None, 4.0), ("A", 1.0), ("A", 2.0)], "country string, ctr double")
    bins = describe.histogram(rows, "ctr", by=("country",), shared=False).collect()
    assert {r.country: (min(b.lower for b in bins if b.country == r.country), max(b.upper for b in bins if b.country == r.country)) for r in bins} == {None: (0.0, 4.0), "A": (1.0, 2.0)}
