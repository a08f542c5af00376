"""Grouping of records that are seldom equal: no task groups a whole input split in memory."""

from feedlens.operators import cleaning, quality
from feedlens.plans import approx
from feedlens.sources import read_feed_actions


def _groups_after_dealing(df) -> bool:
    """Whether rows are dealt out by value before any are grouped (a plan's first steps come last)."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_daily_health(spark, data_root):
    assert _groups_after_dealing(quality.feed_quality_daily(read_feed_actions(spark, f"{data_root}/sf0.001")))


def test_delay_quantiles(spark, data_root):
    assert _groups_after_dealing(approx.delay_quantiles_approx_job(spark, f"{data_root}/sf0.001"))


def test_clean_actions(spark, data_root):
    raw = read_feed_actions(spark, f"{data_root}/sf0.001")
    copied = raw.union(raw.orderBy("time", "user_id").limit(1).crossJoin(spark.range(5000)).drop("id"))
    assert _groups_after_dealing(cleaning.clean_actions(raw))
    assert cleaning.clean_actions(copied).count() == cleaning.clean_actions(raw).count()
