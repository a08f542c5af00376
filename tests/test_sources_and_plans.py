"""Schema enforcement, parameter binding and the shape of the physical plans."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlens.plans import aa, daily, sql_text
from feedlens.sources import SchemaMismatch, read_feed_actions, read_table
from feedlens.sources.tables import FEED_ACTIONS_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_schema_mismatch_fails(spark, data_root):
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{data_root}/sf0.001", "arm_assignments", FEED_ACTIONS_SCHEMA)


def test_sql_unknown_table_fails(spark, data_root):
    with pytest.raises(AnalysisException):
        sql_text.run_daily_metrics_sql(spark, "no_such_table_here", "2023-12-29", "2024-02-01").collect()


def test_sql_malformed_date_fails(spark, data_root):
    read_feed_actions(spark, f"{data_root}/sf0.001").createOrReplaceTempView("feed_actions")
    with pytest.raises(Exception):
        sql_text.run_daily_metrics_sql(spark, "feed_actions", "2023-13-45", "2024-02-01").collect()


def test_window_filter_reaches_the_scan(spark, data_root):
    plan = _plan(aa.user_ctr_job(spark, f"{data_root}/sf0.001", write=False))
    assert "PushedFilters" in plan and "time" in plan.split("PushedFilters")[1][:400]


def test_projection_is_pruned(spark, data_root):
    plan = _plan(daily.daily_active_users_job(spark, f"{data_root}/sf0.001"))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "city" not in schema and "ingest_time" not in schema


def test_no_python_udf_on_the_metric_paths(spark, data_root):
    for df in (daily.daily_metrics_job(spark, f"{data_root}/sf0.001", write=False), aa.user_ctr_job(spark, f"{data_root}/sf0.001", write=False)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_distinct_users_are_counted_without_a_distinct_aggregate(spark, data_root):
    df = daily.daily_metrics_job(spark, f"{data_root}/sf0.001", write=False)
    assert "count(distinct" not in df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert df.where(F.col("dau") <= 0).count() == 0
