"""Single steps of the two analyses, each runnable on its own over the whole tables:
the scan, projections and filters, per-arm splits, counts and the plain t-test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import cleaning, ttest
from feedlens.plans import params
from feedlens.plans.aa import user_ctr_job
from feedlens.plans.daily import DAILY_METRICS_SQL, daily_metrics_job
from feedlens.sources import read_feed_actions

CANONICAL = ("event_time", "user_id", "post_id", "action", "exp_group")


def scan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw action log projected to the canonical event columns."""
    raw = read_feed_actions(spark, data_dir)
    return raw.select(F.col("time").alias("event_time"), "user_id", "post_id", "action", "exp_group")


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean actions projected and renamed to the canonical event columns."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    return clean.select(F.col("time").alias("event_time"), "user_id", "post_id", "action", "exp_group")


def filter_date_range_job(spark: SparkSession, data_dir: str, start=params.AA_START, end=params.AA_END) -> DataFrame:
    """Clean actions whose calendar date lies in a closed window."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    return clean.where(cleaning.in_date_range(start, end))


def filter_arms_job(spark: SparkSession, data_dir: str, arms=params.AA_ARMS) -> DataFrame:
    """Clean actions of the window that belong to the listed arms."""
    return filter_date_range_job(spark, data_dir).where(F.col("exp_group").isin(list(arms)))


def split_arm_job(spark: SparkSession, data_dir: str, arm: int = params.AA_ARMS[0]) -> DataFrame:
    """The per-user CTR rows of one arm."""
    return user_ctr_job(spark, data_dir).where(F.col("exp_group") == arm)


def time_slice_job(spark: SparkSession, data_dir: str, start=params.OVERLAY_PERIODS[0][1], end=params.OVERLAY_PERIODS[0][2]) -> DataFrame:
    """Daily metrics rows from ``start`` to ``end``, both included, in date order."""
    daily = daily_metrics_job(spark, data_dir)
    window = F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    return daily.where(window).orderBy("day")


def count_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and views per day over the whole log, counted in one pass."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    return clean.groupBy("day").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    )


def arm_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per A/A arm."""
    return user_ctr_job(spark, data_dir).groupBy("exp_group").agg(F.count_distinct("user_id").alias("users"))


def count_non_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per A/A arm: user rows and users with a defined CTR."""
    return user_ctr_job(spark, data_dir).groupBy("exp_group").agg(
        F.count("user_id").alias("rows"), F.count("ctr").alias("with_ctr")
    )


def welch_ttest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of per-user CTR between the whole A/A arms over the A/A window."""
    a, b = params.AA_ARMS
    return ttest.welch_ttest(user_ctr_job(spark, data_dir), "ctr", "exp_group", a, b)


# Independent statements in DuckDB SQL over a view named ``feed_actions``.
_CLEAN = cleaning.CLEAN_ACTIONS_DUCKDB_CTE

SCAN_EVENTS_SQL = "SELECT time AS event_time, user_id, post_id, action, exp_group FROM feed_actions"

PROJECT_COLUMNS_SQL = f"WITH {_CLEAN} SELECT time AS event_time, user_id, post_id, action, exp_group FROM clean"

FILTER_DATE_RANGE_SQL = f"WITH {_CLEAN} SELECT * FROM clean WHERE day BETWEEN DATE '2023-12-22' AND DATE '2023-12-28'"

FILTER_ARMS_SQL = f"{FILTER_DATE_RANGE_SQL} AND exp_group IN (2, 3)"

COUNT_ACTIONS_SQL = f"""
WITH {_CLEAN}
SELECT day, count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views
FROM clean GROUP BY day
"""

SPLIT_ARM_SQL = f"""
WITH {_CLEAN}
SELECT user_id, exp_group, count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM clean
WHERE day BETWEEN DATE '2023-12-22' AND DATE '2023-12-28' AND exp_group = 2
GROUP BY user_id, exp_group
"""

ARM_SIZES_SQL = f"""
WITH {_CLEAN}
SELECT exp_group, count(DISTINCT user_id)::BIGINT AS users
FROM clean WHERE day BETWEEN DATE '2023-12-22' AND DATE '2023-12-28' AND exp_group IN (2, 3)
GROUP BY exp_group
"""

COUNT_NON_NULL_SQL = f"""
WITH {_CLEAN},
u AS (
  SELECT user_id, exp_group, count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
  FROM clean WHERE day BETWEEN DATE '2023-12-22' AND DATE '2023-12-28' AND exp_group IN (2, 3)
  GROUP BY user_id, exp_group
)
SELECT exp_group, count(user_id)::BIGINT AS rows, count(ctr)::BIGINT AS with_ctr FROM u GROUP BY exp_group
"""

TIME_SLICE_SQL = f"SELECT * FROM ({DAILY_METRICS_SQL}) WHERE day BETWEEN DATE '2024-01-05' AND DATE '2024-01-12' ORDER BY day"
