"""Daily product metrics over the campaign window and the views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import cleaning, metrics
from feedlens.plans import params
from feedlens.session import materialize
from feedlens.sources import read_feed_actions


def action_frames(spark: SparkSession, data_dir: str):
    """Clean actions (copies collapsed) and valid actions (copies kept) of the log."""
    raw = read_feed_actions(spark, data_dir)
    return cleaning.clean_actions(raw), cleaning.valid_actions(raw)


def daily_metrics_job(
    spark: SparkSession,
    data_dir: str,
    start=params.DAILY_START,
    end=params.DAILY_END,
    by=(),
    how: str = "inner",
    write: bool = True,
) -> DataFrame:
    """The seven daily metrics; new posts are measured over the whole log.

    The daily table is written under the checkpoint folder (``write``) and read back,
    so the correlation, overlay and impact jobs start from it rather than the log.
    """
    clean, valid = action_frames(spark, data_dir)
    activity = metrics.daily_activity(clean, start, end, by)
    new_posts = metrics.daily_new_posts(metrics.post_first_seen(valid, by), by)
    out = metrics.daily_metrics(activity, new_posts, start, end, by, how)
    return materialize(out, "daily_metrics") if write else out


def daily_metrics_all_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics for every calendar day of the window, missing days filled."""
    return daily_metrics_job(spark, data_dir, how="all_days")


def daily_metrics_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics per (arm, operating system) segment; new posts per segment."""
    return daily_metrics_job(spark, data_dir, by=("exp_group", "os"), how="left")


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active users per day over the whole log."""
    valid = cleaning.valid_actions(read_feed_actions(spark, data_dir))
    return metrics.daily_active_users(valid)


def post_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest action of every post over the whole log."""
    valid = cleaning.valid_actions(read_feed_actions(spark, data_dir))
    return metrics.post_first_seen(valid).select("post_id", "first_time", "first_day")


def daily_new_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts first seen per day over the whole log."""
    return metrics.daily_new_posts(post_first_seen_job(spark, data_dir))


def head_days_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` days of the daily metrics table, in date order."""
    return daily_metrics_job(spark, data_dir).orderBy("day").limit(n)


def post_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, views, distinct users and first appearance per post over the whole log."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    return metrics.post_engagement(clean)


def arm_switchers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose actions carry more than one arm, with their first switch."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    return metrics.arm_switchers(clean)


# Independent statements in DuckDB SQL of what the jobs above return, over views named
# after the input tables. Tests compare the jobs with them.
_CLEAN = cleaning.CLEAN_ACTIONS_DUCKDB_CTE

DAILY_METRICS_SQL = f"""
WITH {_CLEAN},
act AS (
  SELECT day, count(DISTINCT user_id)::BIGINT AS dau,
         count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views
  FROM clean WHERE day BETWEEN DATE '2023-12-29' AND DATE '2024-02-01' GROUP BY day
),
fs AS (SELECT post_id, CAST(min(time) AS DATE) AS day FROM valid WHERE post_id IS NOT NULL GROUP BY post_id),
np AS (SELECT day, count(*)::BIGINT AS new_posts FROM fs GROUP BY day)
SELECT a.day, dau, likes, views,
       round_even(likes / nullif(views, 0), 3) AS ctr,
       round_even(likes / nullif(dau, 0), 3) AS avg_likes,
       round_even(views / nullif(dau, 0), 3) AS avg_views,
       new_posts
FROM act a JOIN np USING (day)
"""

def all_days_sql(start, end) -> str:
    """DuckDB statement of the all-days daily metrics from ``start`` to ``end``."""
    return f"""
WITH {_CLEAN},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY) t(d)),
act AS (
  SELECT day, count(DISTINCT user_id)::BIGINT AS dau,
         count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views
  FROM clean GROUP BY day
),
fs AS (SELECT post_id, CAST(min(time) AS DATE) AS day FROM valid WHERE post_id IS NOT NULL GROUP BY post_id),
np AS (SELECT day, count(*)::BIGINT AS new_posts FROM fs GROUP BY day)
SELECT cal.day, coalesce(dau, 0)::BIGINT AS dau, coalesce(likes, 0)::BIGINT AS likes,
       coalesce(views, 0)::BIGINT AS views,
       round_even(likes / nullif(views, 0), 3) AS ctr,
       round_even(likes / nullif(dau, 0), 3) AS avg_likes,
       round_even(views / nullif(dau, 0), 3) AS avg_views,
       coalesce(new_posts, 0)::BIGINT AS new_posts
FROM cal LEFT JOIN act USING (day) LEFT JOIN np USING (day)
"""


DAILY_METRICS_ALL_DAYS_SQL = all_days_sql(params.DAILY_START, params.DAILY_END)

DAILY_METRICS_BY_SEGMENT_SQL = f"""
WITH {_CLEAN},
act AS (
  SELECT day, exp_group, os, count(DISTINCT user_id)::BIGINT AS dau,
         count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views
  FROM clean WHERE day BETWEEN DATE '2023-12-29' AND DATE '2024-02-01' GROUP BY day, exp_group, os
),
fs AS (
  SELECT exp_group, os, post_id, CAST(min(time) AS DATE) AS day
  FROM valid WHERE post_id IS NOT NULL GROUP BY exp_group, os, post_id
),
np AS (SELECT day, exp_group, os, count(*)::BIGINT AS new_posts FROM fs GROUP BY day, exp_group, os)
SELECT a.day, a.exp_group, a.os, dau, likes, views,
       round_even(likes / nullif(views, 0), 3) AS ctr,
       round_even(likes / nullif(dau, 0), 3) AS avg_likes,
       round_even(views / nullif(dau, 0), 3) AS avg_views,
       coalesce(new_posts, 0)::BIGINT AS new_posts
FROM act a LEFT JOIN np ON a.day = np.day AND a.exp_group = np.exp_group AND a.os = np.os
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_CLEAN}
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS dau FROM valid GROUP BY 1
"""

POST_FIRST_SEEN_SQL = f"""
WITH {_CLEAN}
SELECT post_id, min(time) AS first_time, CAST(min(time) AS DATE) AS first_day
FROM valid WHERE post_id IS NOT NULL GROUP BY post_id
"""

DAILY_NEW_POSTS_SQL = f"""
WITH {_CLEAN},
fs AS (SELECT post_id, CAST(min(time) AS DATE) AS day FROM valid WHERE post_id IS NOT NULL GROUP BY post_id)
SELECT day, count(*)::BIGINT AS new_posts FROM fs GROUP BY day
"""

HEAD_DAYS_SQL = f"SELECT * FROM ({DAILY_METRICS_SQL}) ORDER BY day LIMIT 10"

POST_ENGAGEMENT_SQL = f"""
WITH {_CLEAN}
SELECT post_id, count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views,
       count(DISTINCT user_id)::BIGINT AS users, min(time) AS first_time,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM clean WHERE post_id IS NOT NULL GROUP BY post_id
"""

ARM_SWITCHERS_SQL = f"""
WITH {_CLEAN},
u AS (
  SELECT user_id, count(DISTINCT exp_group)::INT AS n_arms,
         arg_min(exp_group, (time, exp_group)) AS first_group,
         arg_max(exp_group, (time, -exp_group)) AS last_group
  FROM clean GROUP BY user_id HAVING count(DISTINCT exp_group) >= 2
)
SELECT u.user_id, n_arms, first_group, last_group,
       (SELECT min(c.time) FROM clean c WHERE c.user_id = u.user_id AND c.exp_group <> u.first_group) AS switch_time
FROM u
"""
