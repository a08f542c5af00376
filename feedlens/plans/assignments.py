"""Jobs over the arm assignment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import assignments, cleaning, metrics
from feedlens.plans import params
from feedlens.session import job_folder
from feedlens.sources import read_arm_assignments, read_feed_actions


def ingest_arm_assignments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the assignment log and write it; the number of records dropped for a
    missing arm is written beside it as a one-row table."""
    raw = read_arm_assignments(spark, data_dir)
    folder = job_folder(spark, "arm_assignments")
    clean = assignments.clean_assignments(raw)
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    raw.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("exp_group").isNull()).alias("dropped_no_arm"),
    ).write.mode("overwrite").parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/clean")


def arm_assignment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every user's arm assignments, written as a table."""
    hist = assignments.assignment_history(read_arm_assignments(spark, data_dir))
    folder = job_folder(spark, "arm_history")
    hist.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def arm_mismatch_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions whose stored arm disagrees with the assignment log, or that it lacks."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    hist = assignments.assignment_history(read_arm_assignments(spark, data_dir))
    return assignments.mismatched_actions(clean, hist)


def user_ctr_by_assignment_job(
    spark: SparkSession,
    data_dir: str,
    start=params.AA_START,
    end=params.AA_END,
    arms=params.AA_ARMS,
) -> DataFrame:
    """Per-user CTR of the A/A window with arms taken from the assignment log."""
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir)).where(cleaning.in_date_range(start, end))
    hist = assignments.assignment_history(read_arm_assignments(spark, data_dir))
    tagged = (
        assignments.with_assigned_arm(clean, hist, "inner")
        .drop("exp_group")
        .withColumnRenamed("assigned_group", "exp_group")
    )
    return metrics.user_ctr(tagged, start, end, arms)


# Independent statements in DuckDB SQL over views named after the input tables.
INGEST_ARM_ASSIGNMENTS_SQL = """
SELECT arg_min(assignment_id, (recorded_at, assignment_id)) AS assignment_id, user_id, exp_group,
       assigned_at, min(recorded_at) AS recorded_at,
       lower(trim(arg_min(reason, (recorded_at, assignment_id)) FILTER (WHERE reason IS NOT NULL),
                  ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS reason
FROM arm_assignments WHERE exp_group IS NOT NULL
GROUP BY user_id, assigned_at, exp_group
"""

_HISTORY_CTE = """
r AS (
  SELECT user_id, assigned_at, arg_max(exp_group, (recorded_at, assignment_id)) AS exp_group
  FROM arm_assignments WHERE exp_group IS NOT NULL GROUP BY user_id, assigned_at
),
s AS (
  SELECT *, lag(exp_group) OVER (PARTITION BY user_id ORDER BY assigned_at) AS prev FROM r
),
h AS (
  SELECT user_id, exp_group, assigned_at AS valid_from,
         lead(assigned_at) OVER (PARTITION BY user_id ORDER BY assigned_at) AS valid_to
  FROM s WHERE prev IS NULL OR prev <> exp_group
)"""

ARM_ASSIGNMENT_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT *, valid_to IS NULL AS is_current FROM h"

ARM_MISMATCH_ACTIONS_SQL = f"""
WITH {cleaning.CLEAN_ACTIONS_DUCKDB_CTE}, {_HISTORY_CTE},
t AS (
  SELECT c.user_id, c.post_id, c.action, c.time, c.exp_group, h.exp_group AS assigned_group
  FROM clean c LEFT JOIN h ON c.user_id = h.user_id AND h.valid_from <= c.time
   AND (h.valid_to IS NULL OR c.time < h.valid_to)
)
SELECT *, CASE WHEN assigned_group IS NULL THEN 'unassigned' ELSE 'mismatch' END AS kind
FROM t WHERE assigned_group IS NULL OR assigned_group <> exp_group
"""

USER_CTR_BY_ASSIGNMENT_SQL = f"""
WITH {cleaning.CLEAN_ACTIONS_DUCKDB_CTE}, {_HISTORY_CTE}
SELECT c.user_id, h.exp_group, count_if(action = 'like')::BIGINT AS likes,
       count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
FROM clean c JOIN h ON c.user_id = h.user_id AND h.valid_from <= c.time
 AND (h.valid_to IS NULL OR c.time < h.valid_to)
WHERE c.day BETWEEN DATE '2023-12-22' AND DATE '2023-12-28' AND h.exp_group IN (2, 3)
GROUP BY c.user_id, h.exp_group
"""

CURRENT_ARMS_SQL = """
SELECT user_id, arg_max(exp_group, (assigned_at, recorded_at, assignment_id)) AS exp_group,
       max(assigned_at) AS assigned_at,
       arg_max(assignment_id, (assigned_at, recorded_at, assignment_id)) AS assignment_id
FROM arm_assignments WHERE exp_group IS NOT NULL GROUP BY user_id
"""
