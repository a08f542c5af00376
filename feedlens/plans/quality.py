"""Ingestion, quarantine and the health of the raw action log."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import cleaning, quality
from feedlens.session import job_folder
from feedlens.sources import read_feed_actions


def write_clean_actions(clean: DataFrame, path: str) -> None:
    """Write clean actions partitioned by day; a rerun replaces the whole output. A large day
    is split over several tasks."""
    clean.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def read_clean_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean action table back with its canonical column order."""
    return spark.read.schema(cleaning.clean_schema(spark)).parquet(path).select(*cleaning.CLEAN_COLUMNS)


def ingest_feed_actions(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the raw log with its declared schema, normalise, collapse copies, write the
    clean table partitioned by day to ``<folder>/clean`` and the rejected records to
    ``<folder>/quarantine``. A rerun replaces both; nothing is appended twice."""
    raw = read_feed_actions(spark, data_dir)
    write_clean_actions(cleaning.clean_actions(raw), f"{folder}/clean")
    cleaning.quarantined_records(raw).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return read_clean_actions(spark, f"{folder}/clean")


def _input_id(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def ingest_feed_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into a folder named for the input, so a rerun replaces it."""
    return ingest_feed_actions(spark, data_dir, job_folder(spark, "ingest_feed_actions", _input_id(data_dir)))


def quarantine_feed_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records ingestion rejects, unchanged, written to their own table."""
    raw = read_feed_actions(spark, data_dir)
    folder = job_folder(spark, "quarantine_feed_actions")
    cleaning.quarantined_records(raw).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def feed_quality_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: records, copies, invalid actions, missing posts, late arrivals."""
    return quality.feed_quality_daily(read_feed_actions(spark, data_dir))


# Independent statements in DuckDB SQL over views named after the input tables.
INGEST_FEED_ACTIONS_SQL = f"WITH {cleaning.CLEAN_ACTIONS_DUCKDB_CTE} SELECT * FROM clean"

QUARANTINE_FEED_ACTIONS_SQL = """
SELECT *, CASE WHEN action IS NULL THEN 'null_action' ELSE 'unknown_action' END AS reason
FROM feed_actions
WHERE NOT coalesce(lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('like', 'view'), false)
"""

FEED_QUALITY_DAILY_SQL = """
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS chars),
n AS (
  SELECT user_id, post_id, lower(trim(action, ws.chars)) AS a, action AS raw_action, time, gender, age,
         country, trim(city, ws.chars) AS city, os, source, exp_group, ingest_time
  FROM feed_actions, ws
),
g AS (
  SELECT user_id, post_id, a, time, gender, age, country, city, os, source, exp_group,
         count(*) AS records, min(ingest_time) AS first_ingest,
         count_if(a IN ('like', 'view') AND raw_action <> a) AS nonstandard
  FROM n GROUP BY user_id, post_id, a, time, gender, age, country, city, os, source, exp_group
)
SELECT CAST(time AS DATE) AS day, sum(records)::BIGINT AS records,
       (sum(records) - count(*))::BIGINT AS extra_copies,
       sum(CASE WHEN coalesce(a IN ('like', 'view'), false) THEN 0 ELSE records END)::BIGINT AS bad_action,
       sum(nonstandard)::BIGINT AS nonstandard_action,
       sum(CASE WHEN post_id IS NULL THEN records ELSE 0 END)::BIGINT AS no_post,
       count_if(epoch_us(first_ingest) - epoch_us(time) > 3600000000)::BIGINT AS late,
       max((epoch_us(first_ingest) - epoch_us(time)) / 1e6) AS max_delay_seconds
FROM g GROUP BY 1
"""
