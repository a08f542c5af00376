"""Normalise raw feed action records, split valid from invalid, collapse copies.

A delivered record may be an exact copy of another, or a redelivery that differs only
in ``ingest_time``. Both are collapsed by grouping on every other column (after
normalisation), keeping the earliest ``ingest_time``. Records are dealt out by a hash of
all these columns, so a hot user or a viral post is spread over many tasks. A task's memory
holds each of its actions once, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.columns import VALID_ACTIONS, event_day, group_dealt, normalized_action, trim_ws
from feedlens.sources.tables import FEED_ACTIONS_SCHEMA

# Columns that identify one action: everything but the delivery time.
ACTION_COLUMNS = (
    "user_id",
    "post_id",
    "action",
    "time",
    "gender",
    "age",
    "country",
    "city",
    "os",
    "source",
    "exp_group",
)

CLEAN_COLUMNS = (
    "user_id",
    "post_id",
    "action",
    "time",
    "day",
    "gender",
    "age",
    "country",
    "city",
    "os",
    "source",
    "exp_group",
    "ingest_time",
)


def normalize(raw: DataFrame) -> DataFrame:
    """Trim and lower-case ``action``; trim ``city`` (its case is kept)."""
    return raw.withColumns({"action": normalized_action("action"), "city": trim_ws("city")})


def is_valid_action(action: str = "action") -> F.Column:
    """True for a normalised action of a known kind; false for NULL or unknown."""
    return F.coalesce(F.col(action).isin(*VALID_ACTIONS), F.lit(False))


def valid_actions(raw: DataFrame) -> DataFrame:
    """Normalised records whose action is ``like`` or ``view``; copies not collapsed.

    Use this where repeated records cannot change the answer (distinct counts, minima).
    """
    return normalize(raw).where(is_valid_action())


def clean_actions(raw: DataFrame, columns: tuple[str, ...] = ACTION_COLUMNS) -> DataFrame:
    """One row per action: valid, normalised, copies collapsed, earliest ``ingest_time``.

    Output columns are :data:`CLEAN_COLUMNS`. A date-range filter applied to the result
    on ``time`` or ``day`` is pushed below the aggregation into the Parquet scan.
    """
    deduped = (
        group_dealt(valid_actions(raw), columns)
        .agg(F.min("ingest_time").alias("ingest_time"))
        .withColumn("day", event_day("time"))
    )
    return deduped.select(*CLEAN_COLUMNS)


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Raw records, unchanged and copies included, whose action is not usable.

    ``reason`` is ``null_action`` for a NULL action, otherwise ``unknown_action``.
    """
    norm = normalized_action("action")
    return raw.where(~F.coalesce(norm.isin(*VALID_ACTIONS), F.lit(False))).withColumn(
        "reason", F.when(F.col("action").isNull(), "null_action").otherwise("unknown_action")
    )


def clean_schema(spark: SparkSession) -> StructType:
    """The schema of clean actions, known without any."""
    return clean_actions(spark.createDataFrame([], FEED_ACTIONS_SCHEMA)).schema


def in_date_range(start, end, ts: str = "time") -> F.Column:
    """Calendar date of ``ts`` within ``[start, end]``, both ends included.

    Catalyst turns the date range into a timestamp range on the scan, so Parquet row
    group statistics skip data outside it.
    """
    return event_day(ts).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))


# The same cleaning stated in DuckDB SQL over a view named ``feed_actions``: CTEs
# ``valid`` (normalised valid records, copies kept) and ``clean`` (one row per action).
# Used as an independent statement of what the cleaning returns.
CLEAN_ACTIONS_DUCKDB_CTE = """
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS chars),
valid AS (
  SELECT user_id, post_id, lower(trim(action, ws.chars)) AS action, time, gender, age,
         country, trim(city, ws.chars) AS city, os, source, exp_group, ingest_time
  FROM feed_actions, ws
  WHERE lower(trim(action, ws.chars)) IN ('like', 'view')
),
clean AS (
  SELECT user_id, post_id, action, time, CAST(time AS DATE) AS day, gender, age, country,
         city, os, source, exp_group, min(ingest_time) AS ingest_time
  FROM valid
  GROUP BY user_id, post_id, action, time, gender, age, country, city, os, source, exp_group
)"""
