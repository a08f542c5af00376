"""Health of the raw action log: copies, invalid actions, missing posts, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import VALID_ACTIONS, event_day, group_dealt, normalized_action, trim_ws
from feedlens.operators.cleaning import ACTION_COLUMNS

LATE_AFTER_SECONDS = 3600


def delay_seconds(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in (fractional) seconds, for timestamps of either kind."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", b, a).cast("double") / F.lit(1e6)


def copy_groups(raw: DataFrame, normalise: bool = True) -> DataFrame:
    """One row per group of records equal in all columns but ``ingest_time``.

    Columns: the group's columns, ``records``, ``first_ingest``, ``nonstandard`` (raw
    records whose action text was not already in normal form). With ``normalise`` the
    action and city are compared after trimming (and lower-casing the action).
    """
    norm = normalized_action("action")
    df = raw.withColumn("_nonstd", F.when(norm.isin(*VALID_ACTIONS) & (F.col("action") != norm), 1).otherwise(0))
    if normalise:
        df = df.withColumns({"action": norm, "city": trim_ws("city")})
    return group_dealt(df, ACTION_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ingest_time").alias("first_ingest"),
        F.sum("_nonstd").alias("nonstandard"),
    )


def feed_quality_daily(raw: DataFrame) -> DataFrame:
    """Per event day: raw records, surplus copies, invalid and non-standard actions,
    records without a post, late groups and the largest delay of a group."""
    groups = copy_groups(raw).withColumn("_delay", delay_seconds("first_ingest", "time"))
    valid = F.coalesce(F.col("action").isin(*VALID_ACTIONS), F.lit(False))
    return groups.groupBy(event_day("time").alias("day")).agg(
        F.sum("records").alias("records"),
        (F.sum("records") - F.count(F.lit(1))).alias("extra_copies"),
        F.sum(F.when(~valid, F.col("records")).otherwise(0)).alias("bad_action"),
        F.sum("nonstandard").alias("nonstandard_action"),
        F.sum(F.when(F.col("post_id").isNull(), F.col("records")).otherwise(0)).alias("no_post"),
        F.count_if(F.col("_delay") > LATE_AFTER_SECONDS).alias("late"),
        F.max("_delay").alias("max_delay_seconds"),
    )
