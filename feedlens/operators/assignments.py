"""The arm assignment log: cleaning, validity intervals, current arms, mismatches.

A user is assigned an arm once and may be moved later. Records can be logged twice,
late and out of order, so every result here depends on ``assigned_at`` (when an
assignment took effect) and never on ``recorded_at`` order, except where a tie needs
breaking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_hour, trim_ws


def usable(raw: DataFrame) -> DataFrame:
    """Records that name an arm."""
    return raw.where(F.col("exp_group").isNotNull())


def clean_assignments(raw: DataFrame) -> DataFrame:
    """One row per (user, assigned_at, arm): double-logged records collapsed.

    The kept ``assignment_id`` and ``recorded_at`` are those of the earliest-recorded
    copy (ties: smallest id); ``reason`` is the first non-NULL reason in that order,
    trimmed and lower-cased. Only combinable aggregates (minima of structs) are used.
    """
    order = F.struct("recorded_at", "assignment_id")
    return (
        usable(raw)
        .groupBy("user_id", "assigned_at", "exp_group")
        .agg(
            F.min(order).alias("first"),
            F.min(F.when(F.col("reason").isNotNull(), F.struct("recorded_at", "assignment_id", "reason"))).alias("r"),
        )
        .select(
            F.col("first.assignment_id").alias("assignment_id"),
            "user_id",
            "exp_group",
            "assigned_at",
            F.col("first.recorded_at").alias("recorded_at"),
            F.lower(trim_ws(F.col("r.reason"))).alias("reason"),
        )
    )


def _two_level_lag(df: DataFrame, key: str, order: str, value: str, bucket: str) -> F.Column:
    """``lag(value)`` over ``key`` ordered by ``order``, computed in two levels so no task
    holds all rows of one key: a window within (key, bucket), and for the first row of a
    bucket the last value of the key's previous non-empty bucket (a window over one
    summary row per bucket). Returns the frame with column ``_prev``."""
    inner = Window.partitionBy(key, bucket).orderBy(order)
    rows = df.withColumn("_prev_in", F.lag(value).over(inner)).withColumn("_first", F.row_number().over(inner) == 1)
    summary = df.groupBy(key, bucket).agg(F.max_by(value, order).alias("_last"))
    summary = summary.withColumn("_prev_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy(bucket))).drop("_last")
    joined = rows.join(summary, [key, bucket], "inner")
    return joined.withColumn("_prev", F.when(F.col("_first"), F.col("_prev_bucket")).otherwise(F.col("_prev_in"))).drop(
        "_prev_in", "_first", "_prev_bucket"
    )


def _two_level_lead(df: DataFrame, key: str, order: str, bucket: str) -> DataFrame:
    """``lead(order)`` over ``key`` in two levels, as :func:`_two_level_lag`; adds ``_next``."""
    inner = Window.partitionBy(key, bucket).orderBy(order)
    rows = df.withColumn("_next_in", F.lead(order).over(inner))
    summary = df.groupBy(key, bucket).agg(F.min(order).alias("_first_at"))
    summary = summary.withColumn("_next_bucket", F.lead("_first_at").over(Window.partitionBy(key).orderBy(bucket))).drop(
        "_first_at"
    )
    joined = rows.join(summary, [key, bucket], "inner")
    return joined.withColumn("_next", F.coalesce(F.col("_next_in"), F.col("_next_bucket"))).drop("_next_in", "_next_bucket")


def assignment_history(raw: DataFrame) -> DataFrame:
    """Per user, the intervals during which each arm was in force.

    Records sharing a user and ``assigned_at`` resolve to the latest-recorded one (ties:
    largest id); consecutive assignments to the same arm merge. Columns: ``user_id,
    exp_group, valid_from, valid_to, is_current``; ``valid_to`` is NULL for the last.

    Ordering a user's assignments uses windows within (user, hour of assignment) plus one
    summary row per (user, hour), so even a user holding a large share of all records is
    spread over many tasks.
    """
    resolved = (
        usable(raw)
        .groupBy("user_id", "assigned_at")
        .agg(F.max(F.struct("recorded_at", "assignment_id", "exp_group")).alias("w"))
        .select("user_id", "assigned_at", F.col("w.exp_group").alias("exp_group"))
        .withColumn("_bucket", event_hour("assigned_at"))
    )
    with_prev = _two_level_lag(resolved, "user_id", "assigned_at", "exp_group", "_bucket")
    starts = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("exp_group"))).drop("_prev")
    with_next = _two_level_lead(starts, "user_id", "assigned_at", "_bucket")
    return with_next.select(
        "user_id",
        "exp_group",
        F.col("assigned_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def current_arms(records: DataFrame) -> DataFrame:
    """Each user's arm from the record with the latest ``assigned_at`` (ties: latest
    ``recorded_at``, then largest id). A combinable maximum, so it can be merged batch by
    batch with the same result."""
    best = F.max(F.struct("assigned_at", "recorded_at", "assignment_id", "exp_group")).alias("b")
    return (
        usable(records)
        .groupBy("user_id")
        .agg(best)
        .select(
            "user_id",
            F.col("b.exp_group").alias("exp_group"),
            F.col("b.assigned_at").alias("assigned_at"),
            F.col("b.assignment_id").alias("assignment_id"),
            F.col("b.recorded_at").alias("recorded_at"),
        )
    )


def with_assigned_arm(actions: DataFrame, history: DataFrame, how: str = "left") -> DataFrame:
    """Actions with ``assigned_group``: the arm of the interval in force at ``time``.

    An equi-join on the user with a range condition; a very active user's partition is
    split by adaptive skew-join handling rather than landing whole on one task.
    """
    h = history.select(
        F.col("user_id").alias("_u"),
        F.col("exp_group").alias("assigned_group"),
        "valid_from",
        "valid_to",
    )
    cond = (
        (F.col("user_id") == F.col("_u"))
        & (F.col("valid_from") <= F.col("time"))
        & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    )
    return actions.join(h, cond, how).drop("_u", "valid_from", "valid_to")


def mismatched_actions(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Actions whose stored arm differs from the assignment in force ('mismatch') or
    that no assignment covers ('unassigned')."""
    tagged = with_assigned_arm(actions, history, "left")
    kind = F.when(F.col("assigned_group").isNull(), "unassigned").when(
        F.col("assigned_group") != F.col("exp_group"), "mismatch"
    )
    return tagged.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "user_id", "post_id", "action", "time", "exp_group", "assigned_group", "kind"
    )
