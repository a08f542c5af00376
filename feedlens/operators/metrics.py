"""Engagement metrics: per-user CTR, daily product metrics, post first appearance.

Every aggregation is written as a chain of combinable aggregates (counts, sums,
minima) so that Spark aggregates partially on the map side before each shuffle. Exact
distinct users are counted as rows of a (day, user) pre-aggregate rather than with a
distinct aggregate, so a very active user or day never lands whole on one reducer
before being reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, join_null_safe, ratio, round_half_even
from feedlens.operators.cleaning import in_date_range

DAILY_METRICS = ("dau", "likes", "views", "ctr", "avg_likes", "avg_views", "new_posts")


def _likes_views() -> list[F.Column]:
    return [
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
    ]


def user_ctr(
    actions: DataFrame,
    start,
    end,
    arms: Sequence[int],
    arm: str = "exp_group",
    unit: str = "user_id",
) -> DataFrame:
    """Likes, views and unrounded CTR per (arm, user) over a closed date window.

    ``actions`` are clean actions (see :func:`feedlens.operators.cleaning.clean_actions`).
    A user whose actions carry two arms gets a row in each. ``ctr`` is NULL when the
    user has no view.
    """
    return (
        actions.where(in_date_range(start, end) & F.col(arm).isin(list(arms)))
        .groupBy(unit, arm)
        .agg(*_likes_views())
        .withColumn("ctr", ratio("likes", "views"))
        .select(unit, arm, "likes", "views", "ctr")
    )


def post_first_seen(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Earliest action time and date per non-NULL post over all of ``actions``.

    Repeated records cannot change a minimum, so ``actions`` need only be valid, not
    de-duplicated. With ``by``, a post's first appearance is measured per segment.
    """
    return (
        actions.where(F.col("post_id").isNotNull())
        .groupBy(*by, "post_id")
        .agg(F.min("time").alias("first_time"))
        .withColumn("first_day", event_day("first_time"))
    )


def daily_new_posts(first_seen: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of posts first seen on each day (per segment with ``by``)."""
    return (
        first_seen.groupBy(F.col("first_day").alias("day"), *by)
        .agg(F.count("post_id").alias("new_posts"))
    )


def daily_active_users(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct acting users per day (per segment with ``by``).

    Two combinable aggregations: (day, user) pairs first, then a row count per day.
    """
    pairs = actions.select(event_day("time").alias("day"), *by, "user_id").distinct()
    return pairs.groupBy("day", *by).agg(F.count(F.lit(1)).alias("dau"))


def daily_activity(actions: DataFrame, start, end, by: Sequence[str] = ()) -> DataFrame:
    """Per day in the window: distinct acting users, likes and views.

    ``actions`` must be clean (copies collapsed) since likes and views are counts.
    """
    return activity_by_day(actions.where(in_date_range(start, end)), by)


def activity_by_day(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """:func:`daily_activity` of every day that has an action."""
    per_user = actions.groupBy("day", *by, "user_id").agg(*_likes_views())
    return per_user.groupBy("day", *by).agg(
        F.count(F.lit(1)).alias("dau"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
    )


def with_daily_ratios(df: DataFrame, digits: int = 3) -> DataFrame:
    """Add ``ctr``, ``avg_likes`` and ``avg_views`` rounded half-even; NULL on a zero divisor."""
    return df.withColumns(
        {
            "ctr": round_half_even(ratio("likes", "views"), digits),
            "avg_likes": round_half_even(ratio("likes", "dau"), digits),
            "avg_views": round_half_even(ratio("views", "dau"), digits),
        }
    )


def calendar(spark: SparkSession, start, end, col: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (a bounded range)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
        ).alias(col)
    )


def daily_metrics(
    activity: DataFrame,
    new_posts: DataFrame,
    start,
    end,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """The seven daily metrics from :func:`daily_activity` and :func:`daily_new_posts`.

    ``how="inner"`` keeps days with both an action and a new post, as the original
    analysis did; ``how="left"`` keeps every day with an action (``new_posts`` 0 when
    none); ``how="all_days"`` keeps every calendar day of the window (per segment seen
    in the window with ``by``) and fills missing counts with 0. Both sides hold at most
    one row per day and segment, so the join is small; with no segment columns the
    post side is bounded by the window's length and is broadcast.
    """
    window = F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    posts = new_posts.where(window)
    keys = ["day", *by]
    if not by:
        posts = F.broadcast(posts)
    # A segment value may be NULL (users without a country), and is a segment then.
    if how == "inner":
        joined = join_null_safe(activity, posts, keys, "inner")
    elif how == "left":
        joined = join_null_safe(activity, posts, keys, "left").fillna(0, subset=["new_posts"])
    elif how == "all_days":
        if by:
            # Every day of the window for every segment that acted in it: a generator
            # over the (few) segments, not a join.
            frame = (
                activity.select(*by)
                .distinct()
                .withColumn("day", F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))))
            )
        else:
            frame = calendar(activity.sparkSession, start, end)
        joined = (
            join_null_safe(join_null_safe(frame, activity, keys, "left"), posts, keys, "left")
            .fillna(0, subset=["dau", "likes", "views", "new_posts"])
        )
    else:
        raise ValueError(f"how must be 'inner', 'left' or 'all_days', got {how!r}")
    out = with_daily_ratios(joined)
    return out.select(*keys, "dau", "likes", "views", "ctr", "avg_likes", "avg_views", "new_posts")


def post_engagement(actions: DataFrame) -> DataFrame:
    """Per post: likes, views, distinct users, earliest action time and unrounded CTR.

    ``actions`` are clean actions. Reducing to (post, user) pairs first spreads a viral
    post across reducers by the user hash before the per-post totals are formed.
    """
    pairs = (
        actions.where(F.col("post_id").isNotNull())
        .groupBy("post_id", "user_id")
        .agg(*_likes_views(), F.min("time").alias("first_time"))
    )
    return (
        pairs.groupBy("post_id")
        .agg(
            F.sum("likes").alias("likes"),
            F.sum("views").alias("views"),
            F.count(F.lit(1)).alias("users"),
            F.min("first_time").alias("first_time"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def arm_switchers(actions: DataFrame, arm: str = "exp_group") -> DataFrame:
    """Users whose actions carry two or more arms, with their first and last arm and the
    time of their first action in an arm other than the first one.

    Reduced per (user, arm) first, so the per-user step sees at most one row per arm.
    Ties in time go to the smaller arm.
    """
    per_arm = actions.groupBy("user_id", arm).agg(
        F.min("time").alias("first_t"), F.max("time").alias("last_t")
    )
    users = per_arm.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_arms"),
        F.min(F.struct("first_t", arm)).alias("first"),
        F.max(F.struct(F.col("last_t"), (-F.col(arm)).alias("neg"))).alias("last"),
        F.collect_list(F.struct("first_t", arm)).alias("arms"),
    )
    first_group = F.col("first").getField(arm)
    return users.where(F.col("n_arms") >= 2).select(
        "user_id",
        "n_arms",
        first_group.alias("first_group"),
        (-F.col("last").getField("neg")).cast("int").alias("last_group"),
        F.array_min(F.filter("arms", lambda x: x.getField(arm) != first_group))
        .getField("first_t")
        .alias("switch_time"),
    )
