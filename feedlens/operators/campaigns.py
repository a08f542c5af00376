"""Campaign definitions: rule checks and per-day period labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PRE_DAYS = 4


def campaign_rules() -> list[tuple[str, F.Column]]:
    """(rule, broken?) pairs over a campaigns row; the post period is start_day..post_end."""
    c = F.col
    return [
        ("bad_campaign_window", c("end_day") < c("start_day")),
        ("bad_pre", c("pre_end") < c("pre_start")),
        ("overlap", c("pre_end") >= c("start_day")),
        ("short_pre", F.datediff("pre_end", "pre_start") + 1 < MIN_PRE_DAYS),
        ("bad_post", c("post_end") < c("end_day")),
    ]


def validate_campaigns(campaigns: DataFrame) -> DataFrame:
    """One row per campaign and broken rule; passing campaigns have none."""
    checks = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.coalesce(bad, F.lit(True)).alias("bad")) for name, bad in campaign_rules()]
    )
    return (
        campaigns.select("campaign_id", F.inline(checks))
        .where("bad")
        .select("campaign_id", "rule")
    )


def valid_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns that break no rule and whose periods are ordered and disjoint."""
    ok = F.lit(True)
    for _, bad in campaign_rules():
        ok = ok & ~F.coalesce(bad, F.lit(True))
    ordered = (F.col("pre_start") <= F.col("pre_end")) & (F.col("pre_end") < F.col("start_day")) & (F.col("start_day") <= F.col("post_end"))
    return campaigns.where(ok & ordered)


def label_campaign_days(campaigns: DataFrame) -> DataFrame:
    """``campaign_id, day, period`` for every day from pre_start to post_end of each
    campaign with ``pre_start <= pre_end < start_day <= post_end``; other campaigns give
    no rows. Days between the periods get a NULL period."""
    ordered = (F.col("pre_start") <= F.col("pre_end")) & (F.col("pre_end") < F.col("start_day")) & (F.col("start_day") <= F.col("post_end"))
    days = campaigns.where(ordered).select(
        "campaign_id", "pre_start", "pre_end", "start_day", "post_end",
        F.explode(F.sequence("pre_start", "post_end")).alias("day"),
    )
    period = (
        F.when(F.col("day") <= F.col("pre_end"), "pre")
        .when(F.col("day") >= F.col("start_day"), "post")
    )
    return days.select("campaign_id", "day", period.alias("period"))


DRIVERS = ("arrived", "left", "viewing", "liking", "unsplit")


def likes_drivers(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Split each campaign's change in likes over what users did differently.

    ``actions`` are clean actions. The campaign's days are compared with the same weekdays
    just before, moved back by the fewest whole weeks that avoid an overlap. Users who act in
    one period only have 'arrived' or 'left'. For the others the change is split into more
    'viewing', at the mean readiness to like, and more 'liking', at the mean number of views;
    without views in a period it stays 'unsplit'. Five rows per campaign; their changes sum to
    the change in all likes.
    """
    length = F.datediff("end_day", "start_day") + 1
    valid = campaigns.where("start_day <= end_day").select("campaign_id", "start_day", "end_day", (F.ceil(length / 7) * 7).cast("int").alias("back"))
    days = valid.select("campaign_id", "back", F.explode(F.sequence("start_day", "end_day")).alias("during"))
    periods = F.array(F.struct(F.lit(1).alias("period"), F.col("during").alias("day")), F.struct(F.lit(0).alias("period"), F.date_sub("during", F.col("back")).alias("day")))
    tagged = actions.join(days.select("campaign_id", F.inline(periods)), "day")
    counts = [F.count_if((F.col("period") == p) & (F.col("action") == a)).alias(f"{a[0]}{p}") for p in (0, 1) for a in ("like", "view")]
    users = tagged.groupBy("campaign_id", "user_id").agg(*counts)
    l0, v0, l1, v1 = (F.col(c).cast("double") for c in ("l0", "v0", "l1", "v1"))

    def part(driver: str, change: F.Column) -> F.Column:
        return F.struct(F.lit(driver).alias("driver"), change.alias("change"))

    before, after = F.try_divide(l0, v0), F.try_divide(l1, v1)
    parts = (
        F.when(l0 + v0 == 0, F.array(part("arrived", l1)))
        .when(l1 + v1 == 0, F.array(part("left", -l0)))
        .when((v0 == 0) | (v1 == 0), F.array(part("unsplit", l1 - l0)))
        .otherwise(F.array(part("viewing", (v1 - v0) * (before + after) / 2), part("liking", (after - before) * (v0 + v1) / 2)))
    )
    found = users.select("campaign_id", F.inline(parts)).groupBy("campaign_id", "driver").agg(F.count(F.lit(1)).alias("users"), F.sum("change").alias("likes_change"))
    frame = valid.select("campaign_id", F.explode(F.array(*map(F.lit, DRIVERS))).alias("driver"))
    return frame.join(found, ["campaign_id", "driver"], "left").fillna(0, subset=["users", "likes_change"])
