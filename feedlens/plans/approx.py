"""Sketch-based summaries that stay cheap over the whole log at any scale.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which merge
partially on the map side and stay exact while a group's count is small. Quantiles use
``percentile_approx`` summaries. Top posts use exact combinable counts: a count needs no
sketch to survive the viral post, since partial aggregation reduces it per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day
from feedlens.operators import cleaning, quality
from feedlens.sources import read_feed_actions

DELAY_PROBS = (0.5, 0.9, 0.99)


def dau_approx_job(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct active users per day and arm (relative error about 0.8%)."""
    valid = cleaning.valid_actions(read_feed_actions(spark, data_dir))
    return valid.groupBy(event_day("time").alias("day"), "exp_group").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("dau_est")
    )


def post_reach_approx_job(spark: SparkSession, data_dir: str, lg_k: int = 13) -> DataFrame:
    """Estimated distinct viewers per post (relative error about 1.2%)."""
    valid = cleaning.valid_actions(read_feed_actions(spark, data_dir))
    views = valid.where((F.col("action") == "view") & F.col("post_id").isNotNull())
    return views.groupBy("post_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("reach_est"))


def top_posts_approx_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most viewed posts over the whole log, copies counted once.

    The per-post counts are exact; the top-k is taken per partition and merged, so no
    task sorts all posts.
    """
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    views = clean.where((F.col("action") == "view") & F.col("post_id").isNotNull())
    counts = views.groupBy("post_id").agg(F.count(F.lit(1)).alias("views_est"))
    top = counts.orderBy(F.desc("views_est"), "post_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("views_est"), "post_id")).cast("int")
    return top.select(rank.alias("rank"), "post_id", "views_est")


def delay_quantiles_approx_job(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per event day of the ingestion delay of each group of
    copies (earliest delivery minus event time, in seconds)."""
    groups = quality.copy_groups(read_feed_actions(spark, data_dir), normalise=False)
    delays = groups.select(
        event_day("time").alias("day"), quality.delay_seconds("first_ingest", "time").alias("delay")
    )
    probs = F.array(*[F.lit(p) for p in DELAY_PROBS])
    q = delays.groupBy("day").agg(F.percentile_approx("delay", probs, accuracy).alias("qs"))
    return q.select("day", F.inline(F.arrays_zip(probs.alias("p"), F.col("qs").alias("delay_seconds"))))


# Independent statement in DuckDB SQL over a view named ``feed_actions``.
TOP_POSTS_SQL = f"""
WITH {cleaning.CLEAN_ACTIONS_DUCKDB_CTE},
c AS (SELECT post_id, count(*)::BIGINT AS views_est FROM clean WHERE action = 'view' AND post_id IS NOT NULL GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY views_est DESC, post_id) AS INT) AS rank, post_id, views_est
FROM c ORDER BY views_est DESC, post_id LIMIT 20
"""
