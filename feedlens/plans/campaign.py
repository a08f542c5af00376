"""Campaign analysis: daily series, correlations, overlays and counterfactual impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import describe, impact, metrics
from feedlens.operators.campaigns import label_campaign_days, likes_drivers, valid_campaigns, validate_campaigns
from feedlens.plans import daily, params
from feedlens.plans.daily import action_frames, daily_metrics_job
from feedlens.session import job_folder, materialize
from feedlens.sources import read_campaigns

SUMMARY_COLUMNS = (
    "scope",
    "actual",
    "predicted",
    "predicted_lower",
    "predicted_upper",
    "abs_effect",
    "abs_effect_lower",
    "abs_effect_upper",
    "rel_effect",
    "p_value",
    "significant",
    "status",
)


def metric_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics in long form: one row per metric and day, NULL values kept."""
    daily = daily_metrics_job(spark, data_dir)
    return describe.to_long(daily, ["day"], metrics.DAILY_METRICS).select("metric", "day", "value")


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the seven daily metrics."""
    return describe.correlation_matrix(daily_metrics_job(spark, data_dir), metrics.DAILY_METRICS)


def period_overlay_job(spark: SparkSession, data_dir: str, periods=params.OVERLAY_PERIODS) -> DataFrame:
    """Each metric's values in the week before the campaign and in the campaign week."""
    return describe.period_overlay(metric_series_job(spark, data_dir), periods)


def label_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each valid campaign's span labelled 'pre', 'post' or NULL."""
    return label_campaign_days(read_campaigns(spark, data_dir)).select("campaign_id", "day", "period")


def validate_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign and broken rule."""
    return validate_campaigns(read_campaigns(spark, data_dir))


def campaign_likes_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each campaign's likes: users who came or left, viewing, or liking."""
    clean, _ = action_frames(spark, data_dir)
    return likes_drivers(clean, read_campaigns(spark, data_dir))


def _modelled_series(spark, data_dir, pre=params.PRE_PERIOD, post=params.POST_PERIOD):
    impact.check_periods(pre, post)
    daily = daily_metrics_job(spark, data_dir)
    long = describe.to_long(daily, ["day"], params.MODELLED_METRICS)
    # A few hundred rows read by the fit, the forecasts and the summary: computed once.
    return materialize(impact.label_periods(long, pre, post), "impact_series")


KEYS = ["metric"]


def impact_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted level model per metric and grid value of the variance ratio."""
    fitted = impact.fit(_modelled_series(spark, data_dir), KEYS)
    return fitted.drop("preds")


def impact_forecast_job(spark: SparkSession, data_dir: str, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Observed value, counterfactual and 95% band per metric and day of both periods."""
    fc = impact.forecast(_modelled_series(spark, data_dir), KEYS, alpha)
    return fc.select("metric", "day", "period", "actual", "predicted", "predicted_lower", "predicted_upper")


def impact_pointwise_job(spark: SparkSession, data_dir: str, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Daily effect, observed minus counterfactual, with its band."""
    fc = impact.forecast(_modelled_series(spark, data_dir), KEYS, alpha)
    return impact.pointwise(fc, KEYS)


def impact_cumulative_job(spark: SparkSession, data_dir: str, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Running effect over the post period with a band for the running sum."""
    cum = impact.cumulative(_modelled_series(spark, data_dir), KEYS, alpha)
    return cum.select("metric", "day", "cum_effect", "cum_lower", "cum_upper")


def campaign_impact_job(spark: SparkSession, data_dir: str, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Average and cumulative impact of the campaign on the six modelled metrics.

    Periods are checked before any fit. The per-day forecasts and the summary are
    written under the checkpoint folder; the summary is returned from its table.
    """
    series = _modelled_series(spark, data_dir)
    fitted = impact.fit(series, KEYS)
    folder = job_folder(spark, "campaign_impact")
    fitted.drop("preds").write.mode("overwrite").parquet(f"{folder}/fit")
    stored_fit = spark.read.parquet(f"{folder}/fit")
    # The one-step predictions need the fitted trajectories, kept in the fit's lineage.
    impact.forecast(series, KEYS, alpha, fitted).write.mode("overwrite").parquet(f"{folder}/forecast")
    summary = impact.summary(series, KEYS, alpha, stored_fit.withColumn("preds", F.lit(None)))
    summary.write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary").select("metric", *SUMMARY_COLUMNS)


def impact_report_job(spark: SparkSession, data_dir: str, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Per metric: direction, significance and a sentence stating both."""
    summ = impact.summary(_modelled_series(spark, data_dir), KEYS, alpha)
    return impact.report(summ, KEYS)


def campaigns_impact_all_job(spark: SparkSession, data_dir: str, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Impact summary for every valid campaign, each over its own periods.

    Series are the all-days daily metrics over the union of the campaigns' spans; each
    campaign takes its own days through an equi-join on the day.
    """
    days = label_campaign_days(valid_campaigns(read_campaigns(spark, data_dir)))
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    # Without a valid campaign the join below leaves no series, but every column has its type.
    window = {"start": span["lo"], "end": span["hi"]} if span["lo"] else {}
    daily = daily_metrics_job(spark, data_dir, how="all_days", **window)
    long = describe.to_long(daily, ["day"], params.MODELLED_METRICS)
    series = materialize(long.join(days, "day", "inner"), "impact_series")
    keys = ["campaign_id", "metric"]
    return impact.summary(series, keys, alpha).select(*keys, *SUMMARY_COLUMNS)


def impact_by_segment_job(
    spark: SparkSession,
    data_dir: str,
    segment: str = "os",
    alpha: float = params.IMPACT_ALPHA,
) -> DataFrame:
    """Campaign impact on the six modelled metrics separately per segment value."""
    pre, post = params.PRE_PERIOD, params.POST_PERIOD
    impact.check_periods(pre, post)
    clean, valid = action_frames(spark, data_dir)
    activity = metrics.daily_activity(clean, pre[0], post[1], [segment])
    new_posts = metrics.daily_new_posts(metrics.post_first_seen(valid, [segment]), [segment])
    daily = metrics.daily_metrics(activity, new_posts, pre[0], post[1], [segment], how="all_days")
    long = describe.to_long(daily, ["day", segment], params.MODELLED_METRICS)
    series = materialize(impact.label_periods(long, pre, post), "impact_series")
    keys = [segment, "metric"]
    return impact.summary(series, keys, alpha).select(*keys, *SUMMARY_COLUMNS)


# Independent statements in DuckDB SQL over views named after the input tables.
_METRICS = ("dau", "likes", "views", "ctr", "avg_likes", "avg_views", "new_posts")
_DAILY_DUCK = daily.DAILY_METRICS_SQL

METRIC_SERIES_SQL = "WITH d AS (" + _DAILY_DUCK + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, day, CAST({m} AS DOUBLE) AS value FROM d" for m in _METRICS
)

CORRELATION_MATRIX_SQL = "WITH d AS (" + _DAILY_DUCK + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS metric_a, '{b}' AS metric_b, "
    + (
        f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN 1.0 END"
        if a == b
        else f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"
    )
    + " AS corr FROM d"
    for a in _METRICS
    for b in _METRICS
)

PERIOD_OVERLAY_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}),
p AS (SELECT * FROM (VALUES ('before', DATE '2024-01-05', DATE '2024-01-12'),
                            ('during', DATE '2024-01-12', DATE '2024-01-18')) t(period, lo, hi))
SELECT period, metric, day, value FROM s JOIN p ON s.day BETWEEN p.lo AND p.hi
"""

LABEL_PERIODS_SQL = """
WITH c AS (SELECT * FROM campaigns WHERE pre_start <= pre_end AND pre_end < start_day AND start_day <= post_end),
d AS (SELECT campaign_id, pre_end, start_day, CAST(unnest(range(pre_start, post_end + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT campaign_id, day,
       CASE WHEN day <= pre_end THEN 'pre' WHEN day >= start_day THEN 'post' END AS period
FROM d
"""

VALIDATE_CAMPAIGNS_SQL = """
SELECT campaign_id, 'bad_campaign_window' AS rule FROM campaigns WHERE end_day < start_day
UNION ALL SELECT campaign_id, 'bad_pre' FROM campaigns WHERE pre_end < pre_start
UNION ALL SELECT campaign_id, 'overlap' FROM campaigns WHERE pre_end >= start_day
UNION ALL SELECT campaign_id, 'short_pre' FROM campaigns WHERE date_diff('day', pre_start, pre_end) + 1 < 4
UNION ALL SELECT campaign_id, 'bad_post' FROM campaigns WHERE post_end < end_day
"""
