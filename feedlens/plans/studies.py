"""Whole studies: one stored table, and every output taken from it.

A study reads the log once, for its daily or user table. The folder of a run, under the
checkpoint root, holds that table and the study's side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import describe, distributions, impact, metrics, resample, ttest
from feedlens.plans import params
from feedlens.plans.aa import checked_sizes, user_ctr_job
from feedlens.plans.daily import daily_metrics_job
from feedlens.session import job_folder


def _kept(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one table of a study and read it back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def campaign_study(daily: DataFrame, folder: str, phases=params.CAMPAIGN_PHASES, alpha: float = params.IMPACT_ALPHA) -> DataFrame:
    """Was the campaign's effect on each metric absent, short-lived or lasting?

    ``daily`` is a stored table of daily metrics. Writes below ``folder`` the ``correlations``
    of the metrics, the ``overlay`` of the weeks before and during the campaign, the fitted
    models (``fit``) and the daily forecasts with their effects (``forecast``). Returns, per
    metric and phase, the mean effect with its band, and a verdict over both phases.
    """
    _kept(describe.correlation_matrix(daily, metrics.DAILY_METRICS), folder, "correlations")
    _kept(describe.period_overlay(describe.to_long(daily, ["day"], metrics.DAILY_METRICS), params.OVERLAY_PERIODS), folder, "overlay")
    long = describe.to_long(daily, ["day"], params.MODELLED_METRICS)
    series = _kept(impact.label_periods(long, params.PRE_PERIOD, params.POST_PERIOD), folder, "series")
    keys = ["metric"]
    fitted = _kept(impact.fit(series, keys), folder, "fit")
    forecast = impact.forecast(series, keys, alpha, fitted)
    effects = impact.pointwise(forecast, keys).drop("period")
    _kept(forecast.join(effects, [*keys, "day"]), folder, "forecast")

    rows = impact.span_effects(series, keys, phases, alpha, fitted)
    both = Window.partitionBy("metric")
    (first, *_), (second, *_) = phases

    def of(phase: str, column: str) -> F.Column:
        return F.max(F.when(F.col("span") == phase, F.col(column))).over(both)

    early, late = of(first, "significant"), of(second, "significant")
    same = F.signum(of(first, "effect")) == F.signum(of(second, "effect"))
    verdict = (
        F.when(early.isNull() | late.isNull(), None)
        .when(~early & ~late, "none")
        .when(early & ~late, "short_lived")
        .when(early & late & same, "lasting")
        .otherwise("other")
    )
    return rows.withColumn("verdict", verdict).select(
        "metric", F.col("span").alias("phase"), "days", "actual", "predicted", "effect", "effect_lower", "effect_upper", "significant", "verdict", "status"
    )


def campaign_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign study from one daily table, written once."""
    folder = job_folder(spark, "campaign_study")
    daily = _kept(daily_metrics_job(spark, data_dir, write=False), folder, "daily_metrics")
    return campaign_study(daily, folder)


def impact_placebo_runs_job(
    spark: SparkSession,
    data_dir: str,
    starts=params.PLACEBO_STARTS,
    span=params.PLACEBO_SPAN,
    days=params.PLACEBO_DAYS,
    alpha: float = params.IMPACT_ALPHA,
) -> DataFrame:
    """Pretended campaigns in the weeks before the real one: does the method find effects?

    Every start has its own training window on the same daily series; all are fitted in one
    job. The share of significant runs per metric is written to ``false_alarms``.
    """
    folder = job_folder(spark, "impact_placebo_runs")
    daily = daily_metrics_job(spark, data_dir, *span, how="all_days", write=False)
    long = _kept(describe.to_long(daily, ["day"], params.MODELLED_METRICS), folder, "series")
    keys = ["metric", "start_day"]
    found = impact.summary(impact.rolling_periods(long, starts, *days), keys, alpha).where("scope = 'average'")
    runs = found.select(
        *keys,
        "actual",
        "predicted",
        F.col("abs_effect").alias("effect"),
        F.col("abs_effect_lower").alias("effect_lower"),
        F.col("abs_effect_upper").alias("effect_upper"),
        "significant",
        "status",
    )
    runs = _kept(runs, folder, "runs")
    alarms = runs.where("status = 'ok'").groupBy("metric").agg(
        F.count(F.lit(1)).alias("runs"), (F.avg(F.col("significant").cast("int")) * 100).alias("significant_pct")
    )
    _kept(alarms, folder, "false_alarms")
    return runs


def splitter_study(
    users: DataFrame,
    folder: str,
    arms=params.AA_ARMS,
    n: int = params.AA_SAMPLE_SIZE,
    replicates: int = params.AA_REPLICATES,
    seed: int = params.SEED,
    alpha: float = params.AA_ALPHA,
) -> DataFrame:
    """Does the splitter treat two arms alike? One row of numbers.

    ``users`` is a stored table of users with their arm and CTR. Writes below ``folder`` the
    ``ctr_histogram`` of both arms, the ``pvalues`` of all replicates and their
    ``pvalue_histogram``. Returns the arms' sizes, the largest distance between their CTR
    distributions, that of the p-values from a uniform one, and the share of rejections.
    Fails when an arm has no user with a defined CTR.
    """
    a, b = arms
    units = users.where(F.col("ctr").isNotNull())
    sizes = checked_sizes(units, arms)
    _kept(describe.histogram(users, "ctr", by=["exp_group"]), folder, "ctr_histogram")
    drawn = resample.resampled_pvalues(units, "ctr", arms, n, replicates, seed, sizes=sizes).drop(resample.KEY)
    pvalues = _kept(drawn, folder, "pvalues")
    _kept(describe.histogram(pvalues, "p_value"), folder, "pvalue_histogram")
    counts = users.agg(F.count_if(F.col("exp_group") == a).alias("users_a"), F.count_if(F.col("exp_group") == b).alias("users_b"))
    return counts.select(
        "users_a",
        "users_b",
        (F.lit(100.0) * F.col("users_a") / (F.col("users_a") + F.col("users_b"))).alias("share_a_pct"),
        distributions.sample_distance(units, "ctr", "exp_group", a, b).scalar().alias("ctr_distance"),
        distributions.uniform_distance(pvalues, "p_value").scalar().alias("pvalue_distance"),
        ttest.rejection_rate(pvalues, alpha).select("rejection_pct").scalar().alias("rejection_pct"),
    )


def splitter_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The A/A study from one user table, written once."""
    folder = job_folder(spark, "splitter_study")
    return splitter_study(_kept(user_ctr_job(spark, data_dir, write=False), folder, "users"), folder)
