"""The A/A check of the experiment splitter: per-user CTR, balance, resampled tests.

Two arms that received the same product should differ only by chance. The check
draws many random subsamples of users from both arms and runs a Welch t-test of mean
per-user CTR on each; a sound splitter rejects in about ``alpha`` of the replicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import hash_uniform
from feedlens.operators import cleaning, describe, metrics, resample, ttest
from feedlens.plans import params
from feedlens.session import job_folder, materialize
from feedlens.sources import read_feed_actions

QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def user_ctr_job(
    spark: SparkSession,
    data_dir: str,
    start=params.AA_START,
    end=params.AA_END,
    arms=params.AA_ARMS,
    write: bool = True,
) -> DataFrame:
    """Likes, views and CTR per user and arm over the A/A window.

    The user metrics table is written under the checkpoint folder (``write``) and read
    back, so the balance, histogram and test jobs start from it rather than the log.
    """
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    out = metrics.user_ctr(clean, start, end, arms)
    return materialize(out, "user_ctr") if write else out


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the A/A arms with a defined CTR: the units that are sampled."""
    return user_ctr_job(spark, data_dir).where(F.col("ctr").isNotNull())


def arm_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per A/A arm and each arm's share of all user rows."""
    return describe.arm_balance(user_ctr_job(spark, data_dir)).select("exp_group", "users", "share_pct")


def ctr_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user CTR counts per arm on shared automatic bins."""
    return describe.histogram(user_ctr_job(spark, data_dir), "ctr", by=["exp_group"]).select(
        "exp_group", "bin", "lower", "upper", "n"
    )


def ctr_quantiles_approx_job(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate CTR quantiles per arm (rank error about ``1 / accuracy``), merged from
    per-partition summaries without a sort."""
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    q = _units(spark, data_dir).groupBy("exp_group").agg(
        F.percentile_approx("ctr", probs, accuracy).alias("qs")
    )
    pairs = F.arrays_zip(probs.alias("p"), F.col("qs").alias("ctr"))
    return q.select("exp_group", F.inline(pairs)).select("exp_group", "p", "ctr")


def sample_per_arm_job(
    spark: SparkSession, data_dir: str, n: int = params.AA_SAMPLE_SIZE, seed: int = params.SEED
) -> DataFrame:
    """One simple random sample of ``n`` users per arm (capped at the smaller arm)."""
    drawn = resample.sample_units(_units(spark, data_dir), params.AA_ARMS, n, 1, seed)
    return drawn.select("exp_group", "user_id", "likes", "views", "ctr")


def replicate_samples_job(
    spark: SparkSession,
    data_dir: str,
    n: int = params.AA_SAMPLE_SIZE,
    replicates: int = params.AA_REPLICATES,
    seed: int = params.SEED,
) -> DataFrame:
    """Independent per-arm samples for every replicate, keyed by replicate."""
    drawn = resample.sample_units(_units(spark, data_dir), params.AA_ARMS, n, replicates, seed)
    return drawn.select("replicate", "exp_group", "user_id", "ctr")


def checked_sizes(units: DataFrame, arms) -> dict:
    sizes = resample.arm_sizes(resample.tag_units(units, arms, "exp_group", None))
    for i, arm in enumerate(arms):
        if sizes.get((0, i), 0) == 0:
            raise ValueError(f"arm {arm} has no eligible unit (a user with a defined CTR)")
    return sizes


def _aa_pvalues(spark, data_dir, n, replicates, seed):
    # The units are read by the size check, the numbering and the draws: written once.
    units = materialize(_units(spark, data_dir), "aa_units")
    sizes = checked_sizes(units, params.AA_ARMS)
    pv = resample.resampled_pvalues(units, "ctr", params.AA_ARMS, n, replicates, seed, sizes=sizes)
    sample_size = min(n, sizes[(0, 0)], sizes[(0, 1)])
    return pv.drop(resample.KEY), sample_size


def aa_pvalues_job(
    spark: SparkSession,
    data_dir: str,
    n: int = params.AA_SAMPLE_SIZE,
    replicates: int = params.AA_REPLICATES,
    seed: int = params.SEED,
) -> DataFrame:
    """One Welch t-test per replicate: sizes, means, t, degrees of freedom, p-value."""
    return _aa_pvalues(spark, data_dir, n, replicates, seed)[0]


def aa_test_job(
    spark: SparkSession,
    data_dir: str,
    n: int = params.AA_SAMPLE_SIZE,
    replicates: int = params.AA_REPLICATES,
    seed: int = params.SEED,
    alpha: float = params.AA_ALPHA,
) -> DataFrame:
    """False-positive rate of the splitter over resampled A/A replicates.

    Fails when an arm has no eligible unit. The replicate p-values are written as a
    side table under the checkpoint folder and the rate is computed from that table.
    """
    pv, sample_size = _aa_pvalues(spark, data_dir, n, replicates, seed)
    path = job_folder(spark, "aa_pvalues")
    pv.write.mode("overwrite").parquet(path)
    rate = ttest.rejection_rate(spark.read.parquet(path), alpha)
    return rate.select(
        F.col("tests").alias("replicates"),
        F.lit(sample_size).cast("long").alias("sample_size"),
        "n_rejected",
        "n_undefined",
        "rejection_pct",
    )


def pvalue_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/A replicate p-values on automatic bins; a sound splitter looks uniform."""
    pv = aa_pvalues_job(spark, data_dir)
    return describe.histogram(pv, "p_value").select("bin", "lower", "upper", "n")


def splitter_aa_check_job(
    spark: SparkSession,
    data_dir: str,
    arm: int = params.AA_ARMS[0],
    n: int = params.AA_SAMPLE_SIZE,
    replicates: int = params.AA_REPLICATES,
    seed: int = params.SEED,
    alpha: float = params.AA_ALPHA,
) -> DataFrame:
    """Validate the A/A procedure itself: split one arm's users at random into stand-in
    arms ``x`` and ``y`` (no true difference is possible) and run the resampled test."""
    units = materialize(_units(spark, data_dir).where(F.col("exp_group") == arm), "aa_units")
    split = units.withColumn(
        "standin", F.when(hash_uniform(F.lit(seed), F.lit("split"), F.col("user_id")) < 0.5, "x").otherwise("y")
    )
    sizes = resample.arm_sizes(resample.tag_units(split, ("x", "y"), "standin", None))
    pv = resample.resampled_pvalues(split, "ctr", ("x", "y"), n, replicates, seed, arm="standin", sizes=sizes)
    m = max(0, min(n, sizes.get((0, 0), 0), sizes.get((0, 1), 0)))
    rate = ttest.rejection_rate(pv, alpha)
    return rate.select(
        F.lit(sizes.get((0, 0), 0)).cast("long").alias("units_x"),
        F.lit(sizes.get((0, 1), 0)).cast("long").alias("units_y"),
        F.col("tests").alias("replicates"),
        F.lit(m).cast("long").alias("sample_size"),
        "n_rejected",
        "n_undefined",
        "rejection_pct",
    )


def _daily_units(spark: SparkSession, data_dir: str, arms, by=()) -> DataFrame:
    clean = cleaning.clean_actions(read_feed_actions(spark, data_dir))
    per_user = (
        clean.where(F.col("exp_group").isin(list(arms)))
        .groupBy("day", *by, "exp_group", "user_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
    )
    return per_user.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views")))


def daily_aa_tests_job(spark: SparkSession, data_dir: str, arms=params.AA_ARMS) -> DataFrame:
    """Welch t-test of per-user CTR between the A/A arms on each day's actions alone."""
    a, b = arms
    return ttest.welch_ttest(_daily_units(spark, data_dir, arms), "ctr", "exp_group", a, b, by=["day"])


def daily_aa_tests_by_segment_job(spark: SparkSession, data_dir: str, arms=params.AA_ARMS, by=("os",)) -> DataFrame:
    """The daily A/A test within each segment: a broken splitter shows in all of them."""
    a, b = arms
    return ttest.welch_ttest(_daily_units(spark, data_dir, arms, by), "ctr", "exp_group", a, b, by=["day", *by])


def daily_aa_rejection_rate_job(
    spark: SparkSession, data_dir: str, alpha: float = params.AA_ALPHA
) -> DataFrame:
    """Share of days whose daily A/A test rejects at ``alpha``."""
    rate = ttest.rejection_rate(daily_aa_tests_job(spark, data_dir), alpha)
    return rate.select(F.col("tests").alias("days"), "n_rejected", "n_undefined", "rejection_pct")


# Independent statements in DuckDB SQL over views named after the input tables.
_USER_CTR_CTE = f"""{cleaning.CLEAN_ACTIONS_DUCKDB_CTE},
u AS (
  SELECT user_id, exp_group, count_if(action = 'like')::BIGINT AS likes,
         count_if(action = 'view')::BIGINT AS views,
         count_if(action = 'like') / nullif(count_if(action = 'view'), 0) AS ctr
  FROM clean
  WHERE day BETWEEN DATE '2023-12-22' AND DATE '2023-12-28' AND exp_group IN (2, 3)
  GROUP BY user_id, exp_group
)"""

USER_CTR_SQL = f"WITH {_USER_CTR_CTE} SELECT * FROM u"

ARM_BALANCE_SQL = f"""
WITH {_USER_CTR_CTE}
SELECT exp_group, count(*)::BIGINT AS users, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM u GROUP BY exp_group
"""

CTR_HISTOGRAM_SQL = f"""
WITH {_USER_CTR_CTE},
v AS (SELECT exp_group, ctr FROM u WHERE ctr IS NOT NULL AND NOT isnan(ctr)),
s AS (SELECT count(*) AS n, min(ctr) AS lo, max(ctr) AS hi,
             quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.75) AS q3 FROM v),
e AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE greatest(ceil((hi - lo) / least(
             greatest(2.0 * (q3 - q1) * pow(n, -1.0 / 3.0), (hi - lo) / sqrt(n) / 2.0),
             (hi - lo) / (log2(n) + 1.0))), 1)::INT END AS k,
         CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo,
         CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS r
  FROM s
),
b AS (SELECT v.exp_group, least(floor((ctr - e.lo) * e.k / e.r), e.k - 1)::INT AS bin FROM v, e),
g AS (SELECT DISTINCT exp_group FROM v),
grid AS (SELECT g.exp_group, unnest(range(0, e.k)) AS bin FROM g, e)
SELECT grid.exp_group, grid.bin::INT AS bin, e.lo + grid.bin * e.r / e.k AS lower,
       CASE WHEN grid.bin = e.k - 1 THEN e.lo + e.r ELSE e.lo + (grid.bin + 1) * e.r / e.k END AS upper,
       (SELECT count(*) FROM b WHERE b.exp_group = grid.exp_group AND b.bin = grid.bin)::BIGINT AS n
FROM grid, e
"""


def aa_power_job(
    spark: SparkSession,
    data_dir: str,
    lift: float = 0.02,
    n: int = params.AA_SAMPLE_SIZE,
    replicates: int = params.AA_REPLICATES,
    seed: int = params.SEED,
    alpha: float = params.AA_ALPHA,
) -> DataFrame:
    """Power of the resampled test on the A/A arms: the share of replicates that reject
    once every unit of the second arm has its CTR raised by ``lift`` (absolute).

    Run for a few lifts it shows the smallest effect the split and sample size can
    detect; with ``lift=0`` it is the A/A false-positive rate.
    """
    b = params.AA_ARMS[1]
    units = materialize(_units(spark, data_dir), "aa_units")
    sizes = checked_sizes(units, params.AA_ARMS)
    lifted = units.withColumn("ctr", F.when(F.col("exp_group") == b, F.col("ctr") + F.lit(float(lift))).otherwise(F.col("ctr")))
    pv = resample.resampled_pvalues(lifted, "ctr", params.AA_ARMS, n, replicates, seed, sizes=sizes)
    rate = ttest.rejection_rate(pv, alpha)
    return rate.select(
        F.lit(float(lift)).alias("lift"),
        F.col("tests").alias("replicates"),
        F.lit(min(n, sizes[(0, 0)], sizes[(0, 1)])).cast("long").alias("sample_size"),
        "n_rejected",
        "n_undefined",
        F.col("rejection_pct").alias("power_pct"),
    )
