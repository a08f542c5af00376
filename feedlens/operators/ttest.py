"""Welch's two-sample t-test as a grouped aggregate.

One pass computes each arm's count, mean and sample variance per group; the statistic,
the Welch-Satterthwaite degrees of freedom and the two-sided p-value are then column
arithmetic on one row per group, so thousands of tests run as one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.stats import student_t_two_sided_p


def arm_moments(df: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_a, n_b, mean_a, mean_b, var_a, var_b`` of non-NULL values."""
    v = F.col(value).cast("double")
    ok = v.isNotNull() & ~F.isnan(v)

    def side(label, suffix):
        val = F.when(ok & (F.col(arm) == F.lit(label)), v)
        return [
            F.count(val).alias(f"n_{suffix}"),
            F.avg(val).alias(f"mean_{suffix}"),
            F.var_samp(val).alias(f"var_{suffix}"),
        ]

    return df.groupBy(*by).agg(*side(a, "a"), *side(b, "b"))


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Add ``t``, ``dof`` and ``p_value``; NULL when an arm has under two values or both
    variances are zero."""
    va = F.col("var_a") / F.col("n_a")
    vb = F.col("var_b") / F.col("n_b")
    se2 = va + vb
    defined = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se2 > 0)
    t = F.when(defined, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(
        defined,
        se2 * se2 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)),
    )
    return moments.withColumn("t", t).withColumn("dof", dof).withColumn(
        "p_value", student_t_two_sided_p(F.col("t"), F.col("dof"))
    )


def welch_ttest(df: DataFrame, value: str, arm: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided unequal-variance t-test of mean ``value``, arm ``a`` against ``b``.

    Output: ``by..., n_a, n_b, mean_a, mean_b, t, dof, p_value``. Swapping the arms
    negates ``t`` and keeps ``p_value``.
    """
    res = welch_from_moments(arm_moments(df, value, arm, a, b, by))
    return res.select(*by, "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value")


def rejection_rate(pvalues: DataFrame, alpha: float | F.Column = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """Tests, rejections at ``p <= alpha``, undefined p-values and the rejection percentage.

    An undefined (NULL) p-value counts as not rejected and stays in the denominator.
    """
    a = alpha if isinstance(alpha, F.Column) else F.lit(float(alpha))
    return pvalues.groupBy(*by).agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("p_value") <= a).alias("n_rejected"),
        F.count_if(F.col("p_value").isNull()).alias("n_undefined"),
    ).withColumn("rejection_pct", F.try_divide(F.col("n_rejected") * F.lit(100.0), F.col("tests")))
