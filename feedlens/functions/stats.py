"""Distribution tails as column expressions.

Spark has no Student t or normal distribution function, but it ships Apache Commons
Math. The tails are evaluated on the executors through ``try_reflect`` calls to its
special functions. Reflection is not code-generated, so these expressions are applied
to reduced data (one row per test), never per event.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    ``p = I_x(dof / 2, 1 / 2)`` with ``x = dof / (dof + t^2)``, the regularised incomplete
    beta function. NULL when ``t`` or ``dof`` is NULL or ``dof`` is not positive.
    """
    x = dof / (dof + t * t)
    p = _reflect(
        "org.apache.commons.math3.special.Beta",
        "regularizedBeta",
        x.cast("double"),
        (dof / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    )
    ok = t.isNotNull() & dof.isNotNull() & (dof > 0) & ~F.isnan(t) & ~F.isnan(dof)
    # Clamp only a computed value: greatest/least would turn a NULL into a bound.
    return F.when(ok & p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_upper_tail(z: Column) -> Column:
    """``P(Z > z)`` for a standard normal ``Z``: ``erfc(z / sqrt(2)) / 2``."""
    return _reflect(
        "org.apache.commons.math3.special.Erf", "erfc", (z / F.lit(2.0**0.5)).cast("double")
    ) / F.lit(2.0)


def normal_quantile(prob: float) -> float:
    """Standard normal quantile of a fixed probability (a plan parameter, not data)."""
    if not 0.0 < prob < 1.0:
        raise ValueError(f"probability must lie strictly between 0 and 1, got {prob}")
    return NormalDist().inv_cdf(prob)


def student_t_critical(alpha: float, dof: Column, steps: int = 60) -> Column:
    """The t that Student's t exceeds in absolute value with probability ``alpha``.

    Found by halving an interval: it lies between the normal quantile and that of one degree
    of freedom. ``dof`` must be at least 1; NULL stays NULL.
    """
    low, high = normal_quantile(1 - alpha / 2), math.tan(math.pi * (1 - alpha) / 2)
    start = F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"), dof.cast("double").alias("dof"))

    def halve(found: Column, _: Column) -> Column:
        middle = (found["low"] + found["high"]) / 2
        above = student_t_two_sided_p(middle, found["dof"]) > alpha
        return F.struct(
            F.when(above, middle).otherwise(found["low"]).alias("low"),
            F.when(above, found["high"]).otherwise(middle).alias("high"),
            found["dof"].alias("dof"),
        )

    return F.when(dof.isNotNull(), F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["low"])


def chi_squared_upper_tail(chi2: Column) -> Column:
    """Probability that a chi-squared variable with one degree of freedom is at least ``chi2``."""
    return 2 * normal_upper_tail(F.sqrt(chi2))
