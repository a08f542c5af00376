"""Descriptive operators: arm balance, histograms, correlations, long-form series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import join_null_safe, ratio
from feedlens.operators.distributions import exact_quantiles


def arm_balance(units: DataFrame, arm: str = "exp_group", by: Sequence[str] = ()) -> DataFrame:
    """Rows (units) per arm and each arm's percentage of all rows (per ``by`` group).

    A unit present in two arms counts in both. The share is taken over the per-arm
    counts, a result with one row per arm.
    """
    counts = units.groupBy(*by, arm).agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy(*by)) if by else F.sum("users").over(Window.partitionBy())
    return counts.withColumn("share_pct", ratio("users", total) * F.lit(100.0))


def _auto_bins(n: F.Column, lo: F.Column, hi: F.Column, q1: F.Column, q3: F.Column) -> F.Column:
    """Number of bins of NumPy's 'auto' rule: the smaller of Sturges' width and the
    Freedman-Diaconis width (bounded below by half the square-root rule's width)."""
    r = hi - lo
    nd = n.cast("double")
    fd = F.lit(2.0) * (q3 - q1) * F.pow(nd, F.lit(-1.0 / 3.0))
    sqrt_bw = r / F.sqrt(nd)
    sturges = r / (F.log2(nd) + F.lit(1.0))
    width = F.least(F.greatest(fd, sqrt_bw / F.lit(2.0)), sturges)
    return F.when(r == 0, F.lit(1)).otherwise(F.greatest(F.ceil(r / width), F.lit(1)).cast("int"))


def histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    bins: int | str = "auto",
    shared: bool = True,
) -> DataFrame:
    """Counts of ``value`` per bin, with empty bins, as ``by..., bin, lower, upper, n``.

    Bins are equal-width over ``[min, max]``; the last bin also holds the maximum. With
    ``shared`` the edges come from the pooled values of all ``by`` groups (so groups can
    be compared bin by bin), otherwise from each group's own values. ``bins="auto"``
    follows NumPy's automatic rule; an int fixes the count. When all values are equal
    there is one bin of width 1 centred on the value. NULL and NaN values are ignored.

    The edges need the count, minimum, maximum and exact quartiles (see
    :func:`exact_quantiles`, which gathers no values); the counts need one more
    pass, with the edges joined as a one-row-per-group table.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    edge_keys = [] if shared else list(by)
    quart = exact_quantiles(vals, value, (0.25, 0.75), edge_keys).groupBy(*edge_keys).agg(
        F.array(
            F.max(F.when(F.col("p") == 0.25, F.col("q"))), F.max(F.when(F.col("p") == 0.75, F.col("q")))
        ).alias("_q")
    )
    stats = vals.groupBy(*edge_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(value).cast("double").alias("_lo"),
        F.max(value).cast("double").alias("_hi"),
    )
    if edge_keys:
        stats = join_null_safe(stats, quart, edge_keys, "inner")
    else:
        stats = stats.withColumn("_q", quart.select("_q").scalar())
    k = (
        _auto_bins(F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("_q")[0], F.col("_q")[1])
        if bins == "auto"
        else F.lit(int(bins))
    )
    same = F.col("_hi") == F.col("_lo")
    edges = stats.select(
        *edge_keys,
        k.alias("_k"),
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo")).alias("_r"),
    )

    def lower(i: F.Column) -> F.Column:
        return F.col("_lo") + i.cast("double") * F.col("_r") / F.col("_k").cast("double")

    x = F.col(value).cast("double")
    raw_bin = F.least(
        F.floor((x - F.col("_lo")) * F.col("_k").cast("double") / F.col("_r")).cast("int"),
        F.col("_k") - 1,
    )
    # Guard against a one-ulp disagreement between the division and the edge formula.
    fixed = (
        F.when(x < lower(raw_bin), raw_bin - 1)
        .when((raw_bin < F.col("_k") - 1) & (x >= lower(raw_bin + 1)), raw_bin + 1)
        .otherwise(raw_bin)
    )
    # Per-group edges hold one row per group and are joined on the group keys; shared
    # edges are one row, used as a scalar subquery. The values are never shuffled, only
    # their per-bin counts.
    if edge_keys:
        binned = join_null_safe(vals, edges, edge_keys, "inner")
        frame = join_null_safe(vals.select(*by).distinct(), edges, edge_keys, "inner")
    else:
        shared_edges = edges.select(F.struct("_k", "_lo", "_r").alias("e")).scalar()
        attach = [shared_edges.getField(c).alias(c) for c in ("_k", "_lo", "_r")]
        binned = vals.select("*", *attach)
        frame = (vals.select(*by).distinct() if by else vals.sparkSession.range(1).drop("id")).select("*", *attach)
    counts = binned.groupBy(*by, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))

    all_bins = frame.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    out = (
        join_null_safe(all_bins, counts, [*by, "bin"], "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
        .withColumn("lower", lower(F.col("bin")))
        .withColumn(
            "upper",
            F.when(F.col("bin") == F.col("_k") - 1, F.col("_lo") + F.col("_r")).otherwise(lower(F.col("bin") + 1)),
        )
    )
    return out.select(*by, "bin", "lower", "upper", "n")


def correlation_matrix(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, in long form.

    Each pair uses the rows where both values are present. The result is NULL when
    fewer than two such rows remain or either column is constant on them (never an
    error or NaN). One aggregation computes every pair.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            if a == b:
                corr = F.when(corr.isNotNull(), F.lit(1.0))
            # Clamp rounding overshoot only; greatest/least would turn NULL into a bound.
            clamped = F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
            aggs.append(clamped.alias(f"{i}_{cols.index(b)}"))
    wide = df.groupBy(*by).agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            pairs.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(key).alias("corr")))
    return wide.select(*by, F.inline(F.array(*pairs)))


def to_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per id and metric with the value as a double; NULL values are kept."""
    wide = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(list(ids), list(metrics), "metric", "value")


def period_overlay(series: DataFrame, periods: Sequence[tuple[str, object, object]]) -> DataFrame:
    """Rows of a long series falling in each named period (inclusive dates).

    Periods may overlap: a shared day appears once in each.
    """
    listed = F.array(
        *[
            F.struct(F.lit(name).alias("period"), F.lit(str(lo)).cast("date").alias("lo"), F.lit(str(hi)).cast("date").alias("hi"))
            for name, lo, hi in periods
        ]
    )
    # The periods are the caller's short list: each row is matched against it in place.
    joined = series.select("*", F.inline(listed)).where(F.col("day").between(F.col("lo"), F.col("hi")))
    return joined.select("period", "metric", "day", "value")
