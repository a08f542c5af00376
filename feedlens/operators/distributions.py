"""Distances between distributions, from running counts over ranges of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import join_null_safe, ratio
from feedlens.session import materialize


def running_counts(df: DataFrame, value: str, sides: dict[str, F.Column], by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct value ``x``, how many rows of each side lie at or below it.

    ``sides`` names conditions on the rows. Columns: ``by...``, ``x`` and, per side, the rows
    at ``x`` (``at_...``), those up to it (``upto_...``) and all of them (``all_...``). NULL and
    NaN values are left out; NULL is a group.

    Equal values are counted first. The distinct ones are then dealt out by ranges, each
    range counts on its own, and only one total per range is needed from those before it, so
    no task sees all values of a group.
    """
    x, by = F.col(value).cast("double"), list(by)
    counts = df.where(x.isNotNull() & ~F.isnan(x)).groupBy(*by, x.alias("x")).agg(*[F.count_if(c).alias(f"at_{s}") for s, c in sides.items()])
    ranged = materialize(counts.repartitionByRange(*by, "x").withColumn("range", F.spark_partition_id()), "running_counts")
    # One row for each group in a range: a short table.
    totals = ranged.groupBy("range", *by).agg(*[F.sum(f"at_{s}").alias(f"sum_{s}") for s in sides])
    group = Window.partitionBy(*by)
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "range",
        *by,
        *[F.coalesce(F.sum(f"sum_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in sides],
        *[F.sum(f"sum_{s}").over(group).alias(f"all_{s}") for s in sides],
    )
    within = Window.partitionBy("range", *by).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    upto = ranged.select("range", *by, "x", *[f"at_{s}" for s in sides], *[F.sum(f"at_{s}").over(within).alias(f"sum_{s}") for s in sides])
    return join_null_safe(upto, totals, ["range", *by], "inner").select(
        *by,
        "x",
        *[f"at_{s}" for s in sides],
        *[(F.col(f"sum_{s}") + F.col(f"before_{s}")).alias(f"upto_{s}") for s in sides],
        *[f"all_{s}" for s in sides],
    )


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[F.Column]) -> DataFrame:
    """Add ``number``, each row's place from 0 in the order of its group.

    Rows are dealt out by ranges of that order, so a large group is numbered by many tasks.
    """
    ranged = materialize(df.repartitionByRange(*by, *order).withColumn("range", F.spark_partition_id()), "numbered")
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range", *by).agg(F.count(F.lit(1)).alias("n"))
    totals = totals.select("range", *by, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range", *by).orderBy(*order))
    joined = join_null_safe(ranged.withColumn("place", place), totals, ["range", *by], "inner")
    return joined.withColumn("number", F.col("place") + F.col("before") - 1).drop("range", "place", "before")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles (NumPy's default rule) per group, exactly.

    The two neighbours of each quantile's place are the first values whose running count
    goes beyond it, so nothing is gathered. Output: ``by..., p, q``.
    """
    by = list(by)
    counts = running_counts(df, value, {"n": F.lit(True)}, by)
    rows = counts.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    place = F.col("p") * (F.col("all_n") - 1)
    found = rows.groupBy(*by, "p").agg(
        F.min(F.when(F.col("upto_n") > F.floor(place), F.col("x"))).alias("a"),
        F.min(F.when(F.col("upto_n") > F.ceil(place), F.col("x"))).alias("b"),
        F.first(place - F.floor(place)).alias("t"),
    )
    a, b, t = F.col("a"), F.col("b"), F.col("t")
    # NumPy's interpolation: a + (b - a) * t, computed from b's side when t >= 0.5.
    return found.select(*by, "p", F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t).alias("q"))


def sample_distance(df: DataFrame, value: str, arm: str, a, b) -> DataFrame:
    """The largest difference, over all x, between the two arms' shares of values up to x.

    One row, ``distance``: 0 for equal distributions, 1 for separate ones, NULL if an arm has
    no value.
    """
    counts = running_counts(df, value, {"a": F.col(arm) == F.lit(a), "b": F.col(arm) == F.lit(b)})
    return counts.agg(F.max(F.abs(ratio("upto_a", "all_a") - ratio("upto_b", "all_b"))).alias("distance"))


def uniform_distance(df: DataFrame, value: str) -> DataFrame:
    """The largest difference, over x in [0, 1], between x and the share of values up to x.

    One row, ``distance``; NULL without values. The share jumps at each value, so both sides
    of the jump are compared.
    """
    counts = running_counts(df, value, {"n": F.lit(True)})
    above = F.abs(ratio("upto_n", "all_n") - F.col("x"))
    below = F.abs(ratio(F.col("upto_n") - F.col("at_n"), "all_n") - F.col("x"))
    return counts.agg(F.max(F.greatest(above, below)).alias("distance"))
