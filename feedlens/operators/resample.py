"""Exact simple random samples without replacement, many replicates in one job.

Each (test, arm) gets its units numbered 0..N-1 in a seeded hash order. The numbering
ranks units inside hash buckets and adds per-bucket offsets from a small count table,
so no task ever holds a whole arm. For every replicate and arm, a task draws ``n``
distinct indices from ``[0, N)`` with NumPy's generator seeded by
``(seed, test, replicate, arm)``: every set of ``n`` units is equally likely, replicates
are independent, and the draw does not depend on partitioning. The drawn indices are
equi-joined back to the numbered units; Spark broadcasts the units when their runtime
size is small and shuffle-joins them otherwise.

Cost: one sort of the units within buckets plus ``replicates x arms x n`` drawn rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import hash_to_long
from feedlens.operators.ttest import arm_moments, welch_from_moments

KEY = "_test"  # integer id of the test a unit belongs to (0 when there is only one)
ARM_INDEX = "_arm"  # 0 for the first compared arm, 1 for the second
INDEX = "_idx"

# The numbered units are broadcast to the drawn indices when the arms hold at most this
# many units in total (their sizes are counted before the plan is built); larger arms
# are shuffle-joined on (test, arm, index), which spreads evenly since indices are
# uniform.
MAX_BROADCAST_UNITS = 2_000_000
# A task hands on its draws whenever it holds so many, or one sample if that is larger.
DRAWN_ROWS = 1_000_000


@dataclass(frozen=True)
class ArmDraw:
    """How many units to draw, how often, from an arm of ``size`` units."""

    test: int
    arm_index: int
    size: int
    n: int
    replicates: int


def number_units(units: DataFrame, unit: str, seed: int, buckets: int = 1024) -> DataFrame:
    """Add ``_idx``: the unit's position 0..N-1 within its (test, arm) in hash order.

    ``units`` carry ``_test`` and ``_arm`` columns and one row per unit of an arm.
    """
    h = hash_to_long(F.lit(seed), F.col(KEY), F.col(ARM_INDEX), F.col(unit))
    hashed = units.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = hashed.groupBy(KEY, ARM_INDEX, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(KEY, ARM_INDEX).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # At most (tests x arms x buckets) rows: a bounded table, broadcast to the units.
    with_off = hashed.join(F.broadcast(offsets.drop("_c")), [KEY, ARM_INDEX, "_b"], "inner")
    in_bucket = Window.partitionBy(KEY, ARM_INDEX, "_b").orderBy("_h", unit)
    return with_off.withColumn(INDEX, F.col("_off") + F.row_number().over(in_bucket) - 1).drop(
        "_h", "_b", "_off"
    )


def _draw_batches(seed: int):
    """Arrow batch function: for each (test, replicate, arm, size, n) row, ``n`` distinct
    indices from ``[0, size)`` drawn with a generator seeded by (seed, test, replicate,
    arm); emitted as flat rows so no array is exploded afterwards."""
    import pyarrow as pa

    def as_batch(*columns):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns], names=[KEY, "replicate", ARM_INDEX, INDEX])

    def draw(batches):
        for batch in batches:
            cols = batch.to_pydict()
            tests, reps, arms, idxs, rows = [], [], [], [], 0
            for test, rep, arm, size, n in zip(cols["test"], cols["replicate"], cols["arm"], cols["size"], cols["n"]):
                rng = np.random.default_rng([seed, int(test) & 0x7FFFFFFF, int(rep), int(arm)])
                idxs.append(rng.choice(int(size), size=int(n), replace=False).astype(np.int64))
                tests.append(np.full(int(n), test, dtype=np.int64))
                reps.append(np.full(int(n), rep, dtype=np.int64))
                arms.append(np.full(int(n), arm, dtype=np.int32))
                rows += int(n)
                if rows >= DRAWN_ROWS:
                    yield as_batch(tests, reps, arms, idxs)
                    tests, reps, arms, idxs, rows = [], [], [], [], 0
            if idxs:
                yield as_batch(tests, reps, arms, idxs)

    return draw


def draw_indices(spark, draws: Sequence[ArmDraw], seed: int, partitions: int | None = None) -> DataFrame:
    """One row per (test, replicate, arm, drawn index)."""
    rows = [(d.test, d.arm_index, d.size, d.n, d.replicates) for d in draws if d.n > 0 and d.replicates > 0]
    schema = "test long, arm int, size long, n long, replicates long"
    plan = spark.createDataFrame(rows, schema)
    tasks = plan.withColumn("replicate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("replicates") - 1)))
    total = sum(d.replicates * d.n for d in draws if d.n > 0)
    parts = partitions or total // 1_000_000 + spark.sparkContext.defaultParallelism
    return (
        tasks.repartition(parts, "test", "replicate")
        .select("test", "replicate", "arm", "size", "n")
        .mapInArrow(_draw_batches(seed), f"{KEY} long, replicate long, {ARM_INDEX} int, {INDEX} long")
    )


def sample_units(
    units: DataFrame,
    arms: Sequence,
    n: int,
    replicates: int,
    seed: int,
    arm: str = "exp_group",
    unit: str = "user_id",
    test: str | None = None,
    sizes: dict | None = None,
) -> DataFrame:
    """Rows of ``units`` drawn for every replicate: ``replicate`` plus the unit's columns.

    ``units`` hold one row per (test, arm, unit). ``arms`` lists the two compared arms;
    with ``test`` naming an integer column, each test draws separately. ``n`` is capped
    at the smaller arm's size. ``sizes`` may pass precomputed ``{(test, arm_index): N}``.
    """
    spark = units.sparkSession
    tagged = tag_units(units, arms, arm, test)
    if sizes is None:
        sizes = arm_sizes(tagged)
    plans = plan_draws(sizes, n, replicates)
    numbered = _bounded_broadcast(number_units(tagged, unit, seed), sizes)
    drawn = draw_indices(spark, plans, seed)
    joined = drawn.join(numbered, [KEY, ARM_INDEX, INDEX], "inner")
    return joined.drop(INDEX)


def _bounded_broadcast(numbered: DataFrame, sizes: dict) -> DataFrame:
    return F.broadcast(numbered) if sum(sizes.values()) <= MAX_BROADCAST_UNITS else numbered


def tag_units(units: DataFrame, arms: Sequence, arm: str, test: str | None) -> DataFrame:
    """Add ``_test`` and ``_arm`` (0 or 1) and keep only the two compared arms."""
    if len(arms) != 2:
        raise ValueError(f"exactly two arms are compared, got {list(arms)}")
    a, b = arms
    arm_index = F.when(F.col(arm) == F.lit(a), 0).when(F.col(arm) == F.lit(b), 1)
    key = F.col(test).cast("long") if test else F.lit(0).cast("long")
    return units.withColumn(ARM_INDEX, arm_index).where(F.col(ARM_INDEX).isNotNull()).withColumn(KEY, key)


def arm_sizes(tagged: DataFrame) -> dict:
    """``{(test, arm_index): units}``: one small aggregate brought to the driver."""
    rows = tagged.groupBy(KEY, ARM_INDEX).agg(F.count(F.lit(1)).alias("c")).collect()
    return {(r[KEY], r[ARM_INDEX]): r["c"] for r in rows}


def plan_draws(sizes: dict, n, replicates) -> list[ArmDraw]:
    """Draw plan per test: ``n`` capped at the smaller arm. ``n`` and ``replicates`` are
    numbers or ``{test: value}`` maps."""
    tests = sorted({t for t, _ in sizes} | (set(n) if isinstance(n, dict) else set()))
    out = []
    for t in tests:
        n_t = n[t] if isinstance(n, dict) else n
        r_t = replicates[t] if isinstance(replicates, dict) else replicates
        size_a, size_b = sizes.get((t, 0), 0), sizes.get((t, 1), 0)
        m = max(0, min(int(n_t), size_a, size_b))
        out.append(ArmDraw(t, 0, size_a, m, int(r_t)))
        out.append(ArmDraw(t, 1, size_b, m, int(r_t)))
    return out


def resampled_pvalues(
    units: DataFrame,
    value: str,
    arms: Sequence,
    n,
    replicates,
    seed: int,
    arm: str = "exp_group",
    unit: str = "user_id",
    test: str | None = None,
    sizes: dict | None = None,
) -> DataFrame:
    """One Welch t-test per replicate (and test): ``_test, replicate, n_a, n_b, mean_a,
    mean_b, t, dof, p_value``. Arm ``arms[0]`` is ``a``.

    Replicates whose sample size is below 2 still get a row, with a NULL p-value.
    """
    tagged = tag_units(units.where(F.col(value).isNotNull()), arms, arm, test)
    return pvalues_for_tagged(tagged, value, n, replicates, seed, unit, sizes)


def pvalues_for_tagged(
    tagged: DataFrame,
    value: str,
    n,
    replicates,
    seed: int,
    unit: str = "user_id",
    sizes: dict | None = None,
) -> DataFrame:
    """:func:`resampled_pvalues` for units already carrying ``_test`` and ``_arm``."""
    spark = tagged.sparkSession
    tagged = tagged.where(F.col(value).isNotNull())
    if sizes is None:
        sizes = arm_sizes(tagged)
    plans = plan_draws(sizes, n, replicates)
    drawn = draw_indices(spark, plans, seed)
    numbered = _bounded_broadcast(number_units(tagged.select(KEY, ARM_INDEX, unit, value), unit, seed), sizes)
    sample = drawn.join(numbered, [KEY, ARM_INDEX, INDEX], "inner")
    moments = arm_moments(sample, value, ARM_INDEX, 0, 1, by=[KEY, "replicate"])
    tests = welch_from_moments(moments)
    # Tests whose sample size is 0 draw nothing; give each replicate an undefined row.
    empty = [(p.test, p.replicates) for p in plans if p.arm_index == 0 and p.n == 0 and p.replicates > 0]
    if empty:
        blanks = (
            spark.createDataFrame(empty, f"{KEY} long, replicates long")
            .withColumn("replicate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("replicates") - 1)))
            .select(
                KEY,
                "replicate",
                *[F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b")],
                *[F.lit(None).cast("double").alias(c) for c in ("mean_a", "mean_b", "var_a", "var_b", "t", "dof", "p_value")],
            )
        )
        tests = tests.unionByName(blanks)
    return tests.select(KEY, "replicate", "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value")
