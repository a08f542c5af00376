"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def _least_neighbour(edges: DataFrame, keep) -> DataFrame:
    """For every node ``u``: its neighbours ``v`` beside the least of them and itself."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u").where(keep)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the least node it reaches.

    Returns ``node``, ``component``, one row per linked node; no links give no rows. The
    links are contracted to stars in a logarithmic number of steps for long chains too, and
    each step is written to the shared folder, so no step depends on a lost executor.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _least_neighbour(both, F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.where("u <> v")
        least = small.groupBy("u").agg(F.min("v").alias("m"))
        joined = small.join(least, "u")
        contracted = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = materialize(contracted.where("u <> v").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
