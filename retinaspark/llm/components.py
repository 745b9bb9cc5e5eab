"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the least node around it."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = around.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return tied.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Every node of ``edges`` (a, b: numbers) but the least of its component, with that least one.

    Returns node, root. Each round ties neighbours to the least node they know,
    until only stars are left; a chain of n nodes takes about log n rounds.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars = work.keep(edges.select(a.alias("a"), b.alias("b")).where("a > b").distinct())
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = None
    while (now := stars.agg(F.count("*"), digest).first()) != before:
        after = work.keep(_stars(_stars(stars, larger=True), larger=False))
        work.drop(stars)
        stars, before = after, now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
