"""Row numbers within groups that scale past one task per group.

``row_number()`` over a window puts each group, or the whole table when there
is no group, into a single task. Here the rows are range-partitioned on
(group, order), so a hot group spreads over many tasks; each task numbers its
rows in order, and a small table of per-(task, group) counts gives every task
the offset at which its part of a group starts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHIFT = 33  # monotonically_increasing_id() keeps the task id above bit 33


def rank_rows(df: DataFrame, group: Sequence[str | Column], order: Sequence[str | Column],
              name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group by ``order``.

    ``order`` must make rows unique within a group (add a unique column as a
    tie-breaker), so that the numbering is the same on every run and after a
    task is retried. The rows are materialised once (``checkpoint``), so the
    call runs a job.
    """
    group = [F.col(c) if isinstance(c, str) else c for c in group]
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    gnames = [f"_g{i}" for i in range(len(group))]
    onames = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[g.alias(n) for g, n in zip(group, gnames)],
                      *[o.alias(n) for o, n in zip(order, onames)])
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = (keyed.repartitionByRange(n, *gnames, *onames)
            .sortWithinPartitions(*gnames, *onames)
            .withColumn("_mid", F.monotonically_increasing_id()))
    part = part.withColumn("_task", F.shiftright("_mid", _SHIFT)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_task"), _SHIFT))
    # The range bounds come from a sample whose seed depends on the RDD id, so
    # two evaluations of ``part`` may split differently. It is evaluated once
    # and kept in the shared checkpoint folder (which also survives the loss
    # of an executor); counts and positions then come from the same rows.
    part = part.checkpoint(eager=True)
    counts = part.groupBy("_task", *gnames).agg(F.min("_local").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*gnames).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_task", *gnames, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"))
    offsets = offsets.select(F.col("_task").alias("_t"), *[F.col(g).alias(g + "_r") for g in gnames],
                             "_first", "_prior")
    cond = [F.col("_task") == F.col("_t")] + [F.col(g).eqNullSafe(F.col(g + "_r")) for g in gnames]
    joined = part.join(offsets, cond, "inner").drop("_t", *[g + "_r" for g in gnames])
    ranked = joined.withColumn(name, (F.col("_local") - F.col("_first") + F.col("_prior") + 1)
                               .cast("bigint"))
    return ranked.drop(*gnames, *onames, "_mid", "_task", "_local", "_first", "_prior")
