"""The first n rows of every group without sorting or numbering the group.

A group's n-th row is closed in on: its rows are counted in equal ranges of the
order, the range in which the n-th lies is divided again, and so on until few rows
are left in it. Rows before that range are taken as they are read, and only those
inside it are sorted. Counts combine before they are shuffled, so a group may hold
any share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a single task may sort, and ranges that are counted at a time.
SORTED_ROWS, RANGES = 100_000, 1024


def _edges(rows: DataFrame, by: Sequence[str], order: str, most: str, sorted_rows: int) -> DataFrame:
    """Per group with more rows than wanted: the range [low, high) of ``order`` that holds the last wanted row,
    and how many of its rows are ``wanted``."""
    spans = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("inside"), F.min(order).alias("low"),
                                  (F.max(order) + 1).alias("high"), F.first(most).cast("bigint").alias("wanted"))
    edges = spans.where("wanted >= 0 and inside > wanted").checkpoint()
    wide = (F.col("inside") > sorted_rows) & (F.col("high") - F.col("low") > 1)
    while not edges.where(wide).isEmpty():
        width = F.ceil((F.col("high") - F.col("low")) / RANGES).cast("bigint")
        part = F.floor((F.col(order) - F.col("low")) / F.col("width")).cast("bigint")
        open_edges = edges.where(wide).withColumn("width", width)
        counts = (rows.select(*by, order).join(open_edges, list(by)).where((F.col(order) >= F.col("low")) & (F.col(order) < F.col("high")))
                  .groupBy(*by, "low", "width", "wanted", part.alias("part")).agg(F.count(F.lit(1)).alias("inside")))
        upto = F.sum("inside").over(Window.partitionBy(*by).orderBy("part"))  # at most RANGES rows a group
        found = counts.withColumn("before", upto - F.col("inside")).where("before < wanted and wanted <= before + inside")
        low = F.col("low") + F.col("part") * F.col("width")
        narrower = found.select(*by, "inside", low.alias("low"), (low + F.col("width")).alias("high"),
                                (F.col("wanted") - F.col("before")).alias("wanted"))
        edges = edges.where(~wide).unionByName(narrower).checkpoint()
    return edges


def first_rows(rows: DataFrame, by: Sequence[str], order: str, most: str, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """The first rows of every group ``by``, in the order of the whole number ``order``.

    The column ``most`` says how many, the same for all rows of a group; a negative
    number takes all, 0 none. Among rows equal in ``order`` any may be the last.
    ``by`` and ``order`` must not be null. Returns the columns of ``rows``.
    """
    named = {c: f"_{c}" for c in ("low", "high", "wanted")}
    wanted = rows.where(F.col(most) != 0)
    edges = _edges(wanted, by, order, most, sorted_rows).select(*by, *(F.col(c).alias(n) for c, n in named.items()))
    placed = wanted.join(edges, list(by), "left")
    before = placed.where(F.isnull("_wanted") | (F.col(order) < F.col("_low")))
    place = F.row_number().over(Window.partitionBy(*by).orderBy(order))
    inside = placed.where((F.col(order) >= F.col("_low")) & (F.col(order) < F.col("_high"))).withColumn("_place", place)
    return before.select(rows.columns).unionByName(inside.where("_place <= _wanted").select(rows.columns))
