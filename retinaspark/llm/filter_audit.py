"""What each text filter removes, in every order in which the filters can run.

A document that fails several filters is removed by whichever comes first, so a
filter's count says little by itself. Documents are first reduced to cells: how
many there are with the same set of failed filters. Every cell is then folded
across all orders, which costs the same however many documents it stands for.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"

#: The filters by letter; each gets one bit of a document's mask, from A = 1 on.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: What is counted at every step of every order.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def own_failures(docs: DataFrame) -> DataFrame:
    """Add ``mask``: the bits of the filters A to D that a ``text`` fails by itself.

    A: under 50 words. B: under 65 distinct words in a hundred. C: over five
    capitals A-Z in a hundred characters. D: one of ``#$%&*|``. A null text counts
    as empty, which has no words and fails A alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    words, distinct = F.size("_words"), F.size(F.array_distinct("_words"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    fails = [words < 50, 100 * distinct.cast("long") < 65 * words.cast("long"),
             100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return rows.withColumn("mask", sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))).drop("_words")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask`` of failed filters: n, and how many are labelled good and toxic.

    E fails for a text that a document with a smaller doc_id has as well, in
    whatever part; a missing doc_id counts as smallest. Equal texts are reduced
    to their number before they meet, so a text may have any number of copies.
    """
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    texts = own_failures(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")).select(
        "doc_id", "part", "mask", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("copies_of"))
    rows = texts.join(marked, "doc_id", "left")
    tally = [F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    per_id = rows.groupBy("doc_id", "copies_of", "part", "mask").agg(*tally)
    total = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    texts = per_id.groupBy("copies_of", "part", "mask").agg(
        *total, F.min_by(F.struct("n", "good", "toxic"), F.struct("doc_id")).alias("lead"), F.min(F.struct("doc_id")).alias("id"))
    texts = texts.withColumn("first", F.min("id").over(Window.partitionBy("copies_of")))  # a row per part at most
    leads = F.col("id") == F.col("first")  # structs with a null doc_id are equal
    kinds = F.array(
        F.struct("mask", *(F.when(leads, F.col("lead")[c]).otherwise(0).alias(c) for c in ("n", "good", "toxic"))),
        F.struct((F.col("mask") + COPY).alias("mask"),
                 *((F.col(c) - F.when(leads, F.col("lead")[c]).otherwise(0)).alias(c) for c in ("n", "good", "toxic"))))
    cells = texts.select("part", F.inline(kinds)).where("n > 0")
    return cells.groupBy("part", "mask").agg(*total)


def _steps(order: Column, cell: Column) -> Column:
    """What one cell adds to each step of one order: walk along it, keeping in mind the filters passed."""
    def step(state: Column, bit: Column) -> Column:
        fails = cell["mask"].bitwiseAND(bit) > 0
        gone = cell["mask"].bitwiseAND(state["passed"]) > 0
        none = F.lit(0).cast("long")
        counts = F.struct(
            F.when(~gone & ~fails, cell["n"]).otherwise(none).alias("kept"),
            F.when(~gone & fails, cell["n"]).otherwise(none).alias("removed"),
            F.when(gone & fails, cell["n"]).otherwise(none).alias("redundant"),
            F.when(cell["mask"] == bit, cell["n"]).otherwise(none).alias("unique_fails"),
            F.when(~gone & fails, cell["good"]).otherwise(none).alias("good_lost"),
            F.when(~gone & fails, cell["toxic"]).otherwise(none).alias("toxic_lost"))
        return F.struct((state["passed"] + bit).alias("passed"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    nothing = f"array<struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>>"
    start = F.struct(F.lit(0).alias("passed"), F.array().cast(nothing).alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what every filter does at every place of every order.

    ``docs`` has doc_id, source and text, ``labels`` doc_id, quality and toxic;
    other columns are ignored. Rows: part (the source; '' for null),
    filter_order, step (from 1) and filter. Counts within the part: kept after
    the step, removed by it, redundant (failing it, but removed earlier),
    unique_fails (failing it alone), good_lost and toxic_lost (removed, with that
    label), and shapley, the filter's removals summed over all orders. Repeated
    rows count each; several labels of a document count as one that has them
    all. Without documents there are no rows.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    bits = F.array(*(F.array(*(F.lit(1 << FILTERS.index(f)) for f in order)) for order in orders))
    cells = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def fold(cell: Column) -> Column:
        return F.flatten(F.transform(F.col("bits"), lambda order: _steps(order, cell)))

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.struct(*((x[c] + y[c]).alias(c) for c in COUNTS)))

    # at most 32 cells a part, whatever its size
    folded = cells.withColumn("bits", bits).select("part", F.aggregate(
        F.slice("cells", 2, 32), fold(F.col("cells")[0]), lambda sums, cell: add(sums, fold(cell))).alias("sums"))
    names = F.array(*map(F.lit, orders))
    steps = folded.select("part", F.posexplode("sums").alias("at", "counts")).select(
        "part", names[F.floor(F.col("at") / 5).cast("int")].alias("filter_order"), (F.col("at") % 5 + 1).alias("step"), "counts.*")
    steps = steps.withColumn("filter", F.substring(F.col("filter_order"), F.col("step"), F.lit(1)))
    share = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.select("part", "filter_order", "step", "filter", *COUNTS, share.alias("shapley"))
