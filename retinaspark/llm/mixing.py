"""Mixing sources to target weights by reading small ones more than once.

A source with the share p of all tokens gets a weight in proportion to p ** e.
The exponent e lies between 1 (shares as they are) and 0 (all sources alike) and is
narrowed down until the weights reach a wanted entropy, or until no source is
read more often than allowed. Every source is dealt into blocks; each reading
goes through them in another order, with the documents of a block in another
order too, and the last one stops where the budget ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace

#: Blocks of a source: its budget is met to half a block.
BLOCKS = 64

#: Bytes of text that make a token, on average over scripts.
TOKEN_BYTES = 4


def estimated_tokens(text: str = "text") -> Column:
    """Tokens by words or by bytes, whichever are more; a document without text counts as one.

    Bytes stand in where white space says little, as in Chinese, Japanese or minified code.
    """
    by_bytes = F.ceil(F.octet_length(text) / TOKEN_BYTES).cast("long")
    return F.greatest(F.regexp_count(text, F.lit(r"\S+")).cast("long"), by_bytes, F.lit(1).cast("long"))


def entropy(exponent: float) -> Column:
    """Entropy in nats of weights in proportion to share ** exponent, over rows with a ``share``."""
    total = F.sum(F.pow("share", F.lit(exponent)))
    return F.log(total) - F.sum(F.pow("share", F.lit(exponent)) * F.log("share")) * exponent / total


def most_readings(exponent: float) -> Column:
    """Readings of the smallest source while the largest is read once."""
    return F.pow(F.max("share") / F.min("share"), F.lit(1.0 - exponent))


def find_exponent(shares: DataFrame, measure: Callable[[float], Column], target: float) -> float:
    """The exponent from 0 to 1 at which ``measure`` falls to ``target``; the nearer end if it never does."""
    low, high, cuts = 0.0, 1.0, 15
    while high - low > 1e-9:
        tried = [low + (high - low) * i / (cuts + 1) for i in range(cuts + 2)]
        values = shares.agg(*(measure(e).alias(f"m{i}") for i, e in enumerate(tried))).first()
        above = sum(v is not None and v > target for v in values)
        if above in (0, len(tried)):
            return tried[min(above, cuts + 1)]
        low, high = tried[above - 1], tried[above]
    return high


def mix(docs: DataFrame, tokens: Column, seed: int, max_readings: float | None = None,
        target_entropy: float | None = None) -> DataFrame:
    """Repeat documents so that every ``source`` has its target weight.

    Give either ``max_readings`` or ``target_entropy``. The largest source is read
    once and no document is left out. Returns ``row`` (all columns of ``docs``),
    n_tokens, reading (from 0) and position (from 0 to 1): in order of position,
    every stretch holds the sources in their weights. A null source is a source
    of its own; repeated rows are mixed each; no rows give no rows.
    """
    measure, target = (most_readings, max_readings) if target_entropy is None else (entropy, target_entropy)
    work = Workspace(docs.sparkSession, "mixing")
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    keyed = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"), block.alias("_block"), tokens.alias("n_tokens"))
    blocks = work.keep(keyed.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("size")))
    sizes = blocks.groupBy("_source").agg(F.sum("size").alias("total"))
    everything = sizes.agg(F.sum("total")).first()[0] or 1
    shares = work.keep(sizes.withColumn("share", F.col("total") / everything))
    exponent = find_exponent(shares, measure, target)
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    readings = shares.select(F.col("_source").alias("_s"), "total", F.pow(F.col("share") / largest, F.lit(exponent - 1)).alias("readings"))

    order = Window.partitionBy("_source", "reading").orderBy(F.xxhash64("_block", "reading", F.lit(seed)), "_block")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    read = (blocks.join(readings, F.col("_source").eqNullSafe(F.col("_s")))
            .withColumn("reading", F.explode(F.sequence(F.lit(0), F.ceil("readings").cast("int") - 1)))
            .withColumn("begins", F.col("reading") + before / F.col("total"))
            # the first reading is always whole; later ones stop at the budget
            .where((F.col("reading") == 0) | (F.col("begins") + F.col("size") / F.col("total") / 2 <= F.col("readings")))
            .select("_s", F.col("_block").alias("_b"), "reading", "readings", "begins", (F.col("size") / F.col("total")).alias("width")))
    # within its block a document lies anywhere, so that sources alternate document by document
    within = F.pmod(F.xxhash64("row.doc_id", "reading", F.lit(~seed)), F.lit(1 << 32)) / float(1 << 32)
    position = (F.col("begins") + within * F.col("width")) / F.col("readings")
    return (keyed.join(read, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
            .select("row", "n_tokens", "reading", position.alias("position")))
