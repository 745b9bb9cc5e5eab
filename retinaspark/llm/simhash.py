"""Near-copies by SimHash fingerprints that differ in two bits at most.

A fingerprint's 64 bits are cut into 16 segments. Their bit counts place it in a
grid, where one differing bit is one step, so fingerprints two bits apart lie
within two steps and share a cell that is at most one step from either. Every
fingerprint is entered in the cells one step around, and those that meet in a
cell are compared exactly. A place in the grid where very many fingerprints lie
is treated by exact bits instead: each is entered under all values one bit away,
and two that share one differ in two bits at most without further comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components
from .workspace import Workspace, frugal

SEED = 42

#: Fingerprints in a cell from which exact bits are used, and entries that one task compares.
CROWDED = 256
GROUP_ROWS = 200_000


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if more than half of the shingles' XXH64 hashes have it set.

    Words are what white space of ASCII separates; A-Z count as a-z. A text of fewer
    words is one shingle; one without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in starts], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        set_bits += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) per row of ``docs`` (doc_id, text)."""
    ship_package(docs.sparkSession)

    @frugal
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def bit_counts(fingerprint: Column) -> Column:
    """The bit counts of the 16 segments, four bits each, in one number."""
    pairs, fours = F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    low, high = fingerprint.bitwiseAND(pairs), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(pairs)
    # a sum of two bits without the sign bit's overflow
    halves = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    return halves.bitwiseAND(fours) + F.shiftrightunsigned(halves, 2).bitwiseAND(fours)


def cells_around(cell: Column) -> Column:
    """The cell itself and those one step away."""
    cells = [cell]
    for i in range(16):
        count, one = F.shiftrightunsigned(cell, 4 * i).bitwiseAND(F.lit(15)), F.lit(1 << (4 * i))
        cells += [F.when(count < 4, cell + one), F.when(count > 0, cell - one)]
    return F.array_compact(F.array(*cells))


def _link(table: pa.Table) -> pa.Table:
    """Compare fingerprints that share a cell; return links that connect all that are two bits apart."""
    cells, prints = (table[c].to_numpy() for c in ("cell", "fingerprint"))
    order = np.argsort(cells, kind="stable")
    cells, prints = cells[order], prints[order]
    found, places, step = [], np.arange(len(cells)), 0
    while len(places):
        step += 1
        places = places[places + step < len(cells)]
        places = places[cells[places] == cells[places + step]]
        near = places[np.bitwise_count((prints[places] ^ prints[places + step]).view(np.uint64)) <= 2]
        if len(near):
            pairs = np.sort(np.stack([prints[near], prints[near + step]], axis=1), axis=1)
            found.append(np.unique(pairs, axis=0))
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    links = []
    for pairs in found:
        for a, b in pairs.tolist():
            if (x := top(a)) != (y := top(b)):
                root[max(x, y)] = min(x, y)
                links.append((a, b))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _exact_links(prints: DataFrame) -> DataFrame:
    """Links among fingerprints by the values one bit away; at most 65 share one."""
    flips = F.array(F.lit(0), *(F.lit((1 << i) if i < 63 else -(1 << 63)) for i in range(64)))
    entered = prints.select("fingerprint", F.explode(flips).alias("flip")).withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    met = entered.groupBy("value").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
    return met.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values two bits apart or closer."""
    ship_package(prints.sparkSession)
    prints = prints.select("fingerprint", bit_counts(F.col("fingerprint")).alias("home"))
    crowded = prints.groupBy("home").count().where(F.col("count") > CROWDED).select("home")
    around = F.explode(cells_around(F.col("home"))).alias("cell")
    edges = None
    if not crowded.isEmpty():
        near = crowded.select(around).distinct()
        edges = _exact_links(prints.select("fingerprint", around).join(near, "cell", "left_semi").select("fingerprint").distinct())
        prints = prints.join(crowded, "home", "left_anti")
    groups = prints.count() * 33 // GROUP_ROWS + 1
    entered = prints.select("fingerprint", around).withColumn("group", F.pmod(F.xxhash64("cell"), F.lit(groups)))
    linked = entered.groupBy("group").applyInArrow(_link, "a long, b long")
    return linked if edges is None else linked.union(edges)


def near_copies(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id per row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in two bits or fewer are linked, and
    component_id is the smallest doc_id that links lead to. A null text counts as
    empty; empty texts have fingerprint zero and are linked like others. Rows
    that share a doc_id are returned each. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = work.keep(fingerprints(docs, shingle))
    prints = work.keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(link_fingerprints(prints), work).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    named = prints.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
