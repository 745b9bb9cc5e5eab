"""Removing passages that already stand earlier in the corpus.

A byte goes if a string of 100 bytes covers it that also starts earlier. Comparing
all such strings with each other is the work of an index over the whole corpus;
here the corpus first falls apart into small independent indexes:

1. Every 100-byte window is filed under its anchor, the 32 bytes in it that hash
   lowest. Equal windows have equal anchors. Neighbouring windows mostly share
   one, so they form fragments, and most anchors occur once and are done.
2. Among fragments that are equal throughout, all but the first are repeats.
3. Fragments that share an anchor but differ, as at the edges of a copied passage,
   are indexed together: their suffixes are sorted, the Burrows-Wheeler transform
   is cut into runs, match lengths are measured at the runs' ends only and
   streamed from there along the text, and long matches are marked.

An anchor with very many different fragments is not indexed in one task: its
windows are compared by hashes of all their 100 bytes, by step 2.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import ship_package
from .workspace import Workspace, frugal

LENGTH = 100  # bytes of a string that counts as a repeat
ANCHOR = 32
SPREAD = LENGTH - ANCHOR + 1  # anchors in a window

#: Fragments under one anchor, and in one index.
CROWDED = 2_000
INDEXED = 4_000

#: Windows hashed at once, so that a long text takes no more memory than a short one.
STRETCH = 1 << 16

#: Fragments that a task compares among themselves before it passes them on.
TOGETHER = 200_000

_FACTOR = 0x9E3779B97F4A7C15
_PLACE = 40  # bits for a position; the text's own hash is above, so that rows sharing a doc_id stay apart

FRAGMENTS = "doc_id long, place long, windows int, anchor long, content long, known boolean"


class RollingHash:
    """Hashes of all substrings of one length, in two independent versions."""

    def __init__(self, seed: int):
        table = np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64)
        self.table = table * np.uint64(2) + np.uint64(1)
        size = STRETCH + 2 * LENGTH
        self.powers = np.cumprod(np.full(size, _FACTOR, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.table[data] * self.powers[: len(data)])])

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (sums[ends] - sums[starts]) * self.inverse[starts]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def fragments(data: np.ndarray, hashes: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, anchor hash and content hash of the fragments of one text."""
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[at : at + STRETCH + LENGTH - 1]
        sums = hashes.sums(part)
        places = np.arange(len(part) - ANCHOR + 1)
        anchors = hashes.between(sums, places, places + ANCHOR)
        lowest = np.lib.stride_tricks.sliding_window_view(anchors, SPREAD).argmin(axis=1) + places[: len(part) - LENGTH + 1]
        starts = np.flatnonzero(np.diff(lowest, prepend=-1))
        ends = np.append(starts[1:], len(lowest))
        content = hashes.between(sums, starts, ends + LENGTH - 1) ^ (ends - starts).astype(np.uint64)
        yield starts + at, ends - starts, anchors[lowest[starts]].view(np.int64), content.view(np.int64)


def _first_here(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Mark fragments that stand earlier among the same rows; only the others must be compared with the rest."""
    order = np.lexsort([columns[c] for c in ("place", "doc_id", "content", "anchor")])
    columns = {k: v[order] for k, v in columns.items()}
    same = lambda *names: np.logical_and.reduce([columns[n][1:] == columns[n][:-1] for n in names])
    group = np.concatenate([[0], np.cumsum(~same("anchor", "content"))]) if len(order) else order
    first = np.searchsorted(group, group)
    known = (columns["doc_id"] != columns["doc_id"][first]) | (columns["place"] != columns["place"][first])
    # spread what is settled over all tasks
    columns["anchor"] = np.where(known, columns["place"] * 31 + columns["doc_id"], columns["anchor"])
    return pa.RecordBatch.from_pydict({**columns, "windows": columns["windows"].astype(np.int32), "known": known}).select(
        ["doc_id", "place", "windows", "anchor", "content", "known"])


def _columns(rows: list[tuple]) -> dict[str, np.ndarray]:
    names = ("doc_id", "place", "windows", "anchor", "content")
    return dict(zip(names, (np.concatenate(c) for c in zip(*rows)))) if rows else {n: np.empty(0, np.int64) for n in names}


@frugal
def _text_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = RollingHash(1)
    for batch in batches:
        rows, held = [], 0
        for doc, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
            for start, windows, anchor, content in fragments(np.frombuffer(text.as_py().encode(), np.uint8), hashes):
                rows.append((np.full(len(start), doc), start + (version << _PLACE), windows, anchor, content))
                held += len(start)
            if held >= TOGETHER:
                yield _first_here(_columns(rows))
                rows, held = [], 0
        yield _first_here(_columns(rows))


@frugal
def _window_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the given fragments as a fragment of its own, under hashes of all its bytes."""
    hashes = RollingHash(1), RollingHash(2)
    for batch in batches:
        rows = []
        for doc, place, data in zip(batch["doc_id"].to_pylist(), batch["place"].to_pylist(), batch["bytes"]):
            data = np.frombuffer(data.as_py(), np.uint8)
            starts = np.arange(len(data) - LENGTH + 1)
            one, other = (h.between(h.sums(data), starts, starts + LENGTH).view(np.int64) for h in hashes)
            rows.append((np.full(len(starts), doc), starts + place, np.ones(len(starts), np.int64), one, other))
        yield _first_here(_columns(rows))


def _compare(found: DataFrame) -> DataFrame:
    """Add ``repeat`` (stands earlier), ``differ`` (others share the anchor) and ``crowd`` (how many)."""
    equal = Window.partitionBy("known", "anchor", "content").orderBy("doc_id", "place")
    near = Window.partitionBy("known", "anchor")
    return (found.withColumn("repeat", F.col("known") | (F.rank().over(equal) > 1))
            .withColumn("differ", ~F.col("known") & (F.min("content").over(near) != F.max("content").over(near)))
            .withColumn("crowd", F.count("*").over(near)).drop("known", "content"))


def suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Sort all suffixes, of which no two agree in more than ``longest`` symbols, by doubling sorted prefixes."""
    n, span = len(symbols), 3
    padded = np.concatenate([symbols, np.zeros(2, np.int64)])
    key = (padded[:n] << 40) | (padded[1 : n + 1] << 20) | padded[2:]  # symbols stay far below 20 bits
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if span > longest:
            return order
        key = rank * (n + 1)
        key[:-span] += rank[span:] + 1
        span *= 2


def repeated_starts(texts: list[bytes]) -> np.ndarray:
    """For every byte of the joined ``texts``: does a string of LENGTH bytes start there that also starts earlier?

    Each text ends in a symbol of its own, so that no match goes beyond it.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))
    order = suffix_order(symbols, int(sizes.max()))
    # the transform holds the symbol before each suffix; where a run of equal symbols begins, measure
    # how far the suffix agrees with the one sorted before it
    transform = symbols[order - 1]
    heads = np.flatnonzero(np.diff(transform)) + 1
    here, above = order[heads], order[heads - 1]
    sampled = np.full(len(symbols), -1)
    sampled[order[0]] = 0
    sampled[here] = 0
    depth = 0
    while len(here):
        agree = symbols[np.minimum(here + depth, len(symbols) - 1)] == symbols[np.minimum(above + depth, len(symbols) - 1)]
        here, above, depth = here[agree], above[agree], depth + 1
        sampled[here] = depth
    # inside a run the next suffix of the text agrees in one symbol less
    places = np.arange(len(symbols))
    last = np.maximum.accumulate(np.where(sampled >= 0, places, 0))
    matches = sampled[last] - (places - last)
    groups = np.flatnonzero(matches[order] < LENGTH)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = order != earliest
    return np.delete(repeated, ends)


def _index(table: pa.Table) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    docs, places, texts = table["doc_id"].to_numpy(), table["place"].to_numpy(), table["bytes"].to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    marks = np.diff(repeated_starts(texts).astype(np.int8), prepend=0, append=0)
    begins, ends = np.flatnonzero(marks == 1), np.flatnonzero(marks == -1)
    # a run of marks stays inside one text: its last LENGTH - 1 bytes start no match
    text = np.searchsorted(starts, begins, "right") - 1
    return pa.table({"doc_id": docs[text], "place": places[text] + begins - starts[text],
                     "windows": pa.array((ends - begins).astype(np.int32))})


def repeated_windows(docs: DataFrame, work: Workspace) -> DataFrame:
    """doc_id, place and number of consecutive windows that stand earlier; ``docs``: doc_id, version, text."""
    long = docs.where(F.octet_length("text") >= LENGTH)
    compared = work.keep(_compare(long.mapInArrow(_text_fragments, FRAGMENTS)).where("repeat or differ"))
    repeats = compared.where("repeat").select("doc_id", "place", "windows")
    open_still = compared.where("differ and not repeat")
    asked = open_still.groupBy("doc_id", F.shiftright("place", _PLACE).alias("version")).agg(
        F.collect_set(F.struct("place", "windows", "anchor", "crowd")).alias("fragments"))  # no more than the text has
    data = F.col("text").cast("binary")
    start = F.col("f.place").bitwiseAND(F.lit((1 << _PLACE) - 1)).cast("int")
    texts = work.keep(long.distinct().join(asked, ["doc_id", "version"]).select("doc_id", data.alias("data"), F.explode("fragments").alias("f"))
                      .select("doc_id", "f.place", "f.anchor", "f.crowd", F.substring("data", start + 1, F.col("f.windows") + LENGTH - 1).alias("bytes")))
    groups = texts.count() // INDEXED + 1
    indexed = (texts.where(F.col("crowd") <= CROWDED).select("doc_id", "place", "bytes", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
               .groupBy("group").applyInArrow(_index, "doc_id long, place long, windows int"))
    crowded = _compare(texts.where(F.col("crowd") > CROWDED).select("doc_id", "place", "bytes").mapInArrow(_window_fragments, FRAGMENTS))
    return repeats.union(indexed).union(crowded.where("repeat").select("doc_id", "place", "windows"))


@frugal
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch["text"], batch["found"]):
            data = (text.as_py() or "").encode()
            parts, at, gone, runs = [], 0, 0, 0
            for place, windows in sorted((f["place"] & ((1 << _PLACE) - 1), f["windows"]) for f in found.as_py() or ()):
                end = place + windows + LENGTH - 1
                if place > at or not runs:
                    parts.append(data[at:place])
                    at, runs = place, runs + 1
                gone += max(0, end - at)
                at = max(at, end)
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                         ["row", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages from ``docs`` (doc_id, text, any others).

    Returns ``row`` (all columns of ``docs``), ``kept`` (the remaining bytes of the
    text), n_removed (bytes) and n_spans (removed runs). Earlier means a smaller
    doc_id, or the same and an earlier start. A null text counts as empty, and a
    null doc_id as smaller than all. Rows equal in doc_id and text are one document
    and keep the same; of rows that share only the doc_id one counts as earlier.
    """
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "repeats")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))
    version = F.pmod(F.xxhash64("text"), F.lit(1 << 22))
    found = repeated_windows(docs.select(doc.alias("doc_id"), version.alias("version"), "text"), work)
    found = work.keep(found.groupBy("doc_id", F.shiftright("place", _PLACE).alias("version"))
                      .agg(F.collect_set(F.struct("place", "windows")).alias("found")))  # no more than the text has
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc_id"), version.alias("version"), "text")
    rows = rows.join(found, ["doc_id", "version"], "left").select("row", "text", "found")
    return rows.mapInArrow(_cut, rows.select("row").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))


@F.pandas_udf(StringType())
def as_text(kept: pd.Series) -> pd.Series:
    """The remaining bytes as text, without characters that a cut has divided."""
    return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))
