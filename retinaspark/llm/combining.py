"""Packing documents by combining lengths that fill a sequence exactly.

What counts for packing is how many documents there are of each length. Two or
three lengths that add up to the capacity make a combination; non-negative least
squares finds how often each should be used so that together they consume the
lengths at hand. These repeat counts are rounded down, and what they leave over is
combined greedily. The last documents, whose lengths nothing completes, are laid
end to end and cut where a sequence ends.

Counts and combinations depend on the capacity alone, so they are solved for in one
place however large the corpus is. Spark counts the lengths, numbers the documents
of each, and every task looks up where the n-th document of a length goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_rows
from ..session import ship_package
from .tokenizing import ByteEncoder, ship_file
from .workspace import Workspace, frugal

#: Combinations that join the solution at a time, and how often more may join.
STEP, ROUNDS = 64, 100

_FAR = 1 << 48  # above any number of documents; length * _FAR + rank orders documents by length


def combinations(capacity: int) -> np.ndarray:
    """All one to three lengths, longest first and filled up with 0, that add up to ``capacity``."""
    second, third = np.meshgrid(np.arange(capacity // 2 + 1), np.arange(capacity // 3 + 1), indexing="ij")
    first = capacity - second - third
    fits = (first >= second) & (second >= third)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def repeat_counts(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each of ``sets`` so that they consume ``counts`` (by length), by non-negative least squares.

    Combinations that would lower the error most join the solution, several with
    different lengths at a time; those that turn negative leave it.
    """
    used, amounts, left = np.zeros(0, np.int64), np.zeros(0), counts.astype(float)
    barred = np.zeros(len(sets), bool)
    for _ in range(ROUNDS):
        gain = left[sets].sum(axis=1)
        gain[barred] = 0
        gain[used] = 0
        taken, joining = np.zeros(len(counts), bool), []
        for i in np.argsort(-gain)[: 20 * STEP]:
            lengths = sets[i][sets[i] > 0]
            if gain[i] > 0.5 and len(joining) < STEP and not taken[lengths].any():
                taken[lengths] = True
                joining.append(i)
        if not joining:
            break
        used = np.append(used, joining)
        while len(used):
            matrix = np.zeros((len(counts), len(used)))
            for column in sets[used].T:
                np.add.at(matrix, (column, np.arange(len(used))), column > 0)
            amounts = np.linalg.solve(matrix.T @ matrix + 1e-6 * np.eye(len(used)), matrix.T @ counts)
            if (amounts >= 0).all():
                break
            barred[used[amounts < 0]] = True
            used = used[amounts >= 0]
        left = counts - matrix @ amounts if len(used) else counts.astype(float)
        left[0] = 0
    result = np.zeros(len(sets))
    result[used] = amounts
    return result


def plan(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Decide where the documents of every length go; ``counts`` has their number by length.

    Returns rows (length, first, sequence, offset), each for as many documents as
    follow until the next row of that length: the n-th goes to the n-th sequence
    from ``sequence``. Also the number of documents placed by length, and of sequences.
    """
    sets = combinations(capacity)
    sets = sets[(counts[sets] > 0)[:, :1].ravel() & ((counts[sets] > 0) | (sets == 0)).all(axis=1)]
    solved = np.floor(repeat_counts(sets, counts) + 1e-6).astype(np.int64)
    left, placed = counts.copy(), np.zeros_like(counts)
    rows, sequence = [], 0
    ordered = np.argsort(-solved, kind="stable")
    for wanted in (solved, np.full(len(sets), counts.sum())):  # as solved, then whatever else is left
        for i in ordered:
            lengths = [int(n) for n in sets[i] if n]
            times = min([int(wanted[i]), *(int(left[n]) // lengths.count(n) for n in lengths)])
            offset = 0
            for n in lengths if times else ():
                rows.append((n, placed[n], sequence, offset))
                placed[n] += times
                left[n] -= times
                offset += n
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4), placed, sequence


class Places:
    """Looks up the sequences and offsets of documents, given by length and rank among equals."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity = capacity
        self.rows, self.placed, self.sequences = plan(counts, capacity)
        rest = (counts - self.placed) * np.arange(len(counts))
        self.before = np.cumsum(rest) - rest
        # laid end to end: full sequences, then one for each power of two in what remains
        self.full, remains = divmod(int(rest.sum()), capacity)
        self.edges = np.cumsum([self.full * capacity] + [1 << b for b in range(remains.bit_length())[::-1] if remains >> b & 1])

    def combined(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For documents in combinations."""
        known, first, sequence, offset = self.rows.T
        at = np.searchsorted(known * _FAR + first, length * _FAR + rank, "right") - 1
        return sequence[at] + rank - first[at], offset[at]

    def laid_out(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """For one of the others: start in the document, length, sequence and offset of each piece."""
        begin = int(self.before[length] + (rank - self.placed[length]) * length)
        at = begin
        while at < begin + length:
            sequence, offset = divmod(at, self.capacity)
            edge = (sequence + 1) * self.capacity
            if sequence >= self.full:
                last = int(np.searchsorted(self.edges, at, "right")) - 1
                sequence, offset, edge = self.full + last, at - int(self.edges[last]), int(self.edges[last + 1])
            stop = min(begin + length, edge)
            yield at - begin, stop - at, self.sequences + sequence, offset
            at = stop


def tokens_by_document(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document (doc_id, text) in pieces of at most ``capacity``.

    Returns piece_id (unique), doc_id, start, length, doc_tokens, ids_crc32 and ids,
    which stay null where a piece fills a sequence by itself.
    """
    ship_package(docs.sparkSession)
    model, end = ship_file(docs.sparkSession, tokenizer), end_id.to_bytes(4, "little")
    names = ["piece_id", "doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"]

    @frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, piece_id = ByteEncoder.shared(model.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for number, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((piece_id, number, at // 4, length, len(ids) // 4, zlib.crc32(part), part if length < capacity else None))
                    piece_id += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names[:-1]) + ", ids binary")


def pack_combined(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pack the documents of ``docs`` (doc_id, text) into sequences of ``capacity`` ids without padding.

    An ``end_id`` closes each document; a null text counts as empty. All sequences
    are full but for the last few, whose lengths are different powers of two.
    Documents longer than a sequence are cut into full pieces and a rest; few others
    are cut. Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as unsigned 32-bit integers), doc_tokens, sequence_id and
    offset. Repeated rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = Workspace(spark, "combining").keep(tokens_by_document(docs, tokenizer, end_id, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    places = spark.sparkContext.broadcast(Places(counts, capacity))
    names = ["piece_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    @frugal
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = places.value
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy() - 1
            whole = rank < found.placed[length]
            kept = batch.filter(pa.array(whole)).select(names[:-2])
            sequence, offset = found.combined(length[whole], rank[whole])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            rows = []
            for row, number in zip(batch.filter(pa.array(~whole)).to_pylist(), rank[~whole]):
                for begin, size, sequence_id, at in found.laid_out(row["length"], int(number)):
                    crc = row["ids_crc32"] if size == row["length"] else None
                    rows.append((row["piece_id"], row["doc_id"], row["start"] + begin, size, crc, row["doc_tokens"], sequence_id, at))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    ranked = rank_rows(pieces.drop("ids"), ["length"], ["piece_id"])
    placed = ranked.mapInArrow(place, ", ".join(f"{n} long" for n in names))
    ids = pieces.select("piece_id", "ids", F.col("start").alias("_start"))
    part = F.substring(F.col("ids"), (4 * (F.col("start") - F.col("_start")) + 1).cast("int"), (4 * F.col("length")).cast("int"))
    cut = placed.where("ids_crc32 is null").join(ids, "piece_id").withColumn("ids_crc32", F.crc32(part))
    return placed.where("ids_crc32 is not null").select(names[1:]).unionByName(cut.select(names[1:]))
