"""Best-fit packing of documents into fixed-length token sequences.

Best fit places documents from the longest to the shortest, each into the
fullest sequence that still has room. Here all documents of one length move
together: a step matches them to the next larger gaps, the n-th document to the
n-th gap, and the filled gaps shrink. Lengths and gaps are whole numbers up to
the capacity, so the steps run over counts per length and gap, of which there are
few however many documents there are. Spark counts the lengths, gives every
document its place among those of equal length, and follows the steps back from
there to the sequence and the offset, in every task on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .tokenizing import WordEncoder, ship_file
from .workspace import Workspace, frugal

#: Tasks that share the numbering of documents of one length.
PARTS = 8

_FAR = 1 << 48  # above any number of sequences; gap * _FAR + place orders places by gap


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut the ids of every document (doc_id, text) into pieces of at most ``capacity``.

    An ``end_id`` closes each document; a null text counts as empty and gives a
    piece with the end id alone. Returns doc_id, piece (from 0), start, length
    and ids_crc32 (of the ids as unsigned 32-bit integers). Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = ship_file(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    @frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(model.value)
        for batch in batches:
            rows = []
            for number, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((number, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_steps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match lengths to gaps, longest first; one row per step.

    Columns: length, first (documents of that length placed before), gap, place
    (sequences that left this gap before), next (sequences that had the gap
    ``gap - length`` before). A sequence's place in the gap ``capacity`` is its number.
    """
    entered, left = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    steps = []
    for length in sorted(counts, reverse=True):
        first, total = 0, counts[length]
        while first < total:
            open_gaps = np.flatnonzero(entered[length:] > left[length:])
            if not len(open_gaps):
                entered[capacity] += -(-(total - first) // (capacity // length))
                continue
            gap = length + int(open_gaps[0])
            n = min(total - first, int(entered[gap] - left[gap]))
            steps.append((length, first, gap, left[gap], entered[gap - length]))
            left[gap] += n
            entered[gap - length] += n
            first += n
    return np.array(steps, np.int64).reshape(-1, 5)


def follow(steps: np.ndarray, lengths: np.ndarray, ranks: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of documents given by length and rank among equals."""
    length, first, gap, place, then = steps.T
    by_length = np.lexsort((first, length))
    at = by_length[np.searchsorted((length * _FAR + first)[by_length], lengths * _FAR + ranks, "right") - 1]
    gaps, places = gap[at], place[at] + ranks - first[at]
    offsets = capacity - gaps
    entry = (gap - length) * _FAR + then
    by_entry = np.argsort(entry)
    entry = entry[by_entry]
    while len(later := np.flatnonzero(gaps < capacity)):
        at = by_entry[np.searchsorted(entry, gaps[later] * _FAR + places[later], "right") - 1]
        places[later] += place[at] - then[at]
        gaps[later] = gap[at]
    return places, offsets


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Sequences hold at most ``capacity`` and have no gaps between their rows.
    Repeated rows are placed one by one. ``pieces`` is read twice and must give
    the same rows both times, so pass a stored table.
    """
    ship_package(pieces.sparkSession)
    others = [c for c in pieces.columns if c != "length"]
    numbered = pieces.withColumn("_part", F.pmod(F.xxhash64(*others), F.lit(PARTS)).cast("int"))
    counts = numbered.groupBy("length", "_part").count().orderBy("length", "_part").collect()  # capacity * PARTS at most
    before, totals = np.zeros((capacity + 1, PARTS), np.int64), {}
    for row in counts:
        before[row["length"], row["_part"]] = totals.get(row["length"], 0)
        totals[row["length"]] = totals.get(row["length"], 0) + row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast((best_fit_steps(totals, capacity), before))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, before = plan.value
        for batch in batches:
            if not batch.num_rows:
                continue
            length, part, number = (batch[c].to_numpy() for c in ("length", "_part", "_number"))
            sequence, offset = follow(steps, length, before[length, part] + number - 1, capacity)
            kept = batch.drop_columns(["_part", "_number"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    order = Window.partitionBy("length", "_part").orderBy(*others)
    numbered = numbered.withColumn("_number", F.row_number().over(order).cast("long"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as best fit finds."""
    pieces = Workspace(docs.sparkSession, "packing").keep(token_pieces(docs, tokenizer, end_id, capacity))
    return pack(pieces, capacity)
