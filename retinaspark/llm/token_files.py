"""Token ids in binary files, with document boundaries as Elias-Fano codes.

A file holds the ids of consecutive documents back to back, each document's
end marked by the end id. Where documents end is a rising sequence, so it is
kept in about 2 + log2(ids / documents) bits a document instead of 64, and the
n-th boundary can still be looked up without decoding the others.

Layout of a file, all numbers little-endian:

  8 bytes   ``IDSEF001``
  5 int64   documents, ids, bytes per id, low bits per boundary, bytes of high bits
  n int64   document numbers; then one byte each, 0 where the number is null
  low bits, high bits, ids
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.filesystem import read_file, write_file
from .tokenizing import WordEncoder, ship_file
from .workspace import Workspace

MAGIC = b"IDSEF001"
BLOCK = 64  # bytes of high bits between two sampled ranks


class EliasFano:
    """A non-decreasing sequence of n numbers up to ``top`` in n * (2 + log2(top / n)) bits."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.bitwise_count(high)
        self.ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK), dtype=np.int64))]) if len(ones) else np.zeros(1, np.int64)

    @staticmethod
    def low_width(n: int, top: int) -> int:
        return max(0, (top // max(n, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = cls.low_width(n, top)
        bits = (values[:, None] >> np.arange(width)) & 1
        high = np.zeros((top >> width) + n + 1, np.uint8)
        high[(values >> width) + np.arange(n)] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def _lows(self, first: int, n: int) -> np.ndarray:
        start = first * self.low_bits
        cut = self.low[start // 8 : (start + n * self.low_bits + 7) // 8]
        bits = np.unpackbits(cut, bitorder="little")[start % 8 :][: n * self.low_bits]
        return bits.reshape(n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number: one search over sampled ranks, then one block of bits."""
        block = int(np.searchsorted(self.ranks, i, "right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.high[block * BLOCK : (block + 1) * BLOCK], bitorder="little"))
        place = block * BLOCK * 8 + int(ones[i - self.ranks[block]])
        return ((place - i) << self.low_bits) + int(self._lows(i, 1)[0])

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) + self._lows(0, self.n)


def pack_file(doc_ids: list[int | None], encoded: list[bytes], id_bytes: int) -> bytes:
    """One file from documents' ids, given as unsigned 32-bit integers."""
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{id_bytes}")
    ends = EliasFano.encode(np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64))
    head = np.array([len(encoded), len(ids), id_bytes, ends.low_bits, len(ends.high)], "<i8")
    numbers = np.array([d or 0 for d in doc_ids], "<i8")
    known = np.array([d is not None for d in doc_ids], np.uint8)
    return b"".join([MAGIC, *(x.tobytes() for x in (head, numbers, known, ends.low, ends.high, ids))])


class TokenFile:
    """A file written by ``pack_file``; documents are read by their place in it."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        n, total, id_bytes, low_bits, high = (int(x) for x in np.frombuffer(content, "<i8", 5, 8))
        low, at = (n * low_bits + 7) // 8, 48
        numbers, known = np.frombuffer(content, "<i8", n, at), np.frombuffer(content, np.uint8, n, at + 8 * n)
        at += 9 * n
        self.doc_ids = [int(d) if k else None for d, k in zip(numbers, known)]
        self.ends = EliasFano(n, low_bits, np.frombuffer(content, np.uint8, low, at), np.frombuffer(content, np.uint8, high, at + low))
        self.ids = np.frombuffer(content, f"<u{id_bytes}", total, at + low + high)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_ids: int = 1 << 23) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) below ``folder`` in ascending doc_id order.

    Returns one row per file: file, n_docs, n_tokens and ``start``, the ids in
    all files before it. A file takes documents until it holds ``file_ids``
    ids; a document is never divided. A null text counts as empty and yields
    the end id alone; rows that share a doc_id are written one after the other,
    null doc_ids first. No rows give no files. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = ship_file(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(model.value)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        task, made = TaskContext.get().partitionId(), 0
        numbers, encoded, size = [], [], 0

        def finished() -> pa.RecordBatch:
            name = f"{folder}/{task:06d}-{made:06d}.ids"
            write_file(name, pack_file(numbers, encoded, id_bytes))
            return pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(numbers)], "n_tokens": [size]})

        for batch in batches:
            for number, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                numbers.append(number)
                encoded.append(ids)
                size += len(ids) // 4
                if size >= file_ids:
                    yield finished()
                    numbers, encoded, size, made = [], [], 0, made + 1
        if numbers:
            yield finished()

    files = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
             .sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, "file string, n_docs long, n_tokens long"))
    files = Workspace(docs.sparkSession, "token-files").keep(files)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold per document: doc_id, start, n_tokens and ids_crc32.

    ``files`` is what ``write_token_files`` returned. ``start`` counts the ids
    of all documents before; the checksum covers the ids as unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(read_file(name))
                ends = file.ends.decode()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                ids = file.ids.astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids, pa.int64()), "start": starts + base, "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    return files.select("file", "start").repartition("file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
