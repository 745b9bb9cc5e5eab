"""Tokens per document, counted without producing ids.

Byte-pair merging starts from a text's characters and joins, again and again,
the adjacent pair whose union ranks first in the vocabulary. Each merge makes
one token fewer, so the count is the number of first symbols minus the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import ship_package
from .tokenizing import Memory, ship_file
from .workspace import frugal

SPACE = "▁"  # stands for a space in the vocabulary


def count_merges(symbols: str, ranks: dict[str, float]) -> tuple[int, list[str]]:
    """Merges that ``symbols`` allow, and the characters that no merge took up.

    A heap yields the pair of lowest rank, the leftmost among equals; a linked
    list joins it. An entry is out of date when either side has changed since.
    """
    n = len(symbols)
    parts: list[str | None] = list(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[pair], i, i + 1, pair) for i in range(n - 1) if (pair := symbols[i : i + 2]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, left, right, joined = heappop(heap)
        if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
            continue
        parts[left], parts[right] = joined, None
        merges += 1
        follower = after[left] = after[right]
        if follower < n:
            before[follower] = left
            if (pair := joined + parts[follower]) in ranks:
                heappush(heap, (ranks[pair], left, follower, pair))
        if (leader := before[left]) >= 0 and (pair := parts[leader] + joined) in ranks:
            heappush(heap, (ranks[pair], leader, left, pair))
    return merges, [p for p in parts if p is not None and len(p) == 1]


class MergeCounter(Memory):
    """Counts a byte-pair vocabulary's tokens; knows the counts of words met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ranks = {self.library.id_to_piece(i): -self.library.get_score(i) for i in plain}
        # no piece goes on after a space that follows something else: words are independent
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ranks)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")

    def __missing__(self, word: str) -> int:
        merges, single = count_merges(word, self.ranks)
        # a character outside the vocabulary is spelled out in bytes
        count = len(word) - merges + sum(len(c.encode()) - 1 for c in single if c not in self.ranks)
        self.remember(word, count)
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words.findall(self.library.normalize(text))))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is a sentencepiece byte-pair model with byte fallback. Counts
    equal the length of its encoding, without begin and end marks; a null text
    counts as empty. Repeated rows are counted each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = ship_file(docs.sparkSession, vocabulary)

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter.shared(model.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = rows.mapInArrow(count, rows.drop("text").schema.add("n_tokens", "long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
