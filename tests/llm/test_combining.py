"""Packing by combined lengths: every id of every document lies in one place. All texts are made up."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from retinaspark.llm.combining import Places, combinations, pack_combined, repeat_counts
from retinaspark.llm.tokenizing import ByteEncoder, pack_ids, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"


def check(spark, docs, capacity):
    """Lay the pieces out and compare them with the ids that the library gives."""
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    want = defaultdict(list)
    for number, text, _ in docs:
        want[number].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    df = spark.createDataFrame(docs, "doc_id long, text string, length string")
    rows = pack_combined(df, tokenizer_file(VOCABULARY), 0, capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    sizes = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        sizes.append(end)
    short = [s for s in sizes if s < capacity]
    assert max(sizes, default=0) <= capacity and len(set(short)) == len(short) and all(s & (s - 1) == 0 for s in short)
    assert set(pieces) == set(want)
    for number, copies in want.items():
        assert sum(r.length for r in pieces[number]) == sum(map(len, copies))
        for r in pieces[number]:
            assert any(r.doc_tokens == len(ids) and zlib.crc32(pack_ids(ids[r.start : r.start + r.length])) == r.ids_crc32 for ids in copies)
        if len(copies) == 1:
            assert sorted((r.start, r.length) for r in pieces[number])[0][0] == 0
            assert len({r.start for r in pieces[number]}) == len(pieces[number])
    return rows


def test_all_ids_are_packed_once(spark):
    draw = random.Random(5)
    docs = [(i, " ".join(draw.choices(["word", "Été", "x1", "\n\n"], k=draw.randint(0, 90))), "") for i in range(300)]
    docs += [(1000, None, ""), (1001, "", ""), (1001, "", ""), (None, "no number", ""), (1002, "long " * 5000, ""),
             (1003, "ends <|endoftext|> here", ""), (1004, "\x00 \x1c　", "")]
    rows = check(spark, docs, 64)
    assert sum(r.length < 64 and r.doc_tokens <= 64 and r.length != r.doc_tokens for r in rows) < 40  # few are cut
    check(spark, [(i, "w " * 40, "") for i in range(50)], 64)  # no two of them fit together
    check(spark, docs[:1], 64)
    check(spark, [], 64)


def test_repeat_counts_consume_the_lengths():
    sets = combinations(100)
    assert len({tuple(s) for s in sets}) == len(sets) and (sets.sum(axis=1) == 100).all()
    used = np.random.default_rng(1).choice(len(sets), 30, replace=False)
    counts = np.zeros(101, np.int64)
    for i in used:
        np.add.at(counts, sets[i][sets[i] > 0], 1000)
    solved = repeat_counts(sets, counts)
    consumed = np.zeros(101)
    np.add.at(consumed, sets.ravel(), np.repeat(solved, 3))
    assert (solved >= 0).all() and abs(consumed - counts)[1:].sum() < 0.05 * counts.sum()
    places = Places(counts, 100)
    assert places.sequences + places.full >= 0.99 * 30_000 and places.full < 300


def test_ranks_give_the_ids_of_the_library():
    path = tokenizer_file(VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        encoder = ByteEncoder.shared(file.read())
    draw = random.Random(1)
    signs = ["a", "b", " ", "  ", "\n", "\t", "'s", "É", "1", "$", "<|endoftext|>", "\x0b", "\xa0", " ", "\x1c", "的", "’", "²", "́", "😀"]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(1, 9)))
        assert encoder.encode(text) == pack_ids(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
