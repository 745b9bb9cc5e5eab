"""Token ids, counts and packing against the tokenizer libraries and the packing laws."""
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retinaspark.llm import packing, token_counts, token_files
from retinaspark.llm.tokenizing import WordEncoder, tokenizer_file

WORDS, PIECES = tokenizer_file("word_bpe_49k.json"), tokenizer_file("piece_bpe_32k.model")
ENCODER = WordEncoder(open(WORDS, "rb").read())
COUNTER = token_counts.MergeCounter(open(PIECES, "rb").read())
LIBRARY = SentencePieceProcessor(model_file=PIECES)
ODD = [(1, None), (2, ""), (3, "Same text, twice."), (4, "Same text, twice."), (4, "Same text, twice."), (None, "no number"), (7, "long " * 3000)]
texts = st.text(st.sampled_from("aehinst'Éßσ 1.,\n\t\x1ć<|endoftext|>日😀▁"), max_size=30)


def ids(text):
    return Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(texts)
def test_words_encode_as_the_whole_text(text):
    assert ENCODER.encode(text) == ENCODER.whole(text)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_merge_counts_equal_the_encoding(text):
    assert COUNTER.count(text) == len(LIBRARY.encode(text))


@given(st.lists(st.integers(0, 500), min_size=1, max_size=300))
def test_boundaries_survive_their_code(steps):
    ends = np.cumsum(steps)
    code = token_files.EliasFano.encode(ends)
    assert code.decode().tolist() == ends.tolist()
    assert [code.select(i) for i in range(len(ends))] == ends.tolist()


def test_token_counts_of_odd_rows(docs):
    rows = token_counts.count_tokens(docs(*ODD), PIECES, limit=4).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == sorted(
        (d or 0, len((t or "").encode()), n := len(LIBRARY.encode(t or "")), n > 4) for d, t in ODD)
    assert token_counts.count_tokens(docs(), PIECES, limit=4).count() == 0


def test_token_files_give_back_every_id(docs, scratch):
    files = token_files.write_token_files(docs(*ODD), f"{scratch}/ids", WORDS, end_id=1, file_ids=10).orderBy("file").collect()
    held = [(d, file.document(i).tolist()) for f in files for file in [token_files.TokenFile(token_files.read_file(f.file))]
            for i, d in enumerate(file.doc_ids)]
    assert len(files) > 1
    assert held == [(d, ids(t) + [1]) for d, t in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]


def test_token_file_report_adds_up(docs, scratch):
    files = token_files.write_token_files(docs(*ODD), f"{scratch}/ids", WORDS, end_id=1, file_ids=10)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    crc = {d: zlib.crc32(np.array(ids(t) + [1], "<u4").tobytes()) for d, t in ODD}
    assert all(r.ids_crc32 == crc[r.doc_id] for r in rows)
    assert token_files.read_token_files(token_files.write_token_files(docs(), f"{scratch}/none", WORDS, end_id=1)).count() == 0


def check_sequences(rows, capacity):
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_packing_of_odd_rows(docs):
    rows = packing.pack_documents(docs(*ODD), WORDS, end_id=0, capacity=64).collect()
    check_sequences(rows, 64)
    assert sum(r.length for r in rows) == sum(len(ids(t)) + 1 for _, t in ODD)
    assert packing.pack_documents(docs(), WORDS, end_id=0, capacity=64).count() == 0


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def test_packing_equals_sequential_best_fit(spark):
    lengths = np.random.default_rng(3).integers(1, 51, 400).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    assert check_sequences(packing.pack(pieces, 50).collect(), 50) <= best_fit_decreasing(lengths, 50)
