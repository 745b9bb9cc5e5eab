"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import re
import zlib

from retinaspark.llm import spelling


def near(a, b):
    """One letter replaced, added or missing."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, times=10):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if w != word and abs(len(w) - len(word)) < 2 and near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        out[word] = [form, n, len(others), counts[best] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.insert(1, root)
    return out


def test_variants_match_all_pairs_however_groups_are_divided(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("aabcé", k=draw.randint(7, 9))) for _ in range(700)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaaa", "z" * 300}
    counts = {w: draw.choice([2, 3, 20, 200, 2000]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = variants(counts)
    for largest in (10_000, 20):
        got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.group_variants(df, largest=largest).collect()}
        assert got == want
    assert any(r[0] and r[0] != r[1] for r in want.values())


def test_words_are_counted_over_whole_texts(spark):
    docs = [(1, "Étudiants ÉTUDIANTS étudiants, windows-Windows short", 0), (2, None, 0), (2, "", 0), (None, "windowsĀwindows", 0),
            (3, "x " * 50_000 + "windows", 0), (3, "x " * 50_000 + "windows", 0), (4, "elephant1elephant", 0)]
    counts = {}
    for number, text, _ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if number is None else number}:{run}".encode())
            if h % 3 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] = counts.get(run, 0) + 1
    want = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    df = spark.createDataFrame(docs, "doc_id long, text string, word int")
    assert {r.word: r.n for r in spelling.count_words(df, misspell_every=3).collect()} == want
    nothing = spelling.group_variants(spelling.count_words(df.limit(0)))
    assert nothing.count() == 0
