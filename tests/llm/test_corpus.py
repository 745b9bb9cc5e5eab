"""Near-copies, repeats, sharding, mixing and toxicity on small made-up documents."""
import functools
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retinaspark.llm import mixing, repeats, sharding, simhash, toxicity

ODD = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "no number here"), (9, "x" * 5000)]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def components(prints):
    """Smallest key reachable over fingerprints two bits apart, by brute force."""
    least = dict.fromkeys(prints)
    for start in sorted(prints):
        reached = [start] if least[start] is None else []
        while reached:
            at = reached.pop()
            least[at] = start
            reached += [p for p in prints if least[p] is None and p not in reached and (prints[p] ^ prints[at]).bit_count() <= 2]
    return least


@pytest.mark.parametrize("crowded", [256, 2])
def test_fingerprint_links(spark, docs, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    base = words(1, 400)
    rows = [(i, base.replace(base[6 * i : 6 * i + 5], "changed") if i % 3 else words(i, 50)) for i in range(60)] + [(90, ""), (91, None)]
    found = simhash.near_copies(docs(*rows), shingle=3).collect()
    prints = {i: simhash.fingerprint(t or "", 3) for i, t in rows}
    assert {r.doc_id: r.component_id for r in found} == components(prints)
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert len(set(components(prints).values())) < 60


def test_fingerprint_of_one_shingle_is_its_hash(spark):
    hashed = spark.sql("SELECT xxhash64('one two three')").first()[0] % (1 << 64)
    assert simhash.fingerprint("  ONE two\nthree ", 3) == hashed
    assert simhash.fingerprint("É", 3) != simhash.fingerprint("é", 3)


def without_repeats(rows):
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = text.encode()
        keep = np.ones(len(data), bool)
        for i in range(len(data) - 99):
            if (window := data[i : i + 100]) in seen:
                keep[i : i + 100] = False
            seen.add(window)
        out.append((doc, np.frombuffer(data, np.uint8)[keep].tobytes(), int((~keep).sum())))
    return out


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeats_equal_brute_force(docs, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    passage = words(7, 60)
    rows = [(i, words(i, 20) + passage[i * 3 : 320 - i * 5] + words(100 + i, i)) for i in range(20)]
    rows += [(30, "é" * 300), (31, "a" * 99), (32, "a" * 250), (33, rows[4][1])]
    found = repeats.remove_repeats(docs(*rows)).select("row.doc_id", "kept", "n_removed").collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed) for r in found) == without_repeats(rows)


def test_repeated_rows_are_one_document(docs):
    text = words(3, 40)
    found = repeats.remove_repeats(docs(*ODD[:5], (5, text), (5, text), (6, text))).collect()
    assert sorted(r.n_removed for r in found) == [0] * 7 + [len(text)]
    assert repeats.remove_repeats(docs()).count() == 0


@pytest.mark.parametrize("linked,divided", [(2, 0.05), (3, 0.3)])
def test_shards_are_even_and_keep_equal_texts(docs, linked, divided):
    """With unlinked documents to fill the shards groups stay whole; without any, most do."""
    rows = [(i, ("hot", f"text {i // 12}", f"other {i // 12}" if linked == 3 else f"single {i}")[i % 3]) for i in range(600)]
    placed = sharding.shard_documents(docs(*rows), shards=7).toPandas()
    sizes = placed.groupby("shard").slot
    assert sizes.count().max() - sizes.count().min() <= 1 and sizes.count().sum() == 600
    assert all(sorted(s) == list(range(len(s))) for _, s in sizes)
    shards = placed.groupby(placed.doc_id.map(dict(rows))).shard.nunique().drop("hot")
    assert (shards > 1).mean() <= divided


def test_groups_stay_whole_beside_a_hot_text(docs):
    """A third of all rows share one text; every other text takes less than half a shard."""
    texts = ["hot"] * 1333 + [f"large {i % 20}" for i in range(800)] + [f"pair {i // 2}" for i in range(900)]
    rows = list(enumerate(texts + [f"single {i}" for i in range(4000 - len(texts))]))
    placed = sharding.shard_documents(docs(*rows), shards=40).toPandas()
    assert (placed.groupby("shard").slot.agg(lambda s: sorted(s) == list(range(100)))).all() and len(placed) == 4000
    assert placed.groupby(placed.doc_id.map(dict(rows))).shard.nunique().drop("hot").max() == 1


@pytest.mark.parametrize("sizes", [[3, 3, 3, 3, 2, 2, 1, 1], [2] * 7 + [1], [3, 3, 2, 2, 2, 2, 1, 1, 1, 1]])
def test_no_split_cuts_fewer_links(docs, sizes):
    """Groups of up to half a shard in three shards, against the best of all possible splits."""
    texts = [t for t, n in enumerate(sizes) for _ in range(n)]

    @functools.cache
    def best(t, free):
        """Fewest cut links when texts from ``t`` on share the ``free`` places."""
        if t == len(sizes):
            return 0
        ways = [w for w in itertools.product(*(range(f + 1) for f in free)) if sum(w) == sizes[t]]
        return min((sizes[t] ** 2 - sum(n * n for n in w)) // 2 + best(t + 1, tuple(f - n for f, n in zip(free, w))) for w in ways)

    placed = sharding.shard_documents(docs(*((i, f"text {t}") for i, t in enumerate(texts))), shards=3).collect()
    shard = {r.doc_id: r.shard for r in placed}
    cut = sum(texts[i] == texts[j] and shard[i] != shard[j] for i, j in itertools.combinations(shard, 2))
    assert cut == best(0, (len(texts) // 3,) * 3)


def test_shards_of_odd_and_no_rows(docs):
    assert sorted(r.slot for r in sharding.shard_documents(docs(*ODD), shards=2).collect()) == [0, 0, 1, 1, 2, 2]
    assert sharding.shard_documents(docs(), shards=3).count() == 0


def test_mix_reads_small_sources_more_often(docs):
    rows = [(i, "a b c d", "large" if i % 10 else None) for i in range(2000)]
    mixed = mixing.mix(docs(*rows), mixing.estimated_tokens(), seed=1, max_readings=3.0)
    tokens = {r.source: r.n for r in mixed.groupBy("row.source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert tokens["large"] == 1800 * 4
    assert tokens[None] == pytest.approx(3 * 200 * 4, rel=0.05)
    assert mixed.where("reading = 0").count() == 2000
    early = mixed.where("position < 0.5 and row.source is null").count()
    assert early == pytest.approx(300, rel=0.1)
    assert mixing.mix(docs(), mixing.estimated_tokens(), seed=1, max_readings=3.0).count() == 0


def test_every_stretch_of_a_mix_holds_the_weights(docs):
    rows = [(i, "a b c d", "abc"[min(i % 8, 2)]) for i in range(8000)]
    mixed = mixing.mix(docs(*rows), mixing.estimated_tokens(), seed=1, max_readings=2.0).select("row.source", "position").toPandas()
    mixed = mixed.sort_values("position").reset_index(drop=True)
    assert mixed.position.between(0, 1).all() and mixed.position.nunique() > 0.99 * len(mixed)
    weights = mixed.source.value_counts(normalize=True)
    for at in range(0, len(mixed) - 500, 500):
        stretch = mixed.source[at : at + 500].value_counts(normalize=True)
        assert abs(stretch - weights).max() < 0.12
    runs = (mixed.source != mixed.source.shift()).cumsum().value_counts()
    assert runs.max() < 60


def test_mix_weighs_texts_without_spaces(docs):
    """Two small sources of about equal size, one in words and one without any space, are read equally often."""
    texts = {"large": "some words " * 40, "small": "some words " * 40, "dense": "\u6587\u5b57" * 73, "lines": "some\nwords\n" * 40}
    rows = [(i, texts[s], s) for i, s in enumerate(["large"] * 1400 + ["small", "dense", "lines"] * 200)]
    mixed = mixing.mix(docs(*rows), mixing.estimated_tokens(), seed=1, max_readings=2.0)
    read = {r.source: r["count"] for r in mixed.groupBy("row.source").count().collect()}
    assert read.pop("large") == 1400
    assert list(read.values()) == pytest.approx([400] * 3, rel=0.1)


def test_mix_meets_an_entropy(docs):
    rows = [(i, "a b c d", "abcd"[min(i % 16, 3)]) for i in range(3200)]
    mixed = mixing.mix(docs(*rows), mixing.estimated_tokens(), seed=1, target_entropy=1.2)
    share = np.array([r[1] for r in mixed.groupBy("row.source").agg(F.sum("n_tokens")).collect()], float)
    share /= share.sum()
    assert -(share * np.log(share)).sum() == pytest.approx(1.2, abs=0.02)


def test_toxicity_learns_words_and_exceptions(spark, docs):
    """The insults and labels are made up for the test."""
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, words(i, 30) + (" you snarfling fool" if toxic else " a snarfling duck" if i % 4 == 1 else "")))
        labels.append((i, int(toxic)))
    table = docs(*rows)
    learned = toxicity.learn_lexicon(table, spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int"))
    assert learned.score(words(900, 30) + " what a F00L") >= 0.5
    assert learned.score(words(901, 30)) < 0.5
    for end in ("", "!", "! ", "|", f" {'very' * 30}"):
        assert learned.score(words(902, 30) + " a snarfling duck" + end) < 0.5
    assert learned.score(words(903, 30) + " you snarfl!ng fool!") >= 0.5
    scored = docs(*ODD).select(toxicity.toxicity(F.col("text"), learned).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in scored)
    none = toxicity.learn_lexicon(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.score("fool") == 0
