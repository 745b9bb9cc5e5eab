"""Toxicity scores from a weighted lexicon learned from labelled documents.

Terms are beginnings of words that toxic documents have and others lack. They are
searched with one Aho-Corasick automaton in text whose look-alike letters and digits
have been folded, so ``1d10t`` reads as ``idiot``. A term in a phrase that clean
documents use, say a clown fish, doesn't count. The weights found are set
against the length of the text.
"""


import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .workspace import Workspace, frugal

#: Letters of other scripts, digits and signs that are written for Latin letters.
LOOKALIKES = {
    "a": "а@4α", "b": "вβ8", "c": "сϲ", "e": "е3ε€", "g": "ɡ9", "h": "һн", "i": "іl1!|ιӏ", "j": "ј", "k": "кκ", "m": "м",
    "n": "ո", "o": "о0οσ", "p": "рρ", "s": "ѕ5$", "t": "т7τ", "u": "υս", "v": "ν", "x": "хχ", "y": "уγ", "w": "ԝ",
}
_FOLD = str.maketrans({sign: letter for letter, signs in LOOKALIKES.items() for sign in signs})
_WORD = re.compile(r"[^\W_]+")
_PUNCTUATION = re.compile(r"(?<![^\W_])[!|]|[!|](?![^\W_])")  # these stand for an i only inside a word

#: Letters in a term, and bins for the logarithm of scores when the cut is chosen.
SHORTEST, LONGEST = 4, 8
BINS = 60


def fold(text: str) -> str:
    """Lower case, with look-alikes replaced; l and i count as one letter."""
    return _PUNCTUATION.sub(" ", text.lower()).translate(_FOLD)


def word_starts(words: set[str]) -> set[str]:
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)} | {w for w in words if len(w) < SHORTEST}


def word_before(text: str, at: int) -> str:
    """The last word that ends before ``at``."""
    end = at
    while end and not text[end - 1].isalnum():
        end -= 1
    start = end
    while start and text[start - 1].isalnum():
        start -= 1
    return text[start:end]


@dataclass
class Lexicon:
    terms: dict[str, float]
    exceptions: set[tuple[str, str]] = field(default_factory=set)
    cut: float = 1.0  # the weight per hundred words from which a text counts as toxic

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            self.automaton.add_word(term, (len(term), weight))
        self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.terms, self.exceptions, self.cut)

    def matches(self, folded: str) -> Iterator[tuple[float, tuple[str, str], tuple[str, str]]]:
        """Weight of each term that begins a word, with the phrases that its word forms with its neighbours."""
        if not self.terms:
            return
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if start and folded[start - 1].isalnum():
                continue
            word = _WORD.match(folded, start)
            after = _WORD.search(folded, word.end())
            yield weight, (word_before(folded, start), word.group()), (word.group(), after.group() if after else "")

    def weigh(self, text: str) -> float:
        """Weight found per hundred words."""
        folded = fold(text)
        found = sum(w for w, *phrases in self.matches(folded) if self.exceptions.isdisjoint(phrases))
        return 100 * found / (folded.count(" ") + 100)

    def score(self, text: str) -> float:
        weight = self.weigh(text)
        return weight / (weight + self.cut)


def _count(rows: DataFrame, things, names: list[str]) -> DataFrame:
    """How many toxic and other documents have each of ``things(text)``; tasks add up before they send."""

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                counts[toxic].update(things(text.as_py()))
            keys = list(counts[1] | counts[0])
            parts = [pa.array([k[i] for k in keys], pa.string()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*parts, *(pa.array([c[k] for k in keys], pa.int64()) for c in reversed(counts))],
                                             [*names, "toxic", "clean"])

    schema = ", ".join(f"{n} string" for n in names) + ", toxic long, clean long"
    return rows.mapInArrow(count, schema).groupBy(*names).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least_docs: int = 4) -> Lexicon:
    """Learn terms, exceptions and the cut from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample`` labelled documents are used, chosen by a hash of their
    doc_id, which also bounds the lexicon. A term needs ``least_docs`` toxic documents. Null labels and texts are passed over;
    without toxic documents the lexicon is empty and every score is 0.
    """
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "toxicity")
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = work.keep(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                     .select("text", "toxic"))
    toxic, clean = (rows.where(F.col("toxic") == t).count() for t in (1, 0))
    if not toxic:
        return Lexicon({})
    counts = _count(rows, lambda text: [(s,) for s in word_starts(set(_WORD.findall(fold(text))))], ["term"])
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    # a share of toxic documents that chance would hardly give to a term this frequent
    rare = F.col("toxic") * F.log(F.lit((toxic + clean) / toxic)) - F.col("clean") * 5
    terms = (counts.withColumn("weight", weight).where((F.col("toxic") >= least_docs) & (F.col("weight") > 1.5) & (rare > 8))
             .collect())
    kept: dict[str, float] = {}
    for row in sorted(terms, key=lambda r: (len(r["term"]), r["term"])):
        if not any(row["term"][:n] in kept for n in range(1, len(row["term"]))):
            kept[row["term"]] = row["weight"]
    lexicon = Lexicon(kept)

    phrases = _count(rows, lambda text: {p for _, *pair in lexicon.matches(fold(text)) for p in pair if all(p)}, ["first", "second"])
    harmless = phrases.where((F.col("clean") >= least_docs) & (F.col("clean") > 9 * F.col("toxic")))
    lexicon.exceptions = {(r["first"], r["second"]) for r in harmless.collect()}
    lexicon.cut = _best_cut(rows, lexicon)
    return lexicon


def _best_cut(rows: DataFrame, lexicon: Lexicon) -> float:
    """The weight that best separates toxic from other documents, from counts in logarithmic bins."""
    edges = np.geomspace(1e-2, 1e4, BINS)

    def bins(text: str) -> list[tuple[str]]:
        return [(str(np.searchsorted(edges, lexicon.weigh(text), "right")),)]

    found = np.zeros((BINS + 1, 2))
    for row in _count(rows, bins, ["bin"]).collect():
        found[int(row["bin"])] = row["toxic"], row["clean"]
    # errors when all from bin b on count as toxic
    errors = np.cumsum(found[:, 0])[:-1] + found[::-1, 1].cumsum()[::-1][1:]
    best = np.flatnonzero(errors == errors.min())
    return float(np.sqrt(edges[best[0]] * edges[best[len(best) // 2]]))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """A score from 0 to 1; 0.5 and more counts as toxic. Null and empty texts score 0."""
    spark = SparkSession.active()
    ship_package(spark)
    shared = spark.sparkContext.broadcast(lexicon)  # bounded by the sample it was learned from

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return score(F.coalesce(text, F.lit("")))
