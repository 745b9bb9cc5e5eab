"""Grouping spelling variants: words of a corpus that differ by one letter.

Two words one edit apart are equal before and after the edit. Words are
therefore compared only with those that share their beginning and end around a
window; a group that is too large is divided by halving its window. Within a
group, an index holds one bit per word for every position and letter. Reading a
word letter by letter narrows all others down at once: those equal so far, and
those one replaced, added or missing letter away.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .workspace import Workspace, frugal

#: Words that one group may hold; larger groups are divided.
GROUP = 10_000

LETTERS = "A-Za-zÀ-ÿ"


def lower_latin(word: Column) -> Column:
    """Lower-case A-Z alone."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def thinned(word: Column, salt: Column, every: int) -> Column:
    """``word`` without one of its letters where the checksum of salt and word is a multiple of ``every``."""
    checksum = F.crc32(F.concat(salt, F.lit(":"), word).cast("binary"))
    at = (checksum % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(checksum % every == 0, shorter).otherwise(word)


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2, misspell_every: int | None = None) -> DataFrame:
    """Words of at least ``shortest`` letters that ``docs`` (doc_id, text) use ``least`` times: word, n.

    Words are runs of Latin letters, A-Z in lower case. ``misspell_every`` drops a
    letter from one in so many pairs of document and word, to make variants for a
    trial. Null texts have no words.
    """
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", lower_latin(F.col("word")).alias("word"))
    if misspell_every:
        salt = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        words = words.select(thinned(F.col("word"), salt, misspell_every).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") >= least) & (F.length("word") >= shortest))


def one_edit_groups(words: DataFrame, work: Workspace, largest: int) -> DataFrame:
    """Groups in which every two words one edit apart meet: size, start, stop and members (less, word).

    A group's words have ``size`` or ``size + 1`` letters and are equal but for the
    window from ``start`` to ``stop``. ``less`` is the negative count. A window of one
    letter leaves few thousand words, so dividing always ends.
    """
    length, middle = F.length("word"), F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    halves = F.explode(F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop")))
    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    rows = sizes.select("word", "n", "size", F.lit(0).alias("start"), F.col("size").alias("stop"))
    around = F.concat(F.substring("word", F.lit(1), F.col("start")), F.lit(" "),
                      F.substring(F.col("word"), F.length("word") - F.col("size") + F.col("stop") + 1, F.length("word")))
    key, done = ["size", "start", "stop", "around"], []
    while True:
        rows = rows.select("word", "n", "size", halves.alias("window")).select("word", "n", "size", "window.*")
        rows = work.keep(rows.withColumn("around", around))
        large = work.keep(rows.groupBy(*key).count().where((F.col("count") > largest) & (F.col("stop") - F.col("start") > 1)).drop("count"))
        if large.isEmpty():
            break
        done.append(rows.join(large, key, "left_anti"))
        rows = rows.join(large, key, "left_semi")
    for part in done:
        rows = rows.unionByName(part)
    members = F.collect_list(F.struct((-F.col("n")).alias("less"), "word"))
    return rows.groupBy(*key).agg(F.array_sort(members).alias("members")).where(F.size("members") > 1).drop("around")


def near_in_group(words: list[str], size: int, start: int, stop: int) -> list[int]:
    """For every word of a group, the words one edit away, as bits.

    A pair counts in the one window that holds its first difference, so that
    summing over groups counts no pair twice.
    """
    at: list[dict[str, int]] = [defaultdict(int) for _ in range(stop - start + 2)]
    windows = [w[start : len(w) - size + stop] for w in words]
    longer = 0
    for i, window in enumerate(windows):
        bit = 1 << i
        for position, letter in enumerate(window):
            at[position][letter] |= bit
        if len(window) > stop - start:
            longer |= bit
    every, last = (1 << len(words)) - 1, stop == size
    shorter, found = every ^ longer, []
    for i, window in enumerate(windows):
        equal, replaced, added, missing, before = every, 0, 0, 0, 0
        if longer >> i & 1:
            for position, letter in enumerate(window):
                before = equal
                missing = missing & at[position - 1].get(letter, 0) | equal if position else equal
                equal &= at[position].get(letter, 0)
            found.append(missing & shorter & (every if last else ~before))
        else:
            for position, letter in enumerate(window):
                here = at[position].get(letter, 0)
                added = (added | equal) & at[position + 1].get(letter, 0)
                replaced = replaced & here | equal & ~here
                equal &= here
            found.append(replaced & shorter | (added | equal if last else added & ~equal) & longer)
    return found


@frugal
def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for size, start, stop, members in zip(*(batch[c].to_pylist() for c in ("size", "start", "stop", "members"))):
            words = [m["word"] for m in members]
            for word, near in zip(words, near_in_group(words, size, start, stop)):
                if near:
                    best = members[(near & -near).bit_length() - 1]  # members are ordered by count
                    rows.append((word, near.bit_count(), best["less"], best["word"]))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                         ["word", "n_near", "less", "near"])


def group_variants(words: DataFrame, times: int = 10, largest: int = GROUP) -> DataFrame:
    """Link every word of ``words`` (word, n; no word twice) to its usual spelling.

    Its near words differ by one inserted, deleted or replaced letter. ``form`` is
    the most frequent of them (the first in the alphabet among equals) if it is at least
    ``times`` as frequent, ``root`` the word at the end of the chain of forms. Returns
    word, form, root, n, n_near and form_n; a word without a form is its own root.
    """
    spark = words.sparkSession
    ship_package(spark)
    work = Workspace(spark, "spelling")
    words = work.keep(words.select("word", "n"))
    near = one_edit_groups(words, work, largest).mapInArrow(_search, "word string, n_near long, less long, near string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = work.keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    links = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("_next"))
    most = found.agg(F.max("n")).first()[0] or 1
    rooted = found.where("form is not null").withColumn("root", F.col("form"))
    for _ in range(int(log10(most) / log10(times))):  # each link multiplies the count
        rooted = rooted.join(links, "root", "left").withColumn("root", F.coalesce("_next", "root")).drop("_next")
    alone = found.where("form is null").withColumn("root", F.col("word"))
    return rooted.unionByName(alone).select("word", "form", "root", "n", "n_near", "form_n")
