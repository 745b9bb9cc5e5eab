"""Even shards that keep linked documents together.

Balanced label propagation: every document starts in a shard drawn by hash. In
each round, linked documents vote for the shard where most of them are, weighted by
the shard's free space; the group moves there if the shard's quota has room for all of
it, larger groups first. Refused groups vote again, as long as some shard has room.
All members of a group have the same neighbours, so votes are counts per group and
shard. Large groups move before small ones, which would fill the gaps they need.
What is left after a few rounds goes to the fullest shard that still holds it.

Groups larger than half a shard are divided, and their pieces move after all whole
groups. Documents without links fill what is left, so that all shards end with
the same number of rows.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace

#: Tasks that share the numbering of one shard's documents or of groups of one size.
PARTS = 256

#: Rounds of votes for groups of one range of sizes, each range a quarter of the one before.
ROUNDS = 4


def _numbered(rows: DataFrame, shard: Column, near: Column, order: list[str]) -> DataFrame:
    """Add ``number``: from 0 within ``shard``, with rows of equal ``near`` next to each other."""
    keyed = rows.withColumn("_shard", shard).withColumn("_part", F.pmod(F.xxhash64(near), F.lit(PARTS)))
    sizes = keyed.groupBy("_shard", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_shard", "_part").orderBy(near, *order)
    keyed = keyed.withColumn("_row", F.row_number().over(within))
    # at most PARTS rows a shard or size
    return (keyed.join(F.broadcast(sizes), ["_shard", "_part"])
            .withColumn("number", F.col("_before") + F.col("_row") - 1).drop("_shard", "_part", "_before", "_row"))


def _best_fit(counts: dict[int, int], free: list[int]) -> list[tuple[int, int, int, int]]:
    """Give groups of equal size to the fullest shards that still hold them whole.

    ``counts`` has the number of groups by size; a negative size marks pieces of
    a divided group, which come last. Returns size, first, end and shard: groups
    ``first`` to ``end - 1`` of a size go to the shard. Others fit nowhere. What
    they use is taken off ``free``, the free slots of every shard.
    """
    runs = []
    for size in sorted(counts, key=lambda size: (size < 0, -abs(size))):
        first = 0
        for shard in sorted(range(len(free)), key=free.__getitem__):
            n = min(counts[size] - first, free[shard] // abs(size))
            if n:
                runs.append((size, first, first + n, shard))
                free[shard] -= n * abs(size)
                first += n
    return runs


def _most_votes(free: list[int]) -> Column:
    """The shard that a group's members prefer among those with room for all; null if there is none."""
    size = F.abs("size")

    def weight(shard: int) -> Column:
        # a draw below one vote spreads groups whose members are equally many, or none, in several shards
        draw = F.pmod(F.xxhash64("group", F.lit(shard)), F.lit(1024)) / 1024
        votes = F.coalesce(F.try_element_at("votes", F.lit(shard)), F.lit(0)) + draw
        return F.struct((votes * free[shard]).alias("weight"), F.lit(shard).alias("shard"))

    open_shards = [F.when(size <= free[s], weight(s)) for s in range(len(free)) if free[s]]
    return F.array_max(F.array(*open_shards))["shard"] if open_shards else F.lit(None).cast("int")


def _settle(work: Workspace, groups: DataFrame, free: list[int], vote: bool) -> tuple[DataFrame, int]:
    """One round: add ``shard`` to stored ``groups`` that get a home, null for others; and how many got one.

    Quotas are taken off ``free``. Without ``vote``, groups go where they fit best.
    """
    target = _most_votes(free) if vote else F.lit(-1)
    asked = work.keep(groups.withColumn("target", F.coalesce(target, F.lit(-2))))
    runs = []
    counts: dict[int, dict[int, int]] = {}
    for r in asked.where("target > -2").groupBy("target", "size").count().collect():  # shards times sizes
        counts.setdefault(r["target"], {})[r["size"]] = r["count"]
    for at, sizes in counts.items():
        room = free if at < 0 else [free[at]]
        runs += [(at, size, first, end, shard if at < 0 else at) for size, first, end, shard in _best_fit(sizes, room)]
        if at >= 0:
            free[at] = room[0]
    names = ["_target", "_size", "first", "end", "shard"]
    plan = pa.table(dict(zip(names, zip(*runs) if runs else [[]] * 5))).cast(pa.schema([(c, pa.int64()) for c in names]))
    plan = work.spark.createDataFrame(plan)
    numbered = _numbered(asked, F.struct("target", "size"), F.col("group"), [])
    here = ((F.col("target") == F.col("_target")) & (F.col("size") == F.col("_size"))
            & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
    placed = numbered.join(F.broadcast(plan), here, "left").select("group", "size", "votes", "shard")
    return work.keep(placed), sum(end - first for _, _, first, end, _ in runs)


def _homes(work: Workspace, groups: DataFrame, free: list[int]) -> DataFrame:
    """group and shard of all stored ``groups`` (group, size, votes) that some shard has room for."""
    counts = {r["size"]: r["count"] for r in groups.groupBy("size").count().collect()}
    homes = [groups.select("group", F.lit(0).cast("long").alias("shard")).limit(0)]

    def move(waiting: DataFrame, left: int) -> None:
        for n in range(ROUNDS + 1):
            if not left:
                return
            decided, moved = _settle(work, waiting, free, vote=n < ROUNDS)
            if not moved:
                return
            homes.append(decided.where("shard is not null").select("group", "shard"))
            waiting, left = decided.where("shard is null").drop("shard"), left - moved

    most = max(counts, default=0)
    while most > 0:
        least = most // 4
        move(groups.where(F.col("size").between(least + 1, most)), sum(n for size, n in counts.items() if least < size <= most))
        most = max((size for size in counts if 0 < size <= least), default=0)
    move(groups.where("size < 0"), sum(n for size, n in counts.items() if size < 0))
    return functools.reduce(DataFrame.unionByName, homes)


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 within the shard) to stored ``rows``.

    ``rows`` has doc_id and link; rows of equal link belong together, a null
    link to none. Row counts of any two shards differ by one at most. A group of
    up to half a shard is only parted when no shard has room for it beside other
    such groups. Repeated rows are placed one by one; no rows give no rows.
    """
    work = Workspace(rows.sparkSession, "sharding")
    columns = rows.columns
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    links = rows.groupBy("link").agg(F.count("*").alias("members")).where("link is not null and members > 1")
    rows = rows.join(links, "link", "left")
    parts = F.ceil(F.col("members") / max(1.0, total / shards / 2))
    group = F.when(F.col("members").isNotNull(), F.xxhash64("link", F.pmod(F.xxhash64("doc_id"), parts)))
    rows = work.keep(rows.select(*columns, group.alias("group"), F.when(parts > 1, -1).otherwise(1).alias("sign")))

    start = F.pmod(F.hash("doc_id"), F.lit(shards)).alias("start")
    votes = rows.where("group is not null").groupBy("group", "sign", start).agg(F.count("*").alias("n"))
    groups = votes.groupBy("group").agg(  # at most one entry a shard
        F.sum(F.col("sign") * F.col("n")).alias("size"), F.map_from_entries(F.collect_list(F.struct("start", "n"))).alias("votes"))
    free = list(room)
    homes = _homes(work, work.keep(groups), free)

    linked = work.keep(rows.where("group is not null").join(homes, "group", "left").select(*columns, "group", "shard"))
    placed = _numbered(linked.where("shard is not null"), F.col("shard"), F.col("group"), columns).withColumnRenamed("number", "slot")
    # the n-th of the rest takes the n-th free slot, counted shard by shard
    starts = [0]
    for slots in free:
        starts.append(starts[-1] + slots)
    rest = rows.where("group is null").drop("sign").unionByName(linked.where("shard is null").drop("shard"))
    rest = _numbered(rest, F.lit(0), F.coalesce("group", F.xxhash64("doc_id")), columns)
    shard = F.size(F.filter(F.array(*map(F.lit, starts[1:])), lambda start: start <= F.col("number")))
    first_free = F.array(*(F.lit(room[s] - free[s] - starts[s]) for s in range(shards)))
    rest = rest.withColumn("shard", shard).withColumn("slot", F.col("number") + F.get(first_free, F.col("shard")))
    out = [*columns, F.col("shard").cast("int"), F.col("slot").cast("long")]
    return placed.select(*out).unionByName(rest.select(*out))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into shards of equal row count, equal texts together.

    Returns doc_id, size (bytes of the text plus 16 for its header), text_crc32,
    law (``rows``: what is kept even), shard, slot and grown_shard (null: this
    law says nothing about one more shard). A null text counts as empty; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
    placed = shard_rows(Workspace(docs.sparkSession, "shard-rows").keep(rows), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
