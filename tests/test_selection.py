"""Taking the first rows of groups and fetching pixels late. Rows, paths and pixels are made up."""

import random
from collections import defaultdict

from retinaspark.operators.selection import _edges, first_rows

from helpers import images


def test_first_rows_however_often_ranges_are_divided(spark):
    draw = random.Random(2)
    most = {"a": 7, "b": -1, "c": 0, "d": 500, "e": 1, "hot": 1234}
    rows = [(g, draw.choice([i, i * i * 977, -i]) if g != "e" else -(1 << 60) + i * (1 << 40), most[g])
            for g in most for i in range(1, 5001 if g == "hot" else 300)]
    want = defaultdict(list)
    for g, seq, n in sorted(rows):
        if n < 0 or len(want[g]) < n:
            want[g].append(seq)
    df = spark.createDataFrame(rows, "g string, seq long, n int")
    for sorted_rows in (100_000, 20):
        got = defaultdict(list)
        for r in first_rows(df, ["g"], "seq", "n", sorted_rows).collect():
            got[r.g].append(r.seq)
        assert {g: sorted(s) for g, s in got.items()} == {g: s for g, s in want.items() if s}
    assert first_rows(df.limit(0), ["g"], "seq", "n").count() == 0


def test_few_rows_are_left_to_sort(spark):
    rows = spark.range(50_000).selectExpr("id % 2 AS g", "id * id AS seq", "20000 AS n")
    for edge in _edges(rows, ["g"], "seq", "n", 100).collect():
        last = 39_998 + edge.g
        assert edge.inside <= 100 and edge.low <= last**2 < edge.high and edge.wanted <= edge.inside


def exchanged(plan: str) -> list[str]:
    """The parts of a plan whose rows cross the network by key."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]
