"""Filter interactions against a plain recount. All texts are made up."""

import re
from itertools import permutations

from retinaspark.llm.filter_audit import COUNTS, audit_filters

DOCS = "doc_id long, text string, source string, quality int"
LABELS = "doc_id long, quality int, toxic int, text string"


def recount(docs, labels):
    """Walk every document through every order."""
    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    rank = {None: -1}
    out = {}
    for number, text, source, _ in docs:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": any((t or "") == text and rank.get(n, n) < rank.get(number, number) for n, t, *_ in docs)}
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                row = out.setdefault((source or "", order, step), dict.fromkeys(COUNTS, 0))
                removed = failed[name] and not gone
                row["kept"] += not gone and not removed
                row["removed"] += removed
                row["redundant"] += failed[name] and gone
                row["unique_fails"] += failed[name] and sum(failed.values()) == 1
                row["good_lost"] += removed and number in good
                row["toxic_lost"] += removed and number in toxic
                gone = gone or removed
    return out


def test_every_order_matches_a_recount(spark):
    long = " ".join(f"word{i}" for i in range(60))
    docs = [(1, long, "web", 0), (2, long, "web", 0), (2, long, "web", 0), (3, long, "news", 0), (4, None, None, 0), (5, "", "", 0),
            (6, long + " 5%", "web", 0), (7, "same " * 80, "web", 0), (8, long.upper(), "news", 0), (9, "A\x0bB\x1cC", "web", 0),
            (None, "short", "web", 0), (0, "short", "news", 0), (10, "É" * 20_000, "web", 0), (11, "# " * 70, "news", 0)]
    labels = [(1, 1, 0, ""), (2, 1, None, ""), (3, 0, 1, ""), (3, 1, 1, ""), (7, None, 1, ""), (99, 1, 1, ""), (None, 1, 1, "")]
    got = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    want = recount(docs, [r for r in labels if r[0] is not None])
    assert {(r.part, r.filter_order, r.step): {c: r[c] for c in COUNTS} for r in got} == want and len(got) == len(want)
    for r in got:
        same = [w["removed"] for (part, order, step), w in want.items() if part == r.part and order[step - 1] == r.filter]
        assert r.shapley == sum(same) and r.filter == r.filter_order[r.step - 1]


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
