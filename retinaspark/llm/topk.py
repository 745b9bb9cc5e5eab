"""Exact search for the highest inner products by reading sorted lists.

Every component has two lists of vectors, by falling and by rising value; a
query reads the one that its own sign prefers, so that contributions only fall
further down. Vectors not yet met in a list contribute at most the value the
reading has reached and at least the list's last. That bounds each score from both
sides, and the reading ends when few vectors could still be among the best; only
their scores are resolved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import best_matches, finite_vectors

#: Candidates per wanted result at which reading on costs more than resolving them.
FEW = 8


def read_lists(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, vector places and exact scores, with each query's k best (and its ties) among them."""
    weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
    lists = np.hstack([vectors, -vectors])
    in_order = -np.sort(-lists, axis=0)
    own = query_ids[:, None] == ids
    # far above what rounding can add to a sum of products
    slack = (weights @ np.abs(lists).max(axis=0) * 2.0**-40)[:, None]
    depth, k = max(1, len(ids) // 8), min(k, len(ids))
    while True:
        reached = in_order[min(depth, len(ids)) - 1]
        upper = weights @ np.maximum(lists, reached).T
        lower = weights @ np.where(lists >= reached, lists, in_order[-1]).T
        upper[own] = lower[own] = -np.inf
        kth = np.partition(lower, -k, axis=1)[:, -k, None]
        open_still = (upper >= kth - slack) & ~own
        if depth >= len(ids) or open_still.sum(axis=1).max() <= FEW * k:
            break
        depth *= 2
    rows, places = np.nonzero(open_still)
    scores = np.einsum("ij,ij->i", queries[rows].astype(np.int64), vectors[places].astype(np.int64))
    order = np.lexsort((ids[places], -scores, rows))
    rows, places, scores = rows[order], places[order], scores[order]
    best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[best], places[best], scores[best]


def highest_products(vectors: DataFrame, queries: Column, k: int, scale: int) -> DataFrame:
    """Each query's k highest integer inner products: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; a component x counts as floor(scale * x).
    ``queries`` chooses the rows that ask; all others answer, and ties go to the
    smaller vec_id. Vectors that are null, empty or hold a null or non-finite
    component take no part. Repeated rows count once; different vectors that share
    a vec_id each get k results. Scores must fit 64 bits. Other columns are ignored.
    """
    whole = finite_vectors(vectors, lambda x: F.floor(x * scale).cast("double"))
    return best_matches(whole, queries, lambda *sides: read_lists(*sides, k), k, True, "long")
