"""Nearest vectors by products of quantised blocks.

A block's components are rounded to whole numbers from -127 to 127. Products of
such blocks are cheap and give distances between the rounded vectors; by the
triangle inequality the true distance differs by the two rounding errors at most.
Pairs that can't be among a query's nearest are dropped on these bounds, the
others are measured in double precision and merged into the query's heap.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import best_matches, finite_vectors

#: Vectors in a tile; a query's heap narrows the search from one tile to the next.
TILE = 512


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rounded components as int8, the step of each vector and the length of its rounding error."""
    step = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny * 1e9) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    return codes, step, np.sqrt(((vectors - codes * step[:, None]) ** 2).sum(axis=1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 matrices: 1024 terms of at most 127 * 127 stay whole in single precision."""
    parts = range(0, a.shape[1], 1024)
    return sum((a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T).astype(float) for i in parts)


def search_tiles(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, vector places and distances of each query's k nearest."""
    q, q_step, q_error = quantise(queries)
    q_square = _products_diagonal(q) * q_step**2
    heaps: list[list[tuple[float, int, int]]] = [[] for _ in query_ids]
    limit = np.full(len(query_ids), np.inf)
    for at in range(0, len(ids), TILE):
        x, x_step, x_error = quantise(vectors[at : at + TILE])
        square = q_square[:, None] + _products_diagonal(x) * x_step**2
        rounded = np.sqrt(np.maximum(square - 2 * _products(q, x) * q_step[:, None] * x_step, 0))
        error = (q_error[:, None] + x_error) * (1 + 1e-9) + 1e-7 * np.sqrt(square)
        own = query_ids[:, None] == ids[at : at + TILE]
        highest = np.where(own, np.inf, rounded + error)
        if highest.shape[1] >= k:
            limit = np.minimum(limit, np.partition(highest, k - 1, axis=1)[:, k - 1])
        rows, places = np.nonzero((rounded - error <= limit[:, None]) & ~own)
        places += at
        distances = np.sqrt(((queries[rows] - vectors[places]) ** 2).sum(axis=1))
        near = distances <= limit[rows]
        rows, places, distances = rows[near], places[near], distances[near]
        starts = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        for row in np.unique(rows):
            cut = slice(starts[row], starts[row + 1])
            new = zip(distances[cut].tolist(), ids[places[cut]].tolist(), places[cut].tolist())
            heaps[row] = heapq.nsmallest(k, [*heaps[row], *new])
            if len(heaps[row]) == k:
                limit[row] = min(limit[row], heaps[row][-1][0])
    found = [(row, place, distance) for row, heap in enumerate(heaps) for distance, _, place in heap]
    rows, places, distances = (np.array(c) for c in zip(*found)) if found else (np.empty(0, int),) * 3
    return rows, places, distances.astype(float)


def _products_diagonal(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.int64) ** 2).sum(axis=1)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """Each query's k nearest by Euclidean distance: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding. ``queries`` chooses the rows that ask;
    all others answer, and ties go to the smaller vec_id. The bounds never drop a
    true neighbour, so the result is exact. Vectors that are null, empty, all
    zero or hold a null or non-finite component take no part. Repeated rows count
    once; different vectors that share a vec_id each get k results. Other columns are ignored.
    """
    usable = finite_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    return best_matches(usable, queries, lambda *sides: search_tiles(*sides, k), k, False, "double")
