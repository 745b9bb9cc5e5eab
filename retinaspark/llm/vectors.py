"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

#: Vectors in a block, on average.
BLOCK_ROWS = 2048

#: (query ids, queries, vector ids, vectors) -> (query places, vector places, scores)
Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(vectors: DataFrame, component: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """vec_id and embedding as doubles; vectors null or with a null or non-finite component are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return usable.select(F.col("vec_id").cast("long"), F.transform(x, component).alias("embedding"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy()[order], flat.reshape(len(order), -1)[order], table["content"].to_numpy()[order]


def best_matches(vectors: DataFrame, queries: Column, compare: Compare, k: int, highest: bool, score: str) -> DataFrame:
    """For each vector where ``queries`` holds, the k best others: query_id, rank, vec_id, score.

    Both sides are dealt into blocks by a hash of their id, and every pair of
    blocks is one group, in which ``compare`` returns at least each query's own
    k best. Only vectors of equal length are compared. Rows with the query's own
    vec_id are no candidates for it; ties go to the smaller vec_id. Repeated rows
    count once, as queries and as candidates. Different vectors that share a
    vec_id each ask, with k results of their own, and each answer.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.distinct().withColumn("width", F.size("embedding")).where("width > 0")
    vectors = vectors.withColumn("content", F.xxhash64("embedding"))
    asked = vectors.where(queries)
    sizes = vectors.agg(F.count("*"), F.count(F.when(queries, 1))).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in sizes)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["width", "block", "query_block"]
    vectors = vectors.withColumn("block", place(blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", place(query_blocks)).withColumn("block", every(blocks))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = {"query_id": np.empty(0, np.int64), "content": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)}
        if left.num_rows and right.num_rows:
            query_ids, q, content = _matrix(left)
            ids, x, _ = _matrix(right)
            rows, places, scores = compare(query_ids, q, ids, x)
            columns = {"query_id": query_ids[rows], "content": content[rows], "vec_id": ids[places], "score": scores}
        return pa.table(columns).cast(pa.schema([("query_id", pa.int64()), ("content", pa.int64()), ("vec_id", pa.int64()),
                                                 ("score", pa.int64() if score == "long" else pa.float64())]))

    found = asked.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(
        meet, f"query_id long, content long, vec_id long, score {score}")
    best = Window.partitionBy("query_id", "content").orderBy(F.desc("score") if highest else "score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
