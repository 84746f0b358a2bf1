"""Nearest neighbours by inner product as a join of matrix blocks, with int8 tiles before exact arithmetic."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.session import materialize

#: Rows of a block of queries and of candidates, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) without vectors that are null, empty, zero or hold null or non-finite parts."""
    fits = ("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0)"
            " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.where(fits).select(F.col("vec_id").cast("long").alias("vec_id"),
                                      F.col("embedding").cast("array<double>").alias("embedding"))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as whole numbers from -127 to 127 and the step that one unit stands for."""
    step = np.abs(x).max(axis=1) / 127
    return np.rint(x / step[:, None]).astype(np.int8), step


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """(query id, row id, inner product): the k largest of each query, ties to smaller ids, never a row with its own id.

    Rounding moves each part of a vector by half a step at most, which bounds the error of the int8 product.
    A row is left out only if its upper bound is below the k-th largest lower bound.
    """
    (qa, qs), (ra, rs) = _quantised(queries), _quantised(rows)
    # Single precision holds sums of int8 products exactly up to 1,000 dimensions, and is what BLAS is fast at.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    near = (qa.astype(kind) @ ra.astype(kind).T).astype(np.float64) * (qs[:, None] * rs[None, :])
    slack = (0.5 * qs[:, None] * np.abs(rows).sum(axis=1)[None, :]
             + 0.5 * rs[None, :] * (qs * np.abs(qa.astype(np.int64)).sum(axis=1))[:, None]) * (1 + 1e-9) + 1e-300
    own = query_ids[:, None] == row_ids[None, :]
    low = np.where(own, -np.inf, near - slack)
    at = min(k, len(row_ids)) - 1
    least = -np.partition(-low, at, axis=1)[:, at]
    q, r = np.nonzero((near + slack >= least[:, None]) & ~own)
    score = (queries[q] * rows[r]).sum(axis=1)
    order = np.lexsort((row_ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    top = rank < k
    return list(zip(query_ids[q[top]].tolist(), row_ids[r[top]].tolist(), score[top].tolist()))


def search(vectors: DataFrame, query_filter: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each row that fits the filter.

    Every usable row but those with the query's own id is a candidate; a query with fewer than k candidates
    gets them all. Vectors are compared with those of the same length only. Repeated rows of an id count
    once if their vectors are equal; else the largest vector (compared part by part) stands for the id.
    """
    good = materialize(usable(vectors).groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors")
    queries = good.where(query_filter)
    sizes = [max(1, -(-n // size)) for n, size in ((queries.count(), QUERY_BLOCK), (good.count(), CANDIDATE_BLOCK))]

    def tiles(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").alias("dims"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.reshape(table.num_rows, -1), table["id"].to_numpy()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = nearest_in_tile(*matrix(left), *matrix(right), k) if left.num_rows and right.num_rows else []
        q, r, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(r, pa.int64()),
                         "score": pa.array(s, pa.float64())})

    def merge(table: pa.Table) -> pa.Table:
        pairs = zip(table["score"].to_pylist(), table["vec_id"].to_pylist())
        best = heapq.nsmallest(k, ((-score, vec_id) for score, vec_id in pairs))
        return pa.table({"query_id": table["query_id"][:len(best)], "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": pa.array([b[1] for b in best], pa.int64()),
                         "score": pa.array([-b[0] for b in best], pa.float64())})

    keys = ["dims", "q", "c"]
    near = (tiles(queries, "q", sizes[0], "c", sizes[1]).groupBy(*keys)
            .cogroup(tiles(good, "c", sizes[1], "q", sizes[0]).groupBy(*keys))
            .applyInArrow(compare, "query_id long, vec_id long, score double"))
    return near.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")
