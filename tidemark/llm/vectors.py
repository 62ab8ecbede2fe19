"""Exact nearest vectors by inner product, through vector-approximation files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_BITS = 8
"""Bits that an approximation keeps of each component."""

QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 1024, 8192
VISIT = 64
"""Exact vectors read at a time, for all queries of a block that are not certain yet."""

NO_SCORE = -(2 ** 63 - 1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one block for each query, as (query index, vector index, score).

    Each component is quantised to one of 256 cells between the block's extremes. The cells'
    corners bound every inner product from above and below. A query then reads exact vectors
    from the highest upper bound down, and stops when its kth best score is above the next
    bound; at equality it reads on, because ties go to the smaller id.
    """
    low = vectors.min(0)
    width = int(vectors.max() - low.min()) >> CELL_BITS if vectors.size else 0
    step = 1 << width.bit_length()
    cells = (vectors - low) // step
    corner = (cells * step + low).astype(np.float64)
    wide = queries.astype(np.float64)
    above = wide @ corner.T + np.maximum(wide, 0).sum(1, keepdims=True) * (step - 1)
    above += 1e-9 * (np.abs(wide) @ np.abs(corner).T) + 1  # rounding of the products
    above[query_ids[:, None] == vector_ids[None, :]] = -np.inf

    order = np.lexsort((np.broadcast_to(vector_ids, above.shape), -above))
    kth = np.full(len(queries), -np.inf)
    best_score = np.empty((len(queries), 0), np.int64)
    best_at = np.empty((len(queries), 0), np.int64)
    active = np.arange(len(queries))
    found = []
    for begin in range(0, len(vectors), VISIT):
        at = order[active, begin:begin + VISIT]
        bound = np.take_along_axis(above[active], at, 1)
        certain = bound[:, 0] < kth[active]
        found.append((active[certain], best_at[certain], best_score[certain]))
        active, at, bound = active[~certain], at[~certain], bound[~certain]
        best_at, best_score = best_at[~certain], best_score[~certain]
        if not len(active):
            break
        score = np.einsum("qd,qvd->qv", queries[active], vectors[at])
        score[bound == -np.inf] = NO_SCORE
        best_at, best_score = np.hstack([best_at, at]), np.hstack([best_score, score])
        first = np.lexsort((vector_ids[best_at], -best_score))[:, :k]
        best_at, best_score = np.take_along_axis(best_at, first, 1), np.take_along_axis(best_score, first, 1)
        if best_score.shape[1] == k:
            kth[active] = best_score[:, -1]
    found.append((active, best_at, best_score))
    at = np.concatenate([np.repeat(q, a.shape[1]) for q, a, _ in found])
    vector = np.concatenate([a.ravel() for _, a, _ in found])
    score = np.concatenate([s.ravel() for _, _, s in found])
    real = score > NO_SCORE
    return at[real], vector[real], score[real]


def scaled(vector: Column, factor: float) -> Column:
    """Each component times ``factor``, rounded down; null if one is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, whole)


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have id (long) and vector (array of long). A vector never answers the query
    of its own id; equal scores go to the smaller id. Null ids and null vectors take no part,
    and only vectors as long as the query's are compared with it; those without components score 0. Fewer than k rows are
    returned if there are no more. Repeated query ids are one query: the first vector counts.

    Queries and vectors are cut into blocks of bounded size by a hash of the id; each pair
    of blocks is searched by one task, which returns k rows for each query at most.
    """
    queries = queries.dropna().groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = vectors.dropna()
    counts = [df.count() for df in (queries, vectors)]
    query_blocks, vector_blocks = (n // size + 1 for n, size in zip(counts, (QUERIES_PER_BLOCK, VECTORS_PER_BLOCK)))

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(n)), "size": F.size("vector"),
                               other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))})

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        right = right.sort_values("id")
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        query, vector, score = best_in_block(np.stack(left["vector"]), ids, np.stack(right["vector"]), others, k)
        return pd.DataFrame({"query_id": ids[query], "vec_id": others[vector], "score": score})

    keys = ["query_block", "vector_block", "size"]
    best = (blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
            .cogroup(blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranked = best.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 most similar embeddings of every 50th one, over all embeddings in steps of 1/256."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding"), 256.0).alias("vector"))
    return nearest(table.where(F.col("id") % 50 == 0), table, 5)
