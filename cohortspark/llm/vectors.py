"""Search blocks of vectors against blocks of queries and keep each query's best."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 8192


def usable(vector: str) -> Column:
    """Vectors without null, infinite or undefined components; empty ones are no vectors."""
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, pair by pair. All are
    summed in the same order, so equal vectors have equal scores."""
    parts = [np.einsum("nd,nd->n", a[i[n : n + at_once]], b[j[n : n + at_once]]) for n in range(0, len(i), at_once)]
    return np.concatenate(parts) if parts else np.empty(0, a.dtype)


def best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    top = np.arange(len(order)) - np.searchsorted(queries, queries) < k
    return queries[top], ids[order[top]], scores[order[top]]


def search_in_blocks(vectors: DataFrame, queries: DataFrame, k: int, kind: str, search: Callable) -> DataFrame:
    """Run ``search(vectors, ids, queries, query_ids)`` on every block of vectors with every block
    of queries of the same dimension, and merge the results.

    ``search`` returns three arrays as :func:`best` does, with places of queries. Returns
    ``query_id, rank, vec_id, score`` with ``score`` of type ``kind``. Rows without an id are left out.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dim")).where("vec_id is not null")
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dim")).where("vec_id is not null")
    shards, blocks = (df.count() // BLOCK + 1 for df in (vectors, queries))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    queries = queries.withColumn("block", own(blocks)).withColumn("shard", every(shards))

    def run(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame([], columns=["query_id", "ids", "scores"])
        arrays = [np.stack(list(df.embedding)).astype(np.float64) for df in (found, asked)]
        at, ids, scores = search(arrays[0], found.vec_id.to_numpy(), arrays[1], asked.vec_id.to_numpy())
        ends = np.searchsorted(at, np.arange(len(asked) + 1))
        rows = [(q, ids[a:b], scores[a:b]) for q, a, b in zip(asked.vec_id, ends, ends[1:])]
        return pd.DataFrame(rows, columns=["query_id", "ids", "scores"])

    keys = ["dim", "shard", "block"]
    parts = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, f"query_id long, ids array<long>, scores array<{kind}>")
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("minus"), x["ids"].alias("vec_id")))
    merged = parts.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.minus")).alias("score")
    )
