"""Exact top results by integer inner product, with an impact-ordered index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .vectors import best, products, search_in_blocks, usable


#: Shares of the index's squared values that are still open when a run of segments ends.
OPEN = (0.03, 0.003, 0.0)


def segments(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The index by falling impact: runs of posting segments, each as a matrix that holds only the
    values of those sizes, with the length of what is open of each row after it."""
    size = np.abs(values)
    sizes, place = np.unique(size, return_inverse=True)
    squares = np.bincount(place.ravel()) * sizes.astype(float) ** 2
    left = np.cumsum(squares) - squares
    runs, above = [], np.inf
    for share in OPEN:
        least = sizes[np.searchsorted(left, share * squares.sum(), side="right") - 1] if share else 0
        if least < above:
            runs.append((np.where((size >= least) & (size < above), values, 0), np.linalg.norm(np.where(size < least, values, 0).astype(float), axis=1)))
            above = least
    return runs


def whole_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, pair by pair. One beyond 64 bits counts as the
    nearest 64-bit number."""
    small, most = float(1 << 62), (1 << 63) - 1
    scores = products(*(np.clip(x, -small, small).astype(np.int64) for x in (a, b)), i, j)
    reach = np.abs(a).max(axis=1, initial=0)[i] * np.abs(b).max(axis=1, initial=0)[j] * a.shape[1]
    for at in np.flatnonzero(reach >= small):
        exact = sum(int(x) * int(y) for x, y in zip(a[i[at]].tolist(), b[j[at]].tolist()))
        scores[at] = max(-most, min(most, exact))
    return scores


def search_index(values: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` rows of highest score, itself aside.

    Adds up whole segments, highest impact first. What is still open of a score is at most the
    query's length times the length of the row's open part. Once that proves that few rows can be
    among a query's best, those are scored in full and the query is done.
    """
    bound = float(np.abs(values).max()) * float(np.abs(queries).max()) * values.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64
    # sums of whole numbers are exact up to the size of the mantissa; beyond it they are off by a share of both lengths
    lengths = np.linalg.norm(values, axis=1) * (0.0 if bound < 1 << 52 else values.shape[1] * 1e-15)
    runs = [(part.astype(kind).T, (rest * 1.0001 + lengths).astype(kind)) for part, rest in segments(values)]
    done = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for first in range(0, len(queries), 512):
        at = np.arange(first, min(first + 512, len(queries)))
        sums = np.zeros((len(at), len(values)), dtype=kind)
        for part, rest in runs:
            asked = queries[at].astype(kind)
            sums += asked @ part
            reach = np.linalg.norm(asked, axis=1)[:, None] * rest[None, :] + kind(0.25)
            own = query_ids[at][:, None] == ids[None, :]
            low = np.where(own, -np.inf, sums - reach)
            least = np.partition(low, -k, axis=1)[:, -k] if len(values) > k else np.full(len(at), -np.inf)
            possible = (sums + reach >= least[:, None]) & ~own
            proven = (possible.sum(axis=1) <= 4 * k + len(values) // 50) | (part is runs[-1][0])
            q, v = np.nonzero(possible & proven[:, None])
            done.append(best(at[q], ids[v], whole_products(queries, values, at[q], v), k))
            at, sums = at[~proven], sums[~proven]
            if not len(at):
                break
    return best(*(np.concatenate(x) for x in zip(*done)), k)


def top_by_impact(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors of highest score for each query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``, and the score is the inner product of these integers.
    Results are exact, ties go to the smaller ``vec_id``. Vectors that are null, empty or hold null
    or non-finite components take no part; a query meets the vectors of its own dimension, except
    those with its ``vec_id``. Each row of a repeated ``vec_id`` counts.
    """

    def search(values: np.ndarray, ids: np.ndarray, asked: np.ndarray, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_index(np.floor(values * scale), ids, np.floor(asked * scale), query_ids, k)

    return search_in_blocks(vectors.where(usable("embedding")), queries.where(usable("embedding")), k, "long", search)
