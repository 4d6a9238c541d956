"""Nearest neighbours by inner product with vantage-point trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import best, products, search_in_blocks, usable

LEAF = 512


def tree(points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[list[tuple[int, float, float]]]]:
    """Vantage points; the members of each leaf; for each leaf the vantage points above it with
    the least and largest distance from them to its members."""
    vantage, leaves, above = [], [], []
    open_nodes = [(np.arange(len(points)), [])]
    while open_nodes:
        members, path = open_nodes.pop()
        if len(members) <= LEAF:
            leaves.append(members)
            above.append(path)
            continue
        # the member farthest from the first one sees the others at the most different distances
        away = np.linalg.norm(points[members] - points[members[0]], axis=1)
        vantage.append(points[members[away.argmax()]])
        distance = np.linalg.norm(points[members] - vantage[-1], axis=1)
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            open_nodes.append((members[half], [*path, (len(vantage) - 1, distance[half[0]], distance[half[-1]])]))
    return np.array(vantage).reshape(-1, points.shape[1]), leaves, above


def search_tree(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` vectors of largest inner product, itself aside.

    One more component gives all vectors the same length, so that the largest inner product is the
    smallest distance. A leaf is skipped if its distance, by the triangle inequality, times
    ``factor`` is beyond the ``k``-th neighbour found so far. Fast products select the pairs that
    can matter, and those are scored again one by one.
    """
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    points = np.column_stack((vectors, np.sqrt(np.maximum(longest - squares, 0))))
    vantage, leaves, above = tree(points)
    asked = np.column_stack((queries, np.zeros(len(queries))))
    lengths = (queries**2).sum(axis=1)
    nearest = np.zeros((len(queries), len(leaves)))
    if len(vantage):
        squared = lengths[:, None] + (vantage**2).sum(axis=1) - 2 * asked @ vantage.T
        away = np.sqrt(np.maximum(squared, 0))
        for leaf, path in enumerate(above):
            for v, low, high in path:
                nearest[:, leaf] = np.maximum(nearest[:, leaf], np.maximum(low - away[:, v], away[:, v] - high))
    # the largest inner product that a leaf can hold, with room for rounding
    room = 1e-6 * (1 + lengths + longest)
    highest = (lengths[:, None] + longest - (nearest * factor) ** 2) / 2 + room[:, None]
    turn = np.argsort(-highest, axis=1, kind="stable")
    least = np.full(len(queries), -np.inf)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for step in range(len(leaves)):
        leaf_of = turn[:, step]
        open_queries = highest[np.arange(len(queries)), leaf_of] >= least
        if not open_queries.any():
            break
        for leaf in np.unique(leaf_of[open_queries]):
            at, members = np.flatnonzero(open_queries & (leaf_of == leaf)), leaves[leaf]
            rough = queries[at] @ vectors[members].T
            rough[query_ids[at][:, None] == ids[members][None, :]] = -np.inf
            floor = least[at]
            if step == 0 and len(members) > k:
                floor = np.partition(rough, -k, axis=1)[:, -k]
            q, v = np.nonzero((rough >= (floor - room[at])[:, None]) & (rough > -np.inf))
            q, v = at[q], members[v]
            new = best(q, ids[v], products(queries, vectors, q, v), k)
            found = tuple(np.concatenate(x) for x in zip(found, new))
        found = best(*found, k)
        ends = np.searchsorted(found[0], np.arange(len(queries)), side="right")
        full = ends - np.searchsorted(found[0], np.arange(len(queries))) == k
        least[full] = found[2][ends[full] - 1]
    return found


def nearest_by_trees(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``query_id, rank, vec_id, score``.

    Vectors are dealt into shards, each with a vantage-point tree. ``factor`` one gives exact
    results; a larger one skips more leaves and can miss neighbours. Ties go to the smaller
    ``vec_id``. Vectors that are null, empty, zero or hold null or non-finite components take no part;
    a query meets the vectors of its own dimension, except those with its ``vec_id``.
    """
    fit = usable("embedding") & F.exists("embedding", lambda x: x != 0)

    def search(points: np.ndarray, ids: np.ndarray, asked: np.ndarray, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_tree(points, ids, asked, query_ids, k, factor)

    return search_in_blocks(vectors.where(fit), queries.where(fit), k, "double", search)
