"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), where ``component`` is the least
    node that can be reached. Edges with a null end and loops are left out.

    Alternates two steps until nothing changes: each node ties its larger neighbours, then its
    smaller ones, to the least node it knows. Both keep the components and soon leave stars.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real")).where("real and a is not null and b is not null").select("a", "b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least-neighbours")
        edges = written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = written(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        tied = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(tied.union(least).distinct(), "edges")
