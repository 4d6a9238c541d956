"""Global order without a single-task window.

A window with no partition key (or keyed only by a binary label) runs in one task.
Instead, rows get a deterministic *bucket* whose order agrees with the wanted order:
running sums are taken inside each bucket (one window task per bucket), bucket totals
are turned into offsets over the small bucket table, and offsets are joined back.
The result equals the plain global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def hash_key(seed: int | str, key: Column) -> Column:
    """Deterministic pseudo-random order key: md5 of ``seed:key`` as hex text."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_bucket(hex_key: Column) -> Column:
    """Bucket 0..255 from the first byte of a hex hash; order-compatible with the hash text."""
    return F.conv(F.substring(hex_key, 1, 2), 16, 10).cast("int")


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    sums: dict[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums ``sums`` in global ``order`` (within ``partition_by``).

    ``bucket`` must be a pure function of the row whose ascending order agrees with
    ``order``. The bucket table (partitions x buckets rows) is small by construction,
    so its offsets are computed in one step and broadcast back.
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket).withColumns({f"_v_{k}": v for k, v in sums.items()})
    w = (
        Window.partitionBy(*parts, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b.withColumns({f"_loc_{k}": F.sum(f"_v_{k}").over(w) for k in sums})
    totals = b.groupBy(*parts, "_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_tot_{k}") for k in sums])
    wo = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_bucket", *[F.coalesce(F.sum(f"_tot_{k}").over(wo), F.lit(0)).alias(f"_off_{k}") for k in sums]
    )
    out = local.join(F.broadcast(offsets), [*parts, "_bucket"], "inner")
    out = out.withColumns({k: F.col(f"_loc_{k}") + F.col(f"_off_{k}") for k in sums})
    drop = ["_bucket"] + [f"_{p}_{k}" for k in sums for p in ("v", "loc", "off")]
    return out.drop(*drop)


def quantile_bucket(df: DataFrame, value: str, n: int = 64, descending: bool = False) -> Column:
    """Bucket index from approximate quantile cut points of ``value`` (cut points are
    collected: at most ``n`` numbers). Ascending bucket order follows ascending values,
    or descending values when ``descending``."""
    probs = [i / n for i in range(1, n)]
    cuts = df.select(F.percentile_approx(F.col(value), probs, 10000).alias("q")).first()["q"] or []
    cuts = sorted(set(float(c) for c in cuts if c is not None))
    v = F.col(value)
    if not cuts:
        return F.lit(0)
    idx = sum((v > F.lit(c)).cast("int") for c in cuts)
    return (F.lit(len(cuts)) - idx) if descending else idx
