"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted of each source: ``source_key, source_size, target``.

    Sources in order of their names, null last, take the weights in turn and divide ``share`` times
    all words by them. None gets more than ``most`` times its own words; what it leaves goes to the
    others by weight. Works on one row per source.
    """
    totals = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    whole = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "source_key")
    upto, after = by_ratio.rowsBetween(Window.unboundedPreceding, 0), by_ratio.rowsBetween(1, Window.unboundedFollowing)
    full = F.sum("limit").over(upto) + F.col("ratio") * F.coalesce(F.sum("weight").over(after), F.lit(0.0))
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("is_full", full <= F.col("budget"))
        .withColumn("rest", F.col("budget") - F.sum(F.when(F.col("is_full"), F.col("limit")).otherwise(0.0)).over(whole))
        .withColumn("open_weight", F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(whole))
        .withColumn("target", F.when(F.col("is_full"), F.col("limit")).otherwise(F.col("rest") * F.col("weight") / F.col("open_weight")))
        .select("source_key", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, and when.

    Each source queues its documents in shuffled order, again and again, ``most`` times at most. A
    document's virtual finish time is the words its source has sent by then, divided by the
    source's target; at time one every source has sent its target, and together the whole budget,
    so the mix ends there. A document that lies across the end is in if half of it is.

    Returns ``doc_id, source, size, source_size, target, taken, finish``: ``taken`` is the number of
    words the mix takes of the document, repeats counted, and ``finish`` its first finish time.
    A null text has size 0, and a null source is a source of its own. Each row counts by itself,
    also if its ``doc_id`` is null or repeated. Reruns agree.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    sizes = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")))
        .withColumn("shuffled", shuffled),
        "document-sizes",
    )
    # runs of the shuffled order, which are summed apart and then put one after another
    runs = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), sizes.count() // 100_000 + 1)
    run = F.floor((F.shiftrightunsigned("shuffled", 32).cast("double") / F.lit(float(1 << 32))) * runs).cast("int")
    sizes = sizes.withColumn("run", run)
    ahead = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.groupBy("source_key", "run")
        .agg(F.sum("size").alias("run_size"))
        .withColumn("before", F.coalesce(F.sum("run_size").over(ahead), F.lit(0)))
        .join(source_targets(sizes, weights, share, most), "source_key")
        .select("source_key", "run", "before", "source_size", "target")
    )
    inside = Window.partitionBy("source_key", "run").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = sizes.withColumn("sent", F.sum("size").over(inside)).join(starts, ["source_key", "run"])
    half_sent = F.col("before") + F.col("sent") - F.col("size") / 2
    times = sum(((half_sent + F.col("source_size") * turn) <= F.col("target")).cast("long") for turn in range(most))
    return sent.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * times).alias("taken"),
        F.when(F.col("target") > 0, (F.col("before") + F.col("sent")) / F.col("target")).otherwise(F.lit(0.0)).alias("finish"),
    )
