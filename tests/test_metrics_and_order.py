import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cohortspark.operators.ordered import quantile_bucket, running_totals


def brute_auc(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def brute_ap(pairs):
    P = sum(1 for y, _ in pairs if y == 1)
    total, tp_prev = 0.0, 0
    for t in sorted({p for _, p in pairs}, reverse=True):
        tp = sum(1 for y, p in pairs if p >= t and y == 1)
        fp = sum(1 for y, p in pairs if p >= t and y == 0)
        total += (tp - tp_prev) / P * tp / (tp + fp)
        tp_prev = tp
    return total


def test_bucketed_running_sums_equal_plain_window(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b"]), i, rng.random()) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(7)
    got = running_totals(
        df, order=[F.col("v").desc(), F.col("k")], bucket=quantile_bucket(df, "v", 16, descending=True),
        sums={"cum": F.lit(1)}, partition_by=["g"],
    )
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k")).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum(F.lit(1)).over(w))
    assert sorted(got.select("k", "cum").collect()) == sorted(want.select("k", "cum").collect())
