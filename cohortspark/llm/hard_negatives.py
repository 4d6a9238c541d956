"""Hard negatives for training embeddings: rows of other labels that score a little below a positive.

Every vector stores its angles to a few reference directions. By the triangle inequality, the angle
between two vectors lies between the difference and the sum of their angles to any direction. Times
both lengths, that bounds their score, and only groups of vectors whose bounds meet what an anchor
still looks for are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written
from .vectors import best, usable

#: Rows of vectors and of anchors that meet in one task, and neighbouring vectors that share bounds.
SHARD, BLOCK, GROUP = 1 << 15, 1 << 14, 128
#: Added to angles and, as a share, to scores, so that rounding never hides a vector.
SLACK = 1e-6


def reference_directions(vectors: DataFrame, count: int, sample: int) -> dict[int, np.ndarray]:
    """For each dimension up to ``count`` unit vectors, chosen among ``sample`` rows so that each is far
    from those before it. Any directions give right results; good ones leave less to score."""
    chosen = {}
    drawn = vectors.where("length > 0").orderBy(F.xxhash64("vec_id")).limit(sample).select("values", "dim").toPandas()
    for dim, rows in drawn.groupby("dim"):
        x = np.stack(list(rows["values"])).astype(float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        picked, near = [0], x @ x[0]
        while len(picked) < min(count, len(x)) and near.min() < 0.999:
            picked.append(int(near.argmin()))
            near = np.maximum(near, x @ x[picked[-1]])
        chosen[int(dim)] = x[picked]
    return chosen


def with_angles(vectors: DataFrame, count: int, sample: int) -> DataFrame:
    """Add ``angles`` to the reference directions of a row's dimension, and the ``nearest`` of them."""
    directions = reference_directions(vectors, count, sample)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for dim, part in rows.groupby("dim"):
                x = np.stack(list(part["values"])).astype(float)
                to = directions.get(int(dim), np.zeros((1, int(dim))))
                angles = np.arccos(np.clip(x @ to.T / np.maximum(part["length"].to_numpy()[:, None], 1e-300), -1, 1))
                yield part.assign(angles=list(angles), nearest=angles.argmin(axis=1))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInPandas(measure, f"{fields}, angles array<double>, nearest int")


class Groups:
    """A shard's vectors, neighbours side by side, with the bounds that each group of them shares."""

    def __init__(self, rows: pd.DataFrame) -> None:
        angles = np.stack(list(rows["angles"]))
        order = np.lexsort((angles[np.arange(len(rows)), rows["nearest"]], rows["nearest"]))
        rows, angles = rows.iloc[order], angles[order]
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.values = np.stack(list(rows["values"]))
        starts = np.arange(0, len(rows), GROUP)
        self.slices = [slice(a, a + GROUP) for a in starts]
        self.low, self.high = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        length = rows["length"].to_numpy()
        self.shortest, self.longest = np.minimum.reduceat(length, starts), np.maximum.reduceat(length, starts)

    def bounds(self, group: int, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that any vector of a group can have with each anchor."""
        least = np.maximum(0, np.maximum(self.low[group] - angles, angles - self.high[group]).max(axis=1) - SLACK)
        most = np.minimum(self.high[group] + angles, 2 * np.pi - self.low[group] - angles).min(axis=1) + SLACK
        out = []
        for cosine, pick in ((np.cos(np.minimum(most, np.pi)), np.minimum), (np.cos(np.minimum(least, np.pi)), np.maximum)):
            out.append(lengths * pick(cosine * self.shortest[group], cosine * self.longest[group]))
        room = SLACK * lengths * self.longest[group] + 1
        return out[0] - room, out[1] + room


def scores(anchors: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Integer inner products. Floating-point products of whole numbers are exact while the sums stay
    below 2^53; larger ones are computed in whole numbers of any size, and end at the limits of 64 bits."""
    a, v = anchors.astype(float), values.astype(float)
    if np.abs(a).max(initial=0) * np.abs(v).max(initial=0) * anchors.shape[1] < 1 << 53:
        return (a @ v.T).astype(np.int64)
    return np.clip(anchors.astype(object) @ values.astype(object).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def meet(vectors: DataFrame, anchors: DataFrame, search: Callable, result: str) -> DataFrame:
    """Run ``search(groups, anchors)`` on every shard of vectors with every block of anchors."""
    shards, blocks = (df.count() // size + 1 for df, size in ((vectors, SHARD), (anchors, BLOCK)))
    shards = max(shards, min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), vectors.count() // 1024 + 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dim", "shard", "block"]
    left = vectors.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    right = anchors.withColumn("block", own(blocks)).withColumn("shard", every(shards))
    names = [part.split()[0] for part in result.split(", ")]

    def run(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame([], columns=names)
        return pd.DataFrame(dict(zip(names, search(Groups(found), asked))))

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, result)


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` first of ``found`` for each of ``keys``, best score first, ties to the smaller id: ``at``, ``score``, ``vec_id``."""
    pairs = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    some = found.groupBy(*keys).agg(F.slice(pairs, 1, k).alias("first"))
    return some.select(*keys, F.posexplode("first").alias("at", "x")).select(*keys, "at", (-F.col("x.minus")).alias("score"), F.col("x.vec_id").alias("vec_id"))


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256, directions: int = 16, sample: int = 4096
) -> DataFrame:
    """For each anchor and each of its best ``positives`` (other rows of its label), the best ``negatives``
    of other labels whose score is from ``low`` to ``high`` percent of the positive's.

    ``anchors`` holds the ``vec_id`` of rows of ``vectors`` (``vec_id, embedding, label``). Components
    count as ``floor(scale * x)``, the score is their inner product, and ties go to the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows take no part if their id, label or vector is null or their vector is empty or holds null or
    non-finite components; vectors of different length never meet. Of rows that share a ``vec_id`` the
    greatest by label, then vector, counts. Other columns are not read, and empty tables give no rows.
    Components and scores beyond 64 bits count as the largest or smallest number of 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct(F.col("label").cast("long").alias("label"), whole.alias("values"))).alias("x"))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = rows.select("vec_id", "x.label", "x.values").select("*", F.size("values").alias("dim"), length.alias("length"))
    rows = written(with_angles(rows, directions, sample), "vectors-with-angles")
    asked = written(rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi"), "anchors")

    def find_positives(groups: Groups, asked: pd.DataFrame) -> tuple:
        values, angles = np.stack(list(asked["values"])), np.stack(list(asked["angles"]))
        ids, labels, lengths = (asked[c].to_numpy() for c in ("vec_id", "label", "length"))
        found = (np.empty(0, np.int64),) * 3
        least = np.full(len(ids), -np.inf)
        for group, rows in enumerate(groups.slices):
            at = np.flatnonzero((groups.bounds(group, angles, lengths)[1] >= least) & np.isin(labels, groups.labels[rows]))
            if len(at):
                s = scores(values[at], groups.values[rows])
                a, v = np.nonzero((labels[at][:, None] == groups.labels[rows]) & (ids[at][:, None] != groups.ids[rows]) & (s >= least[at][:, None]))
                found = best(*(np.concatenate(x) for x in zip(found, (at[a], groups.ids[rows][v], s[a, v]))), positives)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == positives)
                least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
        return ids[found[0]], found[1], found[2]

    near = written(ranked(meet(rows, asked, find_positives, "anchor_id long, vec_id long, score long"), ["anchor_id"], positives), "positives")

    def find_negatives(groups: Groups, asked: pd.DataFrame) -> tuple:
        values, angles = np.stack(list(asked["values"])), np.stack(list(asked["angles"]))
        ids, labels, lengths = (asked[c].to_numpy() for c in ("vec_id", "label", "length"))
        # one window for each anchor and positive; scores are whole numbers, so its ends are too
        anchor = np.repeat(np.arange(len(ids)), [len(w) for w in asked["windows"]])
        at, first, last = np.array([(w["at"], w["first"], w["last"]) for windows in asked["windows"] for w in windows], dtype=np.int64).T
        found = (np.empty(0, np.int64),) * 3
        least = first.copy()
        for group, rows in enumerate(groups.slices):
            lowest, highest = groups.bounds(group, angles, lengths)
            open_ = np.flatnonzero((highest[anchor] >= least) & (lowest[anchor] <= last))
            if len(open_):
                met, place = np.unique(anchor[open_], return_inverse=True)
                s = scores(values[met], groups.values[rows])
                s = np.where(labels[met][:, None] == groups.labels[rows], np.iinfo(np.int64).min, s)[place]
                w, v = np.nonzero((s >= least[open_][:, None]) & (s <= last[open_][:, None]))
                found = best(*(np.concatenate(x) for x in zip(found, (open_[w], groups.ids[rows][v], s[w, v]))), negatives)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(first)) == negatives)
                least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
        return ids[anchor[found[0]]], at[found[0]], found[1], found[2]

    # low * positive <= 100 * negative <= high * positive, in whole numbers; div rounds towards zero
    score = F.col("score").cast("decimal(20,0)")
    ends = [F.ceil(score * low / 100).cast("long").alias("first"), F.floor(score * high / 100).cast("long").alias("last")]
    windows = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("at").cast("long").alias("at"), *ends)).alias("windows"))
    asked = asked.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = ranked(meet(rows, asked, find_negatives, "anchor_id long, positive long, vec_id long, score long"), ["anchor_id", "positive"], negatives)
    found = found.select("anchor_id", "positive", (F.col("at") + 1).alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("at").cast("long").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor_id", "positive"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
