"""Tell well-written documents from junk by rules and by the likelihood of their words.

Words and pairs of neighbouring words are hashed into buckets. Two multinomial distributions over the
buckets, of trusted documents and of the whole corpus, give each bucket a log-likelihood ratio, and a
document scores the mean over its words and pairs. All of it is SQL functions, without Python in tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written

#: Occurrences, at the corpus's rate, that each bucket of trusted text gets on top of its own, so
#: that words too rare to tell count for nothing.
PRIOR = 10.0
#: Ratios are whole numbers of thousandths, so that sums do not depend on the order of rows.
UNIT = 1000
#: The most buckets (a constant of about 20 MB in the plan). Beyond it, only more words share one.
MOST_BUCKETS = 1 << 22
#: About how many documents the distribution of trusted text is drawn from, if more are labelled. Their ids
#: are sent to every task, so that no text is shuffled.
MOST_TRUSTED = 1_000_000
SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    text = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(text != "", F.split(text, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def bucket(buckets: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def bucket_ratios(docs: DataFrame, labels: DataFrame) -> list[int]:
    """For each bucket the log of its share in trusted text over its share in all text.

    All documents count; ``labels`` (``doc_id, quality``, ids once each) mark trusted ones 1. Each word counts
    alone and with its follower. Distinct words grow about as the square root of the text (Heaps' law), and so
    does the number of buckets.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets = min(1 << round(4 * total**0.5).bit_length(), MOST_BUCKETS)
    good = labels.where("quality = 1")
    steps = max(1, -(-good.count() // MOST_TRUSTED))
    good = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == 0).select("doc_id", F.lit(True).alias("trusted"))
    words = docs.join(F.broadcast(good), "doc_id", "left").select(F.coalesce("trusted", F.lit(False)).alias("trusted"), words_of(F.col("text")).alias("words"))
    words = words.select("trusted", "words", F.posexplode_outer("words").alias("i", "word")).where("word is not null")
    both = F.array(bucket(buckets, F.col("word")), bucket(buckets, F.col("word"), F.get("words", F.col("i") + 1)))
    counts = words.select("trusted", F.explode(both).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count_if("trusted").alias("trusted"))
    found = counts.toArrow()
    raw, trusted = np.zeros(buckets), np.zeros(buckets)
    for counted, name in ((raw, "raw"), (trusted, "trusted")):
        counted[found["bucket"].to_numpy()] = found[name].to_numpy()
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    return np.rint(np.log((trusted + PRIOR) / (expected + PRIOR)) * UNIT).astype(int).tolist()


def likelihood(words: str, ratios: list[int]) -> Column:
    """Mean ratio of the column's words, alone and with their followers; 0 without words."""
    # a constant text that the optimizer turns into an array once, before any row is read
    known = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")
    at = lambda *grams: F.get(known, bucket(len(ratios), *grams))
    values = F.transform(words, lambda word, i: at(word) + at(word, F.get(words, i + 1)))
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x) / F.greatest(F.size(words), F.lit(1)) / (2 * UNIT)


def repeated_words(threes: str) -> Column:
    """How many words lie in runs of three whose hash the array ``threes`` of ``h`` and place ``i`` holds
    twice or more. Two different runs of one text share a 64-bit hash with a chance below 1 in a million
    even among a million words."""
    same = lambda x, n: (x["h"] == F.get(threes, n + 1)["h"]) | ((n > 0) & (x["h"] == F.get(threes, n - 1)["h"]))
    places = F.sort_array(F.transform(F.filter(threes, same), lambda x: x["i"]))
    # each run covers what the one before it does not
    reach = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(places, reach, lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")), lambda s: s["n"])


def scored(docs: DataFrame, ratios: list[int]) -> DataFrame:
    """All counts and the ``score`` of each row; every text is read once."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    three = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    rows = docs.select("doc_id", text.alias("text"), words_of(F.col("text")).alias("words"), lines.alias("lines"))
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        likelihood("words", ratios).alias("score"),
        F.slice(F.transform("words", three), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("threes"),
    )
    # most texts repeat nothing and need no sorting
    placed = F.sort_array(F.transform("threes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("threes", F.when(F.size(F.array_distinct("threes")) < F.size("threes"), placed))
    return rows.withColumn("n_repeat_words", F.coalesce(repeated_words("threes"), F.lit(0)).cast("long")).drop("threes")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``score`` and verdict for each row of ``docs`` (``doc_id, text``).

    ``word_chars``: characters in words; ``n_symbols``: those of ``#*$%&|<>``; ``n_dup_lines``: lines with
    a word that equal an earlier line; ``n_repeat_words``: words within three words in a row that the
    text has twice or more. ``base_failed``: fewer than 50 words, or more than half of them repeated.
    ``kept``: not failed, and a score within a fifth of the way from the mean of the documents that
    ``labels`` (``doc_id, quality``) mark 1 to the mean of those marked 0 (junk varies far more than
    good text does); without either kind all scores will do.

    Null texts count as empty, texts without words score 0, and repeated rows are judged alike. Of
    several labels for one document the least counts. Other columns are not read, and an empty table
    gives no rows.
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    docs = docs.select("doc_id", "text")
    rows = written(scored(docs, bucket_ratios(docs, labels)), "quality-counts")
    total = F.sum(F.round(F.col("score") * UNIT * UNIT).cast("long"))
    middle = {r["quality"]: r["mean"] for r in rows.join(labels, "doc_id").groupBy("quality").agg((total / F.count(F.lit(1)) / UNIT / UNIT).alias("mean")).collect()}
    least = middle[1] - (middle[1] - middle[0]) / 5 if len(middle) == 2 else float("-inf")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(*columns, failed.alias("base_failed"), (~failed & (F.col("score") >= least)).alias("kept"), "score")
