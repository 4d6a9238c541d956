"""Phrases whose words stand together rather than apart, by best-first growth from word pairs.

A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r`` times, and scores
``2000000 * a / (l + r)``, rounded down, at its lowest cut. What starts with a phrase ``p`` occurs
no more often than ``p``, and its rest no less often than itself, so nothing that grows from ``p``
scores above ``2000000 * f(p) / (f(first word) + f(p))``. Growth starts where that bound is highest
and stops in a language once enough phrases above all remaining bounds are found.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written
from .textbytes import WORD_BASE, mixed, word_hashes

#: Lower-cases A to Z, and turns tabs into spaces and everything that ends a piece into line feeds.
PLAIN = bytes.maketrans((string.ascii_uppercase + "\t.,;:!?\x0b\x0c\r").encode(), (string.ascii_lowercase + " " + "\n" * 9).encode())
CHUNK, ROWS = 1 << 20, 1024
#: Parents of growing phrases that are sent to every task; more are joined with counted phrases.
MOST_SENT = 1_000_000
#: Bits of the largest filter of frequent pairs (32 MB). What it lets through by mistake is counted and found rare.
MOST_BITS = 1 << 28


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language in :data:`PLAIN` letters, as many together as fit a chunk. A longer text is
    cut between two of its pieces."""
    for batch in (part.slice(n, ROWS) for part in batches for n in range(0, part.num_rows, ROWS)):
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.large_binary())
            part = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(texts)]):
                data = b"\n".join(texts[start:stop].to_pylist()).translate(PLAIN) + b"\n"
                done = 0
                while done < len(data):
                    end = data.rfind(b"\n", done, done + 2 * CHUNK) + 1 or data.find(b"\n", done + 2 * CHUNK) + 1
                    yield lang.as_py(), data[done:end]
                    done = end


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Words of one language: each word's place in a list of distinct words, that list, and its piece."""
    for lang, data in cut_texts(batches):
        letters = np.frombuffer(data, dtype=np.uint8)
        gap = (letters == 32) | (letters == 10)
        edge = np.flatnonzero(np.diff(np.concatenate(([True], gap)).view(np.int8)))
        begin, stop = edge[::2], edge[1::2]
        if len(begin):
            piece = np.cumsum(letters == 10, dtype=np.int32)[begin]
            offsets = np.concatenate(([0], np.cumsum(stop - begin)))
            words = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(letters[~gap])])
            words = words.dictionary_encode()
            yield lang, words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string()), piece


def count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by chunk: all words as the empty phrase (size 0), each word (1) and each pair (2)."""
    for lang, at, words, piece in chunks(batches):
        near = piece[1:] == piece[:-1]
        pairs, n = np.unique((at[:-1] * len(words) + at[1:])[near], return_counts=True)
        joined = pc.binary_join_element_wise(words.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words))), " ")
        phrases = pa.concat_arrays([pa.array([""]), words, joined])
        sizes = np.repeat(np.array([0, 1, 2], dtype=np.int32), [1, len(words), len(pairs)])
        counts = np.concatenate(([len(at)], np.bincount(at, minlength=len(words)), n)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sizes), pa.string()), phrases, pa.array(sizes), pa.array(counts)], ["lang", "phrase", "size", "n"])


def pair_hashes(lang: str, words: pa.Array, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of words, given by their places in a list."""
    hashes, _ = word_hashes([" ".join(words.to_pylist()).encode()])
    return mixed((hashes[first] * np.uint64(WORD_BASE) + hashes[second]) ^ np.uint64(zlib.crc32(lang.encode())))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair's hash, in 64-bit words; the more pairs, the more bits, up to a limit."""
    bits = min(1 << max(20, (16 * pairs.count()).bit_length()), MOST_BITS)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                both = pc.split_pattern(batch.column("phrase").filter(pc.equal(batch.column("lang"), lang)), " ").flatten()
                at = np.arange(len(both))
                bit = pair_hashes(lang.as_py(), both, at[::2], at[1::2]) % np.uint64(bits)
                masks = (np.uint64(1) << (bit % np.uint64(64))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((bit // np.uint64(64)).astype(np.int64)), pa.array(masks)], ["slot", "mask"])

    found = pairs.select("lang", "phrase").mapInArrow(marks, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(bits // 64, dtype=np.uint64)
    out[found["slot"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return out


def frequent_runs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``lang, words``: the stretches of three words or more in which all neighbours are a frequent
    pair. All frequent phrases of three words or more lie within them."""
    known = texts.sparkSession.sparkContext.broadcast(pair_filter(pairs))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, at, words, piece in chunks(batches):
            bit = pair_hashes(lang, words, at[:-1], at[1:]) % np.uint64(len(known.value) * 64)
            tied = (known.value[bit // np.uint64(64)] >> (bit % np.uint64(64)) & np.uint64(1)).astype(bool) & (piece[1:] == piece[:-1])
            edge = np.flatnonzero(np.diff(np.concatenate(([False], tied, [False])).view(np.int8)))
            first, last = edge[::2], edge[1::2]
            long = last - first >= 2
            first, sizes = first[long], (last - first)[long] + 1
            ends = np.cumsum(sizes)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), words.take(pa.array(at[place])))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sizes), pa.string()), lists], ["lang", "words"])

    return texts.mapInArrow(runs, "lang string, words array<string>")


def joined_words(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def grown(runs: DataFrame, size: int, by: str, parents: DataFrame, least: int) -> DataFrame:
    """Phrases of ``size`` words whose ``by`` (``phrase`` itself, its ``prefix`` or its ``suffix``, a word
    shorter) is among ``parents``, if they occur ``least`` times: ``lang, phrase, size, n, prefix, suffix``."""
    parents = written(parents.select("lang", F.col("phrase").alias(by)), "parents")
    few = parents.count() <= MOST_SENT
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - (size - 1)))
    rows = runs.where(F.size("words") >= size).select("lang", "words", starts.alias("at"))
    rows = rows.select("lang", joined_words(F.col("words"), F.col("at"), F.lit(size)).alias("phrase"))
    cut = {"phrase": size, "prefix": size - 1, "suffix": 1 - size}
    ends = {name: F.substring_index("phrase", " ", n) for name, n in cut.items()}
    if few:
        rows = rows.withColumn(by, ends[by]).join(F.broadcast(parents), ["lang", by], "left_semi")
    counts = rows.groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    if not few:
        # counted first, a parent before very many words is no hot key
        counts = counts.withColumn(by, ends[by]).join(parents, ["lang", by], "left_semi")
    return counts.select("lang", "phrase", F.lit(size).alias("size"), "n", ends["prefix"].alias("prefix"), ends["suffix"].alias("suffix"))


def ratio(a: Column, total: Column) -> Column:
    """``2000000 * a / total``, rounded down; exact where the product passes 64 bits."""
    exact = [F.col(name).cast("decimal(20,0)") if isinstance(name, str) else name.cast("decimal(20,0)") for name in (a, total)]
    return F.call_function("div", exact[0] * F.lit(2_000_000).cast("decimal(7,0)"), exact[1])


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` of the lowest cut, and ``bound``, which nothing that grows from
    the phrase passes. ``known`` holds the counts of all parts."""
    words, k = F.split("phrase", " "), F.col("k")
    part = lambda name: known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = phrases.select("lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", joined_words(words, F.lit(1), k).alias("l_part"), joined_words(words, k + 1, F.col("size") - k).alias("r_part"))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    lowest = F.min(F.struct(ratio(F.col("n"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("lowest")
    # the first word alone is the most frequent of all first parts
    found = cuts.groupBy("lang", "phrase", "size", "n").agg(lowest, F.max("l").alias("first"))
    return found.select("lang", "phrase", "size", "n", "lowest.score", "lowest.l", "lowest.r", ratio(F.col("n"), F.col("first") + F.col("n")).alias("bound"))


def score_at_rank(phrases: DataFrame, rank: int) -> DataFrame:
    """``lang, floor``: the ``rank``-th highest score of each language, or 0 if it has fewer. Scores are
    whole numbers up to a million, so a language has no more counts to add up."""
    counts = phrases.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = counts.select("lang", "score", upto.alias("upto")).groupBy("lang").agg(F.max(F.when(F.col("upto") >= rank, F.col("score"))).alias("floor"))
    return reached.na.fill(0, ["floor"])


def best_of_each(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``: first within parts of a
    language, so that no task sorts a whole one."""
    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    some = some.where(F.col("rank") <= most).drop("part")
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def mine_collocations(docs: DataFrame, most: int = 2000, least: int = 30, longest: int = 4, share: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language of ``docs``.

    Words are lower-cased (A to Z) and end at spaces and tabs; phrases do not cross ``.,;:!?`` or
    line ends. A phrase needs ``least`` occurrences, overlapping ones included, and gives way to a
    longer one around it that occurs at least ``share`` percent as often. (If any longer phrase does,
    then also one that is a word longer.) Returns ``lang, rank, phrase, a, l, r, n, score``, where
    ``n`` counts the language's words. Equal scores are ordered by count, then by phrase.

    Null texts count as empty, rows with a null ``lang`` as language ``und``, repeated rows as often
    as they stand; other columns are not read, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    counts = texts.mapInArrow(count_words_and_pairs, "lang string, phrase string, size int, n long")
    counts = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    known = written(counts.where((F.col("n") >= least) | (F.col("size") == 0)), "frequent-phrases")
    totals = known.where("size = 0").select("lang", F.col("n").alias("total"))
    known = known.where("size > 0")
    nodes = {2: written(scored(known.where("size = 2"), known), "scored-pairs")}
    runs = written(frequent_runs(texts, known.where("size = 2")), "frequent-runs")
    for size in range(3, longest + 1):
        nodes[size] = nodes[2].limit(0)

    open_langs, survivors, rank = None, None, 2 * most
    ceiling = totals.select("lang", F.lit(1 << 40).alias("ceiling"))
    while open_langs is None or open_langs:
        if open_langs:
            ceiling = ceiling.where(F.col("lang").isin(open_langs))
        # scores and bounds from the floor up to the last round's floor are settled in this round
        band = written(score_at_rank(nodes[2], rank).join(ceiling, "lang"), "score-bands")

        def within(df: DataFrame, value: str) -> DataFrame:
            return df.join(F.broadcast(band), "lang").where((F.col(value) >= F.col("floor")) & (F.col(value) < F.col("ceiling"))).drop("floor", "ceiling")

        for size in range(3, longest + 1):
            new = written(grown(runs, size, "prefix", within(nodes[size - 1], "bound"), least), "grown-phrases")
            if size > 3:
                parts = new.select("lang", F.col("suffix").alias("phrase")).distinct().join(known, ["lang", "phrase"], "left_anti")
                known = known.unionByName(grown(runs, size - 1, "phrase", parts, least).select(known.columns))
            if size < longest:
                known = written(known.unionByName(new.select(known.columns)).distinct(), "known-phrases")
            nodes[size] = nodes[size].unionByName(written(scored(new, known), "scored-phrases"))

        settled = []
        for size in range(2, longest + 1):
            found = within(nodes[size], "score")
            if size < longest:
                after = nodes[size + 1].select("lang", F.substring_index("phrase", " ", size).alias("phrase"), F.col("n").alias("around"))
                before = grown(runs, size + 1, "suffix", found, least).select("lang", F.col("suffix").alias("phrase"), F.col("n").alias("around"))
                around = after.unionByName(before).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
                found = found.join(around, ["lang", "phrase"], "left")
                found = found.where(F.col("around").isNull() | (F.col("around") * 100.0 < F.col("n") * float(share))).drop("around")
            settled.append(found)
        new = settled[0]
        for found in settled[1:]:
            new = new.unionByName(found)
        new = written(new, "settled-phrases")
        survivors = new if survivors is None else survivors.unionByName(new)
        enough = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        left = band.join(enough, "lang", "left").where((F.col("floor") > 0) & (F.coalesce("found", F.lit(0)) < most))
        open_langs = [r["lang"] for r in left.collect()]
        ceiling = band.select("lang", F.col("floor").alias("ceiling"))
        rank *= 4

    best = best_of_each(survivors, most).join(F.broadcast(totals), "lang")
    return best.select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
