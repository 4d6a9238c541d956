"""Group documents whose word shingles overlap, with an inverted index over MinHash coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .repeats import packed_texts, part_of, texts_of
from .storage import deal, written
from .textbytes import WORD_BASE, mixed, pieces, window_hashes, word_hashes

BLOCK = 2048


def shingle_sets(texts: list[bytes], words_each: int) -> Iterator[np.ndarray]:
    """Each text's set of shingles, as sorted hashes. A text of fewer words is one shingle."""
    for a, b in pieces(texts):
        words, counts = word_hashes(texts[a:b], fold_case=True)
        hashes, start = window_hashes(words, words_each, WORD_BASE), 0
        for n in counts.tolist():
            if n >= words_each:
                yield np.unique(hashes[start : start + n - words_each + 1])
            else:
                yield window_hashes(words[start : start + n], n, WORD_BASE) if n else hashes[:0]
            start += n


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set, where sets are linked that share ``percent`` of their union or more."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    column = column[place]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, len(shared), 1024):
        first, last = np.searchsorted(column, (start, start + 1024))
        has = np.zeros((n, 1024), dtype=np.float32)
        has[owner[first:last], column[first:last] - start] = 1
        common += has @ has.T
    link = (100 + percent) * common.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(link, False)
    group, left = np.full(n, -1), link.any(axis=1)
    for i in range(n):
        if group[i] < 0:
            group[i], edge = i, np.array([i])
            while left[i] and len(edge):
                edge = np.flatnonzero(link[edge].any(axis=0) & (group < 0))
                group[edge] = i
    return group


def kept_postings(postings: pa.Table, matches: int, percent: int) -> np.ndarray:
    """Which postings of whole cells (``cell, side, place, n_shingles, prefix, lists``) have a partner to compare with.

    Partners stand in ``matches`` common lists, and their sizes allow ``percent``. They are kept in
    the first list that both have in their ``prefix``, and in no other. A cell of two blocks pairs
    documents of different ``side`` only; within one block the side is -1.
    """
    order = np.argsort(postings["cell"].to_numpy(), kind="stable")
    cell, side, place, size, prefix = (postings[c].to_numpy()[order] for c in ("cell", "side", "place", "n_shingles", "prefix"))
    lists = pc.list_flatten(postings["lists"]).to_numpy().reshape(len(cell), -1)[order]
    prefix = (prefix[:, None] >> np.arange(lists.shape[1])) & 1 == 1
    kept = np.zeros(len(cell), dtype=bool)
    end, a, step = np.searchsorted(cell, cell, side="right"), np.arange(len(cell)), 1
    while len(a := a[a + step < end[a]]):
        b = a + step
        fits = (100 + percent) * np.minimum(size[a], size[b]) >= percent * (size[a] + size[b])
        i = a[fits & ((side[a] < 0) | (side[a] != side[b]))]
        common = lists[i] == lists[i + step]
        near = common.sum(axis=1) >= matches
        i, common = i[near], common[near]
        i = i[(common & prefix[i] & prefix[i + step]).argmax(axis=1) == place[i]]
        kept[order[i]] = kept[order[i + step]] = True
        step += 1
    return kept


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 75, coordinates: int = 32, matches: int = 3) -> DataFrame:
    """Connected groups of documents that share ``percent`` of their shingles or more.

    Texts compare by words (ASCII white space between them, A-Z as a-z), as sets of runs of
    ``words_each`` words; a shorter text is one shingle, and one without words is linked to nothing.

    Documents with equal sets are one from the start. Every other set stands in one posting list for
    each of its ``coordinates`` MinHash values, and two sets that share ``matches`` lists are compared
    in full. Sets that share three quarters have 24 of 32 lists in common on average, and fewer than
    9 once in fifty million pairs. Such sets also meet if each skips its ``matches - 1`` longest lists,
    so only the others, its prefix, are merged; collisions in skipped lists are read off the sets'
    own values. Long lists are merged in blocks, so no task holds a whole list and no pairs are written out.

    Returns ``doc_id, n_shingles, component_id``, where ``component_id`` is the least ``doc_id`` of
    the group. Of rows that share a ``doc_id`` the least text counts; rows without one are left out.
    """
    factors = np.random.default_rng(5).integers(1, 1 << 62, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    parts, _ = deal(docs)
    packed = packed_texts(docs, parts)

    def sign(part: pd.DataFrame) -> pd.DataFrame:
        ids, texts = texts_of(part)
        rows = []
        for i, s in zip(ids.tolist(), shingle_sets(texts, words_each)):
            values = [int(mixed((s * f).min(keepdims=True) ^ f).astype(np.uint32).view(np.int32)[0]) for f in factors] if len(s) else []
            rows.append((i, len(s), *(int(mixed(s ^ f).sum().astype(np.int64)) for f in factors[:2]), values))
        return pd.DataFrame(rows, columns=["doc_id", "n_shingles", "x", "y", "lists"])

    signed = written(packed.groupBy("part").applyInPandas(sign, "doc_id long, n_shingles long, x long, y long, lists array<int>"), "signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "lists"))
    different = written(signed.where("n_shingles > 0").groupBy("x", "y").agg(first.alias("first")).select("x", "y", "first.*"), "different-sets")
    posted = different.select("doc_id", F.posexplode("lists").alias("place", "list"))
    lengths = written(posted.groupBy("place", "list").agg(F.count("*").alias("length")).where("length > 1"), "posting-lists")
    shared = posted.join(lengths, ["place", "list"]).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("length", "place", "list"))).alias("shared"))
    prefix = F.slice("shared", 1, F.size("shared") - (matches - 1))
    merged = (
        shared.where(F.size("shared") >= matches)
        .select("doc_id", prefix.alias("met"))
        .withColumn("prefix", F.aggregate("met", F.lit(0).cast("long"), lambda bits, m: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), m["place"]))))
        .join(different.select("doc_id", "n_shingles", "lists"), "doc_id")
        .select("doc_id", "n_shingles", "lists", "prefix", F.explode("met").alias("met"))
        .select("*", "met.place", "met.list", F.floor(F.col("met.length") / BLOCK + 1).cast("int").alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("place", "list", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))
        .select(F.pmod("cell", F.lit(parts)).alias("bucket"), "cell", "side", "place", "doc_id", "n_shingles", "prefix", "lists")
    )

    def merge(postings: pa.Table) -> pa.Table:
        found = postings.select(["cell", "doc_id"]).filter(pa.array(kept_postings(postings, matches, percent)))
        return found.append_column("part", pa.array(part_of(found["doc_id"].to_numpy(), parts)))

    near = merged.groupBy("bucket").applyInArrow(merge, "cell long, doc_id long, part int")

    def deal_sets(part: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(near):
            ids, texts = texts_of(part)
            at = np.unique(np.searchsorted(ids, near.doc_id.to_numpy()))
            sets = dict(zip(ids[at].tolist(), shingle_sets([texts[i] for i in at], words_each)))
            rows = [(cell, doc, sets[doc].tobytes()) for cell, doc in zip(near.cell.tolist(), near.doc_id.tolist())]
        return pd.DataFrame(rows, columns=["cell", "doc_id", "shingles"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group.doc_id.to_numpy()
        if len(ids) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        order = np.argsort(ids)
        root = linked([np.frombuffer(group.shingles.iloc[i], dtype=np.uint64) for i in order], percent)
        ids = ids[order]
        tied = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})

    sets = packed.groupBy("part").cogroup(near.groupBy("part")).applyInPandas(deal_sets, "cell long, doc_id long, shingles binary")
    groups = connected_components(sets.groupBy("cell").applyInPandas(compare, "a long, b long"))
    named = different.select("x", "y", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = written(named.select("x", "y", F.coalesce("component", "doc_id").alias("component_id")), "groups")
    found = signed.where("n_shingles > 0").join(named, ["x", "y"]).select("doc_id", "n_shingles", "component_id")
    return found.union(signed.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
