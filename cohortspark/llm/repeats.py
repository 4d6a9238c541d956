"""Find passages that occur again elsewhere in a corpus, whatever their number of copies.

Texts are dealt into parts by document id and stay there; only hashes travel. Each part sends one
copy of a hash to the bucket that the hash belongs to, because a copy that has an earlier one in
its own part is known to be a repeat already. So a passage that a third of all documents share
costs its bucket one entry for each part, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "part int, data binary"
POSTED = "bucket int, later boolean, keys binary, docs binary, places binary, known boolean"
FOUND = "part int, later boolean, docs binary, places binary"


def squeezed(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def spread(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    h = docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct small integer and the places where it stands, in order."""
    order = np.argsort(keys.astype(np.uint16) if len(keys) and keys.max() < 1 << 16 else keys, kind="stable")
    at = np.flatnonzero(np.diff(keys[order], prepend=-1))
    for start, end in zip(at, [*at[1:], len(order)]):
        yield int(keys[order[start]]), order[start:end]


def packed_texts(docs: DataFrame, parts: int, text: str = "text") -> DataFrame:
    """Texts and ids as compressed blocks, each of one part. Null texts are empty; rows without an id are left out."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids = b.doc_id.to_numpy(dtype=np.int64)
            texts = np.array([t.encode() if t else b"" for t in b.text] + [None], dtype=object)[:-1]
            rows = []
            for part, at in grouped(part_of(ids, parts)):
                at = at[np.argsort(ids[at], kind="stable")]
                sizes = np.fromiter(map(len, texts[at]), dtype=np.int64, count=len(at))
                head = np.concatenate(([len(at)], ids[at], sizes)).astype(np.int64).tobytes()
                rows.append((part, zstandard.compress(head + b"".join(texts[at]), 3)))
            yield pd.DataFrame(rows, columns=["part", "data"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.where("doc_id is not null").mapInPandas(pack, PACKED)


def texts_of(part: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    """Ids in ascending order and their texts; of rows that share an id, the least text stands."""
    found: dict[int, bytes] = {}
    for data in part.data:
        raw = zstandard.decompress(data)
        n = int(np.frombuffer(raw, dtype=np.int64, count=1)[0])
        ids, sizes = np.frombuffer(raw, dtype=np.int64, count=2 * n, offset=8).reshape(2, n)
        ends = np.cumsum(sizes) + 8 + 16 * n
        for i, size, end in zip(ids.tolist(), sizes.tolist(), ends.tolist()):
            text = raw[end - size : end]
            if i not in found or text < found[i]:
                found[i] = text
    ids = sorted(found)
    return np.array(ids, dtype=np.int64), [found[i] for i in ids]


def first_and_repeated(keys: np.ndarray, docs: np.ndarray, by_doc: bool, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """For entries in order of document and place: which are the first of their key, and which repeat.

    ``by_doc``: all entries of the key's first document count as first. ``later``: only later
    entries repeat; otherwise every entry of a key that has later ones does.
    """
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    group = np.cumsum(new) - 1
    first = docs[order] == docs[order][new][group] if by_doc else new
    repeated = ~first
    if not later:
        repeated = (np.bincount(group, repeated) > 0)[group]
    out = np.empty((2, len(keys)), dtype=bool)
    out[:, order] = first, repeated
    return out[0], out[1]


def posted(keys, docs, places, buckets: int, by_doc: bool, later: bool, known=None) -> list[tuple]:
    """Rows for the buckets. ``known``: documents and places of further repeats that need no search."""
    first, repeated = first_and_repeated(keys, docs, by_doc, later)
    rows = []
    for told, mask in ((False, first), (True, repeated)):
        k, d, p = keys[mask], docs[mask], places[mask]
        if told and known is not None:
            d, p = np.concatenate((d, known[0])), np.concatenate((p, known[1]))
        if told:
            where = part_of(d, buckets)
        else:
            where = ((k ^ (k >> np.uint64(17))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(buckets)
        for bucket, at in grouped(where.astype(np.int64)):
            rows.append((bucket, later, b"" if told else squeezed(k[at]), squeezed(np.diff(d[at], prepend=0)), squeezed(p[at].astype(np.uint32)), told))
    return rows


def searched(posts: DataFrame, parts: int, by_doc: bool) -> DataFrame:
    """The repeats among what all parts have posted, dealt back to the parts of their documents."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        later = bool(group.later.iloc[0])
        docs = [np.cumsum(spread(x, np.int64)) for x in group.docs]
        places = [spread(x, np.uint32) for x in group.places]
        fresh = [i for i, known in enumerate(group.known) if not known]
        out_docs = [docs[i] for i, known in enumerate(group.known) if known]
        out_places = [places[i] for i, known in enumerate(group.known) if known]
        if fresh:
            keys = np.concatenate([spread(group["keys"].iloc[i], np.uint64) for i in fresh])
            d, p = np.concatenate([docs[i] for i in fresh]), np.concatenate([places[i] for i in fresh])
            order = np.lexsort((p, d))
            d, p = d[order], p[order]
            hit = first_and_repeated(keys[order], d, by_doc, later)[1]
            out_docs.append(d[hit])
            out_places.append(p[hit])
        d, p = np.concatenate(out_docs), np.concatenate(out_places)
        rows = [(part, later, squeezed(np.diff(d[at], prepend=0)), squeezed(p[at])) for part, at in grouped(part_of(d, parts))]
        return pd.DataFrame(rows, columns=["part", "later", "docs", "places"])

    return posts.groupBy("bucket", "later").applyInPandas(search, FOUND)


def found_places(found: pd.DataFrame, ids: np.ndarray, later: bool) -> list[np.ndarray]:
    """The places found in each of the documents ``ids``."""
    found = found[found.later == later]
    if not len(found):
        return [np.empty(0, dtype=np.int64)] * len(ids)
    docs = np.concatenate([np.cumsum(spread(x, np.int64)) for x in found.docs])
    places = np.concatenate([spread(x, np.uint32) for x in found.places]).astype(np.int64)
    order = np.argsort(docs, kind="stable")
    return np.split(places[order], np.searchsorted(docs[order], ids[1:])) if len(ids) else []


def covered(starts: np.ndarray, width: np.ndarray | int, n: int, before: int = 0) -> np.ndarray:
    """Which of ``n`` places lie in ``[start - before, start + width)`` for any of the starts."""
    change = np.bincount(np.clip(starts - before, 0, n), minlength=n + 1) - np.bincount(np.clip(starts + width, 0, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def search_in_steps(packed: DataFrame, parts: int, buckets: int, by_doc: bool, steps: list[Callable[[np.ndarray, list[bytes], pd.DataFrame], list[tuple]]]) -> DataFrame:
    """Look up hashes of pieces in several steps, each over what the step before has found.

    A step gets a part's ids, texts and findings, and returns the arguments of :func:`posted` that
    follow: keys, documents, places, ``later`` and ``known``.
    """
    texts, found = packed.groupBy("part"), None
    for step in steps:
        post = poster(step, buckets, by_doc)
        posts = texts.cogroup(found.groupBy("part")).applyInPandas(post, POSTED) if found else texts.applyInPandas(alone(post), POSTED)
        found = searched(posts, parts, by_doc)
    return found


def poster(step: Callable, buckets: int, by_doc: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def post(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        sets = step(*texts_of(part), found) if len(part) else []
        rows = [row for keys, docs, places, later, known in sets for row in posted(keys, docs, places, buckets, by_doc, later, known)]
        return pd.DataFrame(rows, columns=["bucket", "later", "keys", "docs", "places", "known"])

    return post


def alone(post: Callable) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The first step, which has no findings to start from."""

    def first(part: pd.DataFrame) -> pd.DataFrame:
        return post(part, None)

    return first
