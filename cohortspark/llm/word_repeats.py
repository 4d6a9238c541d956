"""Remove passages of words that stand earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .repeats import covered, found_places, packed_texts, search_in_steps, texts_of
from .storage import deal
from .textbytes import WORD_BASE, pieces, window_hashes, word_hashes

#: Difference covers: for any two shifts there is a step that brings both to a member, modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word that is covered by a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one. Runs
    are judged on the texts given, not on what is left of them. Words are separated by ASCII white
    space and compared as they are.

    Anchors are hashes of shorter runs that start at the members of a difference cover modulo its
    period. Two equal windows share an anchor at the same distance from their starts, so only the
    windows around repeated anchors are hashed in full.

    Returns ``doc_id, n_words, n_removed, kept`` (the words left, joined by one space), one row per
    document. A null or empty text has no words. Of rows that share a ``doc_id`` the least text
    counts; rows without one are left out. Other columns are ignored.
    """
    period = max(p for p in COVERS if p <= max(1, window * 2 // 3))
    member = np.isin(np.arange(period), COVERS[period])
    gram = window - period + 1
    parts, buckets = deal(docs)
    packed = packed_texts(docs, parts)

    def anchors(ids: np.ndarray, texts: list[bytes], found: None) -> list[tuple]:
        keys, places, owners = [], [], []
        for a, b in pieces(texts):
            words, counts = word_hashes(texts[a:b])
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            left = np.repeat(counts, counts) - place
            at = np.flatnonzero(member[place % period] & (left >= gram))
            keys.append(window_hashes(words, gram, WORD_BASE)[at] & np.uint64((1 << 40) - 1))
            places.append(place[at])
            owners.append(np.repeat(ids[a:b], counts)[at])
        return [(np.concatenate(keys), np.concatenate(owners), np.concatenate(places), False, None)]

    def windows(ids: np.ndarray, texts: list[bytes], found: pd.DataFrame) -> list[tuple]:
        near = found_places(found, ids, False)
        keys, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in pieces(texts):
            words, counts = word_hashes(texts[a:b])
            hashes = window_hashes(words, window, WORD_BASE)
            for i, start, n in zip(range(a, b), (np.cumsum(counts) - counts).tolist(), (counts - window + 1).tolist()):
                if n > 0 and len(near[i]):
                    at = np.flatnonzero(covered(near[i], 1, n, before=period - 1))
                    keys.append(hashes[start + at])
                    places.append(at)
                    owners.append(np.full(len(at), ids[i]))
        return [(np.concatenate(keys), np.concatenate(owners), np.concatenate(places), True, None)]

    def keep(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, texts = texts_of(part)
        rows = []
        for i, text, starts in zip(ids.tolist(), texts, found_places(found, ids, True)):
            words = text.split()
            n = len(words)
            if len(starts):
                words = [w for w, gone in zip(words, covered(starts, window, n).tolist()) if not gone]
            rows.append((i, n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    found = search_in_steps(packed, parts, buckets, False, [anchors, windows])
    return packed.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(keep, "doc_id long, n_words long, n_removed long, kept string")
