"""Remove byte strings that stand in earlier documents, found by prefix-free parsing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .repeats import covered, found_places, packed_texts, search_in_steps, texts_of
from .storage import deal
from .textbytes import BASE, BYTE_VALUES, INVERSE, joined, mixed, pieces, powers, window_hashes


def sliding(values: np.ndarray, width: int, smaller: bool) -> np.ndarray:
    """Least (or largest) value of every ``width`` neighbours."""
    pick, size = (np.minimum if smaller else np.maximum), 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def remove_repeated_bytes(docs: DataFrame, length: int = 50, trigger_every: int = 64) -> DataFrame:
    """Remove each byte that is covered by a string of ``length`` bytes which also starts in a
    document with a smaller ``doc_id``. Texts are UTF-8 bytes; matches never cross documents.

    A rolling hash cuts each text into phrases at triggers that depend on the content alone. A
    phrase, taken with the bytes that its last strings reach into, is looked up once in the
    dictionary of all phrases: if an earlier document has it, all its strings are repeats. The
    strings of dictionary phrases are compared one by one, and of those only the ones around short
    pieces that stand in several documents' dictionary phrases.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the removed runs are counted in
    ``n_spans``, and ``kept`` holds the remaining bytes (which may cut a character in two). A null
    text is empty. Of rows that share a ``doc_id`` the least text counts; rows without one are left
    out. Other columns are ignored.
    """
    gram = max(1, length * 2 // 5)
    reach = length - gram + 1
    parts, buckets = deal(docs)
    packed = packed_texts(docs, parts)

    def phrases(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of each phrase; the ends include the last string's bytes."""
        open_at = starts[lengths >= length]
        last = starts + lengths - length
        cut = np.union1d(np.flatnonzero(hashes % np.uint64(trigger_every) == 0), open_at)
        text = np.searchsorted(starts, cut, side="right") - 1
        inside = cut <= last[text]
        cut, text = cut[inside], text[inside]
        follows = np.append(cut[1:], 0) - 1
        same = np.append(text[1:] == text[:-1], False)
        return text, cut, np.where(same, follows, last[text]) + length

    def parse(ids: np.ndarray, texts: list[bytes], found: None) -> list[tuple]:
        keys, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in pieces(texts):
            data, starts, lengths = joined(texts[a:b])
            values = BYTE_VALUES[data]
            text, begin, end = phrases(window_hashes(values, gram, BASE), starts, lengths)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)))))
            keys.append(mixed((total[end] - total[begin]) * powers(INVERSE, len(values))[begin]) ^ (end - begin).astype(np.uint64))
            owners.append(ids[a:b][text])
            places.append(begin - starts[text])
        return [(np.concatenate(keys), np.concatenate(owners), np.concatenate(places), True, None)]

    def new_strings(old: list[np.ndarray], hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        """Where strings of phrases start that are new in their document; text, start and end of the old phrases."""
        text, begin, end = phrases(hashes, starts, lengths)
        gone = np.isin(begin, np.concatenate([places + start for places, start in zip(old, starts)]))
        new = covered(begin[~gone], (end - begin)[~gone] - length + 1, len(hashes))
        return new, text[gone], begin[gone], end[gone]

    def anchors(ids: np.ndarray, texts: list[bytes], found: pd.DataFrame) -> list[tuple]:
        old = found_places(found, ids, True)
        keys, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in pieces(texts):
            data, starts, lengths = joined(texts[a:b])
            hashes = window_hashes(BYTE_VALUES[data], gram, BASE)
            if len(hashes) < reach:
                continue
            new = new_strings(old[a:b], hashes, starts, lengths)[0]
            least = sliding(hashes, reach, True)
            least = np.pad(np.where(new[: len(least)], least, 0), reach - 1)
            at = np.flatnonzero((sliding(least, reach, False) == hashes) & (hashes > 0))
            text = np.searchsorted(starts, at, side="right") - 1
            keys.append(hashes[at] >> np.uint64(24))
            owners.append(ids[a:b][text])
            places.append(at - starts[text])
        known = np.repeat(ids, [len(x) for x in old]), np.concatenate([np.empty(0, np.int64), *old])
        none = np.empty(0, np.int64)
        return [(np.concatenate(keys), np.concatenate(owners), np.concatenate(places), False, None), (none.astype(np.uint64), none, none, True, known)]

    def strings(ids: np.ndarray, texts: list[bytes], found: pd.DataFrame) -> list[tuple]:
        near, old = found_places(found, ids, False), found_places(found, ids, True)
        keys, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        known_docs, known_places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in pieces(texts):
            if not any(len(near[i]) or len(old[i]) for i in range(a, b)):
                continue
            data, starts, lengths = joined(texts[a:b])
            values = BYTE_VALUES[data]
            new, text, begin, end = new_strings(old[a:b], window_hashes(values, gram, BASE), starts, lengths)
            steps = (end - begin - 1) // length + 1
            step = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
            known = np.minimum(np.repeat(begin, steps) + step * length, np.repeat(end, steps) - length)
            whose = np.repeat(text, steps)
            known_docs.append(ids[a:b][whose])
            known_places.append(known - starts[whose])
            hashes = window_hashes(values, length, BASE)
            anchor = np.concatenate([places + start for places, start in zip(near[a:b], starts)])
            at = np.flatnonzero(covered(anchor, 1, len(hashes), before=reach - 1) & new[: len(hashes)])
            text = np.searchsorted(starts, at, side="right") - 1
            keys.append(hashes[at])
            places.append(at - starts[text])
            owners.append(ids[a:b][text])
        known = np.concatenate(known_docs), np.concatenate(known_places)
        return [(np.concatenate(keys), np.concatenate(owners), np.concatenate(places), True, known)]

    def keep(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, texts = texts_of(part)
        rows = []
        for i, text, starts in zip(ids.tolist(), texts, found_places(found, ids, True)):
            n, removed, spans = len(text), 0, 0
            if len(starts):
                gone = covered(starts, length, n)
                removed, spans = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                text = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            rows.append((i, n, removed, spans, text))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = search_in_steps(packed, parts, buckets, True, [parse, anchors, strings])
    return packed.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
