"""Pack documents into training sequences of equal length: concatenate and cut."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

#: How byte-level BPE vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Stands for one id of its own, the next after the ranks.
END_OF_TEXT = "<|endoftext|>"


def encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Text to ids with a vocabulary file: ranks (``.tiktoken``) or a whole tokenizer (``.json``).
    Where a text holds ``END_OF_TEXT``, both give its one id. Runs of about a million white spaces are
    too long for the ranks' pattern; such texts take the tokenizer file of the same name beside it."""
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        own = {} if END_OF_TEXT.encode() in ranks else {END_OF_TEXT: max(ranks.values()) + 1}
        whole = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=own)
        others: list[Callable] = []

        def to_ids(text: str) -> list[int]:
            try:
                return whole.encode(text, allowed_special="all")
            except ValueError:
                if not others:
                    others.append(encoder(path.removesuffix("tiktoken") + "json"))
                return others[0]([text])[0]

        return lambda texts: [to_ids(t) for t in texts]
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    return lambda texts: [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Lay the ids of all documents, each closed by ``end_id``, one after another and cut them into
    sequences of ``length`` ids; only the last sequence can be shorter.

    The first pass writes each document's ids with its place among its partition's ids. The
    partitions' totals, one number each, then give every partition its place among all ids, and
    the second pass cuts without moving a row. ``tokenizer`` is a vocabulary file that every
    executor can read.

    Returns a row for each piece of a document: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``. ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence, and ``ids`` holds little-endian unsigned 32-bit integers. A null or
    empty text has the closing id alone. Rows count one by one, also if their ``doc_id`` is null or
    repeated.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, part, total = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for b in batches:
            for start in range(0, len(b), 500):
                rows = b.iloc[start : start + 500]
                ids = [np.array([*x, end_id], dtype="<u4") for x in to_ids([t or "" for t in rows.text])]
                n = np.array([len(x) for x in ids])
                # ids of small vocabularies fit two bytes
                small = all(x.max() < 1 << 16 for x in ids)
                data = [x.astype("<u2").tobytes() if small else x.tobytes() for x in ids]
                yield pd.DataFrame({"doc_id": rows.doc_id.to_numpy(), "part": part, "at": total + np.cumsum(n) - n, "n": n, "ids": data})
                total += int(n.sum())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = written(rows.mapInPandas(encode, "doc_id long, part int, at long, n long, ids binary"), "token-ids")
    totals = encoded.groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part")
    before = dict(zip(totals.part.tolist(), (totals.n.cumsum() - totals.n).tolist()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for first in range(0, len(b), 500):
                out = []
                for doc, part, at, n, data in b.iloc[first : first + 500].itertuples(index=False):
                    ids = np.frombuffer(data, dtype="<u2" if len(data) == 2 * n else "<u4").astype("<u4")
                    place, start = before[part] + at, 0
                    while start < n:
                        sequence, offset = divmod(place + start, length)
                        size = min(length - offset, n - start)
                        out.append((doc, start, size, ids[start : start + size].tobytes(), n, sequence, offset))
                        start += size
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.mapInPandas(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
