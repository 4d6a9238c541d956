"""Repeated passages against brute force over small texts that each test builds."""

import random

from cohortspark.llm.byte_repeats import remove_repeated_bytes
from cohortspark.llm.word_repeats import COVERS, remove_repeated_words


def small_texts(seed: int) -> list[tuple[int, str | None]]:
    """Made-up prose with copies, shared passages and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "do", "é", "ki", "x"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: rng.choice([" ", "\n", "  "]).join(word() for _ in range(n))
    shared = [prose(n) for n in (12, 25, 60)]
    texts = [prose(rng.randint(0, 40)) + " " + rng.choice([*shared, ""]) + " " + prose(rng.randint(0, 30)) for _ in range(60)]
    texts += [texts[3], texts[3], None, "", "   ", "a" * 300, "a" * 120, "a b " * 50, shared[1], shared[0] * 3]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def by_words(rows, window):
    seen, out = set(), {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = (t or "").encode().split()
        gone = set()
        for p in range(len(w) - window + 1):
            key = tuple(w[p : p + window])
            if key in seen:
                gone.update(range(p, p + window))
            seen.add(key)
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def by_bytes(rows, length):
    seen, out = set(), {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        b = (t or "").encode()
        own, gone = set(), set()
        for p in range(len(b) - length + 1):
            if b[p : p + length] in seen:
                gone.update(range(p, p + length))
            own.add(b[p : p + length])
        seen |= own
        out[i] = (len(b), len(gone), sum(p - 1 not in gone for p in gone), bytes(x for k, x in enumerate(b) if k not in gone))
    return out


def test_covers_meet_for_all_shifts():
    for period, cover in COVERS.items():
        shifts = {(a - b) % period for a in cover for b in cover}
        assert shifts == set(range(period))


def test_words(spark):
    for seed, window in ((1, 20), (2, 5), (3, 20)):
        rows = small_texts(seed)
        df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, kept string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(df, window).collect()}
        assert got == by_words(rows, window)


def test_bytes(spark):
    for seed, length, every in ((1, 50, 64), (2, 20, 8), (3, 50, 4)):
        rows = small_texts(seed)
        df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, kept string").repartition(5)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(df, length, every).collect()}
        assert got == by_bytes(rows, length)


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    odd = spark.createDataFrame([(None, "a b"), (4, "x y"), (4, "x y")], "doc_id long, text string")
    assert remove_repeated_words(none).count() == 0 == remove_repeated_bytes(none).count()
    assert [(r.doc_id, r.kept) for r in remove_repeated_words(odd).collect()] == [(4, "x y")]
    assert [(r.doc_id, bytes(r.kept)) for r in remove_repeated_bytes(odd).collect()] == [(4, b"x y")]
