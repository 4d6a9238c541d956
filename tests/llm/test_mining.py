"""Phrase mining, hard negatives and quality rules against brute force over small rows that the tests build."""

import math
import random
import re
from collections import Counter

import numpy as np

from cohortspark.llm.collocations import mine_collocations
from cohortspark.llm.hard_negatives import mine_hard_negatives
from cohortspark.llm.quality_rules import judge_quality

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def collocations(rows, most, least):
    """Every phrase counted, scored and compared with all longer ones."""
    words_of, counts = Counter(), {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            f = counts.setdefault(lang or "und", Counter())
            f.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found, around = [], Counter()
        for p, a in f.items():
            if a >= least:
                for n in range(2, len(p)):
                    for i in range(len(p) - n + 1):
                        around[p[i : i + n]] = max(around[p[i : i + n]], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * around[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return sorted(out)


def test_collocations(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "of", "New", "york", "city", "hall", "a", "état", "x-ray", "Ünder"]
    phrases = ["new York city hall", "state of the art", "a a a a", "x-ray of", "city\thall  a", "of the état"]
    rows = []
    for i in range(400):
        parts = [rng.choice(phrases if rng.random() < 0.5 else vocabulary) + rng.choice(["", "", "", ".", ",\n", "\r"]) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(parts)))
    rows += [("en", None), ("de", ""), ("es", "once only"), ("en", "red tape " * 400), ("en", " \t" * 5000)] + rows[:40]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    for most, least in ((2000, 5), (3, 30)):
        assert sorted(tuple(r) for r in mine_collocations(df, most, least).collect()) == collocations(rows, most, least)
    assert mine_collocations(df.limit(0)).count() == 0
    monkeypatch.setattr("cohortspark.llm.collocations.MOST_SENT", 1)
    assert sorted(tuple(r) for r in mine_collocations(df, 8, 5).collect()) == collocations(rows, 8, 5)


def hard_negatives(rows, scale=256):
    rows = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows]
    out = []
    for i, a, label in rows:
        if i % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, v)), j, other == label) for j, v, other in rows if j != i and len(v) == len(a))
            for p, j, _ in [s for s in scored if s[2]][:5]:
                fit = [(n, k) for n, k, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p]
                out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fit[:3], 1)]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.6, 12)).tolist(), int(rng.integers(4))) for i in range(500)]
    rows += [(i, rows[7][1], i % 3) for i in range(500, 560)] + [(600 + i, [1e6 * (i - 3), 1.0], i % 2) for i in range(12)] + [(700, [0.0] * 12, 1)]
    odd = [(800, None, 1), (805, [], 1), (810, [math.nan] * 12, 1), (815, [None] * 12, 1), (820, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:9]], "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    got = mine_hard_negatives(df, df.where("vec_id % 5 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == hard_negatives(rows)
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0


def base_counts(text):
    words = re.findall("[^ \t-\r]+", text or "")
    threes = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + n for i in range(len(words) - 2) for n in range(3) if threes[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_quality(spark):
    """Good texts use the first 40 invented words, junk the last 40 and symbols."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeéß😀", k=6)) for _ in range(80)]
    rows = []
    for i in range(300):
        good = i % 3 > 0
        words = rng.choices(vocabulary[:40] if good else vocabulary[40:], k=rng.randint(60, 200))
        rows.append((i, " ".join(w + rng.choice([".", "\n", ""] if good else ["&|", "#\n", ""]) for w in words), int(good)))
    odd = [None, "", " \t\n ", "a", "a b c a b c a b", "x x x x x x", "\x0b one\r\none\n\none\n", "\xa0no-break\u2003spaces\xa0", " " * 100_000, "same line\n" * 3000, "na " * 60]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd)] + rows[:3] + [(None, rows[0][1], None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows], "doc_id long, text string, kept string, score int").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i is not None and i % 2], "doc_id long, quality int")
    got = judge_quality(docs, labels).collect()
    text_of = {i: (t, q) for i, t, q in rows}
    assert len(got) == len(rows)
    for r in got:
        text, good = text_of[r.doc_id]
        assert tuple(r)[1:7] == base_counts(text), text and text[:50]
        assert r.kept == (bool(good) and not r.base_failed) or good is None
        assert not (r.base_failed and r.kept)
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert all(r.kept != r.base_failed for r in judge_quality(docs, labels.limit(0)).collect())
