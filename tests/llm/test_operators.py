"""Corpus operators against brute force over small rows that the tests build."""

import math
import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.llm import toxicity
from cohortspark.llm.components import connected_components
from cohortspark.llm.impact_index import top_by_impact
from cohortspark.llm.mixing import mix_sources
from cohortspark.llm.near_duplicates import near_duplicate_groups
from cohortspark.llm.packing import encoder, pack_documents
from cohortspark.llm.page_text import extract_pages, lines_of, main_text
from cohortspark.llm.toxicity import fit_toxicity, letter_counts, letter_ratios, score_toxicity, text_features, with_shared_orders
from cohortspark.llm.url_rules import judge_urls
from cohortspark.llm.vantage_trees import nearest_by_trees


def test_vector_search(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.3, 8).astype("float32").tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 760)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [math.nan] * 8), (904, [None] * 8), (905, [math.inf] * 8), (906, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int").repartition(3)
    asked = df.where("vec_id % 20 = 0")
    x, ids = np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
    for search, values in ((nearest_by_trees, x), (top_by_impact, np.floor(64 * x))):
        got = {}
        for r in search(df, asked).where("query_id < 900").orderBy("rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        for q in range(0, 760, 20):
            s = np.round((values * values[q]).sum(axis=1), 9)
            want = [int(ids[j]) for j in np.lexsort((ids, -s)) if j != q][:20]
            assert got[q] == want
    assert nearest_by_trees(df.limit(0), asked.limit(0)).count() == 0


def test_large_components_take_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [5e6, 1.0]), (2, [2.0, 0.5]), (3, [1e15, 0.0]), (4, [3e30, 1.0]), (5, [2e30, 1.0]), (6, [-1e9, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in top_by_impact(df, df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    most = 2**63 - 1
    for q, x in rows:
        scores = [(i, sum(int(64 * a) * int(64 * b) for a, b in zip(x, y))) for i, y in rows if i != q]
        assert got[q] == sorted(((i, max(-most, min(most, s))) for i, s in scores), key=lambda r: (-r[1], r[0]))


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        root.setdefault(x, x)
        return x if root[x] == x else find(root[x])

    for a, b in edges:
        if a is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root}


def test_near_duplicates(spark):
    rng = random.Random(2)
    prose = lambda n: [rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(n)]
    texts = []
    for _ in range(12):
        base = prose(rng.randint(6, 120))
        for edits in range(8):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = "new"
            texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [None, "", "One two", "one TWO", "  "]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies_of_widely_shared_passages(spark):
    """Two near copies whose 200 passages each stand in an earlier document of its own."""
    rng = random.Random(8)
    passages = [" ".join(str(rng.randrange(10**6)) for _ in range(200)) for _ in range(200)]
    texts = [*passages, " ".join(passages), " ".join([*passages, "end"])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(df).collect()}
    assert got == {i: min(i, 200) for i in range(202)}


def test_mixing(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["b", "a", "c", None])) for i in range(3000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    total = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((total.taken - total.target).abs() <= 30).all() and (total.target <= 2 * total["size"] + 1e-6).all()
    assert abs(total.target.sum() - 1.5 * total["size"].sum()) < 1e-3 and (got.taken <= 2 * got["size"]).all()
    assert (total.target.iloc[0] == 2 * total["size"].iloc[0]) and len(got) == len(rows)


def test_packing_round_trip(spark):
    texts = ["Hello, world! " * 40, None, "", "naïve Ünïcode 漢字 \n\n  x", "<|endoftext|>", "One.  <|endoftext|> two<|endoftext|>", "a" * 3000]
    folder = os.environ["TOKENIZER_DIR"]
    ranks, whole = (encoder(os.path.join(folder, f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json"))
    ids = ranks([t or "" for t in texts])
    assert ids == whole([t or "" for t in texts]) and ids[4] == [50256]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert ids == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(df, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64).collect()
    for i, want in enumerate(ids):
        own = sorted((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()) for r in rows if r.doc_id == i)
        assert sum((part for _, part in own), []) == [*want, 0]
    places = sorted(r.sequence_id * 64 + r.offset + k for r in rows for k in range(r.length))
    assert places == list(range(len(places)))


def test_packing_of_endless_white_space(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "\n" * 500_000 + "b"
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = pack_documents(df, os.path.join(folder, "byte_bpe_50k.tiktoken")).orderBy("start").collect()
    assert np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist() == [*want, 0]


def test_toxicity_on_held_out_rows(spark):
    """Made-up prose; every second text has an invented insult with varying endings."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "ten"]) for _ in range(3))
    rows = [(i, " ".join([word() for _ in range(40)] + ["zorg" + rng.choice("aeiou")] * (i % 2)), i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(df.where("doc_id >= 300"), fit_toxicity(df, df.where("doc_id < 300")), ["doc_id", "toxic"]).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "x" * 300_000 + " zorga"), (1, "\u00a0 é")], "doc_id long, text string")
    # a table too large for every task gives the same features
    model, rows = fit_toxicity(df, df), odd.union(df.select("doc_id", "text"))
    whole, dealt = (sorted(map(str, text_features(rows, model.letters, ["doc_id"], most).select("doc_id", *[F.round(f"text {n}", 3) + 0.0 for n in ("mean", "top", "second")]).collect())) for most in (10**6, 1))
    assert whole == dealt and len(whole) == 604
    assert all(r.score < 1e-9 for r in score_toxicity(odd, fit_toxicity(odd, df.limit(0))).collect())


def test_letter_ratios_equal_a_plain_kneser_ney_model(spark):
    rng = random.Random(7)
    texts = [(" ".join("".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(6)), i % 2, False) for i in range(12)]
    counts, followed = ({}, {}), {}
    for text, toxic, _ in texts:
        for word in text.split():
            for i in range(1, len(word) + 1):
                context, letter = ("^" + word)[max(0, i - 5) : i], word[i - 1]
                after = counts[toxic].setdefault(context, {})
                after[letter] = after.get(letter, 0) + 1
                for start in range(len(context)):
                    followed.setdefault(context[start + 1 :] + letter, set()).add(context[start])

    def discounted(after, letter, below):
        total = sum(after.values())
        return (max(after.get(letter, 0) - 0.75, 0) + 0.75 * len(after) * below) / total if total else below

    def shared(run):
        after = {r[-1]: len(before) for r, before in followed.items() if r[:-1] == run[:-1]}
        return discounted(after, run[-1], shared(run[1:]) if len(run) > 1 else 0.001)

    rows = spark.createDataFrame(texts, "text string, toxic int, curve boolean")
    got = {r.context: r for r in letter_ratios(letter_counts(rows)).collect()}
    assert set(got) == set(counts[0]) | set(counts[1])
    for context, row in got.items():
        ordinary, toxic = (c.get(context, {}) for c in counts)
        assert set(row.seen) == set(ordinary) | set(toxic)
        for letter, ratio in row.seen.items():
            below = shared((context + letter)[1:])
            assert math.isclose(ratio, math.log(discounted(toxic, letter, below) / discounted(ordinary, letter, below)), abs_tol=1e-9)
        assert math.isclose(row.other, math.log(discounted(toxic, "?", 1) / discounted(ordinary, "?", 1)), abs_tol=1e-9)


def test_blocks_reach_aliases(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [
        (1, "http://a.org/x", link % "http://bad.net/es/1"),
        (2, "http://b.org/y?q", '<meta http-equiv="refresh" content="0; url=http://a.org/x">'),
        (3, "http://c.org/z", link % "/other"),
        (4, "HTTP://X.bad.NET/es/1#t", None),
        (5, None, None),
        (6, "http://d.org/", link % "http://bad.net/es/2"),
        (7, "http://e.org/", link % "http://d.org/"),
        (8, "http://good.com/", link % "http://d.org/"),
    ]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("com/", "allow"), ("net/es/", "block")])
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert [verdicts[i][3] for i in range(1, 9)] == ["block", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert verdicts[4][:3] == ("x.bad.net", "/es/1", "net/es/") and verdicts[5][:3] == ("", "", None)


def test_queries_and_relative_links_name_pages(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [
        (1, "http://a.org/view?id=1&p=2", link % "http://bad.net/es/1"),
        (2, "http://a.org/view?id=2", None),
        (3, "http://a.org/view?id=3#top", link % "?id=1&amp;p=2"),
        (4, "http://b.org/c/d", link % "e?x"),
        (5, "http://b.org/c/e?x", link % "http://bad.net/es/2?y"),
        (6, "http://b.org/c/e", None),
        (7, "http://b.org/f/g", link % "../c/d"),
        (8, "http://b.org/h", link % "http://[bad"),
    ]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("net/es/", "block")])
    assert {r.page_id for r in got.collect() if r.verdict == "block"} == {1, 3, 4, 5, 7}


def test_page_text(spark):
    """Invented pages: one with an article, two that share their notices."""
    page = "<html><head><title>T</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One<b> two\n</b><br>three<p>Four<div class=comments>No</div></article><footer>F</footer>"
    assert [t for t, _ in lines_of(page)] == ["A & B", "One two three", "Four"]
    plain = ["<p>Same<p>Own %d<p>Last" % i for i in range(2)]
    assert main_text(lines_of(plain[0]), lines_of(plain[1])) == "Own 0"
    rows = [(1, "http://a/1", plain[0]), (2, "http://a/2", plain[1]), (3, None, None), (4, "http://b/", page)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_pages(df).collect()}
    assert got[3] == "" and got[4] == "A & B\nOne two three\nFour" and set(got) == {1, 2, 3, 4}
    assert extract_pages(df.where(F.lit(False))).count() == 0
    # the same path keeps copies in one partition
    copies = spark.createDataFrame([(1, "http://c/", plain[0]), (1, "http://c/", plain[0])], df.schema)
    assert {r.text for r in extract_pages(copies).collect()} == {"Same\nOwn 0\nLast"}


def test_spelling_tables_are_not_broadcast(spark, capsys):
    counts = spark.createDataFrame([("^", "a", 1), ("^a", "b", 1), ("^", "b", 2)], "context string, letter string, n long")
    with_shared_orders(counts).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_marks_reach_their_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(5, "a"), (None, "b"), (-3, "c"), (5, "d"), (8, None), (9, "e")], "doc_id long, text string")
    marked = spark.createDataFrame([(8, 0, True), (5, 1, False), (-3, 1, True), (70, 0, False)], "doc_id long, toxic int, curve boolean")
    want = {(5, "a", 1, False), (5, "d", 1, False), (-3, "c", 1, True), (8, None, 0, True)}
    for most in (4, 3):
        monkeypatch.setattr(toxicity, "BROADCAST_ROWS", most)
        assert {tuple(r) for r in toxicity.with_marks(docs, marked, 4).collect()} == want


def test_words_are_valued_in_bounded_memory():
    words = [f"word{i}".encode() for i in range(30_000)]
    known = np.unique(toxicity.hashed([context + letter for w in words[:50] for context, letter in toxicity.spelling(w)]))
    table = known, np.linspace(-1, 1, len(known), dtype=np.float32)
    tracemalloc.start()
    values = toxicity.values_in(table, words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
    assert np.array_equal(values[:60], np.concatenate([toxicity.values_in(table, [w]) for w in words[:60]]))


def test_letters_of_words_equal_their_spelling():
    words = [w.encode() for w in ("a", "ab", "schönes", "^x^", "日本語の長い言葉", "\U0001f600\U0001f600x", "nul\0l")]
    letters = toxicity.Letters.of(words)
    runs = [(context, letter) for w in words for context, letter in toxicity.spelling(w)]
    assert letters.sizes.tolist() == [len(w.decode()) for w in words]
    assert [(letters.text[e - n + 1 : e], letters.text[e]) for e, n in zip(letters.ends, letters.lengths)] == runs
    assert np.array_equal(letters.keys, toxicity.hashed([context + letter for context, letter in runs]))
    assert np.array_equal(letters.others, toxicity.hashed([context + " " for context, _ in runs]))
    assert len(set(letters.keys.tolist())) == len({context + letter for context, letter in runs})
