"""Score texts for toxicity with class-conditional Kneser-Ney models of spelling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import deal, written
from .textbytes import pieces

ORDER = 6
DISCOUNT = 0.75
FEATURES = ("mean", "top", "second")
#: Share of a letter that no text has.
UNKNOWN = 0.001
BROADCAST_ROWS = 5_000_000
#: Letter ratios of 12 bytes each that every task may hold; larger tables are joined instead.
MOST_RATIOS = 8_000_000
#: Different words whose values a task keeps before it starts anew.
MOST_HELD = 100_000
#: Odd numbers that the letters of a run are multiplied with, the last letter first, for its hash.
FACTORS = np.random.default_rng(11).integers(0, 1 << 63, ORDER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class ToxicityModel:
    """``letters`` holds a row for each ``context`` of up to five letters: the log of toxic over ordinary
    probability of the letters ``seen`` after it, and of any ``other`` one. ``centre``, ``scale`` and
    ``weights`` turn a text's features into a score; without ``letters`` every score is 0."""

    letters: DataFrame | None
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words between ASCII white space."""
    return (text or "").lower().encode().split()


def key_of(word: bytes) -> bytes:
    """The word itself, or a 128-bit digest of a long one."""
    return word if len(word) < 40 else xxhash.xxh3_128_digest(word)


def spelling(word: bytes) -> Iterator[tuple[str, str]]:
    """Each letter of a word with up to five before it; ``^`` stands before the first."""
    spelt = "^" + word.decode()
    for i in range(1, len(spelt)):
        yield spelt[max(0, i - ORDER + 1) : i], spelt[i]


@dataclass
class Letters:
    """Every letter of some words with up to five before it, as :func:`spelling` gives them. ``keys`` are 64-bit
    hashes of these runs, ``others`` those with a space for the letter; ``sizes`` counts the letters of each word."""

    text: str
    ends: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    others: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(words: list[bytes]) -> Letters:
        # words have no line feeds, so these part them
        text = (b"\n^" + b"\n^".join(words)).decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        starts = np.flatnonzero(codes == ord("\n") + 1)
        sizes = np.diff(starts, append=len(codes))
        place = np.arange(len(codes)) - np.repeat(starts, sizes)
        keys = codes * FACTORS[0]
        for back in range(1, ORDER):
            keys[back:] += np.where(place[back:] > back, codes[:-back], 0) * FACTORS[back]
        ends = np.flatnonzero(place > 1)
        keys = keys[ends]
        others = keys + (np.uint64(ord(" ") + 1) - codes[ends]) * FACTORS[0]
        return Letters(text, ends, np.minimum(place[ends], ORDER), keys.view(np.int64), others.view(np.int64), sizes - 2)


def with_shared_orders(counts: DataFrame) -> DataFrame:
    """Add ``base`` to rows of ``context`` and ``letter``: the letter's probability by lower orders that both
    classes share. These count by how many different letters a run of letters follows, as Kneser and Ney do.

    All tables here grow with the vocabulary. Packed they may look small enough to broadcast, which would
    unpack them in the driver, so the joins ask for a merge."""
    counts = counts.withColumn("gram", F.concat("context", "letter"))
    ends = lambda least, most: F.transform(F.sequence(F.lit(least), most), lambda n: F.right("gram", n))
    runs = counts.select(F.explode(ends(2, F.length("gram"))).alias("run")).distinct()
    inside = runs.groupBy(F.expr("substr(run, 2)").alias("run")).agg(F.count("*").alias("n")).withColumn("before", F.expr("left(run, length(run) - 1)"))
    totals = inside.groupBy("before").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    shared = inside.join(totals.hint("merge"), "before").select(
        "run", (F.greatest(F.col("n") - DISCOUNT, F.lit(0)) / F.col("total")).alias("own"), (DISCOUNT * F.col("kinds") / F.col("total")).alias("saved")
    )
    orders = counts.select("gram", F.explode(ends(1, F.length("gram") - 1)).alias("run")).join(shared.hint("merge"), "run").groupBy("gram")
    orders = orders.agg(F.array_sort(F.collect_list(F.struct(F.length("run").alias("size"), "own", "saved"))).alias("orders"))
    base = F.aggregate("orders", F.lit(UNKNOWN), lambda below, o: o["own"] + o["saved"] * below)
    return counts.join(orders.select("gram", base.alias("base")).hint("merge"), "gram").drop("gram")


def letter_ratios(counts: DataFrame) -> DataFrame:
    """``context, seen, other`` (see :class:`ToxicityModel`) from ``context, letter, base, toxic, ordinary``.

    Each class discounts its own counts and gives what it saves to the shared lower orders.
    """
    classes = ("toxic", "ordinary")
    letters = counts.groupBy("context").agg(
        F.collect_list(F.struct("letter", "base", *classes)).alias("letters"),
        *[F.sum(c).alias(c) for c in classes],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes],
    )

    def log_share(name: str, count: Column, below: Column) -> Column:
        own = (F.greatest(count - DISCOUNT, F.lit(0)) + DISCOUNT * F.col(f"{name}_kinds") * below) / F.col(name)
        return F.log(F.when(F.col(name) > 0, own).otherwise(below))

    ratio = lambda x: log_share("toxic", x["toxic"], x["base"]) - log_share("ordinary", x["ordinary"], x["base"])
    seen = F.map_from_entries(F.transform("letters", lambda x: F.struct(x["letter"], ratio(x))))
    other = log_share("toxic", F.lit(0), F.lit(1.0)) - log_share("ordinary", F.lit(0), F.lit(1.0))
    return letters.select("context", seen.alias("seen"), other.alias("other"))


def letter_counts(rows: DataFrame) -> DataFrame:
    """``context, letter, base`` and their counts in the texts of ``toxic`` and other rows: in all of them,
    and in those that don't fit the ``curve``."""
    names = ["toxic", "ordinary", "toxic_rest", "ordinary_rest"]

    def grams(words: list[bytes], times: np.ndarray) -> pa.RecordBatch:
        letters = Letters.of(words)
        _, first, which = np.unique(letters.keys, return_index=True, return_inverse=True)
        times = np.repeat(times, letters.sizes, axis=0)
        sums = [pa.array(np.bincount(which, n).astype(np.int64)) for n in times.T]
        ends, lengths = letters.ends[first].tolist(), letters.lengths[first].tolist()
        contexts = [letters.text[end - n + 1 : end] for end, n in zip(ends, lengths)]
        found = [pa.array(contexts, pa.string()), pa.array([letters.text[end] for end in ends], pa.string())]
        return pa.RecordBatch.from_arrays([*found, *sums], names=["context", "letter", *names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, len(b), 2000):
                counted: dict[tuple[int, bool], Counter] = {}
                for text, toxic, curve in zip(*(c.to_pylist() for c in b.slice(start, 2000).columns)):
                    counted.setdefault((toxic, curve), Counter()).update(words_of(text))
                words = list(dict.fromkeys(chain.from_iterable(counted.values())))
                times = np.zeros((len(words), 4))
                for (toxic, curve), n in counted.items():
                    own = np.fromiter(map(n.__getitem__, words), dtype=float, count=len(words))
                    times[:, 1 - toxic] += own
                    times[:, 3 - toxic] += 0 if curve else own
                for a, z in pieces(words, 1 << 18):
                    yield grams(words[a:z], times[a:z])

    schema = "context string, letter string, " + ", ".join(f"{n} long" for n in names)
    found = rows.select("text", "toxic", "curve").mapInArrow(count, schema)
    counts = written(found.groupBy("context", "letter").agg(*[F.sum(n).alias(n) for n in names]), "letter-counts")
    return written(with_shared_orders(counts), "letters-with-orders")


def word_values(words: DataFrame, letters: DataFrame) -> DataFrame:
    """``key, value`` of different words (``key``, and ``word`` where the key is a digest): the sum of
    their letters' log ratios over the root of their length."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, contexts, found = [], [], []
            for key, word in zip(*(c.to_pylist() for c in b.columns)):
                for context, letter in spelling(word or key):
                    keys.append(key)
                    contexts.append(context)
                    found.append(letter)
                if len(keys) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(contexts), pa.array(found)], names=["key", "context", "letter"])
                    keys, contexts, found = [], [], []
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(contexts, pa.string()), pa.array(found, pa.string())], names=["key", "context", "letter"])

    spelt = words.select("key", "word").mapInArrow(spell, "key binary, context string, letter string")
    ratio = F.coalesce(F.try_element_at("seen", "letter"), "other", F.lit(0.0))
    return spelt.join(letters.hint("merge"), "context", "left").groupBy("key").agg((F.sum(ratio) / F.sqrt(F.count("*"))).alias("value"))


def hashed(runs: Sequence[str]) -> np.ndarray:
    """Hashes of runs of up to six letters, as in :class:`Letters`."""
    sizes = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
    codes = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    back = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(len(codes))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * FACTORS[back])))
    ends = np.cumsum(sizes)
    return (sums[ends] - sums[ends - sizes]).view(np.int64)


def collected(rows: DataFrame) -> list[np.ndarray]:
    """Two columns of numbers in the order of the first, which Spark sorts, so that the driver holds one copy."""
    found = rows.orderBy(rows.columns[0]).toArrow()
    return [found[name].to_numpy() for name in rows.columns]


def with_marks(docs: DataFrame, marked: DataFrame, n_marked: int) -> DataFrame:
    """``doc_id, text, toxic, curve`` of the documents that ``marked`` (``doc_id, toxic, curve``) holds.

    Every task looks ids up in two sorted arrays of 9 bytes an id; a table that Spark broadcasts takes
    several times that in the driver. Beyond :data:`BROADCAST_ROWS` ids both sides are shuffled instead.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    if n_marked > BROADCAST_ROWS:
        return rows.join(marked, "doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(collected(marked.select("doc_id", F.expr("cast(2 * toxic + int(curve) as byte)").alias("mark"))))

    def look_up(asked: pd.Series) -> pd.Series:
        ids, marks = shared.value
        at = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
        return pd.Series(np.where(ids[at] == asked, marks[at], -1))

    found = rows.withColumn("mark", F.pandas_udf(look_up, "byte")("doc_id")).where("mark >= 0")
    return found.select("doc_id", "text", F.expr("int(mark div 2)").alias("toxic"), F.expr("mark % 2 = 1").alias("curve"))


def small_table(letters: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashes of ``context`` and letter, or of ``context`` and a space for any other letter, in order, and
    their log ratios; None if they are more than ``most``."""
    if (letters.agg(F.sum(F.size("seen") + 1)).first()[0] or 0) > most:
        return None
    each = F.map_concat("seen", F.create_map(F.lit(" "), F.col("other")))
    rows = letters.select("context", F.explode(each).alias("letter", "ratio"))
    run = F.pandas_udf(lambda found: pd.Series(hashed(found.tolist())), "long")(F.concat("context", "letter"))
    runs, ratios = collected(rows.select(run.alias("run"), F.col("ratio").cast("float").alias("ratio")))
    return runs, ratios


def values_in(table: tuple[np.ndarray, np.ndarray], words: list[bytes], at_once: int = 1 << 16) -> np.ndarray:
    """Values of words as in :func:`word_values`, by a small table. About ``at_once`` bytes of words are
    spelt at a time, since a letter takes about a hundred times its own space then."""
    return np.concatenate([np.empty(0), *(values_of(table, words[a:b]) for a, b in pieces(words, at_once))])


def values_of(table: tuple[np.ndarray, np.ndarray], words: list[bytes]) -> np.ndarray:
    """As :func:`values_in`, of all words at once."""
    runs, ratios = table

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # searches in ascending order stay in the processor's cache
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.minimum(np.searchsorted(runs, keys[order]), len(runs) - 1)
        known = runs[at] == keys
        return np.where(known, ratios[at], 0.0), known

    letters = Letters.of(words)
    found, known = look_up(letters.keys)
    unseen = np.flatnonzero(~known)
    found[unseen] = look_up(letters.others[unseen])[0]
    return np.add.reduceat(found.astype(float), np.cumsum(letters.sizes) - letters.sizes) / np.sqrt(letters.sizes)


def features_of(values: list[float]) -> tuple[float, float, float]:
    """A text's features from the values of its words."""
    if not values:
        return 0.0, 0.0, 0.0
    mean, top = sum(values) / len(values), max(values)
    values.remove(top)
    return mean, max(top, 0.0), max(0.0, max(values, default=0.0))


def with_features(texts: pa.Table | pa.RecordBatch, kept: int, rows: list[tuple[float, float, float]]) -> dict[str, pa.Array]:
    """The first ``kept`` columns and the features, by name."""
    found = np.array(rows, dtype=float).reshape(-1, 3).T
    return {texts.schema.names[i]: texts.column(i) for i in range(kept)} | {f"text {n}": pa.array(x) for n, x in zip(FEATURES, found)}


def text_features(docs: DataFrame, letters: DataFrame, columns: Sequence[str], most: int = MOST_RATIOS) -> DataFrame:
    """``columns`` of every row and its text's features: the mean value of its words, and the two highest.

    Every task holds the letter table if it has no more than ``most`` ratios. Otherwise texts are dealt into
    parts, and each part asks for the values of its different words once, so neither the words of all
    texts nor the letter table has to fit into one task. Both ways give the same features.
    """
    table = small_table(letters, most)
    text = F.col("text").cast("string").alias("scored text")
    features = [T.StructField(f"text {name}", T.DoubleType()) for name in FEATURES]
    if table:
        shared = docs.sparkSession.sparkContext.broadcast(table)
        rows = docs.select(*columns, text)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[bytes, float] = {}
            for b in batches:
                for start in range(0, len(b), 500):
                    some = b.slice(start, 500)
                    texts = [words_of(t) for t in some.column(len(columns)).to_pylist()]
                    if len(seen) > MOST_HELD:
                        seen.clear()
                    new = list({w for words in texts for w in words if w not in seen})
                    seen.update(zip(new, values_in(shared.value, new).tolist()))
                    yield pa.RecordBatch.from_pydict(with_features(some, len(columns), [features_of([seen[w] for w in words]) for words in texts]))

        return rows.mapInArrow(score, T.StructType([*rows.schema.fields[:-1], *features]))
    parts = deal(docs)[1]
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part")
    rows = docs.select(*columns, text, part)

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: dict[int, set[bytes]] = {}
            for text, number in zip(*(c.to_pylist() for c in b.columns)):
                found.setdefault(number, set()).update(words_of(text))
            for number, words in found.items():
                keys = [key_of(w) for w in words]
                long = [w if len(w) >= 40 else None for w in words]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(keys), pa.int32()), pa.array(keys, pa.binary()), pa.array(long, pa.binary())], names=["part", "key", "word"])

    asked = rows.select("scored text", "part").mapInArrow(different, "part int, key binary, word binary")
    asked = written(asked.groupBy("part", "key").agg(F.max("word").alias("word")), "words-of-parts")
    values = word_values(asked.groupBy("key").agg(F.max("word").alias("word")), letters)
    told = asked.select("part", "key").join(values.hint("merge"), "key").select("part", "key", "value")

    def measure(texts: pa.Table, told: pa.Table) -> pa.Table:
        value = dict(zip(told["key"].to_pylist(), told["value"].to_pylist()))
        found = [features_of([value[key_of(w)] for w in words_of(text.as_py())]) for text in texts["scored text"]]
        return pa.table(with_features(texts, len(columns), found))

    schema = T.StructType([*rows.schema.fields[: len(columns)], *features])
    return rows.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(measure, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id, toxic``) marks 1 or 0; an id marked both ways is toxic.

    All of them give the letter counts. A third of them, at most about ``most_rows`` of either class and
    chosen by a hash of their id, also fits the logistic curve from a text's features to its score,
    with features by the letter counts of the others. Without both classes every score is 0.
    """
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(None, np.zeros(3), np.ones(3), np.zeros(4))
    if len(count) < 2:
        return nothing
    part = {label: min(1 / 3, most_rows / n) for label, n in count.items()}
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    marked = marked.withColumn("curve", draw < F.when(F.col("toxic") == 1, part[1]).otherwise(part[0]))
    rows = with_marks(docs, marked, sum(count.values()))
    counts = letter_counts(rows)
    rest = counts.select("context", "letter", "base", F.col("toxic_rest").alias("toxic"), F.col("ordinary_rest").alias("ordinary")).where("toxic + ordinary > 0")
    found = text_features(written(rows.where("curve"), "curve-texts"), written(letter_ratios(rest), "letters-of-the-rest"), ["toxic"]).toPandas().to_numpy(float)
    if len(np.unique(found[:, 0])) < 2:
        return nothing
    toxic, x = found[:, 0], found[:, 1:]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weight = np.where(toxic == 1, 1 / part[1], 1 / part[0]) / 3
    return ToxicityModel(written(letter_ratios(counts), "letters"), centre, scale, logistic(np.column_stack((np.ones(len(x)), (x - centre) / scale)), toxic, weight))


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic curve, by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    shrink = penalty * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + shrink, x.T @ (weight * (y - p)) - shrink @ w)
        w += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` and ``score`` of every row: 0 to 1, higher where toxic is likelier. Null texts
    score as empty ones; rows count one by one, also if their ``doc_id`` is null or repeated."""
    columns = [c for c in columns if c != "score"]
    if model.letters is None:
        return docs.select(*columns, F.lit(0.0).alias("score"))
    terms = zip(FEATURES, model.centre.tolist(), model.scale.tolist(), model.weights[1:].tolist())
    z = sum(((F.col(f"text {name}") - centre) / scale * weight for name, centre, scale, weight in terms), F.lit(float(model.weights[0])))
    return text_features(docs, model.letters, columns).select(*columns, (1 / (1 + F.exp(-z))).alias("score"))
