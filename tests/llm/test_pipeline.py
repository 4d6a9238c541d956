"""Each stage over small rows that the tests build, with repeated ids and columns of clashing names."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, finish string, row int, size int"


def documents(spark, texts):
    """``texts`` holds ids and texts; the further columns are made up."""
    rows = [(i, t, "en", "ab"[n % 2], len(t or ""), 9.0, "k", "f", n, n) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "lo", "mi", "ten"]) for _ in range(4)) for _ in range(n))


def test_toxic_documents_go(spark, tmp_path):
    rng = random.Random(1)
    texts = [(i, prose(rng, 40) + " zorgu" * (i % 2)) for i in range(300)]  # an invented insult
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, [*texts, (None, None), (0, texts[0][1])])
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema.names == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [*range(0, 300, 2), 300, 301]


def test_one_of_each_group_stays(spark, tmp_path):
    rng = random.Random(2)
    a, b, c = (prose(rng, 100) for _ in range(3))
    docs = documents(spark, [(5, a), (7, a + " end"), (7, b), (None, c), (None, None), (9, b)])
    kept = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r["row"] for r in kept.collect()) == [0, 2, 3, 4]


def test_repeated_passages_go(spark, tmp_path):
    rng = random.Random(3)
    a, b, c = (prose(rng, 30) for _ in range(3))
    docs = documents(spark, [(1, a), (2, f"{b}  {a}"), (2, c), (3, None)])
    kept = {r["row"]: r for r in pipeline.drop_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert [kept[i]["text"] for i in range(4)] == [a, b, c, None]
    assert kept[1]["n_chars"] == len(b) and kept[1]["kept"] == "k"


@pytest.mark.parametrize("ids", [list(range(400)), [i // 2 for i in range(400)]])
def test_mix_takes_rows_as_often_as_it_says(spark, tmp_path, ids):
    docs = documents(spark, [(i, "w " * (n % 7)) for n, i in enumerate(ids)])
    mixed = pipeline.mix(spark, docs, str(tmp_path)).toPandas()
    assert list(mixed.columns) == docs.columns and mixed.groupby("row").size().max() <= 2
    words = mixed["text"].str.count("w").sum()
    assert words == pytest.approx(1.5 * sum(n % 7 for n in range(400)), abs=12)
