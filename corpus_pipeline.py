"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the corpus tables, and returns rows with the columns of
``documents``; the last returns pieces of sequences. :func:`run` writes each result and reads it
back, so that a failure costs one stage at most.

Every stage keeps further columns, whatever their names. Null and empty texts pass the first three
stages, and each row counts by itself, also if its id is null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.mixing import mix_sources
from cohortspark.llm.near_duplicates import near_duplicate_groups
from cohortspark.llm.packing import pack_documents
from cohortspark.llm.storage import written
from cohortspark.llm.toxicity import fit_toxicity, score_toxicity
from cohortspark.llm.word_repeats import remove_repeated_words


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, text, source`` of every row, and the whole of it as ``row``.

    Where ids are null or repeat, the rows are numbered in the order of their ids and texts instead, so
    that each counts by itself.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return rows
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    return written(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.7, by a model of the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return score_toxicity(rows, model, ["row"]).where("score < 0.7").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id."""
    rows = with_own_ids(docs)
    dropped = written(near_duplicate_groups(rows).where("doc_id != component_id").select("doc_id"), "dropped-documents")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of 20 words that stand earlier; texts without any stay as they are."""
    rows = with_own_ids(docs)
    changed = remove_repeated_words(rows).where("n_removed > 0").select("doc_id", "kept")
    text = F.coalesce("kept", "text")
    row = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return rows.join(changed, "doc_id", "left").select(row.alias("row")).select("row.*").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in its order; those without words are not taken."""
    rows = with_own_ids(docs)
    taken = mix_sources(rows).where("taken > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), (F.col("taken") / F.col("size")).cast("int") - 1)))
    times = taken.select("doc_id", (F.col("finish") + F.col("turn") * F.col("source_size") / F.col("target")).alias("finish"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = rows.select("doc_id", "row").join(times, "doc_id").repartitionByRange(parts, "finish", "doc_id")
    return mixed.sortWithinPartitions("finish", "doc_id").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
