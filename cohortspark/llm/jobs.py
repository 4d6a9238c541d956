"""Ready-made jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes ``(spark, folder)``, runs one operator over the whole table, and returns its result in
compact form (digests in place of long texts).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_repeats import remove_repeated_bytes
from .collocations import mine_collocations
from .hard_negatives import mine_hard_negatives
from .impact_index import top_by_impact
from .mixing import mix_sources
from .near_duplicates import near_duplicate_groups
from .packing import pack_documents
from .page_text import extract_pages
from .quality_rules import judge_quality
from .toxicity import fit_toxicity, score_toxicity
from .url_rules import judge_urls
from .vantage_trees import nearest_by_trees
from .word_repeats import remove_repeated_words

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 50-byte strings that earlier documents have."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the runs of 20 words that stand earlier in the corpus."""
    kept = remove_repeated_words(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 ids, with a checksum of each piece's ids.

    The vocabulary's rank file gives the same ids as its tokenizer file, at several times the speed.
    """
    pieces = pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """A third of all documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones outside the held-out third."""
    docs = table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels").where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to; the first of each group is kept."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return nearest_by_trees(vectors, vectors.where("vec_id % 20 = 0"))


def top_integer_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of highest integer score for every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return top_by_impact(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its url and its aliases."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh embedding takes the label after its own."""
    vectors = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), vectors.where("vec_id % 50 = 0"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are well written, by rules and by a comparison with those that are labelled so."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most."""
    return mine_collocations(table(spark, folder, "documents"))
