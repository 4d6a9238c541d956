"""Readers and writers for cohort sheets and derived tables.

Sheets arrive as Parquet or CSV exports. CSV is read with every column as text
(no inference), so the ETL decides how each column is parsed. Writers overwrite,
so re-running a job replaces its outputs instead of appending to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw sheets and service tables the library knows by name.
SHEETS = ["individual", "timeseries", "gkdetails", "request_log", "model_terms"]

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("sent_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("center", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
        T.StructField("fill", T.DoubleType(), True),
        T.StructField("weight", T.DoubleType(), False),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name.csv``."""
    pq = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(pq):
        return pq
    csv = os.path.join(folder, f"{name}.csv")
    return csv if os.path.exists(csv) else pq


def csv_encoding(spark: SparkSession, path: str) -> str:
    """``UTF-8`` when every line of the file is valid UTF-8, else ``ISO-8859-1`` (Latin-1).

    Lines are read as raw bytes by the text source and checked in parallel; Spark's CSV
    reader would otherwise replace bad bytes silently instead of failing.
    """
    from pyspark.sql import functions as F

    bad = spark.read.text(path).where(~F.is_valid_utf8(F.col("value").cast("binary"))).limit(1).count()
    return "ISO-8859-1" if bad else "UTF-8"


def read_auto(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """Parquet when the path ends in ``.parquet``, else a CSV with a header, all text.

    CSV encoding is detected (UTF-8, falling back to Latin-1) unless given.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding or csv_encoding(spark, path))
        .csv(path)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a cohort folder."""
    return read_auto(spark, table_path(folder, name))


def read_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The service request log, cast to its declared schema."""
    df = read_table(spark, folder, "request_log")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in REQUEST_LOG_SCHEMA.fields])


def read_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed logistic model coefficients, one row per model term."""
    df = read_table(spark, folder, "model_terms")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in MODEL_TERMS_SCHEMA.fields])


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet and return the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as JSON lines (one record per row)."""
    df.write.mode("overwrite").json(path)
    return path
