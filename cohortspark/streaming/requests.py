"""Continuous scoring of the service request log with Structured Streaming.

The log folder is read as a file stream with its declared schema. Each request is routed
and validated as in batch; invalid rows go to a quarantine sink; valid prediction and
curve requests are scored with the deployed models and appended to the output table, with
their time of arrival. The stream keeps the earliest arrival of each request as state, so a
repeat is not scored again. Only an earlier arrival with other contents, read late, is; readers
take the answers to the earliest arrival. Model terms and cohort medians are loaded once when the query starts. File sinks with
checkpoints make restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortspark.operators import requests, scoring
from cohortspark.plans import requests as request_jobs
from cohortspark.plans import scoring as curve_jobs
from cohortspark.session import materialize, output_dir
from cohortspark.sources.tables import REQUEST_LOG_SCHEMA, read_model_terms

SCORED_SCHEMA = "request_id bigint, received_at timestamp, sent_at timestamp, body string, output_name string, months int, value double"
ARRIVAL = ["received_at", "sent_at", "body"]


def request_stream(spark: SparkSession, folder: str, name: str = "request_log.parquet") -> DataFrame:
    """All files of the request log as a stream, whether ``name`` is one file or a folder of them."""
    # a pattern, unlike a plain path, may match a file as well as a folder
    return spark.readStream.schema(REQUEST_LOG_SCHEMA).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")


def new_arrivals(valid: DataFrame) -> DataFrame:
    """The log rows of ``valid`` (a parsed stream) that need an answer: for each request, and apart for
    curves and other predictions, the first one read and any earlier arrival with other contents.

    State holds the time and contents of the earliest arrival and never expires, as repeats may come
    at any time.
    """
    order = ["received", "sent", "body", "path"]
    rows = valid.select(
        "request_id",
        (F.col("route") == requests.CURVE_ROUTE).alias("is_curve"),
        F.unix_micros("received_at").alias("received"),
        F.unix_micros("sent_at").alias("sent"),
        "body",
        "path",
    )

    def earliest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = min(row for frame in frames for row in frame[order].itertuples(index=False, name=None))
        known = state.get if state.exists else None
        if known is None or first < known:
            state.update(first)
            if known is None or first[2:] != known[2:]:
                yield pd.DataFrame([(key[0], *first)], columns=["request_id", *order])

    kept = rows.groupBy("request_id", "is_curve").applyInPandasWithState(
        earliest,
        "request_id bigint, received bigint, sent bigint, body string, path string",
        "received bigint, sent bigint, body string, path string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return kept.select("request_id", F.timestamp_micros("sent").alias("sent_at"), F.timestamp_micros("received").alias("received_at"), "path", "body")


def scored_requests(parsed: DataFrame, fixed_models: dict, curve_model, medians: dict) -> DataFrame:
    """Fixed-horizon probabilities and payload survival curves as (request_id, output_name,
    months, value) rows, each with the arrival it answers."""
    parsed = parsed.withColumn("request_id", F.struct("request_id", *ARRIVAL))
    fixed = request_jobs.fixed_horizon_scores(
        parsed.where(F.col("route").isin(list(requests.FIXED_HORIZON_ROUTES))), fixed_models
    ).select("request_id", "output_name", F.lit(None).cast("int").alias("months"), F.col("probability").alias("value"))
    curves = request_jobs.payload_curve_rows(parsed.where(F.col("route") == requests.CURVE_ROUTE), curve_model, medians).select(
        "request_id", F.lit("survival").alias("output_name"), "months", F.col("survival").alias("value")
    )
    return fixed.unionByName(curves).select("request_id.*", "output_name", "months", "value")


def first_answers(scored: DataFrame) -> DataFrame:
    """Of all scored arrivals of a request the answers to the earliest, as the batch scorers give them."""
    kind = (F.col("output_name") == "survival").alias("is_curve")
    first = F.min_by(F.struct("output_name", "value"), F.struct(*ARRIVAL))
    return scored.groupBy("request_id", kind, "months").agg(first.alias("first")).select("request_id", "first.output_name", "months", "first.value")


def run_request_scoring(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    stream_folder: str | None = None,
) -> dict[str, str]:
    """Score everything available in the request stream once (``availableNow``) and return
    the output, quarantine and checkpoint paths. Re-running continues from the checkpoint.

    Arrivals that need an answer (see :func:`new_arrivals`) go to a table of their own, from which a
    second stream scores them. :func:`first_answers` reads its output, so the result does not depend
    on the order of arrival.
    """
    base = os.path.join(output_dir(spark, out, folder), "request_stream")
    names = ["arrivals", "scored", "quarantine"]
    paths = {n: os.path.join(base, n) for n in names} | {f"checkpoint_{n}": os.path.join(base, "_checkpoints", n) for n in names}
    terms = read_model_terms(spark, folder)
    fixed_models = {m: scoring.load_model(terms, m) for m, _ in requests.FIXED_HORIZON_ROUTES.values()}
    curve_model = scoring.load_model(terms, curve_jobs.CURVE_MODEL)
    rows = materialize(curve_jobs.model_rows(curve_jobs.scoring_feature_rows(spark, folder), curve_model))
    medians = {
        r["term"]: r["median"]
        for r in curve_jobs.medians_frame(spark, rows, curve_jobs.model_feature_terms(curve_model)).collect()
    }
    parsed = requests.parse_requests(request_stream(spark, stream_folder or folder))
    wanted = list(requests.FIXED_HORIZON_ROUTES) + [requests.CURVE_ROUTE]
    valid = parsed.where(F.col("valid") & F.col("route").isin(wanted))
    bad = parsed.where(~F.col("valid")).select("request_id", "received_at", "path", "body", "route", "error")
    running = [appended(new_arrivals(valid), paths, "arrivals"), appended(bad, paths, "quarantine")]
    for query in running:
        query.awaitTermination()
    arrivals = requests.parse_requests(spark.readStream.schema(REQUEST_LOG_SCHEMA).parquet(paths["arrivals"]))
    appended(scored_requests(arrivals, fixed_models, curve_model, medians), paths, "scored").awaitTermination()
    return paths


def appended(rows: DataFrame, paths: dict[str, str], name: str) -> StreamingQuery:
    """Append what the stream has now to the table ``name``, from where its checkpoint ended."""
    writer = rows.writeStream.format("parquet").option("path", paths[name]).option("checkpointLocation", paths[f"checkpoint_{name}"])
    return writer.outputMode("append").trigger(availableNow=True).start()


def score_request_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the streaming scorer over the request log and return the scored rows."""
    paths = run_request_scoring(spark, folder, out)
    return first_answers(spark.read.schema(SCORED_SCHEMA).parquet(paths["scored"]))
