"""Cohort ETL jobs: raw sheets -> events, patients and enriched plan rows.

Two flavours, as used by the trainers: the standard ETL (alias resolution, censoring-aware
labels, radionecrosis labels on plan rows) and the wide ETL (more plan columns, one row per
patient, uncensored labels, a run report).
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import cohort
from cohortspark.session import output_dir
from cohortspark.sources.tables import read_table, write_parquet


def _sheets(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# ---------------------------------------------------------------- standard ETL
def build_events(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy visit events from the visit sheet."""
    (ts,) = _sheets(spark, folder, "timeseries")
    return cohort.build_events(ts)


def build_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with covariates, censoring-aware labels and baseline performance score."""
    ind, ts = _sheets(spark, folder, "individual", "timeseries")
    return cohort.build_patients(ind, ts)


def rn_patient_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient radionecrosis labels at 180 days, 365 days and ever."""
    (ts,) = _sheets(spark, folder, "timeseries")
    events = cohort.build_events(ts)
    return cohort.rn_patient_labels(events, cohort.any_known_day(events))


def standard_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three standard ETL outputs as lazy frames: events, patients, plans_enriched."""
    ind, ts, gk = _sheets(spark, folder, "individual", "timeseries", "gkdetails")
    events = cohort.build_events(ts)
    patients = cohort.build_patients(ind, ts)
    rn = cohort.rn_patient_labels(events, cohort.any_known_day(events))
    plans, _ = cohort.standard_plans(gk, ts)
    return {"events": events, "patients": patients, "plans_enriched": cohort.attach_patient_labels(plans, rn, patients)}


def plans_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Standard enriched plan rows (lazy; nothing written)."""
    return standard_tables(spark, folder)["plans_enriched"]


def plans_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each patient of the standard plan rows: its labels and the number of its plans."""
    ind, ts, gk = _sheets(spark, folder, "individual", "timeseries", "gkdetails")
    events = cohort.build_events(ts)
    rn = cohort.rn_patient_labels(events, cohort.any_known_day(events))
    plans, _ = cohort.standard_plans(gk, ts)
    sizes = plans.groupBy("patient_identifier").agg(F.count(F.lit(1)).alias("n_plans"))
    return cohort.attach_patient_labels(sizes, rn, cohort.build_patients(ind, ts))


def cohort_etl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the standard ETL: write events, patients and plans_enriched (overwriting), and
    return the written plan rows."""
    target = os.path.join(output_dir(spark, out, folder), "standard")
    tables = standard_tables(spark, folder)
    for name, df in tables.items():
        write_parquet(df, os.path.join(target, f"{name}.parquet"))
    return spark.read.parquet(os.path.join(target, "plans_enriched.parquet"))


# ---------------------------------------------------------------- wide ETL
def wide_plan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide plan rows (lazy)."""
    gk, ts = _sheets(spark, folder, "gkdetails", "timeseries")
    return cohort.wide_plans(gk, ts)


def wide_patient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide patient table (lazy)."""
    (ind,) = _sheets(spark, folder, "individual")
    return cohort.wide_patients(ind)


def _written(spark: SparkSession, df: DataFrame, folder: str, name: str, out: str | None) -> DataFrame:
    path = os.path.join(output_dir(spark, out, folder), "wide", f"{name}.parquet")
    write_parquet(df, path)
    return spark.read.parquet(path)


def wide_etl_plans(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the wide plan table, replacing an earlier one, and return it."""
    return _written(spark, wide_plan_rows(spark, folder), folder, "plans_enriched", out)


def wide_etl_patients(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the wide patient table, replacing an earlier one, and return it."""
    return _written(spark, wide_patient_rows(spark, folder), folder, "patients", out)


def wide_report(plans: DataFrame, patients: DataFrame) -> DataFrame:
    """One-row run report: row counts and the first 120 column names of each table."""
    spark = plans.sparkSession
    return spark.createDataFrame(
        [(plans.count(), patients.count(), plans.columns[:120], patients.columns[:120])],
        "n_plans bigint, n_patients bigint, plans_cols array<string>, patients_cols array<string>",
    )


def run_wide_etl(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, str]:
    """Write the wide plan and patient tables and the JSON run report; return their paths."""
    target = os.path.join(output_dir(spark, out, folder), "wide")
    paths = {
        "plans_enriched": write_parquet(wide_plan_rows(spark, folder), os.path.join(target, "plans_enriched.parquet")),
        "patients": write_parquet(wide_patient_rows(spark, folder), os.path.join(target, "patients.parquet")),
    }
    plans = spark.read.parquet(paths["plans_enriched"])
    patients = spark.read.parquet(paths["patients"])
    report = wide_report(plans, patients)
    paths["report"] = os.path.join(target, "etl_wide_report.json")
    report.coalesce(1).write.mode("overwrite").json(paths["report"])
    return paths


def wide_etl_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the wide ETL and return its report row (read back from the written JSON)."""
    paths = run_wide_etl(spark, folder, out)
    return spark.read.schema(
        "n_plans bigint, n_patients bigint, plans_cols array<string>, patients_cols array<string>"
    ).json(paths["report"])


def first_row_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """One raw patient-sheet row per patient (the row sorting first by its columns)."""
    (ind,) = _sheets(spark, folder, "individual")
    return cohort.first_row_per_key(ind)


def nearest_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, the visit closest to the first treatment day."""
    (ts,) = _sheets(spark, folder, "timeseries")
    return cohort.nearest_visit(ts)


def report_as_json(report: DataFrame) -> str:
    """The one-row report as a JSON document (for logs and manifests)."""
    row = report.first()
    return json.dumps(row.asDict(recursive=True) if row else {}, default=str)

