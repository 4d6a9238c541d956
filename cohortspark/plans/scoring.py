"""Curve-service jobs over the whole stored cohort: per-patient feature rows, cohort
medians, survival curves from the deployed monthly model, exports, summaries, patient
listings and the deployed model's discrimination and calibration."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.operators import features, metrics, scoring, stats
from cohortspark.operators.labels import dead_by, histology_group
from cohortspark.plans import etl
from cohortspark.presets import HORIZON_MONTHS
from cohortspark.session import materialize, output_dir
from cohortspark.sources.tables import read_model_terms, write_json

CURVE_MODEL = "os_dts"


def feature_rows(patients: DataFrame, plans: DataFrame) -> DataFrame:
    """One scoring row per stored patient: wide patient columns plus the name-rule plan roll-up."""
    return patients.join(features.rollup_by_name(plans), "patient_identifier", "left")


def scoring_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient feature rows the curve service scores."""
    return feature_rows(etl.wide_patient_rows(spark, folder), etl.wide_plan_rows(spark, folder))


def numeric_columns(df: DataFrame) -> set[str]:
    """Columns with a numeric type; text columns are not model inputs (a text histology is
    treated as missing, so its fill applies)."""
    return {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}


def model_feature_terms(model: scoring.LinearModel) -> list[str]:
    return [t.name for t in model.features if t.name != scoring.INTERVAL_TERM]


def medians_frame(spark: SparkSession, rows: DataFrame, terms: list[str], approximate: bool = False) -> DataFrame:
    """Median of each term's column over ``rows`` (null when absent or without values)."""
    have = [t for t in terms if t in numeric_columns(rows)]
    names = spark.createDataFrame([(t,) for t in terms], "term string")
    if not have:
        return names.withColumn("median", F.lit(None).cast("double"))
    found = stats.approx_medians(rows, have) if approximate else stats.exact_medians(rows, have)
    found = found.select(F.col("column_name").alias("term"), "median")
    return names.join(found, "term", "left")


def cohort_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cohort medians of the survival model's features."""
    model = scoring.load_model(read_model_terms(spark, folder), CURVE_MODEL)
    return medians_frame(spark, materialize(model_rows(scoring_feature_rows(spark, folder), model)), model_feature_terms(model))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate cohort medians (rank error well inside 1 %) for very large cohorts."""
    model = scoring.load_model(read_model_terms(spark, folder), CURVE_MODEL)
    return medians_frame(spark, model_rows(scoring_feature_rows(spark, folder), model), model_feature_terms(model), approximate=True)


def model_rows(rows: DataFrame, model: scoring.LinearModel, keep=("patient_identifier",)) -> DataFrame:
    """Only the key and the numeric columns the model reads (unused roll-ups are pruned)."""
    num = numeric_columns(rows)
    return rows.select(*keep, *[t for t in model_feature_terms(model) if t in num and t not in keep])


def scoring_context(spark: SparkSession, folder: str) -> tuple[DataFrame, scoring.LinearModel, dict]:
    """Feature rows, the curve model and its cohort medians (collected: one number per term)."""
    model = scoring.load_model(read_model_terms(spark, folder), CURVE_MODEL)
    rows = materialize(model_rows(scoring_feature_rows(spark, folder), model))
    med = {r["term"]: r["median"] for r in medians_frame(spark, rows, model_feature_terms(model)).collect()}
    return rows, model, med


def curves_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Stored patients with month-ordered ``hazard`` and ``survival`` arrays."""
    rows, model, med = scoring_context(spark, folder)
    return scoring.curve_arrays(rows, model, med).select("patient_identifier", "hazard", "survival")


def score_curves_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curve of every stored patient: one row per patient and month."""
    return scoring.explode_curves(curves_wide(spark, folder), ["patient_identifier"])


def score_curves_without_plans(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Survival curve of every stored patient by the deployed model, where no plan or visit sheet exists.

    Terms made from plans take their fill. A model with a term that lacks its centre or scale gives
    null curves. Also writes the terms that no patient has a value for, as ``terms_without_values``.
    """
    model = scoring.load_model(read_model_terms(spark, folder), CURVE_MODEL)
    rows = materialize(model_rows(etl.wide_patient_rows(spark, folder), model))
    medians = materialize(medians_frame(spark, rows, model_feature_terms(model)))
    write_json(medians.where("median is null").select("term"), os.path.join(output_dir(spark, out, folder), "terms_without_values"))
    curves = scoring.curve_arrays(rows, model, {r["term"]: r["median"] for r in medians.collect()})
    if any(t.center is None or t.scale is None for t in model.features):
        nothing = F.transform("hazard", lambda _: F.lit(None).cast("double"))
        curves = curves.withColumns({"hazard": nothing, "survival": nothing})
    return scoring.explode_curves(curves, ["patient_identifier"])


def write_curves(curves: DataFrame, path: str) -> DataFrame:
    """Write one JSON record of parallel month-ordered arrays per patient and return the records."""
    rec = curves.select(
        F.col("patient_identifier").cast("string").alias("patient_id"),
        F.array(*[F.lit(m) for m in HORIZON_MONTHS]).alias("months"),
        "hazard",
        "survival",
        F.transform("survival", lambda s: F.lit(1.0) - s).alias("cum_mortality"),
    )
    rec.write.mode("overwrite").json(path)
    return curves.sparkSession.read.schema(
        "patient_id string, months array<int>, hazard array<double>, survival array<double>, cum_mortality array<double>"
    ).json(path)


def export_curves_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each stored patient's curve as one JSON record; return the records."""
    return write_curves(curves_wide(spark, folder), os.path.join(output_dir(spark, out, folder), "curves"))


def cohort_curve_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median predicted survival by histology and month over the stored cohort."""
    curves = materialize(score_curves_existing(spark, folder))
    hist = etl.wide_patient_rows(spark, folder).select("patient_identifier", histology_group().alias("histology"))
    joined = curves.join(hist, "patient_identifier", "inner")
    agg = joined.groupBy("histology", "months").agg(
        F.count(F.lit(1)).alias("n_patients"), F.avg("survival").alias("mean_survival")
    )
    med = stats.exact_medians(joined, ["survival"], group_by=["histology", "months"]).select(
        "histology", "months", F.col("median").alias("median_survival")
    )
    return stats.join_groups(agg, med, ["histology", "months"], "left")


def whatif_kps_curves(spark: SparkSession, folder: str, scores=(50, 60, 70, 80, 90, 100), month: int = 12) -> DataFrame:
    """Each stored patient's survival at ``month`` if their performance score were each of ``scores``."""
    rows, model, med = scoring_context(spark, folder)
    grid = rows.select("*", F.explode(F.array(*[F.lit(int(k)) for k in scores])).alias("kps"))
    curves = scoring.curve_arrays(grid, model, med, overrides={"kps_pre_gk": F.col("kps").cast("double")})
    idx = HORIZON_MONTHS.index(month)
    return curves.select("patient_identifier", "kps", F.col("survival")[idx].alias("survival_12m"))


def _ranked_ids(ids: DataFrame, limit: int) -> DataFrame:
    top = ids.orderBy("patient_identifier").limit(int(limit))
    return top.select(
        F.row_number().over(Window.orderBy("patient_identifier")).cast("int").alias("rank"),
        F.col("patient_identifier").cast("string").alias("patient_id"),
    )


def list_patients(spark: SparkSession, folder: str, limit: int = 200) -> DataFrame:
    """First ``limit`` stored patient ids in ascending order, ranked from 1."""
    ids = etl.wide_patient_rows(spark, folder).select("patient_identifier").distinct()
    return _ranked_ids(ids, limit)


def list_scoreable_patients(spark: SparkSession, folder: str, limit: int = 200) -> DataFrame:
    """As ``list_patients``, over patients whose eight hazards are all finite numbers."""
    curves = curves_wide(spark, folder)
    finite = F.forall("hazard", lambda h: h.isNotNull() & ~F.isnan(h) & (F.abs(h) != F.lit(float("inf"))))
    ok = curves.where(finite).select("patient_identifier").distinct()
    if not ok.take(1):
        return list_patients(spark, folder, limit)
    return _ranked_ids(ok, limit)


def service_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded-table sizes, model feature count and how many features have a cohort median."""
    model = scoring.load_model(read_model_terms(spark, folder), CURVE_MODEL)
    rows = model_rows(scoring_feature_rows(spark, folder), model)
    n_patients = etl.wide_patient_rows(spark, folder).count()
    n_plans = etl.wide_plan_rows(spark, folder).count()
    meds = medians_frame(spark, rows, model_feature_terms(model))
    n_med = meds.where(F.col("median").isNotNull()).count()
    return spark.createDataFrame(
        [(n_patients, n_plans, len(model.features), n_med, list(HORIZON_MONTHS))],
        "n_patients bigint, n_plan_rows bigint, n_features bigint, n_features_with_median bigint, intervals array<int>",
    )


def scored_outcomes(spark: SparkSession, folder: str, month: int = 12) -> DataFrame:
    """Patients with cumulative mortality ``p`` at ``month`` and observed ``y`` dead by then."""
    curves = score_curves_existing(spark, folder).where(F.col("months") == month)
    pat = etl.wide_patient_rows(spark, folder)
    y = pat.select("patient_identifier", dead_by(F.col("days_to_death_from_gk"), F.col("total_fu_time"), month).alias("y"))
    return curves.join(y, "patient_identifier", "inner").select(
        "patient_identifier", F.col("cum_mortality").alias("p"), "y"
    ).where(F.col("y").isNotNull())


def roc_points_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of the deployed model's 12-month mortality against the 12-month outcome."""
    return metrics.roc_points(scored_outcomes(spark, folder), "y", "p")


def fixed_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, average precision and Brier score of the deployed model at 12 months."""
    return metrics.summary_metrics(scored_outcomes(spark, folder), "y", "p")


def auc_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of cumulative mortality at 6, 12 and 24 months against the wide ETL's labels."""
    pairs = [("label_os_180d", 6), ("label_os_365d", 12), ("label_os_any", 24)]
    curves = score_curves_existing(spark, folder).where(F.col("months").isin([m for _, m in pairs]))
    pat = etl.wide_patient_rows(spark, folder)
    label_rows = pat.select(
        "patient_identifier",
        F.explode(F.array(*[F.struct(F.lit(l).alias("label"), F.lit(m).alias("months"), F.col(l).alias("y")) for l, m in pairs])).alias("x"),
    ).select("patient_identifier", "x.label", "x.months", "x.y")
    scored = label_rows.join(curves, ["patient_identifier", "months"], "inner").select(
        "label", "months", "y", F.col("cum_mortality").alias("p")
    )
    return metrics.summary_metrics(scored, "y", "p", group_by=["label", "months"]).select(
        "label", F.col("months").cast("int").alias("months"), "n", "auc"
    )
