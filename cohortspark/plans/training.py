"""Training jobs: cross-validated logistic survival and radionecrosis classifiers and the
discrete-time survival model, with reports, saved models and out-of-fold tables.

Each job materialises its labelled rows once (with a fold column), fits one model per
fold on the other folds, scores the held-out fold, and refits on all rows. Only column
statistics, coefficients and per-fold metrics reach the driver.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark import presets
from cohortspark.functions.names import col_of
from cohortspark.operators import boosting, features, folds, metrics, scoring
from cohortspark.operators.boosting import BoostedModel
from cohortspark.operators.logistic import LogisticModel, fit_logistic, fit_logistic_sets
from cohortspark.operators.newton import ALL_ROWS
from cohortspark.plans import etl, outcomes
from cohortspark.plans import features as feature_jobs
from cohortspark.plans import scoring as curve_jobs
from cohortspark.session import materialize, output_dir
from cohortspark.sources.tables import write_parquet

SEED = 42
REPORT_SCHEMA = (
    "label string, n_samples bigint, n_features bigint, n_folds int, "
    "auc_mean double, auc_std double, aupr_mean double, brier_mean double"
)


@dataclass
class CVResult:
    oof: DataFrame
    fold_metrics: list[dict]
    n_samples: int
    n_folds: int
    final: LogisticModel | None = None


def save_json(spark: SparkSession, obj: dict, path: str) -> str:
    """Write one JSON document as a single-record JSON folder (works on shared storage)."""
    spark.createDataFrame([(json.dumps(obj, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
    return path


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def model_dir(spark: SparkSession, name: str, out: str | None = None, folder: str | None = None) -> str:
    return os.path.join(output_dir(spark, out, folder), "models", name)


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in df.groupBy(F.col(label).cast("int")).count().collect() if r[0] is not None}


def cross_validate(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    k: int,
    keys: Sequence[str],
    weighting: str = "balanced",
    skip_single_class: bool = True,
) -> CVResult:
    """Fit on the other folds and score each held-out fold; also fit on all rows.

    All k + 1 models are fitted in shared passes, in which every row is read once. A training side with a
    single class has nothing to fit: its fold is skipped, or scored with that class's smoothed share
    unless ``skip_single_class``.
    """
    spark = rows.sparkSession
    counts = {(int(r["fold"]), r["y"]): int(r["count"]) for r in rows.groupBy("fold", F.col("label").cast("int").alias("y")).count().collect()}
    sizes = {i: sum(n for (f, _), n in counts.items() if f == i) for i in range(k)}
    n = sum(counts.values())
    sides = {s: [sum(n for (f, y), n in counts.items() if f != s and y == c) for c in (0, 1)] for s in [ALL_ROWS, *range(k)]}
    usable = [s for s, side in sides.items() if min(side) > 0]
    models = fit_logistic_sets(rows, usable, numeric, categorical, weighting=weighting) if usable else {}
    if not skip_single_class:
        for s, (neg, pos) in sides.items():
            if s not in models:
                models[s] = LogisticModel([], [], {}, {}, {}, {}, {}, intercept=math.log((pos + 0.5) / (neg + 0.5)))
    folds_fitted = [i for i in range(k) if i in models]
    if not folds_fitted:
        empty = spark.createDataFrame([], T.StructType([rows.schema[c] for c in keys]).add("label", "int").add("fold", "int").add("y_pred", "double"))
        return CVResult(empty, [], n, k, models.get(ALL_ROWS))
    parts = [
        rows.where(F.col("fold") == i).select(
            *keys, F.col("label").cast("int").alias("label"), "fold", models[i].probability().alias("y_pred")
        )
        for i in folds_fitted
    ]
    oof = parts[0]
    for part in parts[1:]:
        oof = oof.unionByName(part)
    oof = materialize(oof)
    per = {int(r["fold"]): r.asDict() for r in metrics.summary_metrics(oof, "label", "y_pred", ["fold"]).collect()}
    out = []
    for i in folds_fitted:
        m = per.get(i, {})
        out.append(
            {
                "fold": i,
                "n_train": n - sizes.get(i, 0),
                "n_test": sizes.get(i, 0),
                "auc": m.get("auc"),
                "aupr": m.get("average_precision"),
                "brier": m.get("brier"),
            }
        )
    return CVResult(oof, out, n, k, models.get(ALL_ROWS))


def summarize(fold_metrics: list[dict]) -> dict:
    """Means over folds with a defined value and the population std of AUC."""

    def vals(key):
        return [m[key] for m in fold_metrics if m.get(key) is not None]

    def mean(xs):
        return sum(xs) / len(xs) if xs else None

    aucs = vals("auc")
    mu = mean(aucs)
    std = (sum((a - mu) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
    return {"auc_mean": mu, "auc_std": std, "aupr_mean": mean(vals("aupr")), "brier_mean": mean(vals("brier"))}


def split_kinds(rows: DataFrame, candidates: Sequence[str]) -> tuple[list[str], list[str]]:
    kinds = features.feature_kinds(rows, list(candidates))
    numeric = [c for c in candidates if kinds[c] == "numeric"]
    categorical = [c for c in candidates if kinds[c] == "categorical"]
    return numeric, categorical


def with_stratified_folds(rows: DataFrame, k: int, key: str = "patient_identifier") -> DataFrame:
    """Stratified folds over rows; rows get a unique row key for the hash order."""
    keyed = rows.withColumn("_row", F.monotonically_increasing_id()) if key == "_row" else rows
    return folds.stratified_folds(keyed, key, "label", k, SEED)


def save_model(
    spark: SparkSession, name: str, model: LogisticModel, manifest: dict, report: dict, out: str | None, folder: str | None = None
) -> None:
    base = model_dir(spark, name, out, folder)
    save_json(spark, json.loads(model.to_json()), os.path.join(base, "model"))
    save_json(spark, manifest, os.path.join(base, "manifest"))
    save_json(spark, report, os.path.join(base, "report"))


def _fixed_horizon(
    spark: SparkSession,
    rows: DataFrame,
    label: str,
    candidates: Sequence[str],
    floor_two: bool,
    name: str | None,
    out: str | None,
    extra_manifest: dict | None = None,
    folder: str | None = None,
) -> tuple[dict, CVResult]:
    numeric, categorical = split_kinds(rows, candidates)
    counts = class_counts(rows)
    minority = min(counts.get(0, 0), counts.get(1, 0))
    k = folds.fold_count(minority, 5, floor_two)
    if k < 2:
        raise ValueError(f"{label}: too few rows of the rarer class for cross-validation")
    # a stable row key makes the fold hash independent of partitioning
    keyed = rows.withColumn("_row", F.xxhash64(*[F.col(c) for c in rows.columns]))
    fold_rows = materialize(folds.stratified_folds(keyed, "_row", "label", k, SEED))
    cv = cross_validate(fold_rows, numeric, categorical, k, ["patient_identifier", "_row"])
    summary = summarize(cv.fold_metrics)
    final = cv.final or fit_logistic(fold_rows, numeric, categorical)
    report = {
        "label": label,
        "n_samples": cv.n_samples,
        "n_features": len(numeric) + len(categorical),
        "n_folds": k,
        **summary,
        "folds": cv.fold_metrics,
        "features": numeric + categorical,
    }
    manifest = {"features": numeric + categorical, "numeric": numeric, "categorical": categorical, "label": label, "seed": SEED, **(extra_manifest or {})}
    if name:
        save_model(spark, name, final, manifest, report, out, folder)
    return report, cv


def _report_frame(spark: SparkSession, report: dict) -> DataFrame:
    row = (
        report["label"],
        report["n_samples"],
        report["n_features"],
        report["n_folds"],
        report["auc_mean"],
        report["auc_std"],
        report["aupr_mean"],
        report["brier_mean"],
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def train_os_baseline(spark: SparkSession, folder: str, label: str = "label_os_365d", out: str | None = None) -> DataFrame:
    """Cross-validated baseline survival classifier on patient covariates."""
    patients = etl.build_patients(spark, folder)
    rows = patients.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("int"))
    cands = [c for c in patients.columns if not features.is_leaky(c, "baseline_os")]
    report, _ = _fixed_horizon(spark, rows, label, cands, False, f"os_baseline_{label}", out, folder=folder)
    return _report_frame(spark, report)


def extended_rows(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, list[str], dict[str, str]]:
    design = materialize(feature_jobs.os_design_table(spark, folder, label))
    cands = [c for c in design.columns if c not in ("patient_identifier", "label")]
    dropped = features.dropped_columns(design, "extended", cands)
    return design, [c for c in cands if c not in dropped], dropped


def train_os_extended(spark: SparkSession, folder: str, label: str = "label_os_365d", out: str | None = None) -> DataFrame:
    """Cross-validated survival classifier on covariates plus the plan roll-up."""
    design, cands, dropped = extended_rows(spark, folder, label)
    report, _ = _fixed_horizon(
        spark, design, label, cands, True, f"os_extended_{label}", out, {"dropped": dropped}, folder
    )
    return _report_frame(spark, report)


def cv_fold_report(spark: SparkSession, folder: str, label: str = "label_os_365d") -> DataFrame:
    """Per-fold metrics of the extended survival classifier; saves no model."""
    design, cands, _ = extended_rows(spark, folder, label)
    report, _ = _fixed_horizon(spark, design, label, cands, True, None, None)
    rows = [(m["fold"], m["n_train"], m["n_test"], m["auc"], m["aupr"], m["brier"]) for m in report["folds"]]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, auc double, aupr double, brier double")


def fit_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the balanced, penalised logistic fit on three fixed features."""
    design = materialize(feature_jobs.os_design_table(spark, folder, "label_os_365d"))
    feats = ["age", "kps_pre_gk", "num_gk_targets_sum"]
    model = fit_logistic(design, feats, [], tol=1e-12)
    rows = [(f, w) for f, w in zip(feats, model.coefficients)] + [("(intercept)", model.intercept)]
    return spark.createDataFrame(rows, "term string, coefficient double")


# ---------------------------------------------------------------- radionecrosis
def rn_rows(plans: DataFrame, label: str | None = None) -> tuple[DataFrame, str, bool]:
    """The ``plans`` (or patients with the number of their plans) that have the chosen label, its name, and whether it may leak."""
    plans = materialize(plans)
    picked = feature_jobs.choose_label(feature_jobs.label_class_counts(plans).collect(), label)
    if picked is None:
        raise ValueError("no radionecrosis label has both classes")
    chosen, warn = picked
    return plans.where(F.col(chosen).isNotNull()).withColumn("label", F.col(chosen).cast("int")), chosen, warn


def rn_folds(rows: DataFrame) -> tuple[DataFrame, str, int]:
    """Patient-safe stratified folds when both classes have at least 2 patients, else row folds."""
    per = rows.groupBy("patient_identifier").agg(F.max("label").alias("label"))
    pc = class_counts(per)
    k = min(5, pc.get(1, 0), pc.get(0, 0))
    if k >= 2:
        pf = folds.stratified_folds(per, "patient_identifier", "label", k, SEED).select(
            "patient_identifier", F.col("label").alias("patient_label"), "fold"
        )
        return rows.join(pf, "patient_identifier", "inner"), "grouped", k
    rc = class_counts(rows)
    k = min(5, rc.get(0, 0), rc.get(1, 0))
    keyed = rows.withColumn("_row", F.xxhash64(*[F.col(c) for c in rows.columns]))
    per_label = per.select("patient_identifier", F.col("label").alias("patient_label"))
    return folds.stratified_folds(keyed, "_row", "label", k, SEED).join(per_label, "patient_identifier", "left"), "row", k


def group_stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-safe folds for the chosen radionecrosis label, with a row-level fallback."""
    # folds of patients need a row for each of them, not all plans with their measurements
    assigned, kind, _ = rn_folds(rn_rows(etl.plans_per_patient(spark, folder))[0])
    if kind == "row":
        assigned, kind, _ = rn_folds(rn_rows(etl.plans_enriched(spark, folder))[0])
    out = assigned.select("patient_identifier", F.col("patient_label").cast("int").alias("patient_label"), "fold")
    if kind == "grouped":
        out = out.distinct()
    return out.select("*", F.lit(kind).alias("cv_kind"), F.lit(kind == "row").alias("leak_warning"))


def train_rn(spark: SparkSession, folder: str, label: str | None = None, out: str | None = None) -> DataFrame:
    """Plan-level radionecrosis classifier with automatic label choice and patient-safe folds."""
    rows, chosen, warn = rn_rows(etl.plans_enriched(spark, folder), label)
    cands = [c for c in rows.columns if c != "label" and not features.is_leaky(c, "rn")]
    all_null = features.dropped_columns(rows, "all_missing", cands)
    cands = [c for c in cands if c not in all_null]
    numeric, categorical = split_kinds(rows, cands)
    assigned, kind, k = rn_folds(rows)
    assigned = materialize(assigned.withColumn("_row", F.monotonically_increasing_id()))
    cv = cross_validate(assigned, numeric, categorical, k, ["patient_identifier", "_row"])
    s = summarize(cv.fold_metrics)
    leak = warn or kind == "row"
    n_pos_patients = assigned.where(F.col("label") == 1).select("patient_identifier").distinct().count()
    final = cv.final or fit_logistic(assigned, numeric, categorical)
    report = {"label": chosen, "cv_kind": kind, "leak_warning": leak, "n_samples": cv.n_samples, "n_pos_patients": n_pos_patients, **s, "folds": cv.fold_metrics, "features": numeric + categorical}
    save_model(spark, f"rn_{chosen}", final, {"features": numeric + categorical, "label": chosen, "seed": SEED}, report, out, folder)
    return spark.createDataFrame(
        [(chosen, kind, leak, cv.n_samples, n_pos_patients, s["auc_mean"], s["aupr_mean"], s["brier_mean"])],
        "label string, cv_kind string, leak_warning boolean, n_samples bigint, n_pos_patients bigint, auc_mean double, aupr_mean double, brier_mean double",
    )


# ---------------------------------------------------------------- discrete-time survival
def dts_rows(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    """Person-period rows (``at_risk`` or ``cumulative``) joined to the scoring feature rows."""
    if mode == "at_risk":
        pp = outcomes.person_period_at_risk(spark, folder)
    elif mode == "cumulative":
        pp = outcomes.person_period_cumulative(spark, folder)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    rows = curve_jobs.scoring_feature_rows(spark, folder)
    return pp.join(rows, "patient_identifier", "inner")


def dts_features(rows: DataFrame, min_nonnull_frac: float = 0.05) -> tuple[list[str], dict[str, str]]:
    """Numeric, non-leaky columns (minus keys and ``horizon_m``) plus ``interval_months``,
    less what the survival hygiene rule drops on all rows."""
    numeric = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType)]
    keys = {"patient_identifier", "gk_id", "horizon_m", "y", "interval_months"}
    cands = [c for c in numeric if c not in keys and not features.is_leaky(c, "dts")]
    cands = sorted(set(cands)) + ["interval_months"]
    dropped = features.dropped_columns(rows, "dts", cands, min_nonnull_frac)
    return [c for c in cands if c not in dropped], dropped


def _dts_fit(rows: DataFrame, feats: list[str], mode: str, folds_wanted: int) -> tuple[DataFrame, int, LogisticModel | None]:
    labelled = rows.where(F.col("y").isNotNull()).withColumn("label", F.col("y").cast("int"))
    n_patients = labelled.select("patient_identifier").distinct().count()
    if n_patients < 2:
        raise ValueError("grouped folds need at least 2 patients")
    k = max(2, min(folds_wanted, n_patients))
    groups = folds.grouped_folds(labelled, "patient_identifier", k, SEED).select("patient_identifier", "fold")
    assigned = materialize(labelled.join(groups, "patient_identifier", "inner"))
    weighting = "balanced" if mode == "cumulative" else "none"
    cv = cross_validate(assigned, feats, [], k, ["patient_identifier", "horizon_m"], weighting, skip_single_class=False)
    return cv.oof.select("patient_identifier", "horizon_m", F.col("label").alias("y"), "y_pred"), k, cv.final


def train_os_dts(
    spark: SparkSession,
    folder: str,
    mode: str = "at_risk",
    min_nonnull_frac: float = 0.05,
    folds: int = 5,
    out: str | None = None,
) -> DataFrame:
    """Discrete-time survival model with patient-grouped folds; writes the out-of-fold
    table, model bundle, feature manifest and metrics, and returns the out-of-fold rows."""
    rows = materialize(dts_rows(spark, folder, mode))
    feats, dropped = dts_features(rows, min_nonnull_frac)
    oof, k, final = _dts_fit(rows, feats, mode, folds)
    base = model_dir(spark, "os_dts", out, folder)
    oof_path = write_parquet(oof, os.path.join(base, "oof"))
    oof_back = spark.read.parquet(oof_path)
    pooled = metrics.summary_metrics(oof_back, "y", "y_pred").first()
    if final is None:
        labelled = rows.where(F.col("y").isNotNull()).withColumn("label", F.col("y").cast("int"))
        final = fit_logistic(labelled, feats, [], weighting="balanced" if mode == "cumulative" else "none")
    manifest = {
        "features": feats,
        "intervals": list(presets.HORIZON_MONTHS),
        "dropped": dropped,
        "mode": mode,
        "seed": SEED,
        "C": 1.0,
        "min_nonnull_frac": min_nonnull_frac,
        "folds": k,
    }
    report = {"pooled_auc": pooled["auc"] if pooled else None, "brier": pooled["brier"] if pooled else None, "n_rows": pooled["n"] if pooled else 0}
    save_model(spark, "os_dts", final, manifest, report, out, folder)
    return oof_back


def os_dts_manifest(spark: SparkSession, folder: str, out: str | None = None) -> dict:
    """Manifest of the saved survival model; trains one with default settings only if none exists."""
    path = os.path.join(model_dir(spark, "os_dts", out, folder), "manifest")
    try:
        return load_json(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    train_os_dts(spark, folder, out=out)
    return load_json(spark, path)


def curves_by_saved_model(rows: DataFrame, saved: LogisticModel) -> tuple[DataFrame, list[str]]:
    """``patient_identifier`` with month-ordered ``hazard`` and ``survival`` by a saved survival model,
    and the model's features that ``rows`` lack. Absent, text and null values take the saved fill."""
    terms = [scoring.Term(scoring.INTERCEPT, None, None, None, saved.intercept)]
    terms += [
        scoring.Term(c, saved.means.get(c), saved.scales.get(c), saved.medians.get(c) or 0.0, w) for c, w in zip(saved.numeric, saved.coefficients)
    ]
    missing = [c for c in saved.numeric if c not in (*rows.columns, scoring.INTERVAL_TERM)]
    curves = scoring.curve_arrays(rows, scoring.LinearModel("os_dts", tuple(terms)), {})
    return curves.select("patient_identifier", "hazard", "survival"), missing


def saved_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each stored patient, with the roll-up of its plan rows if there is a plan sheet."""
    rows = etl.wide_patient_rows(spark, folder)
    try:
        plans = features.rollup_by_name(etl.wide_plan_rows(spark, folder), is_sum=features.sums_by_part_of_name)
        return rows.join(plans, "patient_identifier", "left")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    return rows


def score_saved_os_dts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Survival curve of every stored patient by the model that :func:`train_os_dts` saved.

    Patients without plan rows, or all of them if there is no plan sheet, are scored by their
    other features. Also writes one JSON record per patient and the list of absent features.
    """
    os_dts_manifest(spark, folder, out)
    base = model_dir(spark, "os_dts", out, folder)
    saved = LogisticModel(**load_json(spark, os.path.join(base, "model")))
    rows = saved_model_rows(spark, folder)
    curves, missing = curves_by_saved_model(rows, saved)
    save_json(spark, {"missing_features": missing}, os.path.join(base, "scoring"))
    records = curve_jobs.write_curves(curves, os.path.join(base, "curves"))
    kind = rows.schema["patient_identifier"].dataType
    return scoring.explode_curves(records.withColumn("patient_identifier", F.col("patient_id").cast(kind)), ["patient_identifier"])


def reevaluate_os_dts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refit a saved survival model's recipe over 5 grouped folds and report pooled AUC;
    the trainer's own report is left untouched."""
    base = model_dir(spark, "os_dts", out, folder)
    manifest = os_dts_manifest(spark, folder, out)
    rows = materialize(dts_rows(spark, folder, manifest.get("mode", "at_risk")))
    feats = list(manifest["features"])
    aligned = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in feats if c not in rows.columns])
    oof, k, _ = _dts_fit(aligned, feats, manifest.get("mode", "at_risk"), 5)
    oof = materialize(oof)
    m = metrics.summary_metrics(oof, "y", "y_pred").first()
    n_patients = oof.select("patient_identifier").distinct().count()
    result = {"n_rows": m["n"] if m else 0, "n_patients": n_patients, "n_folds": k, "pooled_auc": m["auc"] if m else None}
    save_json(spark, result, os.path.join(base, "reevaluation"))
    return spark.createDataFrame([(result["n_rows"], n_patients, k, result["pooled_auc"])], "n_rows bigint, n_patients bigint, n_folds int, pooled_auc double")


def stratified_folds(spark: SparkSession, folder: str, label: str = "label_os_365d") -> DataFrame:
    """Class-balanced folds over wide-ETL patients for ``label``."""
    pat = etl.wide_patient_rows(spark, folder).select("patient_identifier", F.col(label).cast("int").alias("label"))
    counts = class_counts(pat)
    k = folds.fold_count(min(counts.get(0, 0), counts.get(1, 0)), 5, True)
    return folds.stratified_folds(pat, "patient_identifier", "label", k, SEED)


def grouped_folds(spark: SparkSession, folder: str, n_folds: int = 5) -> DataFrame:
    """Patient-grouped, size-balanced folds over labelled at-risk person-period rows."""
    pp = outcomes.person_period_at_risk(spark, folder).where(F.col("y").isNotNull())
    n_patients = pp.select("patient_identifier").distinct().count()
    if n_patients < 2:
        raise ValueError("grouped folds need at least 2 patients")
    k = max(2, min(n_folds, n_patients))
    return folds.grouped_folds(pp, "patient_identifier", k, SEED)


# ---------------------------------------------------------------- boosted trees
MONOTONE = {"age": 1, "kps_pre_gk": -1}


def with_row_folds(design: DataFrame) -> tuple[DataFrame, int]:
    """The extended trainer's folds over its rows, and their number."""
    counts = class_counts(design)
    k = folds.fold_count(min(counts.get(0, 0), counts.get(1, 0)), 5, True)
    keyed = design.withColumn("_row", F.xxhash64(*[F.col(c) for c in design.columns]))
    return materialize(folds.stratified_folds(keyed, "_row", "label", k, SEED)), k


def boosted_rows(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, list[str], int]:
    """The extended trainer's rows with its folds, its numeric features, and the number of folds."""
    design, cands, _ = extended_rows(spark, folder, label)
    numeric, _ = split_kinds(design, cands)
    rows, k = with_row_folds(design)
    return rows, numeric, k


def boosted_folds(rows: DataFrame, features: Sequence[str], k: int, tree_grid: Sequence[int]) -> tuple[BoostedModel, DataFrame]:
    """The model of all rows, and each held-out fold's metrics by tree count (``fold, n_trees, auc, ...``).
    All counts are prefixes of one fit. Folds whose training side has one class are skipped."""
    sides = {(r["fold"], r["label"]) for r in rows.select("fold", "label").distinct().collect()}
    usable = [i for i in range(k) if {y for f, y in sides if f != i} == {0, 1}]
    models = boosting.fit_boosted_sets(rows, features, max(tree_grid), usable, MONOTONE)
    scored = rows.where(F.col("fold").isin(usable)).select("fold", "label", *map(col_of, features))
    held_out = boosting.score_sets(scored, models, F.col("fold"), tree_grid, "risks")
    n_trees = F.get(F.array(*[F.lit(n) for n in tree_grid]), "at")
    long = held_out.select("fold", "label", F.posexplode("risks").alias("at", "risk")).withColumn("n_trees", n_trees)
    return models[boosting.ALL_ROWS], materialize(metrics.summary_metrics(long, "label", "risk", ["fold", "n_trees"]))


def train_os_boosted(
    spark: SparkSession, folder: str, label: str = "label_os_365d", tree_grid: Sequence[int] = tuple(boosting.TREE_GRID), out: str | None = None
) -> DataFrame:
    """Cross-validated boosted trees whose risk never falls with age and never rises with the performance
    score. Each fold's tree count is the one of best held-out AUC; the saved model takes their median."""
    rows, numeric, k = boosted_rows(spark, folder, label)
    model, by_count = boosted_folds(rows, numeric, k, tree_grid)
    chosen = boosting.select_rounds(by_count)
    best = chosen.join(by_count, (chosen["fold"] == by_count["fold"]) & (chosen["best_trees"] == by_count["n_trees"]))
    per_fold = [r.asDict() for r in best.select(chosen["fold"], "best_trees", "final_trees", "auc", F.col("average_precision").alias("aupr"), "brier").orderBy("fold").collect()]
    n_trees = per_fold[0]["final_trees"] if per_fold else boosting.MIN_TREES
    model.trees = model.trees[:n_trees]
    report = {"label": label, "n_samples": rows.count(), "n_features": len(numeric), "n_folds": k, **summarize(per_fold), "n_trees": n_trees, "folds": per_fold}
    base = model_dir(spark, f"os_boosted_{label}", out, folder)
    save_json(spark, model.to_dict(), os.path.join(base, "model"))
    save_json(spark, {"features": numeric, "monotone": MONOTONE, "label": label, "n_trees": n_trees, "seed": SEED}, os.path.join(base, "manifest"))
    save_json(spark, report, os.path.join(base, "report"))
    columns = ["label", "n_samples", "n_features", "n_folds", "auc_mean", "auc_std", "aupr_mean", "brier_mean", "n_trees"]
    return spark.createDataFrame([tuple(report[c] for c in columns)], REPORT_SCHEMA + ", n_trees int")


def select_boosting_rounds(spark: SparkSession, folder: str, label: str = "label_os_365d", tree_grid: Sequence[int] = tuple(boosting.TREE_GRID)) -> DataFrame:
    """The tree count of best held-out AUC in each fold, and the final count that follows from them."""
    rows, numeric, k = boosted_rows(spark, folder, label)
    return boosting.select_rounds(boosted_folds(rows, numeric, k, tree_grid)[1])


def envelope_scores(rows: DataFrame, model: BoostedModel, steps: int = 6, keys: Sequence[str] = ("patient_identifier",)) -> DataFrame:
    """Score every row at quantiles of age and performance score, lowest and highest included, and
    take the monotone envelope of a model without directions. Missing values take the model's median."""
    shares = [i / steps for i in range(steps + 1)]
    own = {c: F.coalesce(F.col(c).cast("double"), F.lit(model.medians.get(c) or 0.0)) for c in MONOTONE}
    ends = rows.agg(*[F.percentile(x, F.array(*map(F.lit, shares))).alias(c) for c, x in own.items()]).first()
    grid = [(a, k) for a in sorted(set(ends["age"])) for k in sorted(set(ends["kps_pre_gk"]))]
    known = rows.withColumn("_rid", F.monotonically_increasing_id()).select("*", own["age"].alias("own_age"), own["kps_pre_gk"].alias("own_kps"))
    kept = ["_rid", *keys, "age", "kps_pre_gk"]
    scored = model.score(known.select(*map(col_of, dict.fromkeys([*kept, "own_age", "own_kps", *model.features]))), "raw_risk")
    kept += ["raw_risk"]
    risks = boosting.score_grid(scored, model, [dict(zip(MONOTONE, point)) for point in grid], "risks", [*kept, "own_age", "own_kps"])
    points = F.array(*[F.struct(F.lit(a).alias("grid_age"), F.lit(k).alias("grid_kps")) for a, k in grid])
    each = risks.select(*kept, "own_age", "own_kps", F.explode(F.arrays_zip(points.alias("point"), F.col("risks").alias("risk"))).alias("at"))
    expanded = each.select(*kept, "own_age", "own_kps", "at.point.*", "at.risk")
    env = boosting.monotone_envelope(expanded, kept, "own_age", "own_kps", "grid_age", "grid_kps")
    return env.select(*keys, "age", "kps_pre_gk", "raw_risk", "lower", "upper", "monotone_risk")


def monotone_risk_envelope(spark: SparkSession, folder: str, label: str = "label_os_365d", n_trees: int = boosting.MIN_TREES) -> DataFrame:
    """365-day risk of every design-table row by trees without directions, made monotone in age (rising)
    and performance score (falling) by an envelope over a grid of both."""
    rows, numeric, _ = boosted_rows(spark, folder, label)
    return envelope_scores(rows, boosting.fit_boosted_sets(rows, numeric, n_trees)[boosting.ALL_ROWS])
