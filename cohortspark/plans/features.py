"""Feature-table jobs: plan roll-ups, the fixed-horizon design table, column profiles,
hygiene and leak reports, label counts, and what the imputer, scaler and encoder learn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark import presets
from cohortspark.operators import features, stats
from cohortspark.plans import etl
from cohortspark.session import materialize

DESIGN_BASE = ["age", "primary_histology", "extracranial_disease", "kps_pre_gk"]


def plan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Wide plan rows rolled up to one row per patient (listed sum and mean columns)."""
    return features.rollup_listed(etl.wide_plan_rows(spark, folder))


def design_table(patients: DataFrame, rollup: DataFrame, label: str, unlabelled: bool = False) -> DataFrame:
    """Patients with a known ``label`` (or all, if ``unlabelled``) and their covariates, left-joined to the roll-up."""
    if label not in presets.OS_LABELS:
        raise ValueError(f"label must be one of {presets.OS_LABELS}")
    base = patients.where(F.col(label).isNotNull() | F.lit(unlabelled)).select(
        "patient_identifier", F.col(label).cast("int").alias("label"), *DESIGN_BASE
    )
    return base.join(rollup, "patient_identifier", "left")


def os_design_table(spark: SparkSession, folder: str, label: str = "label_os_365d") -> DataFrame:
    """Training table for the fixed-horizon survival models."""
    return design_table(etl.build_patients(spark, folder), plan_rollup(spark, folder), label)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of every wide plan column."""
    return features.column_profile(etl.wide_plan_rows(spark, folder))


def prune_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plan columns the survival (dts) and extended hygiene rules drop, with the reason."""
    plans = etl.wide_plan_rows(spark, folder)
    cands = [c for c in plans.columns if c not in ("patient_identifier", "gk_id")]
    prof = features.column_fill(plans.select(*cands))
    types = {f.name: f.dataType.simpleString() for f in plans.schema.fields}
    return features.prune_reasons(prof, types, "dts").unionByName(features.prune_reasons(prof, types, "extended"))


def feature_type_split(spark: SparkSession, folder: str, label: str = "label_os_365d") -> DataFrame:
    """Numeric / categorical / unused verdict for each design-table column."""
    design = os_design_table(spark, folder, label)
    cols = [c for c in design.columns if c not in ("patient_identifier", "label")]
    kinds = features.feature_kinds(design, cols)
    return spark.createDataFrame(list(kinds.items()), "column_name string, kind string")


def leak_candidates(spark: SparkSession, folder: str) -> list[str]:
    """Columns of wide patients joined to wide plans (each once) plus person-period columns."""
    names: list[str] = []
    for c in etl.wide_patient_rows(spark, folder).columns + etl.wide_plan_rows(spark, folder).columns:
        if c not in names:
            names.append(c)
    return names + ["interval_months", "horizon_m", "y"]


def leaky_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, follow-up and id columns each trainer's leak filter removes."""
    return features.leak_report(spark, leak_candidates(spark, folder))


def label_class_counts(plans: DataFrame, labels=presets.RN_LABELS) -> DataFrame:
    """Positive/negative counts per label, by row and by patient (patient label = max); one pass.

    ``plans`` has a row for each plan, or one for each patient with the number of its plans as ``n_plans``.
    """
    known = F.col("patient_identifier").isNotNull()
    size = F.col("n_plans") if "n_plans" in plans.columns else F.lit(1)
    per_patient = plans.groupBy("patient_identifier").agg(
        *[F.max(c).alias(c) for c in labels],
        *[F.sum(F.when(F.col(c) == value, size)).alias(f"{name}_{c}") for c in labels for name, value in (("pos", 1), ("neg", 0))],
    )
    counts = [
        F.struct(
            F.lit(c).alias("label"),
            F.coalesce(F.sum(f"pos_{c}"), F.lit(0)).alias("n_pos_rows"),
            F.coalesce(F.sum(f"neg_{c}"), F.lit(0)).alias("n_neg_rows"),
            F.count_if(known & (F.col(c) == 1)).alias("n_pos_patients"),
            F.count_if(known & (F.col(c) == 0)).alias("n_neg_patients"),
        )
        for c in labels
    ]
    return per_patient.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Radionecrosis label class counts over the standard plan rows.

    Labels belong to patients, so plans are counted per patient first, and no patient with very many
    plans takes part in the join."""
    return label_class_counts(etl.plans_per_patient(spark, folder))


def choose_label(counts: list, forced: str | None = None) -> tuple[str, bool] | None:
    """Label choice: among labels with both classes (in preset order, or only ``forced``),
    the first with at least 2 positive patients; else the first, with a leak warning."""
    order = [forced] if forced else list(presets.RN_LABELS)
    by = {r["label"]: r for r in counts}
    usable = [c for c in order if c in by and by[c]["n_pos_rows"] > 0 and by[c]["n_neg_rows"] > 0]
    for c in usable:
        if by[c]["n_pos_patients"] >= 2:
            return c, False
    return (usable[0], True) if usable else None


def pick_rn_label(spark: SparkSession, folder: str) -> DataFrame:
    """The radionecrosis label to train on, with a leak warning when positives are scarce."""
    picked = choose_label(class_counts(spark, folder).collect())
    rows = [picked] if picked else []
    return spark.createDataFrame(rows, "label string, leak_warning boolean")


def numeric_columns(df: DataFrame, skip=("patient_identifier", "label")) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def text_columns(df: DataFrame, skip=("patient_identifier", "label")) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def median_fills(design: DataFrame) -> DataFrame:
    """Median fill value of every numeric design column (null when it has no value)."""
    cols = numeric_columns(design)
    med = stats.exact_medians(design, cols).select("column_name", "median")
    names = design.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(med, "column_name", "left").select("column_name", F.col("median").alias("fill_value"))


def impute_median_features(spark: SparkSession, folder: str) -> DataFrame:
    """Median imputer fill values for the design table's numeric features."""
    return median_fills(materialize(os_design_table(spark, folder, "label_os_365d")))


def impute_mode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each text feature of the design table."""
    design = os_design_table(spark, folder, "label_os_365d")
    cols = text_columns(design)
    found = stats.modes(design, cols)
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", "fill_value", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population-std scale of each numeric design feature after median filling."""
    design = materialize(os_design_table(spark, folder, "label_os_365d"))
    cols = numeric_columns(design)
    fills = stats.median_map(design, cols)
    return stats.mean_and_scale(design, cols, fills)


def category_layout(df: DataFrame, column: str, fill: str | None) -> DataFrame:
    """One-hot layout of ``column`` after filling nulls with ``fill``: categories in code-point
    order, numbered from 1, with row counts. Only the table of categories is numbered."""
    filled = F.coalesce(F.col(column), F.lit(fill)) if fill is not None else F.col(column)
    counts = df.select(filled.alias("category")).where(F.col("category").isNotNull()).groupBy("category").count()
    position = F.row_number().over(Window.orderBy("category"))
    return counts.select("category", position.alias("position"), F.col("count").alias("n_rows"))


def one_hot_histology(spark: SparkSession, folder: str) -> DataFrame:
    """Category layout of the one-hot encoding of primary histology."""
    design = os_design_table(spark, folder, "label_os_365d")
    mode = stats.modes(design, ["primary_histology"]).first()
    return category_layout(design, "primary_histology", mode["fill_value"] if mode else None)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weight of each class of the 365-day survival label."""
    return stats.balanced_weights(os_design_table(spark, folder, "label_os_365d"), "label")
