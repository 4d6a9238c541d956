"""Data-quality audits of the raw sheets: repeated patients, referential gaps between
sheets, session-id fan-out, numeric text parse rates, header mappings, flag forms,
dose-band necrosis rates and fast cohort sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark import presets
from cohortspark.functions.names import col_of, mapping_frame, resolve_fuzzy, resolve_targets
from cohortspark.functions.numbers import is_strict_number, lenient_number, to_boolean
from cohortspark.plans import etl
from cohortspark.sources.tables import read_table


def duplicate_patient_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with several patient-sheet rows: row counts, distinct rows, conflicting columns."""
    ind = read_table(spark, folder, "individual")
    others = [c for c in ind.columns if c != "patient_identifier"]
    row = F.struct(*[col_of(c) for c in others])
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.to_json(F.struct(*[col_of(c) for c in ind.columns]), {"ignoreNullFields": "false"})).alias("n_distinct_rows")]
    # a column conflicts when it holds more than one value (null counting as a value)
    for i, c in enumerate(others):
        x = col_of(c)
        aggs.append(
            ((F.min(x) != F.max(x)) | ((F.count(x) > 0) & (F.count(x) < F.count(F.lit(1))))).alias(f"k{i}")
        )
    per = ind.groupBy("patient_identifier").agg(*aggs).where(F.col("n_rows") > 1)
    names = F.array(*[F.when(F.col(f"k{i}"), F.lit(c)) for i, c in enumerate(others)])
    del row
    return per.select(
        "patient_identifier",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_distinct_rows") > 1).alias("conflicting"),
        F.filter(names, lambda n: n.isNotNull()).alias("conflicting_columns"),
    )


def orphan_plan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of plan and visit rows whose session or patient cannot be matched."""
    ind = read_table(spark, folder, "individual")
    ts = read_table(spark, folder, "timeseries")
    gk = read_table(spark, folder, "gkdetails")
    patients = ind.select("patient_identifier").distinct()
    sessions = ts.where(F.col("gk_id").isNotNull()).select("gk_id").distinct()
    session_patients = ts.where(F.col("gk_id").isNotNull()).select("gk_id", F.col("patient_identifier").alias("ts_pid")).distinct()
    own = session_patients.withColumnRenamed("ts_pid", "patient_identifier").withColumn("_own", F.lit(True))
    gk_k = gk.select("patient_identifier", "gk_id")
    checks = [
        ("plan_null_gk_id", gk_k.where(F.col("gk_id").isNull())),
        ("plan_session_without_visit", gk_k.where(F.col("gk_id").isNotNull()).join(sessions, "gk_id", "left_anti")),
        ("plan_patient_unknown", gk_k.join(patients, "patient_identifier", "left_anti")),
        ("visit_patient_unknown", ts.select("patient_identifier").join(patients, "patient_identifier", "left_anti")),
        (
            "plan_patient_mismatch",
            gk_k.where(F.col("gk_id").isNotNull())
            .join(sessions, "gk_id", "left_semi")
            .join(own, ["gk_id", "patient_identifier"], "left_anti"),
        ),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("check"), "n_rows") for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gk_id_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids repeated in the visit sheet and the plan-to-visit join rows they produce."""
    ts = read_table(spark, folder, "timeseries")
    gk = read_table(spark, folder, "gkdetails")
    rep = (
        ts.where(F.col("gk_id").isNotNull())
        .groupBy("gk_id")
        .agg(F.count(F.lit(1)).alias("n_visit_rows"), F.count_distinct("visit_id").alias("n_distinct_visit_ids"))
        .where(F.col("n_visit_rows") > 1)
    )
    plans = gk.where(F.col("gk_id").isNotNull()).groupBy("gk_id").agg(F.count(F.lit(1)).alias("n_plan_rows"))
    out = rep.join(plans, "gk_id", "left").withColumn("n_plan_rows", F.coalesce("n_plan_rows", F.lit(0)).cast("bigint"))
    return out.withColumn("n_joined_rows", F.col("n_plan_rows") * F.col("n_visit_rows"))


# Text columns that hold words rather than numbers, left out of the parse audit.
NON_NUMERIC_TEXT = ["sex", "primary_cancer", "comments", "visit_class", "target_working_label"]


def lenient_number_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each numeric text column parses strictly and leniently."""
    parts = []
    for table in ("individual", "timeseries", "gkdetails"):
        df = read_table(spark, folder, table)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in NON_NUMERIC_TEXT]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            x = col_of(c)
            aggs += [
                F.count(x).alias(f"a{i}"),
                F.count_if(is_strict_number(x)).alias(f"b{i}"),
                F.count(lenient_number(x)).alias(f"c{i}"),
            ]
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"a{i}").alias("n_non_null"),
                    F.col(f"b{i}").alias("n_strict"),
                    F.col(f"c{i}").alias("n_lenient"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(
            df.agg(*aggs)
            .select(F.explode(entries).alias("e"))
            .select(F.lit(table).alias("table_name"), "e.*")
            .withColumn("n_failed", F.col("n_non_null") - F.col("n_lenient"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which plan-sheet header the standard ETL maps to each canonical plan column."""
    gk = read_table(spark, folder, "gkdetails")
    return mapping_frame(spark, resolve_targets(gk.columns, presets.PLAN_ALIASES))


def fuzzy_column_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical plan columns resolved by exact-then-substring header matching."""
    gk = read_table(spark, folder, "gkdetails")
    found = {t: resolve_fuzzy(gk.columns, a) for t, a in presets.PLAN_ALIASES.items()}
    return mapping_frame(spark, {t: v[0] for t, v in found.items()}, {t: v[1] for t, v in found.items()})


def parse_boolean_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw extracranial-disease form, its flag reading and row count."""
    ind = read_table(spark, folder, "individual")
    raw = col_of("extracranial_disease_status").cast("string")
    return ind.groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw_value", to_boolean(F.col("raw_value")).alias("flag"), "n_rows"
    )


def rn_rate_by_v12_band(spark: SparkSession, folder: str, edges=(0.0, 5.0, 10.0, 15.0)) -> DataFrame:
    """Radionecrosis rate by band of each patient's largest 12 Gy volume."""
    plans = etl.plans_enriched(spark, folder)
    per = plans.where(F.col("patient_identifier").isNotNull()).groupBy("patient_identifier").agg(
        F.max("v12_cc_largest").alias("v12"), F.max("label_rn_any").alias("rn")
    )
    per = per.where(F.col("v12").isNotNull() & F.col("rn").isNotNull() & (F.col("v12") >= edges[0]))
    band = None
    for lo, hi in zip(edges, list(edges[1:]) + [None]):
        name = f"[{_fmt(lo)}, {_fmt(hi) if hi is not None else 'inf'})"
        cond = (F.col("v12") >= lo) & ((F.col("v12") < hi) if hi is not None else F.lit(True))
        band = (band if band is not None else F).when(cond, F.lit(name))
    return per.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_patients"), F.count_if(F.col("rn") == 1).alias("n_rn")
    ).withColumn("rate", F.col("n_rn") / F.col("n_patients"))


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def approx_distinct_patients(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct patients per raw sheet (relative error ``rsd``)."""
    parts = []
    for table in ("individual", "timeseries", "gkdetails"):
        df = read_table(spark, folder, table)
        parts.append(
            df.agg(F.approx_count_distinct("patient_identifier", rsd).cast("double").alias("approx_patients")).select(
                F.lit(table).alias("table_name"), "approx_patients"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
