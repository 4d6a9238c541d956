"""All survival models on the same patients, and curves without plan sheets."""

import shutil

import pytest
from pyspark.sql import functions as F

from cohortspark.plans import scoring


def test_curves_need_no_plan_or_visit_sheet(spark, sf001, tmp_path):
    for name in ("individual", "model_terms"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    out = str(tmp_path / "out")
    got = scoring.score_curves_without_plans(spark, str(tmp_path), out).toPandas()
    assert len(got) == 8 * got["patient_identifier"].nunique() and got["survival"].between(0, 1).all()
    assert (got.sort_values("months").groupby("patient_identifier")["survival"].diff().dropna() <= 0).all()
    absent = {r["term"] for r in spark.read.json(f"{out}/terms_without_values").collect()}
    assert "primary_histology" in absent and "age" not in absent
    # patients with the same values have the same curve
    rows = scoring.etl.wide_patient_rows(spark, str(tmp_path)).select("patient_identifier", "age", "extracranial_disease", "kps_pre_gk").toPandas()
    both = got.merge(rows, on="patient_identifier").groupby(["age", "extracranial_disease", "kps_pre_gk", "months"], dropna=False)["survival"]
    assert (both.max() - both.min()).max() < 1e-12


def test_terms_without_centre_give_null_curves(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/individual.parquet", tmp_path)
    terms = spark.read.parquet(f"{sf001}/model_terms.parquet")
    terms.withColumn("center", F.when(F.col("term") != "age", F.col("center"))).write.parquet(str(tmp_path / "model_terms.parquet"))
    got = scoring.score_curves_without_plans(spark, str(tmp_path), str(tmp_path / "out"))
    assert got.where("hazard is not null or survival is not null or cum_mortality is not null").count() == 0 < got.count()
