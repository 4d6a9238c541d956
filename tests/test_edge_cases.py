"""Cases over small rows or re-arranged copies of the sample tables."""

from pyspark.sql import functions as F

from cohortspark.functions.numbers import is_strict_number
from cohortspark.operators import cohort, stats
from cohortspark.operators import features as feature_rules
from cohortspark.plans import etl, features


def test_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",), (" 12 ",)], "x string")
    assert [r[0] for r in df.select(is_strict_number("x")).collect()] == [False, True, True]


def test_null_group_has_a_median(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, x double")
    assert {(r.g, r.median) for r in stats.exact_medians(df, ["x"], ["g"]).collect()} == {(None, 2.0), ("a", 5.0)}


def test_all_categories_have_a_place(spark):
    df = spark.range(100_050).select(F.format_string("c%07d", "id").alias("c"))
    layout = features.category_layout(df, "c", None)
    assert layout.count() == 100_050 and layout.agg(F.max("position")).first()[0] == 100_050


def test_visits_without_session_ids(spark):
    plans = spark.createDataFrame([(1, "3.5"), (2, "4")], "patient_identifier long, margin_dose string")
    visits = spark.createDataFrame([(1, 7, "-2", 3.0), (1, 8, "40", 9.0)], "`Patient Identifier` long, `Visit ID` long, `Time from GK days` string, `Num GK Targets` double")
    found, _ = cohort.standard_plans(plans, visits)
    rows = {r.patient_identifier: r.asDict() for r in found.collect()}
    assert 3.0 in rows[1].values() and 9.0 not in rows[1].values() and 3.0 not in rows[2].values()


def test_wide_tables_are_written(spark, sf001, tmp_path):
    plans = etl.wide_etl_plans(spark, sf001, str(tmp_path))
    patients = etl.wide_etl_patients(spark, sf001, str(tmp_path))
    assert plans.count() == spark.read.parquet(f"{tmp_path}/wide/plans_enriched.parquet").count() > 0
    assert patients.count() == spark.read.parquet(f"{tmp_path}/wide/patients.parquet").count() > 0


def test_label_counts_without_plans(spark):
    plans = spark.createDataFrame([], "patient_identifier long, label_rn_180d int, label_rn_365d int, label_rn_any int")
    assert [tuple(r)[1:] for r in features.label_class_counts(plans).collect()] == [(0, 0, 0, 0)] * 3


def test_ids_beyond_double_precision_stay_apart(spark):
    df = spark.createDataFrame([(2**53, None, 1.0), (2**53 + 1, None, 1.0), (None, None, None)], "a long, b string, c double")
    got = {r.column_name: (r.n_rows, r.n_non_null, r.n_distinct, r.is_constant) for r in feature_rules.column_profile(df).collect()}
    assert got == {"a": (3, 2, 2, False), "b": (3, 0, 0, False), "c": (3, 2, 1, True)}
    fill = {r.column_name: (r.n_rows, r.n_non_null, r.is_constant) for r in feature_rules.column_fill(df).collect()}
    assert fill == {c: (n, known, same) for c, (n, known, _, same) in got.items()}
