import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import stats
from cohortspark.plans import etl, training


def test_exact_medians_bracket_path(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", "z"]), float(rng.randint(0, 300)) if rng.random() > 0.1 else None) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    # a coarse sketch forces the bracket-and-rank path
    got = {r["g"]: r["median"] for r in stats.exact_medians(df, ["v"], ["g"], accuracy=50).collect()}
    for g in "xyz":
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g] == statistics.median(vals)


def test_fill_median_and_scale_matches_numpy(spark):
    import numpy as np

    vals = [1.0, 2.0, None, 10.0, 3.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    out = stats.fill_median_and_scale(df, ["a"])["a"]
    filled = np.array([v if v is not None else 2.5 for v in vals])
    assert out["median"] == 2.5
    assert out["mean"] == pytest.approx(filled.mean())
    assert out["scale"] == pytest.approx(filled.std())


def test_modes_break_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("C",)], "c string")
    r = stats.modes(df, ["c"]).first()
    assert (r["fill_value"], r["n_rows"]) == ("a", 2)


def test_medians_of_many_ties_and_odd_values(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, 2.0, None, math.nan, rng.gauss(2, 5)]), rng.choice([math.inf, -math.inf, 0.5]), None) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, x double, y double, z double").repartition(5)
    known = lambda values: [v for v in values if v is not None and not math.isnan(v)]
    want = {("x", None): statistics.median(known(r[1] for r in rows)), ("y", None): statistics.median(r[2] for r in rows)}
    assert {(r.column_name, None): r.median for r in stats.exact_medians(df, ["x", "y", "z"], accuracy=100).collect()} == want
    by_group = {(g, c): statistics.median(known(r[i] for r in rows if r[0] == g)) for g in ("a", "b", None) for c, i in (("x", 1), ("y", 2))}
    assert {(r.g, r.column_name): r.median for r in stats.exact_medians(df, ["x", "y", "z"], ["g"], accuracy=100).collect()} == by_group


def test_patient_folds_need_no_plan_measurements(spark, sf001, monkeypatch):
    rows, kind, _ = training.rn_folds(training.rn_rows(etl.plans_enriched(spark, sf001))[0])
    want = {(r.patient_identifier, r.patient_label, r.fold) for r in rows.select("patient_identifier", "patient_label", "fold").distinct().collect()}
    monkeypatch.delattr(etl, "plans_enriched")
    found = training.group_stratified_folds(spark, sf001).collect()
    assert kind == "grouped" and len(found) == len(want)
    assert {(r.patient_identifier, r.patient_label, r.fold) for r in found} == want
