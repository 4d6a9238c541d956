import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators.cohort import nearest_visit, plans_with_nearest_visit
from cohortspark.plans import etl, monitoring, scoring
from cohortspark.presets import VISIT_PLAN_COLUMNS
from cohortspark.sources.tables import read_table


def test_distribution_distance_equals_a_plain_scan(spark):
    rng = np.random.default_rng(1)
    base = [float(x) for x in rng.normal(0, 1, 700).round(1)]
    sample = {"a": [float(x) for x in rng.normal(1, 1, 90).round(1)], "b": base, "c": [99.0]}
    count = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = monitoring.distribution_distance(
        count([(k, "x", v, 1) for k, vs in sample.items() for v in vs], "k string, term string, value double, n long").groupBy("k", "term", "value").agg(F.sum("n").alias("n")),
        count([("x", v, 1) for v in base], "term string, value double, n long").groupBy("term", "value").agg(F.sum("n").alias("n")),
        ["k"],
    )
    grid = np.array(sorted({*base, *(v for vs in sample.values() for v in vs)}))
    share = lambda vs: (np.array(vs)[:, None] <= grid).mean(axis=0)
    wanted = {k: np.abs(share(vs) - share(base)).max() for k, vs in sample.items()}
    assert {r.k: r.drift for r in found.collect()} == pytest.approx(wanted)
    assert wanted["b"] == 0 and wanted["c"] == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rn_risk_has_every_target_and_lies_between_zero_and_one(spark, request, name):
    folder = request.getfixturevalue({"sf0.001": "sf001"}.get(name, name))
    risk = monitoring.plan_rn_risk(spark, folder)
    assert risk.count() == etl.wide_plan_rows(spark, folder).count()
    assert risk.where("prob_rn_180d is null or prob_rn_180d not between 0 and 1").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_risk_groups_hold_all_patients_and_mortality_never_falls(spark, request, name):
    folder = request.getfixturevalue({"sf0.001": "sf001"}.get(name, name))
    rows = monitoring.risk_group_survival(spark, folder).toPandas().sort_values(["risk_group", "months"])
    assert rows[rows.months == 12].n_patients.sum() == scoring.curves_wide(spark, folder).count()
    for _, g in rows.groupby("risk_group", dropna=False):
        assert len(g) == 8 and g.n_patients.nunique() == 1
        assert (g.predicted_mortality.diff().dropna() >= -1e-12).all()
        assert (g.observed_mortality.dropna().diff().dropna() >= -1e-12).all()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drift_lies_between_zero_and_one(spark, request, name):
    folder = request.getfixturevalue({"sf0.001": "sf001"}.get(name, name))
    rows = monitoring.request_feature_drift(spark, folder).toPandas()
    assert len(rows) and not rows.duplicated(["month", "term"]).any()
    assert rows.drift.dropna().between(0, 1).all() and (rows.n_missing <= rows.n_requests).all()
    assert rows[rows.n_missing == rows.n_requests].drift.isna().all()


def test_plans_take_the_nearest_visit_of_a_sheet_without_session_ids(spark, sf001):
    visits, plans = read_table(spark, sf001, "timeseries"), read_table(spark, sf001, "gkdetails")
    near = nearest_visit(visits).select("patient_identifier", "visit_id")
    bare = visits.drop("gk_id")
    headed = bare.toDF(*[f" {c.replace('_', ' ').title()} " for c in bare.columns])
    found, report = plans_with_nearest_visit(plans, headed)
    assert len(report["measurements"]) == len(VISIT_PLAN_COLUMNS)
    assert found.count() == plans.count()
    targets = visits.join(near, ["patient_identifier", "visit_id"]).select("patient_identifier", F.col("num_gk_targets").cast("double").alias("wanted")).distinct()
    joined = found.join(targets, "patient_identifier", "left")
    assert joined.where("not num_gk_targets <=> wanted").count() == 0


def test_risk_groups_do_not_broadcast_the_months_of_all_patients(spark, sf001, capsys):
    monitoring.risk_group_survival(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
