import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import scoring
from cohortspark.plans import scoring as curve_jobs
from cohortspark.plans import training


def _data(spark, n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = rng.gauss(60, 10) if rng.random() > 0.05 else None
        b = rng.gauss(80, 10)
        c = rng.choice(["x", "y", "z", None])
        z = 0.04 * ((a or 60) - 60) - 0.05 * (b - 80) + (0.5 if c == "x" else 0.0)
        y = 1 if rng.random() < 1 / (1 + math.exp(-z)) else 0
        rows.append((i, a, b, c, y))
    return spark.createDataFrame(rows, "id long, a double, b double, c string, label int"), rows


def test_curve_laws_and_recomputation(spark, sf001):
    curves = curve_jobs.score_curves_existing(spark, sf001).toPandas()
    assert len(curves) == 8 * curves["patient_identifier"].nunique()
    for _, g in curves.groupby("patient_identifier"):
        g = g.sort_values("months")
        s = g["survival"].to_numpy()
        assert ((s >= 0) & (s <= 1)).all() and (np.diff(s) <= 1e-15).all()
        assert np.allclose(np.cumprod(1 - g["hazard"].to_numpy()), s)
        assert np.allclose(g["cum_mortality"], 1 - s)


def test_curve_matches_hand_scoring(spark, sf001):
    from cohortspark.sources.tables import read_model_terms

    model = scoring.load_model(read_model_terms(spark, sf001), "os_dts")
    rows = curve_jobs.scoring_feature_rows(spark, sf001)
    med = {r["term"]: r["median"] for r in curve_jobs.medians_frame(spark, rows, curve_jobs.model_feature_terms(model)).collect()}
    one = rows.orderBy("patient_identifier").limit(1).toPandas().iloc[0]
    num = {f.name for f in rows.schema.fields if f.dataType.simpleString() in ("double", "bigint", "int")}
    surv = 1.0
    want = []
    for m_ in [3, 6, 9, 12, 15, 18, 21, 24]:
        z = model.intercept
        for t in model.features:
            if t.name == "interval_months":
                x = float(m_)
            else:
                x = one[t.name] if t.name in num and t.name in one.index else None
                if x is None or (isinstance(x, float) and math.isnan(x)):
                    x = med.get(t.name)
                if x is None:
                    x = t.fill
            z += t.weight * (x - t.center) / t.scale
        h = 1 / (1 + math.exp(-z))
        surv *= 1 - h
        want.append(surv)
    got = curve_jobs.score_curves_existing(spark, sf001).where(F.col("patient_identifier") == int(one["patient_identifier"])).orderBy("months")
    assert [r["survival"] for r in got.collect()] == pytest.approx(want, rel=1e-12)


def test_dts_oof_laws(spark, sf001, tmp_path):
    oof = training.train_os_dts(spark, sf001, out=str(tmp_path)).toPandas()
    assert ((oof["y_pred"] > 0) & (oof["y_pred"] < 1)).all()
    assert not oof.duplicated(["patient_identifier", "horizon_m"]).any()
    re = training.reevaluate_os_dts(spark, sf001, out=str(tmp_path)).first()
    assert re["n_rows"] == len(oof) and re["n_patients"] == oof["patient_identifier"].nunique()
    assert 0 <= re["pooled_auc"] <= 1


def test_fold_with_one_class_to_learn_from_is_scored(spark):
    """All events lie in fold 0, so its model learns from rows without any."""
    rows = spark.createDataFrame([(i, float(i), i % 2, int(i % 4 == 0)) for i in range(40)], "id long, x double, fold int, label int")
    result = training.cross_validate(rows, ["x"], [], 2, ["id"], skip_single_class=False)
    assert result.oof.count() == 40 and result.oof.where("fold = 0 and y_pred < 0.05").count() == 20
    assert training.cross_validate(rows, ["x"], [], 2, ["id"]).oof.count() == 20
