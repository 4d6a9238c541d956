import tracemalloc

import numpy as np
from cohortspark.plans import training


def made_up_rows(spark, n=400):
    """Invented rows: risk rises with ``a``, falls with ``b``, and depends on both sides of ``c``."""
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (n, 3)).round(2)
    y = (x[:, 0] - x[:, 1] + np.abs(x[:, 2]) + rng.normal(0, 1, n) > 0.5).astype(int)
    rows = [(i, int(y[i]), i % 3, *[None if rng.random() < 0.05 else float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "_row long, label int, fold int, a double, b double, c double").repartition(3)


def test_boosted_trainer(spark, sf001):
    grid = (20, 40)
    report = training.train_os_boosted(spark, sf001, tree_grid=grid).first()
    assert report.n_trees == 200 and report.n_folds == 5 and report.auc_mean > 0.5
    chosen = training.select_boosting_rounds(spark, sf001, tree_grid=grid).collect()
    assert len(chosen) == 5 and {r.best_trees for r in chosen} <= set(grid)
    assert np.isclose(np.mean([r.best_auc for r in chosen]), report.auc_mean)
