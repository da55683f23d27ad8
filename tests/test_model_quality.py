"""The default model job on the sample extracts: split sizes, held-out quality."""

import math

import pytest
from pyspark.sql import functions as F

from lendsight.plans import modeling


@pytest.fixture(scope="module")
def sf01(data_root):
    import os

    return os.path.join(data_root, "sf0.1")


def test_split_has_exact_stratified_sizes(spark, sf001):
    split = modeling.stratified_split(spark, sf001)
    counts = {(r.TARGET, r.SPLIT): r.n for r in split.groupBy("TARGET", "SPLIT").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    assert sum(n for (t, s), n in counts.items() if s == "test") == math.ceil(0.2 * total)
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) in (math.floor(0.2 * n), math.ceil(0.2 * n))
    again = modeling.stratified_split(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, split.collect()))


def test_base_models_beat_the_quality_floor_on_held_out_rows(spark, sf01):
    aucs = {r.MODEL: r.ROC_AUC for r in modeling.roc_auc(spark, sf01).collect()}
    assert set(aucs) == set(modeling.BASE_MODELS)
    assert all(a >= 0.60 for a in aucs.values()), aucs


def test_logistic_coefficients_solve_the_objective(spark, sf001):
    """The fitted coefficients are a stationary point of 0.5|w|^2 + C sum w_i logloss."""
    import numpy as np

    job = modeling.model_job(spark, sf001)
    model = job.base_model("Logistic Regression")
    rows = job.train_vectors().select("features", "TARGET", "weight").collect()
    X = np.array([r.features.toArray() for r in rows])
    y = np.array([r.TARGET for r in rows], dtype=float)
    w = np.array([r.weight for r in rows])
    beta = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(X @ beta + model.intercept)))
    grad_w = beta + 1.0 * X.T @ (w * (p - y))
    grad_b = float(np.sum(w * (p - y)))
    scale = 1.0 * np.abs(X.T @ (w * y)).max()
    assert np.abs(grad_w).max() <= 1e-3 * scale and abs(grad_b) <= 1e-3 * w.sum()
