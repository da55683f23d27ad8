"""Laws the jobs without reference SQL must satisfy, on the smallest sample."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendsight.operators import checks
from lendsight.plans import modeling, refresh


def test_model_reports_are_consistent(spark, sf0001):
    tuning = modeling.logistic_tuning(spark, sf0001).collect()
    assert len(tuning) == 8 and sum(r.selected for r in tuning) == 1
    assert all(r.mean_cv_auc is None or 0 <= r.mean_cv_auc <= 1 for r in tuning)
    trees = modeling.tree_tuning(spark, sf0001).collect()
    assert len(trees) == 24 and sum(r.selected for r in trees) == 1

    comparison = modeling.model_comparison(spark, sf0001).collect()
    assert len(comparison) == 6
    forest = [tuple(r)[3:] for r in comparison if r.MODEL == "Random Forest"]
    assert forest[0] == forest[1]
    selection = modeling.model_selection(spark, sf0001).first()
    job = modeling.model_job(spark, sf0001)
    finals = [job.evaluation(n)["ROC_AUC"] or -1 for n in modeling.FINAL_MODELS]
    assert selection.ROC_AUC == pytest.approx(100 * max(finals))

    metrics = {r.MODEL: r for r in modeling.classification_metrics(spark, sf0001).collect()}
    cells = {}
    for r in modeling.confusion_matrix(spark, sf0001).collect():
        cells.setdefault(r.MODEL, {})[(r.ACTUAL_TARGET, r.PREDICTED_TARGET)] = r.RECORD_COUNT
    tests = modeling.stratified_split(spark, sf0001).where("SPLIT = 'test'")
    n_test, n_pos = tests.count(), tests.where("TARGET = 1").count()
    for name, c in cells.items():
        assert sum(c.values()) == n_test and c[(1, 0)] + c[(1, 1)] == n_pos
        assert metrics[name].ACCURACY == pytest.approx(100 * (c[(1, 1)] + c[(0, 0)]) / n_test)


def test_predictions_and_feeds(spark, sf0001):
    preds = modeling.credit_risk_predictions(spark, sf0001)
    n = preds.count()
    labelled = modeling.stratified_split(spark, sf0001).count()
    assert n == math.ceil(0.2 * labelled)
    assert preds.where("(PREDICTED_TARGET = 1) != (RISK_LEVEL = 'HIGH_RISK')").count() == 0
    summary = {(r.GROUP_TYPE, r.GROUP_VALUE): r.RECORD_COUNT for r in modeling.prediction_summary(spark, sf0001).collect()}
    assert summary.get(("PREDICTED_TARGET", "1"), 0) == summary.get(("RISK_LEVEL", "HIGH_RISK"), 0)
    top = modeling.high_risk_applications(spark, sf0001, k=5).orderBy("RANK").collect()
    probs = [r.DEFAULT_PROBABILITY for r in top]
    assert probs == sorted(probs, reverse=True) and [r.RANK for r in top] == list(range(1, len(top) + 1))
    by_segment = modeling.predicted_risk_by_segment(spark, sf0001).groupBy("SEGMENT_TYPE").agg(F.sum("SCORED_COUNT"))
    assert {r[1] for r in by_segment.collect()} == {n}
    importance = modeling.feature_importance(spark, sf0001).collect()
    assert len(importance) <= 20 and all(r.IMPORTANCE >= 0 for r in importance)
    assert [r.IMPORTANCE for r in importance] == sorted((r.IMPORTANCE for r in importance), reverse=True)


def test_preprocessing_matches_numpy_on_training_rows(spark, sf0001):
    job = modeling.model_job(spark, sf0001)
    train = job.train().toPandas()
    for name, source, fill, center, scale, category in job.preprocessor().report_rows():
        if category is not None:
            continue
        values = train[source].dropna().astype(float).to_numpy()
        assert fill == pytest.approx(float(np.median(values)))
        filled = train[source].astype(float).fillna(fill).to_numpy()
        assert center == pytest.approx(filled.mean())
        sd = filled.std()
        assert scale == pytest.approx(sd if sd else 1.0)


def test_full_refresh_rerun_gives_the_same_tables(spark, sf0001, scratch):
    first = sorted(map(tuple, refresh.full_refresh(spark, sf0001, root=scratch).collect()))
    second = sorted(map(tuple, refresh.full_refresh(spark, sf0001, root=scratch).collect()))
    assert first == second
    layers = {r[0] for r in first}
    assert layers == {"bronze", "silver", "gold"} and len(first) == 29
    bronze = dict((t, n) for layer, t, n in first if layer == "bronze")
    assert bronze == {t: n for t, n in refresh.bronze_ingest(spark, sf0001, root=scratch).collect()}


def test_type_and_presence_checks(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    types = {r.column_name: r.status for r in checks.check_types(spark, {"t": df}, {"t": ("a", "b", "c")}).collect()}
    assert types == {"a": "PASS", "b": "FAIL", "c": "FAIL"}
    present = {r.column_name: r.present for r in checks.check_columns_present(spark, {"t": df}, {"t": ("a", "z")}).collect()}
    assert present == {"a": True, "z": False}
