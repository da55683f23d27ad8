import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lendsight.operators import logistic, modeling
from lendsight.plans.modeling import DefaultModelJob


def _newton_logistic(X, y, w, C):
    """Minimise 0.5 |beta|^2 + C * sum w_i logloss with an unpenalised intercept."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = reg @ beta + C * Xb.T @ (w * (p - y))
        hess = reg + C * (Xb.T * (w * p * (1 - p))) @ Xb
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_numpy_solution(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(300, 3))
    y = (X @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=300) > 0.8).astype(float)
    n1, n0 = y.sum(), len(y) - y.sum()
    wmap = {1.0: len(y) / (2 * n1), 0.0: len(y) / (2 * n0)}
    w = np.array([wmap[v] for v in y])
    df = spark.createDataFrame([(Vectors.dense(x), float(t), float(wi)) for x, t, wi in zip(X, y, w)],
                               ["features", "TARGET", "weight"])
    model = modeling.logistic_regression(1.0, float(w.sum())).fit(df)
    want = _newton_logistic(X, y, w, 1.0)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, want, rtol=1e-3, atol=1e-4)


def test_logistic_settings_are_fitted_together_in_few_passes(spark):
    """Nearly equal columns need thousands of gradient steps; here each pass over the rows is one Spark job."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 1))
    X = np.hstack([base + 1e-3 * rng.normal(size=(400, 4)), rng.normal(size=(400, 2))])
    y = (X[:, 0] - X[:, 5] + rng.normal(size=400) > 1).astype(float)
    w = np.where(y == 1, 3.0, 0.5)
    df = spark.createDataFrame([(Vectors.dense(x), float(t), float(wi)) for x, t, wi in zip(X, y, w)],
                               ["features", "TARGET", "weight"])
    settings = [modeling.logistic_regression(c, total, weight=weight)
                for c in (0.01, 10.0, 1000.0) for total, weight in ((float(w.sum()), "weight"), (400.0, None))]
    spark.sparkContext.setJobGroup("fits", "fits")
    models = logistic.fit_together(df, settings)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("fits")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 25
    for setting, model in zip(settings, models):
        want = _newton_logistic(X, y, w if setting.weight else np.ones(400), setting.C)
        assert np.append(model.coefficients.toArray(), model.intercept) == pytest.approx(want, rel=1e-5, abs=1e-6)
        scored = modeling.score(model, df.withColumn("SK_ID_CURR", F.lit(1))).agg(F.sum("DEFAULT_PROBABILITY")).first()[0]
        assert scored == pytest.approx((1 / (1 + np.exp(-(X @ want[:-1] + want[-1])))).sum())


@pytest.mark.parametrize("label", [0, 1])
def test_one_class_alone_is_certain(spark, label):
    df = spark.createDataFrame([(1, Vectors.dense(x, 1.0), label, 1.0) for x in (0.0, 2.0)], ["SK_ID_CURR", "features", "TARGET", "weight"])
    model = modeling.logistic_regression(1.0, 2.0).fit(df)
    assert [r.DEFAULT_PROBABILITY for r in modeling.score(model, df).collect()] == [label, label]


def test_preprocessor_fills_scales_and_zeroes_unseen_categories(spark):
    train = spark.createDataFrame([(1, 0, 1.0, "a"), (2, 1, 3.0, "b"), (3, 0, None, "a"), (4, 1, 5.0, None)],
                                  "SK_ID_CURR long, TARGET int, x double, c string")
    roles = modeling.feature_roles(train)
    assert roles == [("x", 1, "numeric"), ("c", 2, "categorical")]
    pre = modeling.fit_preprocessor(train, roles)
    assert pre.feature_names == ["num__x", "cat__c_a", "cat__c_b"]
    (name, fill, center, scale), = pre.numeric
    assert fill == 3.0 and center == pytest.approx(3.0) and scale == pytest.approx(np.std([1, 3, 3, 5]))
    new = spark.createDataFrame([(9, 0, None, "zzz")], "SK_ID_CURR long, TARGET int, x double, c string")
    vec = pre.transform(new, keep=["SK_ID_CURR"]).first().features.toArray()
    assert list(vec) == [0.0, 0.0, 0.0]


def test_class_weights_balance_classes(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "TARGET int")
    w = modeling.class_weights(df)
    assert w[0] == (6, 8 / 12) and w[1] == (2, 2.0)
    assert w[0][0] * w[0][1] == pytest.approx(w[1][0] * w[1][1])


def test_metrics_are_zero_without_positive_predictions():
    m = modeling.metrics_from_counts({"TP": 0, "FP": 0, "TN": 8, "FN": 2})
    assert m == {"ACCURACY": 80.0, "PRECISION": 0.0, "RECALL": 0.0, "F1": 0.0}


def test_auc_matches_pairwise_count_with_ties(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.3), (0, 0.3), (0, 0.8)]
    df = spark.createDataFrame(rows, "ACTUAL_TARGET int, DEFAULT_PROBABILITY double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert modeling.roc_auc(df) == pytest.approx(want)
    assert modeling.roc_auc(df.where(F.col("ACTUAL_TARGET") == 1)) is None


def test_a_forest_is_grown_by_several_tasks(spark):
    """Some thousand rows for each task; the same rows lie the same way however they arrive."""
    rows = spark.range(20_000).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 2).alias("TARGET"),
                                      array_to_vector(F.array(F.col("id").cast("double"))).alias("features"))
    layout = [DefaultModelJob._fixed_layout(rows.repartition(n)).withColumn("task", F.spark_partition_id()) for n in (1, 7)]
    assert layout[0].select("task").distinct().count() == 5
    assert layout[0].exceptAll(layout[1]).isEmpty()


def test_wide_tables_are_described_in_as_few_steps_as_narrow_ones(spark, monkeypatch):
    """Each ``Column`` object costs milliseconds to build, so their number must not grow with columns or categories."""
    built = []
    for name in ("col", "lit", "when", "coalesce", "count", "avg"):
        monkeypatch.setattr(F, name, lambda *args, _name=name, _make=getattr(F, name): built.append(_name) or _make(*args))

    def steps(width):
        rows = spark.range(200).selectExpr(
            "id", "concat('it\\'s ', id % {0}) AS kind".format(width), *[f"IF(id % 7 = 0, NULL, id * {i + 1}D) AS x{i}" for i in range(width)])
        built.clear()
        fitted = modeling.fit_preprocessor(rows, modeling.feature_roles(rows, "id"))
        vectors = fitted.transform(rows, keep=["id"])
        found = len(built)
        vector = vectors.where("id = 7").first().features
        names = fitted.feature_names
        assert len(names) == 2 * width == len(vector)
        assert [names[i] for i in range(width, 2 * width) if vector[i]] == [f"cat__kind_it's {7 % width}"]
        known = np.array([i for i in range(200) if i % 7])
        filled = np.where(np.arange(200) % 7, np.arange(200), np.median(known))
        assert vector[0] == pytest.approx((np.median(known) - filled.mean()) / filled.std())
        return found

    assert steps(5) == steps(40)


def test_compared_models_are_fitted_side_by_side_and_share_their_rows():
    together, built = threading.Barrier(3), []

    class Job(DefaultModelJob):
        def evaluation(self, name):
            def build():
                self._once("rows", lambda: built.append("rows"))
                together.wait(timeout=10)  # fails unless all three get here
                return {"ROC_AUC": 0.9 if name == "Tuned Decision Tree" else 0.8}
            return self._once(f"eval:{name}", build)

    assert Job(SimpleNamespace(spark=None)).selected() == "Tuned Decision Tree"
    assert built == ["rows"]


def test_all_scores_of_a_row_are_judged_by_one_query(spark):
    """A grid of models is scored in the same pass; each area is the share of pairs in the right order."""
    rng = np.random.default_rng(5)
    X, y = rng.normal(size=(120, 2)).round(1), rng.integers(0, 2, 120)
    df = spark.createDataFrame([(i, Vectors.dense(x), int(t)) for i, (x, t) in enumerate(zip(X, y))], ["SK_ID_CURR", "features", "TARGET"])
    models = [logistic.LogisticModel(Vectors.dense(w), b) for w, b in (([1.0, 0.0], 0.1), ([0.5, -2.0], -3.0), ([0.0, 0.0], float("inf")))]
    scores = logistic.default_probabilities(models)
    spark.sparkContext.setJobGroup("areas", "areas")
    areas = modeling.roc_aucs(df, "TARGET", scores)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("areas")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 6
    for i, model in enumerate(models):
        p = np.array([r.DEFAULT_PROBABILITY for r in modeling.score(model, df).orderBy("SK_ID_CURR").collect()])
        pairs = p[y == 1][:, None] - p[y == 0][None, :]
        assert areas[i] == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean())
    assert modeling.roc_aucs(df.where("TARGET = 1"), "TARGET", scores)[0] is None
    assert modeling.roc_aucs(df.where("false"), "TARGET", scores)[0] is None


def test_a_tree_is_grown_by_few_tasks(spark):
    """Every task counts rows for each node and threshold, so many small ones cost more than they save."""
    assert DefaultModelJob._in_few_tasks(spark.range(0, 1_000, numPartitions=16)).rdd.getNumPartitions() == 2
    assert DefaultModelJob._in_few_tasks(spark.range(0, 250_001, numPartitions=16)).rdd.getNumPartitions() == 3
