"""Default-model building blocks on Spark MLlib.

The preprocessing is a small fitted object (fill values, centres, scales and
category lists learned from training rows) applied as arrays of numbers and
indicators that become an MLlib vector. Estimators are a logistic
regression by Newton's method and MLlib's decision tree and random forest,
trained on the distributed vectors; only statistics, metrics and parameters reach the driver.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendsight.functions.expressions import quoted, sql_double
from lendsight.operators.cleaning import is_numeric
from lendsight.operators.logistic import LogisticRegression
from lendsight.operators.ranking import exact_medians

FEATURES = "features"
WEIGHT = "weight"
# Candidate thresholds per continuous feature. A single tree's quality depends
# on finding the best threshold, so it gets enough bins to approach an exact
# search; the forest samples features per split and is far less sensitive, so
# it uses fewer bins and fits faster.
TREE_BINS = 1024
FOREST_BINS = 256


def feature_roles(df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> list[tuple[str, int, str]]:
    """(column, position, role) for every column but the key and the label:
    'numeric' for any numeric type, 'categorical' for strings and booleans."""
    out = []
    position = 0
    for f in df.schema.fields:
        if f.name in (key, label):
            continue
        if is_numeric(f.dataType):
            role = "numeric"
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            role = "categorical"
        else:
            continue
        position += 1
        out.append((f.name, position, role))
    return out


@dataclass
class Preprocessor:
    """Fill values, standardisation and one-hot categories learned on the
    training rows, reusable unchanged on any rows."""

    numeric: list[tuple[str, float | None, float, float]] = field(default_factory=list)
    categorical: list[tuple[str, str | None, list[str]]] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c, *_ in self.numeric]
        for c, _, cats in self.categorical:
            names += [f"cat__{c}_{v}" for v in cats]
        return names

    def report_rows(self) -> list[tuple]:
        rows = [(f"num__{c}", c, fill, center, scale, None) for c, fill, center, scale in self.numeric]
        for c, _, cats in self.categorical:
            rows += [(f"cat__{c}_{v}", c, None, 0.0, 1.0, v) for v in cats]
        return rows

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        """Keep ``keep`` columns and add the assembled feature vector."""
        numbers = ", ".join(
            f"(coalesce(DOUBLE({quoted(c)}), {sql_double(math.nan if fill is None else fill)}) - {sql_double(center)}) / {sql_double(scale)}"
            for c, fill, center, scale in self.numeric)
        parts = [F.expr(f"CAST(array({numbers}) AS array<double>)")]
        for c, fill, categories in self.categorical:
            value = F.col(quoted(c)).cast("string")
            known = F.from_json(F.lit(json.dumps(categories)), "array<string>")
            parts.append(_indicators(known, value if fill is None else F.coalesce(value, F.lit(fill))))
        return df.select(*keep, array_to_vector(F.concat(*parts)).alias(FEATURES))


def _indicators(categories: Column, value: Column) -> Column:
    """1 at the value's place among the categories and 0 elsewhere."""
    return F.transform(categories, lambda category: F.when(category == value, 1.0).otherwise(0.0))


def fit_preprocessor(train: DataFrame, roles) -> Preprocessor:
    """Numeric: exact median fill (mean of the two middle values for an even
    count), then centre on the training mean and scale by the population
    standard deviation (1 when that is 0). Categorical: fill with the most
    frequent training value (ties: smallest), one indicator per distinct
    training value, sorted; an unseen value gets all zeros. Columns that are
    entirely NULL in training carry no information and are left out."""
    numeric = [c for c, _, r in roles if r == "numeric"]
    categorical = [c for c, _, r in roles if r == "categorical"]
    medians = exact_medians(train, numeric)
    numeric = [c for c in numeric if medians[c] is not None]
    filled = [f"coalesce(DOUBLE({quoted(c)}), {sql_double(medians[c])})" for c in numeric]
    stats = train.selectExpr(*[f"avg({x}) AS m{i}" for i, x in enumerate(filled)],
                             *[f"stddev_pop({x}) AS s{i}" for i, x in enumerate(filled)]).first() if filled else None
    num_specs = [(c, medians[c], stats[f"m{i}"], stats[f"s{i}"] or 1.0) for i, c in enumerate(numeric)]
    cat_specs = []
    if categorical:
        pairs = ", ".join(f"struct({i} AS k, STRING({quoted(c)}) AS v)" for i, c in enumerate(categorical))
        values = train.selectExpr(f"inline(array({pairs}))").where("v IS NOT NULL").groupBy("k", "v").count().collect()
        for i, c in enumerate(categorical):
            counts = {row.v: row["count"] for row in values if row.k == i}
            if counts:
                cat_specs.append((c, min(counts, key=lambda v: (-counts[v], v)), sorted(counts)))
    return Preprocessor(numeric=num_specs, categorical=cat_specs)


def class_weights(train: DataFrame, label: str = "TARGET") -> dict[int, tuple[int, float]]:
    """Balanced weights: n / (classes * n_class) per class."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, k = sum(counts.values()), len(counts)
    return {c: (n, total / (k * n)) for c, n in counts.items()}


def with_weights(df: DataFrame, weights: dict | None, label: str = "TARGET") -> DataFrame:
    """Attach the row weight; ``None`` weights every row 1."""
    if not weights:
        return df.withColumn(WEIGHT, F.lit(1.0))
    items = [x for c, (_, w) in weights.items() for x in (F.lit(c), F.lit(w))]
    return df.withColumn(WEIGHT, F.create_map(*items)[F.col(label)])


def logistic_regression(C: float, total_weight: float, label: str = "TARGET", weight: str | None = WEIGHT) -> LogisticRegression:
    """L2 logistic regression minimising 0.5 |w|^2 + C * sum(weight * logloss);
    the intercept is not penalised and features are already standardised."""
    return LogisticRegression(C, total_weight, FEATURES, label, weight)


def decision_tree(max_depth: int = 8, min_instances: int = 1, seed: int = 42, label: str = "TARGET") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=FEATURES, labelCol=label, weightCol=WEIGHT, impurity="gini", maxDepth=max_depth,
        minInstancesPerNode=min_instances, maxBins=TREE_BINS, seed=seed,
    )


def random_forest(trees: int = 100, max_depth: int = 10, seed: int = 42, label: str = "TARGET") -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=label, weightCol=WEIGHT, impurity="gini", numTrees=trees,
        maxDepth=max_depth, featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, maxBins=FOREST_BINS,
        seed=seed,
    )


def score(model: Model, features: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET", keep=()) -> DataFrame:
    """SK_ID_CURR, ACTUAL_TARGET, PREDICTED_TARGET (probability above 0.5),
    DEFAULT_PROBABILITY (class-1 probability) and the columns in ``keep``."""
    scored = model.transform(features)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.col(key).alias("SK_ID_CURR"),
        F.col(label).cast("int").alias("ACTUAL_TARGET"),
        F.when(prob > 0.5, 1).otherwise(0).alias("PREDICTED_TARGET"),
        prob.alias("DEFAULT_PROBABILITY"),
        *keep,
    )


def risk_level(predictions: DataFrame) -> DataFrame:
    """RISK_LEVEL follows the predicted class: HIGH_RISK for 1, LOW_RISK for 0."""
    return predictions.withColumn(
        "RISK_LEVEL", F.when(F.col("PREDICTED_TARGET") == 1, "HIGH_RISK").otherwise("LOW_RISK"))


def confusion_counts(scored: DataFrame) -> dict[str, int]:
    a, p = F.col("ACTUAL_TARGET"), F.col("PREDICTED_TARGET")
    row = scored.agg(
        F.count_if((a == 1) & (p == 1)).alias("TP"), F.count_if((a == 0) & (p == 1)).alias("FP"),
        F.count_if((a == 0) & (p == 0)).alias("TN"), F.count_if((a == 1) & (p == 0)).alias("FN"),
    ).first()
    return row.asDict()


def metrics_from_counts(c: dict[str, int]) -> dict[str, float]:
    """Accuracy and class-1 precision, recall and F1 as percentages, each 0
    when its denominator is 0."""
    total = c["TP"] + c["FP"] + c["TN"] + c["FN"]
    acc = 100.0 * (c["TP"] + c["TN"]) / total if total else 0.0
    prec = 100.0 * c["TP"] / (c["TP"] + c["FP"]) if c["TP"] + c["FP"] else 0.0
    rec = 100.0 * c["TP"] / (c["TP"] + c["FN"]) if c["TP"] + c["FN"] else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return {"ACCURACY": acc, "PRECISION": prec, "RECALL": rec, "F1": f1}


def roc_auc(scored: DataFrame, label: str = "ACTUAL_TARGET", score_col: str = "DEFAULT_PROBABILITY") -> float | None:
    """Area under the ROC curve from the exact scores (ties count one half);
    NULL when the rows hold only one class."""
    return roc_aucs(scored, label, F.array(F.col(score_col).cast("double")))[0]


def roc_aucs(rows: DataFrame, label: str, scores: Column) -> defaultdict[int, float | None]:
    """The area under the ROC curve of each score in an array, by its place there, from one query.

    A row of class 1 wins against every row of class 0 with a lower score. Those are
    counted through slices of the probability range, so no task ranks all rows.
    """
    values = rows.select(F.col(label).alias("label"), F.posexplode(scores).alias("k", "score")).groupBy("k", "score").agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    lower = "coalesce(sum(zeros) OVER (PARTITION BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    # Wins are counted twice, so that a tie counts one.
    won = values.selectExpr("*", "floor(score * 10000) AS slice").selectExpr(
        "*", f"ones * (2 * {lower.format('k, slice ORDER BY score')} + zeros) AS wins")
    slices = won.groupBy("k", "slice").agg(*[F.sum(c).alias(c) for c in ("ones", "zeros", "wins")])  # at most 10,001 a score
    areas = slices.selectExpr("*", f"2 * ones * {lower.format('k ORDER BY slice')} AS more").groupBy("k").agg(
        F.expr("try_divide(sum(wins + more), 2D * sum(ones) * sum(zeros))").alias("area"))
    return defaultdict(lambda: None, {row.k: row.area for row in areas.collect()})


def importances(model: Model, names: list[str]) -> list[tuple[str, float]]:
    """Impurity importance (sums to 1) for trees and forests; absolute
    coefficient for logistic regression."""
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray()
    else:
        values = [abs(v) for v in model.coefficients.toArray()]
    return [(n, float(v)) for n, v in zip(names, values)]


def top_features(spark: SparkSession, pairs: list[tuple[str, float]], k: int = 20) -> DataFrame:
    """The k most important encoded features, highest first (a fitted model
    has one entry per encoded feature, a bounded list)."""
    df = spark.createDataFrame(pairs, "FEATURE_NAME string, IMPORTANCE double")
    return df.orderBy(F.desc("IMPORTANCE"), F.asc("FEATURE_NAME")).limit(k)
