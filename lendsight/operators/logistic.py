"""L2 logistic regression by Newton's method, for several settings in the same passes.

A pass over the rows adds up loss, gradient and curvature for every setting, each
partition on its own. Some ten passes reach the optimum however correlated the
features are, and what a pass moves depends on the number of features, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.functions.expressions import sql_double

# A fit ends with the step that moves the coefficients by at most the root of this.
TOLERANCE = 1e-10
MAX_PASSES = 200


@dataclass
class LogisticModel:
    coefficients: DenseVector
    intercept: float

    def transform(self, vectors: DataFrame, features: str = "features") -> DataFrame:
        """The rows with the ``probability`` of each class."""
        one = default_probabilities([self], features)[0]
        return vectors.withColumn("probability", array_to_vector(F.array(1 - one, one)))


def default_probabilities(models: list[LogisticModel], features: str = "features") -> Column:
    """An array with each model's probability of class 1, so that many models score a row in one pass."""
    # As SQL text: one ``Column`` object for each coefficient would take a second a model.
    fitted = ", ".join(f"struct(array({', '.join(map(sql_double, m.coefficients.toArray()))}) AS w, {sql_double(m.intercept)} AS b)"
                       for m in models)
    x = vector_to_array(features)

    def probability(model: Column) -> Column:
        products = F.zip_with(x, model["w"], lambda value, w: value * w)
        return 1 / (1 + F.exp(-F.aggregate(products, model["b"], lambda total, product: total + product)))

    return F.transform(F.expr(f"array({fitted})"), probability)


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises 0.5 |w|^2 + C * sum(weight * logloss), the intercept not penalised.

    Without a ``weight`` column every row weighs 1. ``total_weight`` is the sum of the weights.
    """

    C: float
    total_weight: float
    features: str = "features"
    label: str = "TARGET"
    weight: str | None = "weight"

    def fit(self, vectors: DataFrame) -> LogisticModel:
        return fit_together(vectors, [self])[0]


def _sums(vectors: DataFrame, points: dict[int, np.ndarray], settings: list[LogisticRegression]) -> dict[int, np.ndarray]:
    """Loss, gradient and curvature of each setting at its point, in one array, summed over all rows."""
    weights = [setting.weight for setting in settings]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            y, n = batch["y"].to_numpy(), batch.num_rows
            x = np.column_stack([batch["x"].flatten().to_numpy().reshape(n, -1), np.ones(n)])
            for i, point in points.items():
                w = batch[f"w{i}"].to_numpy() if weights[i] else np.ones(n)
                log_odds = x @ point
                one = np.exp(-np.logaddexp(0, -log_odds))
                curved = x * np.sqrt(w * one * (1 - one))[:, None]
                found = np.concatenate([[w @ (np.logaddexp(0, log_odds) - y * log_odds)], x.T @ (w * (one - y)),
                                        (curved.T @ curved).ravel()])
                sums[i] = sums[i] + found if i in sums else found
        yield pa.RecordBatch.from_pydict({"i": pa.array(sums, pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    first = settings[0]
    rows = vectors.select(F.col(first.label).cast("double").alias("y"), vector_to_array(first.features).alias("x"),
                          *[F.col(weights[i]).cast("double").alias(f"w{i}") for i in points if weights[i]])
    parts = rows.mapInArrow(add_up, "i int, sums binary").rdd.map(lambda row: (row[0], np.frombuffer(row[1])))
    return dict(parts.reduceByKey(np.add, len(points)).collect())


def fit_together(vectors: DataFrame, settings: list[LogisticRegression]) -> list[LogisticModel]:
    """Fit every setting to the same rows; features and label are those of the first."""
    features, label = settings[0].features, settings[0].label
    width = vectors.select(features).first()[0].size
    least, most = vectors.agg(F.min(label), F.max(label)).first()
    if least == most:  # the one class there is has probability 1
        return [LogisticModel(Vectors.dense([0.0] * width), float("inf") if most else float("-inf")) for _ in settings]

    penalised = np.append(np.ones(width), 0.0)
    points = {i: np.zeros(width + 1) for i in range(len(settings))}
    best: dict[int, tuple[float, np.ndarray]] = {}
    fitted: dict[int, np.ndarray] = {}
    for _ in range(MAX_PASSES):
        for i, sums in _sums(vectors, points, settings).items():
            # The mean loss, with the penalty that belongs to it.
            total, penalty = settings[i].total_weight, penalised / (settings[i].C * settings[i].total_weight)
            point = points[i]
            loss = sums[0] / total + penalty @ point**2 / 2
            if i in best and loss > best[i][0] * (1 + 1e-12):  # too far: halve the step
                points[i] = (best[i][1] + point) / 2
                continue
            best[i] = loss, point
            gradient = sums[1:width + 2] / total + penalty * point
            step = np.linalg.solve(sums[width + 2:].reshape(width + 1, -1) / total + np.diag(penalty), gradient)
            points[i] = point - step
            if gradient @ step <= TOLERANCE * penalty[0]:
                fitted[i] = points.pop(i)
        if not points:
            return [LogisticModel(Vectors.dense(fitted[i][:-1]), float(fitted[i][-1])) for i in range(len(settings))]
    raise RuntimeError(f"the logistic regression did not converge in {MAX_PASSES} passes")
