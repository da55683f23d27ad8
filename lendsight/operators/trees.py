"""Decision trees that are grown once and cut back to smaller ones.

A tree is grown greedily from the top, so one with a lower depth limit, or one
that leaves nodes with few rows unsplit, is the same tree with parts cut off.
Tuning therefore grows one deep tree for each set of rows and reads every grid
point off it.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LEAF = "leaf"


@dataclass
class Cut:
    """A smaller tree: for each leaf of the grown one the node it ends in, and the nodes that still split."""

    ends: list[Row]
    splits: list[Row]

    def probabilities(self) -> list[float]:
        """The share of class 1 at each leaf of the grown tree."""
        return [node.impurityStats[1] / sum(node.impurityStats) for node in self.ends]


class GrownTree:
    """A fitted two-class tree with its nodes (at most two to the power of its depth and one)."""

    def __init__(self, spark: SparkSession, model: DecisionTreeClassificationModel, folder: str):
        """``folder`` is a new one in shared storage, where the model is saved to read its nodes."""
        self.model = model.setLeafCol(LEAF)
        model.write().save(folder)
        # Parents come before their children, and leaves in the order of their numbers.
        self.nodes = spark.read.parquet(f"{folder}/data").orderBy("id").collect()

    def cut(self, max_depth: int, min_rows_to_split: int = 2) -> Cut:
        """The tree as grown with these limits.

        Like a tree that is grown that way, it has no split whose leaves all
        predict the same class.
        """
        depths, splits = {0: 0}, set()
        for node in self.nodes:
            if node.id in depths and node.leftChild >= 0 and depths[node.id] < max_depth and node.rawCount >= min_rows_to_split:
                splits.add(node.id)
                depths[node.leftChild] = depths[node.rightChild] = depths[node.id] + 1
        for node in reversed(self.nodes):
            if node.id in splits and not {node.leftChild, node.rightChild} & splits:
                if self.nodes[node.leftChild].prediction == self.nodes[node.rightChild].prediction:
                    splits.remove(node.id)
        ends, leaves = {0: 0}, []
        for node in self.nodes:
            if node.leftChild < 0:
                leaves.append(self.nodes[ends[node.id]])
            for child in (node.leftChild, node.rightChild):
                ends[child] = child if node.id in splits else ends[node.id]
        return Cut(leaves, [node for node in self.nodes if node.id in splits])

    def leaf_counts(self, vectors: DataFrame, label: str) -> list[tuple[int, int, int]]:
        """How many rows of class 1 and of class 0 reach each leaf."""
        rows = self.model.transform(vectors).groupBy(LEAF).agg(
            F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
        return [(int(row[LEAF]), row.ones, row.zeros) for row in rows.collect()]


def auc_at_leaves(counts: list[tuple[int, int, int]], probabilities: list[float]) -> float | None:
    """Area under the ROC curve, ties one half; None unless both classes are there."""
    by_score = defaultdict(lambda: [0, 0])
    for leaf, ones, zeros in counts:
        by_score[probabilities[leaf]][0] += ones
        by_score[probabilities[leaf]][1] += zeros
    area = below = 0
    for _, (ones, zeros) in sorted(by_score.items()):
        area += ones * (2 * below + zeros)
        below += zeros
    ones = sum(ones for ones, _ in by_score.values())
    return area / (2 * ones * below) if ones and below else None


class CutTreeModel:
    """A cut tree that scores rows like a fitted model does."""

    def __init__(self, grown: DecisionTreeClassificationModel, leaves: list[float], importances: list[float]):
        self.grown, self.leaves = grown, leaves
        self.featureImportances: DenseVector = Vectors.dense(importances)

    @classmethod
    def of(cls, grown: GrownTree, cut: Cut) -> CutTreeModel:
        gains = defaultdict(float)
        for node in cut.splits:
            gains[node.split.featureIndex] += node.gain * sum(node.impurityStats)
        total = sum(gains.values()) or 1.0
        return cls(grown.model, cut.probabilities(), [gains[i] / total for i in range(grown.model.numFeatures)])

    def transform(self, vectors: DataFrame) -> DataFrame:
        """The rows with the ``probability`` of each class."""
        leaves = vectors.sparkSession.createDataFrame([(float(i), p) for i, p in enumerate(self.leaves)], f"{LEAF} double, __p double")
        found = self.grown.transform(vectors).drop("rawPrediction", "probability", "prediction")
        # One row for each leaf, of which the depth allows only so many.
        return found.join(F.broadcast(leaves), LEAF).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("__p"), "__p"))).drop(LEAF, "__p")
