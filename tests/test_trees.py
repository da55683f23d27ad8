import random

import pytest
from pyspark.ml.linalg import Vectors

from lendsight.operators import modeling, trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    points = [(rng.random(), float(rng.randrange(6)), rng.random()) for _ in range(900)]
    return spark.createDataFrame(
        [(i, Vectors.dense(p), int(rng.random() < (0.7 if p[0] * p[2] > 0.2 else 0.2)), 1.0 + 2 * (i % 3 == 0)) for i, p in enumerate(points)],
        ["SK_ID_CURR", "features", "TARGET", "weight"])


@pytest.fixture(scope="module")
def grown(spark, rows, tmp_path_factory):
    return trees.GrownTree(spark, modeling.decision_tree(9).fit(rows), str(tmp_path_factory.mktemp("trees") / "deep"))


@pytest.mark.parametrize("depth", [1, 3, 5, 9])
def test_a_cut_tree_equals_one_grown_to_that_depth(rows, grown, depth):
    plain = modeling.decision_tree(depth).fit(rows)
    cut = trees.CutTreeModel.of(grown, grown.cut(depth))
    want = {r.SK_ID_CURR: r.DEFAULT_PROBABILITY for r in modeling.score(plain, rows).collect()}
    got = {r.SK_ID_CURR: r.DEFAULT_PROBABILITY for r in modeling.score(cut, rows).collect()}
    assert got == pytest.approx(want)
    assert cut.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray())
    auc = trees.auc_at_leaves(grown.leaf_counts(rows, "TARGET"), grown.cut(depth).probabilities())
    assert auc == pytest.approx(modeling.roc_auc(modeling.score(plain, rows)))


def test_nodes_with_fewer_rows_stay_whole(grown):
    full, cut = grown.cut(9), grown.cut(9, 60)
    assert min(node.rawCount for node in cut.splits) >= 60 > min(node.rawCount for node in full.splits)
    # Children may hold fewer rows, and every split that is missing was too small or tells nothing more.
    assert min(node.rawCount for node in cut.ends) < 30
    assert {node.id for node in cut.splits} <= {node.id for node in full.splits}


def test_one_class_has_no_area():
    assert trees.auc_at_leaves([(0, 3, 0), (1, 2, 0)], [0.1, 0.9]) is None
    assert trees.auc_at_leaves([(0, 1, 3), (1, 3, 1)], [0.1, 0.9]) == (3 * 3 + 0.5 * (3 + 3)) / 16
