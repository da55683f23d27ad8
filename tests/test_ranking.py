import numpy as np
import pytest
from pyspark.sql import functions as F

from lendsight.operators import ranking


@pytest.fixture(params=[False, True], ids=["whole-class", "band"])
def band_mode(request, monkeypatch):
    if request.param:
        # Force the bracket path on small data.
        monkeypatch.setattr(ranking, "BAND_ACCURACY", 40)
        monkeypatch.setattr(ranking, "_BAND", 3.0 / 40)
        monkeypatch.setattr(ranking, "SKETCH_BATCH", 1)
    return request.param


def _rows(n):
    # Labels 0/1 with repeated keys and exact duplicate rows.
    return [(i % 97, int(i % 7 == 0), float(i % 13)) for i in range(n)] + [(1, 0, 1.0)] * 3


def test_split_sizes_are_exact_and_stratified(spark, band_mode):
    df = spark.createDataFrame(_rows(1000), "k long, y int, x double")
    out = ranking.stratified_buckets(df, "y", [0.2], seed=42)
    sizes = {(r.y, r.bucket): r.n for r in out.groupBy("y", "bucket").agg(F.count("*").alias("n")).collect()}
    n1 = sum(1 for r in _rows(1000) if r[1] == 1)
    n0 = 1003 - n1
    test = sizes.get((0, 0), 0) + sizes.get((1, 0), 0)
    assert test == int(np.ceil(0.2 * 1003))
    assert sizes[(1, 0)] in (int(np.floor(0.2 * n1)), int(np.ceil(0.2 * n1)))
    assert sizes[(0, 0)] in (int(np.floor(0.2 * n0)), int(np.ceil(0.2 * n0)))


def test_split_matches_brute_force_and_ignores_partitioning(spark, band_mode):
    df = spark.createDataFrame(_rows(600), "k long, y int, x double")
    a = ranking.stratified_buckets(df.repartition(7), "y", [1 / 3, 2 / 3], seed=42)
    b = ranking.stratified_buckets(df.coalesce(1), "y", [1 / 3, 2 / 3], seed=42)
    key = lambda r: (r.k, r.y, r.x, r.bucket)
    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    # Brute force: sort each class by the same hashes and cut at the allocations.
    h1, h2 = ranking.row_hashes(df, 42)
    pdf = df.withColumns({"h1": h1, "h2": h2}).toPandas()
    counts = pdf.groupby("y").size().to_dict()
    cuts = [ranking.allocate(counts, b) for b in (1 / 3, 2 / 3)]
    want = []
    for y, part in pdf.sort_values(["h1", "h2"]).groupby("y"):
        for rank, r in enumerate(part.itertuples(), start=1):
            want.append((r.k, r.y, r.x, sum(rank > c[y] for c in cuts)))
    assert sorted(map(key, a.collect())) == sorted(want)


def test_exact_medians(spark, band_mode):
    vals = [float(v) for v in np.random.default_rng(3).integers(0, 50, 301)]
    df = spark.createDataFrame([(v, v if i % 2 else None, None) for i, v in enumerate(vals)], "a double, b double, c double")
    med = ranking.exact_medians(df, ["a", "b", "c"])
    assert med["a"] == pytest.approx(float(np.median(vals)))
    assert med["b"] == pytest.approx(float(np.median([v for i, v in enumerate(vals) if i % 2])))
    assert med["c"] is None


def test_even_count_median_is_mean_of_middle_pair(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "a double")
    assert ranking.exact_medians(df, ["a"]) == {"a": 2.5}


def test_folds_of_a_tiny_class_are_even(spark):
    df = spark.createDataFrame([(i, int(i < 7), float(i)) for i in range(300)], "k long, y int, x double")
    out = ranking.stratified_buckets(df, "y", [1 / 3, 2 / 3], seed=42)
    sizes = sorted(r["count"] for r in out.where("y = 1").groupBy("bucket").count().collect())
    assert sizes == [2, 2, 3]


def test_medians_beside_a_column_without_values(spark):
    """Each column is ranked on its own values only."""
    df = spark.range(1, 12).selectExpr("id AS a", "CAST(NULL AS double) AS b", "IF(id < 5, NULL, -id) AS c", "7 AS d")
    assert ranking.middle_values(df, ["a", "b", "c", "d"]) == {"a": (6.0, 6.0), "b": None, "c": (-8.0, -8.0), "d": (7.0, 7.0)}
    assert ranking.middle_values(df, ["b"]) == {"b": None}
