import numpy as np
from pyspark.sql import functions as F

from lendsight.llm import neighbours


def vectors(spark, n=1500, odd=True):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 24))[rng.integers(12, size=n)] + 0.4 * rng.normal(size=(n, 24))
    points[n // 30:n // 25] = points[n // 30]
    rows = [(i, point.tolist()) for i, point in enumerate(points)]
    if odd:
        rows += [(n, None), (n + 1, [0.0] * 24), (n + 2, [float("nan")] * 24), (n + 3, [None] * 24), (n + 4, [1.0]), (None, [1.0] * 24)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), points.astype("f4").astype("f8")


def test_most_true_neighbours_are_found_with_exact_distances(spark):
    table, points = vectors(spark)
    got = neighbours.nearest(table, F.col("vec_id") % 25 == 0).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    hits = 0
    for query in range(0, len(points), 25):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        true = np.lexsort((np.arange(len(points)), distance))[:10]
        mine = [found[query, rank] for rank in range(1, 11)]
        hits += len({i for i, _ in mine} & set(true.tolist()))
        assert mine == sorted(mine, key=lambda pair: (pair[1], pair[0]))
        assert all(abs(distance[i] - score) < 1e-12 for i, score in mine)
    assert hits >= 0.9 * 10 * len(range(0, len(points), 25))


def test_the_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    codes = rng.integers(1 << 16, size=(3000, 3)).astype("<u2")
    index = neighbours.SubstringIndex(codes)
    for radius in (0, 4, 11, 17, 48):
        apart = neighbours.ONES[codes ^ codes[7]].sum(1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_each_block_of_queries_is_answered_before_the_next_is_fetched(spark, monkeypatch):
    table, _ = vectors(spark, 300, odd=False)
    want = neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()
    steps, blocks, stored = [], neighbours._blocks, neighbours.stored

    def fetched(queries):
        for block in blocks(queries):
            steps.append("fetched")
            yield block

    def written(df, label):
        steps.append("written")
        return stored(df, label)

    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    monkeypatch.setattr(neighbours, "_blocks", fetched)
    monkeypatch.setattr(neighbours, "stored", written)
    assert sorted(neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()) == sorted(want)
    assert len(steps) > 2 and steps == ["fetched", "written"] * (len(steps) // 2)


def test_repeated_rows_take_one_rank(spark):
    table, _ = vectors(spark, 400, odd=False)
    is_query = F.col("vec_id") % 20 == 0
    want = sorted(neighbours.nearest(table, is_query).collect())
    again = table.unionByName(table.where("vec_id < 90"))
    for _ in range(4):
        again = again.unionByName(table.where("vec_id % 7 = 0"))
    got = neighbours.nearest(again.repartition(3), is_query)
    # The sample for the codes differs with the rows, so nearly all neighbours agree.
    assert got.groupBy("query_id", "vec_id").count().where("count > 1").count() == 0
    assert got.count() == len(want) and len(set(got.collect()) & set(want)) > 0.9 * len(want)


def test_few_or_no_vectors(spark):
    table, _ = vectors(spark, 4, odd=False)
    assert neighbours.nearest(table, F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
