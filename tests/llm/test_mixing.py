import pytest
from corpus_rows import clashing, documents
from lendsight.llm import mixing


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out what is over a source's limit again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, dict(weight)
    left = sum(sizes.values())
    while True:
        over = [s for s in free if left * free[s] / sum(free.values()) > most * sizes[s]]
        if not over:
            return {**target, **{s: left * w / sum(free.values()) for s, w in free.items()}}
        for s in over:
            target[s] = most * sizes[s]
            del free[s]
        left = sum(sizes.values()) - sum(target.values())


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 30}, {"a": 0, "b": 7, "c": 0}, {"é": 5, "z": 5, "Z": 90}, {"only": 12}])
def test_targets_share_all_words_by_weight_up_to_a_limit(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shares(sizes))


def test_sources_come_near_their_targets(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('word ', int(5 + id * 7919 % 60)) AS text", "concat('s', id % 5) AS source")
    rows = mixing.mark_copies(docs).collect()
    taken, target = {}, {}
    for row in rows:
        taken[row.source] = taken.get(row.source, 0) + row.size * row.copies
        target[row.source] = row.target
        assert 0 <= row.copies <= 3
    assert taken == pytest.approx(target, rel=0.01)
    assert sorted(rows) == sorted(mixing.mark_copies(docs.repartition(7)).collect())


def test_the_mix_repeats_rows_as_often_as_marked(spark):
    docs = clashing(documents(spark), "size", "draw", "copies")
    copies = sum(r.copies for r in mixing.mark_copies(docs).collect())
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns
    assert mix.where("size = 'own'").count() == copies
    assert mixing.mix_sources(docs.limit(0)).count() == 0
