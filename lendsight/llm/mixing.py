"""Mixing sources to target weights by repeating or thinning their documents.

Words are added up per source, each source gets a target and so a repetition
rate. A document is emitted ``floor(rate)`` times, and once more by a seeded
draw whose probability is the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.frames import fresh, stored, with_results, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Draws are compared in steps of this fineness.
DRAWS = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` holds ``source`` and ``size``. Sources in code point order, null
    last, take the weights in turn and share all words by them. No target
    exceeds ``max_repeats`` times its source; what is over goes to the other
    sources by weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    sources = sources.withColumn("turn", turn).withColumn("weight", weight)
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))

    # The sources that reach their limit are those with the smallest limit for
    # their weight. Going through them in that order, a source is limited when
    # its share of what the earlier ones leave is at least its limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("limited", F.col("most") * others <= left * F.col("weight"))
    free_words = F.sum("source_size").over(everything) - F.sum(F.when(F.col("limited"), F.col("most")).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("limited"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("limited"), F.col("most")).otherwise(F.col("weight") * free_words / free_weight)
    return sources.select("source", "source_size", target.alias("target"))


def _draw(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(DRAWS)).cast("int")


def _with_copies(docs: DataFrame, names: list[str], seed: int, weights, max_repeats: int) -> DataFrame:
    """``docs`` with size, source size, target and copies under the given new names."""
    size, source_size, target, copies = names
    draw, cut, rate, key = fresh(docs, "draw", "cut", "rate", "source_key")
    sized = docs.withColumn(size, word_count()).withColumn(draw, _draw(seed))
    per_draw = sized.groupBy(F.col("source").alias("source"), F.col(draw).alias("draw")).agg(F.sum(size).alias("size"))
    targets = source_targets(per_draw, weights, max_repeats)
    full_rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("rate", full_rate)
    targets = targets.withColumn("wanted", F.col("target") - F.floor("rate") * F.col("source_size"))

    # Words up to and including each draw value, at most DRAWS rows per source.
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    steps = per_draw.select(F.col("source").alias("step_source"), "draw", up_to.alias("up_to"))
    miss = F.abs(F.col("up_to") - F.col("wanted"))
    nearest = (targets.join(steps, F.col("source").eqNullSafe(F.col("step_source")))
               .groupBy("source", "source_size", "target", "rate", "wanted")
               .agg(F.min(F.struct(miss.alias("miss"), "draw")).alias("step")))
    # Taking no extra copies may come nearer than the first step does.
    last_draw = F.when(F.col("step.miss") < F.col("wanted"), F.col("step.draw")).otherwise(-1)
    nearest = nearest.select(F.col("source").alias(key), F.col("source_size").alias(source_size),
                             F.col("target").alias(target), F.col("rate").alias(rate), last_draw.alias(cut))
    # Stored, the table has a known size: Spark sends it to all tasks while it is
    # small, as one row per source mostly is, and no text is shuffled.
    nearest = stored(nearest, "source-rates")
    times = F.floor(rate) + F.when(F.col(draw) <= F.col(cut), 1).otherwise(0)
    return (sized.join(nearest, F.col("source").eqNullSafe(F.col(key)))
            .select(*docs.columns, size, source_size, target, times.cast("long").alias(copies)))


def mark_copies(docs: DataFrame, seed: int = 17, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words (0 for a null or empty text), ``copies`` how
    often the mix takes the document. Since a few long documents can hold much
    of a source, the draw's cut-off is set where the words drawn, not the
    documents, come nearest to the source's target. Rows with the same
    ``doc_id`` draw alike. Input columns named like a result column are
    replaced; an empty table gives an empty result.
    """
    results = ["size", "source_size", "target", "copies"]
    names = fresh(docs, *results)
    marked = _with_copies(docs, names, seed, weights, max_repeats)
    return with_results(marked, docs, dict(zip(names, results)))


def mix_sources(docs: DataFrame, seed: int = 17, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mark_copies`` says."""
    names = fresh(docs, "size", "source_size", "target", "copies")
    marked = _with_copies(docs, names, seed, weights, max_repeats)
    repeats = F.explode(F.array_repeat(F.lit(1), F.col(names[-1]).cast("int"))).alias(names[0])
    return marked.select(*docs.columns, repeats).select(*docs.columns)
