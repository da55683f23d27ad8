"""Phrase collocations, mined with relations of occurrences.

Occurrences are rows of (piece, position, phrase), stored sorted by piece and
position. Phrases grow a word at a time: a merge join of the phrases' and the
single words' occurrences by piece and adjacent position gives the longer ones,
a group count finds those that are frequent, and a semi-join keeps only their
occurrences before the next length. A phrase can't be frequent unless its parts
are, so nothing is lost.

The occurrence tables lie in buckets by piece. The joins of adjacent positions
run bucket by bucket and shuffle nothing, however common a word is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.llm.frames import stored, text_or_empty
from lendsight.session import new_run_dir

# Pieces end at punctuation and at the line breaks 10 to 13, words at spaces and
# tabs. One pass turns capitals small, piece ends into line feeds and tabs into spaces.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCORE_UNIT = 1_000_000
OCCURRENCES_PER_BUCKET = 4_000_000
# Frequent groups (some 50 bytes each in memory) are sent to all tasks up to
# this many; more are joined by a shuffle.
MOST_SENT = 1_000_000


def pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all texts: ``lang`` and their ``words`` in order."""
    text = F.translate(text_or_empty(), CAPITALS + PIECE_ENDS + "\t", SMALL + "\n" * len(PIECE_ENDS) + " ")
    split = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.explode(F.split(text, "\n")).alias("piece"))
    return split.select("lang", F.array_remove(F.split("piece", " "), "").alias("words"))


class Occurrences:
    """Stored tables of phrase occurrences in buckets by piece."""

    def __init__(self, spark: SparkSession, total: int):
        # A session of its own lets buckets by piece alone serve joins by piece
        # and position, without a change to the caller's settings.
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        # The stored order of single words spares the merge join a sort.
        self.spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        self.buckets = 1 + total // OCCURRENCES_PER_BUCKET
        self.folder = new_run_dir(spark, "phrases")
        self.database = f"phrases_{uuid.uuid4().hex[:12]}"
        self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{self.folder}'")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Rows in the partitions that the buckets have."""
        return rows.repartition(self.buckets, "piece")

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        table = f"{self.database}.{name}"
        rows.write.bucketBy(self.buckets, "piece").sortBy("piece", "position").saveAsTable(table)
        return self.spark.table(table)

    def close(self) -> None:
        """Drop the tables made here."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")


def _sent_if_small(groups: DataFrame) -> DataFrame:
    return F.broadcast(groups) if groups.count() <= MOST_SENT else groups


def _numbered(groups: DataFrame, label: str) -> DataFrame:
    """Groups with a ``phrase`` number of their own, stored so that it stays."""
    return stored(groups.withColumn("phrase", F.monotonically_increasing_id()), label)


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a
    language, with their ``words`` and ``count``, and the number of all words by ``lang``."""
    spark = docs.sparkSession
    split = pieces(docs)
    counts = stored(split.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count(), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("n"))
    found = _numbered(counts.where(F.col("count") >= least), "phrases-1")
    levels = [found.select("lang", F.array("word").alias("words"), "count", "phrase")]

    places = (split.withColumn("piece", F.monotonically_increasing_id())
              .select("lang", "piece", F.posexplode("words").alias("position", "word")))
    tables = Occurrences(spark, found.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    try:
        singles = places.join(_sent_if_small(found.drop("count")), ["lang", "word"]).select("piece", "position", "phrase")
        singles = current = tables.store(tables.dealt(singles), "words")
        following = singles.select("piece", F.col("position").alias("next"), F.col("phrase").alias("word"))
        for words in range(2, longest + 1):
            longer = (current.withColumn("next", F.col("position") + (words - 1))
                      .join(following.hint("merge"), ["piece", "next"])
                      .select("piece", "position", F.col("phrase").alias("start"), "word"))
            if words < longest:  # the merge join leaves them in buckets
                longer = tables.store(longer, f"phrases_{words}")
            groups = longer.groupBy("start", "word").count().where(F.col("count") >= least)
            found = _numbered(groups, f"phrases-{words}")
            starts = levels[-1].select("lang", "words", F.col("phrase").alias("start"))
            ends = levels[0].select(F.col("words").alias("last"), F.col("phrase").alias("word"))
            levels.append(found.join(starts, "start").join(ends, "word").select(
                "lang", F.concat("words", "last").alias("words"), "count", "phrase"))
            current = longer.join(_sent_if_small(found.drop("count")), ["start", "word"]).select("piece", "position", "phrase")
        every = levels[0]
        for level in levels[1:]:
            every = every.unionByName(level)
        return stored(every.drop("phrase"), "phrases"), totals
    finally:
        tables.close()


def _part(start: Column, length: Column) -> Column:
    return F.slice("words", start, length)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split into pieces at punctuation and line ends, and a phrase of 2
    to ``longest`` words counts (``a``) wherever its words stand side by side in
    a piece. Cut in two, with parts that occur ``l`` and ``r`` times, it scores
    1,000,000 * a * a / (l * r), rounded down; the cut with the lowest score
    counts, then the first. A phrase goes if a longer one around it occurs at
    least ``absorbed`` percent as often. Ties rank by ``a``, then by the phrase.
    ``n`` is the number of all words of the language.

    A null text counts as empty, a null language as ``und``; repeated rows count
    again; other columns are ignored; an empty table gives an empty result.
    """
    every, totals = frequent_phrases(docs, longest, least)
    size = F.size("words")
    candidates = every.where(size > 1)

    cuts = candidates.select("lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    left = every.select("lang", F.col("words").alias("first"), F.col("count").alias("l"))
    right = every.select("lang", F.col("words").alias("rest"), F.col("count").alias("r"))
    cuts = (cuts.withColumns({"first": _part(F.lit(1), F.col("cut")), "rest": _part(F.col("cut") + 1, size)})
            .join(left, ["lang", "first"]).join(right, ["lang", "rest"]))
    # Counts of up to 16 digits keep the products within 38.
    wide = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cuts = cuts.withColumn("above", wide["a"] * wide["a"] * F.lit(SCORE_UNIT).cast("decimal(7,0)")).withColumn("below", wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "words").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "cut", "a", "l", "r")).alias("best"))

    inner = candidates.where(size > 2).select("lang", "count", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.withColumn("from", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    around = inner.groupBy("lang", _part(F.col("from"), F.col("length")).alias("words")).agg(F.max("count").alias("longer"))
    kept = scored.join(around, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("best.a")))

    phrases = kept.select("lang", F.concat_ws(" ", "words").alias("phrase"), "best.a", "best.l", "best.r", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
