"""Exact duplicates: a two-pass Bloom filter keeps unique rows out of the shuffle.

The first pass sets two bits per document in a table of 64-bit words and keeps
the bits that at least two documents set. The second pass looks every document
up in that small table: one whose two bits are not both there has no equal and
passes straight through. Only the others are grouped by their full digest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import WHITE_SPACE, fresh, text_or_empty, with_results

ROWS_PER_WORD = 4
# The filter is broadcast, so its size is bounded. A corpus beyond it fills the
# filter up and more unique rows join the shuffle; the result stays the same.
MAX_FILTER_WORDS = 1 << 21


def text_digest(column: str = "text") -> Column:
    """SHA-256 of the text without white space, in lowercase hex."""
    text = text_or_empty(column)
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.sha2(text.cast("binary"), 256)


def _bit_numbers(key: Column) -> tuple[Column, Column]:
    """Two different bit numbers in 0..63, from the key's upper bits."""
    first = F.shiftrightunsigned(key, 58).cast("int")
    step = F.pmod(F.shiftrightunsigned(key, 40), F.lit(63)).cast("int") + 1
    return first, F.pmod(first + step, F.lit(64))


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def repeated_bits(keys: DataFrame, key: str, words: int) -> DataFrame:
    """The filter: one row (word, bits) per word with bits that two or more rows set."""
    bits = keys.select(F.pmod(key, F.lit(words)).alias("word"),
                       F.explode(F.array(*_bit_numbers(F.col(key)))).alias("bit"))
    twice = bits.groupBy("word", "bit").count().where("count > 1")
    return twice.groupBy("word").agg(F.bit_or(_bit(F.col("bit"))).alias("bits"))


def _with_groups(docs: DataFrame, names: list[str], max_filter_words: int, one_each: bool = False) -> DataFrame:
    """``docs`` with digest, id that stays, group size and decision under the given new names.

    ``one_each`` leaves a single row of each group.
    """
    digest, keep_id, group_size, kept = names
    key, word, bits, preference, best = fresh(docs, "key", "word", "bits", "preference", "best")
    words = 1 << math.ceil(math.log2(max(docs.count() / ROWS_PER_WORD, 64)))
    words = min(words, max_filter_words)

    hashed = (docs.withColumn(digest, text_digest())
              .withColumn(key, F.xxhash64(digest))
              .withColumn(word, F.pmod(key, F.lit(words))))
    seen_twice = repeated_bits(hashed.select(key), key, words).toDF(word, bits)
    first, second = _bit_numbers(F.col(key))
    mask = _bit(first).bitwiseOR(_bit(second))
    hashed = (hashed.join(F.broadcast(seen_twice), word, "left")
              .withColumn(bits, F.coalesce(F.col(bits).bitwiseAND(mask) == mask, F.lit(False))))

    unique = hashed.where(~F.col(bits)).select(
        *docs.columns, digest, F.col("doc_id").alias(keep_id),
        F.lit(1).cast("long").alias(group_size), F.lit(True).alias(kept))
    candidates = hashed.where(bits).withColumn(
        preference, F.struct((-F.length(text_or_empty())).alias("shortness"), F.col("doc_id").alias("id")))
    groups = candidates.groupBy(digest).agg(
        F.min(preference).alias(best), F.count(F.lit(1)).alias(group_size))
    # With the second key both sides are shuffled for the join alone, and Spark
    # can split a group that holds much of the corpus.
    groups = groups.withColumn(key, F.xxhash64(digest))
    grouped = candidates.join(groups, [digest, key])
    stays = F.col("doc_id").eqNullSafe(F.col(best)["id"])
    if one_each:
        # Rows that repeat a document tie. Each task reduces its own before they are shuffled.
        longest = F.col(preference)["shortness"] == F.col(best)["shortness"]
        grouped = grouped.where(stays & longest).dropDuplicates([digest])
    grouped = grouped.select(*docs.columns, digest, F.col(best)["id"].alias(keep_id), group_size, stays.alias(kept))
    return unique.unionByName(grouped)


def mark_exact_duplicates(docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS) -> DataFrame:
    """All rows of ``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they match after removing white space; a null text
    counts as empty. Of equal texts the one with most characters stays, then
    the smallest ``doc_id`` (null before all others). Rows that repeat a
    ``doc_id`` and its text are one document and share its decision. Input
    columns named like a result column are replaced; an empty table gives an
    empty result.
    """
    results = ["text_sha256", "keep_id", "group_size", "kept"]
    names = fresh(docs, *results)
    return with_results(_with_groups(docs, names, max_filter_words), docs, dict(zip(names, results)))


def drop_exact_duplicates(docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS) -> DataFrame:
    """The documents that stay, one row of each group, with the columns of ``docs``.

    Of rows that repeat a ``doc_id`` (or have none) and its text, any one stays.
    """
    names = fresh(docs, "text_sha256", "keep_id", "group_size", "kept")
    return _with_groups(docs, names, max_filter_words, one_each=True).select(*docs.columns)
