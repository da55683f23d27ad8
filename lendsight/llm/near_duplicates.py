"""Near duplicates: texts that share most of their five-word shingles.

Each set of shingles gets a sketch of fixed length by rounds of hashed bin
placement: every round throws all elements into bins at random and an empty bin
keeps the smallest that lands there. In the later rounds each has a bin of its
own, so every bin fills. Two sketches agree in about the share of bins that the
sets' similarity says. Bands of bins lead similar sets to common buckets.

Pairs of a bucket are never listed as a whole. First each bucket's members are
compared with one of them. What then still lies in several components of a
bucket is compared in blocks. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import fresh, stored, text_or_empty

SHINGLE = 5
SIMILARITY = 75  # percent
BANDS, BAND_BINS = 51, 5
BINS = BANDS * BAND_BINS
# Sketches of linked sets agree in three quarters of the bins, give or take 3%. Fewer
# than half is over nine times that off, far rarer than a link that no band finds.
LEAST_AGREEING = 0.5
# Members of a bucket that are compared with as many others in one go.
BLOCK = 512
# Texts are hashed together up to this many bytes.
CHUNK = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# A random number per byte; capital letters have those of the small ones.
BYTE_VALUES = np.random.default_rng(11).integers(1 << 63, size=256, dtype="u8") * np.uint64(2) + np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, "u8")
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _chunk_sets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The shingle sets of texts that lie one after another in ``data`` and end at ``ends``."""
    if not len(data):
        return [np.empty(0, "u8")] * len(ends)
    white = WHITE[data]
    fresh_text = np.zeros(len(data) + 1, bool)
    fresh_text[ends] = fresh_text[0] = True
    after_white = np.concatenate(([True], white[:-1]))
    # Of the white space between words one character stays.
    kept = ~white | ~after_white
    place = np.concatenate(([0], np.cumsum(kept)))
    starts = np.flatnonzero(~white & (after_white | fresh_text[:-1]))
    stops = np.flatnonzero(~white & (np.concatenate((white[1:], [True])) | fresh_text[1:])) + 1
    first_word = np.searchsorted(starts, np.concatenate(([0], ends)))
    starts, stops = place[starts], place[stops]

    # A polynomial over the characters so far gives the hash of any stretch.
    values = np.where(white, np.uint64(BASE), BYTE_VALUES[data])[kept]
    size = max(CHUNK, len(values)) + 1
    total = np.concatenate((np.zeros(1, "u8"), np.cumsum(values * _powers(BASE, size)[:len(values)], dtype="u8")))
    shift = _powers(BASE_INVERSE, size)
    sets = []
    for a, b in zip(first_word[:-1], first_word[1:]):
        span = min(SHINGLE, b - a)
        if not span:
            sets.append(np.empty(0, "u8"))
            continue
        left, right = starts[a:b - span + 1], stops[a + span - 1:b]
        sets.append(np.unique(scramble((total[right] - total[left]) * shift[left])))
    return sets


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each whole text (UTF-8 bytes) its sorted distinct shingles as 64-bit hashes.

    Words are separated by ASCII white space; A-Z count as a-z. A text with
    fewer words than a shingle has one shingle, one without words none.
    """
    offsets = np.frombuffer(texts.buffers()[1], "i4" if texts.type == pa.binary() else "i8")
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        last = min(last, len(texts))
        yield from _chunk_sets(data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first])
        first = last


def sketch(elements: np.ndarray) -> np.ndarray:
    """One 64-bit value per bin for a set that isn't empty."""
    mask = np.uint64((1 << 47) - 1)
    bins = np.full(BINS, 1 << 63, "u8")
    done = 0
    while done < BINS and (bins >> np.uint64(63)).any():
        rounds = np.arange(done, min(BINS, done + -(-3 * BINS // len(elements))), dtype="u8")
        thrown = scramble(elements[None, :] ^ scramble((rounds + np.uint64(1)) * np.uint64(BASE))[:, None])
        # Bin, round and hash in one number: sorted, each bin's first is the one that stays.
        landed = (thrown % np.uint64(BINS)) << np.uint64(56) | rounds[:, None] << np.uint64(47) | (thrown >> np.uint64(17)) & mask
        landed = np.sort(landed, axis=None)
        where = (landed >> np.uint64(56)).astype("i8")
        first = np.flatnonzero(np.diff(where, prepend=-1))
        kept = landed[first] & np.uint64((1 << 56) - 1)
        bins[where[first]] = np.minimum(bins[where[first]], kept)
        done += len(rounds)
    for empty in np.flatnonzero(bins >> np.uint64(63)):
        seed = scramble(np.array([BINS + empty + 1], "u8") * np.uint64(BASE))
        bins[empty] = np.uint64(BINS + empty) << np.uint64(47) | scramble(elements ^ seed).min() >> np.uint64(17)
    return scramble(bins)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = _powers(BASE, BAND_BINS)
    for batch in batches:
        sizes, keys, bands, signatures = [], [], [], []
        for elements in shingle_sets(batch.column(1)):
            sizes.append(len(elements))
            if len(elements):
                bins = sketch(elements)
                order = np.arange(len(elements), dtype="u8")
                # Two sums over the sorted elements tell sets apart.
                keys.append(f"{int(scramble(elements ^ order).sum()):016x}{int(scramble(elements + order * order).sum()):016x}")
                groups = (bins.reshape(BANDS, BAND_BINS) * weights).sum(1, dtype="u8")
                bands.append(scramble(groups ^ scramble(np.arange(BANDS, dtype="u8"))).view("i8"))
                signatures.append((bins >> np.uint64(56)).astype("u1").tobytes())
            else:
                keys.append(None), bands.append(None), signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "bands", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [elements.view("i8") for elements in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64())), batch.column(2), batch.column(3)],
                                         ["doc_id", "shingles", "signature", "bands"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Each step hangs the neighbours of every node onto the smallest of them,
    first the larger ones, then the smaller ones, until nothing moves.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the asking members of a bucket and the others of one block."""
    block = block.drop_duplicates(["doc_id", "asks"])
    asking, others = block[block["asks"]], block[~block["asks"]]
    links = []
    if len(asking) and len(others):
        signatures = np.frombuffer(b"".join(others["signature"]), "u1").reshape(len(others), BINS)
        buckets = np.stack(others["bands"])
        sizes = others["shingles"].map(len).to_numpy()
        ids, sets = others["doc_id"].to_numpy(), others["shingles"].to_numpy()
        joined = {c: c for c in block["component"]}

        def root(c):
            while joined[c] != c:
                c = joined[c]
            return c

        components = others["component"].to_numpy()
        columns = ("doc_id", "component", "shingles", "signature", "bands", "band")
        for doc_id, component, own, mine, bands, band in zip(*(asking[c] for c in columns)):
            agree = signatures == np.frombuffer(mine, "u1")
            near = (agree.mean(1) >= LEAST_AGREEING) & (components != component)
            near &= np.minimum(sizes, len(own)) * 100 >= SIMILARITY * np.maximum(sizes, len(own))
            for i in np.flatnonzero(near):
                # A pair that shares several buckets is compared in the first.
                if (buckets[i, :band] == bands[:band]).any() or root(components[i]) == root(component):
                    continue
                shared = len(np.intersect1d(own, sets[i], assume_unique=True))
                if 100 * shared >= SIMILARITY * (len(own) + sizes[i] - shared):
                    links.append((doc_id, ids[i]))
                    joined[root(components[i])] = root(component)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def find_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id`` and ``text``)."""
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_key string, bands array<long>, signature binary"), "sketches")

    # Rows with the same set are one class, which its smallest id stands for.
    known = sketches.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    heads = known.join(classes, (known["set_key"] == classes["set_key"]) & (F.col("doc_id") == F.col("class_id")), "left_semi")
    members = heads.select("doc_id", F.posexplode("bands").alias("band", "bucket")).distinct()
    pivots = (members.groupBy("band", "bucket")
              .agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("pivot"), F.count(F.lit(1)).alias("n"))
              .where("n > 1"))
    members = stored(members.join(pivots, ["band", "bucket"]), "buckets")

    signed = heads.select("doc_id", "signature", "bands").join(members.select("doc_id").distinct(), "doc_id")
    sets = stored(texts.join(signed, "doc_id").mapInArrow(
        _full_sets, "doc_id long, shingles array<long>, signature binary, bands array<long>"), "shingles")

    pairs = members.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    links = stored(pairs.join(right, "b").join(left, "a").where(
        shared * 100 >= (F.size("left") + F.size("right") - shared) * SIMILARITY).select("a", "b"), "links")
    components = connected_components(links)

    # Buckets that still hold several components: all but the most common one
    # ask every other member.
    labelled = members.select("band", "bucket", "doc_id").join(components, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.select("band", "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    counts = labelled.groupBy("band", "bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = (counts.groupBy("band", "bucket")
                    .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
                         (F.sum("n") - F.max("n")).alias("asking"), F.count(F.lit(1)).alias("components"))
                    .where("components > 1"))
    asking_blocks, blocks = F.ceil(F.col("asking") / BLOCK), F.ceil(F.col("n") / BLOCK)
    spread = F.xxhash64("doc_id", "bucket")
    rows = labelled.join(open_buckets, ["band", "bucket"]).withColumns({"i": asking_blocks, "j": blocks})
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asks = rows.where("component != main").withColumn("i", F.pmod(spread, "i")).withColumn("j", every("j"))
    others = rows.withColumn("j", F.pmod(spread, "j")).withColumn("i", every("i"))
    columns = ["band", "bucket", "i", "j", "doc_id", "component"]
    blocked = (asks.select(*columns, F.lit(True).alias("asks"))
               .unionByName(others.select(*columns, F.lit(False).alias("asks"))).join(sets, "doc_id"))
    more = blocked.groupBy("band", "bucket", "i", "j").applyInPandas(_compare_block, "a long, b long")
    components = connected_components(more.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    classes = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two texts are linked if they share at least 75% of all their shingles.
    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches,
    and its document is the one that is kept. Null, empty and blank texts have
    no shingles and no links. Rows without a ``doc_id`` have no component and
    are kept. Rows that repeat a ``doc_id`` with the same text count as one
    document. Other columns of ``docs`` play no part.
    """
    return find_components(docs).withColumn(
        "kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that are kept, one of each group, with all columns of ``docs``.

    Of rows that repeat a ``doc_id`` (or have none) and its text, any one stays.
    """
    # Both lists of ids are stored, so Spark knows their sizes and sends short ones
    # to the documents. Only rows whose id repeats are compared by text.
    (key,) = fresh(docs, "key")
    dropped = stored(mark_near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "dropped")
    repeated = docs.groupBy(F.col("doc_id").alias(key)).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    repeated = stored(repeated, "repeated")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    again = F.col("doc_id").eqNullSafe(F.col(key))
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
