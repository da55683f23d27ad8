"""Packing documents into training sequences of a fixed number of tokens.

How well documents fit depends on their lengths alone, and there are at most
as many lengths as tokens in a sequence. So the packing is planned on the
counts per length, and the plan then places the documents by their number
within their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.frames import stored
from lendsight.llm.tokens import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, row long"
# Pieces of one length are numbered in groups of about this many.
GROUP = 4096


def _cutter(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        row = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), row))
                    row += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "row"])

    return cut


def _best_pair(lengths: list[int], free: Counter, least: int, most: int) -> tuple[int, int] | None:
    """Two free pieces whose lengths add up to as much as possible above ``least``, up to ``most``."""
    best, pair = least, None
    low, high = 0, bisect.bisect_left(lengths, most) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > most or low == high and free[lengths[low]] < 2:
            high -= 1
        else:
            if total > best:
                best, pair = total, (lengths[low], lengths[high])
            low += 1
    return pair


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences that hold all pieces, as (how many, lengths of the pieces in each).

    A sequence is filled with the longest piece that fits, again and again.
    Then its shortest piece makes way for two free pieces if they fill the
    sequence better. Sequences with the same lengths are planned at once.
    """
    free = Counter({length: n for length, n in counts.items() if n})
    plan = []
    while free:
        lengths = sorted(free)
        gap, taken = capacity, []
        at = len(lengths) - 1
        while (at := bisect.bisect_right(lengths, gap, 0, at + 1) - 1) >= 0:
            times = min(free[lengths[at]], gap // lengths[at])
            taken += [lengths[at]] * times
            gap -= times * lengths[at]
            at -= 1
        if gap:
            rest = free - Counter(taken)
            pair = _best_pair(sorted(rest), rest, taken[-1], taken[-1] + gap)
            if pair:
                taken[-1:] = sorted(pair, reverse=True)
        need = Counter(taken)
        times = min(free[length] // n for length, n in need.items())
        plan.append((times, taken))
        for length, n in need.items():
            free[length] -= n * times
            if not free[length]:
                del free[length]
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first number, first sequence, offset): the piece of a length
    with number ``first number + i`` goes to sequence ``first sequence + i``."""
    rows, numbered, sequence = [], Counter(), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), "i8").reshape(-1, 4)


def number_within_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """``pieces`` with ``number``: 0, 1, 2, ... among the pieces of the same length.

    A length that many pieces share is numbered in groups, each of which goes
    on where the group before it ends.
    """
    parts = F.ceil(F.col("count") / F.lit(GROUP))
    # The counts have at most one row per length of a sequence.
    pieces = (pieces.join(F.broadcast(counts), "length")
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "row"), parts)).drop("count"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "row")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return (pieces.withColumn("within", F.row_number().over(within) - 1).join(firsts, ["length", "part"])
            .withColumn("number", F.col("first") + F.col("within")).drop("part", "within", "first"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document with the sequence and offset where it lies.

    Texts are encoded whole (a null text counts as empty) and end with
    ``end_id``; only documents longer than ``capacity`` are cut. Columns:
    ``doc_id``, ``piece``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Rows that repeat a
    document are packed as often as they occur. An empty table gives no rows.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer, capacity, end_id), PIECES), "pieces")
    counts = pieces.groupBy("length").count()
    places = _places(best_two_fit({r["length"]: r["count"] for r in counts.collect()}, capacity))
    most = 1 << 40
    firsts = places[:, 0] * most + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(firsts, length.to_numpy() * most + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + number.to_numpy() - places[at, 1], "offset": places[at, 3]})

    numbered = number_within_length(pieces, counts)
    return numbered.withColumn("place", place("length", "number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
