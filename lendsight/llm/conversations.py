"""Repair of conversations: which turns to drop, give another role or add.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, ending with the assistant; an empty one is fine too.
Turns are aligned with every such sequence of roles that is short or long enough
to matter (edit distance, filled only within the band of drifts that can still
cost as little as the best alignment so far), and the cheapest edits win:

    K  keep a turn             0
    R  give it the other role  2
    D  drop it                 3    the only choice for blank and repeated turns
    I  add an empty turn       2

A turn that breaks off costs 1 more unless it is dropped. Of equally cheap
audits (the edits' letters in order) the least in ASCII order counts.

Long conversations are aligned in stretches, for each role that may come before
a stretch and each that may end it, and the stretches' best audits are joined.
So a conversation passes through its task as a stream, however long it is.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import WHITE_SPACE, stored

DROP, ADD, CHANGE = 3, 2, 2
STRETCH = 32
# What the roles so far end with: nothing yet, or the system, user or assistant.
START, SYSTEM, USER, ASSISTANT = "-sua"
LEGAL = {"su", "ua", "au"}
AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
TURN = "conv_id long, place long, role string, text string"
ROWS_PER_BATCH = 5000


def cheapest_alignment(turns: str, target: str, bound: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` the roles of ``target``, or None beyond ``bound``.

    A turn is its role's first letter, in capitals if it breaks off, or ``x`` if
    it has to go.
    """
    n, m = len(turns), len(target)

    def least(drift: int) -> int:
        """What turns dropped and added for this drift cost at least."""
        return ADD * drift if drift > 0 else -DROP * drift

    drifts = [d for d in range(-n, m + 1) if least(d) + least(m - n - d) <= bound]
    if not drifts:
        return None
    low, high = drifts[0], drifts[-1]
    costs: dict[tuple[int, int], int] = {(n, m): 0}
    far = bound + 1

    def edits(i: int, j: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Edits at turn i and target place j in the order of their letters."""
        if i < n:
            yield "D", DROP, (i + 1, j)
        if j < m and target[j] != SYSTEM:
            yield "I", ADD, (i, j + 1)
        if i < n and j < m and turns[i] != "x":
            broken = turns[i].isupper()
            if turns[i].lower() == target[j]:
                yield "K", broken, (i + 1, j + 1)
            elif target[j] != SYSTEM:
                yield "R", CHANGE + broken, (i + 1, j + 1)

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if (i, j) != (n, m):
                costs[i, j] = min((cost + costs.get(to, far) for _, cost, to in edits(i, j)), default=far)
    total = costs.get((0, 0), far)
    if total > bound:
        return None
    place, audit = (0, 0), []
    while place != (n, m):
        letter, place = next((letter, to) for letter, cost, to in edits(*place) if cost + costs.get(to, far) == costs[place])
        audit.append(letter)
    return total, "".join(audit)


def _targets(before: str, after: str, length: int) -> set[str]:
    """The sequences of roles of this length that lead from one state to another."""
    following = ("ua" if before != USER else "au") * (length // 2 + 1)
    openings = ("", SYSTEM) if before == START else ("",)
    targets = {(opening + following)[:length] for opening in openings}
    return {target for target in targets if (target[-1:] or before) == after}


@functools.lru_cache(maxsize=200_000)
def cheapest(turns: str, before: str, after: str) -> tuple[int, str] | None:
    """The cheapest audit that leads ``turns`` from one state to another, least in ASCII order; None if there is none."""
    stay = sum(turn != "x" for turn in turns)
    must = DROP * (len(turns) - stay)
    best, bound = None, DROP * len(turns) + ADD * 2
    # The nearest lengths come first, since they set the narrowest bands.
    for drift in range(len(turns) + 3):
        if best and must + ADD * drift > bound:
            break
        for length in {max(stay - drift, 0), stay + drift}:
            for target in _targets(before, after, length):
                found = cheapest_alignment(turns, target, bound)
                if found and (best is None or found < best):
                    best, bound = found, found[0]
    return best


class Repair:
    """Collects one conversation's turns and finds its cheapest audit."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.paths: dict[str, tuple[int, str]] = {START: (0, "")}
        self.waiting: list[str] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.role, self.row = 0, None, None
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, initial: str, digest: bytes, fault: str) -> None:
        row = (turn, initial, digest)
        if fault == "" or fault == "truncated":
            # Turns with the same number, role and text stand side by side.
            fault = "duplicate" if row == self.row else fault
        if fault:
            self.faults[fault] += 1
        if self.row is not None and self.role + initial not in LEGAL:
            self.illegal += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        self.role, self.row = initial, row
        letter = initial if initial and initial in "sua" else "o"
        self.waiting.append({"": letter, "truncated": letter.upper()}.get(fault, "x"))
        if len(self.waiting) == STRETCH:
            self._align((START, SYSTEM, USER, ASSISTANT))

    def _align(self, ends: tuple[str, ...]) -> None:
        turns, paths = "".join(self.waiting), {}
        for after in ends:
            ways = [(cost + found[0], audit + found[1]) for before, (cost, audit) in self.paths.items()
                    if (found := cheapest(turns, before, after))]
            if ways:
                paths[after] = min(ways)
        self.paths, self.waiting = paths, []

    def result(self) -> tuple:
        self._align((START, ASSISTANT))
        cost, audit = min(self.paths.values())
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names)

    for row in rows:
        waiting.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == ROWS_PER_BATCH or size > 1 << 24:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results():
        current = None
        for conv_id, *turn in _rows(batches):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current.result()
                current = Repair(conv_id)
            current.add(*turn)
        if current is not None:
            yield current.result()

    names = [part.split()[0] for part in AUDIT.split(", ")]
    return _batches(results(), names, [pa.int64()] * 7 + [pa.string()])


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text).cast("binary"), 256))


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        _digest(role, text).alias("digest"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` (role and text
    of an earlier turn) and ``truncated`` (no end mark) the turns by their first
    fault, ``illegal`` the neighbours whose roles may not follow each other;
    ``cost`` and ``audit`` are those of the edits.

    Turns go by ``turn`` (null first), then role, then a digest of their text.
    A null role is none and always changed; a null text is blank; repeated rows
    are duplicates; rows without a ``conv_id`` are one conversation. Other
    columns are ignored; an empty table gives an empty result.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    rows = _keyed(turns).withColumn("fault", fault).drop("text")
    # Only texts that a conversation repeats are joined back; Spark splits a
    # text that makes up much of the table.
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = rows.groupBy("conv_id", "role", "digest").agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
    again = again.where(F.col("first") < F.col("last")).select(
        F.col("conv_id").alias("conv"), F.col("digest").alias("same"), "first")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("digest") == F.col("same")), "left")
    later = F.coalesce(turn > F.col("first"), F.lit(False))
    rows = rows.withColumn("fault", F.when(later & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
    return _ordered(rows).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "digest", "fault").mapInArrow(_audits, AUDIT)


def _replayed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of rows (conv_id, audit, role, text), each conversation's audit first."""
    names = {USER: "user", ASSISTANT: "assistant"}
    conv_id = audit = None
    at = place = 0
    last = START

    def added() -> Iterator[tuple]:
        nonlocal at, place, last
        while at < len(audit) and audit[at] == "I":
            last = USER if last != USER else ASSISTANT
            yield conv_id, place, names[last], ""
            at, place = at + 1, place + 1

    for conv, edits, role, text in rows:
        if edits is not None:
            conv_id, audit, at, place, last = conv, edits, 0, 0, START
        else:
            edit, at = audit[at], at + 1
            if edit != "D":
                last = role[0] if edit == "K" else USER if last != USER else ASSISTANT
                yield conv_id, place, role if edit == "K" else names[last], text
                place += 1
        yield from added()


def _replay(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns, in order."""
    rows = _keyed(turns).withColumn("audit", F.lit(None).cast("string"))
    first = audits.select("conv_id", "audit")
    return _ordered(rows.unionByName(first, allowMissingColumns=True), F.col("audit").isNull()).select("conv_id", "audit", "role", "text")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``audits`` comes from ``audit_conversations`` of the same turns.
    """
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_replayed(_rows(batches)), ["conv_id", "place", "role", "text"],
                        [pa.int64(), pa.int64(), pa.string(), pa.string()])

    return _replay(turns, audits).mapInArrow(replay, TURN)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Per conversation that keeps or gains a turn: ``repaired_sha256``, the digest of its
    repaired turns as lines ``role:text``, taken as they pass."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results():
            conv_id = digest = None
            for conv_id_now, place, role, text in _replayed(_rows(batches)):
                if place == 0:
                    if digest is not None:
                        yield conv_id, digest.hexdigest()
                    conv_id, digest = conv_id_now, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if digest is not None:
                yield conv_id, digest.hexdigest()

        return _batches(results(), ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()])

    return _replay(turns, audits).mapInArrow(digests, "conv_id long, repaired_sha256 string")


def audited_digests(turns: DataFrame) -> DataFrame:
    """``audit_conversations`` with the digest of each repaired conversation (none left: of empty text)."""
    audits = stored(audit_conversations(turns), "audits")
    digests = repaired_digests(turns, audits).withColumnRenamed("conv_id", "conv")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("conv")), "left").drop("conv").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
