import hashlib
import itertools
import random

import pytest

from lendsight.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_search(turns):
    """The cheapest audit by trying every edit in every state, turn by turn."""
    follows = {c.START: "su", c.SYSTEM: "u", c.USER: "a", c.ASSISTANT: "u"}

    def with_inserts(paths):
        for _ in range(3):
            for state, (cost, audit) in list(paths.items()):
                for to in follows[state].replace("s", ""):
                    paths[to] = min(paths.get(to, (10**9, "")), (cost + 2, audit + "I"))
        return paths

    paths = with_inserts({c.START: (0, "")})
    for turn in turns:
        new = {}
        for state, (cost, audit) in paths.items():
            ways = [(state, 3, "D")]
            if turn != "x":
                role, broken = turn.lower(), turn.isupper()
                ways += [(to, broken if to == role else 2 + broken, "K" if to == role else "R")
                         for to in follows[state] if to == role or to != "s"]
            for to, more, letter in ways:
                new[to] = min(new.get(to, (10**9, "")), (cost + more, audit + letter))
        paths = with_inserts(new)
    return min(paths[state] for state in (c.START, c.ASSISTANT) if state in paths)


def audit(turns, stretch=c.STRETCH):
    repair = c.Repair(1)
    for letter in turns:
        repair.waiting.append(letter)
        if len(repair.waiting) == stretch:
            repair._align((c.START, c.SYSTEM, c.USER, c.ASSISTANT))
    return repair.result()[-2:]


@pytest.mark.parametrize("stretch", [1, 3, c.STRETCH])
def test_audits_are_the_cheapest_and_least(stretch):
    rng = random.Random(stretch)
    rows = ["".join(p) for n in range(5) for p in itertools.product("suaoUx", repeat=n)]
    rows += ["".join(rng.choice("suauauaoSUAx") for _ in range(rng.randrange(5, 30))) for _ in range(60)]
    for turns in rows:
        assert audit(turns, stretch) == plain_search(turns), turns


def test_long_conversations_cost_what_the_plain_search_finds():
    rng = random.Random(1)
    turns = "".join(rng.choice("uauauauauauaAx") for _ in range(400))
    assert audit(turns)[0] == plain_search(turns)[0]


# Made-up turns for the test, with every fault and odd value.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Well?"), (1, 5, "user", "And"),
    (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 1, "assistant", " \n"), (2, 2, "user", "Same."), (2, 3, None, "Yes.  "),
    (3, None, "user", "No number."), (3, None, "assistant", None), (None, 7, "tool", "No id."), (4, 1, "", ""), (5, 3, "assistant", "One."),
]


def expected(rows):
    """The faults, audit and repaired turns of one conversation, told in the plainest way."""
    rows = [(turn, role or "", text or "") for _, turn, role, text in rows]
    letters, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip()[-1] not in ".!?" else None)
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += letter if fault is None else letter.upper() if fault == "truncated" else "x"
        if fault:
            faults[fault] += 1
    cost, edits = plain_search(letters)
    repaired, waiting = [], iter(rows)
    for edit in edits:
        _, role, text = next(waiting) if edit != "I" else (None, None, "")
        if edit != "D":
            due = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
            repaired.append((role if edit == "K" else due, text))
    turns = {turn for turn, *_ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *faults.values(), illegal, cost, edits), repaired


def test_conversations_are_repaired_whole(spark):
    rng = random.Random(3)
    rows = list(ROWS)
    for turn in range(150):  # longer than a stretch
        rows.append((9, turn, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(99)}{rng.choice(['.', '.', ''])}"))
    turns = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).repartition(5)
    audits = c.audit_conversations(turns).collect()
    repaired = {}
    for row in c.repair_conversations(turns, spark.createDataFrame(audits, c.AUDIT)).orderBy("conv_id", "place").collect():
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    digests = {row.conv_id: row.repaired_sha256 for row in c.audited_digests(turns).collect()}
    assert len(audits) == len(digests) == len({row[0] for row in rows})
    for found in audits:
        of = sorted((row for row in rows if row[0] == found.conv_id),
                    key=lambda row: (row[1] is not None, row[1] or 0, row[2] or ""))
        want, result = expected(of)
        assert tuple(found)[1:] == want, found
        assert repaired.get(found.conv_id, []) == result
        assert digests[found.conv_id] == hashlib.sha256("\n".join(":".join(r) for r in result).encode()).hexdigest()


def test_an_empty_table_has_no_conversations(spark):
    assert c.audited_digests(spark.createDataFrame([], SCHEMA)).count() == 0
