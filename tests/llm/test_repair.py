"""Repair of damaged conversations against every possible way to edit short ones.

All turns are made up for the test.
"""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from vocatlas.llm import repair
from vocatlas.llm.repair import Turn

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """The least cost and, for it, the first letters in the alphabet, by trying everything."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(inserts) > 3:
            continue
        for letters in itertools.product("DKR", repeat=len(turns)):
            if any(t.fault in ("blank", "duplicate") and x != "D" for t, x in zip(turns, letters)):
                continue
            kept = [(x, t) for x, t in zip(letters, turns)]
            choices, audit = [], ""
            for n, pair in itertools.zip_longest(inserts, kept):
                choices += ["ua"] * n
                audit += "I" * n
                if pair:
                    audit += pair[0]
                    choices += {"D": [], "K": [pair[1].role[:1]], "R": ["ua"]}[pair[0]]
            if any(WELL_FORMED.fullmatch("".join(way)) for way in itertools.product(*choices)):
                cost = sum(repair.COSTS[x] for x in audit) + sum(
                    repair.TRUNCATED for x, t in zip(letters, turns) if x != "D" and t.fault == "truncated")
                best = min(best or (cost, audit), (cost, audit))
    return best


def found(turns):
    script = list(repair.edits(turns))
    cost = sum(repair.COSTS[e.letter] for e in script) + sum(
        repair.TRUNCATED for e in script if e.letter != "D" and e.source and e.source.fault == "truncated")
    assert WELL_FORMED.fullmatch("".join(e.role[0] for e in script if e.role))
    assert [e.source for e in script if e.source] == turns
    return cost, "".join(e.letter for e in script)


def some_turns(n, rng, faults=("", "", "", "truncated", "blank", "duplicate")):
    return [Turn(i, rng.choice(["system", "user", "assistant", "user", "assistant", " "]), "a.", rng.choice(faults))
            for i in range(n)]


@pytest.mark.parametrize("segment", [1, 2, 64])
def test_cheapest_of_all_repairs(segment, monkeypatch):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    rng = random.Random(segment)
    for n in (0, 1, 1, 2, 2, 2, *[3] * 40, *[4] * 40):
        turns = some_turns(n, rng)
        assert found(turns) == all_repairs(turns)


def test_streaming_changes_nothing(monkeypatch):
    rng = random.Random(5)
    many = [some_turns(n, rng) for n in (300, 301, 555)] + [some_turns(400, rng, ("truncated",))] + [
        [Turn(i, " ", "a.", "") for i in range(401)], [Turn(0, "system", "a.", "")] + [Turn(1, "user", "a.", "blank")] * 200]
    whole = []
    for segment in (5, 64, 10_000):
        monkeypatch.setattr(repair, "SEGMENT", segment)
        whole.append([found(turns) for turns in many])
    assert whole[0] == whole[1] == whole[2]


def test_memory_is_freed_while_a_long_conversation_streams_by():
    one = repair.Repair()
    most = 0
    for i in range(5000):
        list(one.add(Turn(i, "assistant" if i % 2 else "user", "a.", "")))
        most = max(most, len(one.open))
    assert most < 200


def test_reports_and_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "and"),
        (2, None, None, None), (3, 0, "assistant", "é!"), (None, 0, "user", "x?"), (None, 1, "assistant", "y. "),
        (4, 2, "user", "Long " * 100_000 + "."), (4, None, "system", "Be kind.\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("edit", F.lit(1))
    every = turns.select("conv_id").union(spark.range(9, 10).toDF("conv_id"))
    reports = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_reports(turns, every).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert reports == {
        1: (3, 0, 1, 1, 1, 8, "KKDD", digest("user:Hi.\nassistant:Yes.")),
        2: (0, 1, 0, 0, 0, 4, "D", digest("")),
        3: (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:é!")),
        4: (0, 0, 0, 0, 0, 3, "KKI", digest("system:Be kind.\n\nuser:" + rows[8][3] + "\nassistant:")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:x?\nassistant:y. ")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    script = repair.repair_turns(turns).filter("conv_id = 1 or conv_id = 3").orderBy("conv_id", "place").collect()
    assert [tuple(r)[2:] for r in script] == [
        ("K", "", 0, "user", "Hi."), ("K", "", 1, "assistant", "Yes."), ("D", "duplicate", 1, None, None),
        ("D", "truncated", 5, None, None), ("I", None, None, "user", ""), ("K", "", 0, "assistant", "é!")]
    assert repair.repair_reports(turns.limit(0), every.limit(0)).count() == 0
