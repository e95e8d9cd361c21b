"""Repair of damaged conversations by the cheapest edits that give a well-formed exchange of turns.

A well-formed conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Every turn is kept (K), given another role (R) or deleted (D), and turns without
text may be inserted (I).  Blank turns and repeats must go; a turn cut off before the end of its
sentence costs extra unless it goes.  Of the cheapest ways, the one whose letters come first in
the alphabet counts.

Both aims are one whole number: the cost in the high digits, below it the letters written so far, one
octal digit each, with zeros up to a fixed width.  The least number over the paths of an acyclic graph,
from turn to turn and role to role, then decides everything.

Spark sorts each conversation's turns into one task, which reads them as a stream: letters on which all
paths agree are final, and their turns leave memory.  A conversation of any length needs memory for
the turns still open and 16 bytes for each text seen, to know repeats.

Defined results for odd input: a missing role or text counts as one space, hence as a foreign role or a
blank turn; turns without a number come first, and turns with the same number are taken by role and
text; rows without a conversation id are one conversation; other columns are ignored; an empty
table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each edit costs.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Added for a truncated turn that stays.
TRUNCATED = 3
#: The role that ends a conversation so far, and what may follow it: by initial, "" at the start.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: The one role that an inserted or renamed turn can take after each.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
WHOLE = ("", "a")
#: Octal digits of the letters, in alphabetical order; 0 is left for the end.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
CODES, LETTERS = str.maketrans("DIKR", "1234"), str.maketrans("1234", "DIKR")
#: A path that costs this much more than another one can't win: the other could follow it for less.
FAR = 10
#: Turns read before final letters are looked for.
SEGMENT = 64
#: Rows in an Arrow batch.
TOGETHER = 2000

WHITE_SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}


class Turn(NamedTuple):
    """A turn as found, with the first fault that it has: blank, duplicate, truncated or none."""

    turn: int | None
    role: str
    text: str
    fault: str


class Edit(NamedTuple):
    """One letter of a repair: the turn it is about (none if inserted), and role and text after it (none if deleted)."""

    letter: str
    source: Turn | None
    role: str | None
    text: str | None


class Path(NamedTuple):
    """The cheapest way to a place in the graph: its number, and how many letters that holds."""

    weight: int
    letters: int


@dataclass
class Repair:
    """The repair of one conversation whose turns come one by one."""

    open: list[Turn] = field(default_factory=list)
    role: str = ""                                              # initial of the last turn that left
    paths: dict[str, tuple[int, str]] = field(default_factory=lambda: {"": (0, "")})  # cost and letters still open
    read: int = 0                                               # how many open turns the paths have passed

    def add(self, turn: Turn) -> Iterator[Edit]:
        self.open.append(turn)
        if len(self.open) - self.read >= SEGMENT:
            self._advance()
            yield from self._leave(os.path.commonprefix([letters for _, letters in self.paths.values()]))

    def close(self) -> Iterator[Edit]:
        self._advance(last=True)
        yield from self._leave(min(self.paths[role] for role in WHOLE if role in self.paths)[1])

    def _advance(self, last: bool = False) -> None:
        """Take the paths past all turns read, and past inserted turns at the end of the ``last`` ones."""
        new = self.open[self.read:]
        width = max(len(letters) for _, letters in self.paths.values()) + 3 * len(new) + 2

        def step(path: Path, letter: str, extra: int = 0) -> Path:
            cost, digit = COSTS[letter] + extra, DIGITS[letter]
            return Path(path.weight + (cost << 3 * width) + (digit << 3 * (width - 1 - path.letters)), path.letters + 1)

        def offer(places: dict[str, Path], role: str, path: Path) -> None:
            if role not in places or path < places[role]:
                places[role] = path

        def insert(places: dict[str, Path]) -> None:
            for role in ("", "s", "a", "u"):
                if role in places:
                    offer(places, NEXT[role][0], step(places[role], "I"))

        places = {role: Path((cost << 3 * width) + int(letters.translate(CODES).ljust(width, "0"), 8), len(letters))
                  for role, (cost, letters) in self.paths.items()}
        for turn in new:
            insert(places)
            after: dict[str, Path] = {}
            extra = TRUNCATED if turn.fault == "truncated" else 0
            for role, path in places.items():
                offer(after, role, step(path, "D"))
                if turn.fault in ("blank", "duplicate"):
                    continue
                if kept := FOLLOWS[role].get(turn.role[:1]):
                    offer(after, kept, step(path, "K", extra))
                offer(after, NEXT[role][0], step(path, "R", extra))
            places = after
        if last:
            insert(places)
        least = min(places.values()).weight >> 3 * width
        mask = (1 << 3 * width) - 1
        self.paths = {
            role: ((path.weight >> 3 * width) - least, f"{path.weight & mask:0{width}o}"[:path.letters].translate(LETTERS))
            for role, path in places.items() if (path.weight >> 3 * width) - least <= FAR}
        self.read = len(self.open)

    def _leave(self, letters: str) -> Iterator[Edit]:
        """Carry out letters that all paths share, and forget their turns."""
        done = 0
        for letter in letters:
            source = None
            if letter != "I":
                source, done = self.open[done], done + 1
            if letter == "D":
                yield Edit(letter, source, None, None)
                continue
            role = source.role if letter == "K" else NEXT[self.role]
            self.role = role[0]
            yield Edit(letter, source, role, source.text if source else "")
        del self.open[:done]
        self.read -= done
        self.paths = {role: (cost, path[len(letters):]) for role, (cost, path) in self.paths.items()}


def find_faults(rows: Iterable[tuple[object, int | None, str, str]]) -> Iterator[Turn]:
    """The turns of one conversation in order, each with its first fault."""
    seen: set[bytes] = set()
    for _, turn, role, text in rows:
        digest = blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        said = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not said else "duplicate" if digest in seen else
                 "" if said[-1] in ".!?" else "truncated")
        seen.add(digest)
        yield Turn(turn, role, text, fault)


def edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest repair of a conversation, as a stream of edits in the order of its turns."""
    repair = Repair()
    for turn in turns:
        yield from repair.add(turn)
    yield from repair.close()


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation's id and turns, from batches sorted by conversation."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, own in groupby(rows, key=itemgetter(0)):
        yield conversation, find_faults(own)


def _in_order(turns: DataFrame) -> DataFrame:
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), deleted turns included.

    Columns: ``conv_id``; ``place`` of the edit from 0; ``edit`` (K, R, D or I); the ``fault`` found; the
    ``turn`` it is about (null if inserted); ``role`` and ``text`` after the repair (null if deleted).
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["place", "edit", "fault", "turn", "role", "text"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None

        def watched() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield batch

        rows = ((conversation, place, edit.letter, edit.source and edit.source.fault, edit.source and edit.source.turn,
                 edit.role, edit.text)
                for conversation, own in conversations_of(watched()) for place, edit in enumerate(edits(own)))
        while some := list(islice(rows, TOGETHER)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), [id_type, *types])],
                                             ["conv_id", *names])

    return _in_order(turns).mapInArrow(
        repaired, f"conv_id {kind}, place long, edit string, fault string, turn long, role string, text string")


class Report:
    """What was wrong with one conversation and what its repair came to, counted while the edits stream by."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
        self.numbers: set[int] = set()
        self.illegal = self.cost = 0
        self.before = ""

    def watch(self, turns: Iterable[Turn]) -> Iterator[Turn]:
        for turn in turns:
            self.faults[turn.fault] += 1
            if turn.turn is not None:
                self.numbers.add(turn.turn)
            initial = turn.role[:1]
            self.illegal += sum(self.faults.values()) > 1 and self.before + initial not in LEGAL
            self.before = initial
            yield turn

    def row(self, turns: Iterable[Turn]) -> tuple:
        letters, digest, between = [], sha256(), ""
        for edit in edits(self.watch(turns)):
            letters.append(edit.letter)
            self.cost += COSTS[edit.letter]
            if edit.letter != "D":
                self.cost += TRUNCATED * bool(edit.source and edit.source.fault == "truncated")
                digest.update(f"{between}{edit.role}:{edit.text}".encode())
                between = "\n"
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        return (gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost,
                "".join(letters), digest.hexdigest())


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: the faults of its ``turns`` and their cheapest repair.

    Columns: ``gaps`` in the numbers of its turns; ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``
    neighbours; the repair's ``cost``, its letters as ``audit``, and the SHA-256 of the repaired turns as lines
    ``role:text``.  A conversation without turns has zeros, no letters, and the digest of nothing.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conversation, *Report().row(own)) for conversation, own in conversations_of(batches))
        while some := list(islice(rows, TOGETHER)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)],
                                             ["conv_id", *counts, "audit", "repaired_sha256"])

    found = _in_order(turns).mapInArrow(
        report, f"conv_id {kind}, {''.join(f'{name} long, ' for name in counts)}audit string, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
