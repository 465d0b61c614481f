"""Repair of conversation structure by depth-first branch and bound.

A sound conversation is an optional system turn followed by pairs of user and assistant
turns. Each turn can be kept (K), given the role that is due (R) or deleted (D), and an
empty turn can be inserted (I), at a cost each. The cheapest edits are found with an
explicit stack: a suffix is bounded from below by the least cost of each of its turns, the
incumbent is the cheapest complete repair so far, and a table per place and state drops
prefixes that are no better than one seen there before. Of equally cheap repairs the one
whose letters sort first wins. Nothing is left on the stack at the end, which proves it.

Turns reach the search sorted, by way of one shuffle, and it reads them in windows, so a
very long conversation needs no more memory than the texts whose edits are still open.
It stays in one task all the same: its edits and the digest of its text are sequences.

Defined cases: a null role or text counts as one space; turns without a number come first;
rows of one turn go by role and text, and exact copies follow each other; rows without a
conversation id form one conversation; other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5   # costs of edits, and of leaving a turn truncated
WINDOW = 48                                      # turns that are searched at once
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = "-sua"
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
MUST_GO = "x"
# A turn's code is its role's initial, or "?" for any other role; truncated turns have a capital or "!".
LEAST = {MUST_GO: DELETE, "s": 0, "u": 0, "a": 0, "?": REROLE} | dict.fromkeys("SUA!", min(DELETE, TRUNCATED))


def turn_code(role: str, fault: str) -> str:
    """The one letter that the search needs to know about a turn."""
    if fault in ("blank", "duplicate"):
        return MUST_GO
    initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
    return initial if fault == "none" else initial.upper().replace("?", "!")


def edits(code: str, state: str) -> list[tuple[int, str, str]]:
    """The ways to treat a turn in a state: (cost, letter, next state)."""
    ways = [(DELETE, "D", state)]
    if code != MUST_GO:
        extra = TRUNCATED if code in "SUA!" else 0
        role = code.lower()
        if role == DUE[state] or (role == SYSTEM and state == START):
            ways.append((extra, "K", role))
        ways.append((extra + REROLE, "R", DUE[state]))
    return ways


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, start: str, goals: str) -> tuple[int, str] | None:
    """Cost and letters of the cheapest repair of some turns that leads from ``start`` to one of the ``goals``."""
    bound = [0]
    for code in reversed(codes):
        bound.append(bound[-1] + LEAST[code])
    bound.reverse()
    best, seen, stack = None, {}, [(0, "", 0, start)]
    while stack:
        cost, letters, at, state = stack.pop()
        if best and (cost + bound[at], letters) > (best[0], best[1][:len(letters)]):
            continue
        if (at, state) in seen and seen[at, state] <= (cost, letters):
            continue
        seen[at, state] = cost, letters
        if at == len(codes) and state in goals and (best is None or (cost, letters) < best):
            best = cost, letters
        ways = [(cost + INSERT + bound[at], "I", DUE[state], at)]
        if at < len(codes):
            ways += [(cost + c + bound[at + 1], letter, after, at + 1) for c, letter, after in edits(codes[at], state)]
        for least, letter, after, then in sorted(ways, reverse=True):  # the most promising way is popped first
            stack.append((least - bound[then], letters + letter, then, after))
    return best


class Repair:
    """One conversation as its turns arrive: counts of faults, and repaired turns as soon as they are settled."""

    def __init__(self, name):
        self.name, self.turns, self.codes = name, [], ""
        self.paths = {START: (0, "")}   # cheapest edits to each state after the searched turns, from the last settled one on
        self.state, self.cost, self.letters = START, 0, []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "none": 0}
        self.illegal, self.initial = 0, None
        self.first, self.last, self.distinct = None, None, 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> Iterator[tuple[str, str, str]]:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.faults[fault] += 1
        self.turns.append((role, text))
        self.codes += turn_code(role, fault)
        if len(self.codes) == WINDOW * 2:   # one window is always left for the end
            self._search(self.codes[:WINDOW])
            self.codes = self.codes[WINDOW:]
            settled = os.path.commonprefix([letters for _, letters in self.paths.values()])
            self.paths = {s: (c, letters[len(settled):]) for s, (c, letters) in self.paths.items()}
            yield from self._apply(settled)

    def _search(self, codes: str) -> None:
        after = {}
        for goal in (START, SYSTEM, USER, ASSISTANT):
            found = [(c + way[0], letters + way[1]) for state, (c, letters) in self.paths.items()
                     if (way := cheapest_edits(codes, state, goal))]
            if found:
                after[goal] = min(found)
        self.paths = after

    def end(self) -> Iterator[tuple[str, str, str]]:
        """The rest of the repaired turns; ``cost`` and ``letters`` are final afterwards."""
        if len(self.codes) > WINDOW:
            self._search(self.codes[:WINDOW])
            self.codes = self.codes[WINDOW:]
        goals = START + ASSISTANT
        self.cost, letters = min((c + way[0], letters + way[1]) for s, (c, letters) in self.paths.items()
                                 if (way := cheapest_edits(self.codes, s, goals)))
        yield from self._apply(letters)

    def _apply(self, letters: str) -> Iterator[tuple[str, str, str]]:
        """Edit the oldest open turns; yields (letter, role, text) of what stays."""
        self.letters.append(letters)
        at = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self.turns[at]
            at += letter != "I"
            if letter == "D":
                continue
            if letter == "K":
                self.state = role[0]
            else:
                self.state = DUE[self.state]
                role = ROLES[self.state]
            yield letter, role, text
        del self.turns[:at]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` of whole conversations, in order within a task, with each one's first fault."""
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    order = F.col("turn").asc_nulls_first()
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order))
    fault = (F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("none"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    # Dealt by conversation once; finding repeated turns and the search both build on that.
    return (rows.repartition("conv_id").withColumn("nth", nth).withColumn("fault", fault)
            .sortWithinPartitions(F.col("conv_id").asc_nulls_first(), order, "role", "text", "nth").drop("nth"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Repair, list[tuple[str, str, str]], bool]]:
    """(conversation, repaired turns, whether it is complete), a part of a conversation at a time."""
    now = None
    for batch in batches:
        for name, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if now is None or now.name != name:
                if now is not None:
                    yield now, list(now.end()), True
                now = Repair(name)
            if settled := list(now.add(*turn)):
                yield now, settled, False
    if now is not None:
        yield now, list(now.end()), True


def _per_task(turns: DataFrame, rows_of: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Rows ``(conv_id, *columns)`` that ``rows_of`` makes from the conversations of a task."""
    marked = marked_turns(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field("conv_id").type, *(pa.int64() if t == "long" else pa.string() for t in columns.values())]
        rows = rows_of(_conversations(chain([first], batches)))
        while part := list(islice(rows, 5_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], ["conv_id", *columns])

    name = marked.schema["conv_id"].dataType.simpleString()
    return marked.mapInArrow(run, ", ".join([f"conv_id {name}", *(f"{c} {t}" for c, t in columns.items())]))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, position, edit, role, text)``, positions from 1."""
    def rows(conversations):
        position = 0
        for now, settled, done in conversations:
            for turn in settled:
                position += 1
                yield now.name, position, *turn
            position = 0 if done else position

    return _per_task(turns, rows, {"position": "long", "edit": "string", "role": "string", "text": "string"})


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and letters, and the repaired text's digest.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles do not follow each other. ``repaired_sha256`` is over the
    lines ``role:text``.
    """
    def rows(conversations):
        digest, between = hashlib.sha256(), b""
        for now, settled, done in conversations:
            for _, role, text in settled:
                digest.update(between + f"{role}:{text}".encode("utf-8", "replace"))
                between = b"\n"
            if done:
                gaps = now.last - now.first + 1 - now.distinct if now.distinct else 0
                yield (now.name, gaps, *(now.faults[f] for f in ("blank", "duplicate", "truncated")), now.illegal, now.cost,
                       "".join(now.letters), digest.hexdigest())
                digest, between = hashlib.sha256(), b""

    counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long")
    return _per_task(turns, rows, counts | {"audit": "string", "repaired_sha256": "string"})
