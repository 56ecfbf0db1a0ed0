"""Repair conversations into the form that chat training expects."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import ship_package

#: What an edit of a turn costs; a cut-off turn that stays costs CUT_OFF more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
NAMES = {"u": "user", "a": "assistant"}
#: The initials of the last role so far and of the role that may follow it: an
#: optional system turn, then user and assistant in turns.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ENDS = ("", "a")
#: So many turns are repaired at once; longer conversations go on from there.
STRETCH = 32

BLANKS = " \t\n\x0b\x0c\r"
REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=1 << 15)
def lightest_repairs(turns: tuple[str, ...], state: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a stretch of turns, as cost and edit initials.

    A turn is the initial of its role and its fault: ``b`` blank, ``d``
    duplicate, ``t`` cut off, or ``-``. ``state`` is the initial of the role
    before the stretch. The answer names the edits for each role that can come
    last, or, if the stretch is the ``last`` one, only for the cheapest end.

    Repairs are weighted deductions. An item ``at`` a turn with a role before
    it and the item of that turn together give the items at the next turn; an
    insertion leads on at the same turn. Items leave the agenda by least cost,
    then least edits. No deduction is lighter than what it follows from, so
    the first derivation of an item is its lightest, and the search ends with
    the goal. Insertions before the next stretch belong to that one.
    """
    size = len(turns)
    agenda = [(0, "", ("at", 0, state)), *((0, "", ("turn", i, "")) for i in range(size))]
    heapify(agenda)
    done: dict[tuple, tuple[int, str]] = {}

    def deduce(start: tuple, weight: int, edit: str, item: tuple) -> None:
        cost, audit = done[start]
        if item not in done:
            heappush(agenda, (cost + weight, audit + edit, item))

    def edit_turn(place: int, before: str) -> None:
        start, (role, fault) = ("at", place, before), turns[place]
        deduce(start, DELETE, "D", ("at", place + 1, before))
        if fault not in "bd":
            extra = CUT_OFF if fault == "t" else 0
            for new in "sua":
                if (before, new) in FOLLOWS and (new == role or new != "s"):
                    deduce(start, extra + (KEEP if new == role else REROLE), "K" if new == role else "R", ("at", place + 1, new))

    while agenda:
        cost, audit, item = heappop(agenda)
        if item in done:
            continue
        done[item] = cost, audit
        kind, place, before = item
        if kind == "goal":
            return {before: (cost, audit)}
        if kind == "turn":
            for earlier in ("", "s", "u", "a"):
                if ("at", place, earlier) in done:
                    edit_turn(place, earlier)
            continue
        if place < size and ("turn", place, "") in done:
            edit_turn(place, before)
        if place < size or last:
            for new in "ua":
                if (before, new) in FOLLOWS:
                    deduce(item, INSERT, "I", ("at", place, new))
        if last and place == size and before in ENDS:
            deduce(item, 0, "", ("goal", size, ""))
    return {state: found for (kind, place, state), found in done.items() if kind == "at" and place == size}


def edited(rows: list[tuple], edits: str, state: str) -> list[tuple]:
    """The turns (edit, turn, role, text) that a stretch has after its edits."""
    out, rest = [], iter(rows)
    for edit in edits:
        turn, role, text = next(rest)[:3] if edit != "I" else (None, "", "")
        if edit != "D":
            if edit != "K":
                role = NAMES["a" if state == "u" else "u"]
            state = role[:1]
            out.append((edit, turn, role, text))
    return out


class Repair:
    """One conversation, taken in turn by turn, in bounded stretches.

    For each role that may stand last, ``paths`` holds the cheapest edits so
    far: their cost, their place among the paths by edit initials, and the
    stretches not yet decided. A stretch is decided, and handed on, once all
    paths agree on it."""

    def __init__(self, key):
        self.key, self.rows, self.paths = key, [], {"": (0, 0, [])}
        self.faults, self.illegal = dict.fromkeys("bdt-", 0), 0
        self.role = self.first = self.turn = None
        self.turns = self.cost = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> list[tuple]:
        """Take a turn; returns the decided turns."""
        self.faults[fault] += 1
        initial = role[:1]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        ready = self.advance(False) if len(self.rows) == STRETCH else []
        self.rows.append((turn, role, text, fault))
        return ready

    def advance(self, last: bool) -> list[tuple]:
        """Repair the turns at hand; returns (edits, turns) of decided stretches."""
        turns = tuple((row[1][:1] or " ") + row[3] for row in self.rows)
        best: dict[str, tuple] = {}
        for state, (cost, order, _) in self.paths.items():
            for end, (more, edits) in lightest_repairs(turns, state, last).items():
                best[end] = min(best.get(end, (cost + more, order, edits, state)), (cost + more, order, edits, state))
        places = {key: i for i, key in enumerate(sorted({b[1:3] for b in best.values()}))}
        self.paths = {end: (cost, places[order, edits], [*self.paths[state][2], (self.rows, edits, state)])
                      for end, (cost, order, edits, state) in best.items()}
        self.rows, ready = [], []
        open_ = [path[2] for path in self.paths.values()]
        while all(open_) and all(stretch[0] is open_[0][0] for stretch in open_):
            ready.append(open_[0][0])
            for stretch in open_:
                del stretch[0]
        self.cost = min(path[0] for path in self.paths.values())
        return [(edits, edited(rows, edits, state)) for rows, edits, state in ready]

    def gaps(self) -> int:
        return self.turn - self.first + 1 - self.turns if self.turns else 0


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Repair, list[tuple], bool]]:
    """Repair sorted turns: decided stretches, and whether the conversation ends."""
    now = None
    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or key != now.key:
                if now:
                    yield now, now.advance(True), True
                now = Repair(key)
            ready = now.add(*row)
            if ready:
                yield now, ready, False
    if now:
        yield now, now.advance(True), True


def _sorted_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns of each conversation in order, with their faults."""
    or_space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("key"), F.col(turn_col).cast("bigint").alias("turn"), or_space(role_col).alias("role"),
                        or_space(text_col).alias("text")).repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(said == "", "b").when(F.col("again"), "d").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    return (rows.withColumn("again", again).withColumn("fault", fault)
            .sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text", "again").drop("again"))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _run(turns: DataFrame, columns: tuple[str, ...], fields: str, make) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(turns.sparkSession)
    rows = _sorted_turns(turns, *columns)
    key = rows.schema["key"].dataType.simpleString()
    schema = turns.sparkSession.createDataFrame([], f"`{columns[0]}` {key}, {fields}").schema
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _batches(make(_repairs(batches)), arrow), schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The conversations after their cheapest repair, one row for each turn.

    A repaired conversation is empty, or an optional system turn followed by
    pairs of user and assistant. Turns are taken by number, those without one
    first, equal numbers by role and text. Blank turns and repetitions of an
    earlier role and text are deleted. The rest is kept, given the other role,
    deleted, or completed by inserted empty turns, at least cost; of equally
    cheap repairs the one whose edit initials come first is taken.

    Returns the id, ``place`` from 0, ``edit`` (K kept, R role changed, I
    inserted), ``turn``, ``role`` and ``text``. Null roles and texts count as
    one space; turns without an id form one conversation. Only these four
    columns are read; an empty table gives an empty result.

    A conversation is repaired from first to last turn in one task, since
    every edit depends on those before it. Spark sorts the turns, on disk if
    need be, and the task holds only the turns not yet decided.
    """
    def rows(repairs):
        place = 0
        for repair, ready, ended in repairs:
            for _, lines in ready:
                for edit, turn, role, text in lines:
                    yield repair.key, place, edit, turn, role, text
                    place += 1
            place = 0 if ended else place

    return _run(turns, (id_col, turn_col, role_col, text_col), "place bigint, edit string, turn bigint, role string, text string", rows)


def repair_report(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation and what its repair costs, see
    ``repaired_turns``.

    Returns the id, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (turns with that fault, the
    first one counting), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (the initials of all edits, D for deleted turns)
    and ``repaired_sha256``, the digest of the repaired ``role:text`` lines.
    """
    def rows(repairs):
        digest, audit, first = hashlib.sha256(), [], True
        for repair, ready, ended in repairs:
            for edits, lines in ready:
                audit.append(edits)
                for _, _, role, text in lines:
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
            if ended:
                faults = repair.faults
                yield (repair.key, repair.gaps(), faults["b"], faults["d"], faults["t"], repair.illegal, repair.cost, "".join(audit),
                       digest.hexdigest())
                digest, audit, first = hashlib.sha256(), [], True

    return _run(turns, (id_col, turn_col, role_col, text_col), REPORT, rows)
