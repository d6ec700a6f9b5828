"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A good conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. The cheapest edits that make one are found by the Viterbi
method: after each turn, every state of the conversation keeps the best way to reach
it, its survivor. Survivors share a tree of edits. As soon as all of them descend
from one place in it, the edits up to there are certain, leave the tree and are
passed on, so the tree holds only what is still open. Turns stream through in order;
no conversation is held in memory as a whole.

Equally cheap ways are compared by all their open edits, letter by letter. Two
survivors never differ by length alone, since each ends with the edit of the same turn.
So the order of two is settled where they part, and keeping it up to date replaces
reading them again.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from segmentflow.llm.batches import ROWS
from segmentflow.sources.shared import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: States of a repaired conversation: nothing yet, or its last role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role that can follow a state, besides a first system turn, and the state it leads to.
FOLLOWS = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (EMPTY, ASSISTANT)
#: From any state, this much pays for going on as any other would.
BRIDGE = 10

SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


@cache
def edits(state: int, initial: str, fault: str | None) -> tuple[tuple[str, int, int, tuple[str | None, ...]], ...]:
    """Ways to treat a turn in a state: letters, new state, cost, and the new roles (None: as it was)."""
    ways = [(DELETE, state, DELETE_COST, ())]
    if fault in (BLANK, DUPLICATE):
        return tuple(ways)
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if state == EMPTY and initial == "s":
        ways.append((KEEP, SYSTEM, extra, (None,)))
    letters, cost, roles = "", extra, ()
    for _ in range(3):
        role, after = FOLLOWS[state]
        if role[0] == initial:
            ways.append((letters + KEEP, after, cost, (*roles, None)))
        ways.append((letters + REROLE, after, cost + REROLE_COST, (*roles, role)))
        letters, cost, roles, state = letters + INSERT, cost + INSERT_COST, (*roles, role), after
    return tuple(ways)


class Edits:
    """A stretch of the tree without forks: one string of letters for each turn."""

    __slots__ = ("parent", "letters", "children")

    def __init__(self, parent: Edits | None):
        self.parent, self.letters, self.children = parent, [], []


class Survivor:
    """The best way to one state. ``order`` ranks survivors by all their letters."""

    __slots__ = ("cost", "order", "leaf", "digest")

    def __init__(self, cost: int, order: int, leaf: Edits, digest):
        self.cost, self.order, self.leaf, self.digest = cost, order, leaf, digest


class Repair:
    """Finds the edits of one conversation, turn by turn.

    ``digest`` of the result is the SHA-256 of the repaired turns, each written
    ``role:text``, joined by newlines. It is taken along each survivor, so texts
    are never kept.
    """

    def __init__(self):
        self.root = Edits(None)
        self.survivors = {EMPTY: Survivor(0, 0, self.root, hashlib.sha256())}

    def turn(self, role: str, text: str, fault: str | None) -> list[str]:
        """Take in a turn; returns the letters of turns whose edits are now certain."""
        best = {}
        for state, old in self.survivors.items():
            for letters, after, cost, roles in edits(state, role[:1], fault):
                key = (old.cost + cost, old.order, letters)
                if after not in best or key < best[after][0]:
                    best[after] = (key, state, roles)
        limit = min(key for key, *_ in best.values())[0] + BRIDGE
        chosen = sorted((key[1:], after, key[0], state, roles) for after, (key, state, roles) in best.items() if key[0] <= limit)
        heirs: dict[int, int] = {}
        for *_, state, _ in chosen:
            heirs[state] = heirs.get(state, 0) + 1
        new = {}
        for order, ((_, letters), after, cost, state, roles) in enumerate(chosen):
            old = self.survivors[state]
            leaf, digest = old.leaf, old.digest
            if heirs[state] > 1 or leaf is self.root:
                leaf = Edits(old.leaf)
                old.leaf.children.append(leaf)
                digest = digest.copy()
            leaf.letters.append(letters)
            write(digest, state == EMPTY, roles, role, text)
            new[after] = Survivor(cost, order, leaf, digest)
        ended = [old.leaf for state, old in self.survivors.items() if state not in heirs]
        self.survivors = new
        for leaf in ended:
            self.drop(leaf)
        for survivor in new.values() if ended else ():
            self.join(survivor)
        return self.certain()

    def drop(self, leaf: Edits) -> None:
        """Remove a way that ends here, up to where another one forks off."""
        while leaf is not self.root and not leaf.children:
            leaf.parent.children.remove(leaf)
            leaf = leaf.parent

    def join(self, survivor: Survivor) -> None:
        """Join the stretches above a survivor that no longer fork."""
        node = survivor.leaf
        while node is not self.root and (above := node.parent) is not self.root:
            if len(above.children) == 1:
                above.letters += node.letters
                above.children = node.children
                for below in node.children:
                    below.parent = above
                if survivor.leaf is node:
                    survivor.leaf = above
            node = above

    def certain(self) -> list[str]:
        """Take the edits that all survivors share out of the tree."""
        letters = []
        while len(self.root.children) == 1:
            (self.root,) = self.root.children
            letters += self.root.letters
            self.root.parent, self.root.letters = None, []
        return letters

    def finish(self) -> tuple[list[str], int, str]:
        """Letters of all other turns, with turns inserted at the end; the total cost; the digest."""
        ends = []
        for state, survivor in self.survivors.items():
            letters, cost, roles, start = "", survivor.cost, (), state
            while state not in COMPLETE:
                role, state = FOLLOWS[state]
                letters, cost, roles = letters + INSERT, cost + INSERT_COST, (*roles, role)
            ends.append((cost, survivor.order, letters, roles, start))
        cost, _, last, roles, state = min(ends)
        survivor = self.survivors[state]
        write(survivor.digest, state == EMPTY, roles, "", "", inserted=True)
        parts, leaf = [[last]] if last else [], survivor.leaf
        while leaf is not None:
            parts.append(leaf.letters)
            leaf = leaf.parent
        return [letters for part in reversed(parts) for letters in part], cost, survivor.digest.hexdigest()


def write(digest, first: bool, roles: tuple[str | None, ...], role: str, text: str, inserted: bool = False) -> None:
    """Add turns to a digest: all ``roles`` but the last are inserted ones, and that too if ``inserted``."""
    for n, new in enumerate(roles, 1):
        start = "" if first else "\n"
        own = n == len(roles) and not inserted
        digest.update(f"{start}{role if new is None else new}:{text if own else ''}".encode())
        first = False


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their first fault, each conversation in one partition and in order.

    A null role or text counts as one space.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), space).alias("role"),
        F.coalesce(F.col(text).cast("string"), space).alias("text"),
    )
    same = Window.partitionBy("conversation", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(last == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    order = ("conversation", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").eqNullSafe(DUPLICATE))
    return rows.withColumn("fault", fault).repartition("conversation").sortWithinPartitions(*order)


def map_conversations(frame: DataFrame, function: Callable[[object, Iterator[tuple]], Iterator[tuple]],
                      schema: str) -> DataFrame:
    """Apply ``function`` to the first value and the rows of each conversation, in the order of ``frame``.

    Rows go back in batches of up to ``ROWS`` rows and about 32 MB of text.
    """
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        waiting, size = [], 0
        for key, group in groupby(rows, key=lambda row: row[0]):
            for row in function(key, group):
                waiting.append(row)
                size += sum(len(v) for v in row if isinstance(v, str))
                if len(waiting) >= ROWS or size > 1 << 25:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts numbers missing between the first and last turn; ``blank``,
    ``duplicate`` and ``truncated`` the turns with that as their first fault (no
    text; role and text seen earlier; no full stop, exclamation or question mark at
    the end); ``illegal`` the neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit in order: Keep, Rerole, Delete, Insert.
    Blank and duplicate turns are always deleted. Of equally cheap edits the
    alphabetically first ones count.

    Turns are taken by number, nulls first, then by role and text. A null role or
    text counts as one space; null ids form one conversation. Other columns of the
    table are ignored; an empty table gives no rows.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def report(key: object, group: Iterator[tuple]) -> Iterator[tuple]:
        repair, audit = Repair(), []
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, None), 0)
        first = last = before = None
        distinct = illegal = 0
        for _, number, role, text, fault in group:
            faults[fault] += 1
            if number is not None and number != last:
                first, last, distinct = number if first is None else first, number, distinct + 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            audit += repair.turn(role, text, fault)
        letters, cost, digest = repair.finish()
        gaps = last - first + 1 - distinct if distinct else 0
        yield (key, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost,
               "".join(audit + letters), digest)

    kind = turns.schema[conversation].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in counts)
    return map_conversations(
        ordered_turns(turns, conversation, turn, role, text),
        report,
        f"conversation {kind}, {numbers}, audit string, repaired_sha256 string",
    ).withColumnRenamed("conversation", conversation)


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of the repaired conversations, numbered from 0; inserted ones have an empty text.

    Edits as in :func:`repair_report`. They are found on the ordered turns without
    holding texts; Spark then joins the texts of the turns that stay.
    """
    whole = stored(
        ordered_turns(turns, conversation, turn, role, text).withColumn("row", F.monotonically_increasing_id()),
        "ordered_turns",
    )

    def edited(key: object, group: Iterator[tuple]) -> Iterator[tuple]:
        repair, waiting, state, place = Repair(), deque(), EMPTY, 0

        def apply(all_letters: list[str]) -> Iterator[tuple]:
            nonlocal state, place
            for letters in all_letters:
                own_role, row = (None, None) if letters[-1] == INSERT else waiting.popleft()
                for letter in letters.replace(DELETE, ""):
                    new, after = FOLLOWS[state]
                    if letter == KEEP:
                        new, after = own_role, SYSTEM if own_role[0] == "s" else after
                    yield key, place, new, None if letter == INSERT else row
                    state, place = after, place + 1

        for _, role, fault, row in group:
            waiting.append((role, row))
            yield from apply(repair.turn(role, "", fault))
        yield from apply(repair.finish()[0])

    kind = turns.schema[conversation].dataType.simpleString()
    found = map_conversations(
        whole.select("conversation", "role", "fault", "row").repartition("conversation")
        .sortWithinPartitions("conversation", "row"),
        edited,
        f"conversation {kind}, place long, new_role string, edited long",
    )
    return found.join(whole.select("row", "text"), found["edited"] == whole["row"], "left").select(
        F.col("conversation").alias(conversation),
        F.col("place").alias(turn),
        F.col("new_role").alias(role),
        F.coalesce("text", F.lit("")).alias(text),
    )
