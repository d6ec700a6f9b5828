"""Conversation repair against a search through all edits. Turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from segmentflow.llm.conversation_repair import Repair, repair_report, repaired_turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    """First fault of each turn, in order."""
    seen, found = set(), []
    for role, text in turns:
        blank, end = not text.strip(), text.strip()[-1:]
        found.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, letters and repaired turns, by trying every way to edit."""
    best = None
    wrong = faults(turns)
    choices = [["D"] if f in ("blank", "duplicate") else [i + e for i in ("", "I", "II") for e in "KRD"] for f in wrong]
    for ways in product(*choices, ["", "I", "II"]):
        cost, result = 0, []
        for n, letters in enumerate(ways):
            for letter in letters:
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter]
                role = NAMES[NEXT[result[-1][0][:1] if result else ""]] if not result or result[-1][0][:1] in "sua" else "?"
                if letter == "I":
                    result.append((role, ""))
                elif letter != "D":
                    cost += 3 if wrong[n] == "truncated" else 0
                    result.append((turns[n][0] if letter == "K" else role, turns[n][1]))
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in result)):
            best = min(best or (cost, "".join(ways), result), (cost, "".join(ways), result), key=lambda b: b[:2])
    return best


def digest(turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def made_up(chance, length):
    roles = ["user", "assistant", "system", "user", "assistant", "tool", ""]
    return [(chance.choice(roles), chance.choice(["A.", "B!", "cut", "", "C? ", "D.", "E.", "\x0b"])) for _ in range(length)]


def test_cheapest_edits():
    chance = random.Random(3)
    for _ in range(300):
        turns = made_up(chance, chance.randint(0, 4))
        repair, letters = Repair(), []
        for (role, text), fault in zip(turns, faults(turns)):
            letters += repair.turn(role, text, fault)
        rest, cost, found = repair.finish()
        expected = cheapest(turns)
        assert (cost, "".join(letters + rest), found) == (*expected[:2], digest(expected[2])), turns


def test_long_conversations():
    """Against a table of the best letters for each role that a repaired conversation can end with."""
    chance = random.Random(5)
    for _ in range(60):
        turns = [(r, f"{t}{chance.randint(0, 99)}" + chance.choice(["", "."])) for r, t in made_up(chance, 200)]
        repair, letters, ways = Repair(), [], {"": (0, "")}
        for (role, text), fault in zip(turns, faults(turns)):
            letters += repair.turn(role, text, fault)
            new = {}
            for end, (cost, before) in ways.items():
                options = [(cost + 4, before + "D", end)]
                for inserted in range(3) if fault != "duplicate" else ():
                    price, start = cost + 3 * inserted + 3 * (fault == "truncated"), before + "I" * inserted
                    if role[:1] == NEXT[end] or (role[:1] == "s" and end == ""):
                        options.append((price, start + "K", role[:1]))
                    options.append((price + 3, start + "R", NEXT[end]))
                    end = NEXT[end]
                for price, found, last in options:
                    new[last] = min(new.get(last, (price, found)), (price, found))
            ways = new
        rest, cost, _ = repair.finish()
        missing = {"": 0, "a": 0, "u": 1, "s": 2}
        assert (cost, "".join(letters + rest)) == min((c + 3 * missing[e], w + "I" * missing[e]) for e, (c, w) in ways.items())


def test_edits_leave_the_tree_early():
    repair = Repair()
    for n in range(1000):
        repair.turn(("user", "assistant")[n % 2], f"{n}.", None)
        held, nodes = 0, [repair.root]
        while nodes:
            node = nodes.pop()
            held += len(node.letters)
            nodes += node.children
        assert held < 20
    assert repair.finish()[1] == 0


def test_tables(spark):
    chance = random.Random(8)
    talks = {n: sorted(made_up(chance, 4)) for n in range(60)}
    rows = [(n, None if t == 0 else 5, role, text, "x") for n, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, None, None, "x"), (100, 1, "user", "Hi.", "x"), (100, 4, "assistant", "Oh. " * 50_000, "x")]
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, fault string")
    report = {r.conv_id: r for r in repair_report(table).collect()}
    repaired = {}
    for r in sorted(repaired_turns(table).collect(), key=lambda r: r.turn):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(report) == 62
    for n, turns in talks.items():
        cost, letters, result = cheapest(turns)
        found = report[n]
        assert (found.cost, found.audit, found.repaired_sha256) == (cost, letters, digest(result)), turns
        assert repaired.get(n, []) == result
        wrong = faults(turns)
        assert [found[k] for k in ("blank", "duplicate", "truncated")] == [wrong.count(k) for k in ("blank", "duplicate", "truncated")]
        assert found.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    assert (report[100].gaps, report[100].audit, report[None].audit) == (2, "KK", "D")
    assert repair_report(table.limit(0)).count() == repaired_turns(table.limit(0)).count() == 0
