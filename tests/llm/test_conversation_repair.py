"""Conversation repair against an exhaustive search, on turns made up for the tests."""

import random
from functools import cache

import pytest

from tidepool.llm import conversation_repair as repair

NAMES = {"u": "user", "a": "assistant"}


def best_repair(rows):
    """Cost, edits and turns of the cheapest repair of (role, text, fault) rows, by trying everything."""
    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        role = "a" if last == "u" else "u"

        def add(cost, edit, said, rest):
            ways.append((cost + rest[0], edit + rest[1], said + rest[2]))

        if inserted < 3:
            add(2, "I", ((NAMES[role], ""),), best(i, role, inserted + 1))
        if i < len(rows):
            own, text, fault = rows[i]
            add(3, "D", (), best(i + 1, last, 0))
            if fault in ("none", "truncated"):
                worn = fault == "truncated"
                if own[:1] == role or own[:1] == "s" and not last:
                    add(worn, "K", ((own, text),), best(i + 1, own[:1], 0))
                add(2 + worn, "R", ((NAMES[role], text),), best(i + 1, role, 0))
        return min(ways, default=(10**9, "", ()))
    return best(0, "", 0)


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "none" if end in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def expected(rows):
    """The whole result for each conversation of (conv_id, turn, role, text) rows."""
    found = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        said = with_faults([t[2:] for t in turns])
        numbers = {t for known, t, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = zip(said, said[1:])
        cost, audit, kept = best_repair(tuple(said))
        found[conv] = (gaps, *(sum(s[2] == f for s in said) for f in ("blank", "duplicate", "truncated")),
                       sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit, kept)
    return found


def repaired(turns, **options):
    steps = repair.repair_steps(turns, **options).cache()
    said = {}
    for r in repair.repaired_turns(turns, steps).orderBy("step").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                        tuple(said.get(r.conv_id, ())))
            for r in repair.repair_report(steps).collect()}


@pytest.fixture(scope="module")
def logged():
    draw = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "So what?", "cut off", " \t", None, "Yes. \n", "Again."]
    rows = [(c, draw.choice([None, *range(9)]), draw.choices(roles, [5, 5, 2, 1, 1])[0],
             draw.choice(texts) if draw.random() < .5 else f"Text {draw.random()}.")
            for c in range(40) for _ in range(draw.randrange(1, 9))]
    # One conversation is far longer than a block, and one has no id.
    rows += [(99, t, draw.choice(roles[:3]), f"Turn {t}{draw.choice('.!x')}") for t in range(150)]
    return rows + [(None, 1, "user", "Who?"), (None, 1, "user", "Who?"), (None, 5, "assistant", "I.")]


@pytest.mark.parametrize("block_turns", [4, 4096])
def test_cheapest_repair(spark, logged, block_turns):
    turns = spark.createDataFrame([(*r, "x", 1) for r in logged],
                                  "conv_id long, turn long, role string, text string, edit string, step int")
    assert repaired(turns, block_turns=block_turns) == expected(logged)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired(turns) == {}
