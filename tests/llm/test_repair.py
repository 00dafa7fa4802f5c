"""Conversation repair against a plain search. All turns are made up for the test."""

import hashlib
import random
from functools import lru_cache

import pytest

from ampwise.llm import repair

TEXTS = ["Yes.", "no", "Why? ", " ", "", "What!\n", "Yes.", "fine", None]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]


def cheapest(turns):
    """(cost, letters) over all edits; turns are (initial, fault)."""
    @lru_cache(None)
    def best(i, roles, inserted):
        options = [(0, "")] if i == len(turns) and roles in ("", "a") else []
        need = "a" if roles == "u" else "u"
        if inserted < 3:
            options.append((3, "I", best(i, need, inserted + 1)))
        if i < len(turns):
            initial, fault = turns[i]
            options.append((4, "D", best(i + 1, roles, 0)))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options.append((3 + extra, "R", best(i + 1, need, 0)))
                if initial == need or initial == "s" and roles == "":
                    options.append((extra, "K", best(i + 1, initial, 0)))
        return min((o[0] + o[2][0], o[1] + o[2][1]) if len(o) == 3 else o for o in options) if options else (10**9, "")
    return best(0, "", 0)


def expected(rows):
    rows = [(t, r or "", x or "") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:16], hashlib.md5(f"{len(r[1])}:{r[1]}{r[2]}".encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters = cheapest(tuple((r[1][:1], f) for r, f in zip(rows, faults)))
    out, at = [], iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(at)[1:]
        if letter in "IR":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        if letter != "D":
            out.append((role, text))
    return [gaps, *[faults.count(f) for f in repair.FAULTS], illegal, cost, letters], out


@pytest.fixture
def many_ranges(spark):
    """Small tables keep all their partitions, so some conversations lie in several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("block", [3, 1024])
def test_repairs_equal_a_plain_search(spark, many_ranges, block):
    r = random.Random(block)
    made = {c: [(r.choice([None, k, k, k + 1]), r.choice(ROLES[:r.choice([2, 8])]), r.choice(TEXTS) if r.random() < 0.5 else f"Turn {k}.") for k in range(r.randint(1, 9))]
            for c in [None, *range(150)]}
    made[7] = [(k, "user" if k % 3 else "assistant", f"{k}.") for k in range(110)]
    made[8] = [(4, "user", "Same.")] * 9 + [(None, "assistant", "x")] * 2
    rows = [(c, *t, "clash") for c, turns in made.items() for t in turns]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, digest string")
    found = {x.conv_id: list(x[1:]) for x in repair.repair_report(turns, block).collect()}
    repaired = {}
    for x in sorted(repair.repaired_turns(turns, block).collect(), key=lambda x: x.turn):
        repaired.setdefault(x.conv_id, []).append((x.role, x.text))
    assert len(found) == len(made)
    for c, own in made.items():
        summary, left = expected(own)
        text = "\n".join(f"{role}:{text}" for role, text in left)
        assert found[c] == [*summary, hashlib.sha256(text.encode()).hexdigest()], own
        assert repaired.get(c, []) == left
    assert repair.repair_report(turns.limit(0)).count() == 0 == repair.repaired_turns(turns.limit(0)).count()
