"""Repair of the structure of conversations.

A sound conversation is empty or alternates user and assistant, from a user's
turn to an assistant's, after at most one system turn. Damaged ones are mended
by the cheapest edits, written as one letter each: K keeps a turn, R gives it
another role (user or assistant), D deletes it, I inserts an empty turn. Turns
that are blank, or that repeat the role and text of an earlier one, have to go;
to keep one that ends without a full stop costs extra. Of equally cheap repairs
the one whose letters come first in the alphabet is taken.

Finding it is a shortest path over (turn, what the structure needs next). Every
edge has one whole number for a weight. Its high digits are the cost; below them
each turn has a digit of its own, which says what is done with it and whether a
turn is inserted before it; turns not yet reached have the digit zero. These
digits are in the order of the letters they stand for, so the least sum is the
repair wanted.

How it runs: only a few bytes for each turn are sorted by conversation and
place. Sorted ranges, which may end within a conversation, are cut into blocks,
and each block finds its best paths between all states at its edges. Then
the texts are sorted once, each conversation's blocks before them; the blocks are
joined to one path and the texts stream by. So no task holds the texts of a
conversation, however long it is.

Turns are ordered by turn (NULL first), then role and text (its first characters,
then its hash). NULL roles and texts are empty. Rows with a NULL conv_id form one
conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampwise.llm.tables import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What the structure needs next; a conversation may end at START and PAIRED.
START, PROMPTED, ASKED, PAIRED = range(4)
#: Initials of roles as they are numbered below; 0 is any other.
SYSTEM, USER, ASSISTANT = 1, 2, 3
FAULTS = ("blank", "duplicate", "truncated")
#: Pairs of adjacent initials that a sound conversation may hold.
SOUND = np.zeros((4, 4), bool)
SOUND[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
#: What can be done at a turn, in alphabetical order; its index is the turn's digit.
EDITS = ("", "D", "ID", "IK", "IR", "K", "R")
DIGIT = 3
#: Turns whose paths are found together.
BLOCK_TURNS = 1024
SPACE = r"\x20\x09-\x0D"
PLACE = ["turn", "role", "head", "digest"]
BLOCKS = ("conv_id bigint, part int, block int, n int, first_turn bigint, last_turn bigint, turns bigint, first int, last int, "
          "illegal bigint, blank bigint, duplicate bigint, truncated bigint, entries array<int>, exits array<int>, weights array<binary>")


def _after(state: int) -> int:
    """The state after a turn of the role that ``state`` needs."""
    return PAIRED if state == ASKED else ASKED


def _moves(initial: int, fault: int, state: int) -> Iterator[tuple[int, int, int]]:
    """(cost, digit, next state) of everything that can be done at a turn."""
    for inserted, at in (("", state), ("I", _after(state))):
        cost = INSERT * len(inserted)
        yield cost + DELETE, EDITS.index(inserted + "D"), at
        if fault in (1, 2):
            continue
        cost += TRUNCATED * (fault == 3)
        yield cost + REROLE, EDITS.index(inserted + "R"), _after(at)
        if initial == SYSTEM and at == START:
            yield cost, EDITS.index(inserted + "K"), PROMPTED
        elif initial == (ASSISTANT if at == ASKED else USER):
            yield cost, EDITS.index(inserted + "K"), _after(at)


#: By initial + 4 * fault, then by state.
MOVES = [[list(_moves(code % 4, code // 4, state)) for state in range(4)] for code in range(16)]


@lru_cache(maxsize=4096)
def best_paths(codes: bytes, entries: tuple[int, ...]) -> list[tuple[int, int, int]]:
    """(entry, exit, weight) of the best path between each two states before and after some turns."""
    high = DIGIT * len(codes)
    found = []
    for entry in entries:
        best = {entry: 0}
        for k, code in enumerate(codes, 1):
            reached: dict[int, int] = {}
            for state, so_far in best.items():
                for cost, digit, to in MOVES[code][state]:
                    weight = so_far + (cost << high) + (digit << high - DIGIT * k)
                    if to not in reached or weight < reached[to]:
                        reached[to] = weight
            best = reached
        found += [(entry, to, weight) for to, weight in best.items()]
    return found


def joined_path(blocks: list[dict]) -> tuple[int, str]:
    """Cost and letters of the best path through all blocks of a conversation."""
    to_go, choices = {START: 0, ASKED: INSERT, PAIRED: 0}, []
    for b in reversed(blocks):
        high, best = DIGIT * b["n"], {}
        for entry, to, weight in zip(b["entries"], b["exits"], b["weights"]):
            if to in to_go:
                whole = (int.from_bytes(weight) + (to_go[to] << high), to)
                best[entry] = min(best.get(entry, whole), whole)
        choices.append(best)
        to_go = {entry: whole >> high for entry, (whole, _) in best.items()}
    state, letters = START, []
    for b, best in zip(blocks, reversed(choices)):
        weight, state = best[state]
        letters += [EDITS[weight >> DIGIT * k & 7] for k in reversed(range(b["n"]))]
    return to_go[START], "".join(letters) + "I" * (state == ASKED)


def edited(letters: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Applies edits to the turns (role, text) of a conversation."""
    turns, state = iter(turns), START
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if state == ASKED else "user"
        state = PROMPTED if letter == "K" and role[0] == "s" else _after(state)
        yield role, text


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(b.to_pylist() for b in batches)


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _blocks_of(rows: Iterator[dict], size: int) -> Iterator[dict]:
    """Cuts sorted turns into blocks and finds the paths through each."""
    part = TaskContext.get().partitionId()
    for k, (conv_id, own) in enumerate(groupby(rows, lambda r: r["conv_id"])):
        # Only a partition's first conversation can have begun before it.
        entries, block = (START,) if k else tuple(range(4)), 0
        codes, turns = bytearray(), []

        def made() -> dict:
            code = np.frombuffer(bytes(codes), np.uint8)
            initial, fault = code % 4, np.bincount(code // 4, minlength=4).tolist()
            paths = best_paths(bytes(codes), entries)
            return {"conv_id": conv_id, "part": part, "block": block, "n": len(codes),
                    "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "turns": len(turns),
                    "first": int(initial[0]), "last": int(initial[-1]), "illegal": int((~SOUND[initial[:-1], initial[1:]]).sum()),
                    **dict(zip(FAULTS, fault[1:])), "entries": [p[0] for p in paths], "exits": [p[1] for p in paths],
                    "weights": [p[2].to_bytes(p[2].bit_length() // 8 + 1) for p in paths]}

        for row in own:
            code, left = row["code"], row["n"]
            while left:
                if len(codes) == size:
                    yield made()
                    entries, block = tuple(range(4)), block + 1
                    codes, turns = bytearray(), []
                if row["turn"] is not None and turns[-1:] != [row["turn"]]:
                    turns.append(row["turn"])
                # Further copies of a turn repeat it, unless they are blank.
                again = code if code // 4 == 1 else code % 4 + 8
                take = 1 if code != again else min(left, size - len(codes))
                codes += bytes([code]) * take
                code, left = again, left - take
        yield made()


def _summary(blocks: list[dict]) -> dict:
    """What was wrong with a conversation, and the edits that mend it."""
    cost, letters = joined_path(blocks)
    pairs = list(zip(blocks, blocks[1:]))
    dated = [b for b in blocks if b["turns"]]
    distinct = sum(b["turns"] for b in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
    return {"conv_id": blocks[0]["conv_id"], "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct if dated else 0,
            **{f: sum(b[f] for b in blocks) for f in FAULTS},
            "illegal": sum(b["illegal"] for b in blocks) + sum(not SOUND[a["last"], b["first"]] for a, b in pairs),
            "cost": cost, "audit": letters}


def _repairs(turns: DataFrame, result: Callable[[dict, Iterator[tuple[str, str]]], Iterator[dict]], schema: str,
             block_turns: int) -> DataFrame:
    """Rows that ``result`` makes of each conversation's summary and its repaired turns, which it has to read to the end."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    t = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    t = t.withColumns({"head": F.left("text", F.lit(16)), "digest": F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))})

    initial = F.coalesce(*[F.when(F.col("role").startswith(c), k) for k, c in enumerate("sua", 1)], F.lit(0))
    fault = F.when(~F.col("text").rlike(f"[^{SPACE}]"), 1).when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), 3).otherwise(0)
    small = t.select("conv_id", *PLACE, initial.alias("initial"), fault.alias("fault"))
    small = stored(small.groupBy(*small.columns).agg(F.count("*").alias("n")), "repair-turns")
    first = small.groupBy(F.col("conv_id").alias("c"), F.col("digest").alias("d")).agg(F.min(F.struct("turn")).alias("first"))
    small = small.join(first, small["conv_id"].eqNullSafe(first["c"]) & (small["digest"] == first["d"]))
    later = (F.col("fault") != 1) & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    small = small.select("conv_id", *PLACE, "n", (F.col("initial") + 4 * F.when(later, 2).otherwise(F.col("fault"))).alias("code"))
    ranges = small.repartitionByRange("conv_id", *PLACE).sortWithinPartitions("conv_id", *PLACE).select("conv_id", "turn", "n", "code")
    block_schema = _arrow_schema(turns, BLOCKS)
    blocks = ranges.mapInArrow(lambda batches: _batches(_blocks_of(_rows(batches), block_turns), block_schema), BLOCKS)

    both = t.unionByName(blocks, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("part").asc_nulls_last(), "block", *PLACE).drop("turn", "head", "digest")

    def mend(rows: Iterator[dict]) -> Iterator[dict]:
        for _, own in groupby(rows, lambda r: r["conv_id"]):
            blocks = []
            for row in own:
                if row["part"] is None:
                    break
                blocks.append(row)
            found = _summary(blocks)
            yield from result(found, edited(found["audit"], ((r["role"], r["text"]) for r in chain([row], own))))

    out = _arrow_schema(turns, schema)
    return both.mapInArrow(lambda batches: _batches(mend(_rows(batches)), out), schema)


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema)


def repaired_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) -> the sound conversations: conv_id, turn (from 0), role, text."""
    def result(found: dict, made: Iterator[tuple[str, str]]) -> Iterator[dict]:
        for k, (role, text) in enumerate(made):
            yield {"conv_id": found["conv_id"], "turn": k, "role": role, "text": text}

    return _repairs(turns, result, "conv_id bigint, turn bigint, role string, text string", block_turns)


def repair_report(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each conversation of ``turns``: gaps (missing turn numbers), turns that are
    blank, duplicate or truncated (each counts once, by its first fault), illegal (adjacent
    roles that don't go together), cost and audit (the letters) of its repair, and the
    SHA-256 of the repaired ``role:text`` lines."""
    def result(found: dict, made: Iterator[tuple[str, str]]) -> Iterator[dict]:
        digest = hashlib.sha256()
        for k, (role, text) in enumerate(made):
            digest.update(f"{chr(10) * bool(k)}{role}:{text}".encode())
        yield {**found, "repaired_sha256": digest.hexdigest()}

    return _repairs(turns, result, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                   "cost bigint, audit string, repaired_sha256 string", block_turns)
