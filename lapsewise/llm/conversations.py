"""Repair conversations so that roles alternate and no turn is blank, repeated or cut off.

A repaired conversation reads ``system? (user assistant)+``, or is empty. While it is written it is in one of four
states, so the cheapest repair is a shortest path through as many layers of four states as there are turns. It is found by
Hirschberg's divide and conquer: costs from the front and costs from the back, four numbers each, meet in the
middle; the best state there splits the conversation into two smaller tasks. Memory stays linear in
the number of turns: one byte for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.streams import read_rows, write_rows

SPACES = " \t\n\x0b\x0c\r"
ENDS = frozenset(".!?")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing

START, SYSTEM, USER, ASSISTANT = range(4)  # states: nothing yet, or the role of the last turn
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {state: ASSISTANT if state == USER else USER for state in range(4)}  # after a turn with a role of the repair's choice
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn's code: the place of its role's initial in INITIALS, or 3, plus what is wrong with it.
INITIALS = "sua"
CUT_OFF, MUST_GO, END = 4, 8, 12

Costs = tuple[float, ...]  # by state
NEVER = float("inf")


@lru_cache
def edits(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest cost and letters that lead from one state to another over a turn: insertions, then what becomes of the turn.

    Of equal costs the alphabetically first letters win. ``END`` stands for the end of a conversation, which only insertions precede.
    """
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            cost, letters = INSERT * inserted, "I" * inserted
            if code == END:
                ways = [(cost, letters, START)] if state in (START, ASSISTANT) else []
            else:
                ways = [(cost + DELETE, letters + "D", state)]
                if code < MUST_GO:
                    cost += TRUNCATED * (code >= CUT_OFF)
                    ways.append((cost + REROLE, letters + "R", NEXT[state]))
                    after = FOLLOWS[state].get((INITIALS + "?")[code % 4])
                    if after is not None:
                        ways.append((cost, letters + "K", after))
            for cost, letters, after in ways:
                found[before, after] = min(found.get((before, after), (NEVER, "")), (cost, letters))
            state = NEXT[state]
    return found


@lru_cache(maxsize=100_000)
def forward(costs: Costs, ranks: tuple[int, ...], code: int) -> tuple[Costs, tuple[int, ...]]:
    """Costs of being in each state after one more turn, less the lowest, and the alphabetical order of the letters that led there.

    Two states are never reached by the same letters, and no such letters begin others, so the order of the whole follows from that of the parts.
    """
    best = {}
    for (before, after), (cost, letters) in edits(code).items():
        if costs[before] < NEVER:
            best[after] = min(best.get(after, (NEVER,)), (costs[before] + cost, ranks[before], letters))
    order = sorted(best, key=lambda state: best[state][1:])
    lowest = min(way[0] for way in best.values())
    return (tuple(best[state][0] - lowest if state in best else NEVER for state in range(4)),
            tuple(order.index(state) if state in best else 4 for state in range(4)))


@lru_cache(maxsize=100_000)
def backward(costs: Costs, code: int) -> Costs:
    """Costs of going on from each state before one more turn, less the lowest."""
    new = [NEVER] * 4
    for (before, after), (cost, _) in edits(code).items():
        new[before] = min(new[before], cost + costs[after])
    lowest = min(new)
    return tuple(cost - lowest for cost in new)


def only(state: int) -> Costs:
    return tuple(0 if state == other else NEVER for other in range(4))


def audit(codes: bytes, start: int, end: int, first: int = START, last: int = START) -> str:
    """Letters of the cheapest edits over a stretch of turns that lead from state ``first`` to ``last``; of equal costs the alphabetically first."""
    if end - start == 1:
        return edits(codes[start])[first, last][1]
    middle = (start + end) // 2
    before, ranks, after = only(first), (0,) * 4, only(last)
    for place in range(start, middle):
        before, ranks = forward(before, ranks, codes[place])
    for place in range(end - 1, middle - 1, -1):
        after = backward(after, codes[place])
    crossing = min(range(4), key=lambda state: (before[state] + after[state], ranks[state]))
    return audit(codes, start, middle, first, crossing) + audit(codes, middle, end, crossing, last)


@lru_cache(maxsize=10_000)
def short_audit(codes: bytes) -> str:
    return audit(codes, 0, len(codes))


def audit_of(codes: bytes) -> str:
    """The audit of a whole conversation; those of short ones are remembered."""
    codes += bytes([END])
    return short_audit(codes) if len(codes) <= 32 else audit(codes, 0, len(codes))


def last_mark(text: str) -> str:
    """The last character that isn't white space; empty for a blank text."""
    return text.rstrip(SPACES)[-1:]


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURN = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}
SUMMARY = {**{name: pa.int64() for name in REPORT}, "audit": pa.string()}
TURN_SCHEMA = "conv_id long, place long, role string, text string"
SUMMARY_SCHEMA = ", ".join(f"{name} long" for name in REPORT) + ", audit string"


def examine(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of one conversation with their places, then its summary, which sorts before them."""
    codes, counts = bytearray(), dict.fromkeys(REPORT, 0)
    before, first, last, distinct = None, None, None, 0
    for place, (_, turn, role, text, seen) in enumerate(rows):
        end, initial = last_mark(text), role[:1]
        fault = "blank" if not end else "duplicate" if seen else "truncated" if end not in ENDS else ""
        if fault:
            counts[fault] += 1
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        if before is not None:
            counts["illegal"] += before + initial not in ("su", "ua", "au")
        before = initial
        known = INITIALS.index(initial) if initial and initial in INITIALS else 3
        codes.append(known + {"": 0, "truncated": CUT_OFF}.get(fault, MUST_GO))
        yield conv_id, place, role, text, *(None,) * 7
    letters = audit_of(bytes(codes))
    counts["gaps"] = last - first + 1 - distinct if distinct else 0
    turns = letters.replace("I", "")
    stay_cut_off = sum(letter != "D" and CUT_OFF <= code < MUST_GO for letter, code in zip(turns, codes))
    counts["cost"] = (REROLE * letters.count("R") + DELETE * letters.count("D") + INSERT * letters.count("I") + TRUNCATED * stay_cut_off)
    yield conv_id, -1, None, None, *counts.values(), letters


def repair(letters: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts of the repaired conversation."""
    state = START
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = FOLLOWS[state][role[0]] if letter == "K" else NEXT[state]
        yield role if letter == "K" else ROLES[state], text


def examined(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition: its summary, then its turns in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(read_rows(batches), itemgetter(0))
        return write_rows((row for conv_id, rows in groups for row in examine(conv_id, rows)), **TURN, **SUMMARY)

    own = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                       *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (own.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "seen").mapInArrow(run, f"{TURN_SCHEMA}, {SUMMARY_SCHEMA}")
            .sortWithinPartitions("conv_id", "place"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of each conversation after the cheapest repair.

    ``turns`` has ``conv_id, turn`` (bigint), ``role, text``; other columns are left out. Turns are taken in the order of ``turn``,
    nulls first; those of equal number by role and text. Null roles and texts count as empty, and rows without ``conv_id`` as
    one conversation. Blank turns and those that repeat an earlier role and text go; a turn whose text doesn't end
    with one of ``.!?`` goes unless that would cost more. Conversations of which nothing is left have no rows.

    A conversation is sorted and streamed by one task, but never held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, group in groupby(read_rows(batches), itemgetter(0)):
                letters = next(group)[-1]
                for place, turn in enumerate(repair(letters, (row[2:4] for row in group))):
                    yield conv_id, place, *turn
        return write_rows(rows(), **TURN)

    return examined(turns).mapInArrow(run, TURN_SCHEMA)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, the edits, and a digest of what ``repaired_turns`` gives.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow each other. Each turn counts as ``blank``,
    ``duplicate`` or ``truncated`` at most once. ``audit`` has a letter for each edit: K keep, R change the role, D delete, I insert an empty turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, group in groupby(read_rows(batches), itemgetter(0)):
                summary, digest, between = next(group)[4:], hashlib.sha256(), ""
                for role, text in repair(summary[-1], (row[2:4] for row in group)):
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv_id, *summary, digest.hexdigest()
        return write_rows(rows(), conv_id=pa.int64(), **SUMMARY, repaired_sha256=pa.string())

    return examined(turns).mapInArrow(run, f"conv_id long, {SUMMARY_SCHEMA}, repaired_sha256 string")
