"""The cheapest edits that give conversations a sound structure.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in pairs. Blank turns and repeats of an earlier turn must be deleted; other turns
may be kept, given another role, or deleted, and empty turns may be inserted. Edits are
found as the lightest derivation in a hypergraph: an item "the rest from here, in this
state" follows from the edits of one stretch and the item behind it. Items leave the
agenda in the order of their weights, so each is final when it leaves.

Long conversations are cut into stretches of turn numbers that are solved apart and then
joined, so that none has to fit into one task with its texts. Turns are ordered by number
(null first), role, first characters of the text and a hash of it. A null role or text
counts as empty, and so does a text of white space; other columns are ignored. An empty
table gives empty results.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.columns import SPACES

#: A stretch holds two to this power of turn numbers.
STRETCH_BITS = 8
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
_NEXT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
_WANTED = {START: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
_ROLE = {"u": "user", "a": "assistant"}
_ORDER = ("_at", "_role", "_head", "_hash")


class Link(NamedTuple):
    """Edits that lead from one state to another across one place."""

    before: int
    after: int
    cost: int
    audit: str


class Item(NamedTuple):
    """The lightest way from a place and state to the end, and the state in which its first link ends."""

    cost: int
    audit: str
    after: int | None


_INSERTS = [Link(q, _NEXT[q, r], INSERT, "I") for q, r in _WANTED.items()]


def lightest(places: list[list[Link]], ends: Iterable[int], inserts: list[Link], goal: tuple[int, int] | None = None) -> dict[tuple[int, int], Item]:
    """Items by (place, state), lightest first, until the goal is final.

    An item weighs its cost, then the places it spans, then its audit trail. Every deduction
    adds to one of the first two and puts its own edits in front of the trail, so it
    never makes a lighter item out of a heavier one.
    """
    agenda = [(0, 0, "", len(places), state, None) for state in ends]
    heapq.heapify(agenda)
    final: dict[tuple[int, int], Item] = {}
    while agenda and goal not in final:
        cost, spans, audit, place, state, after = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final[place, state] = Item(cost, audit, after)
        for steps, links in ((0, inserts), (1, places[place - 1] if place else [])):
            for link in links:
                if link.after == state and (place - steps, link.before) not in final:
                    heapq.heappush(agenda, (cost + link.cost, spans + steps, link.audit + audit, place - steps, link.before, state))
    return final


def _edits(role: str, fault: str) -> list[Link]:
    """What may be done with one turn in each state."""
    delete = [Link(q, q, DELETE, "D") for q in _WANTED]
    if fault in "bd":
        return delete
    more = TRUNCATED if fault == "t" else 0
    keep = [Link(q, after, more, "K") for (q, r), after in _NEXT.items() if r == role]
    return delete + keep + [Link(q, _NEXT[q, r], REROLE + more, "R") for q, r in _WANTED.items()]


@lru_cache(1 << 14)
def stretch_links(turns: str) -> list[Link]:
    """The lightest edits of a stretch between any two states. Two letters stand for each turn: role and fault."""
    places = [_edits(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    return [Link(state, end, item.cost, item.audit) for end in _WANTED
            for (place, state), item in lightest(places, [end], _INSERTS).items() if place == 0]


def _ordered(conversations: DataFrame) -> DataFrame:
    """The four columns in use, with what orders the turns."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    at = F.coalesce("turn", F.lit(-(1 << 63)).cast("long")).cast("long")
    return conversations.select(
        "conv_id", F.shiftright(at, STRETCH_BITS).alias("_stretch"),
        at.alias("_at"), role.alias("_role"), F.substring(text, 1, 24).alias("_head"), F.xxhash64(role, text).alias("_hash"),
        text.alias("_text"))


def _faults(ordered: DataFrame) -> DataFrame:
    """Stretches of turns as letters; equal turns are counted before they are spread out again."""
    bare = F.rtrim(F.col("_text"), F.lit(SPACES))
    initial = F.substring("_role", 1, 1)
    turns = ordered.select(
        "conv_id", "_stretch", *_ORDER, F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("_initial"),
        F.when(bare == "", "b").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t").otherwise(".").alias("_fault"),
    ).groupBy("conv_id", "_stretch", *_ORDER, "_initial", "_fault").agg(F.count(F.lit(1)).alias("_copies"))
    first = turns.groupBy("conv_id", "_hash").agg(F.min("_at").alias("_first"))
    repeated = F.when(F.col("_fault") == "b", "b").otherwise("d")
    letters = F.concat(
        "_initial", F.when(F.col("_at") > F.col("_first"), repeated).otherwise(F.col("_fault")),
        F.repeat(F.concat("_initial", repeated), (F.col("_copies") - 1).cast("int")))
    return (turns.join(first, ["conv_id", "_hash"]).withColumn("_letters", letters)
            .groupBy("conv_id", "_stretch")
            .agg(F.array_sort(F.collect_list(F.struct(*_ORDER, "_letters"))).alias("_turns"))
            .select("conv_id", "_stretch", F.array_join("_turns._letters", "").alias("turns"),
                    F.array_distinct("_turns._at").alias("_numbers")))


_PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "stretches array<struct<stretch: long, state: int, edits: string>>")
_LEGAL = {"su", "ua", "au"}


def _join_stretches(conv: int, rows: list[dict]) -> dict:
    """The lightest edits of a conversation from those of its stretches."""
    places = [[Link(*link) for link in zip(r["before"], r["after"], r["costs"], r["audits"])] for r in rows]
    items = lightest(places, (START, ANSWERED), [], (0, START))
    state, stretches = START, []
    for place, (row, links) in enumerate(zip(rows, places)):
        after = items[place, state].after
        edits = next(link.audit for link in links if (link.before, link.after) == (state, after))
        stretches.append({"stretch": row["_stretch"], "state": state, "edits": edits})
        state = after
    turns = "".join(r["turns"] for r in rows)
    initials, faults = turns[::2], turns[1::2]
    numbered = [r for r in rows if r["numbers"]]
    return {
        "conv_id": conv,
        "gaps": max(r["last"] for r in numbered) - min(r["first"] for r in numbered) + 1 - sum(r["numbers"] for r in numbered) if numbered else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
        "cost": items[0, START].cost, "audit": items[0, START].audit, "stretches": stretches}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 1024):
            yield from batch.slice(part, 1024).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about a megabyte of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row.values() if isinstance(v, str))
        if size > 1 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def plan(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits as letters.

    ``audit`` holds the initials of Keep, Rerole, Delete and Insert in the order of the turns;
    among equally cheap edits it is the first by ASCII. ``stretches`` holds the same in parts.
    """
    links = "before array<int>, after array<int>, costs array<long>, audits array<string>"
    numbers = F.filter("_numbers", lambda n: n > -(1 << 63))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretch_links(t) for t in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([[link[k] for link in f] for f in found], pa.list_(kind))
                                   for k, kind in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.string())))],
                [*batch.schema.names, "before", "after", "costs", "audits"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = (_join_stretches(conv, list(rows)) for conv, rows in groupby(_rows(batches), lambda r: r["conv_id"]))
        return _batches(whole, plan_schema)

    plan_schema = pa.schema([
        ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("stretches", pa.list_(pa.struct([("stretch", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])))])
    stretches = _faults(_ordered(conversations)).select(
        "conv_id", "_stretch", "turns", F.size(numbers).alias("numbers"),
        F.array_min(numbers).alias("first"), F.array_max(numbers).alias("last"))
    return (stretches.mapInArrow(solve, f"conv_id long, _stretch long, turns string, numbers int, first long, last long, {links}")
            .repartition("conv_id").sortWithinPartitions("conv_id", "_stretch").mapInArrow(join, _PLAN))


def repair(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that remain after the edits of :func:`plan`, in order of ``stretch`` and ``place``."""
    nothing = F.lit(None).cast("string")
    steps = edits.select("conv_id", F.explode("stretches").alias("s")).select(
        "conv_id", F.col("s.stretch").alias("_stretch"), F.lit(None).cast("long").alias("_at"), nothing.alias("_role"),
        nothing.alias("_head"), F.col("s.state").cast("long").alias("_hash"), F.col("s.edits").alias("_text"))
    schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("place", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def apply(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv, stretch), turns in groupby(rows, lambda r: (r["conv_id"], r["_stretch"])):
            head = next(turns)  # the edits come first, having no turn number
            state = head["_hash"]
            for place, edit in enumerate(head["_text"]):
                turn = {"_role": "", "_text": ""} if edit == "I" else next(turns)
                if edit == "D":
                    continue
                letter = turn["_role"][:1] if edit == "K" else _WANTED[state]
                state = _NEXT[state, letter]
                yield {"conv_id": conv, "stretch": stretch, "place": place,
                       "role": turn["_role"] if edit == "K" else _ROLE[letter], "text": turn["_text"], "edit": edit}

    return (steps.unionByName(_ordered(conversations)).repartition("conv_id", "_stretch")
            .sortWithinPartitions("conv_id", "_stretch", *_ORDER)
            .mapInArrow(lambda batches: _batches(apply(_rows(batches)), schema),
                        "conv_id long, stretch long, place long, role string, text string, edit string"))


def fingerprints(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines. Texts are read one by one."""

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, own in groupby(rows, lambda r: r["conv_id"]):
            found = hashlib.sha256()
            for k, turn in enumerate(own):
                found.update(f"{chr(10) if k else ''}{turn['role']}:{turn['text']}".encode())
            yield {"conv_id": conv, "sha256": found.hexdigest()}

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return (turns.select("conv_id", "stretch", "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "stretch", "place")
            .mapInArrow(lambda batches: _batches(digest(_rows(batches)), schema), "conv_id long, sha256 string"))
