"""Conversation repair against a plain search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from lakeledger.llm import conversation_repair as R
from lakeledger.llm.columns import SPACES

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}


def plain(turns: list[tuple[int | None, str, str]]) -> dict:
    """Keeps the best edits for each state, turn by turn."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(SPACES)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else ".")
        seen.add((role, text))

    def better(found: dict, state: int, way: tuple) -> None:
        if state not in found or way[:2] < found[state][:2]:
            found[state] = way

    def inserted(found: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit, lines) in list(found.items()):
                for r, role in ROLES.items():
                    if (state, r) in NEXT:
                        better(found, NEXT[state, r], (cost + 3, audit + "I", (*lines, f"{role}:")))
        return found

    ways = inserted({0: (0, "", ())})
    for (_, role, text), fault in zip(turns, faults):
        new: dict = {}
        for state, (cost, audit, lines) in ways.items():
            better(new, state, (cost + 4, audit + "D", lines))
            if fault in "t.":
                more = cost + 3 * (fault == "t")
                if (state, role[:1]) in NEXT:
                    better(new, NEXT[state, role[:1]], (more, audit + "K", (*lines, f"{role}:{text}")))
                for r, name in ROLES.items():
                    if (state, r) in NEXT:
                        better(new, NEXT[state, r], (more + 3, audit + "R", (*lines, f"{name}:{text}")))
        ways = inserted(new)
    cost, audit, lines = min((ways[s] for s in (0, 3) if s in ways), key=lambda w: w[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [role[:1] for _, role, _ in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def made_up(rng: random.Random, conv: int) -> list[tuple]:
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Fine.", "Why?", "cut off", "", " \n", None, "日本。", "Done!\n", "é.", "x" * 40 + "a.", "x" * 40 + "b."]
    numbers = [None, *range(-2, 9), 255, 256, 700, 10**12]
    turns = [(conv, rng.choice(numbers[:12] if conv % 3 else numbers), rng.choice(roles), rng.choice(texts))
             for _ in range(rng.choice([1, 2, 5, 9, 14]))]
    return turns + rng.choices(turns, k=rng.choice([0, 0, 3]))


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    rows = [turn for conv in range(150) for turn in made_up(rng, conv)]
    # A conversation of many stretches.
    rows += [(999, t, ("user", "assistant")[t % 2 if t % 97 else 0], f"Turn {t % 1500}.") for t in range(2000)]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, _hash string, cost int")
    plan = R.plan(turns).cache()
    found = {r["conv_id"]: r.asDict() for r in plan.join(R.fingerprints(R.repair(turns, plan)), "conv_id", "left").collect()}
    assert len(found) == 151
    for conv, got in found.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv),
                     key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        want = plain(own)
        got["sha256"] = got["sha256"] or hashlib.sha256(b"").hexdigest()  # nothing is left of some
        if len({(t, role, text[:24]) for t, role, text in own}) == len({*own}):  # else a hash decides the order
            assert {k: got[k] for k in want} == want, own
    assert len(found[999]["stretches"]) == 8


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert R.plan(none).count() == 0
    assert R.fingerprints(R.repair(none, R.plan(none))).count() == 0


@pytest.mark.parametrize("turns, cost, audit", [
    ("", 0, ""), ("u.a.", 0, "KK"), ("s.u.a.", 0, "KKK"), ("u.", 3, "KI"), ("u.u.", 3, "KR"), ("ub", 4, "D"), ("s.", 4, "D"),
])
def test_small_cases(turns, cost, audit):
    whole = [link for link in R.stretch_links(turns) if link.before == R.START and link.after in (R.START, R.ANSWERED)]
    assert min((link.cost, link.audit) for link in whole) == (cost, audit)
