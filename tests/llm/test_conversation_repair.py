"""Conversation repairs against a search over all edits, on made-up conversations."""

import hashlib
import heapq

import numpy as np

from tracklab.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Least cost, its first audit and the repaired lines, trying edits in order of cost and audit."""
    fault = faults(turns)
    open_, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(open_)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        wanted = "a" if state == "u" else "u"
        heapq.heappush(open_, (cost + 3, audit + "I", i, wanted, (*out, NAMES[wanted] + ":")))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(open_, (cost + 4, audit + "D", i + 1, state, out))
        if fault[i] not in ("blank", "duplicate"):
            more = cost + 3 * (fault[i] == "truncated")
            heapq.heappush(open_, (more + 3, audit + "R", i + 1, wanted, (*out, f"{NAMES[wanted]}:{text}")))
            if role[:1] in NEXT[state]:
                heapq.heappush(open_, (more, audit + "K", i + 1, NEXT[state][role[:1]], (*out, f"{role}:{text}")))


def made_up(n: int) -> dict[int, list[tuple]]:
    rng = np.random.default_rng(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No", "Why?\n", "", " \t", None, "Ah!", "So. ", "x y", "漢."]
    return {c: [(int(t), roles[rng.integers(7)], texts[rng.integers(10)] if rng.integers(4) == 0 else f"{t} {rng.integers(3)}.") for t in range(rng.integers(1, 12))]
            for c in range(n)}


def test_repairs_equal_a_full_search(spark):
    conversations = made_up(300)
    conversations[300] = [(t, "user" if t % 3 else "assistant", f"{t}." if t % 5 else "cut") for t in range(400)]
    rows = [(c, *turn, 0) for c, turns in conversations.items() for turn in turns]
    got = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        turns = [(role or "", text or "") for _, role, text in turns]
        cost, audit, lines = cheapest(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_stretches_give_the_same_audits():
    rng = np.random.default_rng(4)
    counts = np.array([0, 40, 1, 7, 100])
    n = counts.sum()
    rows = rng.integers(0, 4, n), rng.integers(0, 4, n) == 0, 3 * rng.integers(0, 2, n), counts
    whole = cr.audits(*rows)
    for part in (1, 3, 50):
        cost, audit = cr.audits(*rows, part=part)
        assert (cost == whole[0]).all() and audit == whole[1]


def test_gaps_nulls_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(cr, "CHUNK", 2)
    rows = [(1, None, "user", "a."), (1, 2, "assistant", "b."), (1, 5, "user", "c."), (1, 5, "user", "c."), (2, None, "user", "d."), (3, 7, "", "")]
    got = {r.conv_id: r for r in cr.plan_repairs(spark.createDataFrame(rows, SCHEMA.removesuffix(", audit int"))).collect()}
    assert [(got[c].gaps, got[c].audit, got[c].cost) for c in (1, 2, 3)] == [(2, "KKKDI", 7), (0, "KI", 3), (0, "D", 4)]
    assert cr.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
