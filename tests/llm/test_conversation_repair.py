"""Conversation repair against a search through all repairs in order of cost. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from viewpulse.llm import conversation_repair as R
from viewpulse.llm.conversation_repair import align, repair_conversations

ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the cheapest repair of (role, text, fault) turns."""
    queue = [(0, "", 0, "open", [])]
    seen = set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(queue)
        if i == len(turns) and state in ("open", "u"):
            return cost, audit, lines
        if (i, state) in seen:
            continue
        seen.add((i, state))
        role = "a" if state == "a" else "u"
        after = "a" if role == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, after, [*lines, f"{ROLES[role]}:"]))
        if i == len(turns):
            continue
        said_by, text, fault = turns[i]
        heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, lines))
        if fault in ("blank", "duplicate"):
            continue
        stays = cost + 5 * (fault == "truncated")
        if said_by[:1] == role:
            heapq.heappush(queue, (stays, audit + "K", i + 1, after, [*lines, f"{said_by}:{text}"]))
        if state == "open" and said_by[:1] == "s":
            heapq.heappush(queue, (stays, audit + "K", i + 1, "system", [*lines, f"{said_by}:{text}"]))
        heapq.heappush(queue, (stays + 1, audit + "R", i + 1, after, [*lines, f"{ROLES[role]}:{text}"]))


def expected(rows: list[tuple]) -> tuple:
    """Result for one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in rows if r is not None or x is not None)
    turns, said = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in said else "" if end in ".!?" else "truncated"
        said.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for (known, t), _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, lines = cheapest(turns)
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("segment", [1, 3, 128])
def test_alignment_is_cheapest_and_least(monkeypatch, segment):
    monkeypatch.setattr(R, "SEGMENT", segment)
    rng = random.Random(segment)
    roles = {"s": "system", "o": "tool", **ROLES}
    for _ in range(800):
        letters = rng.choices("suaoSUA#", weights=[2, 6, 6, 1, 1, 1, 1, 2], k=rng.randint(0, 12))
        turns = [(roles.get(c.lower(), "user"), "x", "blank" if c == "#" else "truncated" if c.isupper() else "") for c in letters]
        assert align("".join(letters)) == cheapest(turns)[:2]


def test_repair_of_odd_conversations(spark):
    rng = random.Random(5)
    conversations: dict[int, list[tuple]] = {
        0: [(None, None, None)],
        1: [(0, "user", None), (1, None, "Hello.")],
        2: [(None, "user", "Hi."), (None, "assistant", "Yes?"), (7, "tool", "x"), (3, "", "Fine.")],
        3: [(i, "ua"[i % 2] and ("user", "assistant")[i % 2], f"Number {i}.") for i in range(300) if i % 37],
        4: [(0, "system", "Be kind."), (0, "system", "Be kind.")],
    }
    texts = ["", " \t", "Yes.", "No", "Why?\n", "Stop!", " ", "Grüße."]
    for c in range(5, 150):
        conversations[c] = [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
    rows = [(c, *turn, "kept") for c, turns in conversations.items() for turn in turns] + [(None, 0, "user", "Lost.", "x")]
    rng.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(given).collect()}
    assert found == {c: expected(turns) for c, turns in conversations.items()}


def test_no_conversations(spark):
    given = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_conversations(given).count() == 0
