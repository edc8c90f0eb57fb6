"""Repair of conversations by aligning their turns with the roles a conversation should have.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Every length of that alternating string is a target.  Turns are
aligned with the targets by edit distance (Wagner and Fischer), within a band
that the best cost so far allows (Ukkonen): targets of all lengths end alike, so
one table over what is left of turns and target serves them all.  Where several
alignments cost the same, the one whose audit is least in byte order is taken.

Long conversations are aligned in segments from the last to the first, so time
grows with their length and not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.tables import stage

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
SEGMENT = 128
NEVER = 1 << 60

# A turn is one letter: its role's initial, or "o" for any other; upper case if its text is cut off.
# "#" is a turn that has to go.
OPEN, SYSTEM, USER, ASSISTANT = range(4)  # nothing yet; system just said; a user turn may follow; an assistant turn must
NEXT = {OPEN: "u", SYSTEM: "u", USER: "u", ASSISTANT: "a"}


def _table(turns: str, last: str, limit: int) -> list[dict[int, int]]:
    """Least cost from every turn on with k target roles left, the last of which is ``last``; none beyond ``limit``."""
    n = len(turns)
    rows: list[dict[int, int]] = [{} for _ in range(n + 1)]
    rows[n] = {k: INSERT * k for k in range(limit // INSERT + 1)}
    for i in range(n - 1, -1, -1):
        turn, below, row = turns[i], rows[i + 1], rows[i]
        for k in range(max(0, n - i - limit // DELETE), n - i + limit // INSERT + 1):
            cost = min(below.get(k, NEVER) + DELETE, row.get(k - 1, NEVER) + INSERT)
            if k and turn != "#":
                cost = min(cost, below.get(k - 1, NEVER) + _match(turn, _role(k, last)))
            if cost <= limit:
                row[k] = cost
    return rows


def _role(k: int, last: str) -> str:
    """The role with k target roles left, itself included."""
    return last if k % 2 else "ua"[last == "u"]


def _match(turn: str, role: str) -> int:
    return REROLE * (turn.lower() != role) + CUT_OFF * turn.isupper()


def _trace(turns: str, i: int, k: int, last: str, table: list[dict[int, int]]) -> str:
    """The least audit among the cheapest edits from turn i on with k roles left."""
    audit = []
    while i < len(turns) or k:
        cost = table[i][k]
        if i < len(turns) and table[i + 1].get(k, NEVER) + DELETE == cost:
            audit.append("D")
            i += 1
        elif k and table[i].get(k - 1, NEVER) + INSERT == cost:
            audit.append("I")
            k -= 1
        else:
            audit.append("K" if turns[i].lower() == _role(k, last) else "R")
            i, k = i + 1, k - 1
    return "".join(audit)


@lru_cache(maxsize=100_000)
def _segment(turns: str, after: tuple[int, ...]) -> tuple[tuple[int, tuple[tuple[str, int], ...]], ...]:
    """Per state before the segment: the least cost, and the audits that reach it with the state each ends in.

    ``after`` holds what the rest costs from every state.
    """
    n = len(turns)
    limit = 2 * INSERT
    while True:
        tables = {USER: _table(turns, "a", limit), ASSISTANT: _table(turns, "u", limit)}

        def endings(i: int, state: int) -> Iterator[tuple[int, int, int]]:
            """(cost, k, state at the end) of all ways on from turn i."""
            yield DELETE * (n - i) + after[state], 0, state
            for end, last in ((USER, "a"), (ASSISTANT, "u")):
                for k, cost in tables[end][i].items():
                    if k and _role(k, last) == NEXT[state]:
                        yield cost + after[end], k, end

        ways = {state: [(cost, 0, k, end) for cost, k, end in endings(0, state)] for state in NEXT}
        for i, turn in enumerate(turns):
            if turn in "sS":
                before = DELETE * i + CUT_OFF * (turn == "S")
                ways[OPEN] += [(before + cost, i + 1, k, end) for cost, k, end in endings(i + 1, SYSTEM)]
        best = {state: min(ways[state])[0] for state in NEXT}
        if max(best.values()) <= limit:
            break
        limit *= 2

    def audit(start: int, k: int, end: int) -> str:
        head = "D" * (start - 1) + "K" if start else ""
        return head + ("D" * (n - start) if not k else _trace(turns, start, k, "a" if end == USER else "u", tables[end]))

    return tuple((best[state], tuple({(audit(start, k, end), end) for cost, start, k, end in ways[state] if cost == best[state]})) for state in NEXT)


def align(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; one letter per edit: Keep, Rerole, Delete, Insert."""
    # From the end: a conversation may end before any turn or after an assistant turn.  A missing
    # pair or assistant turn can always be added, which bounds what the other states cost.
    costs, audits = (0, 2 * INSERT, 0, INSERT), ("", "II", "", "I")
    total = 0
    for lo in range((max(0, len(turns) - 1) // SEGMENT) * SEGMENT, -1, -SEGMENT):
        least = min(costs)
        total += least
        found = _segment(turns[lo : lo + SEGMENT], tuple(c - least for c in costs))
        costs = tuple(cost for cost, _ in found)
        audits = tuple(min(text + audits[end] for text, end in ways) for _, ways in found)
    return total + costs[OPEN], audits[OPEN]


def _align_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [align(turns) for turns in batch["turns"]]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "cost": [c for c, _ in found], "audit": np.array([a for _, a in found], dtype=object)})


def repaired_lines(turns: Iterator[tuple[int, str, str, str]]) -> Iterator[tuple[int, str]]:
    """(conversation, ``role:text``) of every repaired turn.

    ``turns`` is ordered by conversation and place; the first turn of each one carries its audit.
    """
    conversation, edits, role = None, iter(""), "user"

    def inserted() -> Iterator[tuple[int, str]]:
        """Added turns up to the next edit of a given one, which is left in ``edit``."""
        nonlocal role, edit
        for edit in edits:
            if edit != "I":
                return
            yield conversation, f"{role}:"
            role = "assistant" if role == "user" else "user"

    edit = ""
    for conv_id, said_by, text, audit in turns:
        if conv_id != conversation:
            yield from inserted()
            conversation, edits, role = conv_id, iter(audit), "user"
        yield from inserted()
        if edit in "KR":
            role = said_by if edit == "K" else role
            yield conversation, f"{role}:{text}"
            role = "assistant" if role[:1] == "u" else "user"
    yield from inserted()


def repaired_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its repaired turns, one ``role:text`` a line.

    Turns stream through their task, so no conversation is held whole.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"], batch["audit"], strict=True))
        current, digest, done = None, hashlib.sha256(), []
        for conv_id, line in repaired_lines(rows):
            if conv_id != current:
                done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
            if len(done) > 10_000:
                yield pd.DataFrame(done[1:] if done[0][0] is None else done, columns=["conv_id", "repaired_sha256"])
                done = []
        done.append((current, digest.hexdigest()))
        done = [d for d in done if d[0] is not None]
        if done:
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "role", "text", "audit").mapInPandas(run, "conv_id bigint, repaired_sha256 string")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of every conversation.

    ``conversations`` has a row per turn: conv_id, turn, role and text.  Turns are
    taken in the order of ``turn`` (nulls first), then role and text.  A row with
    neither role nor text is no turn, but keeps its conversation in the result.
    Otherwise a null text is empty and a null role is an unknown one.  Rows
    without conv_id are left out.

    A turn is *blank* without any character but white space, else a *duplicate*
    if the same role said the same before, else *truncated* unless it ends in
    ``.``, ``!`` or ``?``.  Blank and duplicate turns are deleted.  Kept turns cost
    nothing, a new role (user or assistant) 1, a deleted turn 2, an added empty
    turn 5, and a truncated turn that stays 5.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow
    each other), cost, audit and repaired_sha256.
    """
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role").cast("string"), F.col("text").cast("string"))
    given = ids.where("role IS NOT NULL OR text IS NOT NULL").fillna("", ["role", "text"])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    placed = stage(
        given.select(
            "*",
            F.row_number().over(order).alias("place"),
            F.coalesce(F.col("turn") != F.lag("turn").over(order), F.col("turn").isNotNull()).alias("new_turn"),
            (~pair.isin("su", "ua", "au")).alias("illegal"),
            F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
            F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("said"),
        ),
        "placed-turns",
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("place")) > 1
    judged = placed.drop("text").withColumn("fault", F.when((F.col("fault") == "blank").eqNullSafe(True), "blank").when(again, "duplicate").otherwise(F.col("fault")))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "#").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    summary = stage(
        judged.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.count_if("illegal").alias("illegal"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "").alias("turns"),
        ),
        "conversation-faults",
    )
    aligned = stage(summary.select("conv_id", "turns").mapInPandas(_align_all, "conv_id bigint, cost bigint, audit string"), "alignments")
    audits = aligned.select("conv_id", F.lit(1).alias("place"), "audit")
    digests = repaired_digests(placed.select("conv_id", "place", "role", "text").join(audits, ["conv_id", "place"], "left"))
    found = summary.drop("turns").join(aligned, "conv_id").join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
