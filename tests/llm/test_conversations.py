"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

from brasa.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, initials and lines of the best repair, by a shortest-path search; faults by the rules' wording."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        letters = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen
                      else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return faults, cost, audit, "\n".join(lines)
        if (i, state) in done:
            continue
        done.add((i, state))
        role = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, lines))
            if faults[i] not in ("blank", "duplicate"):
                own, text, more = rows[i][1] or "", rows[i][2], cost + (faults[i] == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not state):
                    heapq.heappush(heap, (more, audit + "K", i + 1, own[:1], (*lines, f"{own}:{text}")))


def test_repair_equals_search(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_ROWS", 4)
    rng = random.Random(6)
    rows = []
    for conv in range(250):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 17])):
            rows.append((conv if conv else None, rng.choice([turn, turn, turn, turn + 2, None]),
                         rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.4
                         else ("user", "assistant")[turn % 2],
                         rng.choice(["Yes.", "No!", "Why?", "so", "", " \n", None, f"Turn {turn}. ", f"Turn {turn}"])))
    repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(6))
    digest = dict(map(tuple, conversations.digests(repaired.turns).collect()))
    found = {r.conv_id: r for r in repaired.conversations.collect()}
    groups = {}
    for conv, *row in rows:
        groups.setdefault(conv, []).append(row)
    assert set(found) == set(groups) == set(digest)
    for conv, group in groups.items():
        faults, cost, audit, text = cheapest(group)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert digest[conv] == hashlib.sha256(text.encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        turns = {turn for turn, *_ in group if turn is not None}
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(5000)]
    repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(6))
    row = repaired.conversations.first()
    assert (row.cost, row.audit) == (4, "I" + "K" * 5000 + "I")
    assert repaired.turns.count() > 3
    nothing = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert nothing.conversations.count() == nothing.turns.count() == conversations.digests(nothing.turns).count() == 0
