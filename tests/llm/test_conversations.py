"""Conversation repair on made-up turns."""

import heapq
import random

from cdcbundle.llm import conversations

KEEP = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
GOOD, BLANK, DUPLICATE, TRUNCATED = range(4)


def cheapest(turns):
    """Cost and first letters of the cheapest repair, by a search over all edits."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, letters
        if (at, state) in done:
            continue
        done.add((at, state))
        heapq.heappush(heap, (cost + 3, letters + "I", at, DUE[state]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, state))
            if fault in (GOOD, TRUNCATED):
                more = 3 * (fault == TRUNCATED)
                heapq.heappush(heap, (cost + more + 3, letters + "R", at + 1, DUE[state]))
                if role in KEEP[state]:
                    heapq.heappush(heap, (cost + more, letters + "K", at + 1, KEEP[state][role]))


def test_auction_finds_the_cheapest_edits(monkeypatch):
    draw = random.Random(1)
    for block in (3, 64):
        monkeypatch.setattr(conversations, "BLOCK", block)
        for _ in range(3000):
            turns = [(draw.choice("ssuuuaaax "), draw.choice([GOOD, GOOD, GOOD, BLANK, DUPLICATE, TRUNCATED])) for _ in range(draw.randint(0, 12))]
            assert conversations.cheapest_edits(turns) == cheapest(turns)


def test_long_conversation_is_repaired():
    turns = [("ua"[n % 2], GOOD) for n in range(20_000)]
    assert conversations.cheapest_edits(turns) == (0, "K" * 20_000)
    assert conversations.cheapest_edits(turns[1:]) == (3, "I" + "K" * 19_999)


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 1, "user", "Hello there."),
        (1, 2, "assistant", "Good day!"),
        (2, 1, "user", "Is this cut"),
        (3, None, None, None),
        (3, 5, "assistant", "An answer."),
        (4, 1, "user", "Same."),
        (4, 1, "user", "Same."),
        (4, 4, "tool", "x" * 200_000 + "."),
        (5, 1, "user", "   "),
    ]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    known = spark.createDataFrame([(n,) for n in range(1, 7)], "conv_id long")
    found = {r["conv_id"]: r for r in conversations.repair_report(turns, known).collect()}
    show = lambda n: tuple(found[n][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert show(1) == (0, 0, 0, 0, 0, 0, "KK")
    assert show(2) == (0, 0, 0, 1, 0, 4, "D")
    assert show(3) == (0, 1, 0, 0, 1, 7, "DIK")
    assert show(4) == (2, 0, 1, 0, 2, 7, "KDR")
    assert show(5) == (0, 0, 0, 1, 0, 4, "D")
    assert show(6) == (0, 0, 0, 0, 0, 0, "") and found[6]["repaired_sha256"] == conversations.EMPTY
    repaired = conversations.repaired_turns(turns, conversations.conversation_faults(turns)).filter("conv_id = 3").collect()
    assert [tuple(r) for r in repaired] == [(3, 0, "user", "", "I"), (3, 1, "assistant", "An answer.", "K")]
    assert conversations.repair_report(turns.limit(0), known.limit(0)).count() == 0
