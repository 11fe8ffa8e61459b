"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns can be kept, given the
other role, deleted or inserted, each at a price.  All ways to repair a
conversation form a lattice of (turns read, last role) nodes.  Bertsekas' auction
algorithm finds the cheapest way through it: a path grows over arcs that its
node prices make tight, and shrinks by one node whenever that node's price has
to rise.  Of equally cheap ways, all of which run over tight arcs, the one with
the alphabetically first edits counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DUE = (USER, USER, ASSISTANT, USER)  # the role that an inserted or changed turn takes after each state
ROLES = {USER: "user", ASSISTANT: "assistant"}
END_PRICES = (0, 2 * INSERT, INSERT, 0)  # what is missing once all turns are read
SPACES = " \t\n\x0b\f\r"
BLOCK = 64
EMPTY = hashlib.sha256(b"").hexdigest()
FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(4096)
def arcs(initial: str, fault: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state, the edits possible at a turn: letter, cost and distance to the next node, by letter."""
    extra, bad = UNFINISHED * (fault == TRUNCATED), fault in (BLANK, DUPLICATE)
    table = []
    for state, due in enumerate(DUE):
        edits = [("D", DELETE, 4), ("I", INSERT, due - state)]
        if not bad and initial in FOLLOWS[state]:
            edits.append(("K", extra, 4 + FOLLOWS[state][initial] - state))
        if not bad:
            edits.append(("R", REROLE + extra, 4 + due - state))
        table.append(tuple(edits))
    return tuple(table)


def auction(prices: list[int], edits: Sequence[tuple], origin: int, end: int) -> None:
    """Raise ``prices`` until the node ``origin`` costs what its cheapest way to a node from ``end`` on costs.

    The prices must not exceed the true costs, and those from ``end`` on must be exact.
    """
    path = [origin]
    while path[-1] < end:
        node = path[-1]
        best, following = min([(cost + prices[node + step], node + step) for _, cost, step in edits[node >> 2][node & 3]])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)


def cheapest_edits(turns: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair ``turns``, given as role initial and fault.

    The auction runs in blocks of turns from the last to the first, so its work
    grows in proportion to their number.
    """
    edits = [arcs(*turn) for turn in turns]
    prices = [0] * (4 * len(turns)) + [*END_PRICES]
    for end in range(len(turns), 0, -BLOCK):
        begin, bound = max(0, end - BLOCK), min(prices[4 * end : 4 * end + 4])
        for turn in range(end - 1, begin - 1, -1):  # no way is cheaper than what the faults cost at least
            bound += (0, DELETE, DELETE, UNFINISHED)[turns[turn][1]]
            prices[4 * turn : 4 * turn + 4] = [bound] * 4
        for state in range(4):
            auction(prices, edits, 4 * begin + state, 4 * end)
    edits.append(((), (("I", INSERT, USER - SYSTEM),), (("I", INSERT, ASSISTANT - USER),), ()))
    letters, way, dead = [], [0], set()
    while way[-1] < 4 * len(turns) or prices[way[-1]]:
        node = way[-1]
        for letter, cost, step in edits[node >> 2][node & 3]:
            if node + step not in dead and prices[node] == cost + prices[node + step]:
                letters.append(letter)
                way.append(node + step)
                break
        else:  # tight arcs led here, but the node's own price never had to rise to its cost
            dead.add(way.pop())
            letters.pop()
    return prices[0], "".join(letters)


def ordered(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with nulls as one space and a digest of the text, by which equal turns are told apart."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.withColumn("digest", F.unhex(F.md5("text")))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` and its cheapest repair, one row each.

    Turns count in the order of ``turn``, null first, then of role and text.
    A turn is ``blank`` without any character but ASCII white space,
    ``duplicate`` if its role and text occurred before, and ``truncated`` if it
    doesn't end with a full stop, question or exclamation mark; its first fault
    counts.  ``gaps`` are missing turn numbers and ``illegal`` neighbours whose
    roles don't go together.  ``audit`` has a letter for each edit: Keep, Rerole,
    Delete, Insert.  The audit is one value, so a conversation's turns meet in
    one task, but with some 50 bytes each and equal ones once; texts stay out.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    bare = F.rtrim("text", F.lit(SPACES))
    fault = F.when(bare == "", BLANK).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    narrow = ordered(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    counted = narrow.groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count("*").alias("copies"))
    lists = counted.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "fault", "copies"))).alias("turns"))

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [faults_of(rows) for rows in batch.column("turns").to_pylist()]
            *counts, audits = zip(*found) if found else [()] * 7
            names = [name.split()[0] for name in FAULTS.split(", ")]
            columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    return lists.mapInArrow(examine, f"conv_id {kind}, {FAULTS}")


def faults_of(rows: Sequence[dict]) -> tuple:
    """The columns of :data:`FAULTS` for one conversation; equal turns come as one row with their number of ``copies``."""
    numbers = {row["turn"] for row in rows} - {None}
    seen, turns = set(), []
    for row in rows:
        said = (row["role"], row["digest"])
        fault = BLANK if row["fault"] == BLANK else DUPLICATE if said in seen else row["fault"]
        seen.add(said)
        again = BLANK if fault == BLANK else DUPLICATE
        turns += [(row["role"][:1], fault)] + [(row["role"][:1], again)] * (row["copies"] - 1)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, fault in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(turns)


def repaired_turns(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits in ``faults``: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    The turns of a conversation pass through one task in order, one after
    another, so a long one takes time but no memory.  Its rows stay together in
    the result, in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    audits = faults.select("conv_id", "audit")
    both = ordered(turns).unionByName(audits, allowMissingColumns=True)
    placed = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, START
        for batch in batches:
            origins, rows = [], []
            for row, (role, text, own) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("role", "text", "audit")))):
                if own is not None:
                    audit, at, place, state = own, 0, 0, START
                    continue
                end = at + 1
                while audit[end - 1] == "I":
                    end += 1
                if not audit[end:].strip("I"):  # the last turn is followed by all that is missing
                    end = len(audit)
                for letter in audit[at:end]:
                    if letter != "D":
                        state = FOLLOWS[state][role[0]] if letter == "K" else DUE[state]
                        rows.append((place, role if letter == "K" else ROLES[state], "" if letter == "I" else text, letter))
                        origins.append(row)
                        place += 1
                at = end
            places, *others = zip(*rows) if rows else [()] * 4
            columns = [batch.column("conv_id").take(pa.array(origins, pa.int64())), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.string()) for c in others)], ["conv_id", "place", "role", "text", "edit"])

    return placed.select("conv_id", "role", "text", "audit").mapInArrow(edit, f"conv_id {kind}, place long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Hex SHA-256 of the lines ``role:text`` of every conversation in ``repaired``, as :func:`repaired_turns` returns them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, total = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if total:
                        done.append((conversation, total.hexdigest()))
                    conversation, total = conv_id, hashlib.sha256()
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "repaired_sha256": d} for c, d in done], pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())]))
        if total:
            last = [{"conv_id": conversation, "repaired_sha256": total.hexdigest()}]
            yield pa.RecordBatch.from_pylist(last, pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())]))

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text for every ``conv_id`` in ``conversations``.

    One without turns has no faults, an empty audit and the digest of an empty text.
    """
    faults = conversation_faults(turns)
    digests = conversation_digests(repaired_turns(turns, faults))
    joined = conversations.select("conv_id").distinct().join(faults, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.fillna(0).fillna({"audit": "", "repaired_sha256": EMPTY})
