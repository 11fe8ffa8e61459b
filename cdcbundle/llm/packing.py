"""Packing documents into sequences with little padding, by cutting-stock column generation.

How many pieces there are of each length is all the plan needs.  A linear
program chooses how often to use each pattern, a set of lengths that fit in one
sequence, and a knapsack finds the pattern that would help most, until none does.
Rounded down, the patterns give the plan; what is left over is fitted
greedily.  The pieces, ranked within their length, then take their places in the
planned sequences by a join, so no task or driver ever holds the documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcbundle.llm.arrow import slices
from cdcbundle.llm.tables import numbered, table
from cdcbundle.llm.tokens import document_ids, vocabulary_path

SEQUENCE = 2048
GRAIN = 8
END_ID = 1

Pattern = tuple[tuple[int, int], ...]  # (size class, pieces of it)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The multiset of sizes 1, 2, ... of at most ``capacity`` in all with the highest total of ``values``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = values[:room] + best[room - 1 :: -1][:room]
        pick = int(np.argmax(totals))
        best[room], last[room] = totals[pick], pick + 1
    chosen, room = Counter(), capacity
    while room > 0 and best[room] > 0:
        chosen[int(last[room])] += int(values[last[room] - 1] > 0)  # others only fill room
        room -= int(last[room])
    return float(best[capacity]), +chosen


def plan_patterns(demand: Mapping[int, int], capacity: int, gap: float = 1e-3, rounds: int = 4000) -> list[tuple[Pattern, int]]:
    """Patterns of size classes and how many sequences use each, so that every piece in ``demand`` has a place.

    ``demand`` maps sizes (1 to ``capacity``) to numbers of pieces.  The linear
    program over patterns is solved by the revised simplex method; its prices go
    to :func:`best_pattern`.  It stops when the bound that the prices
    prove is within ``gap`` of the solution.  Some places may stay empty.
    """
    sizes = sorted(size for size, pieces in demand.items() if pieces)
    if not sizes:
        return []
    need = np.array([demand[size] for size in sizes], float)
    columns = [Counter({size: capacity // size}) for size in sizes]
    inverse = np.diag([1 / (capacity // size) for size in sizes])
    use = inverse @ need
    costs, at = np.ones(len(sizes)), np.array(sizes) - 1
    centre = np.array(sizes) / capacity  # fair prices if nothing is wasted; no pattern is worth more than 1
    bound = centre @ need
    for _ in range(rounds):
        if costs @ use <= bound * (1 + gap):
            break
        prices = costs @ inverse
        entering, pattern, cost = np.zeros(len(sizes)), Counter(), 0.0
        if prices.min() < -1e-9:  # more places of this size than pieces would help: leave some empty
            entering[np.argmin(prices)] = -1
        else:
            # prices swing wildly at first, so ask with prices near the best known ones before the current ones
            for asked in (0.9 * centre + 0.1 * prices, prices):
                values = np.zeros(capacity)
                values[at] = np.maximum(asked, 0)
                worth, pattern = best_pattern(values, capacity)
                if asked @ need / worth > bound:
                    bound, centre = asked @ need / worth, asked / worth
                entering[:] = [pattern[size] for size in sizes]
                if prices @ entering > 1 + 1e-9:
                    break
            else:
                break  # no pattern helps
            cost = 1.0
        change = inverse @ entering
        limits = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(limits))
        if not np.isfinite(limits[out]):
            break
        step = limits[out]
        use = np.maximum(use - step * change, 0)
        use[out] = step
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        columns[out], costs[out] = pattern, cost
    plan: Counter = Counter()
    left = Counter({size: int(n) for size, n in zip(sizes, need)})
    for pattern, times in zip(columns, np.floor(use + 1e-6).astype(int).tolist()):
        if not pattern:
            continue
        # a pattern is used whole; where demand is met already, its places would stay empty
        times = min([times, *(left[size] // n for size, n in pattern.items())])
        if times > 0:
            plan[tuple(sorted(pattern.items()))] += times
            left.subtract({size: n * times for size, n in pattern.items()})
    for pattern, times in greedy_patterns(left, capacity):
        plan[pattern] += times
    return sorted(plan.items())


def greedy_patterns(left: Counter, capacity: int) -> Iterator[tuple[Pattern, int]]:
    """Fill sequences with the largest pieces that fit, many alike at a time, until ``left`` is empty."""
    left = Counter({size: n for size, n in left.items() if n > 0})
    while left:
        room, pattern = capacity, Counter()
        for size in sorted(left, reverse=True):
            n = min(left[size], room // size)
            if n:
                pattern[size] = n
                room -= n * size
        times = min(left[size] // n for size, n in pattern.items())
        yield tuple(sorted(pattern.items())), times
        left.subtract({size: n * times for size, n in pattern.items()})
        left = +left


def planned_places(plan: Sequence[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each size class, runs of ranks and the sequences they fill.

    Rows are (size, first rank, end rank, first sequence, pieces per sequence,
    units before them in the sequence).
    """
    places, ranks, sequence = [], Counter(), 0
    for pattern, times in plan:
        before = 0
        for size, n in pattern:
            places.append((size, ranks[size], ranks[size] + n * times, sequence, n, before))
            ranks[size] += n * times
            before += n * size
        sequence += times
    return places


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE, end: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document: full ones and a rest, each with the checksum of its ids."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, pieces = [], []
                for row, ids in enumerate(document_ids(part.column("text").to_pylist(), vocabulary, end)):
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        rows.append(row)
                        pieces.append((start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids)))
                columns = [pa.array(c, pa.int64()) for c in zip(*pieces)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *columns], ["doc_id", *names])

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names))


def packed(pieces: DataFrame, capacity: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` from 1 to ``capacity``.

    The plan counts lengths in units of ``grain`` ids, rounded up, so it has at
    most ``capacity / grain`` sizes whatever the number of pieces; within a
    sequence the pieces then follow each other without gaps.  All pieces are
    kept, repeated ones too.
    """
    ranked = numbered(pieces.withColumn("size", F.ceil(F.col("length") / grain).cast("int")), "size", name="rank")
    demand = {row["size"]: row["count"] for row in pieces_per_size(ranked)}
    places = planned_places(plan_patterns(demand, capacity // grain))
    spark = pieces.sparkSession
    runs = spark.createDataFrame(places, "size int, first long, stop long, sequence long, each long, before long")
    fits = (ranked["size"] == runs["size"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    # At most two runs for each size in each pattern, and few more patterns than sizes: a few thousand rows.
    placed = ranked.join(F.broadcast(runs), fits).select(
        *(ranked[c] for c in pieces.columns),
        (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).alias("sequence_id"),
        (F.col("before") + (F.col("rank") - F.col("first")) % F.col("each") * ranked["size"]).alias("_unit"),
    )
    ordered = Window.partitionBy("sequence_id").orderBy("_unit")
    before = F.sum("length").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(before, F.lit(0))).drop("_unit")


def pieces_per_size(ranked: DataFrame) -> list:
    """How many pieces there are of each size class, a bounded number of rows."""
    return ranked.groupBy("size").count().collect()


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2048 token ids."""
    return packed(document_pieces(table(spark, folder, "documents"), vocabulary_path(tokenizer_folder)))


def pack_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The pieces of ``documents`` with their places in sequences."""
    return packed(document_pieces(documents, vocabulary_path()))
