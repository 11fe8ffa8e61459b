"""Stretches of words that repeat with a fixed period, found by catching squares as words are appended.

A square is a stretch followed at once by its copy.  Every completed block of 2^k
words is a catcher: it waits for its copy one period later, for the periods of
its size.  Each appended word completes the last 2^k words, which are compared
with the few blocks that lie such a period back.  A caught pair is extended word
by word to both sides; squares of one period that follow each other merge into a
run.  The comparisons of all words of a batch are made at once, on hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import BASE, BYTE_VALUES, mix, piece_hashes, prefix_hashes, slices, text_bytes

LEAST_WORDS = 12
SPACE_BYTE = np.isin(np.arange(256), [32, *range(9, 14)])
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def spaced_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and each row's bounds among them; only ASCII white space parts words."""
    data, bounds = text_bytes(column)
    inside = ~SPACE_BYTE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]
    first[begins] = inside[begins]  # a word ends with its text
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return piece_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends), np.searchsorted(starts, bounds)


def caught(words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (their first words) and periods at which an equal block follows, the first of each chain of blocks.

    Blocks of ``size`` words catch the periods from ``2 * size - 1`` on, and
    those of the smallest size all shorter ones too: any run of ``least`` words
    and two periods then holds a whole block with its copy.
    """
    size = 1
    while 8 * size - 3 <= least:
        size *= 2
    hashes = words
    for _ in range(size.bit_length() - 1):
        hashes = doubled(hashes, len(words) - len(hashes) + 1)
    lengths = np.diff(bounds)
    low, found = 1, [np.empty((0, 2), np.int64)]
    while (rows := np.flatnonzero(lengths >= max(least, 2 * low))).size:
        high = 4 * size - 2
        windows = lengths[rows] - size + 1
        before = np.repeat(bounds[rows], windows)  # the first word of the text
        at = before + np.arange(len(before)) - np.repeat(np.cumsum(windows) - windows, windows)
        own, nearest = hashes[at], (at - low) // size * size
        for back in range(-(-(high - low + 1) // size)):
            block = nearest - back * size
            hit = np.flatnonzero((block >= before) & (own == hashes[np.maximum(block, 0)]))
            found.append(np.stack([block[hit], at[hit] - block[hit]], axis=1))
        # a chain of caught blocks with one period lies in one run: its first block is enough
        pairs = np.concatenate(found[1:] if len(found) > 1 else found)
        pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))]
        follows = np.zeros(len(pairs), bool)
        follows[1:] = (pairs[1:, 1] == pairs[:-1, 1]) & (pairs[1:, 0] == pairs[:-1, 0] + size)
        found = [np.concatenate([found[0], pairs[~follows]])]
        hashes = doubled(hashes, size)
        size, low = 2 * size, high + 1
    return found[0][:, 0], found[0][:, 1]


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``2 * size`` words from those of ``size`` words."""
    return mix(hashes[: max(0, len(hashes) - size)] * BASE + hashes[size:])


def shared(sums: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, forwards or backwards, ``room`` at most."""
    low, high = np.zeros(len(a), np.int64), room.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        x, y = a[open_], b[open_]
        same = (
            piece_hashes(sums, x, x + middle) == piece_hashes(sums, y, y + middle)
            if step > 0
            else piece_hashes(sums, x - middle, x) == piece_hashes(sums, y - middle, y)
        )
        low[open_] = np.where(same, middle, low[open_])
        high[open_] = np.where(same, high[open_], middle - 1)
    return low


def text_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of the texts as rows (text, start, length, period), in that order.

    A run has at least ``least`` words and two periods, cannot be longer with
    its period, and no shorter period fits it.
    """
    block, period = caught(words, bounds, least)
    text = np.searchsorted(bounds, block, side="right") - 1
    first, end = bounds[text], bounds[text + 1]
    sums = prefix_hashes(words)
    copy = block + period
    start = block - shared(sums, block, copy, block - first, -1)
    stop = copy + shared(sums, block, copy, end - copy, 1)
    long = stop - start >= np.maximum(least, 2 * period)
    runs = np.stack([text, start - first, stop - start, period], axis=1)[long]
    runs = runs[np.lexsort(runs.T[::-1])]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)  # multiples of the period give the same stretch
    return runs[fresh]


def collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text``, joined by one space, without those that a run repeats after its first period."""
    words = text.split()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[n] for n in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def periodic_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, the ``runs`` of each whole text and its ``collapsed`` text, in which each run keeps one period.

    Runs have ``start`` and ``length`` in words and their ``period``, sorted in
    this order.  Null and empty texts have no runs and collapse to an empty text;
    every row of ``documents`` gives one row, repeated ones too.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = spaced_words(part.column("text"))
                runs = text_runs(words, bounds, least)
                ends = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
                short = [
                    collapsed(text, runs[a:b, 1:]) if b > a else b" ".join(text.split()) for text, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist())
                ]
                items = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, items), pa.array(short, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digest(runs: Column) -> Column:
    """Hex SHA-256 of all runs, one line ``start,length,period`` each."""
    return F.sha2(F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""), 256)


def run_summary(found: DataFrame) -> DataFrame:
    """For each row of :func:`periodic_runs` its number of runs, the longest one, and digests of the runs and the collapsed text.

    Of equally long runs the first counts, then the one with the least period.
    ``exponent_milli`` is how many periods it holds, in thousandths.
    """
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    best = F.array_min(ranked)
    longest = found.withColumns({"_start": best["start"], "_length": -best["col1"], "_period": best["period"]})
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_start").alias("start"),
        F.col("_length").alias("length"),
        F.col("_period").alias("period"),
        F.expr("_length * 1000 div _period").alias("exponent_milli"),
        run_digest(F.col("runs")).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
