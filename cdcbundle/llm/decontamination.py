"""Finding benchmark passages in training text by spaced seeds.

A seed reads a few words of a short window and skips the others, by a fixed
mask.  Two texts that differ in a skipped word still share the seed's hash, so
passages with replaced words are found too.  Where hashes of a test text and a
training text agree, the two are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import BASE, mix, slices, words
from cdcbundle.llm.tables import table

# 1: the word counts; 0: it may differ.  Any two words replaced in a passage of 13 leave one mask whole.
MASKS = ((1, 1, 1, 1, 1), (1, 1, 0, 1, 0, 1, 1), (1, 0, 1, 1, 0, 0, 1, 1), (1, 1, 0, 0, 1, 0, 1, 0, 1))
LEAST_WORDS = 13
LEAST_MATCH = 0.8
BLOCK_BYTES = 32 << 20


def seeds(hashes: np.ndarray, mask: Sequence[int]) -> np.ndarray:
    """Hash of the words that ``mask`` reads, at every position where it fits."""
    size = len(hashes) - len(mask) + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = np.full(size, len(mask), np.uint64)
    for offset in np.flatnonzero(mask):
        total = total * BASE + hashes[offset : offset + size]
    return mix(total)


@dataclass
class TestTexts:
    """Words of test texts and an index from seeds to places in them."""

    ids: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    keys: list[np.ndarray]
    places: list[np.ndarray]
    sieve: np.ndarray

    @classmethod
    def of(cls, ids: Sequence[int], texts: pa.Array) -> TestTexts:
        hashes, bounds = words(texts)
        keys, places, sieve = [], [], np.zeros(1 << 20, bool)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for mask in MASKS:
            found = seeds(hashes, mask)
            at = np.flatnonzero(rows[: len(found)] == rows[len(mask) - 1 :][: len(found)])  # inside one text
            order = np.argsort(found[at], kind="stable")
            keys.append(found[at][order])
            places.append(at[order])
            sieve[(keys[-1] >> np.uint64(44)).astype(np.int64)] = True
        return cls(np.asarray(ids), hashes, bounds, keys, places, sieve)

    def shared(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training texts and shifts between them and the joined test texts at which a seed agrees, each once."""
        rows, shifts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for mask, keys, places in zip(MASKS, self.keys, self.places):
            found = seeds(hashes, mask)
            at = np.flatnonzero(self.sieve[(found >> np.uint64(44)).astype(np.int64)])
            first, last = (np.searchsorted(keys, found[at], side) for side in ("left", "right"))
            row = np.searchsorted(bounds, at, side="right") - 1
            kept = (last > first) & (at + len(mask) <= bounds[row + 1])  # inside one text
            at, first, row, many = at[kept], first[kept], row[kept], (last - first)[kept]
            ranks = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            shifts.append(np.repeat(at - bounds[row], many) - places[np.repeat(first, many) + ranks])
            rows.append(np.repeat(row, many))
        row, shift = np.concatenate(rows), np.concatenate(shifts)
        order = np.lexsort((shift, row))
        row, shift = row[order], shift[order]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(shift) != 0)
        return row[new], shift[new]

    def overlaps(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Passages shared with training texts: row, test id, first and last word in the text (exclusive), words that agree."""
        for row, shift in zip(*(x.tolist() for x in self.shared(hashes, bounds))):
            own = hashes[bounds[row] : bounds[row + 1]]
            first, last = max(0, -shift), min(len(self.hashes), len(own) - shift)
            low = int(np.searchsorted(self.bounds, first, side="right")) - 1
            high = int(np.searchsorted(self.bounds, last, side="left"))
            same = self.hashes[first:last] == own[first + shift : last + shift]
            for text in range(low, high):
                start, end = max(first, int(self.bounds[text])), min(last, int(self.bounds[text + 1]))
                for a, b in alike_stretches(same[start - first : end - first]):
                    yield row, int(self.ids[text]), start + shift + a, start + shift + b, int(same[start - first + a : start - first + b].sum())


def alike_stretches(same: np.ndarray) -> Iterator[tuple[int, int]]:
    """The longest stretch that is long and alike enough, then the longest ones on both sides of it, and so on.

    An agreeing word counts ``1 - LEAST_MATCH`` and a differing one
    ``-LEAST_MATCH``, in hundredths, so the stretches with a sum of 0 or more are
    those alike enough.  A stretch begins and ends with agreeing words.
    """
    rest = [(0, len(same))]
    while rest:
        low, high = rest.pop()
        at = np.flatnonzero(same[low:high])
        if len(at) < LEAST_WORDS * LEAST_MATCH:
            continue
        match = round(100 * LEAST_MATCH)
        sums = np.concatenate([[0], np.cumsum(np.where(same[low:high], 100 - match, -match))])
        starts = at[np.searchsorted(-np.minimum.accumulate(sums[at]), -sums[at + 1])]  # the first from which the sum up to each word is 0 or more
        longest = int(np.argmax(at - starts))
        start, end = low + int(starts[longest]), low + int(at[longest]) + 1
        if end - start >= LEAST_WORDS:
            yield start, end
            rest += [(low, start), (end, high)]


def test_blocks(tests: DataFrame, key: str = "item_id") -> Iterator[TestTexts]:
    """The distinct test texts in blocks of about :data:`BLOCK_BYTES`, so that a block always fits in a task.

    Equal texts are searched once, under their smallest id.
    """
    distinct = tests.filter(F.col("text").isNotNull()).groupBy("text").agg(F.min(key).alias("id"))
    total = distinct.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        rows = distinct.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        if rows:
            yield TestTexts.of([-1 if r["id"] is None else r["id"] for r in rows], pa.array([r["text"] for r in rows], pa.string()))


def contaminated(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """Passages that ``documents`` (doc_id, text) share with ``tests`` (item_id, text), replaced words allowed.

    Returns ``doc_id``, ``item_id``, the passage's first and last word in the
    document (``start_word``, ``end_word``, exclusive) and ``same_words``.  A
    passage has at least 13 words, 80 in 100 of them the same.  Shorter test
    texts, and null or empty ones, match nothing; a test text without an id
    counts as -1; repeated documents are reported once per row.  Documents are
    read once per block of test texts, and nothing is shuffled.
    """
    result = None
    for block in test_blocks(tests):
        found = _search(documents.select("doc_id", "text"), block)
        result = found if result is None else result.unionByName(found)
    return _search(documents.select("doc_id", "text").limit(0), None) if result is None else result


def _search(documents: DataFrame, tests: TestTexts | None) -> DataFrame:
    names = ["doc_id", "item_id", "start_word", "end_word", "same_words"]
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, start_word int, end_word int, same_words int"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = words(part.column("text"))
                found = [*zip(*tests.overlaps(hashes, bounds))]
                if found:
                    columns = [pa.array(c, t) for c, t in zip(found[1:], (pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(found[0])), *columns], names)

    return documents.mapInArrow(search, schema)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with a benchmark text."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def without_benchmark(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` without those that hold a passage of a benchmark text in ``folder``."""
    found = contaminated(documents, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return documents.join(found, documents["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
