"""Training rows of token ids: documents packed into rows of fixed length.

Documents longer than a row are cut into full rows and a rest.  The pieces of a
block of documents go, longest first, into the row with the least room that
still takes them.  A segment tree over room sizes finds that row.  Blocks are
packed where they are read, so no ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cdcbundle.llm.arrow import slices
from cdcbundle.llm.tables import table
from cdcbundle.llm.tokens import document_ids, vocabulary_path

ROW_LENGTH = 2048
END_ID = 1
BLOCK_IDS = 4_000_000
SCHEMA = "row_id long, ids binary, segment_ends array<int>, position_ids binary, doc_ids array<long>, starts array<long>"


class RoomTree:
    """Rows by free room, with the smallest sufficient room found in logarithmic time."""

    def __init__(self, most: int) -> None:
        self.size = 1 << most.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _mark(self, room: int, filled: bool) -> None:
        at = room + self.size
        self.filled[at] = filled
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] | self.filled[2 * at + 1]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        if len(self.rows[room]) == 1:
            self._mark(room, True)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``need``, and that room."""
        at = need + self.size
        while not self.filled[at]:  # climb to the first subtree on the right with a row in it
            while at & 1:
                at //= 2
                if at <= 1:
                    return None
            at += 1
        while at < self.size:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._mark(room, False)
        return row, room


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, by best fit with the longest pieces first; no row holds more than ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        found = tree.take(lengths[piece])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(piece)
        tree.add(row, room - lengths[piece])
    return rows


def packed_rows(documents: DataFrame, vocabulary: str, capacity: int = ROW_LENGTH, end: int = END_ID) -> DataFrame:
    """``documents`` (doc_id, text) as rows of ``capacity`` token ids.

    ``ids`` are little-endian 16-bit ids, padded with ``end``; the vocabulary
    must have at most 65,536.  ``segment_ends`` are the cumulative lengths of the
    pieces, and ``position_ids`` (16-bit) start from 0 with each piece.
    ``doc_ids`` names each piece's document and ``starts`` its place among the
    document's ids, so every text can be put together again.  A null or empty
    text is the end id alone.  ``row_id`` depends on how the input is
    split into tasks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        pieces: list[np.ndarray] = []
        owners: list[tuple[int | None, int]] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, held
            rows = best_fit([len(p) for p in pieces], capacity)
            for first in range(0, len(rows), 1000):
                part = rows[first : first + 1000]
                ids = np.full((len(part), capacity), end, np.uint16)
                places = np.zeros((len(part), capacity), np.uint16)
                ends = []
                for at, row in enumerate(part):
                    stops = np.cumsum([len(pieces[p]) for p in row])
                    ids[at, : stops[-1]] = np.concatenate([pieces[p] for p in row])
                    places[at, : stops[-1]] = np.concatenate([np.arange(len(pieces[p])) for p in row])
                    ends.append(stops.tolist())
                yield pa.RecordBatch.from_pydict(
                    {
                        "row_id": pa.array(range(number, number + len(part)), pa.int64()),
                        "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                        "segment_ends": pa.array(ends, pa.list_(pa.int32())),
                        "position_ids": pa.array([x.tobytes() for x in places], pa.binary()),
                        "doc_ids": pa.array([[owners[p][0] for p in row] for row in part], pa.list_(pa.int64())),
                        "starts": pa.array([[owners[p][1] for p in row] for row in part], pa.list_(pa.int64())),
                    }
                )
                number += len(part)
            pieces.clear()
            owners.clear()
            held = 0

        for batch in batches:
            for part in slices(batch):
                for owner, ids in zip(part.column("doc_id").to_pylist(), document_ids(part.column("text").to_pylist(), vocabulary, end)):
                    for start in range(0, len(ids), capacity):
                        pieces.append(ids[start : start + capacity].astype(np.uint16))
                        owners.append((owner, start))
                    held += len(ids)
                    if held >= BLOCK_IDS:
                        yield from flush()
        if pieces:
            yield from flush()

    return documents.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def document_token_rows(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment ends and position resets."""
    return packed_rows(table(spark, folder, "documents"), vocabulary_path(tokenizer_folder))
