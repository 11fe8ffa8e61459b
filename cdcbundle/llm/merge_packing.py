"""Packing whole documents into few sequences by best fit, block by block, with a tree of merges.

Pieces are dealt into blocks of bounded size, and each block is packed by itself:
the largest piece first, always into the sequence that it leaves least room in.
Nearly full sequences are finished.  The others become items themselves, and the
leftovers of neighbouring blocks meet in a common parent block, where best fit
joins whatever still goes together.  Rounds follow until one block holds all
leftovers, or until merging no longer makes them fewer.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import slices
from cdcbundle.llm.tables import settled, table
from cdcbundle.llm.tokens import WORD_VOCABULARY, vocabulary_path, word_ids

SEQUENCE = 4096
NEARLY_FULL = 4080
BLOCK = 50_000
END_ID = 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item the number of the item that opened its bin, and its place there.

    ``lengths`` are taken in the order given and must not exceed ``capacity``.
    Bit r of ``rooms`` says whether a bin has room for exactly r more.
    """
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            leader = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, leader = capacity, item
        bins[item], places[item] = leader, capacity - room
        waiting[room - length].append(leader)
        rooms |= 1 << room - length
    return bins, places


def fitted(items: DataFrame, capacity: int) -> DataFrame:
    """Pack the ``items`` (item, length, block) of each block; add the ``bin``, named by its first item, ``place`` and ``fill``."""

    def fit(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        leaders, places = best_fit(block["length"].to_numpy(), capacity)
        fill = np.bincount(leaders, block["length"], len(block)).astype(np.int64)
        return block.assign(bin=block["item"].to_numpy()[leaders], place=places, fill=fill[leaders])

    return items.groupBy("block").applyInPandas(fit, "item long, length long, block long, bin long, place long, fill long")


def merge_packed(pieces: DataFrame, capacity: int = SEQUENCE, nearly_full: int = NEARLY_FULL, block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` from 1 to ``capacity``.

    Every piece stays whole and keeps its row, repeated ones too.  A task holds
    about ``block`` lengths at a time, whatever the number of pieces.  Ties
    between equal lengths go to the piece that was written first.
    """
    rows = settled(pieces.withColumn("_item", F.monotonically_increasing_id()))
    blocks = max(1, math.ceil(rows.count() / block))
    items = rows.select(F.col("_item").alias("item"), F.col("length").cast("long"), F.pmod(F.xxhash64("_item"), F.lit(blocks)).alias("block"))
    rounds = []
    while True:
        rounds.append(settled(fitted(items, capacity)))
        left = rounds[-1].filter((F.col("item") == F.col("bin")) & (F.col("fill") < nearly_full))
        parents = math.ceil(left.count() / block)
        if blocks == 1 or parents in (0, blocks):
            break
        parent = F.floor(F.col("block") * parents / blocks)  # neighbouring blocks share one
        items, blocks = left.select("item", F.col("fill").alias("length"), parent.alias("block")), parents
    placed = rounds.pop().select("item", "bin", "place")
    while rounds:
        outer = placed.select(F.col("item").alias("bin"), F.col("bin").alias("_outer"), F.col("place").alias("_shift"))
        moved = rounds.pop().select("item", "bin", "place").join(outer, "bin", "left")
        placed = moved.select("item", F.coalesce("_outer", "bin").alias("bin"), (F.col("place") + F.coalesce("_shift", F.lit(0))).alias("place"))
    placed = placed.select(F.col("item").alias("_item"), F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
    return rows.join(placed, "_item").select(*(c for c in pieces.columns), "sequence_id", "offset")


def whole_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE, end: int = END_ID) -> DataFrame:
    """Each document's ids, with ``end`` after them, as one piece; longer ones are cut after every ``capacity`` ids.

    Returns ``doc_id``, ``piece`` from 0, ``start``, ``length`` and the checksum
    ``ids_crc32``.  Null and empty texts have the ``end`` id alone.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = word_ids(vocabulary), np.array([end], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                rows, pieces = [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = (encode(text) if text else b"") + last
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append(row)
                        pieces.append((piece, start // 4, len(own) // 4, zlib.crc32(own)))
                piece, *others = zip(*pieces)
                columns = [pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in others)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def merge_packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 token ids."""
    return merge_packed(whole_pieces(table(spark, folder, "documents"), vocabulary_path(tokenizer_folder, WORD_VOCABULARY)))
