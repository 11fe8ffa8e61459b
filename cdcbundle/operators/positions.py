"""Topic positions: one row per (topic, partition, offset)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]
# Offsets of one partition that share a state and a task.
OFFSETS_PER_STATE = 100_000


def distinct_positions(df: DataFrame, blank: Column | None = None) -> DataFrame:
    """Keep one row per topic position.

    A dump may store a record more than once; such rows are copies, so any one
    of them stands for the position.  Callers select the columns they need
    first, so only those travel through the shuffle.

    Rows that are ``blank`` stand for a position only if it has no others, and
    then leave nothing but the position.
    """
    if blank is None:
        return df.dropDuplicates(POSITION)
    row = F.struct(*[c for c in df.columns if c not in POSITION])
    return df.groupBy(*POSITION).agg(F.first(F.when(~blank, row), ignorenulls=True).alias("_row")).select(*POSITION, "_row.*")


def with_offsets(intervals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``intervals`` (first, last) of offsets with ``offsets`` added; those without a gap between become one."""
    every = np.concatenate([intervals, np.stack([offsets, offsets], axis=1)])
    every = every[np.argsort(every[:, 0], kind="stable")]
    ends = np.maximum.accumulate(every[:, 1])
    begins = np.ones(len(every), bool)
    begins[1:] = every[1:, 0] > ends[:-1] + 1
    return np.stack([every[begins, 0], ends[np.append(begins[1:], True)]], axis=1)


def within(intervals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of ``offsets`` lie in one of the ordered ``intervals``."""
    if not len(intervals):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(intervals[:, 0], offsets, side="right") - 1
    return (at >= 0) & (offsets <= intervals[np.maximum(at, 0), 1])


def first_deliveries(records: DataFrame) -> DataFrame:
    """The streaming ``records`` without those whose position came before, in this micro-batch or any earlier one.

    Spark's state store keeps the offsets seen as intervals, so a stretch
    without gaps takes a few bytes however long it is, and a restart goes on
    from the checkpoint.  No record is too late.
    """

    columns = records.columns

    def fresh(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), np.int64)
        for batch in batches:
            rows = batch.drop_duplicates("offset")
            rows = rows[~within(seen, rows["offset"].to_numpy())]
            seen = with_offsets(seen, rows["offset"].to_numpy())
            yield rows[columns]
        state.update((seen.tobytes(),))

    blocks = records.withColumn("_block", F.floor(F.col("offset") / OFFSETS_PER_STATE))
    return blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(fresh, records.schema, "intervals binary", "append", "NoTimeout")
