"""The report of late messages, over a whole feed.

The event-time bundling job (:mod:`cdcbundle.streaming.windows`) drops a message
whose window had closed under the watermark when it came.  This job lists these
messages with the watermark that dropped them.

The watermark is a running maximum over a global order.  It is computed in
blocks (:func:`cdcbundle.operators.ordered.running_max_before`): block maxima
form a small table carried forward with one window, and each block finishes
its own rows, so no task holds a whole partition or the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.functions.time import held_millis
from cdcbundle.operators.ordered import running_max_before
from cdcbundle.operators.positions import POSITION
from cdcbundle.plans.feed import change_records, messages
from cdcbundle.session import checkpointed

WINDOW_MS = 2000
EVENT_DELAY_MS = 1000
# Arrival-time block, in milliseconds, for the event-time watermark.
ARRIVAL_BLOCK_MS = 10_000


def _window_start_ms(ms: Column, size_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(size_ms))


def event_time_watermarks(records: DataFrame, delay_ms: int = EVENT_DELAY_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Accepted messages with their event time, window end and watermark.

    Event time is the envelope's ``ts_ms``, or the arrival time without one
    that a timestamp can hold.
    Arrival order is (arrival, partition, offset); the watermark before a
    message is the largest event time of the messages before it, minus
    ``delay_ms``.  ``late`` is true when the message's window has ended by then.
    """
    rows = messages(records, "arrival", "record_key", F.col("message.ts_ms").alias("ts_ms")).withColumn(
        "event_ms", F.coalesce(held_millis(F.col("ts_ms")), F.unix_millis("arrival"))
    )
    block = F.floor(F.unix_millis("arrival") / ARRIVAL_BLOCK_MS)
    marked = running_max_before(checkpointed(rows), [], block, ["arrival", "partition", "offset"], "event_ms", "_max_before")
    end_ms = _window_start_ms(F.col("event_ms"), size_ms) + size_ms
    watermark_ms = F.col("_max_before") - delay_ms
    return marked.select(
        *POSITION,
        "arrival",
        "record_key",
        "event_ms",
        end_ms.alias("window_end_ms"),
        watermark_ms.alias("watermark_ms"),
        F.coalesce(end_ms <= watermark_ms, F.lit(False)).alias("late"),
    )


def late_messages_of(records: DataFrame) -> DataFrame:
    """Every accepted message the event-time job drops, with the watermark that dropped it."""
    return (
        event_time_watermarks(records)
        .filter("late")
        .select(
            "partition",
            "offset",
            "record_key",
            F.timestamp_millis("event_ms").alias("event_time"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            F.timestamp_millis("watermark_ms").alias("watermark"),
        )
    )


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return late_messages_of(change_records(spark, folder))
