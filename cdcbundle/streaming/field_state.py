"""The table of field-row states, kept current by a stream of changes.

The table is a folder of row versions that only grows.  It starts with the
exported rows, and every micro-batch appends the newest version of each row it
touches, deletes included.  Readers take the newest version per row, in the
order in which changes apply.  So a batch written twice after a failure, or a
change that comes after a newer one, leaves the table as it is, and no batch
rewrites rows it does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcbundle.plans.state import DELETE_OP, STATE_COLUMNS, before_all_changes, newest_changes, row_changes


def start_table(export: DataFrame, path: str) -> None:
    """Begin the table under ``path`` with the exported rows.  Doing so again changes nothing."""
    rows = export.select("id", before_all_changes().alias("order"), F.lit("r").alias("op"), F.struct(*STATE_COLUMNS).alias("after"))
    rows.write.mode("append").parquet(path)


def start_upserts(records: DataFrame, path: str, checkpoint: str, interval: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Merge the stream ``records`` into the table; a restart goes on from ``checkpoint``."""

    def merge(batch: DataFrame, _: int) -> None:
        newest_changes(row_changes(batch, repeats=True)).write.mode("append").parquet(path)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def current_rows(spark: SparkSession, *paths: str) -> DataFrame:
    """The rows that exist now, in their newest version, of a table in one or several folders."""
    return newest_changes(spark.read.parquet(*paths)).filter(F.col("op") != DELETE_OP).select("id", *[f"after.{c}" for c in STATE_COLUMNS if c != "id"])


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Copy the table to the new folder ``target`` with one version per row, for a stopped job to go on with."""
    newest_changes(spark.read.parquet(path)).write.parquet(target)
