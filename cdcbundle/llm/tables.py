"""Reading tables of a folder, and cutting lineage in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcbundle.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name``, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read it from there, so a lost executor costs no recomputation
    and two readers see the same rows.  Spark deletes the files when the result
    is no longer used, if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set.
    """
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def numbered(df: DataFrame, *groups: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group may hold most of the table, so no task ever holds a whole group:
    rows are numbered inside the part of a group that one input partition
    holds, and the counts of the parts before it, a small table, are added.
    The input is written to the checkpoint folder first, so the numbers do not
    change when a task runs again.
    """
    rows = settled(df.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    part = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*part).agg(F.count("*").alias("_n"))
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = rows.withColumn("_row", F.row_number().over(Window.partitionBy(*part).orderBy("_at")) - 1)
    return inside.join(offsets, part).withColumn(name, F.col("_before") + F.col("_row")).drop("_at", "_part", "_before", "_row")


def sieved(df: DataFrame, column: str, wanted: DataFrame, words: int = 1 << 17) -> DataFrame:
    """Rows of ``df`` whose hash ``column`` may occur in the same column of ``wanted``, before a join on it.

    The wanted hashes are marked in a bitmap of at most ``words`` integers,
    whatever their number, which every task gets.  No wanted row is lost; the more
    hashes are wanted, the more others pass, which the join then removes.
    Spark tests the bits itself: a Python function here would hold a second
    Python process beside that of the step that reads the rows.
    """
    spread = F.pmod(column, F.lit(words * 64))
    word, bit = F.shiftright(spread, 6), F.pmod(spread, F.lit(64)).cast("int")
    marked = wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marked = marked.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return df.join(F.broadcast(marked), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")
