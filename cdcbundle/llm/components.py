"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcbundle.llm.tables import settled

TASK_LINKS = 100_000


def _linked_to_least(links: DataFrame, smaller_only: bool, tasks: int) -> DataFrame:
    """Link every node's neighbours to the least node among them and itself.

    ``smaller_only`` moves only the smaller neighbours and the node itself;
    otherwise only the larger ones move.  The least nodes are joined back to the
    links, so a node with very many neighbours is never one row.  The result has
    at most ``tasks`` partitions.
    """
    both = (links if smaller_only else links.union(links.select("b", "a"))).coalesce(tasks)
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if smaller_only:
        moved = joined.filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    else:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for every node in ``links`` (a, b).

    Each round ties neighbours to the least node around them; the number of
    rounds grows with the logarithm of the longest chain.  Links with a null end
    or between a node and itself connect nothing.

    The number of links never grows from round to round.  One task is used for
    about every ``task_links`` of them, however many partitions the session
    shuffles into: else each round over a few links leaves thousands of tiny
    files.
    """
    proper = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = settled(proper), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = state[0] // task_links + 1
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct().coalesce(tasks))
        before = state
        now = settled(_linked_to_least(_linked_to_least(now, False, tasks), True, tasks))


def parted(rows: DataFrame, column: str, groups: DataFrame, name: str) -> DataFrame:
    """``rows`` with the component of the node in ``column`` as ``name``; a node without links is its own."""
    return rows.join(groups.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left").withColumn(name, F.coalesce(name, column))
