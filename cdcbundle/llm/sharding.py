"""Shards by rendezvous hashing: every record scores every shard and takes the best.

A shard's score for a record depends on the record's key, the shard's number
and its weight alone.  A new shard therefore only takes records for which its
own score is the highest; no record moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.tables import numbered, table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; shard ``i`` gets a share of keys proportional to ``weights[i]``.

    Equal keys share a shard, null keys too.  Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((F.lit(float(weight)) / -F.log(share)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return -best["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number within the shard, to ``records``.

    With ``grown``, the weights after a change, ``grown_shard`` tells where each
    record would lie then.  Repeated rows stay and get slots of their own;
    an empty table gives an empty result.
    """
    placed = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    if grown is not None:
        placed = placed.withColumn("grown_shard", rendezvous_shard(F.col(key), grown))
    return numbered(placed, "shard", name="slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard among ``shards`` equal ones, its slot there, and its shard if one more is added.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text has no bytes) and
    ``text_crc32`` its checksum, with which a reader of the shard can check it.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    documents = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = shard_records(documents, "doc_id", [1.0] * shards, [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
