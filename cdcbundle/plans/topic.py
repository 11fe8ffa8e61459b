"""Jobs over the topic itself: dump validation and consumer-group offsets.

These read the raw records and the offset commits; none decodes payloads.
Per-partition sequences are handled in offset blocks (see
:mod:`cdcbundle.operators.ordered`), so a large topic partition does not
become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcbundle.functions.time import MICROS_PER_HOUR
from cdcbundle.operators.ordered import previous_row, running_max_before
from cdcbundle.operators.positions import POSITION, distinct_positions
from cdcbundle.plans.feed import change_records, consumer_offsets
from cdcbundle.schemas import DUMP_SCHEMA

# Offsets per block when walking a partition in offset order.
OFFSET_BLOCK = 1 << 20
DEFAULT_GROUP = "bundler-prod"
_COMMIT = ["group_id", "topic", "partition"]


def _offset_block():
    return F.floor(F.col("offset") / OFFSET_BLOCK)


def dump_duplicate_rows_of(records: DataFrame) -> DataFrame:
    """Positions stored in more than one row, and whether all copies are equal.

    Copies are compared by a 64-bit hash of all their columns, so payloads stay
    out of the shuffle.  Hashing skips nulls, so which columns are null is hashed too.
    """
    columns = [F.col(f.name) for f in DUMP_SCHEMA.fields]
    version = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return (
        records.groupBy(*POSITION)
        .agg(F.count("*").alias("rows"), F.min(version).alias("_least"), F.max(version).alias("_greatest"))
        .filter(F.col("rows") >= 2)
        .select(*POSITION, "rows", (F.col("_least") == F.col("_greatest")).alias("identical"))
    )


def duplicate_deliveries_of(records: DataFrame) -> DataFrame:
    """Payloads delivered at two or more positions, grouped by their exact bytes."""
    hashed = records.filter(F.col("value").isNotNull()).select(*POSITION, "timestamp", F.sha2("value", 256).alias("payload_sha256"))
    return (
        distinct_positions(hashed)
        .groupBy("payload_sha256")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("partition", "offset")).alias("_first"),
            (F.unix_millis(F.max("timestamp")) - F.unix_millis(F.min("timestamp"))).alias("span_ms"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "payload_sha256",
            "copies",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "span_ms",
        )
    )


def _positions_with_previous(records: DataFrame) -> DataFrame:
    rows = distinct_positions(records.select(*POSITION, "timestamp", F.col("value").isNull().alias("tombstone")))
    return previous_row(rows, ["topic", "partition"], _offset_block(), "offset", ["offset", "timestamp"])


def partition_offset_summary_of(records: DataFrame) -> DataFrame:
    """Per topic partition: offsets, records, missing offsets, time range, disorder and tombstones."""
    rows = _positions_with_previous(records)
    return (
        rows.groupBy("topic", "partition")
        .agg(
            F.count("*").alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.when(F.col("timestamp") < F.col("prev_timestamp"), 1)).alias("out_of_order"),
            F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            "first_ts",
            "last_ts",
            "out_of_order",
            "tombstones",
        )
    )


def offset_gaps_of(records: DataFrame) -> DataFrame:
    """Every run of missing offsets inside each partition."""
    rows = _positions_with_previous(records)
    return rows.filter(F.col("offset") - F.col("prev_offset") > 1).select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("size"),
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """The latest commit per group, topic and partition (greatest committed_at,
    then greatest committed_offset)."""
    return offsets.groupBy(*_COMMIT).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_latest")
    ).select(*_COMMIT, F.col("_latest.committed_offset").alias("committed_offset"), F.col("_latest.committed_at").alias("committed_at"))


def consumer_lag_of(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition: the latest committed offset against the end of the topic."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return latest_commits(offsets).join(ends, ["topic", "partition"], "left").select(
        *_COMMIT,
        "committed_offset",
        "committed_at",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def _ordered_commits(offsets: DataFrame) -> DataFrame:
    commits = offsets.select(*_COMMIT, "committed_at", "committed_offset", "metadata", "leader_epoch").distinct()
    w = Window.partitionBy(*_COMMIT).orderBy("committed_at", "committed_offset")
    return commits.select(*_COMMIT, "committed_at", "committed_offset", F.lag("committed_offset").over(w).alias("previous_offset"))


def offset_rewinds_of(offsets: DataFrame) -> DataFrame:
    """Commits whose offset is below the group's previous commit on the partition."""
    return (
        _ordered_commits(offsets)
        .filter(F.col("committed_offset") < F.col("previous_offset"))
        .select(
            *_COMMIT,
            "committed_at",
            "previous_offset",
            "committed_offset",
            (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"),
        )
    )


def _records_between_commits(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """How many records lie between two neighbouring committed offsets of their partition, per hour.

    Columns: ``topic``, ``partition``, ``from_offset`` (the greatest committed offset
    at or below the records), ``by_hour`` (the first whole hour, counted from the
    epoch, at which they are in the topic), ``records`` and ``first_ts``.  Whether a
    record is at or above some committed offset depends on ``from_offset`` alone, so
    joins with commits need this small table only, not the topic.
    """
    marks = offsets.filter(F.col("committed_offset").isNotNull()).select(
        "topic",
        "partition",
        F.col("committed_offset").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("committed_offset").alias("_mark"),
    )
    rows = distinct_positions(records.select(*POSITION, "timestamp")).withColumn("_mark", F.lit(None).cast("bigint"))
    both = marks.distinct().unionByName(rows).withColumn("_is_record", F.col("_mark").isNull())
    placed = running_max_before(both, ["topic", "partition"], _offset_block(), ["offset", "_is_record"], "_mark", "from_offset")
    return (
        placed.filter(F.col("_is_record") & F.col("from_offset").isNotNull())
        .groupBy("topic", "partition", "from_offset", F.ceil(F.unix_micros("timestamp") / MICROS_PER_HOUR).cast("bigint").alias("by_hour"))
        .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_ts"))
    )


def stalled_consumers_of(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Runs of two or more commits of one offset while newer records were waiting.

    Runs come from the (small) commit log; whether a record was waiting is read
    from the least timestamps of the records between committed offsets.
    """
    commits = _ordered_commits(offsets)
    w = Window.partitionBy(*_COMMIT).orderBy("committed_at", "committed_offset")
    starts = commits.withColumn(
        "_run", F.sum(F.when(F.col("previous_offset").eqNullSafe(F.col("committed_offset")), 0).otherwise(1)).over(w)
    )
    runs = (
        starts.groupBy(*_COMMIT, "_run")
        .agg(
            F.first("committed_offset").alias("committed_offset"),
            F.min("committed_at").alias("stalled_from"),
            F.max("committed_at").alias("stalled_to"),
            F.count("*").cast("int").alias("commits"),
        )
        .filter(F.col("commits") >= 2)
    )
    waiting = _records_between_commits(offsets, records)
    cond = [
        runs["topic"] == waiting["topic"],
        runs["partition"] == waiting["partition"],
        waiting["from_offset"] >= runs["committed_offset"],
        waiting["first_ts"] <= runs["stalled_from"],
    ]
    return runs.join(waiting, cond, "left_semi").select(
        *_COMMIT, "committed_offset", "stalled_from", "stalled_to", "commits"
    )


def consumer_lag_hourly_of(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Each group's backlog at every whole UTC hour of the commit log.

    A record is in a group's backlog at an hour when it is in the topic by then
    and at or above the offset committed by then.  Committed offsets cut a topic
    partition into numbered stretches.  As a group's commits move, stretches leave
    its backlog, or come back after a rewind.  So each stretch waits for a few
    spans of hours, its records count from the later of arrival and the span's
    start, and running sums of these changes give every hour's backlog.  The work
    grows with the commits and the result, not with hours times stretches.
    """
    stretches = (
        offsets.filter(F.col("committed_offset").isNotNull())
        .select("topic", "partition", F.col("committed_offset").alias("from_offset"))
        .distinct()
        .withColumn("stretch", F.row_number().over(Window.partitionBy("topic", "partition").orderBy("from_offset")))
        .withColumn("_stretches", F.count("*").over(Window.partitionBy("topic", "partition")))
    )
    by_hour = Window.partitionBy(*_COMMIT).orderBy("hour")
    hours = (
        _committed_by_hour(offsets)
        .join(stretches, ["topic", "partition", "from_offset"])
        .withColumn("_before", F.lag("stretch").over(by_hour))
        .withColumn("_before", F.coalesce("_before", F.col("_stretches") + 1))
    )
    moved = hours.filter(F.col("_before") != F.col("stretch")).select(
        *_COMMIT,
        "hour",
        (F.col("stretch") < F.col("_before")).alias("_waits"),
        F.explode(F.sequence(F.least("stretch", "_before"), F.greatest("stretch", "_before") - 1)).alias("stretch"),
    )

    def change(hour: str, records: Column) -> Column:
        return F.struct(F.col(hour).alias("hour"), records.alias("change"))

    until = F.lead("hour").over(Window.partitionBy(*_COMMIT, "stretch").orderBy("hour"))
    spans = moved.withColumn("_until", until).filter("_waits").drop("_waits")
    arrived = _records_between_commits(offsets, records).join(stretches, ["topic", "partition", "from_offset"])
    changes = (
        spans.join(arrived.select("topic", "partition", "stretch", "by_hour", "records"), ["topic", "partition", "stretch"])
        .withColumn("_since", F.greatest("hour", "by_hour"))
        .filter(F.col("_until").isNull() | (F.col("_since") < F.col("_until")))
        .select(*_COMMIT, F.inline(F.array(change("_since", F.col("records")), change("_until", -F.col("records")))))
        .groupBy(*_COMMIT, "hour")
        .agg(F.sum("change").alias("change"))
    )
    backlog = hours.join(changes, [*_COMMIT, "hour"], "left").withColumn("backlog", F.coalesce(F.sum("change").over(by_hour), F.lit(0)))
    return backlog.groupBy("group_id", F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour")).agg(
        F.count("*").cast("int").alias("partitions"), F.sum("backlog").alias("backlog")
    )


def _committed_by_hour(offsets: DataFrame) -> DataFrame:
    """The offset (``from_offset``) each group had committed by every whole hour of the log, counted from the epoch."""
    lo, hi = offsets.select(
        F.ceil(F.min(F.unix_micros("committed_at")) / MICROS_PER_HOUR).cast("bigint"),
        F.floor(F.max(F.unix_micros("committed_at")) / MICROS_PER_HOUR).cast("bigint"),
    ).first()
    commits = offsets.select(*_COMMIT, F.unix_micros("committed_at").alias("at"), "committed_offset", F.lit(None).cast("bigint").alias("hour"))
    whole = F.sequence(F.lit(lo), F.lit(hi)) if lo is not None and lo <= hi else F.array().cast("array<bigint>")
    due = commits.select(*_COMMIT).distinct().select(*_COMMIT, F.explode(whole).alias("hour")).select(
        *_COMMIT, (F.col("hour") * MICROS_PER_HOUR).alias("at"), F.lit(None).cast("bigint").alias("committed_offset"), "hour"
    )
    # Commits sort before an hour of the same instant, and among equal times the greatest offset last.
    so_far = Window.partitionBy(*_COMMIT).orderBy("at", F.col("hour").isNotNull(), "committed_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (
        commits.unionByName(due)
        .withColumn("from_offset", F.last("committed_offset", ignorenulls=True).over(so_far))
        .filter(F.col("hour").isNotNull() & F.col("from_offset").isNotNull())
        .select(*_COMMIT, "hour", "from_offset")
    )


def read_from_committed_offsets_of(records: DataFrame, offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """The records at or after the group's latest committed offset of each partition.

    Partitions without a commit by the group are read from their first offset.
    The starts are broadcast whatever the commit log's size: they are one short
    row per topic partition.
    """
    starts = latest_commits(offsets.filter(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("_start")
    )
    wanted = (
        records.join(F.broadcast(starts), ["topic", "partition"], "left")
        .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        .select(*POSITION, "timestamp", "key", "value")
    )
    return distinct_positions(wanted)


def dump_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dump_duplicate_rows_of(change_records(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_deliveries_of(change_records(spark, folder))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return partition_offset_summary_of(change_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return offset_gaps_of(change_records(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return consumer_lag_of(consumer_offsets(spark, folder), change_records(spark, folder))


def consumer_lag_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return consumer_lag_hourly_of(consumer_offsets(spark, folder), change_records(spark, folder))


def offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    return offset_rewinds_of(consumer_offsets(spark, folder))


def stalled_consumers(spark: SparkSession, folder: str) -> DataFrame:
    return stalled_consumers_of(consumer_offsets(spark, folder), change_records(spark, folder))


def read_from_committed_offsets(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    return read_from_committed_offsets_of(change_records(spark, folder), consumer_offsets(spark, folder), group)
