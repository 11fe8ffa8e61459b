"""Parquet readers with explicit schemas.

Every reader states its schema, so a scan never infers types, and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.operators.positions import first_deliveries
from cdcbundle.schemas import (
    CONSUMER_OFFSETS_SCHEMA,
    DUMP_SCHEMA,
    ENTITY_FIELDS_SCHEMA,
    FIELD_VALUES_SCHEMA,
    ORGANIZATIONS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_change_dump(spark: SparkSession, path: str) -> DataFrame:
    """A dump of the change topic: one row per stored record, copies included."""
    return spark.read.schema(DUMP_SCHEMA).parquet(path)


def stream_change_dump(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dump read as a file stream; each new file in ``path`` is new input.

    ``path`` may name a folder or a single file; a single file is read through a
    one-file glob, which the file stream source requires.
    """
    reader = spark.readStream.schema(DUMP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(spark, path))


Start = str | datetime | dict[int, int]


def topic_options(servers: str, topic: str, group: str, start: Start = "latest", per_trigger: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for ``topic``.

    ``start`` is ``latest``, ``earliest``, a time or the first offset per
    partition; it counts only without a checkpoint.  From a time on, a partition
    begins with its first record appended then or later, and one without any with
    what comes next.  ``per_trigger`` bounds the records of a micro-batch.
    Offsets that the broker no longer has fail the job.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "kafka.group.id": group, "failOnDataLoss": "true"}
    if isinstance(start, datetime):
        millis = -(-int(start.timestamp() * 1_000_000) // 1000)
        options |= {"startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}
    elif isinstance(start, dict):
        options["startingOffsets"] = json.dumps({topic: {str(partition): offset for partition, offset in start.items()}})
    else:
        options["startingOffsets"] = start
    return options | ({"maxOffsetsPerTrigger": str(per_trigger)} if per_trigger else {})


def stream_change_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The live change topic as a stream with the columns of a dump; needs Spark's Kafka connector."""
    records = spark.readStream.format("kafka").options(**options).load().withColumnRenamed("timestampType", "timestamp_type")
    return records.select(*DUMP_SCHEMA.names)


def start_offsets(dump: DataFrame, topic: str, start: Start) -> dict[int, int]:
    """The offset from which each partition of ``topic`` in a ``dump`` is read, as a broker would answer for ``start``.

    One entry per partition.  Keep the answer for restarts: ``latest`` means the
    end of the topic when the subscription began.
    """
    if isinstance(start, dict):
        return start
    rows, after = dump.filter(F.col("topic") == topic), F.max("offset") + 1
    first = {"latest": after, "earliest": F.min("offset")}.get(start) if isinstance(start, str) else None
    if first is None:
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))), after)
    return {row["partition"]: row["first"] for row in rows.groupBy("partition").agg(first.alias("first")).collect()}


def read_changes(spark: SparkSession, servers: str, topic: str, group: str, start: Start = "latest", dump: str | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream from ``start`` on; every position comes once.

    With ``dump``, the files in that folder stand in for the live topic and
    are read by the same arguments.
    """
    if not dump:
        return first_deliveries(stream_change_topic(spark, topic_options(servers, topic, group, start)))
    offsets = start_offsets(read_change_dump(spark, dump), topic, start)
    starts = spark.createDataFrame([*offsets.items()], "partition int, _first long")
    records = stream_change_dump(spark, dump).filter(F.col("topic") == topic).join(F.broadcast(starts), "partition", "left")  # one row per partition
    return first_deliveries(records.filter("_first IS NULL OR offset >= _first").select(*DUMP_SCHEMA.names))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever storage."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _stream_glob(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_field_values(spark: SparkSession, path: str) -> DataFrame:
    """Export of the source table at the start of the feed."""
    return spark.read.schema(FIELD_VALUES_SCHEMA).parquet(path)


def read_entity_fields(spark: SparkSession, path: str) -> DataFrame:
    """Field catalog: one row per field definition."""
    return spark.read.schema(ENTITY_FIELDS_SCHEMA).parquet(path)


def read_organizations(spark: SparkSession, path: str) -> DataFrame:
    """Tenants with their IANA time zones."""
    return spark.read.schema(ORGANIZATIONS_SCHEMA).parquet(path)


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Offset commits of the consumer groups of the topic."""
    return spark.read.schema(CONSUMER_OFFSETS_SCHEMA).parquet(path)
