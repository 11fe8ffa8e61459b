"""Bundling jobs: the backfill of the grouping job and views of its bundles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.functions.time import utc_hour
from cdcbundle.operators.bundle import WINDOW, bundle_messages, bundle_positions, output_records, window_aggregate
from cdcbundle.operators.decode import ACCEPTED, DEFAULT_KEY, current_image
from cdcbundle.operators.positions import POSITION, distinct_positions
from cdcbundle.plans.feed import change_records, classify, has_image, is_rejected, is_tombstone, messages
from cdcbundle.session import checkpointed
from cdcbundle.sources.sinks import publish_records, write_table

OUTPUT_TOPIC = "bundles"
CATCH_ALL_KEYS = (DEFAULT_KEY, "0_0")


def accepted_rows(records: DataFrame) -> DataFrame:
    """Accepted messages, copies of a position not yet collapsed."""
    return classify(records).filter(F.col("outcome") == ACCEPTED)


def backfill_bundles(records: DataFrame, size: str = WINDOW) -> DataFrame:
    """Bundle accepted messages per record key and arrival-time window."""
    return bundle_messages(accepted_rows(records), time="arrival", size=size)


def run_backfill(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    topic: str = OUTPUT_TOPIC,
    kafka: dict[str, str] | None = None,
) -> None:
    """The batch grouping job: quarantine rejects and publish one record per bundle.

    The decoded records are kept on executor disk between the two outputs so
    the payloads are parsed once.
    """
    decoded = classify(records).persist(StorageLevel.DISK_ONLY)
    try:
        write_table(
            decoded.filter(is_rejected())
            .dropDuplicates(["topic", "partition", "offset"])
            .select("partition", "offset", "arrival", F.col("outcome").alias("reason"), "value"),
            quarantine_path,
        )
        bundles = bundle_messages(decoded.filter(F.col("outcome") == ACCEPTED))
        publish_records(output_records(bundles, topic), output_path, kafka)
    finally:
        decoded.unpersist()


def encoded_bundles(records: DataFrame, topic: str = OUTPUT_TOPIC) -> DataFrame:
    """The output records of the backfill bundles."""
    return output_records(backfill_bundles(records), topic)


def bundle_sizes(records: DataFrame) -> DataFrame:
    """How many bundles, and how many distinct keys, have each size."""
    return (
        bundle_positions(accepted_rows(records))
        .groupBy("message_count")
        .agg(F.count("*").alias("bundles"), F.countDistinct("key").alias("keys"))
    )


def record_changes(records: DataFrame, size: str = WINDOW) -> DataFrame:
    """One record-level change per bundle, as consumers apply the bundles.

    ``ops``: distinct ops, ascending; ``changed``: entity_field_id to the newest
    after.value of that field in bundle order (null for a delete or a null
    value); ``deleted_fields``: fields whose newest message is a delete.
    """
    rows = accepted_rows(records).filter(~F.col("record_key").isin(*CATCH_ALL_KEYS))
    cur = current_image()
    items = rows.select(
        "record_key",
        F.window("arrival", size).alias("_w"),
        F.struct(
            cur.getField("entity_field_id").alias("field"),
            (-F.col("partition")).alias("np"),
            (-F.col("offset")).alias("no"),
            F.col("topic"),
            F.col("message.op").alias("op"),
            F.col("message.after.value").alias("value"),
            F.col("message.after").isNull().alias("deleted"),
        ).alias("_item"),
    )
    grouped = items.groupBy("record_key", "_w").agg(F.array_sort(F.collect_set("_item")).alias("_items"))
    newest = F.filter("_items", lambda x, i: (i == 0) | (x["field"] != F.col("_items")[i - 1]["field"]))
    return grouped.select(
        F.col("record_key").alias("key"),
        F.col("_w.start").alias("window_start"),
        F.array_sort(F.array_distinct(F.transform("_items", lambda x: x["op"]))).alias("ops"),
        newest.alias("_newest"),
    ).select(
        "key",
        "window_start",
        "ops",
        F.map_from_entries(
            F.transform("_newest", lambda x: F.struct(x["field"], F.when(~x["deleted"], x["value"])))
        ).alias("changed"),
        F.array_sort(F.transform(F.filter("_newest", lambda x: x["deleted"]), lambda x: x["field"])).alias(
            "deleted_fields"
        ),
    )


def transaction_splits(records: DataFrame, size: str = WINDOW) -> DataFrame:
    """Transactions whose changes to one record span several bundles."""
    rows = messages(records, "arrival", "record_key", F.when(has_image(), F.col("message.source.txId")).alias("tx_id"))
    return (
        rows.filter(F.col("tx_id").isNotNull())
        .groupBy("tx_id", "record_key")
        .agg(
            F.countDistinct(F.window("arrival", size).getField("start")).cast("int").alias("windows"),
            F.count("*").alias("messages"),
        )
        .filter(F.col("windows") >= 2)
    )


def changes_per_field_minute(records: DataFrame) -> DataFrame:
    """Messages and distinct records per field definition and arrival minute."""
    field = F.when(has_image(), F.coalesce(current_image().getField("entity_field_id"), F.lit(0)))
    rows = messages(records, "arrival", "record_key", field.alias("field"))
    out = window_aggregate(
        rows.filter(F.col("field").isNotNull()),
        F.col("field"),
        F.col("arrival"),
        "60 seconds",
        F.count("*").alias("messages"),
        F.countDistinct("record_key").alias("records"),
    )
    return out.withColumnRenamed("key", "entity_field_id")


def hourly_accounting(records: DataFrame, bundles: DataFrame | None = None) -> DataFrame:
    """Hourly reconciliation: records = tombstones + rejected + accepted, and
    bundled = accepted.  A broken law fails the job.

    ``bundles`` are the bundles to account for, with ``window_start`` and
    ``positions``; without them, those that the backfill makes of ``records``."""
    # Decoded once: both sides are counted from these narrow rows.
    decoded = checkpointed(classify(records).select(*POSITION, "arrival", "outcome", "record_key"))
    counts = distinct_positions(decoded).groupBy(utc_hour(F.col("arrival")).alias("hour")).agg(
        F.count("*").alias("records"),
        F.count(F.when(is_tombstone(), 1)).alias("tombstones"),
        F.count(F.when(is_rejected(), 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("accepted"),
    )
    made = bundle_positions(decoded.filter(F.col("outcome") == ACCEPTED)) if bundles is None else bundles
    bundled = made.groupBy(utc_hour(F.col("window_start")).alias("hour")).agg(F.sum(F.size("positions")).alias("bundled"))
    joined = counts.join(bundled, "hour", "full_outer").select(
        "hour",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "tombstones", "rejected", "accepted", "bundled")],
    )
    law = (F.col("records") == F.col("tombstones") + F.col("rejected") + F.col("accepted")) & (
        F.col("bundled") == F.col("accepted")
    )
    broken = F.raise_error(F.concat(F.lit("ingest accounting does not balance in hour "), F.col("hour").cast("string")))
    return joined.select(
        "hour",
        F.when(law, F.col("records")).otherwise(broken).cast("bigint").alias("records"),
        "tombstones",
        "rejected",
        "accepted",
        "bundled",
    )


def group_changes_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_bundles(change_records(spark, folder))


def encode_bundles(spark: SparkSession, folder: str, topic: str = OUTPUT_TOPIC) -> DataFrame:
    return encoded_bundles(change_records(spark, folder), topic)


def bundle_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return bundle_sizes(change_records(spark, folder))


def bundle_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    return record_changes(change_records(spark, folder))


def split_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_splits(change_records(spark, folder))


def custom_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return changes_per_field_minute(change_records(spark, folder))


def ingest_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_accounting(change_records(spark, folder))

