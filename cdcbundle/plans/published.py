"""Jobs on the published bundles: a consumer that keeps documents, and the repair of bundles that lack messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.operators.bundle import WINDOW, bundle_messages, output_records
from cdcbundle.operators.decode import ACCEPTED, UNKNOWN_FIELD, image_key
from cdcbundle.operators.positions import POSITION, distinct_positions
from cdcbundle.plans.bundles import OUTPUT_TOPIC, accepted_rows, encoded_bundles
from cdcbundle.plans.feed import change_records, classify
from cdcbundle.session import checkpointed, run_folder
from cdcbundle.sources.sinks import publish_records, write_table

_IMAGE = "struct<id: bigint, organization_id: int, record_id: int, entity_field_id: int, value: string, deleted_at: string>"
# What a consumer needs of a bundle.
BUNDLE = f"struct<values: array<struct<before: {_IMAGE}, after: {_IMAGE}, source: struct<lsn: string>, op: string, ts_ms: bigint>>>"


def documents_of(published: DataFrame) -> DataFrame:
    """One document per live record from output records (``key``, ``value``), repeated and in any order.

    The last message of a field row, by log position and then capture time,
    decides whether the row lives and which record it belongs to.  A deletion may
    know nothing but the row id; it counts all the same.
    """
    messages = published.select(F.explode(F.from_json(F.col("value").cast("string"), BUNDLE)["values"]).alias("m")).select("m.*")
    lsn = F.when(F.col("source.lsn").rlike(r"^[+-]?[0-9]+$"), F.col("source.lsn").try_cast("bigint"))
    order = F.struct(lsn.isNull().alias("a"), lsn.alias("b"), F.col("ts_ms").isNull().alias("c"), F.col("ts_ms").alias("d"))
    state = F.struct(order.alias("order"), (F.coalesce("op", F.lit("")) == "d").alias("deleted"), F.col("after"))
    rows = messages.filter("op IS DISTINCT FROM 't'").groupBy(F.coalesce("after.id", "before.id").alias("id")).agg(F.max(state).alias("last"))
    live = rows.filter("id != 0 AND NOT last.deleted AND last.after IS NOT NULL AND last.after.deleted_at IS NULL")
    keyed = live.select(image_key(F.col("last.after")).alias("record_key"), "id", "last.after.entity_field_id", "last.after.value")
    fields = keyed.filter("record_key != '0_0'").groupBy("record_key", "entity_field_id").agg(F.max_by("value", "id").alias("value"))
    documents = fields.groupBy("record_key").agg(F.map_from_entries(F.collect_list(F.struct("entity_field_id", "value"))).alias("fields"))
    return documents.withColumn("field_count", F.size("fields"))


def consume_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bundles of the feed in ``folder``, then consume them into a table of documents."""
    run = run_folder(spark, "consume_bundles")
    publish_records(encoded_bundles(change_records(spark, folder)), f"{run}/published")
    write_table(documents_of(spark.read.parquet(f"{run}/published")), f"{run}/documents")
    return spark.read.parquet(f"{run}/documents")


def repaired_bundles(records: DataFrame) -> DataFrame:
    """Every bundle that lacks messages refused for unexpected fields only, built anew with them.

    Every record is decoded once, to learn its outcome, key and window.  Only the
    keys and windows of the recovered messages are bundled again, and only their
    messages are decoded in full.
    ``recovered`` counts those, and ``replaces`` tells whether the bundle was
    published before without them.
    """
    refused = F.when(F.col("outcome") == UNKNOWN_FIELD, F.col("value")).alias("value")
    known = checkpointed(classify(records).filter(F.col("outcome").isin(ACCEPTED, UNKNOWN_FIELD)).select(*POSITION, "arrival", "outcome", "record_key", refused))
    raw = distinct_positions(known.filter(F.col("outcome") == UNKNOWN_FIELD)).select(*POSITION, F.col("arrival").alias("timestamp"), "value")
    columns = [*POSITION, "arrival", "record_key", "message"]
    recovered = checkpointed(classify(raw, lenient=True).filter(F.col("outcome") == ACCEPTED).select(*columns))
    window = F.window("arrival", WINDOW)["start"].alias("window_start")
    touched = recovered.groupBy(F.col("record_key").alias("key"), window).agg(F.count("*").cast("int").alias("recovered"))
    bundle = ["record_key", "window_start"]
    repaired = touched.select(F.col("key").alias("record_key"), "window_start")
    places = known.filter(F.col("outcome") == ACCEPTED).select(*POSITION, "record_key", window).join(repaired, bundle, "left_semi")
    places = places.select(*(F.col(c).alias(f"_{c}") for c in POSITION))
    again = records.join(places, F.expr(" AND ".join(f"{c} <=> _{c}" for c in POSITION)), "left_semi")
    mates = accepted_rows(again).select(*columns, window).join(repaired, bundle, "left_semi").select(*columns)
    bundles = bundle_messages(mates.union(recovered)).join(touched, ["key", "window_start"])
    return bundles.select(
        "key", "window_start", "window_end", "message_count", "recovered", (F.col("message_count") > F.col("recovered")).alias("replaces"), "positions", "payload"
    )


def republish_repaired_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the bundles of the feed in ``folder`` and publish one output record for each."""
    run = run_folder(spark, "republish_repaired_bundles")
    write_table(repaired_bundles(change_records(spark, folder)), f"{run}/bundles")
    bundles = spark.read.parquet(f"{run}/bundles")
    publish_records(output_records(bundles, OUTPUT_TOPIC), f"{run}/published")
    return bundles
