"""Landing jobs: the decoded table, the quarantine and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdcbundle.functions.render import render_message
from cdcbundle.operators.decode import ACCEPTED, TOMBSTONE
from cdcbundle.operators.positions import distinct_positions
from cdcbundle.plans.feed import change_records, classify, current, is_rejected, messages
from cdcbundle.sources.sinks import write_table, write_text_lines


def landing_columns(df: DataFrame, *extra) -> DataFrame:
    """Flatten accepted messages into the landing table's columns.

    Image columns come from the current image (after, else before); without an
    image, integers are 0 and the rest null.
    """
    cur = F.coalesce(F.col("message.after"), F.col("message.before"))

    def num(name):
        return F.coalesce(cur.getField(name), F.lit(0)).cast("int")

    return df.select(
        "partition",
        "offset",
        "arrival",
        "record_key",
        F.col("message.op").alias("op"),
        F.col("message.ts_ms").alias("ts_ms"),
        num("id").alias("field_row_id"),
        num("organization_id").alias("organization_id"),
        num("record_id").alias("record_id"),
        num("entity_field_id").alias("entity_field_id"),
        cur.getField("value").alias("value"),
        F.to_json(cur.getField("value_json")).alias("value_json"),
        num("updated_by").alias("updated_by"),
        cur.getField("created_at").alias("created_at"),
        cur.getField("updated_at").alias("updated_at"),
        cur.getField("deleted_at").alias("deleted_at"),
        F.col("message.before").isNotNull().alias("has_before"),
        F.col("message.source.ts_ms").alias("source_ts_ms"),
        F.col("message.source.txId").alias("tx_id"),
        F.col("message.source.lsn").alias("lsn"),
        *extra,
    )


def decoded_changes(records: DataFrame) -> DataFrame:
    """One typed row per accepted change message."""
    flat = landing_columns(classify(records).filter(F.col("outcome") == ACCEPTED), "topic")
    return distinct_positions(flat).drop("topic")


def rejects(records: DataFrame) -> DataFrame:
    """One row per refused record, with the first matching reason and its bytes."""
    return distinct_positions(classify(records).filter(is_rejected())).select(
        "partition", "offset", "arrival", F.col("outcome").alias("reason"), "value"
    )


def recovered_changes(records: DataFrame) -> DataFrame:
    """Records refused only for unexpected fields, decoded again ignoring them.

    A top level holding exactly ``schema`` and ``payload`` is unwrapped first.
    Records that still fail, for instance on a type, are left out.
    """
    refused = distinct_positions(classify(records).filter(F.col("outcome") == "unknown_field"))
    raw = refused.select("topic", "partition", "offset", F.col("arrival").alias("timestamp"), "timestamp_type", "key", "value")
    again = classify(raw, lenient=True).filter(F.col("outcome") == ACCEPTED)
    return landing_columns(again).select("partition", "offset", "record_key", "op", "ts_ms", "field_row_id", "value")


def land_recovered_changes(records: DataFrame, path: str) -> None:
    """Write the recovered changes as a new table, apart from the landing table of strictly decoded ones."""
    write_table(recovered_changes(records), path)


def message_log(records: DataFrame) -> DataFrame:
    """One readable line per accepted message."""
    line = F.concat(F.lit("Received message: "), render_message(F.col("message"))).alias("line")
    return messages(records, line).select("partition", "offset", "line")


def land_changes(records: DataFrame, path: str, log_path: str | None = None) -> dict[str, int]:
    """Write the landing table and the quarantine in one pass over the input.

    Rows are partitioned by ``outcome``: ``outcome=accepted`` is the landing
    table, the reject reasons form the quarantine (with the original bytes in
    ``value``), and tombstones are dropped.  Decoding never stops the job: a
    refused record is a row, not an error.  The message log is written only
    when ``log_path`` is given.

    Returns how many positions had ``records``, and how many of those were
    ``accepted`` and ``rejected``, counted while they are written.
    """
    table = landing_columns(
        classify(records),
        F.coalesce(current().getField("branch_id"), F.lit(0)).cast("int").alias("branch_id"),
        F.col("message.after").isNotNull().alias("has_after"),
        "topic",
        "outcome",
        F.when(F.col("outcome") != ACCEPTED, F.col("value")).alias("rejected_value"),
    )
    counted = Observation()
    rows = distinct_positions(table, F.col("outcome") == TOMBSTONE).observe(
        counted,
        F.count("*").alias("records"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("outcome") != ACCEPTED).alias("rejected"),
    )
    write_table(rows.filter("outcome IS NOT NULL").drop("topic"), path, partition_by=["outcome"])
    if log_path:
        write_text_lines(message_log(records), log_path)
    return counted.get


def decode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table of the feed in ``folder``."""
    return decoded_changes(change_records(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the feed in ``folder``."""
    return rejects(change_records(spark, folder))


def recover_unknown_field_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Changes recovered from records refused for unexpected fields."""
    return recovered_changes(change_records(spark, folder))


def log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message log of the feed in ``folder``."""
    return message_log(change_records(spark, folder))
