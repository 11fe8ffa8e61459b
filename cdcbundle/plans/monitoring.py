"""Monitoring and reporting jobs over the decoded feed.

Each job has a DataFrame form (``*_of``) taking the change dump and any side
tables, and a form taking the session and the folder of tables.  All of them
de-duplicate topic positions on narrow projections, aggregate with partial
(map-side) aggregation, and join only small side tables, which adaptive
execution broadcasts when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcbundle.functions.time import local_day, millis_time, utc_day, utc_hour
from cdcbundle.functions.values import kind_name, kind_of
from cdcbundle.operators.decode import ACCEPTED, DEFAULT_KEY, image_key
from cdcbundle.plans.feed import (
    CATCH_ALL_KEYS,
    change_records,
    classified_positions,
    classify,
    commit_ms,
    current,
    current_org,
    entity_fields,
    has_image,
    messages,
    organizations,
)
from cdcbundle.schemas import IMAGE_DATE_FIELDS
from cdcbundle.operators.positions import distinct_positions, POSITION

# Audit dates outside [1990-01-01, 2100-01-01) UTC, in epoch milliseconds, are implausible.
PLAUSIBLE_FROM_MS = 631152000000
PLAUSIBLE_UNTIL_MS = 4102444800000

# Accuracy of the approximate percentiles: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10000
# log2 of the buckets of the distinct-count sketches: relative error about 0.8%.
HLL_LG_K = 14
# Slots of the frequent-items sketch per day; its count error is about 3.5 / slots of the day.
HEAVY_HITTER_SLOTS = 8192


def rejects_by_reason_hourly_of(records: DataFrame) -> DataFrame:
    """Per UTC arrival hour and non-accepted outcome: records and their share of the hour."""
    per_outcome = (
        classified_positions(records)
        .groupBy(utc_hour(F.col("arrival")).alias("hour"), F.col("outcome").alias("reason"))
        .agg(F.count("*").alias("records"))
    )
    hour_total = F.sum("records").over(Window.partitionBy("hour"))
    return (
        per_outcome.withColumn("share", F.col("records") / hour_total)
        .filter(F.col("reason") != ACCEPTED)
        .select("hour", "reason", "records", "share")
    )


def hot_keys_top_of(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most accepted messages (ties: key ascending).

    The count of all messages is one more row of the same aggregation, sorted
    before the keys, so the feed is decoded once.
    """
    counted = messages(records, "record_key", "arrival").rollup("record_key").agg(
        F.grouping("record_key").alias("_is_total"),
        F.count("*").alias("messages"),
        F.min("arrival").alias("first_seen"),
        F.max("arrival").alias("last_seen"),
    )
    order = [F.desc("_is_total"), F.desc("messages"), F.asc("record_key")]
    ranked = counted.orderBy(*order).limit(n + 1).select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"),
        "record_key",
        "messages",
        (F.col("messages") / F.first("messages").over(Window.orderBy(*order))).alias("share"),
        "first_seen",
        "last_seen",
    )
    return ranked.filter("rank > 0")


def hot_keys_approx_of(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per UTC arrival day, the keys holding at least ``min_share`` of its messages.

    One frequent-items sketch per day keeps memory bounded whatever the number
    of keys.  With ``HEAVY_HITTER_SLOTS`` slots the sketch's error is below
    0.1% of the day's messages, so keeping estimates of at least three
    quarters of the share returns every key at the share and none below half
    of it.  The day's exact total comes from the same pass.
    """
    rows = messages(records, "record_key", utc_day(F.col("arrival")).alias("day"))
    per_day = rows.groupBy("day").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(record_key, {HEAVY_HITTER_SLOTS})").alias("sketch"),
    )
    candidates = int(2 / min_share)
    items = per_day.select(
        "day", "n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {candidates})")).alias("item")
    ).select("day", "n", F.col("item.item").alias("record_key"), F.col("item.count").alias("estimated_messages"))
    return items.filter(F.col("estimated_messages") >= F.col("n") * (0.75 * min_share)).select(
        "day", "record_key", F.least("estimated_messages", "n").cast("bigint").alias("estimated_messages")
    )


def _lagged(records: DataFrame) -> DataFrame:
    rows = messages(records, "arrival", F.col("message.ts_ms").alias("ts_ms"), commit_ms().alias("commit_ms"), current_org().alias("org"))
    return rows.filter(F.col("ts_ms").isNotNull() & F.col("commit_ms").isNotNull()).select(
        "arrival",
        "commit_ms",
        "org",
        (F.col("ts_ms") - F.col("commit_ms")).alias("capture_lag_ms"),
        (F.unix_millis("arrival") - F.col("ts_ms")).alias("delivery_lag_ms"),
    )


def capture_lag_hourly_of(records: DataFrame) -> DataFrame:
    """Per UTC hour of commit: messages and the average and largest capture and delivery lags."""
    return (
        _lagged(records)
        .groupBy(utc_hour(millis_time(F.col("commit_ms"))).alias("hour"))
        .agg(
            F.count("*").alias("messages"),
            F.avg("capture_lag_ms").alias("avg_capture_lag_ms"),
            F.max("capture_lag_ms").alias("max_capture_lag_ms"),
            F.avg("delivery_lag_ms").alias("avg_delivery_lag_ms"),
            F.max("delivery_lag_ms").alias("max_delivery_lag_ms"),
        )
    )


def capture_lag_quantiles_of(records: DataFrame) -> DataFrame:
    """Approximate delivery-lag percentiles per organization and UTC arrival day."""
    q = F.percentile_approx("delivery_lag_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        _lagged(records)
        .filter(F.col("org").isNotNull())
        .groupBy(F.col("org").alias("organization_id"), utc_day(F.col("arrival")).alias("day"))
        .agg(F.count("*").alias("messages"), q.alias("q"))
        .select(
            "organization_id",
            "day",
            "messages",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


def distinct_records_hourly_approx_of(records: DataFrame) -> DataFrame:
    """Messages and an HLL estimate of distinct record keys per organization and UTC hour.

    The sketches are mergeable, so hourly results roll up to days without
    revisiting the messages.
    """
    rows = messages(records, "arrival", "record_key", current_org().alias("org")).filter(F.col("org").isNotNull())
    return (
        rows.groupBy(F.col("org").alias("organization_id"), utc_hour(F.col("arrival")).alias("hour"))
        .agg(F.count("*").alias("messages"), F.hll_sketch_agg("record_key", HLL_LG_K).alias("sketch"))
        .select("organization_id", "hour", "messages", F.hll_sketch_estimate("sketch").alias("records"))
    )


def op_mix_daily_of(records: DataFrame) -> DataFrame:
    """Accepted messages per organization, UTC arrival day and op."""
    rows = messages(records, "arrival", F.col("message.op").alias("op"), current_org().alias("organization_id"))
    return rows.groupBy("organization_id", utc_day(F.col("arrival")).alias("day"), "op").agg(
        F.count("*").alias("messages")
    )


def transaction_sizes_of(records: DataFrame) -> DataFrame:
    """Per source transaction: messages, records, capture-time span and organizations."""
    rows = messages(
        records,
        "record_key",
        F.col("message.source.txId").alias("tx_id"),
        F.col("message.ts_ms").alias("ts_ms"),
        current_org().alias("org"),
    ).filter(F.col("tx_id").isNotNull())
    return rows.groupBy("tx_id").agg(
        F.count("*").alias("messages"),
        F.countDistinct("record_key").alias("records"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.countDistinct("org").alias("organizations"),
    )


def org_local_daily_activity_of(records: DataFrame, orgs: DataFrame) -> DataFrame:
    """Messages and distinct records per organization and day in its own time zone."""
    rows = messages(records, "arrival", "record_key", current_org().alias("organization_id")).filter(
        F.col("organization_id").isNotNull()
    )
    tenants = orgs.select("organization_id", F.trim("name").alias("name"), "timezone")
    joined = rows.join(tenants, "organization_id", "left")
    zone = F.coalesce(F.col("timezone"), F.lit("UTC"))
    return joined.groupBy("organization_id", local_day(F.col("arrival"), zone).alias("local_day")).agg(
        F.first("name").alias("name"),
        F.count("*").alias("messages"),
        F.countDistinct("record_key").alias("records"),
    )


def unknown_field_report_of(records: DataFrame) -> DataFrame:
    """Unexpected field paths: records carrying each, first and last arrival."""
    rows = classified_positions(records, "unexpected_fields")
    return (
        rows.select("arrival", F.explode("unexpected_fields").alias("path"))
        .groupBy("path")
        .agg(F.count("*").alias("messages"), F.min("arrival").alias("first_seen"), F.max("arrival").alias("last_seen"))
    )


def key_moves_of(records: DataFrame) -> DataFrame:
    """Messages whose before and after images have different record keys."""
    rows = messages(
        records,
        F.col("message.ts_ms").alias("ts_ms"),
        F.col("message.after.id").alias("field_row_id"),
        image_key(F.col("message.before")).alias("old_key"),
        image_key(F.col("message.after")).alias("new_key"),
    )
    return rows.filter(
        F.col("old_key").isNotNull() & F.col("new_key").isNotNull() & (F.col("old_key") != F.col("new_key"))
    ).select("partition", "offset", "ts_ms", "field_row_id", "old_key", "new_key")


def unkeyed_messages_of(records: DataFrame) -> DataFrame:
    """Accepted messages under the catch-all keys, per arrival hour and op."""
    rows = messages(records, "record_key", "arrival", F.col("message.op").alias("op")).filter(
        F.col("record_key").isin(*CATCH_ALL_KEYS)
    )
    return rows.groupBy("record_key", utc_hour(F.col("arrival")).alias("hour"), "op").agg(
        F.count("*").alias("messages")
    )


def implausible_audit_dates_of(records: DataFrame) -> DataFrame:
    """Audit dates outside 1990 to 2100 per image organization and field."""
    rows = messages(records, F.col("message.before").alias("b"), F.col("message.after").alias("a"))
    images = rows.select(F.explode(F.array("b", "a")).alias("img")).filter(F.col("img").isNotNull())
    dates = images.select(
        F.col("img.organization_id").alias("organization_id"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.unix_millis(F.col(f"img.{f}")).alias("ms")) for f in IMAGE_DATE_FIELDS])
        ).alias("d"),
    ).select("organization_id", "d.field", "d.ms")
    bad = dates.filter((F.col("ms") < PLAUSIBLE_FROM_MS) | (F.col("ms") >= PLAUSIBLE_UNTIL_MS))
    return bad.groupBy("organization_id", "field").agg(
        F.count("*").alias("occurrences"), F.min("ms").alias("raw_min_ms"), F.max("ms").alias("raw_max_ms")
    )


def value_json_profile_of(records: DataFrame) -> DataFrame:
    """Kinds of after.value_json per field definition, counting JSON text in strings as string."""
    rows = messages(
        records,
        F.col("message.after.entity_field_id").alias("entity_field_id"),
        kind_name(kind_of(F.col("message.after.value_json"))).alias("kind"),
        F.col("message.after").isNotNull().alias("has_after"),
    ).filter("has_after")
    rows = rows.withColumn("kind", F.when(F.col("kind") == "missing", "null").otherwise(F.col("kind")))
    return rows.groupBy("entity_field_id", "kind").agg(F.count("*").alias("images"))


def record_lifecycle_of(records: DataFrame) -> DataFrame:
    """Per record key: messages by op, fields touched and commit-time span."""
    rows = messages(
        records,
        "record_key",
        F.col("message.op").alias("op"),
        current().getField("entity_field_id").alias("field"),
        commit_ms().alias("commit_ms"),
    ).filter(~F.col("record_key").isin(*CATCH_ALL_KEYS))

    def ops(o):
        return F.count(F.when(F.col("op") == o, 1))

    return rows.groupBy("record_key").agg(
        F.count("*").alias("messages"),
        ops("c").alias("creates"),
        ops("u").alias("updates"),
        ops("d").alias("deletes"),
        ops("r").alias("reads"),
        F.countDistinct("field").alias("fields"),
        millis_time(F.min("commit_ms")).alias("first_commit"),
        millis_time(F.max("commit_ms")).alias("last_commit"),
    )


def _updates(records: DataFrame) -> DataFrame:
    """Accepted updates with both images."""
    return messages(
        records,
        "record_key",
        F.col("message.op").alias("op"),
        F.col("message.before.value").alias("old_value"),
        F.col("message.after.value").alias("new_value"),
        F.col("message.after.entity_field_id").alias("entity_field_id"),
        F.col("message.after.id").alias("field_row_id"),
        F.col("message.after.updated_by").alias("changed_by"),
        F.col("message.before").isNotNull().alias("has_before"),
        F.col("message.after").isNotNull().alias("has_after"),
        millis_time(F.coalesce(commit_ms(), F.col("message.ts_ms"))).alias("changed_at"),
    ).filter((F.col("op") == "u") & F.col("has_before") & F.col("has_after"))


def field_change_frequency_of(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Per field definition: updates, records updated and updates that changed the text."""
    per_field = _updates(records).groupBy("entity_field_id").agg(
        F.count("*").alias("updates"),
        F.countDistinct("record_key").alias("records"),
        F.count(F.when(~F.col("old_value").eqNullSafe(F.col("new_value")), 1)).alias("value_changed"),
    )
    names = fields.select("entity_field_id", F.trim("entity_name").alias("entity_name"), F.trim("field_name").alias("field_name"))
    return per_field.join(names, "entity_field_id", "left").select(
        "entity_field_id", "entity_name", "field_name", "updates", "records", "value_changed"
    )


def audit_trail_of(records: DataFrame) -> DataFrame:
    """One audit row per accepted update: who changed which field from what to what."""
    return _updates(records).select(
        "partition",
        "offset",
        "record_key",
        "field_row_id",
        "entity_field_id",
        "old_value",
        "new_value",
        "changed_by",
        "changed_at",
        (~F.col("old_value").eqNullSafe(F.col("new_value"))).alias("value_changed"),
    )


def top_editors_of(records: DataFrame, n: int = 10) -> DataFrame:
    """Per organization, the ``n`` users who authored the most creates and updates."""
    rows = messages(
        records,
        "record_key",
        F.col("message.op").alias("op"),
        F.col("message.after.organization_id").alias("organization_id"),
        F.col("message.after.updated_by").alias("user_id"),
        F.col("message.after").isNotNull().alias("has_after"),
    ).filter(F.col("op").isin("c", "u") & F.col("has_after"))
    per_user = rows.groupBy("organization_id", "user_id").agg(
        F.count("*").alias("messages"), F.countDistinct("record_key").alias("records")
    )
    rank = F.row_number().over(Window.partitionBy("organization_id").orderBy(F.desc("messages"), F.asc("user_id")))
    return (
        per_user.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= n)
        .select("organization_id", "rank", "user_id", "messages", "records")
    )


def rejects_by_reason_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return rejects_by_reason_hourly_of(change_records(spark, folder))


def hot_keys_top(spark: SparkSession, folder: str) -> DataFrame:
    return hot_keys_top_of(change_records(spark, folder))


def hot_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    return hot_keys_approx_of(change_records(spark, folder))


def capture_lag_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return capture_lag_hourly_of(change_records(spark, folder))


def capture_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return capture_lag_quantiles_of(change_records(spark, folder))


def distinct_records_hourly_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records_hourly_approx_of(change_records(spark, folder))


def op_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    return op_mix_daily_of(change_records(spark, folder))


def transaction_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_sizes_of(change_records(spark, folder))


def org_local_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return org_local_daily_activity_of(change_records(spark, folder), organizations(spark, folder))


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_field_report_of(change_records(spark, folder))


def key_moves(spark: SparkSession, folder: str) -> DataFrame:
    return key_moves_of(change_records(spark, folder))


def unkeyed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return unkeyed_messages_of(change_records(spark, folder))


def implausible_audit_dates(spark: SparkSession, folder: str) -> DataFrame:
    return implausible_audit_dates_of(change_records(spark, folder))


def value_json_profile(spark: SparkSession, folder: str) -> DataFrame:
    return value_json_profile_of(change_records(spark, folder))


def record_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return record_lifecycle_of(change_records(spark, folder))


def field_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return field_change_frequency_of(change_records(spark, folder), entity_fields(spark, folder))


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return audit_trail_of(change_records(spark, folder))


def top_editors(spark: SparkSession, folder: str) -> DataFrame:
    return top_editors_of(change_records(spark, folder))
