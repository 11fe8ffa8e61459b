"""The decoded feed shared by the jobs.

Every job starts from the dump of the change topic.  :func:`classify` decodes
it once; :func:`messages` keeps one row per topic position with only the
columns a job needs, so the de-duplication shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.operators.decode import (
    ACCEPTED,
    DEFAULT_KEY,
    REJECT_REASONS,
    TOMBSTONE,
    current_image,
    decode_envelopes,
)
from cdcbundle.operators.positions import POSITION, distinct_positions
from cdcbundle.sources.tables import (
    read_change_dump,
    read_consumer_offsets,
    read_entity_fields,
    read_field_values,
    read_organizations,
    table_path,
)

# Keys that gather messages without a usable record identity.
CATCH_ALL_KEYS = (DEFAULT_KEY, "0_0")


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    """The dump of the change topic stored in ``folder``."""
    return read_change_dump(spark, table_path(folder, "change_records"))


def field_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_field_values(spark, table_path(folder, "field_values"))


def entity_fields(spark: SparkSession, folder: str) -> DataFrame:
    return read_entity_fields(spark, table_path(folder, "entity_fields"))


def organizations(spark: SparkSession, folder: str) -> DataFrame:
    return read_organizations(spark, table_path(folder, "organizations"))


def consumer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_consumer_offsets(spark, table_path(folder, "consumer_offsets"))


def classify(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Decode every record and name its outcome; ``arrival`` is the record timestamp."""
    return decode_envelopes(records, lenient=lenient).withColumnRenamed("timestamp", "arrival")


def classified_positions(records: DataFrame, *cols) -> DataFrame:
    """One classified row per topic position, with ``arrival``, ``outcome`` and ``cols``."""
    return distinct_positions(classify(records).select(*POSITION, "arrival", "outcome", *cols))


def messages(records: DataFrame, *cols, repeats: bool = False) -> DataFrame:
    """Accepted messages, one row per topic position, with the position and ``cols``.

    ``cols`` are column names or expressions over the decoded columns
    (``arrival``, ``record_key``, ``message``, ...).  Only they travel through
    the de-duplication shuffle.  Jobs that copies of a message cannot change
    skip it with ``repeats``.
    """
    decoded = classify(records).filter(F.col("outcome") == ACCEPTED).select(*POSITION, *cols)
    return decoded if repeats else distinct_positions(decoded)


def is_tombstone() -> Column:
    return F.col("outcome") == TOMBSTONE


def is_rejected() -> Column:
    return F.col("outcome").isin(*REJECT_REASONS)


def current() -> Column:
    """The current image of the decoded message: after, else before."""
    return current_image(F.col("message"))


def current_org() -> Column:
    """organization_id of the current image; 0 when missing, null without images."""
    return current().getField("organization_id")


def has_image() -> Column:
    return current().isNotNull()


def commit_ms() -> Column:
    """source.ts_ms when its text is an integer (commit time, epoch ms), else null."""
    text = F.col("message.source.ts_ms")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def lsn_number(column: str = "message.source.lsn") -> Column:
    """source.lsn read as an integer, null when missing or not an integer."""
    text = F.col(column)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
