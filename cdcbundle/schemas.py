"""Explicit schemas of the feed, the decoded messages and the side tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# A record of the change topic as a stream reader or a topic dump sees it.
DUMP_SCHEMA = StructType(
    [
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("timestamp", TimestampType(), False),
        StructField("timestamp_type", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)

# Field names of the change envelope, in declared order.
ENVELOPE_FIELDS = ["before", "after", "source", "op", "ts_ms", "transaction"]

# Field names of a row image of entity_field_values, in declared order.
IMAGE_FIELDS = [
    "id",
    "organization_id",
    "branch_id",
    "entity_field_id",
    "record_id",
    "value",
    "value_json",
    "created_by",
    "updated_by",
    "deleted_by",
    "created_at",
    "updated_at",
    "deleted_at",
]

# Image fields holding 32-bit integers; null or missing reads as 0.
IMAGE_INT_FIELDS = [
    "id",
    "organization_id",
    "branch_id",
    "entity_field_id",
    "record_id",
    "created_by",
    "updated_by",
    "deleted_by",
]

# Image fields holding audit dates.
IMAGE_DATE_FIELDS = ["created_at", "updated_at", "deleted_at"]

# Field names of the origin metadata, in declared order; all are text.
SOURCE_FIELDS = [
    "version",
    "connector",
    "name",
    "ts_ms",
    "snapshot",
    "db",
    "sequence",
    "schema",
    "table",
    "txId",
    "lsn",
    "xmin",
]


def _image_type(value_json_type):
    fields = []
    for name in IMAGE_FIELDS:
        if name in IMAGE_INT_FIELDS:
            fields.append(StructField(name, IntegerType(), False))
        elif name in IMAGE_DATE_FIELDS:
            fields.append(StructField(name, TimestampType(), True))
        elif name == "value_json":
            fields.append(StructField(name, value_json_type, True))
        else:
            fields.append(StructField(name, StringType(), True))
    return StructType(fields)


# A decoded row image; value_json keeps the JSON value it was sent as.
IMAGE_TYPE = _image_type(VariantType())

# Origin metadata, every field as text.
SOURCE_TYPE = StructType([StructField(n, StringType(), True) for n in SOURCE_FIELDS])

# A decoded change envelope, fields in declared order.
ENVELOPE_TYPE = StructType(
    [
        StructField("before", IMAGE_TYPE, True),
        StructField("after", IMAGE_TYPE, True),
        StructField("source", SOURCE_TYPE, True),
        StructField("op", StringType(), True),
        StructField("ts_ms", LongType(), True),
        StructField("transaction", StringType(), True),
    ]
)

POSITION_TYPE = StructType(
    [StructField("partition", IntegerType(), True), StructField("offset", LongType(), True)]
)
POSITIONS_TYPE = ArrayType(POSITION_TYPE, False)

# Export of entity_field_values, the start state of the merge jobs.
FIELD_VALUES_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("organization_id", IntegerType(), False),
        StructField("branch_id", IntegerType(), True),
        StructField("entity_field_id", IntegerType(), False),
        StructField("record_id", IntegerType(), False),
        StructField("value", StringType(), True),
        StructField("value_json", StringType(), True),
        StructField("created_by", IntegerType(), True),
        StructField("updated_by", IntegerType(), True),
        StructField("deleted_by", IntegerType(), True),
        StructField("created_at", TimestampType(), False),
        StructField("updated_at", TimestampType(), False),
        StructField("deleted_at", TimestampType(), True),
    ]
)

ENTITY_FIELDS_SCHEMA = StructType(
    [
        StructField("entity_field_id", IntegerType(), False),
        StructField("entity_name", StringType(), False),
        StructField("field_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("organization_id", IntegerType(), True),
        StructField("is_required", BooleanType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("retired_at", TimestampType(), True),
    ]
)

ORGANIZATIONS_SCHEMA = StructType(
    [
        StructField("organization_id", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("plan", StringType(), False),
        StructField("timezone", StringType(), True),
        StructField("created_at", TimestampType(), False),
        StructField("closed_at", TimestampType(), True),
    ]
)

CONSUMER_OFFSETS_SCHEMA = StructType(
    [
        StructField("group_id", StringType(), False),
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("committed_offset", LongType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("metadata", StringType(), True),
        StructField("leader_epoch", IntegerType(), True),
    ]
)
