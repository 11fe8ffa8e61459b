"""Readers for the change topic, its dumps and the side tables."""

from cdcbundle.sources.tables import (
    read_change_dump,
    read_consumer_offsets,
    read_entity_fields,
    read_field_values,
    read_organizations,
    stream_change_dump,
    stream_change_topic,
    table_path,
    topic_options,
)

__all__ = [
    "read_change_dump",
    "read_consumer_offsets",
    "read_entity_fields",
    "read_field_values",
    "read_organizations",
    "stream_change_dump",
    "stream_change_topic",
    "table_path",
    "topic_options",
]
