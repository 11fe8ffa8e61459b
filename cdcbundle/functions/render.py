"""Readable one-line renderings of messages, for logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcbundle.functions.dates import OUTPUT_TIMESTAMP_FORMAT
from cdcbundle.functions.time import utc_text
from cdcbundle.schemas import IMAGE_FIELDS, SOURCE_FIELDS


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _date(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(utc_text(c, OUTPUT_TIMESTAMP_FORMAT))


def _labelled(label: str, parts: list[tuple[str, Column]], whole: Column) -> Column:
    body = []
    for i, (name, value) in enumerate(parts):
        body.append(F.lit(("" if i == 0 else ", ") + name + "="))
        body.append(value)
    return F.when(whole.isNull(), F.lit("null")).otherwise(F.concat(F.lit(label + " ["), *body, F.lit("]")))


def render_image(image: Column) -> Column:
    parts = []
    for name in IMAGE_FIELDS:
        field = image.getField(name)
        if name in ("created_at", "updated_at", "deleted_at"):
            parts.append((name, _date(field)))
        elif name == "value_json":
            parts.append((name, F.coalesce(F.to_json(field), F.lit("null"))))
        else:
            parts.append((name, _text(field)))
    return _labelled("Image", parts, image)


def render_source(source: Column) -> Column:
    return _labelled("Source", [(n, _text(source.getField(n))) for n in SOURCE_FIELDS], source)


def render_message(message: Column) -> Column:
    """``Message [before=..., after=..., source=..., op=..., ts_ms=..., transaction=...]``."""
    parts = [
        ("before", render_image(message.getField("before"))),
        ("after", render_image(message.getField("after"))),
        ("source", render_source(message.getField("source"))),
        ("op", _text(message.getField("op"))),
        ("ts_ms", _text(message.getField("ts_ms"))),
        ("transaction", _text(message.getField("transaction"))),
    ]
    return _labelled("Message", parts, message)
