"""Strict decoding of change envelopes.

Each payload is parsed once into a variant.  The fields are then read in a
few narrow projections: the top level and each image or origin object as a
map (for the names it holds), then every level as one struct of texts with a
single variant cast, and last the typed values, the outcome, the typed
envelope and the record key.  The decode is one whole-stage-codegen span with
no Python in it, and no projection is wider than Spark's codegen field limit.

The decoded columns leave through a one-row ``inline``.  Catalyst pushes
filters through projections by inlining their expressions, so without this a
filter on ``outcome`` would parse every payload a second time; filters on
generator output stay above the generator.

Outcome of a record, first match wins:

* ``tombstone``: a null value or the JSON text ``null``; skipped, not rejected.
* ``malformed``: invalid UTF-8, empty, not strict JSON (double quotes only, no
  NaN), or a top level that is not an object.  Text after the top-level value
  is ignored, and a repeated key keeps its last value.
* ``unknown_field``: a name outside the envelope's, an image's or the origin's
  field names, compared case-sensitively; ``value_json`` is never inspected.
* ``type_mismatch``: an image or the origin neither object nor null, or a
  field that cannot be read as its declared type.
* ``accepted``: everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcbundle.functions import sqlexpr as sql
from cdcbundle.schemas import (
    ENVELOPE_FIELDS,
    IMAGE_DATE_FIELDS,
    IMAGE_FIELDS,
    IMAGE_INT_FIELDS,
    SOURCE_FIELDS,
)
from cdcbundle.session import ensure_decoding_conf

TOMBSTONE = "tombstone"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
TYPE_MISMATCH = "type_mismatch"
ACCEPTED = "accepted"
REJECT_REASONS = (MALFORMED, UNKNOWN_FIELD, TYPE_MISMATCH)
OUTCOMES = (TOMBSTONE, MALFORMED, UNKNOWN_FIELD, TYPE_MISMATCH, ACCEPTED)

DEFAULT_KEY = "defaultKey"

_OBJECT_MAP = "map<string,variant>"
_IMAGES = (("before", "b"), ("after", "a"))
# Image fields read as text (value_json is carried as the variant it is).
_IMAGE_LEAVES = [n for n in IMAGE_FIELDS if n != "value_json"]
_SCALARS = ["op", "ts_ms", "transaction"]


def _text_struct(names) -> str:
    return "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">"


# Every field of an image, of the origin and the envelope's scalars as text:
# strings as sent, other scalars as JSON text, objects and arrays as JSON.
_IMAGE_TEXT = _text_struct(_IMAGE_LEAVES)
_SOURCE_TEXT = _text_struct(SOURCE_FIELDS)
_SCALARS_TEXT = _text_struct(_SCALARS)


def _as_object(x: str) -> str:
    return f"try_variant_get({x}, '$', '{_OBJECT_MAP}')"


def _unexpected(m: str, allowed, prefix: str) -> str:
    names = "array(" + ", ".join(f"'{n}'" for n in allowed) + ")"
    found = f"coalesce(array_except(map_keys({m}), {names}), CAST(array() AS ARRAY<STRING>))"
    return found if not prefix else f"transform({found}, n -> concat('{prefix}', n))"


def _unwrap_payload(v: str) -> str:
    """A top level holding exactly ``schema`` and ``payload`` becomes its payload."""
    keys = f"map_keys({_as_object(v)})"
    wrapped = (
        f"coalesce(size({keys}) = 2 AND array_contains({keys}, 'schema') "
        f"AND array_contains({keys}, 'payload'), false)"
    )
    return f"CASE WHEN {wrapped} THEN try_variant_get({v}, '$.payload', 'variant') ELSE {v} END"


def decode_envelopes(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Classify and decode every record of the change topic.

    ``records`` has at least ``value BINARY``; its columns are kept.  Adds
    ``outcome`` (see the module docstring), ``message`` (the typed envelope,
    null unless accepted), ``record_key`` (``<record_id>_<organization_id>`` of
    the current image, ``defaultKey`` without one; null unless accepted) and
    ``unexpected_fields`` (``NAME`` at envelope level, ``image.NAME`` in either
    image, ``source.NAME`` in the origin; empty when the top level is not an
    object).

    With ``lenient``, a top level holding exactly ``schema`` and ``payload`` is
    replaced by its payload, and unexpected names are ignored instead of
    rejecting the record.
    """
    ensure_decoding_conf(records.sparkSession)
    base = records.columns
    typed = _typed_fields(_field_texts(_envelope_levels(records, lenient), base), base)
    return _outcomes(typed, base, lenient)


def _envelope_levels(records: DataFrame, lenient: bool) -> DataFrame:
    """Parse once; split the top level into the envelope's fields and maps."""
    base = [f"`{c}`" for c in records.columns]
    parsed = records.selectExpr(
        *base,
        "CASE WHEN value IS NOT NULL AND is_valid_utf8(CAST(value AS STRING)) "
        "THEN try_parse_json(CAST(value AS STRING)) END AS _v",
    )
    if lenient:
        parsed = parsed.selectExpr(*base, f"{_unwrap_payload('_v')} AS _v")
    top = parsed.selectExpr(
        *base,
        "_v",
        "value IS NULL OR coalesce(is_variant_null(_v), false) AS _tombstone",
        f"{_as_object('_v')} AS _top",
    )
    return top.selectExpr(
        *base,
        "_v",
        "_top",
        "_tombstone",
        "_top IS NULL AS _malformed",
        f"{_unexpected('_top', ENVELOPE_FIELDS, '')} AS _unexpected_top",
        *[f"_top['{n}'] AS _e_{n}" for n in ("before", "after", "source")],
        *[f"{_as_object(f'_top[{chr(39)}{n}{chr(39)}]')} AS _{p}m" for n, p in (*_IMAGES, ("source", "s"))],
    )


def _field_texts(levels: DataFrame, base) -> DataFrame:
    """The unexpected names, the shape checks and the text of every field.

    Each level is read with one variant cast to a struct of strings, which is
    far cheaper than inspecting its fields one by one.
    """
    unexpected = ", ".join(
        [
            "_unexpected_top",
            _unexpected("_bm", IMAGE_FIELDS, "image."),
            _unexpected("_am", IMAGE_FIELDS, "image."),
            _unexpected("_sm", SOURCE_FIELDS, "source."),
        ]
    )
    return levels.selectExpr(
        *[f"`{c}`" for c in base],
        "_tombstone",
        "_malformed",
        f"concat({unexpected}) AS _unexpected",
        *[
            f"_e_{n} IS NOT NULL AND NOT is_variant_null(_e_{n}) AND _{p}m IS NULL AS _shape_{p}"
            for n, p in (("before", "b"), ("after", "a"), ("source", "s"))
        ],
        "_bm",
        "_am",
        "_sm",
        "_top",
        f"try_variant_get(_e_before, '$', '{_IMAGE_TEXT}') AS _bt",
        f"try_variant_get(_e_after, '$', '{_IMAGE_TEXT}') AS _at",
        f"try_variant_get(_e_source, '$', '{_SOURCE_TEXT}') AS _st",
        f"try_variant_get(_v, '$', '{_SCALARS_TEXT}') AS _et",
    )


def _typed_fields(texts: DataFrame, base) -> DataFrame:
    """Typed values of every field, then one flag for any value of a wrong type.

    Numbers and dates are coerced by kind: their texts form an array and one
    ``transform`` applies the coercion (:mod:`cdcbundle.functions.sqlexpr`),
    so each coercion appears once in the plan however many fields use it.
    Strings are taken as they are.  No condition names an expression that the same
    or the next projection gives a name to: Spark doubles the constraints it
    infers for each such name, so planning would never end.
    """
    ints = [(p, f) for _, p in _IMAGES for f in _IMAGE_LEAVES if f in IMAGE_INT_FIELDS]
    dates = [(p, f) for _, p in _IMAGES for f in _IMAGE_LEAVES if f in IMAGE_DATE_FIELDS]
    strings = [(f"_{p}t.`{f}`", f"_{p}m['{f}']", f"_{p}_{f}") for _, p in _IMAGES for f in _IMAGE_LEAVES
               if f not in IMAGE_INT_FIELDS and f not in IMAGE_DATE_FIELDS]
    strings += [(f"_st.`{f}`", f"_sm['{f}']", f"_s_{f}") for f in SOURCE_FIELDS]
    strings += [(f"_et.`{f}`", f"_top['{f}']", f"_e_{f}") for f in ("op", "transaction")]

    def array_of(items):
        return "array(" + ", ".join(items) + ")"

    date_texts = array_of(f"_{p}t.`{f}`" for p, f in dates)
    containers = " OR ".join(f"coalesce({sql.container(t, v)}, false)" for t, v, _ in strings)
    typed = texts.selectExpr(
        *[f"`{c}`" for c in base],
        "_tombstone",
        "_malformed",
        "_unexpected",
        f"coalesce(_shape_b OR _shape_a OR _shape_s, false) OR {containers} AS _shape_bad",
        *[f"_{p}m IS NOT NULL AS _has_{p}" for p in ("b", "a", "s")],
        *[f"_{p}m['value_json'] AS _{p}_value_json" for _, p in _IMAGES],
        f"transform({array_of(f'_{p}t.`{f}`' for p, f in ints)}, t -> {sql.int32('t')}) AS _ints",
        f"{date_texts} AS _date_texts",
        f"transform({date_texts}, t -> {sql.audit_date('t')}) AS _dates",
        f"{array_of(t for t, _, _ in strings)} AS _strings",
        f"{sql.int64('_et.ts_ms')} AS _e_ts_ms",
        "_et.ts_ms IS NOT NULL AS _ts_sent",
    )
    bad = (
        "_shape_bad OR exists(_ints, x -> x IS NULL) "
        "OR exists(arrays_zip(_date_texts, _dates), z -> z._date_texts IS NOT NULL AND z._dates IS NULL) "
        "OR (_ts_sent AND _e_ts_ms IS NULL)"
    )
    return typed.selectExpr(
        *[f"`{c}`" for c in base],
        "_tombstone",
        "_malformed",
        "_unexpected",
        f"coalesce({bad}, false) AS _bad",
        *[f"_has_{p}" for p in ("b", "a", "s")],
        *[f"_{p}_value_json" for _, p in _IMAGES],
        *[f"_ints[{i}] AS _{p}_{f}" for i, (p, f) in enumerate(ints)],
        *[f"_dates[{i}] AS _{p}_{f}" for i, (p, f) in enumerate(dates)],
        *[f"_strings[{i}] AS {name}" for i, (_, _, name) in enumerate(strings)],
        "_e_ts_ms",
    )


def _outcomes(typed: DataFrame, base, lenient: bool) -> DataFrame:
    """Outcome, typed envelope and record key, behind a one-row ``inline``."""

    def image(p: str) -> str:
        parts = []
        for f in IMAGE_FIELDS:
            c = f"_{p}_{f}"
            if f == "value_json":
                c = f"CASE WHEN NOT is_variant_null({c}) THEN {c} END"
            parts.append(f"'{f}', {c}")
        return f"CASE WHEN _has_{p} THEN named_struct({', '.join(parts)}) END"

    source = "CASE WHEN _has_s THEN named_struct(" + ", ".join(f"'{n}', _s_{n}" for n in SOURCE_FIELDS) + ") END"
    message = (
        f"named_struct('before', {image('b')}, 'after', {image('a')}, 'source', {source}, "
        "'op', _e_op, 'ts_ms', _e_ts_ms, 'transaction', _e_transaction)"
    )
    unknown = "false" if lenient else "size(_unexpected) > 0"
    outcome = (
        f"CASE WHEN _tombstone THEN '{TOMBSTONE}' WHEN _malformed THEN '{MALFORMED}' "
        f"WHEN {unknown} THEN '{UNKNOWN_FIELD}' WHEN _bad THEN '{TYPE_MISMATCH}' ELSE '{ACCEPTED}' END"
    )
    key = (
        "CASE WHEN _has_a THEN concat(CAST(_a_record_id AS STRING), '_', CAST(_a_organization_id AS STRING)) "
        "WHEN _has_b THEN concat(CAST(_b_record_id AS STRING), '_', CAST(_b_organization_id AS STRING)) "
        f"ELSE '{DEFAULT_KEY}' END"
    )
    decoded = (
        f"named_struct('outcome', {outcome}, "
        f"'message', CASE WHEN {outcome} = '{ACCEPTED}' THEN {message} END, "
        f"'record_key', CASE WHEN {outcome} = '{ACCEPTED}' THEN {key} END, "
        "'unexpected_fields', CASE WHEN _malformed THEN CAST(array() AS ARRAY<STRING>) "
        "ELSE array_distinct(_unexpected) END)"
    )
    return typed.selectExpr(*[f"`{c}`" for c in base], f"inline(array({decoded}))")


def current_image(message: Column | None = None) -> Column:
    """The after image if present, otherwise the before image."""
    message = F.col("message") if message is None else message
    return F.coalesce(message.getField("after"), message.getField("before"))


def image_key(image: Column) -> Column:
    """``<record_id>_<organization_id>`` of an image (null for a null image)."""
    return F.concat(
        image.getField("record_id").cast("string"), F.lit("_"), image.getField("organization_id").cast("string")
    )
