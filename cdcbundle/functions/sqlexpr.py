"""Coercions of JSON texts written as Spark SQL expressions.

The decoder applies the same few coercions to about forty fields.  Writing
each one as a SQL expression string keeps the plan small and lets Spark parse
it in one call, instead of assembling thousands of column objects one
function at a time.

Each function takes the SQL text of a string expression (a field's text:
strings as sent, other JSON values as JSON text) and returns SQL text.
"""

from __future__ import annotations

from cdcbundle.functions.dates import EPOCH_MILLIS_TEXT, ISO_8601, ISO_MINUTES, ISO_ZONE, MAX_EPOCH_MILLIS, RFC_1123
from cdcbundle.functions.values import INTEGRAL_TEXT, NUMERIC_TEXT


def literal(s: str) -> str:
    """``s`` as a Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def int32(t: str) -> str:
    """A 32-bit integer: numbers and numeric text truncate toward zero; null or
    empty text is 0; anything else is null (a bad value)."""
    x = f"try_cast(trim({t}) AS DOUBLE)"
    slow = (
        f"CASE WHEN trim({t}) RLIKE {literal(NUMERIC_TEXT)} AND {x} > -2147483649D AND {x} < 2147483648D "
        f"THEN CAST({x} AS INT) END"
    )
    return f"CASE WHEN {t} IS NULL OR trim({t}) = '' THEN 0 ELSE coalesce(try_cast(trim({t}) AS INT), {slow}) END"


def int64(t: str) -> str:
    """A 64-bit integer from integral text (a zero fraction allowed), else null."""
    return (
        f"CASE WHEN trim({t}) RLIKE {literal(INTEGRAL_TEXT)} "
        f"THEN try_cast(regexp_replace(trim({t}), {literal(r'\.0*$')}, '') AS BIGINT) END"
    )


def _iso_8601(t: str) -> str:
    with_seconds = f"regexp_replace({t}, {literal(ISO_MINUTES)}, '$1:00$2')"
    dated = f"CASE WHEN length({t}) = 10 THEN concat({t}, 'T00:00:00') ELSE {with_seconds} END"
    zoned = f"CASE WHEN {dated} RLIKE {literal(ISO_ZONE)} THEN {dated} ELSE concat({dated}, 'Z') END"
    return f"try_cast({zoned} AS TIMESTAMP)"


def _rfc_1123(t: str) -> str:
    def g(i):
        return f"regexp_extract({t}, {literal(RFC_1123)}, {i})"

    zone = f"CASE WHEN {g(5)} IN ('GMT', 'UTC', 'UT', 'Z') THEN '+0000' ELSE {g(5)} END"
    month = f"concat(upper(substring({g(2)}, 1, 1)), lower(substring({g(2)}, 2, 2)))"
    norm = f"concat_ws(' ', lpad({g(1)}, 2, '0'), {month}, {g(3)}, {g(4)}, {zone})"
    return f"try_to_timestamp({norm}, 'dd MMM yyyy HH:mm:ss Z')"


def audit_date(t: str) -> str:
    """A timestamp cut to milliseconds from epoch-millisecond digits, ISO-8601
    (no zone means UTC) or RFC 1123 text; null for anything else."""
    ms = f"try_cast({t} AS BIGINT)"
    millis = f"CASE WHEN abs({ms}) <= {MAX_EPOCH_MILLIS} THEN timestamp_millis({ms}) END"
    parsed = (
        f"CASE WHEN {t} RLIKE {literal(EPOCH_MILLIS_TEXT)} THEN {millis} "
        f"WHEN {t} RLIKE {literal(ISO_8601)} THEN {_iso_8601(t)} "
        f"WHEN {t} RLIKE {literal(RFC_1123)} THEN {_rfc_1123(t)} END"
    )
    return f"date_trunc('MILLISECOND', {parsed})"


def container(t: str, v: str) -> str:
    """True when the field holds an object or an array.  Only a text that
    starts like one needs the variant's type, so the check is lazy."""
    return (
        f"(substring({t}, 1, 1) IN ('{{', '[') "
        f"AND substring(schema_of_variant({v}), 1, 3) IN ('OBJ', 'ARR'))"
    )
