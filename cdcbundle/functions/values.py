"""Kinds of JSON values held in variants, and the patterns of numeric text.

A missing field is a SQL null variant; a JSON ``null`` is a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of JSON values, as the first three letters of their variant type, and
# two of our own for a missing field and a JSON null.
MISSING, NULL = "MIS", "VOI"
OBJECT, ARRAY, STRING, BOOLEAN = "OBJ", "ARR", "STR", "BOO"

# Readable names of the kinds.
KIND_NAMES = {
    MISSING: "missing",
    NULL: "null",
    OBJECT: "object",
    ARRAY: "array",
    STRING: "string",
    BOOLEAN: "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "FLO": "number",
}

# Numeric text read where an integer is expected: optional sign, digits with an
# optional fraction, and an optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integral text read where a 64-bit integer is expected: a zero fraction is allowed.
INTEGRAL_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def kind_of(x: Column) -> Column:
    """Kind of a JSON value held in a variant (see ``KIND_NAMES``)."""
    return F.when(x.isNull(), F.lit(MISSING)).otherwise(F.substring(F.schema_of_variant(x), 1, 3))


def kind_name(kind: Column) -> Column:
    """Readable name of a kind: missing, null, object, array, string, boolean or number."""
    out = F.lit(None).cast("string")
    for code, name in KIND_NAMES.items():
        out = F.when(kind == code, F.lit(name)).otherwise(out)
    return out
