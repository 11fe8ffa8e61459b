"""Decoding rules, one case per rule, and the exact encoding of a bundle."""

import json

import pytest
from pyspark.sql import functions as F
from cdcbundle.operators.decode import decode_envelopes

# Payloads made up for the test: each exercises one decoding rule.
CASES = [
    (None, "tombstone", None),
    ("null", "tombstone", None),
    ("", "malformed", None),
    ('{"op":', "malformed", None),
    ("[]", "malformed", None),
    ("{'op':'c'}", "malformed", None),
    (b'{"op":"\xff"}', "malformed", None),
    ('{"extra":1}', "unknown_field", None),
    ('{"OP":"c"}', "unknown_field", None),
    ('{"after":{"extra":1}}', "unknown_field", None),
    ('{"source":{"extra":1}}', "unknown_field", None),
    ('{"schema":{},"payload":{}}', "unknown_field", None),
    ('{"transaction":{"id":"1"}}', "type_mismatch", None),
    ('{"after":{"value":[]}}', "type_mismatch", None),
    ('{"after":5}', "type_mismatch", None),
    ('{"after":{"id":3000000000}}', "type_mismatch", None),
    ('{"after":{"id":true}}', "type_mismatch", None),
    ('{"after":{"id":"abc"}}', "type_mismatch", None),
    ('{"after":{"created_at":"soon"}}', "type_mismatch", None),
    ('{"after":{"created_at":"2024-01-01 00:00:00"}}', "type_mismatch", None),
    ('{"ts_ms":1.5}', "type_mismatch", None),
    ("{}", "accepted", "defaultKey"),
    ('{"op":"t"}', "accepted", "defaultKey"),
    ('{"op":"c"} junk', "accepted", "defaultKey"),
    ('{"after":{}}', "accepted", "0_0"),
    ('{"before":{"record_id":42,"organization_id":7},"op":"d"}', "accepted", "42_7"),
    ('{"before":{"record_id":42,"organization_id":7},"after":{"record_id":43}}', "accepted", "43_0"),
    ('{"after":{"record_id":"12","organization_id":1.9}}', "accepted", "12_1"),
    ('{"after":{"record_id":-1,"organization_id":""}}', "accepted", "-1_0"),
    ('{"after":{"value":"{not json"}}', "accepted", "0_0"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, c if isinstance(c, (bytes, type(None))) else c.encode()) for i, (c, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    out = decode_envelopes(df).select(
        "offset", "outcome", "record_key", F.col("message.op").alias("op"), F.col("message.after.value").alias("value")
    )
    return {r.offset: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_outcome_and_key(decoded, i):
    payload, outcome, key = CASES[i]
    assert decoded[i].outcome == outcome, payload
    assert decoded[i].record_key == key, payload


def test_repeated_field_keeps_last(spark):
    df = spark.createDataFrame([(b'{"op":"c","op":"u"}',)], "value binary")
    assert decode_envelopes(df).select("message.op").first()[0] == "u"


def test_text_that_looks_like_json_stays_text(decoded):
    assert decoded[len(CASES) - 1].value == "{not json"


# A change message made up for the test, with numbers as text, dates in two
# forms and origin values of several JSON types.
GOLDEN_IN = (
    '{"before":null,"after":{"id":1,"organization_id":7,"branch_id":"2","entity_field_id":3,"record_id":42,'
    '"value":"blue","value_json":{"k":69},"created_by":5,"updated_by":5,"deleted_by":null,'
    '"created_at":1704067200000,"updated_at":"2024-01-01T02:00:00.123456+02:00","deleted_at":null},'
    '"source":{"connector":"postgresql","ts_ms":1704067200100,"snapshot":false,"txId":900,"lsn":1234},'
    '"op":"c","ts_ms":1704067200150}'
)
GOLDEN_OUT = (
    '{"key":"42_7","values":[{"before":null,"after":{"id":1,"organization_id":7,"branch_id":2,"entity_field_id":3,'
    '"record_id":42,"value":"blue","value_json":{"k":69},"created_by":5,"updated_by":5,"deleted_by":0,'
    '"created_at":"2024-01-01T00:00:00.000+00:00","updated_at":"2024-01-01T00:00:00.123+00:00","deleted_at":null},'
    '"source":{"version":null,"connector":"postgresql","name":null,"ts_ms":"1704067200100","snapshot":"false",'
    '"db":null,"sequence":null,"schema":null,"table":null,"txId":"900","lsn":"1234","xmin":null},'
    '"op":"c","ts_ms":1704067200150,"transaction":null}]}'
)
