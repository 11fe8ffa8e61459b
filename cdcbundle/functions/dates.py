"""Patterns and formats of audit dates.

Accepted input forms: epoch milliseconds as a JSON number or as digit text;
ISO-8601 dates and date-times, where a missing zone means UTC; and RFC 1123
dates.  Values keep millisecond precision.  Parsing never depends on the
session time zone.
"""

# ISO-8601 date or date-time: a date, optionally followed by T, hours and
# minutes, optional seconds and fraction, and a zone Z, +hh, +hhmm or +hh:mm.
ISO_8601 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
ISO_MINUTES = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(Z|[+-]|$)"
ISO_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# RFC 1123, such as Mon, 01 Jan 2024 00:00:00 GMT.
RFC_1123 = (
    r"^[A-Za-z]{3}, ([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) "
    r"(GMT|UTC|UT|Z|[+-][0-9]{4})$"
)
EPOCH_MILLIS_TEXT = r"^-?[0-9]+$"

# Largest magnitude of epoch milliseconds a Spark timestamp can hold.
MAX_EPOCH_MILLIS = 9223372036854775

# Output form of dates in encoded bundles: UTC with milliseconds and offset.
OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
