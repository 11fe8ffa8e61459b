"""Group change-data-capture messages into per-record bundles on Spark.

A change feed of an entity-attribute-value table emits one message per changed
field.  This package decodes such messages strictly, sets aside the ones it
cannot accept, keys the rest by record and organization, and bundles each key's
messages per tumbling window so that consumers receive one message per record
and window.  The same DataFrame operators serve batch backfills and Structured
Streaming jobs; analytic jobs over the decoded feed live in :mod:`cdcbundle.plans`.
"""

__all__ = ["schemas", "session"]
