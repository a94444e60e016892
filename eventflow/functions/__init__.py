"""Column expressions used by the jobs; all are built-in Spark expressions (JVM side)."""

from eventflow.functions.json_events import encode_event, parse_body, body_fields, with_decoded_body
from eventflow.functions.readings import parse_reading
from eventflow.functions.times import (
    minutes_between,
    parse_event_time,
    utc_date,
    utc_hour,
    utc_instant,
    utc_text,
)
from eventflow.functions.store_keys import blank_as_missing, prefixed_key
from eventflow.functions.tokens import space_tokens, whitespace_tokens

__all__ = [
    "parse_body", "body_fields", "with_decoded_body", "encode_event", "parse_reading", "minutes_between", "parse_event_time",
    "utc_date", "utc_hour", "utc_instant", "utc_text", "space_tokens", "whitespace_tokens",
    "blank_as_missing", "prefixed_key",
]
