"""Readers with explicit schemas for landed topic messages and landed text files."""

from eventflow.sources.landed import (
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    read_messages,
    stream_messages,
    table_path,
)
from eventflow.sources.lines import (
    SENSOR_LINE_SCHEMA,
    TEXT_LINE_SCHEMA,
    read_sensor_lines,
    read_text_lines,
    stream_sensor_lines,
    stream_text_lines,
)

__all__ = [
    "MESSAGE_KEY", "MESSAGE_SCHEMA", "read_messages", "stream_messages", "table_path",
    "SENSOR_LINE_SCHEMA", "TEXT_LINE_SCHEMA", "read_sensor_lines", "read_text_lines",
    "stream_sensor_lines", "stream_text_lines",
]
