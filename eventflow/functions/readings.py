"""Parsing of sensor lines ``id, time, temperature``.

The line is split at every comma and each field is trimmed of characters U+0000-U+0020 at both
ends (the JVM's ``String.trim``).  Three fields are needed; later ones are ignored.  ``time`` is
a signed 64-bit integer; ``temperature`` a decimal number with optional exponent, ``NaN`` or
``Infinity``, with an optional sign.  A failing line gets the first reason that applies:
``fields``, ``time`` or ``temperature``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIMMED = "".join(map(chr, range(0x21)))
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"^[+-]?NaN\z"
_INFINITY = r"^[+-]?Infinity\z"


def _to_double(text: Column) -> Column:
    return (F.when(text.rlike(_DECIMAL), text.try_cast("double"))
            .when(text.rlike(_NAN), F.lit(float("nan")))
            .when(text.rlike(_INFINITY),
                  F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))


def line_texts(value: Column) -> list[Column]:
    """The first three fields of a line, trimmed; null where the line has fewer."""
    fields = F.split(value, ",", -1)
    return [F.btrim(F.get(fields, F.lit(i)), F.lit(_TRIMMED)) for i in range(3)]


def text_numbers(time_text: Column, temperature_text: Column) -> list[Column]:
    """Time and temperature as numbers; null where the text is none."""
    return [F.when(time_text.rlike(_INTEGER), time_text.try_cast("long")), _to_double(temperature_text)]


def parse_reading(value: Column, texts: Sequence[Column] | None = None,
                  numbers: Sequence[Column] | None = None) -> Column:
    """``struct<id string, time bigint, temperature double, reason string>``.

    ``reason`` is null for a parsed reading; then all three fields are set.  For a failing
    line the fields are null.  The result names every field several times, and Spark computes an
    expression anew wherever it is named.  Over many lines, first make columns of the line's
    :func:`line_texts` and their :func:`text_numbers`, and pass those columns.
    """
    id_text, time_text, temperature_text = texts or line_texts(value)
    time, temperature = numbers or text_numbers(time_text, temperature_text)
    reason = (F.when(temperature_text.isNull(), F.lit("fields"))
              .when(time.isNull(), F.lit("time"))
              .when(temperature.isNull(), F.lit("temperature")))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, id_text).alias("id"),
        F.when(ok, time).alias("time"),
        F.when(ok, temperature).alias("temperature"),
        reason.alias("reason"),
    )
