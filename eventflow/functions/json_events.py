"""Decoding and encoding of JSON message bodies.

A body decodes when it is exactly one JSON object; unquoted field names are accepted, single
quotes are not.  Fields are read as variants so a field counts as text only when it is a JSON
string (a number or object in ``uid`` is not a uid).  To reject text after the object
(``{..}{..}``, ``{..},"x":1`` or ``{..} junk``), the body is parsed as the first element of an array
whose last element is a marker object: anything more breaks the array or makes it longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.once import with_columns_once

# Field of the marker object; its escaped name cannot appear as an unquoted name.
_END_FIELD = "\u0000eventflow_end"
_END_FIELD_JSON = "\\u0000eventflow_end"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
}

EVENT_FIELDS = ("uid", "procode", "time")


def _element_schema(fields) -> T.ArrayType:
    return T.ArrayType(T.StructType([*[T.StructField(name, T.VariantType()) for name in fields],
                                     T.StructField(_END_FIELD, T.IntegerType())]))


def _string_field(variant: Column) -> Column:
    """The text of a JSON string field; null when absent, JSON null or another JSON type."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"),
                  F.variant_get(variant, "$", "string"))


def parse_body(value: Column, fields=EVENT_FIELDS) -> Column:
    """Parse a body before the marker object; feed the result to :func:`body_fields`."""
    listed = F.concat(F.lit("["), value, F.lit(',{"' + _END_FIELD_JSON + '":1}]'))
    return F.from_json(listed, _element_schema(fields), JSON_OPTIONS)


def body_fields(parsed: Column, fields=EVENT_FIELDS) -> dict[str, Column]:
    """``is_object`` and one string column per field from a :func:`parse_body` result.

    ``is_object`` is true when the body is exactly one JSON object.  Each named field holds the
    string contents (escapes resolved) when it is a JSON string, else null; fields are null
    when the body is not an object.
    """
    body = F.get(parsed, 0)
    is_object = F.coalesce((F.size(parsed) == 2) & body.isNotNull() & body.getField(_END_FIELD).isNull()
                           & F.get(parsed, 1).getField(_END_FIELD).isNotNull(), F.lit(False))
    cols = {"is_object": is_object}
    for name in fields:
        cols[name] = F.when(is_object, _string_field(body.getField(name)))
    return cols


def with_decoded_body(df: DataFrame, value: str = "value", fields=EVENT_FIELDS) -> DataFrame:
    """Add ``is_object`` and the string ``fields`` of each body; the body is parsed once."""
    parsed = with_columns_once(df, {"_parsed": parse_body(F.col(value), fields)})
    return with_columns_once(parsed, body_fields(F.col("_parsed"), fields)).drop("_parsed")


def encode_event(uid: Column, procode: Column, time_text: Column) -> Column:
    """Compact JSON object ``{"uid","procode","time"}``; a null field is left out."""
    return F.to_json(F.struct(uid.alias("uid"), procode.alias("procode"), time_text.alias("time")),
                     {"ignoreNullFields": "true"})
