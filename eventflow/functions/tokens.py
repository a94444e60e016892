"""Tokenisers for word counting.

``space_tokens`` splits at single spaces only, as a plain ``split(" ")`` does on the JVM:
leading and inner empty tokens stay, trailing ones go, an empty line is one empty token and a
line of only spaces has none.  ``whitespace_tokens`` splits at ASCII white space and drops
empty tokens; other Unicode spaces stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space characters: space, tab, line feed, vertical tab, form feed, return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def space_tokens(line: Column) -> Column:
    """``array<string>`` of single-space tokens with trailing empty tokens removed."""
    stripped = F.regexp_replace(line, " +\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def whitespace_tokens(line: Column) -> Column:
    """``array<string>`` of non-empty tokens between ASCII white space."""
    return F.filter(F.split(line, ASCII_WHITESPACE + "+", -1), lambda t: t != F.lit(""))
