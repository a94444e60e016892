"""Evaluate derived columns once per row.

Catalyst inlines a projected expression wherever a later filter or projection refers to it.
For cheap expressions that is free; for a JSON parse or a chain of regular expressions it means
parsing the same text again for every reference.  Emitting the derived values through a
one-element ``inline`` generator makes them real columns: filters on them stay above the
generator, and each row is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each computed once per row."""
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(fields)))
