"""Keys and lookups of the purchase key-value store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of every purchase key in the store: the key of user u is "BUY_" + u.
STORE_KEY_PREFIX = "BUY_"


def prefixed_key(uid: Column, prefix: str = STORE_KEY_PREFIX) -> Column:
    """The store key of a user: ``prefix`` followed by the uid text unchanged (null stays null)."""
    return F.concat(F.lit(prefix), uid)


def blank_as_missing(value: Column) -> Column:
    """True when a looked-up value counts as a miss: null, empty, or only white space.

    White space is what the JVM's ``Character.isWhitespace`` accepts, so a value of only tabs,
    line breaks or Unicode space separators is a miss too.
    """
    return value.isNull() | value.rlike(r"^\p{javaWhitespace}*\z")
