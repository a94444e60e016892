"""Latest-per-key tables: the state a key-value store with expiring writes would hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple, with columns ``keep``.

    ``max_by`` is a partial aggregate, so each task reduces its rows before the shuffle and a hot
    key sends one row per task, not all its rows.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def live_at(written_at: Column, as_of: Column, ttl_seconds: int) -> Column:
    """True while a write made at ``written_at`` is unexpired at ``as_of``."""
    return (written_at <= as_of) & (as_of < written_at + F.make_interval(secs=F.lit(ttl_seconds)))
