"""The purchase store: each user's last-written purchase message, expiring 5400 s after the
write.  Batch views of the store at an instant and of its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.store_keys import prefixed_key
from eventflow.functions.times import parse_event_time, utc_hour
from eventflow.operators.asof import asof_join
from eventflow.operators.store import latest_per_key
from eventflow.plans.events import (
    DEFAULT_AS_OF,
    PURCHASES,
    STORE_TTL_SECONDS,
    decode_events,
    duckdb_decoded_sql,
    instant,
    load,
    max_written_at,
    seconds,
)
from eventflow.sources.landed import MESSAGE_KEY

STORE_ORDER = ["written_at", "log_partition", "log_offset"]


def store_writes(messages: DataFrame) -> DataFrame:
    """Purchase messages that write the store: a JSON object body with a string uid."""
    return decode_events(messages).where(F.col("uid").isNotNull()).select(
        *MESSAGE_KEY, "written_at", "uid", "time_text", "value")


def store_view(writes: DataFrame, as_of, ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """Per uid the last write at or before ``as_of`` that is still unexpired at ``as_of``."""
    as_of = instant(as_of)
    latest = latest_per_key(writes.where(F.col("written_at") <= as_of), "uid", STORE_ORDER,
                            [c for c in writes.columns if c not in ("uid", "topic")])
    return latest.where(as_of < F.col("written_at") + seconds(ttl_seconds))


def store_entries(writes: DataFrame, as_of, ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """The live entries at ``as_of`` as ``store_key, uid, value, written_at, expires_at``."""
    entries = writes.select("uid", *STORE_ORDER, "value")
    return store_view(entries, as_of, ttl_seconds).select(
        prefixed_key(F.col("uid")).alias("store_key"), "uid", "value",
        "written_at", (F.col("written_at") + seconds(ttl_seconds)).alias("expires_at"))


def latest_per_key_ttl(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF,
                       ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """Each user's last-written purchase message at ``as_of`` if written within the TTL."""
    view = store_view(store_writes(load(spark, tables_dir, PURCHASES)), as_of, ttl_seconds)
    return view.select("uid", "log_partition", "log_offset", "written_at",
                       parse_event_time(F.col("time_text")).alias("purchase_time"), "value")


def purchase_store(spark: SparkSession, tables_dir: str, *, as_of=None,
                   ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """The key-value store (key ``BUY_<uid>``) as seen at ``as_of`` (default: the latest write)."""
    if as_of is None:
        as_of = max_written_at(spark, tables_dir, PURCHASES)
    return store_entries(store_writes(load(spark, tables_dir, PURCHASES)), as_of, ttl_seconds)


def store_changes(writes: DataFrame, horizon, *, ttl_seconds: int = STORE_TTL_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Change log of the store: an ``upsert`` per write and an ``expire`` at ``written_at + ttl``
    when no later write of the uid comes before it, up to ``horizon``.

    The next write is found with a forward as-of join (strictly later instants); a later write at
    the very same instant is detected within the ``(uid, written_at)`` group.
    """
    horizon = instant(horizon)
    w = Window.partitionBy("uid", "written_at").orderBy("log_partition", "log_offset")
    ranked = writes.withColumn("_later_same_instant", F.lead("log_offset").over(w).isNotNull())
    nxt = asof_join(
        ranked, writes.select("uid", F.col("written_at").alias("n_written_at")),
        key="uid", left_time="written_at", right_time="n_written_at",
        direction="forward", inclusive=False, match="next_write",
        bucket_seconds=bucket_seconds, max_gap_seconds=ttl_seconds)
    expires = F.col("written_at") + seconds(ttl_seconds)
    expire = nxt.where(
        ~F.col("_later_same_instant")
        & (F.col("next_write").isNull() | (F.col("next_write.n_written_at") >= expires))
        & (expires <= horizon)
    ).select("uid", F.lit("expire").alias("change"), expires.alias("changed_at"),
             F.lit(None).cast("string").alias("value"))
    upsert = writes.select("uid", F.lit("upsert").alias("change"), F.col("written_at").alias("changed_at"), "value")
    return upsert.unionByName(expire)


def stream_latest_ttl_changes(spark: SparkSession, tables_dir: str, *,
                              ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """Batch form of the store change log over the whole purchase table."""
    messages = load(spark, tables_dir, PURCHASES)
    horizon = max_written_at(spark, tables_dir, PURCHASES)
    writes = store_writes(messages).dropDuplicates(MESSAGE_KEY)
    return store_changes(writes, horizon, ttl_seconds=ttl_seconds)



def store_expiry_counts(spark: SparkSession, tables_dir: str, *, ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """Per UTC hour of the change: writes to the store and entries that expired with no newer
    write, from the store's change log.  Many expiries against few writes mean users come back
    after their purchase has left the store, which argues for a longer expiry."""
    changes = stream_latest_ttl_changes(spark, tables_dir, ttl_seconds=ttl_seconds)
    return changes.groupBy(utc_hour(F.col("changed_at")).alias("hour")).agg(
        F.count(F.when(F.col("change") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("change") == "expire", 1)).alias("expiries"))

# DuckDB reference SQL over the landed purchase table (view purchase_feed).
_WRITES_CTE = f"""WITH d AS ({duckdb_decoded_sql('purchase_feed')}),
    writes AS (SELECT * FROM d WHERE uid IS NOT NULL)
"""

LATEST_PER_KEY_TTL_SQL = _WRITES_CTE + """
SELECT uid, log_partition, log_offset, written_at, event_time AS purchase_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY written_at DESC, log_partition DESC, log_offset DESC) AS rn
  FROM writes WHERE written_at <= TIMESTAMPTZ '2025-03-08 12:00:00+00')
WHERE rn = 1 AND TIMESTAMPTZ '2025-03-08 12:00:00+00' < written_at + INTERVAL 5400 SECOND
"""

PURCHASE_STORE_SQL = _WRITES_CTE + """,
    horizon AS (SELECT max(written_at) AS as_of FROM purchase_feed)
SELECT 'BUY_' || uid AS store_key, uid, value, written_at, written_at + INTERVAL 5400 SECOND AS expires_at FROM (
  SELECT w.*, h.as_of, row_number() OVER (PARTITION BY uid ORDER BY written_at DESC, log_partition DESC,
                                          log_offset DESC) AS rn
  FROM writes w, horizon h WHERE w.written_at <= h.as_of)
WHERE rn = 1 AND as_of < written_at + INTERVAL 5400 SECOND
"""

STORE_CHANGES_SQL = _WRITES_CTE + """,
    horizon AS (SELECT max(written_at) AS h FROM purchase_feed),
    ordered AS (SELECT *, lead(written_at) OVER (PARTITION BY uid ORDER BY written_at, log_partition, log_offset) AS next_w
                FROM writes)
SELECT uid, 'upsert' AS change, written_at AS changed_at, value FROM writes
UNION ALL
SELECT uid, 'expire', written_at + INTERVAL 5400 SECOND, NULL FROM ordered, horizon
WHERE (next_w IS NULL OR next_w >= written_at + INTERVAL 5400 SECOND) AND written_at + INTERVAL 5400 SECOND <= h
"""

STORE_EXPIRY_COUNTS_SQL = f"""
SELECT date_trunc('hour', changed_at) AS hour, count(*) FILTER (WHERE change = 'upsert') AS upserts,
       count(*) FILTER (WHERE change = 'expire') AS expiries
FROM ({STORE_CHANGES_SQL}) GROUP BY 1
"""
