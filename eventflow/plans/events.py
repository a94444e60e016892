"""Shared preparation of click and purchase messages and the job's constants.

Decoding rules: a body is one JSON object (unquoted names allowed) with a string ``uid``
(exact text, empty allowed) and a string ``time`` read as ``y-M-d H:m:s`` in UTC.  ``procode``
is its string value or null and never influences a decision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.json_events import with_decoded_body
from eventflow.functions.once import with_columns_once
from eventflow.functions.times import parse_event_time, utc_instant
from eventflow.sources.landed import MESSAGE_KEY, read_messages, table_path
from eventflow.sources.spread import spread

# Constants of the abandoned-click job.
STORE_TTL_SECONDS = 5400      # a stored purchase expires 5400 s after it was written
TIMEOUT_MINUTES = 60          # a click older than 60 whole minutes is abandoned without lookup
BAND_BEFORE_SECONDS = 5400    # steady state: a purchase up to 90 min before the click saves it
BAND_AFTER_SECONDS = 3660     # ... or up to 61 min after it
DEFAULT_AS_OF = "2025-03-08 12:00:00"

CLICKS = "click_feed"
PURCHASES = "purchase_feed"


def seconds(n: int) -> Column:
    return F.make_interval(secs=F.lit(n))


def instant(value) -> Column:
    """A UTC timestamp literal from text, a datetime or an existing Column."""
    if isinstance(value, Column):
        return value
    return utc_instant(value)


def load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spread(read_messages(spark, table_path(tables_dir, table)), *MESSAGE_KEY)


def decode_events(messages: DataFrame) -> DataFrame:
    """Add ``is_object``, ``uid``, ``procode``, ``time_text``, ``event_time`` and ``decoded``
    (a string uid and a valid time)."""
    d = with_decoded_body(messages).withColumnRenamed("time", "time_text")
    timed = with_columns_once(d, {"event_time": parse_event_time(F.col("time_text"))})
    return timed.withColumn("decoded", F.col("uid").isNotNull() & F.col("event_time").isNotNull())


def decoded(spark: SparkSession, tables_dir: str, table: str, topics=None) -> DataFrame:
    """Messages of ``table`` (optionally only ``topics``) that decode fully."""
    m = load(spark, tables_dir, table)
    if topics:
        m = m.where(F.col("topic").isin(list(topics)))
    return decode_events(m).where(F.col("decoded"))


def max_written_at(spark: SparkSession, tables_dir: str, *tables: str) -> dt.datetime:
    """The latest ``written_at`` over the given tables (a single scalar)."""
    frames = [load(spark, tables_dir, t).select("written_at") for t in tables]
    allw = frames[0]
    for f in frames[1:]:
        allw = allw.unionByName(f)
    return allw.agg(F.max("written_at")).first()[0]


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: copies share ``(topic, log_partition, log_offset)``."""
    return df.dropDuplicates(MESSAGE_KEY)


def duckdb_decoded_sql(table: str, where: str = "TRUE") -> str:
    """DuckDB reference SQL (a CTE body) decoding ``table`` the same way, for tests.

    Unquoted field names are quoted with a pattern before DuckDB's strict JSON parser reads the
    body; a field counts only when its JSON type is a string.
    """
    return f"""
    SELECT x.*, {duckdb_event_time_sql('x.time_text')} AS event_time FROM (
    SELECT m.*, obj,
           CASE WHEN json_type(obj, '$.uid') = 'VARCHAR' THEN json_extract_string(obj, '$.uid') END AS uid,
           CASE WHEN json_type(obj, '$.procode') = 'VARCHAR' THEN json_extract_string(obj, '$.procode') END AS procode,
           CASE WHEN json_type(obj, '$.time') = 'VARCHAR' THEN json_extract_string(obj, '$.time') END AS time_text
    FROM (
      SELECT t.*, CASE WHEN json_valid(q) AND json_type(q) = 'OBJECT' THEN q END AS obj
      FROM (SELECT DISTINCT * FROM {table} WHERE {where}) t,
           LATERAL (SELECT regexp_replace(t.value, '([{{,][ \\t\\n\\r]*)([A-Za-z_$][A-Za-z0-9_$]*)[ \\t\\n\\r]*:',
                                          '\\1"\\2":', 'g') AS q) l
    ) m) x
    """


def duckdb_event_time_sql(col: str) -> str:
    """DuckDB expression parsing ``y-M-d H:m:s`` text in ``col`` as a UTC instant."""
    parts = f"string_split_regex({col}, '[- :]')"
    return f"""CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        AND CAST({parts}[4] AS INT) <= 23 AND CAST({parts}[5] AS INT) <= 59 AND CAST({parts}[6] AS INT) <= 59
      THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST({parts}[1] AS INT), CAST({parts}[2] AS INT),
             CAST({parts}[3] AS INT), CAST({parts}[4] AS INT), CAST({parts}[5] AS INT), CAST({parts}[6] AS INT)),
             '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END"""


def duckdb_minutes_sql(start: str, end: str) -> str:
    """DuckDB expression: whole minutes from ``start`` to ``end`` truncated toward zero."""
    diff = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(sign({diff}) * (abs({diff}) // 60000000))"


def duckdb_inputs_sql() -> str:
    """CTEs ``clicks`` (decoded BPE_CLICK messages), ``retry_clicks`` (both click topics) and
    ``purchases`` (decoded purchase messages), for reference SQL."""
    return f"""
    dc AS ({duckdb_decoded_sql('click_feed')}),
    clicks AS (SELECT topic, log_partition, log_offset, written_at, uid, procode, event_time AS click_time, value
               FROM dc WHERE topic = 'BPE_CLICK' AND uid IS NOT NULL AND event_time IS NOT NULL),
    all_clicks AS (SELECT topic, log_partition, log_offset, written_at, uid, procode, event_time AS click_time, value
               FROM dc WHERE uid IS NOT NULL AND event_time IS NOT NULL),
    dp AS ({duckdb_decoded_sql('purchase_feed')}),
    purchases AS (SELECT log_partition, log_offset, written_at, uid, procode, event_time AS purchase_time, value
                  FROM dp WHERE uid IS NOT NULL AND event_time IS NOT NULL)
    """
