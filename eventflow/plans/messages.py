"""Message-level views of the landed topics: decoding, event times, arrival lags and quality
counts.  Every view counts a message once even when the landing stored it twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.times import minutes_between, utc_date, utc_hour
from eventflow.plans.events import (
    CLICKS,
    DEFAULT_AS_OF,
    PURCHASES,
    TIMEOUT_MINUTES,
    decode_events,
    distinct_messages,
    duckdb_decoded_sql,
    duckdb_minutes_sql,
    instant,
    load,
)
from eventflow.sources.landed import CLICK_TOPIC, MESSAGE_KEY, RETRY_TOPIC


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, CLICKS).unionByName(load(spark, tables_dir, PURCHASES))


def decode_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uid, procode and time text of every distinct message, and whether the body is corrupt."""
    d = decode_events(all_messages(spark, tables_dir))
    return distinct_messages(d.select(*MESSAGE_KEY, "uid", "procode", "time_text",
                                      (~F.col("is_object")).alias("corrupt")))


def parse_event_time_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text time of every distinct message and its parsed instant (null when invalid)."""
    d = decode_events(all_messages(spark, tables_dir))
    return distinct_messages(d.select(*MESSAGE_KEY, "time_text", "event_time"))


def minutes_between_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole minutes from event time to arrival for every distinct message with a valid time."""
    d = decode_events(all_messages(spark, tables_dir)).where(F.col("event_time").isNotNull())
    return distinct_messages(d.select(
        *MESSAGE_KEY, "event_time", "written_at",
        minutes_between(F.col("event_time"), F.col("written_at")).alias("lag_min")))


def _timed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_events(load(spark, tables_dir, CLICKS)).where(F.col("event_time").isNotNull())


def minutes_since_view(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each click message's age in whole minutes at ``as_of``."""
    d = _timed_clicks(spark, tables_dir)
    return distinct_messages(d.select(
        *MESSAGE_KEY, F.col("event_time").alias("click_time"),
        minutes_between(F.col("event_time"), instant(as_of)).alias("age_min")))


def route_by_age(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Click messages split at ``as_of``: ``over`` the timeout (output without lookup) or
    ``within`` it (need a lookup)."""
    d = _timed_clicks(spark, tables_dir)
    age = minutes_between(F.col("event_time"), instant(as_of))
    return distinct_messages(d.select(
        *MESSAGE_KEY, age.alias("age_min"),
        F.when(age > TIMEOUT_MINUTES, F.lit("over")).otherwise(F.lit("within")).alias("route"),
        "value"))


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC arrival hour: messages, those without a valid event time, and those
    arriving more than 60 whole minutes after their event time."""
    d = decode_events(all_messages(spark, tables_dir))
    per_message = distinct_messages(d.select(*MESSAGE_KEY, "written_at", "event_time"))
    lag = minutes_between(F.col("event_time"), F.col("written_at"))
    return per_message.groupBy("topic", utc_hour(F.col("written_at")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("undecodable"),
        F.count(F.when(lag > TIMEOUT_MINUTES, 1)).alias("late"),
    )


def duplicate_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC arrival date: messages, null bodies, and repeats of an earlier body.

    Every non-null body is either the first of its ``(topic, body)`` group or a repeat, so
    repeats per day = bodies per day - first bodies per day.  Both sides are plain aggregations
    with map-side combining; a body repeated very often costs no more than any other.
    """
    msgs = distinct_messages(all_messages(spark, tables_dir).select(*MESSAGE_KEY, "written_at", "value"))
    day = utc_date(F.col("written_at")).alias("arrival_date")
    per_day = msgs.groupBy("topic", day).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_bodies"),
        F.count("value").alias("bodies"),
    )
    firsts = (msgs.where(F.col("value").isNotNull())
              .groupBy("topic", "value")
              .agg(F.min(F.struct("written_at", "log_partition", "log_offset")).alias("first"))
              .groupBy("topic", utc_date(F.col("first.written_at")).alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("firsts")))
    return per_day.join(firsts, ["topic", "arrival_date"], "left").select(
        "topic", "arrival_date", "messages", "null_bodies",
        (F.col("bodies") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeats"))


def cycle_resend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click (uid, procode, click time): new-click messages and retry-topic re-sends with
    the span of their arrival times; only clicks re-sent at least once."""
    d = decode_events(load(spark, tables_dir, CLICKS)).where(F.col("decoded"))
    msgs = distinct_messages(d.select(*MESSAGE_KEY, "written_at", "uid", "procode",
                                      F.col("event_time").alias("click_time")))
    resend = F.col("topic") == RETRY_TOPIC
    return msgs.groupBy("uid", "procode", "click_time").agg(
        F.count(F.when(F.col("topic") == CLICK_TOPIC, 1)).alias("clicks"),
        F.count(F.when(resend, 1)).alias("resends"),
        F.min(F.when(resend, F.col("written_at"))).alias("first_resend"),
        F.max(F.when(resend, F.col("written_at"))).alias("last_resend"),
    ).where(F.col("resends") > 0)


# DuckDB reference SQL over the landed tables (views click_feed and purchase_feed).
_ALL_DECODED = f"""WITH d AS ({duckdb_decoded_sql('(SELECT * FROM click_feed UNION ALL SELECT * FROM purchase_feed)')})
"""
_CLICKS_DECODED = f"""WITH d AS ({duckdb_decoded_sql('click_feed')})
"""

DECODE_JSON_EVENTS_SQL = _ALL_DECODED + """
SELECT topic, log_partition, log_offset, uid, procode, time_text, obj IS NULL AS corrupt FROM d
"""

PARSE_EVENT_TIME_SQL = _ALL_DECODED + """
SELECT topic, log_partition, log_offset, time_text, event_time FROM d
"""

MINUTES_BETWEEN_SQL = _ALL_DECODED + f"""
SELECT topic, log_partition, log_offset, event_time, written_at,
       {duckdb_minutes_sql('event_time', 'written_at')} AS lag_min
FROM d WHERE event_time IS NOT NULL
"""

MINUTES_SINCE_SQL = _CLICKS_DECODED + f"""
SELECT topic, log_partition, log_offset, event_time AS click_time,
       {duckdb_minutes_sql('event_time', "TIMESTAMPTZ '2025-03-08 12:00:00+00'")} AS age_min
FROM d WHERE event_time IS NOT NULL
"""

ROUTE_BY_AGE_SQL = _CLICKS_DECODED + f"""
SELECT topic, log_partition, log_offset, age_min, CASE WHEN age_min > 60 THEN 'over' ELSE 'within' END AS route, value
FROM (SELECT *, {duckdb_minutes_sql('event_time', "TIMESTAMPTZ '2025-03-08 12:00:00+00'")} AS age_min
      FROM d WHERE event_time IS NOT NULL)
"""

LATE_ARRIVAL_COUNTS_SQL = _ALL_DECODED + f"""
SELECT topic, date_trunc('hour', written_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS arrival_hour,
       count(*) AS messages, count(*) FILTER (WHERE event_time IS NULL) AS undecodable,
       count(*) FILTER (WHERE {duckdb_minutes_sql('event_time', 'written_at')} > 60) AS late
FROM d GROUP BY 1, 2
"""

DUPLICATE_MESSAGE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM (SELECT * FROM click_feed UNION ALL SELECT * FROM purchase_feed)),
r AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE row_number() OVER (
        PARTITION BY topic, value ORDER BY written_at, log_partition, log_offset) END AS rn FROM m)
SELECT topic, CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_bodies, count(*) FILTER (WHERE rn > 1) AS repeats
FROM r GROUP BY 1, 2
"""

CYCLE_RESEND_COUNTS_SQL = _CLICKS_DECODED + """
SELECT uid, procode, event_time AS click_time,
       count(*) FILTER (WHERE topic = 'BPE_CLICK') AS clicks, count(*) FILTER (WHERE topic = 'BPE_CYCLE') AS resends,
       min(written_at) FILTER (WHERE topic = 'BPE_CYCLE') AS first_resend,
       max(written_at) FILTER (WHERE topic = 'BPE_CYCLE') AS last_resend
FROM d WHERE uid IS NOT NULL AND event_time IS NOT NULL
GROUP BY uid, procode, event_time HAVING count(*) FILTER (WHERE topic = 'BPE_CYCLE') > 0
"""
