"""The click job's four-outcome rule and its store lookups.

Store at instant ``x``: per uid, the purchase last written at or before ``x`` (ties: larger
log_partition, then log_offset), while ``x < written_at + 5400 s``.  A click is judged at an
instant: ``expired`` when more than 60 whole minutes old (the store is not consulted), else
``pending`` when nothing is stored, else ``late_purchase`` when the stored purchase's time is
more than 60 whole minutes after the click, else ``converted``.  Expired and late clicks go to
the output topic, pending ones to the retry topic, converted ones nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.times import minutes_between, utc_hour
from eventflow.operators.asof import asof_join
from eventflow.operators.store import latest_per_key
from eventflow.plans.events import (
    CLICKS,
    DEFAULT_AS_OF,
    PURCHASES,
    STORE_TTL_SECONDS,
    TIMEOUT_MINUTES,
    decode_events,
    decoded,
    distinct_messages,
    duckdb_inputs_sql,
    duckdb_minutes_sql,
    instant,
    load,
    max_written_at,
    seconds,
)
from eventflow.session import fresh_dir
from eventflow.sinks.topics import written_messages
from eventflow.sources.landed import CLICK_TOPIC, MESSAGE_KEY, OUTPUT_TOPIC, RETRY_TOPIC

STORE_ORDER = ["written_at", "log_partition", "log_offset"]


def outcome(age_min: Column, stored: Column, gap_min: Column) -> Column:
    return (F.when(age_min > TIMEOUT_MINUTES, F.lit("expired"))
            .when(~stored, F.lit("pending"))
            .when(gap_min > TIMEOUT_MINUTES, F.lit("late_purchase"))
            .otherwise(F.lit("converted")))


def destination(outcome_col: Column) -> Column:
    return (F.when(outcome_col.isin("expired", "late_purchase"), F.lit(OUTPUT_TOPIC))
            .when(outcome_col == "pending", F.lit(RETRY_TOPIC)))


def store_at(purchases: DataFrame, as_of: Column, ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """The store as it stands at ``as_of``: one row per uid with the purchase columns."""
    keep = [c for c in purchases.columns if c != "uid"]
    latest = latest_per_key(purchases.where(F.col("written_at") <= as_of), "uid", STORE_ORDER, keep)
    return latest.where(as_of < F.col("written_at") + seconds(ttl_seconds))


def _stored_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir, PURCHASES).select(
        "uid", "written_at", "log_partition", "log_offset",
        F.col("event_time").alias("purchase_time"), "value")


def _clicks(spark: SparkSession, tables_dir: str, topics=(CLICK_TOPIC,), with_value=False) -> DataFrame:
    cols = [*MESSAGE_KEY, "written_at", "uid", F.col("event_time").alias("click_time")]
    if with_value:
        cols.append("value")
    return distinct_messages(decoded(spark, tables_dir, CLICKS, topics).select(*cols))


def judge_at(clicks: DataFrame, purchases: DataFrame, as_of: Column) -> DataFrame:
    """Judge every click at one instant.  Only clicks within the timeout are looked up; the
    (usually much larger) expired part skips the join."""
    age = minutes_between(F.col("click_time"), as_of)
    aged = clicks.withColumn("age_min", age)
    expired = aged.where(F.col("age_min") > TIMEOUT_MINUTES).select(
        "*", F.lit(None).cast("timestamp").alias("purchase_time"),
        F.lit(None).cast("long").alias("gap_min"), F.lit("expired").alias("outcome"))
    store = store_at(purchases, as_of).select("uid", "purchase_time")
    recent = aged.where(~(F.col("age_min") > TIMEOUT_MINUTES)).join(store, "uid", "left")
    gap = minutes_between(F.col("click_time"), F.col("purchase_time"))
    looked_up = recent.select(
        *aged.columns, "purchase_time", gap.alias("gap_min"),
        outcome(F.col("age_min"), F.col("purchase_time").isNotNull(), gap).alias("outcome"))
    return expired.unionByName(looked_up)


def classify_clicks(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every decoded click message with its outcome at ``as_of``."""
    judged = judge_at(_clicks(spark, tables_dir), _stored_purchases(spark, tables_dir), instant(as_of))
    return judged.select("log_partition", "log_offset", "uid", "click_time", "age_min",
                         "purchase_time", "gap_min", "outcome")


def outcome_counts_by_hour(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clicks and distinct users per UTC click hour and outcome at ``as_of``."""
    judged = judge_at(_clicks(spark, tables_dir), _stored_purchases(spark, tables_dir), instant(as_of))
    return judged.groupBy(utc_hour(F.col("click_time")).alias("click_hour"), "outcome").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users"))


def routed_bodies(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each decoded click's body with its destination topic at ``as_of`` (null: dropped)."""
    judged = judge_at(_clicks(spark, tables_dir, with_value=True),
                      _stored_purchases(spark, tables_dir), instant(as_of))
    return judged.withColumn("destination", destination(F.col("outcome")))


def route_by_verdict(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clicks within the timeout that are routed: retry topic when nothing is stored, output
    topic when the stored purchase is over 60 minutes away.  Converted clicks are dropped."""
    routed = routed_bodies(spark, tables_dir, as_of=as_of)
    return (routed.where((F.col("outcome") != "expired") & F.col("destination").isNotNull())
                  .select("log_partition", "log_offset", "destination", "value"))


def topic_messages(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The messages the click job writes at ``as_of``: topic, source position and body."""
    routed = routed_bodies(spark, tables_dir, as_of=as_of).where(F.col("destination").isNotNull())
    return routed.select(F.col("destination").alias("topic"),
                         F.col("log_partition").alias("source_log_partition"),
                         F.col("log_offset").alias("source_log_offset"), "value")


def topic_sink(spark: SparkSession, tables_dir: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write those messages to new topic folders and return what was written."""
    return written_messages(topic_messages(spark, tables_dir, as_of=as_of), fresh_dir(spark, "click-topics"))


def _uid_messages(spark: SparkSession, tables_dir: str, table: str, topics=None) -> DataFrame:
    """Messages whose body is a JSON object with a string uid (time not checked)."""
    m = load(spark, tables_dir, table)
    if topics:
        m = m.where(F.col("topic").isin(list(topics)))
    return decode_events(m).where(F.col("uid").isNotNull())


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with its user's last-written purchase message (no time condition).

    The purchase side is reduced to one row per uid by a partial aggregate before the join; a
    hot uid on the click side is split by adaptive skew-join handling.
    """
    clicks = distinct_messages(_uid_messages(spark, tables_dir, CLICKS, [CLICK_TOPIC])
                               .select(*MESSAGE_KEY, "uid"))
    purchases = _uid_messages(spark, tables_dir, PURCHASES).select(
        "uid", "written_at", "log_partition", "log_offset", "value")
    latest = latest_per_key(purchases, "uid", STORE_ORDER, ["written_at", "log_partition", "log_offset", "value"])
    latest = latest.select("uid", F.col("log_partition").alias("purchase_log_partition"),
                           F.col("log_offset").alias("purchase_log_offset"),
                           F.col("written_at").alias("purchase_written_at"),
                           F.col("value").alias("purchase_value"))
    return clicks.join(latest, "uid", "left").select(
        "log_partition", "log_offset", "uid", "purchase_log_partition", "purchase_log_offset",
        "purchase_written_at", "purchase_value")


def asof_join_ttl(spark: SparkSession, tables_dir: str, *, ttl_seconds: int = STORE_TTL_SECONDS,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Each decoded click with the purchase its user's store held at the click's event time."""
    clicks = decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC]).select(
        *MESSAGE_KEY, "uid", F.col("event_time").alias("click_time"))
    purchases = _uid_messages(spark, tables_dir, PURCHASES).select(
        "uid", F.col("written_at").alias("purchase_written_at"),
        F.col("log_partition").alias("purchase_log_partition"),
        F.col("log_offset").alias("purchase_log_offset"), F.col("value").alias("purchase_value"))
    matched = asof_join(
        clicks, purchases, key="uid", left_time="click_time", right_time="purchase_written_at",
        payload=["purchase_value"], tie_breakers=["purchase_log_partition", "purchase_log_offset"],
        direction="backward", inclusive=True, left_id=MESSAGE_KEY,
        bucket_seconds=bucket_seconds or ttl_seconds, max_gap_seconds=ttl_seconds,
    )
    live = F.col("click_time") < F.col("match.purchase_written_at") + seconds(ttl_seconds)
    m = F.when(live, F.col("match"))
    return matched.select(
        "log_partition", "log_offset", "uid", "click_time",
        m.getField("purchase_log_partition").alias("purchase_log_partition"),
        m.getField("purchase_log_offset").alias("purchase_log_offset"),
        m.getField("purchase_written_at").alias("purchase_written_at"),
        m.getField("purchase_value").alias("purchase_value"))


def judge_on_arrival(clicks: DataFrame, purchases: DataFrame, *, ttl_seconds: int = STORE_TTL_SECONDS,
                     bucket_seconds: int | None = None) -> DataFrame:
    """Judge each click at its own ``written_at`` against the store at that instant.

    ``clicks``: message key, ``written_at``, ``uid``, ``click_time`` (+ any payload such as
    ``value``).  ``purchases``: ``uid``, ``written_at``, ``log_partition``, ``log_offset``,
    ``purchase_time``.  Output adds ``judged_at``, ``age_min``, ``gap_min``, ``outcome`` and
    ``destination``; repeated click rows are dropped in the same pass.
    """
    p = purchases.select("uid", F.col("written_at").alias("p_written_at"),
                         F.col("log_partition").alias("p_log_partition"),
                         F.col("log_offset").alias("p_log_offset"), "purchase_time")
    matched = asof_join(
        clicks, p, key="uid", left_time="written_at", right_time="p_written_at",
        payload=["purchase_time"], tie_breakers=["p_log_partition", "p_log_offset"],
        direction="backward", inclusive=True, left_id=MESSAGE_KEY,
        bucket_seconds=bucket_seconds or ttl_seconds, max_gap_seconds=ttl_seconds,
    )
    live = F.col("written_at") < F.col("match.p_written_at") + seconds(ttl_seconds)
    age = minutes_between(F.col("click_time"), F.col("written_at"))
    stored_time = F.when(live, F.col("match.purchase_time"))
    expired = age > TIMEOUT_MINUTES
    gap = F.when(~expired, minutes_between(F.col("click_time"), stored_time))
    oc = outcome(age, stored_time.isNotNull(), gap)
    return matched.select(*clicks.columns, F.col("written_at").alias("judged_at"), age.alias("age_min"),
                          gap.alias("gap_min"), oc.alias("outcome"), destination(oc).alias("destination"))


def arrival_inputs(spark: SparkSession, tables_dir: str, with_value: bool = False):
    cols = [*MESSAGE_KEY, "written_at", "uid", F.col("event_time").alias("click_time")]
    if with_value:
        cols.append("value")
    clicks = decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC, RETRY_TOPIC]).select(*cols)
    purchases = decoded(spark, tables_dir, PURCHASES).select(
        "uid", "written_at", "log_partition", "log_offset", F.col("event_time").alias("purchase_time"))
    return clicks, purchases


def clicks_judged_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded click message of both click topics judged at its arrival."""
    clicks, purchases = arrival_inputs(spark, tables_dir)
    return judge_on_arrival(clicks, purchases).select(
        "topic", "log_partition", "log_offset", "uid", "click_time", "judged_at", "age_min",
        "gap_min", "outcome", "destination")


def destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour and destination (``dropped`` for converted): click messages."""
    clicks, purchases = arrival_inputs(spark, tables_dir)
    judged = judge_on_arrival(clicks, purchases)
    return judged.groupBy(
        utc_hour(F.col("judged_at")).alias("arrival_hour"),
        F.coalesce(F.col("destination"), F.lit("dropped")).alias("destination"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def decide_pending(clicks: DataFrame, purchases: DataFrame, until: Column, *,
                   ttl_seconds: int = STORE_TTL_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Final outcome and decision instant of each click under the retry loop.

    A click written at ``w`` is re-examined until the first instant ``x`` in ``[w, until]`` where
    it is over the timeout (``expired``) or the store holds a purchase.  The store is non-empty
    either already at ``w`` or first at the next purchase write after ``w``; the timeout falls
    at ``click_time + 61 min``.  Both lookups are as-of joins.
    """
    p = purchases.select("uid", F.col("written_at").alias("p_written_at"),
                         F.col("log_partition").alias("p_log_partition"),
                         F.col("log_offset").alias("p_log_offset"), "purchase_time")
    common = dict(key="uid", right_time="p_written_at", payload=["purchase_time"],
                  tie_breakers=["p_log_partition", "p_log_offset"], bucket_seconds=bucket_seconds)
    at_w = asof_join(clicks, p, left_time="written_at", direction="backward", inclusive=True,
                     left_id=MESSAGE_KEY, match="at_w", max_gap_seconds=ttl_seconds, **common)
    both = asof_join(at_w, p, left_time="written_at", direction="forward", inclusive=False,
                     match="next_w", **common)
    w = F.col("written_at")
    t = F.col("click_time")
    timeout_at = t + seconds((TIMEOUT_MINUTES + 1) * 60)
    held = F.when(w < F.col("at_w.p_written_at") + seconds(ttl_seconds), F.col("at_w.purchase_time"))
    next_write = F.col("next_w.p_written_at")

    def bought(purchase_time: Column) -> Column:
        late = minutes_between(t, purchase_time) > TIMEOUT_MINUTES
        return F.when(late, F.lit("late_purchase")).otherwise(F.lit("converted"))

    age_w = minutes_between(t, w)
    decided_outcome = (
        F.when(w > until, F.lit("pending"))
        .when(age_w > TIMEOUT_MINUTES, F.lit("expired"))
        .when(held.isNotNull(), bought(held))
        .when(next_write.isNotNull() & (next_write < timeout_at) & (next_write <= until),
              bought(F.col("next_w.purchase_time")))
        .when(timeout_at <= until, F.lit("expired"))
        .otherwise(F.lit("pending")))
    decided_at = (
        F.when(w > until, F.lit(None).cast("timestamp"))
        .when(age_w > TIMEOUT_MINUTES, w)
        .when(held.isNotNull(), w)
        .when(next_write.isNotNull() & (next_write < timeout_at) & (next_write <= until), next_write)
        .when(timeout_at <= until, timeout_at))
    return both.select(*clicks.columns, decided_outcome.alias("outcome"), decided_at.alias("decided_at"))


def retry_pending_clicks(spark: SparkSession, tables_dir: str, *, until=None) -> DataFrame:
    """Final outcome and decision time of every decoded new click under the retry loop."""
    if until is None:
        until = max_written_at(spark, tables_dir, CLICKS, PURCHASES)
    clicks = decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC]).select(
        *MESSAGE_KEY, "written_at", "uid", F.col("event_time").alias("click_time"))
    purchases = decoded(spark, tables_dir, PURCHASES).select(
        "uid", "written_at", "log_partition", "log_offset", F.col("event_time").alias("purchase_time"))
    decided = decide_pending(clicks, purchases, instant(until))
    return decided.select("log_partition", "log_offset", "uid", "click_time", "outcome", "decided_at")


# DuckDB reference SQL over the landed tables (views click_feed and purchase_feed).
_AS_OF_SQL = "TIMESTAMPTZ '2025-03-08 12:00:00+00'"

_JUDGED_AT_AS_OF_CTE = f"""WITH {duckdb_inputs_sql()},
    store AS (
      SELECT uid, purchase_time FROM (
        SELECT *, row_number() OVER (PARTITION BY uid ORDER BY written_at DESC, log_partition DESC,
                                     log_offset DESC) AS rn
        FROM purchases WHERE written_at <= {_AS_OF_SQL}) s
      WHERE rn = 1 AND {_AS_OF_SQL} < written_at + INTERVAL 5400 SECOND),
    aged AS (SELECT k.*, {duckdb_minutes_sql('k.click_time', _AS_OF_SQL)} AS age_min FROM clicks k),
    judged AS (
      SELECT a.*, CASE WHEN a.age_min > 60 THEN NULL ELSE s.purchase_time END AS p_time,
             CASE WHEN a.age_min > 60 THEN NULL ELSE {duckdb_minutes_sql('a.click_time', 's.purchase_time')} END AS gap_min,
             CASE WHEN a.age_min > 60 THEN 'expired' WHEN s.uid IS NULL THEN 'pending'
                  WHEN {duckdb_minutes_sql('a.click_time', 's.purchase_time')} > 60 THEN 'late_purchase'
                  ELSE 'converted' END AS outcome
      FROM aged a LEFT JOIN store s ON a.uid = s.uid)
"""

CLASSIFY_CLICKS_SQL = _JUDGED_AT_AS_OF_CTE + """
SELECT log_partition, log_offset, uid, click_time, age_min, p_time AS purchase_time, gap_min, outcome FROM judged
"""

OUTCOME_COUNTS_BY_HOUR_SQL = _JUDGED_AT_AS_OF_CTE + """
SELECT date_trunc('hour', click_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS click_hour, outcome,
       count(*) AS clicks, count(DISTINCT uid) AS users
FROM judged GROUP BY 1, 2
"""

ROUTE_BY_VERDICT_SQL = _JUDGED_AT_AS_OF_CTE + """
SELECT log_partition, log_offset,
       CASE WHEN outcome = 'pending' THEN 'BPE_CYCLE' ELSE 'BPE_OUTPUT' END AS destination, value
FROM judged WHERE outcome IN ('pending', 'late_purchase')
"""

TOPIC_SINK_SQL = _JUDGED_AT_AS_OF_CTE + """
SELECT CASE WHEN outcome = 'pending' THEN 'BPE_CYCLE' ELSE 'BPE_OUTPUT' END AS topic,
       log_partition AS source_log_partition, log_offset AS source_log_offset, value
FROM judged WHERE outcome <> 'converted'
"""

_UID_MESSAGES_CTE = f"""WITH {duckdb_inputs_sql()},
    uid_clicks AS (SELECT * FROM dc WHERE topic = 'BPE_CLICK' AND uid IS NOT NULL),
    uid_purchases AS (SELECT * FROM dp WHERE uid IS NOT NULL)
"""

LOOKUP_JOIN_SQL = _UID_MESSAGES_CTE + """
SELECT c.log_partition, c.log_offset, c.uid, p.log_partition AS purchase_log_partition,
       p.log_offset AS purchase_log_offset, p.written_at AS purchase_written_at, p.value AS purchase_value
FROM uid_clicks c LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY written_at DESC, log_partition DESC,
                                               log_offset DESC) AS rn FROM uid_purchases) WHERE rn = 1) p
ON c.uid = p.uid
"""

ASOF_JOIN_TTL_SQL = _UID_MESSAGES_CTE + """
SELECT log_partition, log_offset, uid, click_time,
       CASE WHEN live THEN p_part END AS purchase_log_partition, CASE WHEN live THEN p_off END AS purchase_log_offset,
       CASE WHEN live THEN p_w END AS purchase_written_at, CASE WHEN live THEN p_value END AS purchase_value
FROM (
  SELECT c.log_partition, c.log_offset, c.uid, c.click_time, p.log_partition AS p_part, p.log_offset AS p_off,
         p.written_at AS p_w, p.value AS p_value, c.click_time < p.written_at + INTERVAL 5400 SECOND AS live,
         row_number() OVER (PARTITION BY c.topic, c.log_partition, c.log_offset
                            ORDER BY p.written_at DESC NULLS LAST, p.log_partition DESC, p.log_offset DESC) AS rn
  FROM clicks c LEFT JOIN uid_purchases p ON c.uid = p.uid AND p.written_at <= c.click_time)
WHERE rn = 1
"""

ABANDONED_CLICK_JOB_SQL = f"""WITH {duckdb_inputs_sql()},
    looked AS (
      SELECT c.*, p.purchase_time AS p_time, p.written_at AS p_w,
             row_number() OVER (PARTITION BY c.topic, c.log_partition, c.log_offset
                                ORDER BY p.written_at DESC NULLS LAST, p.log_partition DESC, p.log_offset DESC) AS rn
      FROM all_clicks c LEFT JOIN purchases p ON c.uid = p.uid AND p.written_at <= c.written_at),
    judged AS (
      SELECT *, {duckdb_minutes_sql('click_time', 'written_at')} AS age_min,
             CASE WHEN p_w IS NOT NULL AND written_at < p_w + INTERVAL 5400 SECOND THEN p_time END AS stored
      FROM looked WHERE rn = 1),
    decided AS (
      SELECT *, CASE WHEN age_min > 60 THEN NULL ELSE {duckdb_minutes_sql('click_time', 'stored')} END AS gap_min,
             CASE WHEN age_min > 60 THEN 'expired' WHEN stored IS NULL THEN 'pending'
                  WHEN {duckdb_minutes_sql('click_time', 'stored')} > 60 THEN 'late_purchase' ELSE 'converted' END AS outcome
      FROM judged)
SELECT topic, log_partition, log_offset, uid, click_time, written_at AS judged_at, age_min, gap_min, outcome,
       CASE WHEN outcome IN ('expired', 'late_purchase') THEN 'BPE_OUTPUT'
            WHEN outcome = 'pending' THEN 'BPE_CYCLE' END AS destination
FROM decided
"""

STREAM_DESTINATION_COUNTS_SQL = f"""WITH j AS ({ABANDONED_CLICK_JOB_SQL})
SELECT date_trunc('hour', judged_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS arrival_hour,
       coalesce(destination, 'dropped') AS destination, count(*) AS messages
FROM j GROUP BY 1, 2
"""

_M = duckdb_minutes_sql
RETRY_PENDING_CLICKS_SQL = f"""WITH {duckdb_inputs_sql()},
    horizon AS (SELECT max(written_at) AS u FROM (SELECT written_at FROM click_feed
                                                 UNION ALL SELECT written_at FROM purchase_feed)),
    at_w AS (
      SELECT c.*, p.purchase_time AS held_time, p.written_at AS held_w,
             row_number() OVER (PARTITION BY c.topic, c.log_partition, c.log_offset
                                ORDER BY p.written_at DESC NULLS LAST, p.log_partition DESC, p.log_offset DESC) AS rn
      FROM clicks c LEFT JOIN purchases p ON c.uid = p.uid AND p.written_at <= c.written_at),
    next_w AS (
      SELECT c.topic, c.log_partition, c.log_offset, p.purchase_time AS next_time, p.written_at AS next_at,
             row_number() OVER (PARTITION BY c.topic, c.log_partition, c.log_offset
                                ORDER BY p.written_at ASC NULLS LAST, p.log_partition DESC, p.log_offset DESC) AS rn
      FROM clicks c LEFT JOIN purchases p ON c.uid = p.uid AND p.written_at > c.written_at),
    j AS (
      SELECT a.*, n.next_time, n.next_at, h.u,
             CASE WHEN a.held_w IS NOT NULL AND a.written_at < a.held_w + INTERVAL 5400 SECOND THEN a.held_time END AS held,
             a.click_time + INTERVAL 3660 SECOND AS timeout_at
      FROM at_w a JOIN next_w n USING (topic, log_partition, log_offset), horizon h
      WHERE a.rn = 1 AND n.rn = 1)
SELECT log_partition, log_offset, uid, click_time,
  CASE WHEN written_at > u THEN 'pending'
       WHEN {_M('click_time', 'written_at')} > 60 THEN 'expired'
       WHEN held IS NOT NULL THEN CASE WHEN {_M('click_time', 'held')} > 60 THEN 'late_purchase' ELSE 'converted' END
       WHEN next_at IS NOT NULL AND next_at < timeout_at AND next_at <= u
         THEN CASE WHEN {_M('click_time', 'next_time')} > 60 THEN 'late_purchase' ELSE 'converted' END
       WHEN timeout_at <= u THEN 'expired'
       ELSE 'pending' END AS outcome,
  CASE WHEN written_at > u THEN NULL
       WHEN {_M('click_time', 'written_at')} > 60 THEN written_at
       WHEN held IS NOT NULL THEN written_at
       WHEN next_at IS NOT NULL AND next_at < timeout_at AND next_at <= u THEN next_at
       WHEN timeout_at <= u THEN timeout_at END AS decided_at
FROM j
"""
