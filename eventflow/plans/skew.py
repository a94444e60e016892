"""Key skew of the event feeds: how much of a day's traffic its busiest user holds.

A user who holds a large share of a day's clicks or purchases makes one join key and one time
bucket heavy.  Watching the share per day shows when that happens, before the jobs slow down.
Both steps are combining aggregations (per user and day, then per day), so the busiest user
costs one partial row per task, never a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.times import utc_date
from eventflow.plans.events import CLICKS, PURCHASES, decoded, distinct_messages, duckdb_inputs_sql
from eventflow.sources.landed import CLICK_TOPIC


def busiest_user_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed (``click`` or ``purchase``) and UTC day of the event time: messages, distinct
    users, the busiest user (most messages; ties go to the smallest uid), that user's messages
    and their share of the day.  Decoded messages only; copies of a message count once."""
    clicks = distinct_messages(decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC])).select(
        F.lit("click").alias("feed"), utc_date(F.col("event_time")).alias("day"), "uid")
    purchases = distinct_messages(decoded(spark, tables_dir, PURCHASES)).select(
        F.lit("purchase").alias("feed"), utc_date(F.col("event_time")).alias("day"), "uid")
    per_user = clicks.unionByName(purchases).groupBy("feed", "day", "uid").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_user.groupBy("feed", "day").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("users"),
        F.min_by("uid", F.struct(-F.col("n"), F.col("uid"))).alias("busiest_uid"),
        F.max("n").alias("busiest_messages"))
    return per_day.select("feed", "day", "messages", "users", "busiest_uid", "busiest_messages",
                          (F.col("busiest_messages") / F.col("messages")).alias("busiest_share"))


# DuckDB reference SQL over the landed tables (views click_feed and purchase_feed).
BUSIEST_USER_SHARE_SQL = f"""WITH {duckdb_inputs_sql()},
    msgs AS (SELECT 'click' AS feed, CAST(click_time AT TIME ZONE 'UTC' AS DATE) AS day, uid FROM clicks
             UNION ALL
             SELECT 'purchase', CAST(purchase_time AT TIME ZONE 'UTC' AS DATE), uid FROM purchases),
    per_user AS (SELECT feed, day, uid, count(*) AS n FROM msgs GROUP BY feed, day, uid),
    totals AS (SELECT feed, day, CAST(sum(n) AS BIGINT) AS messages, count(*) AS users FROM per_user GROUP BY feed, day),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY feed, day ORDER BY n DESC, uid) AS rn FROM per_user)
SELECT t.feed, t.day, t.messages, t.users, r.uid AS busiest_uid, r.n AS busiest_messages,
       r.n / t.messages AS busiest_share
FROM totals t JOIN ranked r ON r.feed = t.feed AND r.day = t.day AND r.rn = 1
"""
