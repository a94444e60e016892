"""Visits: each user's clicks and purchases, cut where the user is away for an hour.

A user's events are cut into visits within each hour first.  Those partial visits are few, however
many events the user has, and are then joined across hours.  A busy user is thus spread over as
many tasks as their busy hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.events import (
    BAND_AFTER_SECONDS,
    CLICKS,
    PURCHASES,
    decoded,
    distinct_messages,
    duckdb_inputs_sql,
)
from eventflow.sources.landed import CLICK_TOPIC


def sessions(events: DataFrame, gap_seconds: int = BAND_AFTER_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """``uid, session_start, session_end, clicks, purchases, products`` for each visit.

    ``events`` has ``uid, event_time, is_click, procode``.  A visit ends where the next event is
    ``gap_seconds`` or more later.  Products are the distinct ones clicked.
    """
    def starts(time: str, last: str, order: Window) -> Column:
        before = F.lag(last).over(order)
        return (before.isNull() | (F.unix_seconds(time) - F.unix_seconds(before) >= gap_seconds)).cast("int")

    in_bucket = Window.partitionBy("uid", "bucket").orderBy("event_time")
    partial = (events.withColumn("bucket", F.floor(F.unix_seconds("event_time") / bucket_seconds))
               .withColumn("new", starts("event_time", "event_time", in_bucket))
               # Events at one instant are in one visit, whatever their order.
               .withColumn("part", F.sum("new").over(in_bucket.rangeBetween(Window.unboundedPreceding, 0)))
               .groupBy("uid", "bucket", "part").agg(
                   F.min("event_time").alias("start"), F.max("event_time").alias("end"),
                   F.count(F.when(F.col("is_click"), 1)).alias("clicks"), F.count(F.when(~F.col("is_click"), 1)).alias("purchases"),
                   F.collect_set(F.when(F.col("is_click"), F.col("procode"))).alias("products")))
    by_user = Window.partitionBy("uid").orderBy("start")
    whole = (partial.withColumn("new", starts("start", "end", by_user))
             .withColumn("session_start", F.last(F.when(F.col("new") == 1, F.col("start")), ignorenulls=True).over(
                 by_user.rowsBetween(Window.unboundedPreceding, 0)))
             .select("uid", "session_start", "end", "clicks", "purchases", F.posexplode_outer("products").alias("i", "product")))
    once = F.coalesce("i", F.lit(0)) == 0
    return whole.groupBy("uid", "session_start").agg(
        F.max("end").alias("session_end"), F.sum(F.when(once, F.col("clicks")).otherwise(0)).alias("clicks"),
        F.sum(F.when(once, F.col("purchases")).otherwise(0)).alias("purchases"),
        F.count_distinct("product").alias("products"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit in the landed clicks and purchases."""
    clicks = distinct_messages(decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC])).withColumn("is_click", F.lit(True))
    purchases = distinct_messages(decoded(spark, tables_dir, PURCHASES)).withColumn("is_click", F.lit(False))
    cols = ["uid", "event_time", "is_click", "procode"]
    return sessions(clicks.select(*cols).unionByName(purchases.select(*cols)))


# DuckDB reference SQL over the landed tables.
USER_SESSIONS_SQL = f"""WITH {duckdb_inputs_sql()},
e AS (SELECT uid, click_time AS t, 1 AS c, procode FROM clicks UNION ALL SELECT uid, purchase_time, 0, NULL FROM purchases),
m AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY uid ORDER BY t) < INTERVAL 3660 SECOND THEN 0 ELSE 1 END AS new FROM e),
s AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM m)
SELECT uid, min(t) AS session_start, max(t) AS session_end, CAST(sum(c) AS BIGINT) AS clicks,
       CAST(sum(1 - c) AS BIGINT) AS purchases, count(DISTINCT procode) AS products
FROM s GROUP BY uid, n
"""
