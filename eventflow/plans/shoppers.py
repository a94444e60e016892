"""What clicks lead to, and whether shoppers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.times import utc_date
from eventflow.operators.asof import asof_join
from eventflow.plans.events import (
    BAND_AFTER_SECONDS,
    CLICKS,
    PURCHASES,
    decoded,
    distinct_messages,
    duckdb_inputs_sql,
)
from eventflow.sources.landed import CLICK_TOPIC


def purchase_attribution(spark: SparkSession, tables_dir: str, *, within_seconds: int = BAND_AFTER_SECONDS) -> DataFrame:
    """Each purchase beside the same user's last click less than ``within_seconds`` before it.

    A click at the instant of the purchase counts.  Purchases without such a click have null click columns.
    """
    purchases = distinct_messages(decoded(spark, tables_dir, PURCHASES)).select(
        "log_partition", "log_offset", "uid", F.col("event_time").alias("purchase_time"), "procode")
    clicks = decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC]).select(
        "uid", F.col("log_partition").alias("click_log_partition"), F.col("log_offset").alias("click_log_offset"),
        F.col("event_time").alias("click_time"), F.col("procode").alias("click_procode"))
    joined = asof_join(purchases, clicks, key="uid", left_time="purchase_time", right_time="click_time",
                       tie_breakers=["click_log_partition", "click_log_offset"], payload=["click_procode"],
                       bucket_seconds=within_seconds, max_gap_seconds=within_seconds, match="click")
    gap = F.unix_seconds("purchase_time") - F.unix_seconds("click.click_time")
    click = F.when(gap < within_seconds, F.col("click"))
    return joined.withColumn("click", click).select(
        *purchases.columns, "click.click_log_partition", "click.click_log_offset", "click.click_time", "click.click_procode",
        gap.alias("gap_s"))


def retention(events: DataFrame) -> DataFrame:
    """Per day on which users were first seen and days since: how many were active, and how many bought.

    ``events`` has ``uid, event_time, is_purchase``.  A user is reduced to the set of their days before
    the shuffle, however many events they have.
    """
    day = utc_date(F.col("event_time"))
    users = events.groupBy("uid").agg(F.collect_set(day).alias("active"), F.collect_set(F.when(F.col("is_purchase"), day)).alias("bought"))
    days = users.select(F.array_min("active").alias("cohort_date"), "bought", F.explode("active").alias("day"))
    counts = days.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if(F.array_contains("bought", F.col("day"))).alias("buyers"))
    # Every user of a cohort is active on its first day.
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return counts.select("cohort_date", "days_later", cohort.alias("cohort_users"), "active_users", "buyers")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of all users in the landed clicks and purchases."""
    clicks = decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC]).select("uid", "event_time", F.lit(False).alias("is_purchase"))
    purchases = decoded(spark, tables_dir, PURCHASES).select("uid", "event_time", F.lit(True).alias("is_purchase"))
    return retention(clicks.unionByName(purchases))


# DuckDB reference SQL over the landed tables.
PURCHASE_ATTRIBUTION_SQL = f"""WITH {duckdb_inputs_sql()},
pairs AS (
  SELECT p.log_partition, p.log_offset, c.log_partition AS cp, c.log_offset AS co, c.click_time, c.procode AS click_procode,
         row_number() OVER (PARTITION BY p.log_partition, p.log_offset
                            ORDER BY c.click_time DESC, c.log_partition DESC, c.log_offset DESC) AS n
  FROM purchases p JOIN clicks c ON c.uid = p.uid AND c.click_time <= p.purchase_time
                                AND c.click_time > p.purchase_time - INTERVAL 3660 SECOND)
SELECT p.log_partition, p.log_offset, p.uid, p.purchase_time, p.procode, cp AS click_log_partition, co AS click_log_offset,
       click_time, click_procode, CAST(epoch(p.purchase_time) - epoch(click_time) AS BIGINT) AS gap_s
FROM purchases p LEFT JOIN pairs q ON q.log_partition = p.log_partition AND q.log_offset = p.log_offset AND n = 1
"""

USER_RETENTION_SQL = f"""WITH {duckdb_inputs_sql()},
e AS (SELECT uid, CAST(click_time AT TIME ZONE 'UTC' AS DATE) AS day, 0 AS bought FROM clicks
      UNION ALL SELECT uid, CAST(purchase_time AT TIME ZONE 'UTC' AS DATE), 1 FROM purchases),
d AS (SELECT uid, day, max(bought) AS bought FROM e GROUP BY uid, day),
f AS (SELECT *, min(day) OVER (PARTITION BY uid) AS cohort_date FROM d),
s AS (SELECT cohort_date, count(DISTINCT uid) AS cohort_users FROM f GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, CAST(sum(bought) AS BIGINT) AS buyers
FROM f JOIN s USING (cohort_date) GROUP BY cohort_date, day
"""
