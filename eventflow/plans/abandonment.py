"""Abandoned clicks on event time: the steady state of the retry loop.

A click at ``t`` is abandoned when its user has no purchase at ``p`` with
``t - before < p < t + after`` (defaults 5400 s and 3660 s).  Equivalently, the latest purchase
strictly before ``t + after`` is at or before ``t - before`` (or missing); that is one backward
as-of lookup per click, computed by :func:`eventflow.operators.asof_join` without pairing clicks
with purchases and without gathering a user into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.times import minutes_between, utc_date
from eventflow.operators.asof import asof_join
from eventflow.plans.events import (
    BAND_AFTER_SECONDS,
    BAND_BEFORE_SECONDS,
    CLICKS,
    PURCHASES,
    TIMEOUT_MINUTES,
    decoded,
    duckdb_inputs_sql,
    duckdb_minutes_sql,
    seconds,
)
from eventflow.session import fresh_dir
from eventflow.sources.landed import CLICK_TOPIC, MESSAGE_KEY


def flag_abandoned(clicks: DataFrame, purchases: DataFrame, *, before: int = BAND_BEFORE_SECONDS,
                   after: int = BAND_AFTER_SECONDS, bucket_seconds: int | None = None) -> DataFrame:
    """``clicks`` (with ``uid``, ``click_time`` and the message key) once per message, plus a
    boolean ``abandoned``.  ``purchases`` needs ``uid`` and ``purchase_time``."""
    matched = asof_join(
        clicks, purchases.select("uid", "purchase_time"),
        key="uid", left_time=F.col("click_time") + seconds(after), right_time="purchase_time",
        direction="backward", inclusive=False, left_id=MESSAGE_KEY,
        bucket_seconds=bucket_seconds or before + after, max_gap_seconds=before + after,
    )
    saved = F.col("match.purchase_time") > F.col("click_time") - seconds(before)
    return matched.select(*clicks.columns, (~F.coalesce(saved, F.lit(False))).alias("abandoned"))


def clicks_and_purchases(spark: SparkSession, tables_dir: str, click_cols):
    clicks = (decoded(spark, tables_dir, CLICKS, [CLICK_TOPIC])
              .withColumnRenamed("event_time", "click_time").select(*click_cols))
    purchases = (decoded(spark, tables_dir, PURCHASES)
                 .select("uid", F.col("event_time").alias("purchase_time")))
    return clicks, purchases


def abandoned_clicks(spark: SparkSession, tables_dir: str, *, before: int = BAND_BEFORE_SECONDS,
                     after: int = BAND_AFTER_SECONDS, bucket_seconds: int | None = None) -> DataFrame:
    """Every abandoned click message with its body unchanged."""
    cols = ["topic", "log_partition", "log_offset", "uid", "procode", "click_time", "value"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    flagged = flag_abandoned(clicks, purchases, before=before, after=after, bucket_seconds=bucket_seconds)
    return flagged.where("abandoned").select(
        "log_partition", "log_offset", "uid", "procode", "click_time", "value")


def abandoned_clicks_per_product(spark: SparkSession, tables_dir: str, **band) -> DataFrame:
    """Per product code: clicks, abandoned clicks and distinct users with an abandoned click."""
    cols = ["topic", "log_partition", "log_offset", "uid", "procode", "click_time"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    flagged = flag_abandoned(clicks, purchases, **band)
    return flagged.groupBy("procode").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("abandoned"), 1)).alias("abandoned"),
        F.count_distinct(F.when(F.col("abandoned"), F.col("uid"))).alias("abandoning_users"),
    )


def abandonment_by_day(spark: SparkSession, tables_dir: str, **band) -> DataFrame:
    """Per UTC click date: clicks, abandoned clicks and the abandoned share."""
    cols = ["topic", "log_partition", "log_offset", "uid", "click_time"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    flagged = flag_abandoned(clicks, purchases, **band)
    daily = flagged.groupBy(utc_date(F.col("click_time")).alias("click_date")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("abandoned"), 1)).alias("abandoned"),
    )
    return daily.withColumn("abandoned_share", F.col("abandoned") / F.col("clicks"))


def abandonment_by_partition(spark: SparkSession, tables_dir: str, **band) -> DataFrame:
    """Per partition of the click topic: clicks, abandoned clicks, the abandoned share, and clicks
    that arrived over 60 whole minutes after their event time.  A partition whose producer runs
    late shows both a high late count and a high abandoned share."""
    cols = ["topic", "log_partition", "log_offset", "uid", "click_time", "written_at"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    flagged = flag_abandoned(clicks, purchases, **band)
    late = minutes_between(F.col("click_time"), F.col("written_at")) > TIMEOUT_MINUTES
    per_partition = flagged.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("abandoned"), 1)).alias("abandoned"),
        F.count(F.when(late, 1)).alias("late_clicks"),
    )
    return per_partition.select("log_partition", "clicks", "abandoned",
                                (F.col("abandoned") / F.col("clicks")).alias("abandoned_share"), "late_clicks")


def abandonment_by_hour_of_day(spark: SparkSession, tables_dir: str, **band) -> DataFrame:
    """Per UTC hour of the day (0-23) over all days: clicks, abandoned clicks and the abandoned
    share, to see when in the day users leave without buying."""
    cols = ["topic", "log_partition", "log_offset", "uid", "click_time"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    flagged = flag_abandoned(clicks, purchases, **band)
    hour = F.floor(F.pmod(F.unix_seconds(F.col("click_time")), F.lit(86400)) / 3600).cast("int")
    hourly = flagged.groupBy(hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("abandoned"), 1)).alias("abandoned"),
    )
    return hourly.withColumn("abandoned_share", F.col("abandoned") / F.col("clicks"))


def approx_distinct_abandoning_users(spark: SparkSession, tables_dir: str, *, rsd: float = 0.005,
                                     **band) -> DataFrame:
    """Per UTC click date with an abandoned click: a HyperLogLog++ estimate of the distinct
    abandoning users (relative standard deviation ``rsd``; 0.5% keeps 2% at four sigma)."""
    cols = ["topic", "log_partition", "log_offset", "uid", "click_time"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    flagged = flag_abandoned(clicks, purchases, **band).where("abandoned")
    return flagged.groupBy(utc_date(F.col("click_time")).alias("click_date")).agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("users_estimate"))


def user_funnel_summary(spark: SparkSession, tables_dir: str, **band) -> DataFrame:
    """Per uid: decoded clicks and purchases, abandoned clicks, first and last click time."""
    cols = ["topic", "log_partition", "log_offset", "uid", "click_time"]
    clicks, _ = clicks_and_purchases(spark, tables_dir, cols)
    purchases_msgs = (decoded(spark, tables_dir, PURCHASES)
                      .select(*MESSAGE_KEY, "uid", F.col("event_time").alias("purchase_time"))
                      .dropDuplicates(MESSAGE_KEY))
    flagged = flag_abandoned(clicks, purchases_msgs.select("uid", "purchase_time"), **band)
    per_click = flagged.select(
        "uid", F.lit(1).alias("c"), F.lit(0).alias("p"), F.col("abandoned").cast("int").alias("a"),
        F.col("click_time").alias("t"))
    per_purchase = purchases_msgs.select(
        "uid", F.lit(0).alias("c"), F.lit(1).alias("p"), F.lit(0).alias("a"),
        F.lit(None).cast("timestamp").alias("t"))
    return per_click.unionByName(per_purchase).groupBy("uid").agg(
        F.sum("c").cast("long").alias("clicks"),
        F.sum("p").cast("long").alias("purchases"),
        F.sum("a").cast("long").alias("abandoned"),
        F.min("t").alias("first_click"),
        F.max("t").alias("last_click"),
    )


def purchase_gaps(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """``procode, gap_s`` of each click whose user has a purchase at or after it: the seconds to the first."""
    cols = ["topic", "log_partition", "log_offset", "uid", "procode", "click_time"]
    clicks, purchases = clicks_and_purchases(spark, tables_dir, cols)
    matched = asof_join(
        clicks, purchases, key="uid", left_time="click_time", right_time="purchase_time",
        direction="forward", inclusive=True, left_id=MESSAGE_KEY, bucket_seconds=bucket_seconds,
    ).where(F.col("match").isNotNull())
    return matched.select(
        "procode", ((F.unix_micros("match.purchase_time") - F.unix_micros("click_time")) / 1e6).alias("gap_s"))


def medians(values: DataFrame, key: str, value: str, bucket: Column) -> DataFrame:
    """``key, n, median`` of ``value``, exact.  ``bucket`` rises with the value.

    Equal values are counted first.  Running sums over a key's buckets tell which of them hold its
    middle values, and only those are searched, so no key's values are gathered in one task.
    """
    counted = values.groupBy(F.struct(key).alias("k"), bucket.alias("b"), value).agg(F.count(F.lit(1)).alias("times"))
    path = fresh_dir(values.sparkSession, "value-counts")
    counted.write.parquet(path)
    counted = values.sparkSession.read.schema(counted.schema).parquet(path)
    key_rows, up_to = Window.partitionBy("k"), Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = counted.groupBy("k", "b").agg(F.sum("times").alias("own")).select(
        "k", "b", F.sum("own").over(key_rows).alias("n"), (F.sum("own").over(up_to) - F.col("own")).alias("before"), "own")
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = buckets.where((F.col("before") < second) & (F.col("before") + F.col("own") >= first))
    in_bucket = Window.partitionBy("k", "b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = (counted.join(middle, ["k", "b"]).withColumn("to", F.col("before") + F.sum("times").over(in_bucket))
              .withColumn("from", F.col("to") - F.col("times")))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("from") < position) & (F.col("to") >= position), F.col(value)))

    return placed.groupBy("k", "n").agg(((at(first) + at(second)) / 2).alias("median")).select(f"k.{key}", "n", "median")


def purchase_gap_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product code: clicks followed by a purchase of the user, and the median seconds until then."""
    gaps = purchase_gaps(spark, tables_dir)
    return medians(gaps, "procode", "gap_s", F.floor(F.col("gap_s") / 3600)).withColumnRenamed("median", "median_gap_s")


def approx_purchase_gap_quantiles(spark: SparkSession, tables_dir: str, *,
                                  quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                                  bucket_seconds: int = 3600) -> DataFrame:
    """Approximate quantiles of seconds from each click to its user's next purchase at or
    after it; ``n`` counts the clicks that have one (exact)."""
    gaps = purchase_gaps(spark, tables_dir, bucket_seconds)
    qs = [float(q) for q in quantiles]
    summary = gaps.agg(
        F.percentile_approx("gap_s", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    q_values = F.array(*[F.lit(q) for q in qs])
    return summary.select(F.posexplode("values").alias("i", "gap_s"), "n").select(
        F.element_at(q_values, F.col("i") + 1).alias("q"), F.col("gap_s").cast("double").alias("gap_s"), "n")


# DuckDB reference SQL over the landed tables (views click_feed and purchase_feed).
_ABANDONED_CTE = f"""WITH {duckdb_inputs_sql()},
    flagged AS (
      SELECT k.*, NOT EXISTS (
        SELECT 1 FROM purchases b WHERE b.uid = k.uid
          AND b.purchase_time > k.click_time - INTERVAL 5400 SECOND
          AND b.purchase_time < k.click_time + INTERVAL 3660 SECOND) AS abandoned
      FROM clicks k)
"""

ABANDONED_CLICKS_SQL = _ABANDONED_CTE + """
SELECT log_partition, log_offset, uid, procode, click_time, value FROM flagged WHERE abandoned
"""

ABANDONED_CLICKS_PER_PRODUCT_SQL = _ABANDONED_CTE + """
SELECT procode, count(*) AS clicks, count(*) FILTER (WHERE abandoned) AS abandoned,
       count(DISTINCT uid) FILTER (WHERE abandoned) AS abandoning_users
FROM flagged GROUP BY procode
"""

ABANDONMENT_BY_DAY_SQL = _ABANDONED_CTE + """
SELECT CAST(click_time AT TIME ZONE 'UTC' AS DATE) AS click_date, count(*) AS clicks,
       count(*) FILTER (WHERE abandoned) AS abandoned,
       count(*) FILTER (WHERE abandoned) / count(*) AS abandoned_share
FROM flagged GROUP BY 1
"""

USER_FUNNEL_SUMMARY_SQL = _ABANDONED_CTE + """
SELECT uid, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(p) AS BIGINT) AS purchases,
       CAST(sum(a) AS BIGINT) AS abandoned, min(t) AS first_click, max(t) AS last_click
FROM (SELECT uid, 1 AS c, 0 AS p, CAST(abandoned AS INT) AS a, click_time AS t FROM flagged
      UNION ALL SELECT uid, 0, 1, 0, NULL FROM purchases) GROUP BY uid
"""

ABANDONMENT_BY_PARTITION_SQL = _ABANDONED_CTE + f"""
SELECT log_partition, count(*) AS clicks, count(*) FILTER (WHERE abandoned) AS abandoned,
       count(*) FILTER (WHERE abandoned) / count(*) AS abandoned_share,
       count(*) FILTER (WHERE {duckdb_minutes_sql('click_time', 'written_at')} > 60) AS late_clicks
FROM flagged GROUP BY log_partition
"""

ABANDONMENT_BY_HOUR_OF_DAY_SQL = _ABANDONED_CTE + """
SELECT CAST(hour(click_time AT TIME ZONE 'UTC') AS INT) AS hour_of_day, count(*) AS clicks,
       count(*) FILTER (WHERE abandoned) AS abandoned, count(*) FILTER (WHERE abandoned) / count(*) AS abandoned_share
FROM flagged GROUP BY 1
"""

PURCHASE_GAP_BY_PRODUCT_SQL = f"""WITH {duckdb_inputs_sql()},
ordered AS (SELECT DISTINCT uid, purchase_time FROM purchases),
gaps AS (SELECT k.procode, epoch(p.purchase_time) - epoch(k.click_time) AS gap_s
         FROM clicks k ASOF JOIN ordered p ON k.uid = p.uid AND k.click_time <= p.purchase_time)
SELECT procode, count(*) AS n, median(gap_s) AS median_gap_s FROM gaps GROUP BY procode
"""
