"""Landing jobs: validated typed tables with a quarantine, idempotent publishing and merging.

``run_ingest`` gives every distinct message exactly one place: the typed table when the
body decodes (string uid, valid time), else the quarantine with the first failing reason of
``null_value``, ``not_json``, ``no_uid``, ``bad_time``.  Merging into the message table inserts only unseen keys, so a
replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.json_events import encode_event
from eventflow.functions.times import utc_text
from eventflow.plans.events import CLICKS, PURCHASES, decode_events, distinct_messages, duckdb_decoded_sql, load
from eventflow.session import fresh_dir
from eventflow.sinks.checked import land_checked
from eventflow.sinks.topics import write_topic_messages, written_messages
from eventflow.sources.landed import MESSAGE_KEY, MESSAGE_SCHEMA, PURCHASE_TOPIC, read_messages


QUARANTINE_COLUMNS = [*MESSAGE_KEY, "written_at", "msg_key", "value", "reason"]


def checked_messages(messages: DataFrame, time_name: str) -> DataFrame:
    """The distinct messages with their decoded fields and the ``reason`` to set one aside, or null."""
    d = decode_events(distinct_messages(messages))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("uid").isNull(), F.lit("no_uid"))
              .when(F.col("event_time").isNull(), F.lit("bad_time")))
    return d.select(*MESSAGE_KEY, "written_at", "msg_key", "uid", "procode", F.col("event_time").alias(time_name),
                    "value", reason.alias("reason"))


def run_ingest(messages: DataFrame, target_dir: str, time_name: str) -> tuple[DataFrame, DataFrame]:
    """Land ``messages`` in ``target_dir`` and return the ``(good, quarantine)`` tables written there."""
    checked = checked_messages(messages, time_name)
    landed = land_checked(checked, target_dir)
    good = [*MESSAGE_KEY, "written_at", "uid", "procode", time_name, "value"]
    return landed.where("status = 'good'").select(*good), landed.where("status = 'quarantine'").select(*QUARANTINE_COLUMNS)


def click_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the click and retry messages and return the typed table of the good ones."""
    return run_ingest(load(spark, tables_dir, CLICKS), fresh_dir(spark, "clicks"), "click_time")[0]


def purchase_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the purchase messages and return the typed table of the good ones."""
    return run_ingest(load(spark, tables_dir, PURCHASES), fresh_dir(spark, "purchases"), "purchase_time")[0]


def publish_messages(messages: DataFrame) -> DataFrame:
    """Compact ``{"uid","procode","time"}`` messages for decoded purchases, topic BPE_BUY."""
    d = decode_events(distinct_messages(messages)).where(F.col("decoded"))
    return d.select(
        F.lit(PURCHASE_TOPIC).alias("topic"),
        F.col("log_partition").alias("source_log_partition"),
        F.col("log_offset").alias("source_log_offset"),
        encode_event(F.col("uid"), F.col("procode"), utc_text(F.col("event_time"))).alias("value"))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every decoded purchase to a new topic folder and return what was written."""
    return written_messages(publish_messages(load(spark, tables_dir, PURCHASES)), fresh_dir(spark, "purchase-topic"))


def run_publish(spark: SparkSession, source_path: str, target: str, kafka: dict | None = None) -> None:
    """Publish the decoded purchases of ``source_path`` (at-least-once on Kafka)."""
    write_topic_messages(publish_messages(read_messages(spark, source_path)), target, kafka=kafka)


def merge_messages(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Insert the messages of ``batch`` whose key is not yet in the table at ``table_path``.

    Rows sharing a key are identical, so existing rows are never updated or deleted and merging
    the same batch again inserts nothing.  The existing keys are read before the append, so
    the anti-join never sees the rows being written.
    """
    fresh = distinct_messages(batch.select(*[f.name for f in MESSAGE_SCHEMA.fields]))
    if _table_exists(spark, table_path):
        existing = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path).select(*MESSAGE_KEY)
        fresh = fresh.join(existing, MESSAGE_KEY, "left_anti")
    fresh.write.mode("append").partitionBy("topic").parquet(table_path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def topic_landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged message table of both feeds (batch form of the landing merge)."""
    return distinct_messages(load(spark, tables_dir, CLICKS).unionByName(load(spark, tables_dir, PURCHASES)))


# DuckDB reference SQL over the landed tables (views click_feed and purchase_feed).
CLICK_INGEST_SQL = f"""WITH d AS ({duckdb_decoded_sql('click_feed')})
SELECT topic, log_partition, log_offset, written_at, uid, procode, event_time AS click_time, value
FROM d WHERE uid IS NOT NULL AND event_time IS NOT NULL
"""

PURCHASE_INGEST_SQL = f"""WITH d AS ({duckdb_decoded_sql('purchase_feed')})
SELECT topic, log_partition, log_offset, written_at, uid, procode, event_time AS purchase_time, value
FROM d WHERE uid IS NOT NULL AND event_time IS NOT NULL
"""

QUARANTINE_REASONS_SQL = f"""WITH d AS ({duckdb_decoded_sql('(SELECT * FROM click_feed UNION ALL SELECT * FROM purchase_feed)')})
SELECT topic, log_partition, log_offset,
       CASE WHEN value IS NULL THEN 'null_value' WHEN obj IS NULL THEN 'not_json' WHEN uid IS NULL THEN 'no_uid'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM d
"""

TOPIC_LANDING_UPSERT_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, written_at, msg_key, value
FROM (SELECT * FROM click_feed UNION ALL SELECT * FROM purchase_feed)
"""


def topic_landing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both landed feeds into a fresh message table, replaying the click feed once more
    to show that a replay adds nothing, and return the table."""
    target = fresh_dir(spark, "landing") + "/messages"
    for table in (CLICKS, PURCHASES, CLICKS):
        merge_messages(spark, load(spark, tables_dir, table), target)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(target).select(
        "topic", "log_partition", "log_offset", "written_at", "msg_key", "value")
