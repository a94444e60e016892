"""Subscribing to topics: messages written from the subscription moment on, kept once each.

On a landed table the subscription moment is the ``start`` parameter (``written_at >= start``);
on Kafka it is ``startingOffsets=latest``.  The file sink and its checkpoint record what has been
read, so a restart resumes after the last committed position without gaps or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans.events import instant
from eventflow.session import fresh_dir
from eventflow.sources.landed import CLICK_TOPIC, MESSAGE_KEY, RETRY_TOPIC, stream_messages, table_path
from eventflow.streaming.runner import run_to_end

DEFAULT_START = "2025-03-08 00:00:00"
SUBSCRIBED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def subscribe(messages: DataFrame, topics: list[str], start) -> DataFrame:
    """Messages of ``topics`` written at or after ``start``, however late they are read."""
    chosen = messages.where(F.col("topic").isin(topics) & (F.col("written_at") >= instant(start)))
    return chosen.select(*SUBSCRIBED_SCHEMA.fieldNames())


def run_subscription(spark: SparkSession, path: str, out_dir: str, topics: list[str], start=DEFAULT_START,
                     max_files_per_trigger: int | None = None) -> None:
    stream = subscribe(stream_messages(spark, path, max_files_per_trigger), topics, start)
    run_to_end(stream.writeStream.format("parquet").option("path", f"{out_dir}/messages"), f"{out_dir}/checkpoint")


def read_subscription(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every message received so far once, in offset order within each topic partition.

    A repeated delivery is dropped here, where all messages can be compared, and not in the
    stream, which would have to forget old messages and then refuse late ones.
    """
    received = spark.read.schema(SUBSCRIBED_SCHEMA).parquet(f"{out_dir}/messages")
    return received.dropDuplicates(MESSAGE_KEY).orderBy(*MESSAGE_KEY)


def topic_source(spark: SparkSession, tables_dir: str, *, topic: str = CLICK_TOPIC, start=DEFAULT_START) -> DataFrame:
    out = fresh_dir(spark, "topic-source")
    run_subscription(spark, table_path(tables_dir, "click_feed"), out, [topic], start)
    return read_subscription(spark, out)


def multi_topic_source(spark: SparkSession, tables_dir: str, *, start=DEFAULT_START) -> DataFrame:
    out = fresh_dir(spark, "multi-topic-source")
    run_subscription(spark, table_path(tables_dir, "click_feed"), out, [CLICK_TOPIC, RETRY_TOPIC], start)
    return read_subscription(spark, out)


# DuckDB reference SQL over the landed click table (view click_feed), default parameters.
TOPIC_SOURCE_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, written_at, value FROM click_feed
WHERE topic = 'BPE_CLICK' AND written_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""

MULTI_TOPIC_SOURCE_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, written_at, value FROM click_feed
WHERE topic IN ('BPE_CLICK', 'BPE_CYCLE') AND written_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""
