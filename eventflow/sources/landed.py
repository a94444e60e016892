"""Landed topic messages: one row per message as the broker stored it.

A message is identified by ``(topic, log_partition, log_offset)``; rows sharing that triple are
copies of one message (the landing is at-least-once).  Readers always apply an explicit schema:
nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.sources.paths import stream_table, table_path

MESSAGE_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_KEY = ["topic", "log_partition", "log_offset"]

CLICK_TOPIC = "BPE_CLICK"
RETRY_TOPIC = "BPE_CYCLE"
PURCHASE_TOPIC = "BPE_BUY"
OUTPUT_TOPIC = "BPE_OUTPUT"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed message table (Parquet file or folder)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed message table; new files are picked up as they land."""
    return stream_table(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


__all__ = ["MESSAGE_SCHEMA", "MESSAGE_KEY", "read_messages", "stream_messages", "table_path",
           "CLICK_TOPIC", "RETRY_TOPIC", "PURCHASE_TOPIC", "OUTPUT_TOPIC"]


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str], *,
                   starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Live topics through Spark's Kafka connector, in the landed message shape.

    ``startingOffsets=latest`` reads only messages written after the subscription; later runs
    resume from the offsets committed in the query's checkpoint.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .options(**options).load())
    return raw.selectExpr(
        "CAST(offset AS BIGINT) AS log_offset", "topic", "CAST(partition AS INT) AS log_partition",
        "timestamp AS written_at", "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS value")
