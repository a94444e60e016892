"""Topic writers.

Two transports share one message shape (``topic``, ``value`` plus any position columns): a
Kafka producer through Spark's Kafka connector, and a Parquet landing partitioned by ``topic``
that the readers in :mod:`eventflow.sources.landed` consume.  Kafka delivery is at-least-once;
the Parquet landing refuses an existing folder unless the caller asks to append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def kafka_options(bootstrap_servers: str, **extra: str) -> dict[str, str]:
    """Options for ``format("kafka")``; the ``topic`` column of each row picks its topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, **extra}


def write_topic_messages(messages: DataFrame, target: str, *, kafka: dict[str, str] | None = None,
                         mode: str = "errorifexists") -> None:
    """Write ``messages`` (with ``topic`` and ``value`` columns) to their topics.

    With ``kafka`` options the rows go to Kafka (one writer serves every topic); otherwise they
    are landed as Parquet under ``target``, partitioned by topic.
    """
    if kafka is not None:
        messages.selectExpr("topic", "CAST(value AS STRING) AS value").write.format("kafka") \
            .options(**kafka).save()
        return
    messages.write.mode(mode).partitionBy("topic").parquet(target)


def written_messages(messages: DataFrame, target: str) -> DataFrame:
    """Land ``messages`` under ``target``, a new folder, and return them as read back from there."""
    write_topic_messages(messages, target)
    return messages.sparkSession.read.schema(messages.schema).parquet(target).select(*messages.columns)
