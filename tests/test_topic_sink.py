"""Publishing to a Parquet topic landing, and the Kafka option map."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from eventflow.plans.ingest import publish_events, run_publish
from eventflow.sinks.topics import kafka_options
from tests.conftest import assert_same


def test_publish_lands_one_message_per_purchase(spark, sf0001, tmp_path):
    target = str(tmp_path / "topics")
    run_publish(spark, os.path.join(sf0001, "purchase_feed.parquet"), target)
    landed = spark.read.parquet(target)
    assert {r["topic"] for r in landed.select("topic").distinct().collect()} == {"BPE_BUY"}
    want = publish_events(spark, sf0001).toPandas()
    assert_same(landed.select(*want.columns), want)
    with pytest.raises(AnalysisException):
        run_publish(spark, os.path.join(sf0001, "purchase_feed.parquet"), target)


def test_kafka_options():
    assert kafka_options("broker:9092", acks="all") == {"kafka.bootstrap.servers": "broker:9092", "acks": "all"}
