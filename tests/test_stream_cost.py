"""Streaming jobs keep large state out of the heap and read each micro-batch once."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from eventflow.plans.sensors import readings
from eventflow.sources.landed import MESSAGE_SCHEMA
from eventflow.streaming import retry
from eventflow.streaming import sensors as sensor_stream
from eventflow.streaming.keyed import key_totals, running_batch
from tests.builders import write_lines

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
HEAP = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
NOON = dt.datetime(2025, 3, 8, 12, tzinfo=dt.timezone.utc)


def messages(spark, topic, n):
    """Made-up messages, one a minute."""
    rows = [(i, topic, 0, NOON + dt.timedelta(minutes=i), None, f'{{"uid":"u{i}","time":"2025-03-08 12:{i:02d}:00"}}')
            for i in range(n)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_retry_round_reads_its_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    batch = messages(spark, "BPE_CLICK", 40).unionByName(messages(spark, "BPE_BUY", 20))
    batch = batch.withColumn("value", F.udf(seen, useArrow=False)("value")).select(*batch.columns)
    retry.retry_round(batch, 0, str(tmp_path), retry._State(spark, str(tmp_path)))
    assert read.value == 60


def counting_reads(spark, monkeypatch):
    """How many sensor lines the streams read, as an accumulator."""
    read, plain = spark.sparkContext.accumulator(0), sensor_stream.stream_sensor_lines

    def seen(value):
        read.add(1)
        return value

    monkeypatch.setattr(sensor_stream, "stream_sensor_lines", lambda *args: plain(*args).withColumn(
        "value", F.udf(seen, useArrow=False)("value")))
    return read


def test_rolling_reduce_reads_failing_lines_with_the_others(spark, tmp_path, monkeypatch):
    # Made-up lines; the second and the last fail.
    lines = ["a, 100, 1.0", "broken", "a, 200, 2.0", "b, 300, 3.0", ", 400, 4.0", "a, x, 5.0"]
    root, out = write_lines(str(tmp_path), "sensor_lines", lines), str(tmp_path / "out")
    read = counting_reads(spark, monkeypatch)
    sensor_stream.run_rolling_reduce(spark, f"{root}/sensor_lines.parquet", out)
    assert read.value == 2 * len(lines)      # once for the readings and failures, once for the totals in the state
    failed = spark.read.parquet(f"{out}/quarantine").orderBy("seq").collect()
    assert [(r.seq, r.source_file, r.value, r.reason) for r in failed] == [
        (1, "f.txt", "broken", "fields"), (5, "f.txt", "a, x, 5.0", "time")]
    assert sorted(tuple(r) for r in sensor_stream.rolling_reduced(spark, out).select(
        "seq", "id", "time", "temperature").collect()) == [
        (0, "a", 100, 1.0), (2, "a", 101, 12.0), (3, "b", 300, 3.0), (4, "", 400, 4.0)]


def test_split_union_reads_each_line_once(spark, tmp_path, monkeypatch):
    # Made-up lines: high, failing, exactly at the threshold, NaN, an empty id, and a repeated high reading.
    lines = ["a, 1, 31", "broken", "a, 2, 30", "b, 3, NaN", ", 4, -1", "a, 1, 31"]
    root, out = write_lines(str(tmp_path), "sensor_lines", lines), str(tmp_path / "out")
    read = counting_reads(spark, monkeypatch)
    sensor_stream.run_split_union(spark, f"{root}/sensor_lines.parquet", out)
    assert read.value == len(lines)
    rows = spark.read.parquet(f"{out}/union").select("seq", "id", "tag").collect()
    assert sorted(tuple(r) for r in rows) == [(0, "a", "high"), (0, "a", "high"), (2, "a", "low"), (3, "b", "low"),
                                              (4, "", "low"), (5, "a", "high"), (5, "a", "high")]


def test_each_field_of_a_line_is_parsed_once(spark):
    lines = spark.range(1).selectExpr("id as seq", "'f' as source_file", "id || ', 1, 2' as value")
    plan = readings(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4          # an integer, and a decimal number, NaN or infinity


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_running_counts_join_their_rows_once(spark):
    """By key and block; a second join, by key alone, would gather a busy key in one task."""
    rows = spark.range(100).selectExpr("id as seq", "id % 7 as k", "id * 10 as t", "id || 'x' as carried")
    how = {"key": "k", "order": "seq", "first_col": "t"}
    plan = running_batch(rows, key_totals(rows, **how), **how)._jdf.queryExecution().optimizedPlan()
    joins = [node for node in nodes(plan) if node.nodeName() == "Join" and "carried" in node.output().toString()]
    assert len(joins) == 1 and "_blk" in joins[0].condition().toString()
