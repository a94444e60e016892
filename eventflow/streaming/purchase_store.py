"""The purchase store kept from the purchase stream, as a log of its changes.

Each purchase message with a user sets key ``BUY_<uid>`` to its body for 5400 seconds.  Two streaming
queries keep the log under the job's folder:

- ``writes`` decodes every message once and appends it, by day, as an ``upsert`` or, when its body names
  no user, to the ``quarantine``.
- ``expiries`` reads the upserts back and joins each user's writes into spans without a gap of 5400
  seconds (session windows).  The end of a span is the instant at which the key expired.  Spark's state
  store holds one open span per live key, and a batch touches only the keys that it writes.

What the store held at any instant is read from the upserts of the 5400 seconds before it, so neither
the log's length nor the number of users seen makes that lookup slower.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.store_keys import prefixed_key
from eventflow.operators.store import latest_per_key
from eventflow.plans.events import PURCHASES, STORE_TTL_SECONDS, decode_events, instant, max_written_at, seconds
from eventflow.plans.purchase_store import store_entries
from eventflow.session import fresh_dir
from eventflow.sources.landed import table_path
from eventflow.streaming.feeds import message_stream
from eventflow.streaming.runner import run_to_end
from eventflow.streaming.state import make_folder

# How much older than the newest write a write may still arrive and count for the expiries.
DEFAULT_DELAY = dt.timedelta(hours=49)
WRITE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("uid", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("day", T.IntegerType()),
])
EXPIRY_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("changed_at", T.TimestampType())])
CLOCK_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("written_at", T.TimestampType())])


def _day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def kv_upserts(writes: DataFrame, ttl_seconds: int = STORE_TTL_SECONDS, sent_at: Column | None = None) -> DataFrame:
    """``key, value, ttl_seconds`` rows: the last write per key of a batch.

    An entry expires ``ttl_seconds`` after its purchase was written, however late it is sent, so
    each row has the seconds left at ``sent_at`` (by default now) and expired writes are left out.
    """
    last = latest_per_key(writes, "uid", ["written_at", "log_partition", "log_offset"], ["written_at", "value"])
    age = F.unix_seconds(F.current_timestamp() if sent_at is None else sent_at) - F.unix_seconds("written_at")
    left = F.least(F.lit(ttl_seconds) - age, F.lit(ttl_seconds)).cast("int")
    return last.where(left > 0).select(prefixed_key(F.col("uid")).alias("key"), "value", left.alias("ttl_seconds"))


def send_upserts(upserts: DataFrame, client_factory: Callable[[], object]) -> None:
    """Call ``setex(key, ttl_seconds, value)`` for every row, one client per partition.
    Replaying a batch repeats the same calls, which leaves the store unchanged."""
    def push(rows):
        client = client_factory()
        for row in rows:
            client.setex(row["key"], row["ttl_seconds"], row["value"])
        close = getattr(client, "close", None)
        if close:
            close()
    upserts.foreachPartition(push)


def _log_writes(spark: SparkSession, purchases: str | DataFrame, out_dir: str, max_files_per_trigger: int | None) -> None:
    messages = decode_events(message_stream(spark, [purchases], max_files_per_trigger=max_files_per_trigger))
    kind = F.when(F.col("uid").isNull(), "quarantine").otherwise("upsert")
    log = messages.withColumn("kind", kind).withColumn("day", _day(F.col("written_at")))
    run_to_end(log.select(*WRITE_SCHEMA.fieldNames()).writeStream.format("parquet").partitionBy("kind", "day")
               .option("path", f"{out_dir}/writes"), f"{out_dir}/checkpoint/writes")


def _stream_upserts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.readStream.schema(WRITE_SCHEMA).parquet(f"{out_dir}/writes").where("kind = 'upsert'")


def _log_expiries(spark: SparkSession, out_dir: str, ttl_seconds: int, delay: dt.timedelta) -> None:
    clock = spark.readStream.schema(CLOCK_SCHEMA).parquet(f"{out_dir}/clock")
    writes = _stream_upserts(spark, out_dir).select("uid", "written_at").unionByName(clock)
    # Spans that touch are joined.  A write at the very instant of expiry comes too late, so a span
    # ends a microsecond before it.
    span = F.session_window("written_at", f"{ttl_seconds * 1_000_000 - 1} microseconds")
    spans = (writes.withWatermark("written_at", f"{delay // dt.timedelta(milliseconds=1)} milliseconds")
             .groupBy(span.alias("span"), "uid").agg(F.count(F.lit(1)).alias("writes")))
    expiries = spans.select("uid", (F.col("span.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("changed_at"))
    run_to_end(expiries.writeStream.format("parquet").option("path", f"{out_dir}/expiries"), f"{out_dir}/checkpoint/expiries")


def _send_writes(spark: SparkSession, out_dir: str, ttl_seconds: int, client_factory: Callable[[], object]) -> None:
    writer = _stream_upserts(spark, out_dir).writeStream.foreachBatch(
        lambda batch, _: send_upserts(kv_upserts(batch, ttl_seconds), client_factory))
    run_to_end(writer, f"{out_dir}/checkpoint/sent")


def run_store_job(spark: SparkSession, purchases: str | DataFrame, out_dir: str, *, ttl_seconds: int = STORE_TTL_SECONDS,
                  delay: dt.timedelta = DEFAULT_DELAY, upsert_sink: Callable[[], object] | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Log what has landed since the last run; ``purchases`` is a landed table or a message stream.

    An expiry is logged once the newest write is ``delay`` past it.  No write is too old for the log
    itself.  ``upsert_sink`` makes a key-value client that receives every write.
    """
    for folder in ("writes", "clock", "expiries"):
        make_folder(spark, f"{out_dir}/{folder}")
    _log_writes(spark, purchases, out_dir, max_files_per_trigger)
    _log_expiries(spark, out_dir, ttl_seconds, delay)
    if upsert_sink is not None:
        _send_writes(spark, out_dir, ttl_seconds, upsert_sink)


def log_expiries_until(spark: SparkSession, out_dir: str, until: dt.datetime, *, ttl_seconds: int = STORE_TTL_SECONDS,
                       delay: dt.timedelta = DEFAULT_DELAY) -> None:
    """Log every expiry up to ``until`` without waiting for later writes.

    To be called when all writes up to then have landed, such as at the end of a finite input.  The job
    can run on afterwards.
    """
    clock = [(None, until + delay + dt.timedelta(milliseconds=1))]
    spark.createDataFrame(clock, CLOCK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/clock")
    _log_expiries(spark, out_dir, ttl_seconds, delay)


def read_writes(spark: SparkSession, out_dir: str, kind: str = "upsert") -> DataFrame:
    """The logged messages of one kind: ``upsert`` or ``quarantine``."""
    return spark.read.schema(WRITE_SCHEMA).parquet(f"{out_dir}/writes").where(F.col("kind") == kind)


def read_changes(spark: SparkSession, out_dir: str, until: dt.datetime) -> DataFrame:
    """``uid, change, changed_at, value``: every upsert, and every expiry up to ``until``."""
    upserts = read_writes(spark, out_dir).select("uid", F.col("kind").alias("change"), F.col("written_at").alias("changed_at"), "value")
    expiries = spark.read.schema(EXPIRY_SCHEMA).parquet(f"{out_dir}/expiries").where(
        F.col("uid").isNotNull() & (F.col("changed_at") <= F.lit(until)))
    return upserts.unionByName(expiries.select(
        "uid", F.lit("expire").alias("change"), "changed_at", F.lit(None).cast("string").alias("value")))


def store_table(spark: SparkSession, out_dir: str, as_of, ttl_seconds: int = STORE_TTL_SECONDS) -> DataFrame:
    """The store as it stood at ``as_of``; reads only the days that can hold live entries."""
    at = instant(as_of)
    live = F.col("day").between(_day(at - seconds(ttl_seconds)), _day(at)) & (F.col("written_at") > at - seconds(ttl_seconds))
    return store_entries(read_writes(spark, out_dir).where(live), at, ttl_seconds)


def purchase_store_job(spark: SparkSession, tables_dir: str, *, as_of=None) -> DataFrame:
    """Replay the landed purchases and return the store at ``as_of`` (default: the newest write)."""
    out = fresh_dir(spark, "purchase-store")
    run_store_job(spark, table_path(tables_dir, PURCHASES), out)
    return store_table(spark, out, max_written_at(spark, tables_dir, PURCHASES) if as_of is None else as_of)


def stream_latest_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed purchases and return every change of the store up to the newest write."""
    out = fresh_dir(spark, "purchase-store")
    run_store_job(spark, table_path(tables_dir, PURCHASES), out)
    newest = max_written_at(spark, tables_dir, PURCHASES)
    if newest is not None:
        log_expiries_until(spark, out, newest)
    return read_changes(spark, out, newest)
