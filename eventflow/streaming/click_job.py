"""The flagship streaming job: judge every click message on arrival.

Both click topics and the purchase topic are read as one stream, each message once.  The feeds may
be read at any pace and cut into batches anywhere (see :mod:`eventflow.streaming.feeds`).  Each
micro-batch then:

1. decodes the batch once and sets undecodable messages aside with their reason;
2. judges the clicks, waiting or new, that were written before the instant up to which the purchases
   are read: each at its ``written_at`` against the purchases stored then, through the skew-safe
   as-of join (purchases written later are invisible to it);
3. writes expired and late clicks' bodies, unchanged, to ``BPE_OUTPUT`` and pending ones to
   ``BPE_CYCLE`` (one writer, partitioned by topic), the judged rows, the quarantine and the
   per-hour destination count increments, all under the batch id;
4. keeps the other clicks waiting, and the purchases that a waiting or coming click may need.

A replayed batch reads the same state versions and keeps the outputs it already committed, so a
restart from the checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.times import utc_hour
from eventflow.plans.events import STORE_TTL_SECONDS, decode_events
from eventflow.plans.verdicts import judge_on_arrival
from eventflow.session import fresh_dir
from eventflow.sources.landed import CLICK_TOPIC, MESSAGE_KEY, PURCHASE_TOPIC, RETRY_TOPIC, table_path
from eventflow.streaming.feeds import (
    FINAL_BATCH,
    FeedProgress,
    close_job,
    message_stream,
    require_open,
    stored_messages,
)
from eventflow.streaming.runner import run
from eventflow.streaming.state import VersionedState, read_batches, state_on_disk, stored, write_batch

STORE_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("purchase_time", T.TimestampType()),
])

WAITING_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("uid", T.StringType()), T.StructField("click_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

JUDGED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("uid", T.StringType()),
    T.StructField("click_time", T.TimestampType()), T.StructField("judged_at", T.TimestampType()),
    T.StructField("age_min", T.LongType()), T.StructField("gap_min", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("destination", T.StringType()),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("arrival_hour", T.TimestampType()), T.StructField("destination", T.StringType()),
    T.StructField("messages", T.LongType()),
])


class _State:
    def __init__(self, spark: SparkSession, out_dir: str, delay: dt.timedelta = dt.timedelta(0)):
        self.progress = FeedProgress(spark, out_dir, delay)
        self.waiting = VersionedState(spark, f"{out_dir}/state/waiting", WAITING_SCHEMA)
        self.purchases = VersionedState(spark, f"{out_dir}/state/store", STORE_SCHEMA)


def _judge(clicks: DataFrame, purchases: DataFrame, batch_id: int, out_dir: str) -> None:
    """Judge ``clicks`` and write them, their bodies by destination, and the hourly counts."""
    with stored(clicks.sparkSession, judge_on_arrival(clicks, purchases)) as judged:
        write_batch(judged.select(*JUDGED_SCHEMA.fieldNames()), f"{out_dir}/judged", batch_id)
        write_batch(judged.where(F.col("destination").isNotNull())
                    .select(F.col("destination").alias("topic"), F.col("log_partition").alias("source_log_partition"),
                            F.col("log_offset").alias("source_log_offset"), "value"),
                    f"{out_dir}/topics", batch_id, partition_by=["topic"])
        write_batch(judged.groupBy(utc_hour(F.col("judged_at")).alias("arrival_hour"),
                                   F.coalesce("destination", F.lit("dropped")).alias("destination"))
                    .agg(F.count(F.lit(1)).alias("messages")), f"{out_dir}/destination_counts", batch_id)


def judge_batch(batch: DataFrame, batch_id: int, out_dir: str, state: _State,
                ttl_seconds: int = STORE_TTL_SECONDS) -> None:
    """One micro-batch of the click job (see the module description)."""
    with stored_messages(state.waiting.spark, decode_events(batch)) as (decoded, noted):
        if not noted["messages"]:
            return
        reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
                  .when(~F.col("is_object"), F.lit("not_json"))
                  .when(F.col("uid").isNull(), F.lit("no_uid"))
                  .when(F.col("event_time").isNull(), F.lit("bad_time")))
        write_batch(decoded.where(~F.col("decoded"))
                    .select(*MESSAGE_KEY, "written_at", "value", reason.alias("reason")),
                    f"{out_dir}/quarantine", batch_id)
        progress = state.progress.advance(noted, batch_id)
        waiting, purchases = state.waiting.before(batch_id), state.purchases.before(batch_id)
        ready = F.coalesce(F.unix_micros("written_at") < progress.purchases_to, F.lit(True))
        _judge(waiting.unionByName(new_clicks(decoded, CLICK_TOPIC, RETRY_TOPIC)).where(ready),
               purchases.unionByName(new_purchases(decoded)), batch_id, out_dir)
        # Mostly few messages are kept, and few pages of the batch read for them.
        late = decoded.where(F.col("written_us") >= progress.purchases_to)
        state.waiting.write(batch_id, waiting.where(~ready).unionByName(new_clicks(late, CLICK_TOPIC, RETRY_TOPIC)))
        recent = decoded.where(F.col("written_us") > min(progress) - ttl_seconds * 1_000_000)
        state.purchases.write(batch_id, still_stored(purchases.unionByName(new_purchases(recent)), min(progress),
                                                     ttl_seconds))


def new_clicks(decoded: DataFrame, *topics: str) -> DataFrame:
    """The decoded clicks of ``topics`` in a batch."""
    return decoded.where(F.col("decoded") & F.col("topic").isin(*topics)).select(
        *MESSAGE_KEY, "written_at", "uid", F.col("event_time").alias("click_time"), "value")


def new_purchases(decoded: DataFrame) -> DataFrame:
    """The decoded purchases in a batch."""
    return decoded.where(F.col("decoded") & (F.col("topic") == PURCHASE_TOPIC)).select(
        "uid", "written_at", "log_partition", "log_offset", F.col("event_time").alias("purchase_time"))


def still_stored(purchases: DataFrame, at: int, ttl_seconds: int) -> DataFrame:
    """The purchases that the store may hold at ``at`` (microseconds) or later."""
    return purchases.where(F.unix_micros("written_at") > at - ttl_seconds * 1_000_000)


def run_click_job(spark: SparkSession, clicks: str | DataFrame, purchases: str | DataFrame, out_dir: str, *,
                  delay: dt.timedelta = dt.timedelta(0), max_files_per_trigger: int | None = None,
                  dedupe_hours: int = 49, processing_time: str | None = None) -> None:
    """Run the click job on two landed tables or message streams (restartable from ``out_dir``).

    It reads what is there and returns, or with ``processing_time`` (such as ``"10 seconds"``) runs
    on until it is stopped.  ``delay`` is how far out of order a feed may be read.
    """
    require_open(spark, out_dir)
    state = _State(spark, out_dir, delay)
    stream = message_stream(spark, [clicks, purchases], dedupe_hours=dedupe_hours,
                            max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda b, i: judge_batch(b, i, out_dir, state))
    with state_on_disk(spark):
        run(writer, f"{out_dir}/checkpoint", processing_time)


def finish_click_job(spark: SparkSession, out_dir: str) -> None:
    """Judge the clicks that still wait for later purchases, once both feeds have ended."""
    close_job(spark, out_dir)
    state = _State(spark, out_dir)
    _judge(state.waiting.before(FINAL_BATCH), state.purchases.before(FINAL_BATCH), FINAL_BATCH, out_dir)


def judged_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/judged", JUDGED_SCHEMA).drop("batch_id")


def destination_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: the per-batch increments summed."""
    inc = read_batches(spark, f"{out_dir}/destination_counts", COUNTS_SCHEMA)
    return inc.groupBy("arrival_hour", "destination").agg(F.sum("messages").cast("long").alias("messages"))


def _replay(spark: SparkSession, tables_dir: str) -> str:
    """Run the job over the landed tables to their end and return its folder."""
    out = fresh_dir(spark, "click-job")
    run_click_job(spark, table_path(tables_dir, "click_feed"), table_path(tables_dir, "purchase_feed"), out)
    finish_click_job(spark, out)
    return out


def abandoned_click_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming click job over the landed tables and return every judged click."""
    return judged_clicks(spark, _replay(spark, tables_dir))


def stream_destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming click job and return its per-hour destination counts."""
    return destination_totals(spark, _replay(spark, tables_dir))
