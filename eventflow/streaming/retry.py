"""The retry loop as a stream: pending clicks are re-examined with every round.

Each micro-batch is a round that ends at ``until``, the instant up to which the purchases are read;
the feeds may be read at any pace (see :mod:`eventflow.streaming.feeds`).  The round takes the pending
clicks of earlier rounds, the batch's new clicks and the purchases that may matter to them, and
decides every click whose first deciding instant lies at or before ``until``: the timeout
(``expired``) or the store holding a purchase (``late_purchase`` or ``converted``).  Decided clicks
are written once, under the round's batch id, and expired and late ones also go to ``BPE_OUTPUT``;
the rest stay pending.  A replayed round rereads the same state versions and keeps the files it
committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans.events import STORE_TTL_SECONDS, decode_events, instant
from eventflow.plans.verdicts import decide_pending
from eventflow.session import fresh_dir
from eventflow.sources.landed import CLICK_TOPIC, OUTPUT_TOPIC, table_path
from eventflow.streaming.click_job import STORE_SCHEMA, WAITING_SCHEMA, new_clicks, new_purchases, still_stored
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

DECIDED_SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("uid", T.StringType()), T.StructField("click_time", T.TimestampType()),
    T.StructField("outcome", T.StringType()), T.StructField("decided_at", T.TimestampType()),
])


class _State:
    def __init__(self, spark: SparkSession, out_dir: str, delay: dt.timedelta = dt.timedelta(0)):
        self.progress = FeedProgress(spark, out_dir, delay)
        self.pending = VersionedState(spark, f"{out_dir}/state/pending", WAITING_SCHEMA)
        self.purchases = VersionedState(spark, f"{out_dir}/state/store", STORE_SCHEMA)


def _decide(clicks: DataFrame, purchases: DataFrame, until: Column, batch_id: int, out_dir: str, state: _State,
            ttl_seconds: int = STORE_TTL_SECONDS) -> None:
    """Write the clicks decided at or before ``until`` and keep the others pending."""
    with stored(state.pending.spark, decide_pending(clicks, purchases, until, ttl_seconds=ttl_seconds)) as decided:
        done = decided.where(F.col("decided_at").isNotNull())
        write_batch(done.select(*DECIDED_SCHEMA.fieldNames()), f"{out_dir}/decided", batch_id)
        write_batch(done.where(F.col("outcome").isin("expired", "late_purchase"))
                    .select(F.lit(OUTPUT_TOPIC).alias("topic"), F.col("log_partition").alias("source_log_partition"),
                            F.col("log_offset").alias("source_log_offset"), "value"),
                    f"{out_dir}/topics", batch_id, partition_by=["topic"])
        state.pending.write(batch_id, decided.where(F.col("decided_at").isNull()))


def retry_round(batch: DataFrame, batch_id: int, out_dir: str, state: _State,
                ttl_seconds: int = STORE_TTL_SECONDS) -> None:
    with stored_messages(state.pending.spark, decode_events(batch)) as (decoded, noted):
        if not noted["messages"]:
            return
        progress = state.progress.advance(noted, batch_id)
        clicks = state.pending.before(batch_id).unionByName(new_clicks(decoded, CLICK_TOPIC))
        purchases = state.purchases.before(batch_id).unionByName(new_purchases(decoded))
        # More purchases written at the very instant of the newest one may follow.
        until = F.timestamp_micros(F.lit(progress.purchases_to - 1))
        _decide(clicks, purchases, until, batch_id, out_dir, state, ttl_seconds)
        state.purchases.write(batch_id, still_stored(purchases, min(progress), ttl_seconds))


def run_retry_loop(spark: SparkSession, clicks: str | DataFrame, purchases: str | DataFrame, out_dir: str, *,
                   delay: dt.timedelta = dt.timedelta(0), max_files_per_trigger: int | None = None,
                   processing_time: str | None = None) -> None:
    """Run the retry loop on two landed tables or message streams (restartable from ``out_dir``);
    the options are those of the click job."""
    require_open(spark, out_dir)
    state = _State(spark, out_dir, delay)
    stream = message_stream(spark, [clicks, purchases], max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda b, i: retry_round(b, i, out_dir, state))
    with state_on_disk(spark):
        run(writer, f"{out_dir}/checkpoint", processing_time)


def finish_retry_loop(spark: SparkSession, out_dir: str, until=None) -> None:
    """The last round, once both feeds have ended: decide what can be decided at ``until``, by default
    the latest ``written_at`` read."""
    close_job(spark, out_dir)
    state = _State(spark, out_dir)
    last = F.timestamp_micros(F.lit(max(state.progress.before(FINAL_BATCH))))
    until = last if until is None else F.greatest(last, instant(until))
    _decide(state.pending.before(FINAL_BATCH), state.purchases.before(FINAL_BATCH), until, FINAL_BATCH, out_dir, state)


def retry_outcomes(spark: SparkSession, out_dir: str, until=None) -> DataFrame:
    """Every click with its outcome after the last round, or as it was at ``until``."""
    decided = read_batches(spark, f"{out_dir}/decided", DECIDED_SCHEMA).drop("batch_id")
    still = VersionedState(spark, f"{out_dir}/state/pending", WAITING_SCHEMA).latest().select(
        "log_partition", "log_offset", "uid", "click_time", F.lit("pending").alias("outcome"),
        F.lit(None).cast("timestamp").alias("decided_at"))
    if until is not None:
        known = F.col("decided_at") <= instant(until)
        decided = decided.withColumns({"outcome": F.when(known, F.col("outcome")).otherwise("pending"),
                                       "decided_at": F.when(known, F.col("decided_at"))})
    return decided.unionByName(still)


def retry_pending_clicks(spark: SparkSession, tables_dir: str, *, until=None) -> DataFrame:
    """Replay the landed tables through the retry loop and return every click's outcome at ``until``,
    by default the latest ``written_at`` of both tables."""
    out = fresh_dir(spark, "retry-loop")
    run_retry_loop(spark, table_path(tables_dir, "click_feed"), table_path(tables_dir, "purchase_feed"), out)
    finish_retry_loop(spark, out, until)
    return retry_outcomes(spark, out, until)
