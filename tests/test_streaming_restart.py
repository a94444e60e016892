"""Streaming jobs replayed in pieces with a restart in between equal the batch jobs."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.plans import purchase_store, sensors, text, verdicts
from eventflow.plans.events import PURCHASES, max_written_at
from eventflow.sources.landed import stream_messages
from eventflow.streaming import click_job, retry, topics
from eventflow.streaming import purchase_store as store_stream
from eventflow.streaming import sensors as sensor_stream
from eventflow.streaming import text as text_stream
from tests.conftest import assert_same


def split_table(src: str, order_col: str, parts: int, dest_dir: str) -> list[str]:
    """Write ``src`` as ``parts`` files ordered by ``order_col`` (as landed files would be)."""
    table = pq.read_table(src)
    table = table.sort_by(order_col)
    n = table.num_rows
    os.makedirs(dest_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def pieces(sf0001, tmp_path_factory):
    """Each table split into arrival-ordered files, outside the landing folders."""
    root = str(tmp_path_factory.mktemp("pieces"))
    return {(name, parts): split_table(os.path.join(sf0001, f"{name}.parquet"), col, parts,
                                       os.path.join(root, f"{name}-{parts}"))
            for name, col, counts in [("click_feed", "written_at", (2, 3, 6)), ("purchase_feed", "written_at", (2, 3, 6)),
                                      ("sensor_lines", "seq", (3,)), ("text_lines", "seq", (3,))]
            for parts in counts}


LANDED_AT = 1_700_000_000


def land(pieces, files, share, landing):
    """Copy the first ``share`` of each table's pieces into its landing folder.

    File sources take files in modification-time order, so piece ``i`` is stamped ``i`` minutes
    after a fixed instant: the pieces land in arrival order even when copied within one clock tick.
    """
    for name, parts in files.items():
        os.makedirs(os.path.join(landing, name), exist_ok=True)
        for i, path in enumerate(pieces[name, parts][:round(parts * share)]):
            dest = os.path.join(landing, name, os.path.basename(path))
            if not os.path.exists(dest):
                shutil.copy(path, dest)
                os.utime(dest, (LANDED_AT + 60 * i, LANDED_AT + 60 * i))


def replay(pieces, files, landing, run):
    """Land half of the files or more and run; land the others and run again from the checkpoint."""
    if not isinstance(files, dict):
        files = dict.fromkeys(files, 3)
    land(pieces, files, 0.6, landing)
    run()
    land(pieces, files, 1, landing)
    run()


# Files of each feed.  One file of each is read per batch, so the feeds run out of step.
PACES = [{"click_feed": 2, "purchase_feed": 6}, {"click_feed": 6, "purchase_feed": 2},
         {"click_feed": 3, "purchase_feed": 3}]


@pytest.mark.parametrize("files", PACES)
def test_click_job_across_restart(spark, pieces, sf0001, tmp_path, files):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    replay(pieces, files, landing, lambda: click_job.run_click_job(
        spark, f"{landing}/click_feed", f"{landing}/purchase_feed", out, max_files_per_trigger=1))
    click_job.finish_click_job(spark, out)
    assert_same(click_job.judged_clicks(spark, out), verdicts.clicks_judged_on_arrival(spark, sf0001).toPandas())
    assert_same(click_job.destination_totals(spark, out), verdicts.destination_counts(spark, sf0001).toPandas())
    with pytest.raises(RuntimeError, match="finished"):
        click_job.run_click_job(spark, f"{landing}/click_feed", f"{landing}/purchase_feed", out)


@pytest.mark.parametrize("files", PACES)
def test_retry_loop_across_restart(spark, pieces, sf0001, tmp_path, files):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    replay(pieces, files, landing, lambda: retry.run_retry_loop(
        spark, f"{landing}/click_feed", f"{landing}/purchase_feed", out, max_files_per_trigger=1))
    retry.finish_retry_loop(spark, out)
    assert_same(retry.retry_outcomes(spark, out), verdicts.retry_pending_clicks(spark, sf0001).toPandas())
    noon = "2025-03-08 12:00:00"
    assert_same(retry.retry_outcomes(spark, out, noon),
                verdicts.retry_pending_clicks(spark, sf0001, until=noon).toPandas())


def test_click_job_reads_a_given_stream(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    feeds = [stream_messages(spark, f"{sf0001}/{name}.parquet") for name in ("click_feed", "purchase_feed")]
    click_job.run_click_job(spark, *feeds, out)
    click_job.finish_click_job(spark, out)
    assert_same(click_job.judged_clicks(spark, out), verdicts.clicks_judged_on_arrival(spark, sf0001).toPandas())


def test_old_messages_are_taken(spark, pieces, sf0001, tmp_path):
    """Files read newest first give every purchase once."""
    landing = str(tmp_path / "landing")
    land({("purchase_feed", 6): pieces["purchase_feed", 6][::-1]}, {"purchase_feed": 6}, 1, landing)
    out = str(tmp_path / "out")
    store_stream.run_store_job(spark, f"{landing}/purchase_feed", out, max_files_per_trigger=1)
    writes = store_stream.read_writes(spark, out).select("uid", F.col("written_at").alias("changed_at"), "value")
    want = purchase_store.stream_latest_ttl_changes(spark, sf0001).where("change = 'upsert'")
    assert_same(writes, want.select("uid", "changed_at", "value").toPandas())


def test_store_job_across_restart(spark, pieces, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    replay(pieces, ["purchase_feed"], landing, lambda: store_stream.run_store_job(
        spark, f"{landing}/purchase_feed", out, max_files_per_trigger=1))
    newest = max_written_at(spark, sf0001, PURCHASES)
    store_stream.log_expiries_until(spark, out, newest)
    assert_same(store_stream.read_changes(spark, out, newest),
                purchase_store.stream_latest_ttl_changes(spark, sf0001).toPandas())
    for as_of in ("2025-03-03 09:30:00", "2025-03-08 12:00:00"):
        assert_same(store_stream.store_table(spark, out, as_of),
                    purchase_store.purchase_store(spark, sf0001, as_of=as_of).toPandas())


def test_text_streams_across_restart(spark, pieces, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    outs = {k: str(tmp_path / k) for k in ("lines", "counts", "running")}

    def run():
        path = f"{landing}/text_lines"
        text_stream.run_line_feed(spark, path, outs["lines"], max_files_per_trigger=1)
        text_stream.run_word_count(spark, path, outs["counts"], max_files_per_trigger=1)
        text_stream.run_running_count(spark, path, outs["running"], max_files_per_trigger=1)

    replay(pieces, ["text_lines"], landing, run)
    assert_same(spark.read.parquet(f"{outs['lines']}/lines"), text.text_line_table(spark, sf0001).toPandas())
    assert_same(text_stream.current_counts(spark, outs["counts"]), text.whitespace_word_count(spark, sf0001).toPandas())
    assert_same(text_stream.running_tokens(spark, outs["running"]),
                text.stream_running_count_view(spark, sf0001).toPandas())


def test_sensor_streams_across_restart(spark, pieces, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    outs = {k: str(tmp_path / k) for k in ("rolling", "latest", "echo")}

    def run():
        path = f"{landing}/sensor_lines"
        sensor_stream.run_rolling_reduce(spark, path, outs["rolling"], max_files_per_trigger=1)
        sensor_stream.run_latest_upsert(spark, path, outs["latest"], max_files_per_trigger=1)
        sensor_stream.run_echo(spark, path, outs["echo"], max_files_per_trigger=1)

    replay(pieces, ["sensor_lines"], landing, run)
    got = sensor_stream.rolling_reduced(spark, outs["rolling"]).select("seq", "id", "time", "temperature")
    assert_same(got, sensors.rolling_reduce_view(spark, sf0001).toPandas())
    latest = store_latest = spark.read.parquet(f"{outs['latest']}/latest")
    assert latest.select("batch_id").distinct().count() >= 2
    from eventflow.streaming.state import VersionedState
    store_latest = VersionedState(spark, f"{outs['latest']}/latest", sensor_stream.LATEST_SCHEMA).latest()
    assert_same(store_latest, sensors.sensor_latest_view(spark, sf0001).toPandas())
    echo = spark.read.parquet(f"{outs['echo']}/messages").select("seq", "value")
    assert_same(echo, sensors.sensor_echo_view(spark, sf0001).toPandas())


def test_subscription_across_restart(spark, pieces, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    replay(pieces, ["click_feed"], landing, lambda: topics.run_subscription(
        spark, f"{landing}/click_feed", out, ["BPE_CLICK", "BPE_CYCLE"], "2000-01-01 00:00:00", max_files_per_trigger=1))
    got = topics.read_subscription(spark, out)
    want = spark.read.parquet(f"{sf0001}/click_feed.parquet").dropDuplicates(["topic", "log_partition", "log_offset"])
    assert_same(got, want.select(*topics.SUBSCRIBED_SCHEMA.fieldNames()).toPandas())
