"""The key-value sink sends each batch's last write per key, one client per partition."""

from __future__ import annotations

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from eventflow.functions.times import utc_instant
from eventflow.plans.events import PURCHASES, decode_events, load
from eventflow.streaming.purchase_store import kv_upserts, send_upserts


def test_upserts_reach_a_file_backed_client(spark, sf0001, tmp_path):
    folder = str(tmp_path / "kv")
    os.makedirs(folder)

    def factory():
        # A stand-in for a key-value client: every call is appended to a file of its own.
        class FileClient:
            def __init__(self):
                self.f = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w")

            def setex(self, key, ttl, value):
                self.f.write(json.dumps([key, ttl, value]) + "\n")

            def close(self):
                self.f.close()
        return FileClient()

    writes = decode_events(load(spark, sf0001, PURCHASES)).where("decoded").select(
        "uid", "written_at", "log_partition", "log_offset", "value")
    upserts = kv_upserts(writes, sent_at=utc_instant("2025-03-08 12:00:00"))
    send_upserts(upserts, factory)
    sent = [json.loads(line) for path in glob.glob(f"{folder}/*.jsonl") for line in open(path)]
    want = sorted([r["key"], r["ttl_seconds"], r["value"]] for r in upserts.collect())
    assert sorted(sent) == want
    assert len({k for k, _, _ in sent}) == len(sent)
    assert all(k.startswith("BUY_") and 0 < ttl <= 5400 for k, ttl, _ in sent)


def test_backlog_gets_the_remaining_expiry(spark):
    writes = spark.createDataFrame(
        [("a", "2025-03-08 12:00:00Z", 0, 1, "old"), ("a", "2025-03-08 12:30:00Z", 0, 2, "new"),
         ("b", "2025-03-08 11:30:00Z", 0, 3, "expired"), ("c", "2025-03-08 13:00:00Z", 0, 4, "fresh")],
        "uid string, written_at string, log_partition int, log_offset long, value string",
    ).withColumn("written_at", F.to_timestamp("written_at"))
    got = kv_upserts(writes, sent_at=utc_instant("2025-03-08 13:00:00")).collect()
    assert sorted((r["key"], r["value"], r["ttl_seconds"]) for r in got) == [("BUY_a", "new", 3600), ("BUY_c", "fresh", 5400)]
