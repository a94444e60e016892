"""Expiries of the streamed purchase store at their exact instants, and live entries sent to a client."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflow.sources.landed import MESSAGE_SCHEMA
from eventflow.streaming import purchase_store

START = dt.datetime(2025, 3, 8, 12, 0, 0, 250)


def land(spark, folder, writes):
    """Purchases made up for this test: (offset, user or None for a broken body, seconds, microseconds)."""
    rows = [(offset, "BPE_BUY", 0, START + dt.timedelta(seconds=s, microseconds=us), None,
             f'{{"uid": "{uid}"}}' if uid is not None else "broken") for offset, uid, s, us in writes]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expiries(spark, out, until):
    rows = purchase_store.read_changes(spark, out, until).where("change = 'expire'").collect()
    return sorted((r["uid"], round((r["changed_at"] - START) / dt.timedelta(microseconds=1))) for r in rows)


def test_expiry_instants(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, [(1, "renewed", 0, 0), (2, "renewed", 5399, 999_999), (3, "too late", 0, 0),
                          (4, "too late", 5400, 0), (5, "", 10, 0), (6, None, 20, 0), (1, "renewed", 0, 0)])
    purchase_store.run_store_job(spark, landing, out)
    until = START + dt.timedelta(seconds=5400)
    purchase_store.log_expiries_until(spark, out, until)
    assert expiries(spark, out, until) == [("too late", 5_400_000_000)]

    # The job runs on: the next purchases arrive, and what was logged is not logged again.
    land(spark, landing, [(7, "too late", 10_000, 0)])
    purchase_store.run_store_job(spark, landing, out)
    until = START + dt.timedelta(seconds=12_000)
    purchase_store.log_expiries_until(spark, out, until)
    assert expiries(spark, out, until) == [("", 5_410_000_000), ("renewed", 10_799_999_999), ("too late", 5_400_000_000)]
    assert purchase_store.read_writes(spark, out).count() == 6
    assert [r["value"] for r in purchase_store.read_writes(spark, out, "quarantine").collect()] == ["broken"]

    held = purchase_store.store_table(spark, out, F.lit(START + dt.timedelta(seconds=5400)))
    assert sorted(r["store_key"] for r in held.collect()) == ["BUY_", "BUY_renewed", "BUY_too late"]


def test_nothing_landed(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, [])
    purchase_store.run_store_job(spark, landing, out)
    assert purchase_store.read_changes(spark, out, START).count() == 0
    assert purchase_store.store_table(spark, out, F.lit(START)).count() == 0
