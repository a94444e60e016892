"""Per-batch outputs are written once; landing jobs never replace an existing folder."""

from __future__ import annotations

import os

import pytest

from eventflow.plans.sensors import run_sensor_ingest
from eventflow.streaming.state import VersionedState, read_batches, write_batch


def test_committed_batch_is_kept(spark, tmp_path):
    root = str(tmp_path / "out")
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    write_batch(first, root, 0)
    write_batch(spark.createDataFrame([(2, "b")], "id long, v string"), root, 0)
    rows = read_batches(spark, root, first.schema).collect()
    assert [(r["id"], r["v"], r["batch_id"]) for r in rows] == [(1, "a", 0)]


def test_partial_attempt_is_replaced(spark, tmp_path):
    root = str(tmp_path / "out")
    partial = os.path.join(root, "batch_id=3")
    os.makedirs(partial)
    # A left-over file of a failed attempt (no _SUCCESS marker).
    open(os.path.join(partial, "part-00000-stale.parquet"), "wb").write(b"not parquet")
    write_batch(spark.createDataFrame([(7, "x")], "id long, v string"), root, 3)
    assert [r["id"] for r in spark.read.parquet(partial).collect()] == [7]


def test_state_versions(spark, tmp_path):
    schema = "id long, v string"
    state = VersionedState(spark, str(tmp_path / "state"), spark.createDataFrame([], schema).schema)
    assert state.before(0).count() == 0
    state.write(0, spark.createDataFrame([(1, "a")], schema))
    state.write(2, spark.createDataFrame([(2, "b")], schema))
    assert [r["id"] for r in state.before(2).collect()] == [1]
    assert [r["id"] for r in state.latest().collect()] == [2]
