"""Caller functions run through Arrow batches equal the same functions applied in plain Python."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from eventflow.operators.udfs import fold_per_key
from eventflow.plans.user_functions import user_flat_map, user_map

TRIM = "".join(chr(c) for c in range(0x21))


def rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse(line):
    fields = [f.strip(TRIM) for f in (line or "").split(",")]
    if len(fields) < 3:
        return None
    try:
        return fields[0], int(fields[1]), float(fields[2])
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_user_map_equals_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = sorted((r["seq"], *p) for r in rows(tables_dir, "sensor_lines")
                  if (p := parse(r["value"])) is not None and p[2] > 0)
    got = sorted((r["seq"], r["id"], r["time"], r["temperature"]) for r in user_map(spark, tables_dir).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_user_flat_map_equals_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = sorted((r["seq"], i, t) for r in rows(tables_dir, "text_lines")
                  for i, t in enumerate((r["value"] or "").split(), start=1))
    got = sorted((r["seq"], r["pos"], r["token"]) for r in user_flat_map(spark, tables_dir).collect())
    assert got == want


def test_fold_keeps_keys_apart(spark):
    # Made-up rows: keys interleaved in arrival order, one key null, to check that each key's
    # fold restarts and follows its own order.
    data = [("a", 1, 1), ("b", 2, 10), ("a", 3, 2), (None, 4, 5), ("b", 5, 20), (None, 6, 7), ("a", 7, 3)]
    df = spark.createDataFrame(data, "k string, seq long, v long").repartition(3)
    folded = fold_per_key(df, "k", ["seq"], lambda acc, row: {**row, "v": acc["v"] + row["v"]})
    got = {r["seq"]: r["v"] for r in folded.collect()}
    assert got == {1: 1, 3: 3, 7: 6, 2: 10, 5: 30, 4: 5, 6: 12}
