"""Per-key running counts carried across micro-batches equal one pass over all rows."""

from __future__ import annotations

import random

from eventflow.streaming.keyed import key_totals, running_batch


def test_running_counts_across_batches(spark):
    # Made-up rows: one hot key holding most rows, a few rare keys and a null key.
    rnd = random.Random(7)
    rows = [(seq, rnd.choice(["hot"] * 6 + ["a", "b", None]), seq * 10) for seq in range(300)]
    schema = "seq long, k string, t long"
    how = {"key": "k", "order": "seq", "first_col": "t"}
    got = {}
    for start, end in ((0, 90), (90, 200), (200, 300)):
        totals = key_totals(spark.createDataFrame(rows[:end], schema), **how)
        out = running_batch(spark.createDataFrame(rows[start:end], schema), totals, block_size=16, **how)
        got.update({r["seq"]: (r["running_count"], r["first_value"]) for r in out.collect()})
    seen, first, want = {}, {}, {}
    for seq, k, t in rows:
        seen[k] = seen.get(k, 0) + 1
        first.setdefault(k, t)
        want[seq] = (seen[k], first[k])
    assert got == want
