"""Approximate queries stay within their error of the exact answer."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from eventflow.plans import abandonment, text
from eventflow.plans.events import duckdb_inputs_sql
from tests.conftest import duck


def test_distinct_abandoning_users(spark, sf001):
    exact = dict(duck(sf001).execute(f"""
        SELECT (click_time AT TIME ZONE 'UTC')::DATE, count(DISTINCT uid)
        FROM ({abandonment.ABANDONED_CLICKS_SQL}) GROUP BY 1""").fetchall())
    got = {r["click_date"]: r["users_estimate"]
           for r in abandonment.approx_distinct_abandoning_users(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, users in exact.items():
        assert abs(got[day] - users) <= 0.02 * users


def test_purchase_gap_quantiles(spark, sf001):
    gaps = duck(sf001).execute(f"""WITH {duckdb_inputs_sql()}
        SELECT epoch(min(p.purchase_time)) - epoch(any_value(c.click_time)) AS gap
        FROM clicks c JOIN purchases p ON c.uid = p.uid AND p.purchase_time >= c.click_time
        GROUP BY c.topic, c.log_partition, c.log_offset""").df()["gap"].sort_values().to_numpy()
    rows = abandonment.approx_purchase_gap_quantiles(spark, sf001).collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["n"] == len(gaps) and r["gap_s"] in gaps
        first, last = np.searchsorted(gaps, r["gap_s"], "left") + 1, np.searchsorted(gaps, r["gap_s"], "right")
        assert first <= (r["q"] + 0.01) * len(gaps) and last >= (r["q"] - 0.01) * len(gaps)


def test_top_words(spark, sf001):
    lines = duck(sf001).execute("SELECT value FROM text_lines WHERE value IS NOT NULL").fetchall()
    exact = Counter(word for (line,) in lines for word in re.split("[ \t\n\v\f\r]+", line) if word)
    total, rows = sum(exact.values()), text.approx_top_words(spark, sf001).collect()
    assert len(rows) == min(100, len(exact))
    assert all(abs(r["est_count"] - exact[r["word"]]) <= 0.001 * total for r in rows)
    assert [(r["rank"], r["word"]) for r in rows] == [
        (i, r["word"]) for i, r in enumerate(sorted(rows, key=lambda r: (-r["est_count"], r["word"])), 1)]
    bound = sorted(exact.values(), reverse=True)[len(rows) - 1] + 0.002 * total
    assert {w for w, n in exact.items() if n > bound} <= {r["word"] for r in rows}
