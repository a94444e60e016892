"""Warning episodes, visits and medians that cross the blocks they are computed in.  All rows are made up."""

from __future__ import annotations

import random
from itertools import groupby
from statistics import median

from pyspark.sql import functions as F

from eventflow.functions.store_keys import blank_as_missing
from eventflow.plans.abandonment import medians
from eventflow.plans.offsets import offset_ranges
from eventflow.plans.sensors import warning_episodes
from eventflow.plans.sessions import sessions


def test_episodes_cross_blocks(spark):
    rnd = random.Random(2)
    rows = [(seq, rnd.choice("ab"), seq * 7, rnd.choice([31.0, 35.0, 40.0, 30.0, float("nan"), float("inf")])) for seq in range(200)]
    got = warning_episodes(spark.createDataFrame(rows, "seq long, id string, time long, temperature double"), block_size=5)
    want = set()
    for sensor in "ab":
        own = [r for r in rows if r[1] == sensor]
        for high, run in groupby(own, key=lambda r: r[3] > 30):
            run = list(run)
            if high:
                want.add((sensor, run[0][0], run[-1][0], run[0][2], run[-1][2], len(run), max(r[3] for r in run)))
    assert {tuple(r) for r in got.collect()} == want


def test_visits_cross_hours(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", "hot", "x"]), rnd.randrange(0, 500_000), rnd.random() < 0.7, rnd.choice(["p", "q", None]))
            for _ in range(400)]
    rows += [("edge", 0, True, "p"), ("edge", 3659, True, "q"), ("edge", 3659 + 3660, False, None)]
    events = spark.createDataFrame(rows, "uid string, at long, is_click boolean, procode string").withColumn(
        "event_time", F.timestamp_seconds("at"))
    got = sessions(events).select("uid", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "clicks", "purchases", "products")
    want = set()
    for uid in {r[0] for r in rows}:
        visit = []
        for r in [*sorted((r for r in rows if r[0] == uid), key=lambda r: r[1]), (uid, 10**9, False, None)]:
            if visit and r[1] - visit[-1][1] >= 3660:
                clicks = [v for v in visit if v[2]]
                want.add((uid, visit[0][1], visit[-1][1], len(clicks), len(visit) - len(clicks), len({v[3] for v in clicks} - {None})))
                visit = []
            visit.append(r)
    assert {tuple(r) for r in got.collect()} == want


def test_medians_of_keys_in_many_buckets(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", "a", "b", None]), float(rnd.randrange(300))) for _ in range(501)] + [("one", 5.0), ("two", 1.0), ("two", 200.0)]
    got = medians(spark.createDataFrame(rows, "k string, v double"), "k", "v", F.floor(F.col("v") / 10)).collect()
    want = {k: (n := [v for key, v in rows if key == k]) and (len(n), median(n)) for k in {r[0] for r in rows}}
    assert {r.k: (r.n, r.median) for r in got} == want


def test_only_white_space_is_blank(spark):
    texts = [None, "", " \t\n", "\u2003", "a", " a ", "\u0085", "\u00a0"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(blank_as_missing(F.col("t"))).collect()
    assert [r[0] for r in got] == [True, True, True, True, False, False, False, False]


def test_offset_ranges_cross_blocks(spark):
    rnd = random.Random(4)
    landed = sorted({(p, o) for p in (0, 1) for o in range(100) if rnd.random() < 0.9})
    rows = [("t", p, o, o) for p, o in landed]
    table = spark.createDataFrame(rows + rows[:20], "topic string, log_partition int, log_offset long, s long").withColumn(
        "written_at", F.timestamp_seconds("s"))
    want = []
    for partition in (0, 1):
        before = None
        for _, run in groupby(enumerate(o for p, o in landed if p == partition), key=lambda x: x[1] - x[0]):
            run = [o for _, o in run]
            want.append((partition, run[0], run[-1], None if before is None else run[0] - before - 1))
            before = run[-1]
    for block_size in (7, 1000):
        got = offset_ranges(table, block_size).select("log_partition", "first_offset", "last_offset", "missing_before")
        assert sorted(tuple(r) for r in got.collect()) == want
