"""The as-of join against a brute-force search, on random small inputs with hot keys."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventflow.operators.asof import asof_join

BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

rows = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "k1", "k2"]), st.integers(0, 400),
                          st.integers(0, 3)), min_size=0, max_size=40)


def brute(left, right, direction, inclusive, gap):
    out = {}
    for i, (k, t, _) in enumerate(left):
        best = None
        for j, (rk, rt, tie) in enumerate(right):
            if rk != k:
                continue
            ok = (rt <= t if inclusive else rt < t) if direction == "backward" else (rt >= t if inclusive else rt > t)
            if not ok or (gap is not None and abs(rt - t) > gap):
                continue
            score = (rt if direction == "backward" else -rt, tie, j)
            if best is None or score[:2] > best[0][:2]:
                best = (score, rt, tie)
        out[i] = None if best is None else (best[1], best[2])
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=rows, right=rows, direction=st.sampled_from(["backward", "forward"]), inclusive=st.booleans(),
       bounded=st.booleans(), slice_rows=st.sampled_from([2, 1000]))
def test_matches_brute_force(spark, left, right, direction, inclusive, bounded, slice_rows):
    gap = 50 if bounded else None
    ldf = spark.createDataFrame([(i, k, BASE + dt.timedelta(seconds=t)) for i, (k, t, _) in enumerate(left)],
                                "id int, k string, t timestamp")
    rdf = spark.createDataFrame([(k, BASE + dt.timedelta(seconds=t), tie) for k, t, tie in right],
                                "k string, rt timestamp, tie int")
    got = asof_join(ldf, rdf, key="k", left_time="t", right_time="rt", tie_breakers=["tie"],
                    direction=direction, inclusive=inclusive, bucket_seconds=30, max_gap_seconds=gap,
                    slice_rows=slice_rows).collect()
    naive = BASE.replace(tzinfo=None)
    result = {r["id"]: None if r["match"] is None else (int((r["match"]["rt"] - naive).total_seconds()), r["match"]["tie"])
              for r in got}
    exact = brute(left, right, direction, inclusive, None)
    if gap is None:
        assert result == exact
    else:
        # A bounded join finds every match within the gap; beyond it, it reports the true
        # nearest row or nothing, never another row.
        near = brute(left, right, direction, inclusive, gap)
        for i in exact:
            assert result[i] in (exact[i], None)
            if near[i] is not None:
                assert result[i] == near[i]


def test_left_copies_are_dropped_in_the_same_pass(spark):
    ldf = spark.createDataFrame([(1, "k", BASE), (1, "k", BASE), (2, "k", BASE)], "id int, k string, t timestamp")
    rdf = spark.createDataFrame([("k", BASE)], "k string, rt timestamp")
    got = asof_join(ldf, rdf, key="k", left_time="t", right_time="rt", left_id=["id"]).collect()
    assert sorted(r["id"] for r in got) == [1, 2]


def test_a_hot_bucket_is_spread_over_partitions(spark):
    # Small partitions would otherwise be merged again.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clicks = (spark.range(2000).selectExpr("id", "if(id < 1800, 'hot', 'k' || id % 50) k",
                                           "timestamp_seconds(1740787200 + id % 900) t"))
    purchases = spark.range(0, 900, 7).selectExpr("'hot' k", "timestamp_seconds(1740787200 + id) rt")
    for gap in (None, 900):
        got = asof_join(clicks, purchases, key="k", left_time="t", right_time="rt", left_id=["id"],
                        max_gap_seconds=gap, slice_rows=100)
        hot = got.where("k = 'hot'").selectExpr("id", "unix_seconds(match.rt) - 1740787200 found",
                                                "spark_partition_id() part").collect()
        assert len(hot) == 1800
        assert all(r["found"] == r["id"] % 900 // 7 * 7 for r in hot)
        assert len({r["part"] for r in hot}) > 1
