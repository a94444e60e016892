"""The four-outcome rule, the purchase band and the store, on hand-built messages."""

from __future__ import annotations

import pytest

from eventflow.plans import abandonment, verdicts
from tests.builders import Feed, body, write_tables

AS_OF = "2020-03-26 15:00:00"


def outcomes(spark, root, as_of=AS_OF):
    rows = verdicts.classify_clicks(spark, root, as_of=as_of).collect()
    return {r["uid"]: r["outcome"] for r in rows}


def test_sample_users_with_purchases_stored(spark, tmp_path):
    clicks, purchases = Feed(), Feed()
    for i in range(1, 11):
        clicks.add("BPE_CLICK", body(f"uid{i}", f"2020-03-26 {9 + i}:00:00", f"procode{i}"), AS_OF)
        purchases.add("BPE_BUY", body(f"uid{i}", f"2020-03-26 {10 + i}:00:00", f"procode{i}"), AS_OF)
    got = outcomes(spark, write_tables(str(tmp_path), clicks, purchases))
    assert [got[f"uid{i}"] for i in range(1, 11)] == ["expired"] * 4 + ["converted"] * 6


def test_sample_users_with_empty_store(spark, tmp_path):
    clicks = Feed()
    for i in range(1, 11):
        clicks.add("BPE_CLICK", body(f"uid{i}", f"2020-03-26 {9 + i}:00:00"), AS_OF)
    got = outcomes(spark, write_tables(str(tmp_path), clicks))
    assert [got[f"uid{i}"] for i in range(1, 11)] == ["expired"] * 4 + ["pending"] * 6


CASES = [
    # (uid, click time, [(purchase time, written_at)], expected)
    ("age_60_59", "13:59:01", [], "pending"),
    ("age_61_00", "13:59:00", [], "expired"),
    ("old_click_timely_purchase", "13:00:00", [("13:40:00", AS_OF)], "expired"),
    ("gap_60_59", "14:30:00", [("15:30:59", AS_OF)], "converted"),
    ("gap_61_00", "14:30:00", [("15:31:00", AS_OF)], "late_purchase"),
    ("purchase_before_click", "14:30:00", [("14:00:00", AS_OF)], "converted"),
    ("later_write_hides_timely", "14:30:00", [("14:40:00", AS_OF), ("16:00:00", AS_OF)], "late_purchase"),
    ("write_order_beats_event_time", "14:30:00", [("16:00:00", AS_OF), ("14:40:00", AS_OF)], "converted"),
    ("written_13_30_01_live", "14:30:00", [("13:30:01", "2020-03-26 13:30:01")], "converted"),
    ("written_13_30_00_expired", "14:30:00", [("13:30:00", "2020-03-26 13:30:00")], "pending"),
]


def test_boundary_cases(spark, tmp_path):
    clicks, purchases = Feed(), Feed()
    for uid, click, buys, _ in CASES:
        clicks.add("BPE_CLICK", body(uid, f"2020-03-26 {click}"), AS_OF)
        for p_time, written in buys:
            purchases.add("BPE_BUY", body(uid, f"2020-03-26 {p_time}", "other"), written)
    got = outcomes(spark, write_tables(str(tmp_path), clicks, purchases))
    assert got == {uid: want for uid, _, _, want in CASES}


def test_different_product_still_converts(spark, tmp_path):
    clicks = Feed().add("BPE_CLICK", body("u", "2020-03-26 14:30:00", "A"), AS_OF)
    purchases = Feed().add("BPE_BUY", body("u", "2020-03-26 14:40:00", "B"), AS_OF)
    assert outcomes(spark, write_tables(str(tmp_path), clicks, purchases)) == {"u": "converted"}


@pytest.mark.parametrize("offset,abandoned", [
    (-5400, True), (-5399, False), (0, False), (3600, False), (3659, False), (3660, True)])
def test_band_edges(spark, tmp_path, offset, abandoned):
    import datetime as dt
    click = dt.datetime(2020, 3, 26, 12, 0, 0)
    buy = click + dt.timedelta(seconds=offset)
    clicks = Feed().add("BPE_CLICK", body("u", click.strftime("%Y-%m-%d %H:%M:%S")), "2020-03-26 12:00:00")
    purchases = Feed().add("BPE_BUY", body("u", buy.strftime("%Y-%m-%d %H:%M:%S")), "2020-03-26 12:00:00")
    rows = abandonment.abandoned_clicks(spark, write_tables(str(tmp_path), clicks, purchases)).collect()
    assert (len(rows) == 1) == abandoned


def test_band_ignores_case_and_counts_repeats_once(spark, tmp_path):
    clicks = Feed()
    clicks.add("BPE_CLICK", body("U1", "2020-03-26 12:00:00"), "2020-03-26 12:00:00")
    clicks.add("BPE_CLICK", body("u1", "2020-03-26 12:00:00"), "2020-03-26 12:00:01")
    clicks.rows.append(dict(clicks.rows[0]))  # an exact repeat of the first message
    clicks.add("BPE_CYCLE", body("u9", "2020-03-26 12:00:00"), "2020-03-26 12:00:02")
    purchases = Feed().add("BPE_BUY", body("u1", "2020-03-26 12:10:00"), "2020-03-26 12:10:00")
    rows = abandonment.abandoned_clicks(spark, write_tables(str(tmp_path), clicks, purchases)).collect()
    assert [(r["uid"], r["log_offset"]) for r in rows] == [("U1", 0)]


def test_more_purchases_never_add_abandoned_rows(spark, tmp_path):
    clicks, few, many = Feed(), Feed(), Feed()
    for i in range(20):
        clicks.add("BPE_CLICK", body(f"u{i % 4}", f"2020-03-26 1{i % 10}:0{i % 6}:00"), "2020-03-26 20:00:00")
    for i in range(5):
        few.add("BPE_BUY", body(f"u{i % 4}", f"2020-03-26 1{i}:30:00"), "2020-03-26 20:00:00")
    many.rows = list(few.rows)
    for i in range(5, 10):
        many.add("BPE_BUY", body(f"u{i % 4}", f"2020-03-26 1{i}:15:00"), "2020-03-26 20:00:00")
    a = {(r["log_partition"], r["log_offset"])
         for r in abandonment.abandoned_clicks(spark, write_tables(str(tmp_path / "a"), clicks, few)).collect()}
    b = {(r["log_partition"], r["log_offset"])
         for r in abandonment.abandoned_clicks(spark, write_tables(str(tmp_path / "b"), clicks, many)).collect()}
    assert b <= a


def test_asof_join_ttl_counts_a_purchase_written_at_the_click(spark, tmp_path):
    clicks = Feed().add("BPE_CLICK", body("u", "2020-03-26 12:00:00"), "2020-03-26 12:00:00")
    clicks.add("BPE_CLICK", body("u", "2020-03-26 13:30:00"), "2020-03-26 13:30:00")
    purchases = Feed().add("BPE_BUY", body("u", "2020-03-26 11:00:00"), "2020-03-26 12:00:00")
    rows = {r["log_offset"]: r for r in verdicts.asof_join_ttl(spark, write_tables(str(tmp_path), clicks, purchases)).collect()}
    assert rows[0]["purchase_log_offset"] == 0
    assert rows[1]["purchase_log_offset"] is None  # 13:30 is exactly 5400 s after the write
