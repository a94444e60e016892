"""Rules at their edges: line ends inside tokens, one JSON object, whole minutes, caller values."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.functions.json_events import with_decoded_body
from eventflow.functions.readings import parse_reading
from eventflow.functions.times import minutes_between
from eventflow.functions.tokens import space_tokens
from eventflow.operators.udfs import fold_per_key, map_rows
from eventflow.streaming.topics import read_subscription, run_subscription
from tests.builders import Feed, body


def test_carriage_return_stays_in_its_token(spark):
    lines = spark.createDataFrame([("hello \r",), ("a  ",), (" \n",)], "value string")
    assert [r[0] for r in lines.select(space_tokens(F.col("value"))).collect()] == [["hello", "\r"], ["a"], ["", "\n"]]


def test_readings_keep_line_separators(spark):
    lines = spark.createDataFrame([("a \u0085 , 1, 2",), (" b ,1,2\r",)], "value string")
    assert [r[0].id for r in lines.select(parse_reading(F.col("value"))).collect()] == ["a \u0085", "b "]


def test_body_is_exactly_one_object(spark):
    # Made-up bodies, most of them deliberately corrupted.
    bodies = {'{"uid":"a"}': "a", '{"uid":"a"},"x":1': None, '{"uid":"a"},"m":{"uid":"b"}': None,
              '{"uid":"a"},{"uid":"b"}': None, '{"uid":"a"}{"uid":"b"}': None, '{uid:"c"}': "c", "[]": None,
              '{"uid":"a"}]': None, "": None, "null": None, '"text"': None, "1": None, '{"uid":"a"': None, ' {"uid":"d"} ': "d"}
    got = with_decoded_body(spark.createDataFrame([(b,) for b in bodies], "value string")).collect()
    assert {r.value: r.uid for r in got} == bodies
    assert all(r.is_object == (bodies[r.value] is not None) for r in got)


def test_minutes_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp '2025-03-09 06:30:00Z' a, timestamp '2025-03-09 07:30:00Z' b, timestamp '2025-03-09 07:29:59.999Z' c")
        got = row.select(minutes_between(F.col("a"), F.col("b")), minutes_between(F.col("a"), F.col("c")),
                         minutes_between(F.col("c"), F.col("a"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (60, 59, -59)


def test_caller_functions_get_values_unchanged(spark):
    rows = spark.createDataFrame([(None, 1.0, 1), (2**53 + 1, None, 2), (None, float("nan"), 3)], "n long, x double, seq long")
    got = map_rows(rows, lambda r: {"text": repr((r["n"], r["x"]))}, "text string").collect()
    assert sorted(r.text for r in got) == sorted(["(None, 1.0)", f"({2**53 + 1}, None)", "(None, nan)"])
    folded = fold_per_key(rows, "n", ["seq"], lambda acc, r: {**r, "x": 7.0}).collect()
    assert sorted((r.seq, r.x) for r in folded if r.n is None) == [(1, 1.0), (3, 7.0)]


def test_subscription_keeps_messages_read_late(spark, tmp_path):
    newest, oldest = Feed(), Feed()
    for day in range(1, 9):
        (newest if day > 4 else oldest).add("BPE_CLICK", body("u", "x"), f"2025-03-0{day} 00:00:00", partition=1)
    for number, feed in enumerate((newest, oldest, oldest)):
        for row in feed.rows:
            row["log_offset"] += 4 if feed is newest else 0
        folder = tmp_path / "feed"
        os.makedirs(folder, exist_ok=True)
        feed.write(str(folder / f"{number}.parquet"))
        run_subscription(spark, str(folder), str(tmp_path / "out"), ["BPE_CLICK"], "2025-03-02 00:00:00")
    assert pq.read_table(str(folder)).num_rows == 12
    assert [r.log_offset for r in read_subscription(spark, str(tmp_path / "out")).collect()] == [1, 2, 3, 4, 5, 6, 7]
